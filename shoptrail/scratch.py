"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, outlives lost executors and tells the planner its true size. An
application keeps its tables in a workspace of its own, which goes when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.filesystem import ManagedFolder

_workspaces: dict[tuple[str, str], ManagedFolder] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def _get_workspace_key(spark: SparkSession) -> tuple[str, str]:
    return spark.sparkContext.applicationId, get_shared_root(spark)


def _allocate_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    key = _get_workspace_key(spark)
    if key not in _workspaces:
        workspace = ManagedFolder(spark, get_shared_root(spark), "shoptrail")
        _workspaces.setdefault(key, workspace).remove_at_exit()
    return ManagedFolder(spark, _workspaces[key].path, purpose)


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the workspace."""
    return _allocate_scratch_folder(spark, purpose).path


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``frame`` to the workspace and return a DataFrame that reads it back."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like :func:`new_scratch_path`, but delete the folder when the ``with`` block exits."""
    folder = _allocate_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def materialized(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block exits."""
    with temporary_folder(frame.sparkSession, purpose) as path:
        yield _write_and_read(frame, path)


class IterationState:
    """Checkpointed state of an iterative job. Only the latest version is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._latest: ManagedFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize the next version. Previously returned DataFrames can no longer be read."""
        folder = _allocate_scratch_folder(frame.sparkSession, self._purpose)
        materialized_df = _write_and_read(frame, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized_df


def clear_workspace(spark: SparkSession) -> None:
    """Delete a long-running application's workspace. Call only after consuming its results."""
    if workspace := _workspaces.pop(_get_workspace_key(spark), None):
        workspace.remove()
