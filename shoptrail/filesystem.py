"""File utilities for any Hadoop-compatible file system that Spark can access."""

import hashlib
import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Matches the entries that a complete or partial Spark write leaves in an output folder.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,.spark-staging-*,part-*,*=*}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the path or glob pattern."""
    return bool(_glob_status(spark, pattern))


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(_glob_status(spark, pattern))


def folder_depth(spark: SparkSession, pattern: str) -> int:
    """Return the path depth of the deepest folder in ``pattern`` that precedes any glob syntax."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    folder = fs.makeQualified(hadoop_path)
    while re.search(r"[\\*?\[{]", folder.toUri().getPath()) or fs.isFile(folder):
        folder = folder.getParent()
    return folder.depth()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant, comparing fully qualified paths."""
    qualified_path, qualified_folder = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _get_fs_and_path(spark, path),
            _get_fs_and_path(spark, folder),
        )
    )
    return qualified_path.startswith(qualified_folder)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is missing, empty or Spark output, since an overwrite clears it."""
    statuses = _glob_status(spark, path)
    is_in_use = statuses and (statuses[0].isFile() or exists(spark, f"{path}/*"))
    if is_in_use and not exists(spark, f"{path}/{_SPARK_OUTPUT_GLOB}"):
        raise FileExistsError(
            f"{path} holds something other than output, so it is left alone."
        )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, f"{folder}/*")
    )


def marker_name(key: str) -> str:
    """Hash an arbitrary string, such as a path, into a safe, fixed-length file name."""
    return hashlib.sha256(key.encode()).hexdigest()[:32]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def copy_file(spark: SparkSession, pattern: str, target: str) -> None:
    """Copy the single file matching ``pattern`` to ``target``, overwriting any existing file."""
    (status,) = _glob_status(spark, pattern)
    source_fs, _ = _get_fs_and_path(spark, pattern)
    target_fs, target_path = _get_fs_and_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = target_fs.getConf()
    # Skip the local .crc checksum file, which would break reads if the copy is edited or replaced.
    if is_instance_of(spark.sparkContext._gateway, target_fs, hadoop.LocalFileSystem):
        target_fs = target_fs.getRawFileSystem()
    source_path = status.getPath()
    delete_source = False
    overwrite = True
    hadoop.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, delete_source, overwrite, conf
    )


class ManagedFolder:
    """A folder with a generated unique name. This is the only kind of path that jobs delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
