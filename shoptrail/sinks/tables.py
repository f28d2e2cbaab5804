"""Plain Parquet table sinks with overwrite, append and partition-level upsert support."""

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail import filesystem, scratch
from shoptrail.sources.tables import read_table_or_empty

STATIC_OVERWRITE = {"partitionOverwriteMode": "static"}
DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and return the written table."""
    filesystem.require_replaceable(frame.sparkSession, path)
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``partition``. Concurrent writers are not supported.

    The partition column must have low cardinality, such as a calendar date.
    """

    spark: SparkSession
    path: str
    columns: str
    partition: str = "event_date"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_table_or_empty(self.spark, self.path, self.schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df``. All other partitions are pruned."""
        column = col(self.partition)
        values = [value for (value,) in df.select(column).distinct().collect()]
        predicate = (
            column.isin(values) | column.isNull()
            if None in values
            else column.isin(values)
        )
        return self.read().filter(predicate)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        filesystem.require_replaceable(self.spark, self.path)
        self._writer(df).options(**STATIC_OVERWRITE).parquet(
            self.path, mode="overwrite"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).options(**DYNAMIC_OVERWRITE).parquet(
            self.path, mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files.

        Each append uses a random attempt ID. Otherwise appends would share a temporary directory
        and could commit files left behind by a killed job.
        """
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).parquet(self.path, mode="append")

    def upsert(
        self,
        changes: DataFrame,
        batch_id: str | int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch into the affected partitions, exactly once per ``batch_id``.

        ``merge_fn`` receives the union of those partitions and ``changes``, and returns their new
        contents. The result is fully staged before any partition is overwritten, so the next call
        can complete an interrupted commit without merging the batch twice.
        """
        marker = filesystem.marker_name(str(batch_id))
        self._publish_staged()
        # Materialize even a skipped batch: a stream only commits state when the batch is consumed.
        with scratch.materialized(changes, "changes") as changes:
            if self._is_applied(marker):
                return
            df = self.read_partitions_of(changes).unionByName(
                changes, allowMissingColumns=True
            )
            staging_dir = filesystem.ManagedFolder(
                self.spark, f"{self.path}/_staged", marker
            )
            merge_fn(df).to(self.schema).write.parquet(staging_dir.path)
        filesystem.touch(self.spark, f"{staging_dir.path}/_READY")
        self._publish_staged()
        staging_dir.remove()

    def _publish_staged(self) -> None:
        for dir_name in filesystem.list_child_names(self.spark, f"{self.path}/_staged"):
            staged = f"{self.path}/_staged/{dir_name}"
            marker = dir_name.partition("-")[0]
            if filesystem.exists(
                self.spark, f"{staged}/_READY"
            ) and not self._is_applied(marker):
                self.replace_partitions(
                    self.spark.read.schema(self.schema).parquet(staged)
                )
                filesystem.touch(self.spark, f"{self.path}/_applied/{marker}")

    def _is_applied(self, marker: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/_applied/{marker}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing so that only large partitions are split across tasks."""
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.partition)
        return rebalanced.write.partitionBy(self.partition)
