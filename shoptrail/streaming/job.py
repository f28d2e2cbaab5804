"""Base class and writer helpers shared by all streaming jobs.

Deliveries can be days late and must not be dropped, so no job sets a watermark. State is therefore
never evicted and is stored on disk, either in RocksDB or in the job's own output table.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import filesystem
from shoptrail.session import overriding, get_unset_settings
from shoptrail.sinks.layers import LayeredTable
from shoptrail.sinks.tables import PartitionedTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. The file sink's metadata log makes it exactly-once."""
    return stream.writeStream.format("parquet").option("path", path)


def build_upsert_writer(
    changes: DataFrame,
    table: PartitionedTable,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that upserts each batch's changes into ``table``. Replays are idempotent."""
    return changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.upsert(df, batch_id, merge_fn)
    )


def build_layered_writer(
    stream: DataFrame, table: LayeredTable, summarize: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that adds each summarized batch to ``table``. Replays are idempotent."""
    return stream.writeStream.foreachBatch(
        lambda df, batch_id: table.add(summarize(df), batch_id)
    )


class StreamJob(ABC):
    """A streaming job that writes to ``output`` and resumes from checkpoints in ``progress``."""

    def __init__(self, spark: SparkSession, output: str, progress: str):
        self.spark = spark
        self.output = output
        self.progress = progress

    @abstractmethod
    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result of the batches processed so far."""

    def start(
        self,
        deliveries: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset.

        The number of state ``partitions`` is fixed on the first start, and each adds overhead to
        every batch. It defaults to the session's shuffle partitions if set, else to the core count.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_defaults = {
            SHUFFLE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        settings = get_unset_settings(self.spark, STATE_SETTINGS | shuffle_defaults)
        if partitions:
            settings[SHUFFLE_PARTITIONS_KEY] = str(partitions)
        self._claim_output()
        writers = self.writers(deliveries)
        # Each query copies the session config at startup, so a temporary override is enough.
        with overriding(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.progress}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(
        self,
        deliveries: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> None:
        """Start the job and await termination. If any query fails, all are stopped."""
        queries = self.start(deliveries, every, partitions)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _claim_output(self) -> None:
        """Link the checkpoint and output directories with a stream ID, raising on a mismatch.

        Batch IDs are only valid for one such pair. Batches from a new checkpoint would be mistaken
        for replays, and a new output would be missing batches the checkpoint has already committed.
        """
        id_dirs = (f"{self.progress}/_stream", f"{self.output}/_stream")
        checkpoint_ids, output_ids = (
            filesystem.list_child_names(self.spark, d) for d in id_dirs
        )
        has_offsets = filesystem.exists(self.spark, f"{self.progress}/*/offsets/*")
        has_output = filesystem.exists(self.spark, f"{self.output}/*")
        if (
            (checkpoint_ids != output_ids)
            if output_ids
            else (has_offsets != has_output)
        ):
            raise ValueError(
                f"{self.output} is not the output of the stream in {self.progress}."
            )
        stream_id = checkpoint_ids[0] if checkpoint_ids else uuid.uuid4().hex
        for id_dir in id_dirs:
            filesystem.touch(self.spark, f"{id_dir}/{stream_id}")
