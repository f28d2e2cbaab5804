"""Streaming jobs that ingest delivered events into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schema
from shoptrail.functions.events import all_not_null
from shoptrail.sources.tables import read_table_or_empty
from shoptrail.streaming.job import StreamJob, build_append_writer


class TypedDeliveries(StreamJob):
    """Append every delivery exactly once, with its event time parsed."""

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        return {"deliveries": build_append_writer(deliveries, self.output)}

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.output, schema.DELIVERIES)


class DistinctEvents(StreamJob):
    """Deduplicate events with a non-null event time, regardless of how late duplicates arrive.

    Events have no ID, so state is keyed by all nine columns. It stores the timestamps of the first
    and latest batches containing the event, which is new if the two are equal. Unlike
    ``dropDuplicates``, an aggregation combines large numbers of duplicates before the shuffle.
    """

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        flagged_df = (
            deliveries.filter(all_not_null("event_time"))
            .withColumn("batch_time", current_timestamp())
            .groupBy(*schema.EVENT_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return {
            "events": flagged_df.writeStream.outputMode("update").foreachBatch(
                self._append
            )
        }

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.output, schema.EVENTS)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write new events. A replayed batch keeps its timestamp and overwrites its partition."""
        new_events = batch_df.filter("is_new").drop("is_new")
        new_events.write.parquet(f"{self.output}/batch={batch_id}", mode="overwrite")
