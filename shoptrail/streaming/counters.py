"""Streaming jobs that count events per period and update past periods when late events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schema
from shoptrail.functions.clock import (
    HOUR,
    seconds_between,
    time_bucket,
    format_utc_date,
)
from shoptrail.functions.events import all_not_null
from shoptrail.plans.analyses import daily_purchase_trend
from shoptrail.sinks.tables import PartitionedTable
from shoptrail.sources.tables import read_table_or_empty
from shoptrail.streaming.job import StreamJob, build_append_writer, build_upsert_writer


class HourlyActivity(StreamJob):
    """Count on-time and late events per UTC hour and event type in ``<output>/counts``.

    Deliveries over an hour late or with a null event time are also written to
    ``<output>/set_aside``. Lateness is computed per row, so it is independent of batch boundaries.
    """

    LATE_AFTER_SECONDS = HOUR
    COLUMNS = (
        "hour_start TIMESTAMP, event_type STRING, on_time_count BIGINT, late_count BIGINT, "
        "event_date STRING"
    )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.output}/counts", self.COLUMNS)

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = seconds_between("event_time", "received_at") > self.LATE_AFTER_SECONDS
        hour_start = timestamp_seconds(time_bucket("event_time", HOUR) * HOUR)
        totals = (
            deliveries.filter(all_not_null("event_time"))
            .groupBy(hour_start.alias("hour_start"), "event_type")
            .agg(
                count_if(~is_late).alias("on_time_count"),
                count_if(is_late).alias("late_count"),
            )
            .withColumn("event_date", format_utc_date("hour_start"))
        )
        late_or_invalid = deliveries.filter(isnull("event_time") | is_late)
        return {
            "counts": build_upsert_writer(totals, self._table, self._newest),
            "set_aside": build_append_writer(
                late_or_invalid, f"{self.output}/set_aside"
            ),
        }

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")

    def read_set_aside(self) -> DataFrame:
        """Read the deliveries that arrived late or have a null event time."""
        return read_table_or_empty(
            self.spark, f"{self.output}/set_aside", schema.DELIVERIES
        )

    @staticmethod
    def _newest(totals: DataFrame) -> DataFrame:
        """Return the latest totals per key. They never decrease, so the maximum is the latest."""
        return totals.groupBy("hour_start", "event_type", "event_date").agg(
            F.max("on_time_count").alias("on_time_count"),
            F.max("late_count").alias("late_count"),
        )


class DailyPurchaseTrend(StreamJob):
    """Count purchases per UTC day. Each batch overwrites only the days whose totals changed."""

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.output, "event_date STRING, purchase_count BIGINT"
        )

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        # Each date partition holds only that day's total, so overwriting on replay is idempotent.
        writer = daily_purchase_trend.groups(deliveries).writeStream.outputMode(
            "update"
        )
        return {
            "trend": writer.foreachBatch(
                lambda df, _: self._table.replace_partitions(df)
            )
        }

    def read(self) -> DataFrame:
        return self._table.read().orderBy(*daily_purchase_trend.order())
