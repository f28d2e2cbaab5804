"""Streaming job that alerts on prices below a product's historical minimum."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import filesystem
from shoptrail.functions.events import is_positive_finite, all_not_null
from shoptrail.sinks.layers import LayeredTable
from shoptrail.sinks.tables import replace_table
from shoptrail.streaming.job import StreamJob, build_layered_writer


def _filter_priced_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("product_id") & is_positive_finite("price"))


class RecordLowPrices(StreamJob):
    """Emit one alert per product and incoming price below the product's minimum in ``history``."""

    ALERT = ("product_id", "price", "previous_low")
    COLUMNS = (
        "product_id BIGINT, price DOUBLE, previous_low DOUBLE, first_received_at TIMESTAMP, "
        "delivery_count BIGINT"
    )

    def __init__(
        self, spark: SparkSession, output: str, progress: str, history: DataFrame
    ):
        super().__init__(spark, output, progress)
        self._history = history
        self._table = LayeredTable(spark, output, self.COLUMNS, self._add_up)

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        lows = self._previous_lows()

        def build_alerts(batch_df: DataFrame) -> DataFrame:
            prices = (
                _filter_priced_events(batch_df)
                .groupBy("product_id", "price")
                .agg(
                    F.min("received_at").alias("first_received_at"),
                    count("*").alias("delivery_count"),
                )
            )
            return prices.join(lows, "product_id").filter(
                col("price") < col("previous_low")
            )

        return {"alerts": build_layered_writer(deliveries, self._table, build_alerts)}

    def read(self) -> DataFrame:
        return self._table.read()

    def _previous_lows(self) -> DataFrame:
        """Return minimum prices, snapshotted once so batches and restarts never rescan history."""
        path = f"{self.progress}/previous_lows"
        if not filesystem.exists(self.spark, f"{path}/_FIXED"):
            min_price = F.min("price").alias("previous_low")
            replace_table(
                _filter_priced_events(self._history)
                .groupBy("product_id")
                .agg(min_price),
                path,
            )
            filesystem.touch(self.spark, f"{path}/_FIXED")
        return self.spark.read.parquet(path)

    def _add_up(self, alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*self.ALERT).agg(
            F.min("first_received_at").alias("first_received_at"),
            F.sum("delivery_count").alias("delivery_count"),
        )
