"""Summary tables updated incrementally from new and late events, without rescanning history."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shoptrail.functions.clock import format_epoch_day, utc_day
from shoptrail.functions.events import all_not_null, valid_price
from shoptrail.operators.counting import count_by
from shoptrail.sinks.layers import LayeredTable


class IncrementalSummary(ABC):
    """A table of mergeable partial aggregates with the schema ``COLUMNS``.

    Each batch writes only its own aggregates, which are merged with the others on read.
    """

    COLUMNS: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = LayeredTable(spark, path, self.COLUMNS, self.combine)

    @abstractmethod
    def summarize(self, events: DataFrame) -> DataFrame:
        """Compute the partial aggregates for ``events``."""

    @abstractmethod
    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge existing and new partial aggregates into one row per key."""

    def build(self, events: DataFrame) -> None:
        """Rebuild the table from the stored events."""
        self._table.replace(self.summarize(events))

    def apply(self, events: DataFrame, batch: str | int) -> None:
        """Upsert a batch of events into the summary. Replaying a batch is idempotent.

        Reusing a batch ID for different events is an error.
        """
        self._table.add(self.summarize(events), batch)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read()


class DailyCounts(IncrementalSummary):
    """Event counts per UTC day, event type and product."""

    COLUMNS = (
        "event_date STRING, event_type STRING, product_id BIGINT, event_count BIGINT"
    )

    def summarize(self, events: DataFrame) -> DataFrame:
        day = utc_day().alias("event_date")
        counts = count_by(events, day, "event_type", "product_id", name="event_count")
        return counts.withColumn("event_date", format_epoch_day("event_date"))

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("event_date", "event_type", "product_id").agg(
            F.sum("event_count").alias("event_count")
        )


class ProductCatalog(IncrementalSummary):
    """Each product's latest known category, brand and price, and when it was first and last seen.

    Each attribute is stored with its event time, and the latest value is kept. The result is
    independent of arrival order, so a late event cannot overwrite a newer value.
    """

    ATTRIBUTES = ("category_id", "category_code", "brand", "price")
    COLUMNS = """
        product_id BIGINT,
        category_id STRUCT<seen_at: TIMESTAMP, value: BIGINT>,
        category_code STRUCT<seen_at: TIMESTAMP, value: STRING>,
        brand STRUCT<seen_at: TIMESTAMP, value: STRING>,
        price STRUCT<seen_at: TIMESTAMP, value: DOUBLE>,
        first_seen TIMESTAMP,
        last_seen TIMESTAMP
    """

    def summarize(self, events: DataFrame) -> DataFrame:
        """Summarize each product, pre-aggregating by attribute values as that needs no sort."""
        product_versions = (
            events.filter(all_not_null("product_id", "event_time"))
            .withColumn("price", valid_price())
            .groupBy("product_id", *self.ATTRIBUTES)
            .agg(
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
            )
        )
        seen_at = col("last_seen").alias("seen_at")
        timestamped_attributes = {
            name: when(all_not_null(name), struct(seen_at, col(name).alias("value")))
            for name in self.ATTRIBUTES
        }
        return self.combine(product_versions.withColumns(timestamped_attributes))

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("product_id").agg(
            *(F.max(name).alias(name) for name in self.ATTRIBUTES),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def read(self) -> DataFrame:
        values = (col(name)["value"].alias(name) for name in self.ATTRIBUTES)
        return super().read().select("product_id", *values, "first_seen", "last_seen")
