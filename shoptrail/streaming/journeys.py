"""Streaming jobs that correlate a user's events, regardless of arrival order.

Each job uses its layered output table as state. A batch processes and writes only its own events.
Events from different batches are combined during layer compaction and on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics.sessions import (
    VISIT_GAP_SECONDS,
    VISIT_COUNT_COLUMNS,
    build_activity_spans,
)
from shoptrail.functions.clock import HOUR
from shoptrail.functions.events import CART, PURCHASE, is_type, all_not_null
from shoptrail.operators.sequences import merge_spans, with_first_match
from shoptrail.sinks.layers import LayeredTable
from shoptrail.streaming.job import StreamJob, build_layered_writer


class UserVisits(StreamJob):
    """Sessionize user events into visits at gaps over 30 minutes. Late events can merge visits."""

    COLUMNS = (
        "user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, event_count BIGINT, "
        "purchase_count BIGINT"
    )

    @property
    def _table(self) -> LayeredTable:
        return LayeredTable(self.spark, self.output, self.COLUMNS, self._join)

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        def sessionize(batch_df: DataFrame) -> DataFrame:
            return self._join(build_activity_spans(batch_df))

        return {"visits": build_layered_writer(deliveries, self._table, sessionize)}

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _join(spans: DataFrame) -> DataFrame:
        return merge_spans(
            spans, ["user_id"], VISIT_GAP_SECONDS, VISIT_COUNT_COLUMNS
        ).drop("span_no")


class CartConversions(StreamJob):
    """Match each delivered cart event to the user's first purchase of the product within an hour.

    Purchases are stored alongside cart events because they may arrive first.
    """

    WITHIN_SECONDS = HOUR
    PAIR = ("user_id", "product_id")
    COLUMNS = (
        "delivery_id BIGINT, event_type STRING, user_id BIGINT, product_id BIGINT, "
        "event_time TIMESTAMP, purchased_at TIMESTAMP"
    )

    @property
    def _table(self) -> LayeredTable:
        return LayeredTable(self.spark, self.output, self.COLUMNS, self._match)

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        events = deliveries.filter(
            is_type(CART, PURCHASE) & all_not_null(*self.PAIR, "event_time")
        )
        events = events.select("delivery_id", "event_type", *self.PAIR, "event_time")
        return {"carts": build_layered_writer(events, self._table, self._match)}

    def read(self) -> DataFrame:
        carted_at = col("event_time").alias("carted_at")
        carts = self._table.read().filter(is_type(CART))
        return carts.select("delivery_id", *self.PAIR, carted_at, "purchased_at")

    def _match(self, events: DataFrame) -> DataFrame:
        carts = events.filter(is_type(CART)).drop("purchased_at")
        purchases = events.filter(is_type(PURCHASE)).select(
            "event_type", *self.PAIR, "event_time"
        )
        matched = with_first_match(
            carts,
            purchases,
            self.PAIR,
            "event_time",
            self.WITHIN_SECONDS,
            "purchased_at",
        )
        return matched.unionByName(purchases.distinct(), allowMissingColumns=True)
