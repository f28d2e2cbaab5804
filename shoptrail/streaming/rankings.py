"""Streaming jobs that maintain exact top-k rankings.

The state holds every item's count, and each batch emits only updated counts. Counts never
decrease, so an unchanged item outside the top k cannot enter it. Each batch therefore ranks only
the previous top k and the updated items, rather than the whole catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.clock import format_utc_date
from shoptrail.functions.events import all_not_null
from shoptrail.operators.counting import count_by, order_by_count_desc
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.plans import analyses
from shoptrail.sinks.tables import PartitionedTable
from shoptrail.streaming.job import StreamJob, build_upsert_writer

LEADERBOARD_ANALYSES = {
    "products": analyses.top_purchased_products,
    "categories": analyses.top_categories,
    "brands": analyses.top_brands,
}


class Leaderboards(StreamJob):
    """Maintain the standard reports' top products, categories and brands over the whole stream."""

    COLUMNS = "board STRING, row_no INT, item STRING, item_count BIGINT"

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.output, self.COLUMNS, partition="board"
        )

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        entries = deliveries.select(
            inline(array(*map(self._entry, LEADERBOARD_ANALYSES)))
        ).filter("counts")
        totals = count_by(entries, "board", "item", name="item_count")
        return {"boards": build_upsert_writer(totals, self._table, self._leaders)}

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _entry(board: str) -> Column:
        analysis = LEADERBOARD_ANALYSES[board]
        item = col(analysis.key).cast("string").alias("item")
        return struct(lit(board).alias("board"), item, analysis.uses().alias("counts"))

    @staticmethod
    def _leaders(totals: DataFrame) -> DataFrame:
        board = col("board")
        latest_totals = totals.groupBy(board, "item").agg(
            F.max("item_count").alias("item_count")
        )
        product_id = when(board == "products", col("item").try_cast("long"))
        order = [desc("item_count"), product_id.asc_nulls_first(), asc("item")]
        limits = {
            name: analysis.limit for name, analysis in LEADERBOARD_ANALYSES.items()
        }
        max_rank = coalesce(
            *(when(board == name, limit) for name, limit in limits.items())
        )
        ranked = top_k_per_group(latest_totals, ["board"], order, max(limits.values()))
        return ranked.filter(col("row_no") <= max_rank)


class TrendingProducts(StreamJob):
    """Maintain the top products by interactions in six-hour event-time windows sliding hourly."""

    LENGTH, SLIDE, PLACES = "6 hours", "1 hour", 10
    COLUMNS = (
        "window_start TIMESTAMP, row_no INT, product_id BIGINT, interaction_count BIGINT, "
        "event_date STRING"
    )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.output, self.COLUMNS)

    def writers(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        events = deliveries.filter(all_not_null("product_id", "event_time"))
        window = F.window("event_time", self.LENGTH, self.SLIDE)
        totals = count_by(
            events, window, "product_id", name="interaction_count"
        ).select(
            col("window.start").alias("window_start"),
            "product_id",
            "interaction_count",
            format_utc_date("window.start").alias("event_date"),
        )
        return {"windows": build_upsert_writer(totals, self._table, self._leaders)}

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")

    def _leaders(self, totals: DataFrame) -> DataFrame:
        latest_totals = totals.groupBy("window_start", "product_id", "event_date").agg(
            F.max("interaction_count").alias("interaction_count")
        )
        order = order_by_count_desc("interaction_count", "product_id")
        return top_k_per_group(latest_totals, ["window_start"], order, self.PLACES)
