"""The five standard analyses of the event table.

Each reads at most two columns, pushes filters down to the scan, and shuffles only partial counts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lit, row_number, struct, when

from shoptrail import scratch
from shoptrail.functions.clock import format_utc_date
from shoptrail.functions.events import PURCHASE, is_type, all_not_null
from shoptrail.operators.counting import count_by, count_by_day, order_by_count_desc
from shoptrail.operators.reshaping import union_all


@dataclass(frozen=True)
class Analysis:
    """A report that counts events by one key. Call it with the events to get the sorted result."""

    label: str
    key: str
    count_name: str
    uses: Callable[[], Column] = lambda: lit(True)
    limit: int | None = None

    @property
    def file_name(self) -> str:
        return f"0{self.label}.csv"

    def groups(self, events: DataFrame) -> DataFrame:
        """Return the event count per group, before sorting and limiting."""
        return count_by(events.filter(self.uses()), self.key, name=self.count_name)

    def group_of_event(self) -> Column:
        """Return the expression for an event's grouping key."""
        return col(self.key)

    def order(self) -> list[Column]:
        """Return the report's sort expressions."""
        return order_by_count_desc(self.count_name, self.key)

    def listed(self, group_counts: DataFrame) -> DataFrame:
        """Sort the group counts and apply the report's limit, if any."""
        report = group_counts.orderBy(*self.order())
        return report if self.limit is None else report.limit(self.limit)

    def __call__(self, events: DataFrame) -> DataFrame:
        return self.listed(self.groups(events))


class DailyAnalysis(Analysis):
    """A report that counts events by UTC day, sorted by date with nulls first."""

    def groups(self, events: DataFrame) -> DataFrame:
        return count_by_day(events.filter(self.uses()), "event_time", self.count_name)

    def group_of_event(self) -> Column:
        return format_utc_date()

    def order(self) -> list[Column]:
        return [asc_nulls_first(self.key)]


activity_distribution = Analysis("1_activity_distribution", "event_type", "event_count")

top_purchased_products = Analysis(
    "2_top_10_purchased_products",
    "product_id",
    "purchase_count",
    uses=lambda: is_type(PURCHASE),
    limit=10,
)

top_categories = Analysis(
    "3_top_categories",
    "category_code",
    "interaction_count",
    uses=lambda: all_not_null("category_code"),
    limit=15,
)

top_brands = Analysis(
    "4_top_brands",
    "brand",
    "interaction_count",
    uses=lambda: all_not_null("brand"),
    limit=15,
)

daily_purchase_trend = DailyAnalysis(
    "5_daily_purchase_trend",
    "event_date",
    "purchase_count",
    uses=lambda: is_type(PURCHASE),
)

ANALYSES = (
    activity_distribution,
    top_purchased_products,
    top_categories,
    top_brands,
    daily_purchase_trend,
)


def dataframe_reports(events: DataFrame) -> dict[Analysis, DataFrame]:
    """Build the five reports with the DataFrame API."""
    return {analysis: analysis(events) for analysis in ANALYSES}


def compute_reports_single_pass(events: DataFrame) -> dict[Analysis, DataFrame]:
    """Compute the five reports in one aggregation, for events that are expensive to recompute."""
    # Wrap each key in a struct to distinguish null keys from events the report filters out.
    keys = {
        a.key: when(a.uses(), struct(a.group_of_event().alias(a.key))) for a in ANALYSES
    }
    grouped = events.withColumns(keys).groupingSets([[key] for key in keys], *keys)
    counts = scratch.materialize(grouped.count(), "report-groups")
    return {
        analysis: analysis.listed(
            counts.filter(all_not_null(analysis.key)).select(
                f"{analysis.key}.*", col("count").alias(analysis.count_name)
            )
        )
        for analysis in ANALYSES
    }


def union_reports(reports: Mapping[Analysis, DataFrame]) -> DataFrame:
    """Union the reports into the columns ``analysis``, ``row_no``, ``item`` and ``item_count``."""
    return union_all(
        report.select(
            lit(analysis.label).alias("analysis"),
            row_number().over(Window.orderBy(*analysis.order())).alias("row_no"),
            col(analysis.key).cast("string").alias("item"),
            col(analysis.count_name).alias("item_count"),
        )
        for analysis, report in reports.items()
    )
