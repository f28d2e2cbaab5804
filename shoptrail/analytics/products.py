"""Product-level sales, conversion and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lag, lit, when

from shoptrail import scratch
from shoptrail.functions.clock import date_to_epoch_day, start_of_day
from shoptrail.functions.events import (
    CART,
    FUNNEL_STAGES,
    PURCHASE,
    VIEW,
    has_booked_price,
    is_positive_finite,
    is_type,
    all_not_null,
    price_cents,
)
from shoptrail.operators.counting import count_by, order_by_count_desc
from shoptrail.operators.ranking import with_ranks, with_running_totals
from shoptrail.operators.reshaping import with_ratios
from shoptrail.operators.sequences import with_previous
from shoptrail.operators.skew import apply_with_skew_split

AUDIENCE_EVENT_TYPES = {"viewers": VIEW, "carters": CART, "buyers": PURCHASE}
AUDIENCE_RATIOS = {
    "carters_per_viewer": ("carters", "viewers"),
    "buyers_per_carter": ("buyers", "carters"),
    "buyers_per_viewer": ("buyers", "viewers"),
}


def compute_conversion_ratios(events: DataFrame) -> DataFrame:
    """Count the distinct users who view, cart and buy each product, with conversion ratios."""
    user_counts = (
        events.filter(is_type(*FUNNEL_STAGES) & all_not_null("product_id", "user_id"))
        .groupBy("product_id", "user_id")
        .agg(
            *(
                bool_or(is_type(stage)).alias(name)
                for name, stage in AUDIENCE_EVENT_TYPES.items()
            )
        )
        .groupBy("product_id")
        .agg(*(count_if(name).alias(name) for name in AUDIENCE_EVENT_TYPES))
    )
    return with_ratios(user_counts, AUDIENCE_RATIOS)


def compare_week_over_week(
    historical: DataFrame, incoming: DataFrame, week_start: str
) -> DataFrame:
    """Compare purchases and ranks in the incoming week from ``week_start`` with the prior week."""

    def count_weekly_purchases(
        events: DataFrame, day_offset: int, name: str
    ) -> DataFrame:
        first_day = date_to_epoch_day(week_start) + day_offset
        event_time = col("event_time")
        in_week = (event_time >= start_of_day(first_day)) & (
            event_time < start_of_day(first_day + 7)
        )
        purchases = events.filter(
            is_type(PURCHASE) & all_not_null("product_id") & in_week
        )
        return count_by(purchases, "product_id", name=name)

    previous = count_weekly_purchases(historical, -7, "purchases_before")
    current = count_weekly_purchases(incoming, 0, "purchases_after")
    counts = scratch.materialize(
        previous.join(current, "product_id", "full"), "two-weeks"
    )
    ranked = with_ranks(
        counts, rank_before="purchases_before", rank_after="purchases_after"
    )
    return with_ratios(
        ranked, {"growth_ratio": ("purchases_after", "purchases_before")}
    )


def classify_by_revenue(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of higher-ranked products."""
    revenues = (
        events.filter(
            is_type(PURCHASE) & all_not_null("product_id") & has_booked_price()
        )
        .groupBy("product_id")
        .agg(F.sum(price_cents()).alias("revenue_cents"))
    )
    order = order_by_count_desc("revenue_cents", "product_id")
    revenue_cents = col("revenue_cents")
    ranked = with_running_totals(
        revenues, [], order, row_no=lit(1), through=revenue_cents
    )
    # Use decimals to keep the comparison exact for products on a class boundary.
    preceding_revenue = (col("through") - revenue_cents).cast("decimal(30, 0)")
    total_revenue = col("through_total").cast("decimal(30, 0)")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        revenue_cents,
        "row_no",
        (col("through") / col("through_total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _find_price_changes(events: DataFrame) -> DataFrame:
    """Find timestamps where a product's highest price differs from that at its previous one."""

    def select_valid_prices(df: DataFrame) -> DataFrame:
        valid_events = df.filter(
            all_not_null("event_time") & is_positive_finite("price")
        )
        return valid_events.select(
            "product_id", col("event_time").alias("valid_from"), "price"
        )

    def detect_changes(prices: DataFrame, sliced: bool) -> DataFrame:
        return (
            with_previous(
                prices, ["product_id"], ["valid_from"], sliced, price_before="price"
            )
            .filter(~col("price").eqNullSafe(col("price_before")))
            .select("product_id", "valid_from", "price")
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        # Unlike a groupBy on timestamp, this shares its shuffle and sort with the next window.
        price_window = Window.partitionBy("product_id").orderBy(
            "valid_from", desc("price")
        )
        is_highest = ~col("valid_from").eqNullSafe(lag("valid_from").over(price_window))
        prices = (
            select_valid_prices(df)
            .withColumn("is_highest", is_highest)
            .filter("is_highest")
        )
        return detect_changes(prices, sliced=False)

    def process_hot_keys(df: DataFrame) -> DataFrame:
        prices = (
            select_valid_prices(df)
            .groupBy("product_id", "valid_from")
            .agg(F.max("price").alias("price"))
        )
        return detect_changes(prices, sliced=True)

    product_events = events.filter(all_not_null("product_id"))
    return apply_with_skew_split(
        product_events,
        ["product_id"],
        ordinary=process_regular_keys,
        hot=process_hot_keys,
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with version numbers and validity intervals.

    Conflicts at a timestamp resolve to the highest price. The latest version's ``valid_to`` is null.
    """
    # Materialize the changes so that sampling for range partitioning does not recompute them.
    with scratch.materialized(_find_price_changes(events), "price-changes") as changes:
        versions = with_running_totals(
            changes, ["product_id"], ["valid_from"], version_no=lit(1)
        )
    end_times = versions.select(
        "product_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["product_id", "version_no"], "left").select(
        "product_id", "version_no", "price", "valid_from", "valid_to"
    )
