"""Conversion funnels from product view to purchase.

Event order is derived from min and max timestamps, which are partially aggregated before the
shuffle. This avoids sorting each user's events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptrail import scratch
from shoptrail.functions.clock import DAY, seconds_between
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    count_event_type,
    is_type,
    all_not_null,
    valid_price,
)
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import apply_bloom_filter, lookup_join
from shoptrail.operators.ranking import with_running_totals
from shoptrail.operators.reshaping import with_ratios
from shoptrail.operators.skew import salted_lookup_join

FUNNEL_RATES = {
    "cart_rate": ("carted", "viewed"),
    "purchase_rate": ("purchased", "carted"),
}
FUNNEL_KEYS = ["user_session", "product_id"]


def _event_time_if_type(event_type: str) -> Column:
    return when(is_type(event_type), col("event_time"))


def _rank_category_codes(views: DataFrame) -> DataFrame:
    """Rank codes lexicographically, since ``min`` on strings would force a sort-based aggregate."""
    codes = (
        views.filter(all_not_null("category_code")).select("category_code").distinct()
    )
    ranks = with_running_totals(codes, [], ["category_code"], rank=lit(1))
    return scratch.materialize(ranks, "category-ranks")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count session-product pairs per category that were viewed, then carted, then purchased.

    A pair converts if it has a cart event between its first view and last purchase. The first and
    last cart timestamps usually determine this. Other cart events are only looked up in the
    ambiguous case where those two fall on opposite sides of the interval.
    """
    valid_events = events.filter(
        all_not_null(*FUNNEL_KEYS, "event_time") & is_type(VIEW, CART, PURCHASE)
    )
    ranks = _rank_category_codes(events.filter(is_type(VIEW)))
    start, end, first_cart, last_cart = map(
        col, ("start", "end", "first_cart", "last_cart")
    )
    is_converted = first_cart.between(start, end) | last_cart.between(start, end)
    is_ambiguous = (first_cart < start) & (start <= end) & (end < last_cart)
    initial_counts = scratch.materialize(
        lookup_join(valid_events, ranks, ["category_code"], "left")
        .groupBy(*FUNNEL_KEYS)
        .agg(
            F.min(when(is_type(VIEW), col("rank"))).alias("rank"),
            F.min(_event_time_if_type(VIEW)).alias("start"),
            F.max(_event_time_if_type(PURCHASE)).alias("end"),
            F.min(_event_time_if_type(CART)).alias("first_cart"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
        )
        .filter(all_not_null("start"))
        .groupBy(
            "rank", when(is_ambiguous, struct(*FUNNEL_KEYS, start, end)).alias("open")
        )
        .agg(
            count("*").alias("viewed"),
            count_if(last_cart >= start).alias("carted"),
            count_if(is_converted).alias("purchased"),
        ),
        "funnel-tallies",
    )
    ambiguous_pairs = initial_counts.filter(all_not_null("open")).select(
        "rank", "open.*"
    )
    carts = apply_bloom_filter(
        valid_events.filter(is_type(CART)), ambiguous_pairs, FUNNEL_KEYS
    )
    carts = scratch.materialize(
        carts.select(*FUNNEL_KEYS, "event_time").distinct(), "open-carts"
    )
    resolved_conversions = (
        salted_lookup_join(carts, ambiguous_pairs, FUNNEL_KEYS)
        .filter(col("event_time").between(start, end))
        .groupBy("rank")
        .agg(count_distinct(*FUNNEL_KEYS).alias("purchased"))
    )
    stages = ("viewed", "carted", "purchased")
    counts = initial_counts.unionByName(
        resolved_conversions, allowMissingColumns=True
    ).groupBy("rank")
    counts = counts.agg(*(F.sum(stage).alias(stage) for stage in stages))
    category_counts = counts.join(ranks, "rank", "left").select(
        "category_code", *stages
    )
    return with_ratios(category_counts, FUNNEL_RATES)


def find_abandoned_carts(events: DataFrame, idle_seconds: int = DAY) -> DataFrame:
    """Find items last carted at least ``idle_seconds`` before the data ends and not bought since."""
    last_cart = F.max(
        when(is_type(CART), struct("event_time", valid_price().alias("price")))
    )
    carted_at = col("last_cart.event_time")
    purchased_at = col("last_purchase")
    max_event_time = events.agg(F.max("event_time")).scalar()
    return (
        events.filter(
            is_type(CART, PURCHASE)
            & all_not_null("user_id", "product_id", "event_time")
        )
        .groupBy("user_id", "product_id")
        .agg(
            last_cart.alias("last_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
            count_event_type(CART),
        )
        .filter(purchased_at.isNull() | (purchased_at < carted_at))
        .filter(seconds_between(carted_at, max_event_time) >= idle_seconds)
        .select(
            "user_id",
            "product_id",
            carted_at.alias("last_cart_at"),
            "cart_count",
            col("last_cart.price").alias("cart_price"),
        )
    )


def views_before_purchase(events: DataFrame) -> DataFrame:
    """Compute views, viewing sessions and time to first purchase for each user and product."""
    join_keys = ["user_id", "product_id"]
    valid_events = events.filter(all_not_null(*join_keys, "event_time"))
    purchases = valid_events.filter(is_type(PURCHASE))
    first_purchases = scratch.materialize(
        purchases.groupBy(*join_keys).agg(F.min("event_time").alias("purchased_at")),
        "first-purchases",
    )
    views = apply_bloom_filter(
        valid_events.filter(is_type(VIEW)), first_purchases, join_keys
    )
    views = count_by(views, *join_keys, "event_time", "user_session", name="copies")
    prior_views = salted_lookup_join(
        scratch.materialize(views, "views"), first_purchases, join_keys
    ).filter(col("event_time") <= col("purchased_at"))

    def seconds_to_purchase(view_time: Column) -> Column:
        return floor(seconds_between(view_time, "purchased_at"))

    return (
        prior_views.unionByName(first_purchases, allowMissingColumns=True)
        .groupBy(*join_keys, "purchased_at")
        .agg(
            zeroifnull(F.sum("copies")).alias("view_count"),
            count_distinct("user_session").alias("session_count"),
            seconds_to_purchase(F.min("event_time")).alias("seconds_from_first_view"),
            seconds_to_purchase(F.max("event_time")).alias("seconds_from_last_view"),
        )
    )
