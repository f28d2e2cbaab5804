"""Predict at add-to-cart time whether the product will be purchased within a day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, log, log1p, when, zeroifnull

from shoptrail import scratch
from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_to_epoch_day,
    start_of_day,
    time_bucket,
)
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    count_event_type,
    is_type,
    all_not_null,
    valid_price,
)
from shoptrail.models.logistic import fit_logistic_regression
from shoptrail.operators.sequences import with_first_match, with_trailing_sums
from shoptrail.operators.skew import apply_with_skew_split
from shoptrail.operators.tasks import use_small_partitions

RECENT_SECONDS = 30 * MINUTE
PAIR = ("user_id", "product_id")
HISTORY_EVENT_TYPES = {
    "past_views": VIEW,
    "past_carts": CART,
    "past_purchases": PURCHASE,
}


def predict_cart_purchase(events: DataFrame, cutoff: str) -> DataFrame:
    """Score cart events on or after the ``cutoff`` date with a model trained on earlier ones.

    Features use the price and the user's strictly earlier activity. Training only includes cart
    events whose one-day label window ends before the cutoff.
    """
    with use_small_partitions(events.sparkSession, events.count()):
        examples = scratch.materialize(
            _build_examples(events.filter(all_not_null(*PAIR, "event_time"))),
            "cart-cases",
        )
    event_time = col("event_time")
    cutoff_day = date_to_epoch_day(cutoff)
    training_examples = examples.filter(event_time < start_of_day(cutoff_day - 1))
    probability = fit_logistic_regression(
        training_examples, _build_features(), "purchased"
    )
    return examples.filter(event_time >= start_of_day(cutoff_day)).select(
        *PAIR,
        event_time.alias("carted_at"),
        "purchased",
        probability.alias("probability"),
    )


def _build_features() -> list[Column]:
    count_columns = (
        "user_views",
        "user_carts",
        "pair_views",
        "pair_carts",
        *HISTORY_EVENT_TYPES,
    )
    return [
        zeroifnull(log("price")),
        isnull("price").cast("double"),
        *map(log1p, count_columns),
    ]


def _build_examples(events: DataFrame) -> DataFrame:
    """Build one example per user, product and add-to-cart time, with its label and features."""
    browsing = events.filter(is_type(VIEW, CART))
    purchases = events.filter(is_type(PURCHASE))
    cart_features = apply_with_skew_split(
        browsing,
        ["user_id"],
        ordinary=lambda df: _carts(df.repartition("user_id")),
        hot=_carts,
    )
    carts = scratch.materialize(cart_features, "carts")
    return (
        with_first_match(carts, purchases, PAIR, "event_time", DAY, "purchased_at")
        .withColumns(
            {
                "purchased": all_not_null("purchased_at"),
                "hour": time_bucket("event_time", HOUR),
            }
        )
        .join(_aggregate_user_history(events), ["user_id", "hour"])
    )


def _carts(browsing: DataFrame) -> DataFrame:
    """Return distinct cart events with trailing view and cart counts per user and user-product."""
    activity = browsing.groupBy(*PAIR, "event_time").agg(
        count_event_type(VIEW),
        count_event_type(CART),
        F.max(when(is_type(CART), valid_price())).alias("price"),
    )
    for scope, keys in (("pair", PAIR), ("user", ["user_id"])):
        sum_columns = {f"{scope}_views": "view_count", f"{scope}_carts": "cart_count"}
        activity = with_trailing_sums(
            activity, keys, "event_time", RECENT_SECONDS, sum_columns, include_now=False
        )
    return activity.filter(col("cart_count") > 0)


def _aggregate_user_history(events: DataFrame) -> DataFrame:
    """For each user and hour, count the views, carts and purchases in all earlier hours."""
    user_window = Window.partitionBy("user_id").orderBy("hour")
    return (
        events.groupBy("user_id", time_bucket("event_time", HOUR).alias("hour"))
        .agg(
            *(
                count_event_type(event_type).alias(name)
                for name, event_type in HISTORY_EVENT_TYPES.items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(user_window) - col(name)
                for name in HISTORY_EVENT_TYPES
            }
        )
    )
