"""Data quality reports for the stored events and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from shoptrail import scratch
from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    format_epoch_day,
    parse_utc_time,
    seconds_between,
    utc_day,
)
from shoptrail.functions.events import (
    PURCHASE,
    count_event_type,
    is_positive_finite,
    all_not_null,
)
from shoptrail.operators.counting import count_by, most_common
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import exact_medians
from shoptrail.operators.reshaping import union_all
from shoptrail.schema import EVENT_COLUMNS

PRODUCT_ATTRIBUTES = ("category_id", "category_code", "brand")


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    row_count = col("rows")
    is_null = isnull("value")
    metrics = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(is_null, row_count)),
        "distinct_count": count("value"),
        "top_value_count": F.max(when(~is_null, row_count)),
    }
    return count_by(df, col(column).alias("value"), name="rows").agg(
        lit(column).alias("column_name"),
        *(coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency.

    Each column is scanned separately and aggregated in its native type, so the full profile reads
    the table's data only once.
    """
    return union_all(_profile_column(df, column) for column in df.columns)


def find_price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find prices at least ``factor`` times above or below their product's ``usual_price``.

    ``usual_price`` is the median over the product's events, which is robust to misplaced decimal
    points. Purchases at outlier prices are counted because they distort revenue.
    """
    price_counts = scratch.materialize(
        events.filter(all_not_null("product_id") & is_positive_finite("price"))
        .groupBy("product_id", "price")
        .agg(count("*").alias("event_count"), count_event_type(PURCHASE)),
        "prices",
    )
    medians = exact_medians(
        price_counts, ["product_id"], "price", "usual_price", weight="event_count"
    )
    price = col("price")
    median_price = col("usual_price")
    is_outlier = (price >= median_price * factor) | (price * factor <= median_price)
    return lookup_join(price_counts, medians, ["product_id"]).filter(is_outlier)


def find_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Find each product and ``attribute`` with conflicting non-null values across events.

    ``usual_value`` is the most frequent value as a string, and ``other_rows`` counts the events
    with a different value.
    """
    product_events = events.filter(all_not_null("product_id"))
    string_columns = [
        col(name).cast("string").alias(name) for name in PRODUCT_ATTRIBUTES
    ]
    return (
        count_by(product_events, "product_id", *PRODUCT_ATTRIBUTES, name="rows")
        .unpivot(["product_id", "rows"], string_columns, "attribute", "value")
        .filter(all_not_null("value"))
        .groupBy("product_id", "attribute", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("product_id", "attribute")
        .agg(
            count("*").alias("value_count"),
            most_common("value", "rows").alias("usual_value"),
            (F.sum("rows") - F.max("rows")).alias("other_rows"),
        )
        .filter(col("value_count") > 1)
    )


def _aggregate_delays_by_bucket(deliveries: DataFrame) -> DataFrame:
    delay = col("delay")
    delay_bucket = (
        when(delay.isNull(), "untimed")
        .when(delay < 0, "early")
        .when(delay < MINUTE, "under_1m")
        .when(delay < HOUR, "under_1h")
        .when(delay < DAY, "under_1d")
        .otherwise("day_or_more")
    )
    event_time = parse_utc_time(col("event_time"))
    return (
        deliveries.withColumn("delay", seconds_between(event_time, "received_at"))
        .groupBy(utc_day("received_at").alias("day"), delay_bucket.alias("band"))
        .agg(
            count("*").alias("delivery_count"), F.max(delay).alias("max_delay_seconds")
        )
    )


def compute_feed_lateness(feed: DataFrame) -> DataFrame:
    """Report delivery count, duplicate count and maximum delay per arrival day and delay bucket.

    Duplicates are counted as total deliveries minus first deliveries, which avoids sorting each
    event's deliveries.
    """
    first_deliveries = feed.groupBy(*EVENT_COLUMNS).agg(
        F.min("received_at").alias("received_at")
    )
    first_delivery_counts = _aggregate_delays_by_bucket(first_deliveries).select(
        "day", "band", col("delivery_count").alias("first_count")
    )
    duplicate_count = col("delivery_count") - coalesce("first_count", lit(0))
    return (
        _aggregate_delays_by_bucket(feed)
        .join(first_delivery_counts, ["day", "band"], "left")
        .select(
            format_epoch_day("day").alias("received_date"),
            "band",
            "delivery_count",
            duplicate_count.alias("repeat_count"),
            "max_delay_seconds",
        )
    )
