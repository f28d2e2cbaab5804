"""Detect distribution drift between incoming and stored events before they are merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, log2, try_divide, when, zeroifnull

from shoptrail import scratch
from shoptrail.functions.clock import format_epoch_day, utc_day
from shoptrail.functions.events import is_positive_finite, all_not_null
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join, with_group_totals

DRIFT_COLUMNS = ("event_type", "product_id", "category_code", "brand", "price")
PRICE_BUCKET_WIDTH = 10


def _count_by_bucket(events: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count rows per ``keys``, ``column_name`` and ``bucket``. Invalid prices share one bucket."""
    price = col("price")
    price_bucket = when(
        is_positive_finite("price"), price - price % PRICE_BUCKET_WIDTH
    ).when(all_not_null("price"), -1)
    string_columns = [col(column).cast("string") for column in DRIFT_COLUMNS]
    bucketed = events.withColumn("price", price_bucket).select(*keys, *string_columns)
    unpivoted = bucketed.unpivot(keys, DRIFT_COLUMNS, "column_name", "bucket")
    return scratch.materialize(
        count_by(unpivoted, *unpivoted.columns, name=name), "drift-buckets"
    )


def _kl_divergence_term(share: Column, mixture: Column) -> Column:
    return zeroifnull(share * log2(share / mixture))


def compute_feed_drift(stored_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Report unseen values, null rate and divergence from stored events per arrival day and column.

    The Jensen-Shannon divergence ranges from 0 for identical distributions to 1 for disjoint ones.
    Buckets missing from a day contribute half their baseline share, so they do not need to be
    joined to every day.
    """
    baseline_count = col("held")
    feed_count = col("seen")
    daily_total = col("row_count")
    baseline = _count_by_bucket(stored_events, name="held")
    daily_counts = _count_by_bucket(
        feed.withColumn("day", utc_day("received_at")), "day", name="seen"
    )
    daily_counts = with_group_totals(
        daily_counts, ["day", "column_name"], F.sum(feed_count).alias("row_count")
    )
    baseline_total = lit(stored_events.count())
    feed_share = feed_count / daily_total
    baseline_share = try_divide(zeroifnull(baseline_count), baseline_total)
    mixture = (feed_share + baseline_share) / 2
    missing_share = try_divide(
        baseline_total - zeroifnull(F.sum(baseline_count)), baseline_total
    )
    divergence = (
        F.sum(
            _kl_divergence_term(feed_share, mixture)
            + _kl_divergence_term(baseline_share, mixture)
        )
        + missing_share
    ) / 2
    report = (
        lookup_join(daily_counts, baseline, ["column_name", "bucket"], "left")
        .groupBy("day", "column_name", "row_count")
        .agg(
            F.sum(when(baseline_count.isNull(), feed_count).otherwise(0)).alias(
                "unseen_count"
            ),
            F.sum(when(isnull("bucket"), feed_share).otherwise(0)).alias("null_share"),
            divergence.alias("divergence"),
        )
    )
    return report.join(baseline.filter(isnull("bucket")), "column_name", "left").select(
        format_epoch_day("day").alias("received_date"),
        "column_name",
        "row_count",
        "unseen_count",
        "null_share",
        baseline_share.alias("stored_null_share"),
        "divergence",
    )
