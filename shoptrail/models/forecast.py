"""Forecast daily event counts per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, sequence

from shoptrail import scratch
from shoptrail.functions.clock import (
    date_to_epoch_day,
    format_epoch_day,
    utc_day,
    iso_weekday,
)
from shoptrail.functions.events import all_not_null
from shoptrail.operators.counting import count_by
from shoptrail.operators.ranking import exact_medians

HALF_LIFE_DAYS = 14


def forecast_category_activity(
    events: DataFrame, cutoff: str, days: int = 7
) -> DataFrame:
    """Return forecast and actual event counts per category for ``days`` days from ``cutoff``.

    Per-category daily counts are noisy, so the forecast is top-down: the shop-wide median for the
    same weekday, which is robust to promotions and outages, times the category's share of events.
    Both use all earlier days, weighted by recency.
    """
    cutoff_day = date_to_epoch_day(cutoff)
    day = col("day")
    valid_events = events.filter(all_not_null("category_code", "event_time"))
    daily_counts = scratch.materialize(
        count_by(
            valid_events, "category_code", utc_day().alias("day"), name="actual_count"
        ),
        "daily-counts",
    )
    history = daily_counts.filter(day < cutoff_day)
    daily_totals = history.groupBy("day").agg(F.sum("actual_count").alias("total"))
    daily_totals = daily_totals.withColumn("weight", _recency_weight(history))
    # Also group every day under a null weekday, as a fallback for weekdays with no history.
    weekdays = explode(array(iso_weekday(day), lit(None))).alias("weekday")
    weekday_medians = exact_medians(
        daily_totals.select("*", weekdays), ["weekday"], "total", "level", "weight"
    )
    forecast_total = coalesce(
        "level", weekday_medians.filter(isnull("weekday")).select("level").scalar()
    )
    return (
        _compute_recency_weighted_shares(history)
        .withColumn("day", explode(sequence(cutoff_day, cutoff_day + days - 1)))
        .withColumn("weekday", iso_weekday(day))
        .join(weekday_medians, "weekday", "left")
        .join(daily_counts, ["category_code", "day"], "left")
        .select(
            "category_code",
            format_epoch_day(day).alias("event_date"),
            coalesce("actual_count", lit(0)).alias("actual_count"),
            (col("share") * forecast_total).alias("forecast_count"),
        )
    )


def _recency_weight(history: DataFrame) -> Column:
    age_days = history.agg(F.max("day")).scalar() - col("day")
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _compute_recency_weighted_shares(history: DataFrame) -> DataFrame:
    weighted_counts = history.withColumn(
        "weight", col("actual_count") * _recency_weight(history)
    )
    category_weights = weighted_counts.groupBy("category_code").agg(
        F.sum("weight").alias("weight")
    )
    share = col("weight") / category_weights.agg(F.sum("weight")).scalar()
    return category_weights.select("category_code", share.alias("share"))
