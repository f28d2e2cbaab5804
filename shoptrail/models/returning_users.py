"""Predict which existing users will return in the next week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, when

from shoptrail import scratch
from shoptrail.functions.clock import (
    DAY,
    date_to_epoch_day,
    start_of_day,
    seconds_between,
    utc_day,
)
from shoptrail.functions.events import all_not_null
from shoptrail.models.logistic import fit_logistic_regression

HORIZON_DAYS = 7
FEATURES = ("days_away", "days_known", "days_per_week")


def predict_returning_users(events: DataFrame, cutoff: str) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within a week of it.

    The model is trained on a snapshot from one week earlier, whose labels are fully observed by
    the cutoff. ``came_back`` is the ground-truth label, included for evaluation.
    """
    active_days = scratch.materialize(
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", utc_day().alias("day"))
        .agg(F.max("event_time").alias("last_seen")),
        "active-days",
    )
    training_snapshot = _build_user_snapshot(
        active_days, date_to_epoch_day(cutoff) - HORIZON_DAYS
    )
    with scratch.materialized(training_snapshot, "examples") as train_df:
        probability = fit_logistic_regression(
            train_df, [log1p(name) for name in FEATURES], "came_back"
        )
    return _build_user_snapshot(active_days, date_to_epoch_day(cutoff)).select(
        "user_id", "last_seen", "came_back", probability.alias("probability")
    )


def _build_user_snapshot(active_days: DataFrame, as_of_day: Column) -> DataFrame:
    """Build each user's features as of the start of ``as_of_day``, plus the ``came_back`` label."""
    day = col("day")
    # Use a rate rather than a count so the feature is comparable with the shorter training history.
    weeks_observed = (as_of_day - active_days.agg(F.min(day)).scalar()) / 7
    return (
        active_days.groupBy("user_id")
        .agg(
            F.max(when(day < as_of_day, col("last_seen"))).alias("last_seen"),
            (as_of_day - F.min(day)).alias("days_known"),
            count_if(day < as_of_day).alias("days_active"),
            bool_or(day.between(as_of_day, as_of_day + HORIZON_DAYS - 1)).alias(
                "came_back"
            ),
        )
        .filter(all_not_null("last_seen"))
        .withColumn(
            "days_away", seconds_between("last_seen", start_of_day(as_of_day)) / DAY
        )
        .withColumn("days_per_week", col("days_active") / weeks_observed)
    )
