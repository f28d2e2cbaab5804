"""User activity, retention and customer value.

Per-user window partitions hold at most one row per day or week, however active the user is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from shoptrail import scratch
from shoptrail.functions.clock import MINUTE, format_epoch_day, start_of_week, utc_day
from shoptrail.functions.events import (
    PURCHASE,
    count_event_type,
    is_type,
    all_not_null,
    price_cents,
)
from shoptrail.operators.calendar import calendar
from shoptrail.operators.counting import row_count
from shoptrail.operators.ranking import with_rows_below
from shoptrail.operators.sequences import with_trailing_sums
from shoptrail.operators.skew import salted_lookup_join

# Broadcasting this many IDs uses about 50 MB per executor.
MOST_BROADCAST_CRAWLERS = 1_000_000


def count_rolling_active_users(
    events: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact daily counts of new users and of active users in each trailing window.

    A user is counted on their first active day in a window, i.e. when their previous active day
    falls before it. All windows can therefore be derived from user counts grouped by day and gap
    since the previous active day, without exploding each user into every window they appear in.
    """
    gap = col("gap")
    day_offset = col("days_later")
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    # Events with a null user_id add no users, but their dates still extend the date spine.
    users_by_gap = scratch.materialize(
        events.filter(all_not_null("event_time"))
        .select("user_id", utc_day().alias("day"))
        .distinct()
        .withColumn("gap", col("day") - previous_day)
        .groupBy("day", "gap")
        .agg(count("user_id").alias("users")),
        "returns",
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("users")))

    def is_first_in_window(window: int) -> Column:
        return (day_offset < window) & (gap.isNull() | (day_offset + gap >= window))

    counts = (
        users_by_gap.withColumn(
            "days_later", explode(sequence(lit(0), lit(max(windows) - 1)))
        )
        .groupBy((col("day") + day_offset).alias("day"))
        .agg(
            *(
                count_users_if(is_first_in_window(window)).alias(f"users_{window}d")
                for window in windows
            ),
            count_users_if(gap.isNull() & (day_offset == 0)).alias("new_users"),
        )
    )
    daily_counts = calendar(users_by_gap).join(counts, "day", "left").fillna(0)
    return daily_counts.withColumn("day", format_epoch_day("day")).withColumnRenamed(
        "day", "event_date"
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts based on first active week."""
    cohort, week = col("cohort"), col("week")
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(cohort))
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", start_of_week(utc_day()).alias("week"))
        .agg(bool_or(is_type(PURCHASE)).alias("bought"))
        .withColumn("cohort", F.min(week).over(Window.partitionBy("user_id")))
        .groupBy(cohort, week)
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .select(
            format_epoch_day(cohort).alias("cohort_week"),
            ((week - cohort) / 7).cast("int").alias("week_offset"),
            cohort_size.alias("cohort_size"),
            "active_users",
            "buyers",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_rfm_scores(events: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score buyers on recency, frequency and monetary value by the fraction ranked below them."""
    buyers = scratch.materialize(
        events.filter(is_type(PURCHASE) & all_not_null("user_id", "event_time"))
        .withColumn("day", utc_day())
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_day"),
            count_distinct("day").alias("purchase_days"),
            coalesce(F.sum(price_cents()), lit(0)).alias("spend_cents"),
        ),
        "buyers",
    )
    metrics = {
        "r_score": "last_day",
        "f_score": "purchase_days",
        "m_score": "spend_cents",
    }
    ranked = with_rows_below(
        buyers, **{score: col(name) for score, name in metrics.items()}
    )
    latest_day = buyers.agg(F.max("last_day")).scalar()
    buyer_count = row_count(buyers).scalar()
    return ranked.select(
        "user_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "purchase_days",
        "spend_cents",
        *(
            (1 + (num_buckets * col(score) / buyer_count).cast("int")).alias(score)
            for score in metrics
        ),
    )


def crawlers(events: DataFrame, events_per_minute: int = 20) -> DataFrame:
    """Compute each user's peak 60-second event count; flag non-buyers who reach the threshold."""
    counts = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", "event_time")
        .agg(count("*").alias("rows"), count_event_type(PURCHASE))
    )
    is_crawler = (col("peak_per_minute") >= events_per_minute) & (
        col("purchase_count") == 0
    )
    return (
        with_trailing_sums(
            counts, ["user_id"], "event_time", MINUTE, {"last_minute": "rows"}
        )
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.max("last_minute").alias("peak_per_minute"),
        )
        .withColumn("is_crawler", is_crawler)
    )


def exclude_crawlers(events: DataFrame) -> DataFrame:
    """Filter out crawler events. Events with a null ``user_id`` are retained."""
    flagged = scratch.materialize(crawlers(events).filter("is_crawler"), "crawlers")
    if flagged.count() <= MOST_BROADCAST_CRAWLERS:
        return events.join(broadcast(flagged), "user_id", "left_anti").select(
            *events.columns
        )
    return salted_lookup_join(events, flagged, ["user_id"], "left_anti")
