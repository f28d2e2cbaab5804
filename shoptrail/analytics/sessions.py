"""Session summaries, sessionization into visits, and navigation path analysis."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
)

from shoptrail import scratch
from shoptrail.functions.clock import MINUTE, time_bucket
from shoptrail.functions.events import (
    FUNNEL_STAGES,
    PURCHASE,
    VIEW,
    count_event_type,
    is_type,
    all_not_null,
    revenue,
    stage_counts,
)
from shoptrail.operators.counting import count_by, set_size
from shoptrail.operators.joins import with_shares
from shoptrail.operators.sequences import SLICE_SECONDS, count_transitions, merge_spans
from shoptrail.operators.skew import Transform, apply_with_skew_split

VISIT_GAP_SECONDS = 30 * MINUTE
VISIT_COUNT_COLUMNS = ("event_count", "purchase_count")


def _summary_aggregates(count_distinct: Callable[[str], Column]) -> list[Column]:
    return [
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("event_count"),
        *stage_counts(),
        count_distinct("product_id").alias("product_count"),
        count_distinct("user_id").alias("user_count"),
        revenue(),
    ]


def whole_summaries(events: DataFrame, *more: Column) -> DataFrame:
    """Summarize sessions that fit in a task, in one shuffle. ``more`` adds extra aggregates."""
    by_session = events.repartition("user_session").groupBy("user_session")
    return by_session.agg(*_summary_aggregates(set_size), *more)


def spread_summaries(events: DataFrame, *more: Column) -> DataFrame:
    """Summarize sessions of any size. Each distinct count shuffles an extra copy of every row."""
    return events.groupBy("user_session").agg(
        *_summary_aggregates(F.count_distinct), *more
    )


def summarize(
    events: DataFrame,
    ordinary: Transform = whole_summaries,
    hot: Transform = spread_summaries,
) -> DataFrame:
    """Return one row per session with its start and end times, event counts and revenue.

    To compute extra metrics in the same pass, supply transforms that extend the two defaults.
    """
    return apply_with_skew_split(
        events.filter(all_not_null("user_session")), ["user_session"], ordinary, hot
    )


def build_activity_spans(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate events into one span per user and ``gap_seconds`` time bucket.

    A bucket is too short to contain an inactivity gap, so a span never crosses visits.
    """
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", time_bucket("event_time", gap_seconds).alias("slice"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("event_count"),
            count_event_type(PURCHASE),
        )
        .drop("slice")
    )


def visits(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events into numbered visits, split at gaps over ``gap_seconds``."""
    spans = build_activity_spans(events, gap_seconds)
    merged_spans = merge_spans(spans, ["user_id"], gap_seconds, VISIT_COUNT_COLUMNS)
    return merged_spans.withColumnRenamed("span_no", "visit_no")


def _concat_route(order_column: str) -> Column:
    """Return an aggregate that joins ``route`` segments in order, collapsing adjacent repeats."""
    segments = sort_array(collect_list(struct(order_column, "route")))["route"]
    return regexp_replace(array_join(segments, ""), r"(.)\1+", "$1").alias("route")


def _build_routes(steps: DataFrame) -> DataFrame:
    return steps.groupBy("user_session").agg(_concat_route("event_time"))


def _build_routes_by_time_bucket(steps: DataFrame) -> DataFrame:
    """Build routes per time bucket first, to avoid collecting all of a session's events at once."""
    return (
        steps.distinct()
        .groupBy(
            "user_session", time_bucket("event_time", SLICE_SECONDS).alias("slice")
        )
        .agg(_concat_route("event_time"))
        .groupBy("user_session")
        .agg(_concat_route("slice"))
    )


def count_session_paths(events: DataFrame) -> DataFrame:
    """Count sessions per path, such as ``view>cart>purchase``, collapsing consecutive repeats.

    Paths are encoded as one digit per step and decoded to stage names only after aggregation.
    """
    stage_code = array_position(lit(list(FUNNEL_STAGES)), col("event_type")).cast(
        "string"
    )
    funnel_events = events.filter(
        is_type(*FUNNEL_STAGES) & all_not_null("user_session", "event_time")
    )
    steps = funnel_events.select(
        "user_session", "event_time", stage_code.alias("route")
    )
    routes = apply_with_skew_split(
        steps,
        ["user_session"],
        ordinary=_build_routes,
        hot=_build_routes_by_time_bucket,
    )
    counts = scratch.materialize(
        count_by(routes, "route", name="session_count"), "routes"
    )
    decoded_path = col("route")
    for code, stage in enumerate(FUNNEL_STAGES, start=1):
        decoded_path = replace(decoded_path, lit(str(code)), lit(f">{stage}"))
    total_sessions = counts.agg(F.sum("session_count")).scalar()
    return counts.select(
        substr(decoded_path, lit(2)).alias("event_path"),
        "session_count",
        (col("session_count") / total_sessions).alias("session_share"),
    )


def category_transitions(events: DataFrame) -> DataFrame:
    """Return counts and shares of category transitions between consecutive views in a session.

    ``to_category`` is null for a session's last view.
    """
    views = events.filter(
        is_type(VIEW) & all_not_null("user_session", "event_time", "category_code")
    )
    transitions = count_transitions(
        views, ["user_session"], "event_time", "category_code"
    )
    counts = transitions.toDF("from_category", "to_category", "move_count")
    return with_shares(counts, ["from_category"], move_share="move_count")
