"""Markov chain attribution of purchases to categories, based on removal effects.

Removing a category loses the paths that reach it and would have converted. Given the chain's
fundamental matrix ``N`` of expected visits, their probability is
``N[start, c] / N[c, c] * N[c, buy]``. One matrix inversion therefore yields all removal effects,
without rebuilding the chain for each category.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    substr,
    try_divide,
    when,
)

from shoptrail import scratch
from shoptrail.functions.events import PURCHASE, VIEW, is_type, all_not_null
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.matrices import invert
from shoptrail.operators.sequences import with_next
from shoptrail.operators.skew import apply_with_skew_split

# The prefix distinguishes category states from the special states and sorts them before BUY.
CATEGORY_PREFIX = "at "
START, BUY, LEAVE = "start", "buy", "leave"

SESSION_KEYS = ["user_session"]
ORDER_COLUMNS = ["event_time", "src"]


def compute_removal_attribution(events: DataFrame) -> DataFrame:
    """Return each category's session count, removal effect and share of attribution credit."""
    transitions = scratch.materialize(_count_transitions(events), "chain-steps")
    effects = scratch.materialize(
        _compute_removal_effects(invert(_build_markov_system(transitions))),
        "removal-effects",
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    session_counts = transitions.groupBy(col("src").alias("state")).agg(
        F.sum("sessions").alias("sessions")
    )
    return session_counts.join(effects, "state").select(
        substr("state", lit(len(CATEGORY_PREFIX) + 1)).alias("category_code"),
        col("sessions").alias("session_count"),
        "removal_effect",
        try_divide("removal_effect", total_effect).alias("credit_share"),
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count ``src`` to ``dst`` transitions (``steps``) up to each session's first purchase.

    Summing ``sessions`` over ``dst`` gives the number of distinct sessions that visit ``src``.
    """
    is_touchpoint = is_type(PURCHASE) | (is_type(VIEW) & all_not_null("category_code"))
    category_state = concat(lit(CATEGORY_PREFIX), "category_code")
    state = when(is_type(PURCHASE), BUY).otherwise(category_state)
    touchpoints = events.filter(
        is_touchpoint & all_not_null(*SESSION_KEYS, "event_time")
    )
    session_states = touchpoints.select(*SESSION_KEYS, "event_time", state.alias("src"))
    return (
        apply_with_skew_split(
            session_states,
            SESSION_KEYS,
            ordinary=_build_transitions_by_window,
            hot=_build_transitions_by_time_bucket,
        )
        .filter(col("src") != BUY)
        .groupBy("src", coalesce("dst", lit(LEAVE)).alias("dst"))
        .agg(count_if("is_step").alias("steps"), count_if("is_new").alias("sessions"))
    )


def _build_transitions_by_window(stops: DataFrame) -> DataFrame:
    """Return one row per transition. ``is_new`` flags a session's first transition from ``src``."""
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy(*ORDER_COLUMNS)
    cumulative_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new = (
        row_number().over(
            Window.partitionBy(*SESSION_KEYS, "src").orderBy(*ORDER_COLUMNS)
        )
        == 1
    )
    return (
        stops.withColumn("dst", lead("src").over(session_window))
        .withColumn("has_bought", bool_or(col("src") == BUY).over(cumulative_window))
        .filter(~col("has_bought"))
        .select("src", "dst", lit(True).alias("is_step"), is_new.alias("is_new"))
    )


def _build_transitions_by_time_bucket(stops: DataFrame) -> DataFrame:
    """Build transitions for sessions of any size, emitting ``is_new`` flags as separate rows."""
    purchases = stops.filter(col("src") == BUY)
    first_purchases = purchases.groupBy(*SESSION_KEYS).agg(
        F.min("event_time").alias("bought_at")
    )
    is_on_path = isnull("bought_at") | (col("event_time") <= col("bought_at"))
    path_states = lookup_join(
        stops.distinct(), first_purchases, SESSION_KEYS, "left"
    ).filter(is_on_path)
    transitions = with_next(
        path_states, SESSION_KEYS, ORDER_COLUMNS, dst="src"
    ).withColumn("is_step", lit(True))
    visited_states = (
        path_states.select(*SESSION_KEYS, "src")
        .distinct()
        .withColumn("is_new", lit(True))
    )
    combined = transitions.unionByName(visited_states, allowMissingColumns=True)
    return combined.select("src", "dst", "is_step", "is_new")


def _build_markov_system(transitions: DataFrame) -> DataFrame:
    """Build ``I - P`` for transition matrix ``P``, with rows scaled from probabilities to counts.

    Scaling a row scales a column of the inverse, which cancels out in the removal effect. The
    number of paths starting in a category is its outgoing minus its incoming transition count.
    """

    def make_entry(row: Column, column: Column, value: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"), value.alias("value"))

    src = col("src")
    dst = col("dst")
    count = col("steps").cast("double")
    start = lit(START)
    incoming_count = when(dst.isin(BUY, LEAVE), 0.0).otherwise(count)
    entries = [
        make_entry(src, src, count),
        make_entry(src, dst, -count),
        make_entry(start, src, -count),
        make_entry(start, dst, incoming_count),
    ]
    identity_entries = [
        make_entry(lit(state), lit(state), lit(1.0)) for state in (START, BUY, LEAVE)
    ]
    return (
        transitions.select(inline(array(*entries)))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .unionByName(transitions.sparkSession.tvf.inline(array(*identity_entries)))
    )


def _compute_removal_effects(visit_matrix: DataFrame) -> DataFrame:
    """Return the share of purchases passing through each category ``state``.

    The share is null if there are no purchases at all.
    """
    row, column = col("row"), col("column")

    def sum_visits(condition: Column) -> Column:
        return F.sum(when(condition, col("value")).otherwise(0.0))

    total_purchases = visit_matrix.agg(
        sum_visits((row == START) & (column == BUY))
    ).scalar()
    lost_purchases = (
        sum_visits(row == START) / sum_visits(row == column) * sum_visits(column == BUY)
    )
    return (
        visit_matrix.groupBy(when(row == START, column).otherwise(row).alias("state"))
        .agg(greatest(lost_purchases, lit(0.0)).alias("lost"))
        .filter(col("state").startswith(CATEGORY_PREFIX))
        .select("state", try_divide("lost", total_purchases).alias("removal_effect"))
    )
