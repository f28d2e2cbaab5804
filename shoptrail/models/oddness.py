"""Compute session anomaly scores to detect scraping, fraud and tracking errors."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    log1p,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail import schema, scratch
from shoptrail.analytics.sessions import spread_summaries, summarize, whole_summaries
from shoptrail.functions.clock import MINUTE, seconds_between
from shoptrail.functions.events import PURCHASE, is_type, all_not_null
from shoptrail.operators.counting import count_by, set_size
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.operators.tasks import use_small_partitions

# Each log-scale bin is about 10% wide. The range of a double spans at most 7,100 bins.
BINS_PER_LOG_UNIT = 10
BEHAVIOR_COLUMNS = ("copies", "buyers", "categories", "obscurity")


def _build_anomaly_features() -> dict[str, Column]:
    """Return session feature expressions by name. Higher values are more suspicious."""
    seconds = coalesce(seconds_between("started_at", "ended_at"), lit(0.0))
    events = col("event_count")
    carts = col("cart_count")
    products = col("product_count")
    return {
        "many_products": products,
        "fast_pace": events / (1 + seconds / MINUTE),
        "long_duration": seconds,
        "repetitive": events / greatest("product_count", lit(1)),
        "several_accounts": col("user_count"),
        "high_revenue": col("revenue"),
        "carts_without_views": greatest(carts - col("view_count"), lit(0)),
        "purchases_without_carts": greatest(col("purchase_count") - carts, lit(0)),
        "several_buyers": col("buyers"),
        # Weight counts by their rates so that long or very short sessions aren't flagged by chance.
        "copied_rows": col("copies") * (col("copies") / events),
        "catalog_paging": products
        / greatest("categories", lit(1))
        * (products / events),
        "obscure_products": greatest(try_divide("obscurity", sqrt(products)), lit(0.0)),
    }


def _build_behavior_aggregates(
    count_distinct: Callable[[Column], Column],
) -> list[Column]:
    """Build aggregates counting a session's duplicate rows (``copies``) and distinct ``buyers``."""
    # xxhash64 skips nulls, so repeat product_id to avoid colliding with an equal category ID.
    row_hash = xxhash64(*schema.EVENT_COLUMNS, "product_id")
    return [
        (count("*") - count_distinct(row_hash)).alias("copies"),
        count_distinct(when(is_type(PURCHASE), col("user_id"))).alias("buyers"),
    ]


def _summarize_regular_sessions(events: DataFrame, more: list[Column]) -> DataFrame:
    """Summarize sessions with behavior metrics, distinct ``products`` and a ``categories`` count.

    A product with several categories is counted under its highest category ID.
    """
    seen = col("seen")

    def is_first_occurrence(item: Column, index: Column) -> Column:
        return (index == 0) | ~item.product_id.eqNullSafe(
            get(seen, index - 1).product_id
        )

    items = sort_array(collect_list(struct("product_id", "category_id")), asc=False)
    return (
        whole_summaries(
            events, *_build_behavior_aggregates(set_size), *more, items.alias("seen")
        )
        .withColumn("seen", F.filter(seen, is_first_occurrence))
        .withColumn("categories", size(array_distinct(array_compact(seen.category_id))))
        .withColumn("products", array_compact(seen.product_id))
        .drop("seen")
    )


def _summarize_skewed_sessions(events: DataFrame, more: list[Column]) -> DataFrame:
    """Skew-safe variant of :func:`_summarize_regular_sessions` that leaves ``products`` null."""
    category_counts = (
        events.groupBy("user_session", "product_id")
        .agg(F.max("category_id").alias("category_id"))
        .groupBy("user_session")
        .agg(F.count_distinct("category_id").alias("categories"))
    )
    return (
        spread_summaries(events, *_build_behavior_aggregates(F.count_distinct), *more)
        .join(category_counts, "user_session")
        .withColumn("products", lit(None).cast("array<bigint>"))
    )


def _get_session_products(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct session-product pairs, falling back to ``events`` if ``products`` is null."""
    regular_pairs = sessions.select(
        "user_session", explode("products").alias("product_id")
    )
    skewed_sessions = sessions.filter(isnull("products")).select("user_session")
    skewed_sessions = scratch.materialize(skewed_sessions, "large-sessions")
    if skewed_sessions.isEmpty():
        return regular_pairs
    pairs = (
        events.filter(all_not_null("product_id"))
        .select(*regular_pairs.columns)
        .distinct()
    )
    skewed_pairs = scratch.materialize(
        pairs.join(skewed_sessions, "user_session", "left_semi"), "visits"
    )
    return regular_pairs.unionByName(skewed_pairs)


def _compute_obscurity(visits: DataFrame) -> DataFrame:
    """Sum product ``obscurity`` per session.

    Real users favor popular products, while bots crawl listings regardless of popularity. A
    product's obscurity is the visit-weighted mean log session count minus its own log count.
    """
    reach = scratch.materialize(
        count_by(visits, "product_id", name="reach"), "product-reach"
    )
    mean_log_reach = reach.agg(
        F.sum(col("reach") * log("reach")) / F.sum("reach")
    ).scalar()
    return (
        salted_lookup_join(visits, reach, ["product_id"], fact_count=reach.count())
        .withColumn("obscurity", mean_log_reach - log("reach"))
        .groupBy("user_session")
        .agg(F.sum("obscurity").alias("obscurity"))
    )


def _build_session_profiles(events: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return one row per session with its ``flags`` and the inputs to the anomaly features."""
    flag_aggs = [bool_or(flag).alias(flag) for flag in flags]
    regular_fn = partial(_summarize_regular_sessions, more=flag_aggs)
    skewed_fn = partial(_summarize_skewed_sessions, more=flag_aggs)
    with use_small_partitions(events.sparkSession, events.count()):
        sessions = summarize(events, regular_fn, skewed_fn)
        with scratch.materialized(sessions, "session-habits") as sessions:
            obscurity = _compute_obscurity(_get_session_products(sessions, events))
            profiles = sessions.drop("products").join(obscurity, "user_session", "left")
            return scratch.materialize(profiles, "sessions")


def score_sessions(
    events: DataFrame, tail_threshold: float = 0.001, flags: Sequence[str] = ()
) -> DataFrame:
    """Return session summaries with ``oddness``, ``rarest_trait`` and ``is_unusual``.

    The baseline is each feature's empirical distribution over all sessions. A feature's tail
    probability is the fraction of sessions in the same bin or higher, and its surprisal is the
    negative log of that (Li et al., "ECOD", 2022). The anomaly score, ``oddness``, is the surprisal
    of the harmonic mean of the tail probabilities (Wilson, "The harmonic mean p-value", 2019);
    summing surprisals would count session length once per feature correlated with it. A session
    is unusual if any feature's tail probability is at most ``tail_threshold``.

    ``flags`` names boolean event columns. A flag is true for a session if it is true for any of
    its events. Flags do not affect the score.
    """
    sessions = _build_session_profiles(events, flags)
    feature_bins = {
        name: struct(
            lit(name).alias("trait"),
            ceil(BINS_PER_LOG_UNIT * log1p(value)).alias("level"),
        )
        for name, value in _build_anomaly_features().items()
    }
    surprisals = scratch.materialize(
        _compute_surprisal(sessions, list(feature_bins.values())), "surprises"
    )
    scored = sessions
    for name, feature_bin in feature_bins.items():
        lookup_df = surprisals.filter(col("trait") == name).select("level", "surprise")
        join_condition = feature_bin["level"] == col("level")
        scored = scored.join(
            broadcast(lookup_df.toDF("level", name)), join_condition
        ).drop("level")
    max_surprisal = greatest(*feature_bins)
    rarest_feature = coalesce(
        *(when(col(name) == max_surprisal, name) for name in feature_bins)
    )
    return scored.select(
        *sessions.drop(*BEHAVIOR_COLUMNS, *flags).columns,
        log(sum(map(exp, feature_bins)) / len(feature_bins)).alias("oddness"),
        when(max_surprisal > 0, rarest_feature).alias("rarest_trait"),
        (exp(-max_surprisal) <= tail_threshold).alias("is_unusual"),
        *flags,
    )


def _compute_surprisal(sessions: DataFrame, feature_bins: list[Column]) -> DataFrame:
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("sessions").over(feature_window.orderBy(desc("level")))
    histogram = count_by(
        sessions.select(inline(array(*feature_bins))), "trait", "level", name="sessions"
    )
    return histogram.withColumn(
        "surprise", log(F.sum("sessions").over(feature_window) / tail_count)
    )
