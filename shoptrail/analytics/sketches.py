"""Approximate metrics from mergeable sketches, which shuffle fixed-size state instead of IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from shoptrail import scratch
from shoptrail.functions.clock import format_epoch_day, start_of_week, utc_day
from shoptrail.functions.events import (
    FUNNEL_STAGES,
    is_positive_finite,
    is_type,
    all_not_null,
)
from shoptrail.operators.counting import top_k_by_count
from shoptrail.session import overriding, get_unset_settings

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# 2**16 hashes: about 0.5 MB per sketch and a standard error of 0.4% of the union.
THETA_LG_NOM_ENTRIES = 16
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Global sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 256
# A task falls back to sort-based aggregation above this many groups. Sketches only grow as rows
# are added, so far more groups than Spark's default of 128 fit in memory.
SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"}


def _materialize_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation, raising the sort fallback threshold if it is unset."""
    spark = sketches.sparkSession
    with overriding(spark, get_unset_settings(spark, SKETCH_AGG_CONF)):
        return scratch.materialize(sketches, "sketches")


def estimate_brand_reach(events: DataFrame) -> DataFrame:
    """Return each brand's exact event count and approximate distinct user and session counts."""
    # Hash session tokens first because the HLL sketch ignores empty strings.
    session_hash = when(all_not_null("user_session"), xxhash64("user_session"))
    return _materialize_sketches(
        events.filter(all_not_null("brand"))
        .withColumn("session", session_hash)
        .groupBy("brand")
        .agg(
            count("*").alias("interaction_count"),
            hll_sketch_estimate(hll_sketch_agg("user_id", HLL_LG_CONFIG_K)).alias(
                "approx_users"
            ),
            hll_sketch_estimate(hll_sketch_agg("session", HLL_LG_CONFIG_K)).alias(
                "approx_sessions"
            ),
        )
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of user IDs (``audience``) per category and UTC day, for storage."""
    return _materialize_sketches(
        events.filter(all_not_null("category_code", "user_id", "event_time"))
        .groupBy("category_code", date_from_unix_date(utc_day()).alias("event_date"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"))
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct users per category from :func:`build_daily_audience_sketches`."""
    week_start = format_epoch_day(start_of_week(unix_date("event_date"))).alias(
        "week_start"
    )
    return daily_sketches.groupBy("category_code", week_start).agg(
        size(collect_set("event_date")).alias("active_days"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("approx_users"),
    )


def estimate_price_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles for each category and funnel stage."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("price", fractions, QUANTILE_ACCURACY)
    return _materialize_sketches(
        events.filter(is_type(*FUNNEL_STAGES) & all_not_null("category_code"))
        .filter(is_positive_finite("price"))
        .groupBy("category_code", "event_type")
        .agg(
            count("*").alias("price_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_products(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every product with more than ``share`` of the events, and none below ``share / 2``.

    Frequent-items sketches are built in a single pass. With ``m`` counters the error is less than
    ``3.5 / m`` of all rows, so ``20 / share`` counters keep it within ``share / 4``. The cutoff is
    the midpoint of the two bounds.
    """
    max_items_tracked = lit(round(20 / share))
    top_k = lit(round(2 / share))
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        events.filter(all_not_null("product_id"))
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "leaders"
            ),
            F.sum("rows").alias("total_count"),
        )
        .select(inline("leaders").alias("product_id", "approx_count"), "total_count")
        .filter(col("approx_count") >= 0.75 * share * col("total_count"))
    )


def estimate_brand_audience_overlap(events: DataFrame, top_k: int = 15) -> DataFrame:
    """Estimate pairwise user union and intersection sizes for the top brands by event count."""
    branded_events = events.filter(all_not_null("brand"))
    top_brands = top_k_by_count(branded_events, "brand", top_k, "rows").select("brand")
    sketches = (
        branded_events.join(broadcast(top_brands), "brand")
        .groupBy("brand", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("users"))
        .groupBy("brand")
        .agg(theta_union_agg("users", THETA_LG_NOM_ENTRIES).alias("users"))
        .agg(collect_list(struct("brand", "users")).alias("leaders"))
    )
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return (
        sketches.withColumn("a", explode("leaders"))
        .withColumn("b", explode("leaders"))
        .filter(col("a.brand") < col("b.brand"))
        .select(
            col("a.brand").alias("brand_a"),
            col("b.brand").alias("brand_b"),
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )
