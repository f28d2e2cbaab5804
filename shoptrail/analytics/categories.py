"""Category metrics, hierarchy rollups and dashboard aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    log,
    median,
    posexplode,
    row_number,
    size,
    try_divide,
    when,
)

from shoptrail.functions.clock import format_epoch_day, utc_day
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    count_event_type,
    is_positive_finite,
    is_type,
    all_not_null,
)
from shoptrail.functions.text import category_levels
from shoptrail.operators.counting import count_by, order_by_count_desc
from shoptrail.operators.joins import lookup_join, with_group_totals
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.tasks import estimate_task_count


def rank_best_sellers(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each category's most purchased products, with their share of its purchases."""
    purchases = events.filter(
        is_type(PURCHASE) & all_not_null("category_code", "product_id")
    )
    counts = count_by(purchases, "category_code", "product_id", name="purchase_count")
    order = order_by_count_desc("purchase_count", "product_id")
    top_products = top_k_per_group(counts, ["category_code"], order, top_k)
    totals = counts.groupBy("category_code").agg(F.sum("purchase_count").alias("total"))
    return lookup_join(top_products, totals, ["category_code"]).select(
        "category_code",
        "row_no",
        "product_id",
        "purchase_count",
        (col("purchase_count") / col("total")).alias("category_share"),
    )


def roll_up_category_tree(events: DataFrame) -> DataFrame:
    """Count events, purchases and distinct users under every node of the category tree.

    Events are pre-aggregated by category code and user, then repartitioned by user. Each task can
    explode its rows to their ancestors and count users locally, so exploded rows are not shuffled.
    """
    levels = col("levels")
    depth = size(levels)

    def build_path(num_levels: Column) -> Column:
        return when(num_levels > 0, array_join(F.slice(levels, 1, num_levels), "."))

    return (
        events.filter(all_not_null("category_code"))
        .groupBy("category_code", "user_id")
        .agg(count("*").alias("interaction_count"), count_event_type(PURCHASE))
        .repartition("user_id")
        .withColumn("levels", category_levels(col("category_code")))
        .select("*", posexplode(levels).alias("position", "level"))
        .groupBy(build_path(col("position") + 1).alias("category_path"))
        .agg(
            F.sum("interaction_count").alias("interaction_count"),
            F.sum("purchase_count").alias("purchase_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("levels", category_levels(col("category_path")))
        .select(
            "category_path",
            build_path(depth - 1).alias("parent_path"),
            depth.alias("depth"),
            "interaction_count",
            "purchase_count",
            "user_count",
        )
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Count events and distinct users by day, event type and category, with all subtotals.

    The ``by_`` flags distinguish subtotals from null values. As in :func:`roll_up_category_tree`,
    rows are repartitioned by user before being exploded into the eight grouping sets; ``cube``
    would shuffle the expanded rows. Spark cannot estimate this fan-out, so the partition count is
    derived from the event count.
    """
    dimensions = {
        "by_date": "event_date",
        "by_type": "event_type",
        "by_category": "category_code",
    }
    dated = events.withColumn("event_date", utc_day())
    counts = count_by(dated, *dimensions.values(), "user_id", name="rows")
    counts = counts.repartition(
        estimate_task_count(events.sparkSession, events.count()), "user_id"
    )
    for flag, column in dimensions.items():
        counts = counts.withColumn(flag, explode(lit([False, True])))
        counts = counts.withColumn(column, when(col(flag), col(column)))
    return (
        counts.groupBy(*dimensions, *dimensions.values())
        .agg(
            F.sum("rows").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("event_date", format_epoch_day("event_date"))
    )


def compute_repeat_purchases(events: DataFrame) -> DataFrame:
    """Compute each category's repeat purchase rate and median gap, using distinct purchase days.

    Gaps are whole days, so the median's buffer holds at most one counter per calendar day.
    """
    buyer_window = Window.partitionBy("user_id", "category_code").orderBy("day")
    buyers, repeat_buyers = (count_if(col("day_no") == day_no) for day_no in (1, 2))
    return (
        events.filter(
            is_type(PURCHASE) & all_not_null("user_id", "category_code", "event_time")
        )
        .select("user_id", "category_code", utc_day().alias("day"))
        .distinct()
        .withColumn("day_no", row_number().over(buyer_window))
        .withColumn("gap", col("day") - lag("day").over(buyer_window))
        .groupBy("category_code")
        .agg(
            buyers.alias("buyers"),
            repeat_buyers.alias("repeat_buyers"),
            (repeat_buyers / buyers).alias("repeat_rate"),
            median("gap").alias("median_gap_days"),
        )
    )


def compute_price_sensitivity(events: DataFrame) -> DataFrame:
    """Regress product cart rate (carts per view) on log price within each category.

    The regression is weighted by views and has product fixed effects. Centring on each product's
    means eliminates the intercepts and reduces the slope to a ratio of two sums.
    """
    product_keys = ["category_code", "product_id"]
    views = col("view_count")
    carts = col("cart_count")
    log_price = log("price")
    observations = (
        events.filter(
            is_type(VIEW, CART)
            & all_not_null(*product_keys)
            & is_positive_finite("price")
        )
        .groupBy(*product_keys, "price")
        .agg(count_event_type(VIEW), count_event_type(CART))
        .filter(views > 0)
    )
    with_product_stats = with_group_totals(
        observations,
        product_keys,
        count("*").alias("prices"),
        F.min("price").alias("lowest_price"),
        (F.sum(views * log_price) / F.sum(views)).alias("mean_log_price"),
        (F.sum(carts) / F.sum(views)).alias("mean_rate"),
    )
    x = log_price - col("mean_log_price")
    y = carts / views - col("mean_rate")
    return (
        with_product_stats.filter(col("prices") >= 2)
        .groupBy("category_code")
        .agg(
            count_if(col("price") == col("lowest_price")).alias("product_count"),
            count("*").alias("observation_count"),
            try_divide(F.sum(views * x * y), F.sum(views * x * x)).alias("slope"),
        )
    )
