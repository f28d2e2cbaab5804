"""Brand rankings, shares and loyalty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from shoptrail import scratch
from shoptrail.functions.clock import format_epoch_day, utc_day
from shoptrail.functions.events import PURCHASE, is_type, all_not_null, revenue
from shoptrail.functions.text import normalize_brand
from shoptrail.operators.counting import count_by, order_by_count_desc, most_common
from shoptrail.operators.joins import lookup_join, with_shares
from shoptrail.operators.ranking import with_ranks, with_running_totals
from shoptrail.operators.sequences import with_next


def rank_normalized_brands(events: DataFrame) -> DataFrame:
    """Rank all brands after normalizing their names and imputing missing values.

    A missing brand is imputed with the product's most frequent brand. Names are normalized after
    aggregation, so the Python UDF only processes one row per product and raw brand name.
    """
    raw_counts = count_by(events, "product_id", "brand", name="rows")
    normalized = scratch.materialize(
        raw_counts.groupBy(
            "product_id", normalize_brand(col("brand")).alias("brand")
        ).agg(F.sum("rows").alias("rows")),
        "product-brands",
    )
    observed = normalized.select("brand", "rows", lit(0).alias("filled"))
    imputed = (
        normalized.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            most_common("brand", "rows").alias("brand"),
            F.sum(when(isnull("brand"), col("rows")).otherwise(0)).alias("filled"),
        )
        .select("brand", col("filled").alias("rows"), "filled")
    )
    totals = (
        observed.unionByName(imputed)
        .filter(all_not_null("brand"))
        .groupBy("brand")
        .agg(
            F.sum("rows").alias("interaction_count"),
            F.sum("filled").alias("filled_count"),
        )
    )
    return with_ranks(totals, brand_rank="interaction_count")


def rank_daily_top_brands(events: DataFrame, top_k: int = 15) -> DataFrame:
    """Return each day's top brands by event count with their prior-day rank, even past ``top_k``."""
    branded = events.filter(all_not_null("brand", "event_time"))
    counts = count_by(
        branded, utc_day().alias("day"), "brand", name="interaction_count"
    )
    order = order_by_count_desc("interaction_count", "brand")
    ranked = with_running_totals(counts, ["day"], order, place=lit(1))
    rank = col("place").cast("int")
    previous_ranks = ranked.select(
        (col("day") + 1).alias("day"), "brand", rank.alias("previous_row_no")
    )
    return (
        ranked.filter(rank <= top_k)
        .join(previous_ranks, ["day", "brand"], "left")
        .select(
            format_epoch_day("day").alias("event_date"),
            rank.alias("row_no"),
            "brand",
            "interaction_count",
            "previous_row_no",
        )
    )


def compute_shares_by_category(events: DataFrame) -> DataFrame:
    """Compute each brand's share of events and revenue within each category."""
    metrics = (
        events.filter(all_not_null("category_code", "brand"))
        .groupBy("category_code", "brand")
        .agg(count("*").alias("interaction_count"), revenue())
    )
    return with_shares(
        metrics,
        ["category_code"],
        interaction_share="interaction_count",
        revenue_share="revenue",
    )


def compute_brand_switching(events: DataFrame) -> DataFrame:
    """Count brand transitions between consecutive purchases in a category, including repeats.

    Purchases are grouped by user, category and timestamp. Every brand at one timestamp is paired
    with every brand at the next, so each joined row counts as one transition.
    """
    buyer_keys = ["user_id", "category_code"]
    purchase_keys = [*buyer_keys, "event_time"]
    purchases = events.filter(is_type(PURCHASE) & all_not_null(*purchase_keys, "brand"))
    brand_purchases = scratch.materialize(
        purchases.select(*purchase_keys, "brand").distinct(), "bought-brands"
    )
    next_times = with_next(
        brand_purchases.select(*purchase_keys).distinct(),
        buyer_keys,
        ["event_time"],
        next_time="event_time",
    ).filter(all_not_null("next_time"))
    from_brands = lookup_join(
        brand_purchases.withColumnRenamed("brand", "from_brand"),
        next_times,
        purchase_keys,
    )
    to_brands = brand_purchases.withColumnsRenamed(
        {"brand": "to_brand", "event_time": "next_time"}
    )
    transitions = lookup_join(from_brands, to_brands, [*buyer_keys, "next_time"])
    counts = count_by(
        transitions, "category_code", "from_brand", "to_brand", name="move_count"
    )
    return with_shares(counts, ["category_code", "from_brand"], move_share="move_count")
