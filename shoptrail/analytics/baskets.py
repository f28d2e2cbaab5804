"""Market basket analysis by session. Counts are exact, with no cap on session size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from shoptrail.functions.events import PURCHASE, VIEW, is_type, all_not_null
from shoptrail.operators.cooccurrence import Baskets
from shoptrail.operators.itemsets import frequent_itemsets


def _build_session_baskets(events: DataFrame, event_type: str) -> Baskets:
    valid_events = events.filter(
        is_type(event_type) & all_not_null("user_session", "product_id")
    )
    return Baskets(
        valid_events.withColumnsRenamed(
            {"user_session": "basket", "product_id": "item"}
        )
    )


def find_co_purchased_products(events: DataFrame) -> DataFrame:
    """Find product pairs bought together in at least two sessions, with confidence and lift."""
    baskets = _build_session_baskets(events, PURCHASE)
    pair_count = col("shared")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return baskets.repeated_pairs().select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("basket_count"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        ((pair_count / count_a) / (count_b / baskets.count().scalar())).alias("lift"),
    )


def find_co_viewed_products(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Find each product's ``top_k`` neighbours by Jaccard similarity of their viewing sessions."""
    neighbours = _build_session_baskets(events, VIEW).nearest(top_k)
    return neighbours.select("item", "row_no", "other", "shared", "similarity").toDF(
        "product_id", "row_no", "other_product_id", "shared_sessions", "similarity"
    )


def find_frequent_itemsets(
    events: DataFrame, inverse_min_support: int = 5000
) -> DataFrame:
    """Find itemsets in at least two purchase baskets with support >= ``1 / inverse_min_support``."""
    baskets = _build_session_baskets(events, PURCHASE)
    (total,) = baskets.count().first()
    return frequent_itemsets(
        baskets, max(2, math.ceil(total / inverse_min_support))
    ).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / total).alias("support"),
    )
