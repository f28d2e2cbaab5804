"""Recommend products based on user category affinity and product popularity.

The model assumes a user picks a category in proportion to the number of products they have seen in
it, then a product in proportion to its user count. Each category is a ranking scope. The whole shop
is an additional scope with a fixed weight, which acts as a prior for users with little history.

Within a scope, scores follow popularity, so a user who has seen ``n`` products has their top ``k``
unseen products within the first ``n + k`` ranks. Results are therefore exact, while the cost scales
with interactions rather than users times products. Every user joins to a scope's top ranks, and
many have seen its most popular product, so those joins are salted to handle skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from shoptrail import scratch
from shoptrail.functions.clock import date_to_epoch_day, start_of_day
from shoptrail.functions.events import all_not_null
from shoptrail.operators.counting import count_by, order_by_count_desc, most_common
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_k_per_group, with_running_totals
from shoptrail.operators.skew import salted_lookup_join

# Weight of the shop-wide prior, as a pseudo-count of seen products.
SHOP_WEIGHT = 10
RANKS_PER_CHUNK = 1000
RANKING_SCOPE_KEYS = ("whole_shop", "shelf_category")


def recommend_products(events: DataFrame, cutoff: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` unseen products per user, based on events before ``cutoff``."""
    is_before_cutoff = col("event_time") < start_of_day(date_to_epoch_day(cutoff))
    interactions = scratch.materialize(
        events.filter(all_not_null("user_id", "product_id") & is_before_cutoff)
        .groupBy("user_id", "product_id")
        .agg(F.max("category_id").alias("category_id")),
        "seen-products",
    )
    most_common_category = most_common("category_id", "users").alias("category_id")
    products = scratch.materialize(
        count_by(interactions, "product_id", "category_id", name="users")
        .groupBy("product_id")
        .agg(most_common_category, F.sum("users").alias("users")),
        "products",
    )
    histories = salted_lookup_join(
        interactions.drop("category_id"), products, ["product_id"]
    )
    affinities = count_by(
        _explode_ranking_scopes(histories), "user_id", *RANKING_SCOPE_KEYS, name="seen"
    )
    candidates = _generate_candidates(
        scratch.materialize(affinities, "tastes"), products, places
    )
    unseen = candidates.join(interactions, ["user_id", "product_id"], "left_anti")
    top_products = top_k_per_group(
        unseen, ["user_id"], order_by_count_desc("score", "product_id"), places
    )
    return top_products.select("user_id", "row_no", "product_id", "score")


def _generate_candidates(
    affinities: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Generate scored candidates that include each user's top ``k`` unseen products.

    The first ``seen + k`` ranks of any scope contain at least ``k`` unseen products, so the score
    at that rank is a lower bound used to prune the other scopes before the shuffle.
    """
    order = order_by_count_desc("users", "product_id")
    users = col("users")
    scoped_products = _explode_ranking_scopes(products)
    rankings = scratch.materialize(
        with_running_totals(
            scoped_products, RANKING_SCOPE_KEYS, order, place=lit(1), shelf_users=users
        ),
        "shelves",
    )
    prior_weight = SHOP_WEIGHT / products.agg(F.sum(users)).scalar()
    affinity_weight = col("seen") / col("shelf_users_total")
    score = users * (
        when(col("whole_shop"), 0.0).otherwise(affinity_weight) + prior_weight
    )
    max_rank = col("seen") + k
    score_thresholds = (
        salted_lookup_join(
            affinities.withColumn("place", max_rank),
            rankings,
            [*RANKING_SCOPE_KEYS, "place"],
        )
        .groupBy("user_id")
        .agg(F.max(score).alias("floor"))
    )
    with_thresholds = scratch.materialize(
        lookup_join(affinities, score_thresholds, ["user_id"], "left"), "floors"
    )
    return (
        salted_lookup_join(
            _explode_ranks(with_thresholds, max_rank),
            rankings,
            [*RANKING_SCOPE_KEYS, "place"],
        )
        .filter(score >= zeroifnull("floor"))
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
    )


def _explode_ranking_scopes(products: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category scope and once for the shop-wide scope."""
    return products.withColumn("whole_shop", explode(lit([False, True]))).withColumn(
        "shelf_category", when(~col("whole_shop"), col("category_id"))
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Emit each row once per rank (``place``) from 1 to ``max_rank``.

    Ranks are generated in chunks to avoid huge arrays for very active users such as crawlers.
    """
    chunk_start = col("chunk")
    chunk_starts = sequence(lit(1), max_rank, lit(RANKS_PER_CHUNK))
    chunk_ranks = sequence(
        chunk_start, least(chunk_start + RANKS_PER_CHUNK - 1, max_rank)
    )
    return df.withColumn("chunk", explode(chunk_starts)).withColumn(
        "place", explode(chunk_ranks)
    )
