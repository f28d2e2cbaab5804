"""Graph queries over the ``shop_events`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.graph import accounts
from shoptrail.graph.attribution import compute_removal_attribution
from shoptrail.graph.communities import find_communities
from shoptrail.graph.links import build_product_links
from shoptrail.graph.pagerank import pagerank
from shoptrail.sources.tables import shop_events


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of product-to-product view transitions."""
    return pagerank(build_product_links(shop_events(spark, data_dir))).toDF(
        "product_id", "score"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of products that are browsed together, without using the category tree."""
    communities = find_communities(build_product_links(shop_events(spark, data_dir)))
    return communities.select("node", "community", "size", "degree").toDF(
        "product_id", "community_id", "community_size", "link_weight"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared sessions, directly or transitively."""
    return accounts.find_linked_accounts(shop_events(spark, data_dir))


def category_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's removal effect: the drop in purchase probability without it."""
    return compute_removal_attribution(shop_events(spark, data_dir))
