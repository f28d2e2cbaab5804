"""Product embeddings learned from browsing, so that substitutes have similar vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    sqrt,
    transform,
    xxhash64,
)

from shoptrail import scratch
from shoptrail.graph import links
from shoptrail.operators.counting import count_by


def product_embeddings(
    events: DataFrame, dimensions: int = 32, min_views: int = 5, iterations: int = 3
) -> DataFrame:
    """Compute a unit-length embedding for every product with at least ``min_views`` views.

    Each vector is randomly initialized, seeded by product ID, and iteratively updated to the
    weighted mean of the products viewed just before or after it. This is a random projection of
    its neighbourhood (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
    Projection", 2019). Each iteration is one join and one aggregation, and no machine holds all
    the vectors.
    """
    view_counts = count_by(
        links.filter_product_views(events), "product_id", name="view_count"
    )
    eligible_products = scratch.materialize(
        view_counts.filter(col("view_count") >= min_views), "viewed-products"
    )
    placeholder_edges = eligible_products.select(
        "product_id", "product_id", lit(0)
    ).toDF("src", "dst", "weight")
    edges_with_loops = links.add_self_loops(
        links.build_product_links(events).unionByName(placeholder_edges), both_ways=True
    )
    weighted_edges = edges_with_loops.withColumn("weight", greatest("weight", lit(1)))
    edges = scratch.materialize(weighted_edges, "embedding-edges")
    node_count = links.get_nodes(edges).count()

    axes = [f"axis_{i}" for i in range(dimensions)]
    initial_values = {axis: xxhash64("node", lit(axis)) / 2.0**63 for axis in axes}
    l2_norm = sqrt(aggregate(array(*axes), lit(0.0), lambda acc, x: acc + x * x))
    # Down-weight high-degree neighbours, since best sellers co-occur with almost every product.
    normalized_weight = col("weight") / (col("length") * sqrt("degree"))
    weighted_sums = [F.sum(col("pull") * col(axis)).alias(axis) for axis in axes]
    vectors = (
        links.compute_in_degrees(edges)
        .withColumns(initial_values)
        .withColumn("length", l2_norm)
    )
    for _ in range(iterations):
        vectors = (
            links.join_source_states(vectors, edges, node_count)
            .withColumn("pull", normalized_weight)
            .groupBy(col("dst").alias("node"))
            .agg(F.sum("weight").alias("degree"), *weighted_sums)
            .withColumn("length", l2_norm)
        )
    embedding = transform(array(*axes), lambda x: x / col("length"))
    return eligible_products.join(vectors, col("product_id") == col("node")).select(
        "product_id", "view_count", embedding.alias("embedding")
    )
