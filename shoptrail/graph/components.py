"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink geometrically, the edge count never grows, and adjacency lists are never collected: each
step computes a minimum per node and joins it back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shoptrail import scratch
from shoptrail.graph.links import is_self_loop
from shoptrail.operators.joins import lookup_join, with_group_totals


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    low = col("low")
    min_neighbour = col("smallest")
    return with_group_totals(edges, ["high"], F.min(low).alias("smallest")).select(
        when(low == min_neighbour, col("high")).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    violates_star = (F.min("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (minimum node ID) and component ``size``.

    Links between ``src`` and ``dst`` are treated as undirected.
    """
    state = scratch.IterationState("components")
    endpoints = (greatest("src", "dst").alias("high"), least("src", "dst").alias("low"))
    edges = state.store(links.filter(~is_self_loop()).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = state.store(_small_star(_large_star(edges).distinct()).distinct())
    labelled = nodes.join(edges, col("node") == col("high"), "left").select(
        "node", coalesce("low", "node").alias("component")
    )
    sizes = edges.groupBy(col("low").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    return lookup_join(labelled, sizes, ["component"], "left").fillna({"size": 1})
