"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Each sweep moves nodes to the neighbouring community with the highest modularity gain. Once
modularity stops improving, each community is collapsed into one node and the process repeats on
the coarsened graph.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, when

from shoptrail import scratch
from shoptrail.graph.components import connected_components
from shoptrail.graph.links import (
    compute_in_degrees,
    is_self_loop,
    merge_parallel_links,
    get_nodes,
    join_source_states,
    add_self_loops,
)
from shoptrail.operators.joins import lookup_join, with_group_totals

log = logging.getLogger(__name__)

# Smaller modularity gains are treated as floating-point error.
TOLERANCE = 1e-9


def find_communities(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each linked ``node`` with its ``degree``, ``community`` and community ``size``.

    Links are treated as undirected. Each community is connected and uses its smallest node as its
    ID. The search stops when no sweep improves modularity by more than ``tolerance``.
    """
    graph = _CommunityGraph(add_self_loops(links, both_ways=True))
    edges = graph.edges
    membership = get_nodes(edges).withColumn("community", col("node"))
    while graph.node_count and (assignments := graph.move_nodes(tolerance)) is not None:
        graph = _CommunityGraph(graph.merged(assignments))
        id_mapping = assignments.select("node", "community").toDF("former", "community")
        membership = (
            membership.toDF("node", "former").join(id_mapping, "former").drop("former")
        )
    log.info(
        "Found %d communities with a modularity of %s",
        graph.node_count,
        graph.modularity,
    )

    # Moving a bridge node can disconnect a community; splitting it never lowers modularity.
    internal_edges = _with_communities(edges, membership).filter(
        col("src_in") == col("dst_in")
    )
    components = connected_components(get_nodes(edges), internal_edges)
    return compute_in_degrees(edges).join(
        components.withColumnRenamed("component", "community"), "node"
    )


def _with_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(membership.toDF(endpoint, f"{endpoint}_in"), endpoint)
    return edges


def _compute_graph_stats(edges: DataFrame) -> tuple[int, float, float]:
    """Return the node count, total weight, and modularity with singleton communities."""
    weight = col("weight").cast("double")
    degree = col("degree")
    total_weight = F.sum(degree)
    return (
        edges.groupBy("dst")
        .agg(
            F.sum(weight).alias("degree"),
            F.sum(when(is_self_loop(), weight)).alias("inner"),
        )
        .agg(
            count("*"),
            total_weight,
            F.sum("inner") / total_weight - F.sum(degree**2) / total_weight**2,
        )
        .first()
    )


class _CommunityGraph:
    """A materialized graph whose nodes are the communities of the previous Louvain level."""

    def __init__(self, edges: DataFrame):
        self.edges = scratch.materialize(merge_parallel_links(edges), "community-edges")
        self.node_count, self.total_weight, self.modularity = _compute_graph_stats(
            self.edges
        )

    def merged(self, membership: DataFrame) -> DataFrame:
        """Return the edges with each endpoint replaced by its community."""
        labelled_edges = _with_communities(
            self.edges, membership.select("node", "community")
        )
        return labelled_edges.select("src_in", "dst_in", "weight").toDF(
            "src", "dst", "weight"
        )

    def move_nodes(self, tolerance: float) -> DataFrame | None:
        """Return each ``node``'s ``community`` after the last improving sweep, or None if none did."""
        singleton_columns = {"community": col("node"), "volume": col("degree")}
        membership = compute_in_degrees(self.edges).withColumns(singleton_columns)
        best = None
        best_modularity = self.modularity
        while True:
            assignments = scratch.materialize(self._sweep(membership), "communities")
            *_, modularity = _compute_graph_stats(self.merged(assignments))
            if modularity <= best_modularity + tolerance:
                return best
            best, best_modularity = assignments, modularity
            membership = with_group_totals(
                assignments, ["community"], F.sum("degree").alias("volume")
            )

    def _sweep(self, membership: DataFrame) -> DataFrame:
        """Reassign all nodes in one synchronous update.

        A node whose ID is also its community's ID may only move to a larger community. Otherwise
        two neighbours would keep swapping communities.
        """
        degree = col("degree")
        is_current = col("is_home")
        candidate = struct("volume", "community")
        volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
        gain = col("pull") - degree * (volume_without_node / self.total_weight)
        best = max_by(candidate, struct(gain, is_current, candidate))
        current = F.max(when(is_current, candidate))
        can_move = (current["community"] != col("node")) | (best > current)
        candidates = (
            join_source_states(membership.drop("degree"), self.edges, self.node_count)
            .groupBy(col("dst").alias("node"), "community", "volume")
            .agg(
                F.sum(when(is_self_loop(), 0).otherwise(col("weight"))).alias("pull"),
                bool_or(is_self_loop()).alias("is_home"),
            )
        )
        return (
            lookup_join(candidates, membership.select("node", "degree"), ["node"])
            .groupBy("node", "degree")
            .agg(
                when(can_move, best).otherwise(current)["community"].alias("community")
            )
        )
