"""Weighted links, represented as an edge list of ``src``, ``dst`` and ``weight``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shoptrail.functions.events import VIEW, is_type, all_not_null
from shoptrail.operators.sequences import count_transitions

# This many nodes with wide states take under 100 MB. Narrower states allow more nodes.
MOST_BROADCAST_NODES = 250_000
WIDE_STATE_WORDS = 36
# Approximate maximum number of node states per task when they are too large to broadcast.
TILE_NODES = 500_000
MAX_STATE_REPLICAS = 8


def filter_product_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null session, timestamp and product."""
    columns = ("user_session", "event_time", "product_id")
    return events.filter(is_type(VIEW) & all_not_null(*columns)).select(*columns)


def build_product_links(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive views of different products within a session."""
    transitions = count_transitions(
        filter_product_views(events), ["user_session"], "event_time", "product_id"
    )
    return transitions.filter(all_not_null("dst") & ~is_self_loop()).withColumnRenamed(
        "moves", "weight"
    )


def is_self_loop() -> Column:
    """Return a predicate that matches links from a node to itself."""
    return col("src") == col("dst")


def merge_parallel_links(links: DataFrame) -> DataFrame:
    """Merge links with the same ``src`` and ``dst``, summing their weights."""
    return links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def add_self_loops(links: DataFrame, both_ways: bool = False) -> DataFrame:
    """Add a zero-weight self-loop to every node, plus reverse links if ``both_ways`` is set.

    Self-loops let an iterative job read a node's own state in the same join as its neighbours',
    and retain nodes that have no incoming links.
    """

    def make_link(src: str, dst: str, weight: Column) -> Column:
        return struct(
            col(src).alias("src"), col(dst).alias("dst"), weight.alias("weight")
        )

    weight = col("weight")
    link_structs = [
        make_link("src", "dst", weight),
        *(make_link(endpoint, endpoint, weight * 0) for endpoint in ("src", "dst")),
    ]
    if both_ways:
        link_structs.append(make_link("dst", "src", weight))
    return merge_parallel_links(links.select(inline(array(*link_structs))))


def get_nodes(links_with_loops: DataFrame) -> DataFrame:
    """Return one row per ``node``. The links must already include self-loops."""
    return links_with_loops.filter(is_self_loop()).select(col("src").alias("node"))


def compute_in_degrees(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted in-degree as ``degree``."""
    return links.groupBy(col("dst").alias("node")).agg(F.sum("weight").alias("degree"))


def cluster_by_dst(links: DataFrame) -> DataFrame:
    """Partition and sort links by ``dst``, ready to be materialized and reused across iterations."""
    return links.repartition("dst").sortWithinPartitions("dst")


def join_source_states(
    states: DataFrame, links: DataFrame, node_count: int, dealt: bool = False
) -> DataFrame:
    """Join each link to the state of its ``src``, for aggregation by ``dst``.

    For small graphs the states are broadcast. Node degrees are then small too, so the links can be
    repartitioned by ``dst`` once for all steps of a plan. Set ``dealt`` to skip that shuffle for
    links materialized from :func:`cluster_by_dst`. Larger graphs use a grid join to handle skew
    from high-degree nodes.
    """
    states = states.withColumnRenamed("node", "src")
    if (
        node_count * (len(states.columns) + 1)
        <= MOST_BROADCAST_NODES * WIDE_STATE_WORDS
    ):
        return (links if dealt else links.repartition("dst")).join(
            broadcast(states), "src"
        )
    return _grid_join(states, links, node_count)


def _grid_join(states: DataFrame, links: DataFrame, node_count: int) -> DataFrame:
    """Join using 2D partitioning, where each tile holds the links from one node block to another.

    Each state is replicated across one row of tiles, and a node's partial sums come from one
    column. States and sums are therefore shuffled only a few times per node regardless of degree,
    and the links of a high-degree node are split across partitions.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(node_count / TILE_NODES)
    num_columns = min(
        max(math.ceil(math.sqrt(parallelism)), num_blocks), MAX_STATE_REPLICAS
    )
    num_rows = max(parallelism // num_columns, num_blocks)

    def partition_by_tile(df: DataFrame, grid_column: Column) -> DataFrame:
        tile_id = (pmod(xxhash64("src"), num_rows) * num_columns + col("_tile")).cast(
            "int"
        )
        tiled = df.withColumn("_tile", grid_column).withColumn("_tile", tile_id)
        return tiled.repartitionById(num_rows * num_columns, "_tile")

    replicated_states = partition_by_tile(
        states, explode(lit(list(range(num_columns))))
    ).hint("shuffle_hash")
    tiled_links = partition_by_tile(links, pmod(xxhash64("dst"), num_columns))
    return tiled_links.join(replicated_states, ["src", "_tile"]).drop("_tile")
