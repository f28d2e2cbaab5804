"""Weighted PageRank, run to convergence."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from shoptrail import scratch
from shoptrail.graph.links import (
    cluster_by_dst,
    is_self_loop,
    get_nodes,
    join_source_states,
    add_self_loops,
)
from shoptrail.operators.joins import with_shares
from shoptrail.operators.reshaping import union_all

STEPS_PER_CYCLE = 8
MAX_CYCLES = 100

# One column for a cycle's initial value, and one for the value after each step.
ITERATE_COLUMNS = [f"x{step}" for step in range(STEPS_PER_CYCLE + 1)]
STEP_PAIR_INDICES = np.triu_indices(STEPS_PER_CYCLE)


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``score``, normalized to sum to 1. Dangling nodes teleport.

    The scores are proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no
    global sum between steps. After each cycle the iterates are materialized and combined into a
    better initial estimate for the next (reduced rank extrapolation), which saves most of the steps.
    The job converges when no score has a relative change above ``tolerance`` in a step.
    Each step propagates one value per node along links clustered by destination.
    """
    transition_probs = with_shares(
        add_self_loops(links), ["src"], share="weight"
    ).fillna({"share": 0.0})
    edges = scratch.materialize(
        cluster_by_dst(transition_probs.drop("weight")), "pagerank-edges"
    )
    initial_ranks = get_nodes(edges).withColumn("x", lit(1.0))
    node_count = initial_ranks.count()
    next_rank = (1 + damping * F.sum(col("share") * col("x"))).alias("x")
    step_states = [
        scratch.IterationState("pagerank-step") for _ in range(STEPS_PER_CYCLE)
    ]
    convergence_aggs = _convergence_aggregates()
    cycle_state = scratch.IterationState("pagerank")
    for _ in range(MAX_CYCLES):
        rank_history = [initial_ranks]
        for step_state in step_states:
            contributions = join_source_states(
                rank_history[-1], edges, node_count, dealt=True
            )
            rank_history.append(
                step_state.store(
                    contributions.groupBy(col("dst").alias("node")).agg(next_rank)
                )
            )
        iterates = cycle_state.store(_pivot_iterates(rank_history))
        max_delta, *inner_products = iterates.agg(*convergence_aggs).first()
        if max_delta is None or max_delta <= tolerance:
            total = iterates.agg(F.sum(ITERATE_COLUMNS[-1])).scalar()
            return iterates.select(
                "node", (col(ITERATE_COLUMNS[-1]) / total).alias("score")
            )
        extrapolated = sum(
            weight * col(name)
            for weight, name in zip(
                _solve_extrapolation_weights(inner_products), ITERATE_COLUMNS[1:]
            )
        )
        initial_ranks = iterates.select("node", extrapolated.alias("x"))
    raise RuntimeError(
        f"PageRank did not converge in {MAX_CYCLES * STEPS_PER_CYCLE} steps."
    )


def _pivot_iterates(rank_history: list[DataFrame]) -> DataFrame:
    """Pivot the ``x`` values into one row per node and one column per iterate."""
    labelled = [
        iterate.withColumn("name", lit(name))
        for name, iterate in zip(ITERATE_COLUMNS, rank_history)
    ]
    columns = (
        F.max(when(col("name") == name, col("x"))).alias(name)
        for name in ITERATE_COLUMNS
    )
    return union_all(labelled).groupBy("node").agg(*columns)


def _convergence_aggregates() -> list[Column]:
    """Build aggregates for the last step's maximum relative delta and the deltas' inner products."""
    deltas = [col(after) - col(before) for before, after in pairwise(ITERATE_COLUMNS)]
    scale = greatest(col(ITERATE_COLUMNS[-1]), lit(1.0))
    inner_products = [
        F.sum(deltas[i] * deltas[j] / scale) for i, j in zip(*STEP_PAIR_INDICES)
    ]
    return [F.max(F.abs(deltas[-1]) / scale), *inner_products]


def _solve_extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Solve for the iterate weights that minimize the residual of their weighted sum."""
    gram = np.empty((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram[STEP_PAIR_INDICES] = gram.T[STEP_PAIR_INDICES] = inner_products
    # Successive deltas are nearly collinear; a small ridge term keeps the system solvable.
    ridge = 1e-12 * np.diag(gram.diagonal())
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_CYCLE))
    return (weights / weights.sum()).tolist()
