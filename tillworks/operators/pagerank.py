"""Weighted PageRank by power iteration with Anderson acceleration (Walker and Ni, SINUM 2011).

A random walk starts at every node and terminates instead of teleporting. A node's score is its share of all visits:

    visits = 1 + damping x the sum over incoming edges of (source visits x normalized edge weight)

Plain iteration takes over a hundred steps on graphs with loosely connected communities. So each round of steps
starts from the linear combination of the last few results that minimizes the combined residual.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, greatest, lit

from tillworks.operators.lookup import (
    SALT,
    KeyProfile,
    replicate_dimension,
    lookup_join,
    salt_facts,
)
from tillworks.scratch import Intermediate, materialize
from tillworks.session import get_shuffle_partitions, estimate_task_count

# The steps in a round are planned as a single query.
STEPS_PER_ROUND = 5
ANDERSON_HISTORY_SIZE = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return `node` and its PageRank `score` for each of the distinct `nodes`. Scores are positive and sum to 1.

    `edges` has one row of `source`, `target` and `weight` per edge. With probability `damping` the random walk
    follows an edge in proportion to its weight; otherwise, or at a dangling node, it teleports to a random node.
    Iteration stops when no score's relative change during a round exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The walk converges only with a damping from 0 up to, but not including, 1."
        )
    nodes = materialize(nodes)
    transitions = materialize(_build_transitions(nodes, edges, damping))
    num_tasks = min(
        get_shuffle_partitions(nodes.sparkSession),
        estimate_task_count(nodes.sparkSession, transitions.count()),
    )

    # Salt, partition, sort and cache the edges once, so that later joins shuffle only the visits.
    # Partitions lost with an executor are recomputed from shared storage.
    hot_keys = KeyProfile(transitions, "node").hot("node")
    join_keys = ["node", SALT]
    salted = (
        salt_facts(transitions, ["node"], hot_keys, num_tasks)
        .repartition(num_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_edges(visits_df: DataFrame) -> DataFrame:
        # The merge hints prevent a broadcast, which would collect all nodes' visits in one process at every step.
        return salted.join(
            replicate_dimension(visits_df, ["node"], hot_keys, num_tasks)
            .repartition(num_tasks, *join_keys)
            .hint("merge"),
            join_keys,
        )

    try:
        return _iterate(nodes, join_edges, damping, tolerance)
    finally:
        salted.unpersist()


def _iterate(
    nodes: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate to convergence and return the scores. `join_edges` joins each node's visits to its outgoing edges."""

    def step(visits_df: DataFrame) -> DataFrame:
        updated_visits = 1 + F.sum(col("share") * col("visits"))
        return (
            join_edges(visits_df)
            .groupBy(col("target").alias("node"))
            .agg(updated_visits.alias("visits"))
        )

    # Per-node history of visits (`results`) and residuals (`movements`) for the last few rounds, newest first.
    state = nodes.withColumns(
        {
            "results": lit([1 / (1 - damping)]),
            "movements": array().cast("array<double>"),
        }
    )
    weights, rounds, residual, checkpoint = [1.0], 0, np.inf, None
    while residual > tolerance:
        initial_visits = sum(
            weight * col("results")[i] for i, weight in enumerate(weights)
        )
        visits_df = state.select("node", initial_visits.alias("visits"))
        for _ in range(STEPS_PER_ROUND):
            visits_df = step(visits_df)
        newest = {"results": col("visits"), "movements": col("visits") - initial_visits}
        next_state = state.join(visits_df.hint("merge"), "node").select(
            "node", *map(_prepend_to_history, newest, newest.values())
        )
        previous_checkpoint = checkpoint
        checkpoint = Intermediate(next_state)
        if previous_checkpoint:
            previous_checkpoint.remove()
        state, rounds = checkpoint.rows, rounds + 1
        residual, weights = _compute_residual_and_weights(
            state, min(rounds, ANDERSON_HISTORY_SIZE)
        )
    visits = col("results")[0]
    return state.select(
        "node", (visits / state.agg(F.sum(visits)).scalar()).alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (`share`) from each `node` to each of its targets.

    Every node also gets a zero-weight self-loop, so that it keeps a row when it has no incoming edges.
    """
    out_edges = edges.withColumnRenamed("source", "node")
    out_weights = materialize(
        out_edges.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    return (
        lookup_join(out_edges, out_weights, "node", "inner")
        .select(
            "node",
            "target",
            (damping * col("weight") / col("out_weight")).alias("share"),
        )
        .union(nodes.select("node", "node", lit(0.0)))
    )


def _prepend_to_history(name: str, newest: Column) -> Column:
    return F.slice(array_prepend(name, newest), 1, ANDERSON_HISTORY_SIZE).alias(name)


def _compute_residual_and_weights(
    state: DataFrame, history_size: int
) -> tuple[float, list[float]]:
    """Return the last round's maximum relative residual and the Anderson weights for the last `history_size` rounds.

    The weights sum to 1. They minimize the combined residual in a norm in which every step is a contraction, so
    that mixing preserves the convergence of the plain iteration.
    """
    residuals = col("movements")
    visits = greatest(col("results")[0], lit(1.0))
    products = [
        F.sum(residuals[i] * residuals[j] / visits)
        for i in range(history_size)
        for j in range(history_size)
    ]
    max_residual, *gram_entries = state.agg(
        F.max(F.abs(residuals[0]) / visits), *products
    ).first()
    if not max_residual:
        return 0.0, [1.0]
    gram = np.reshape(gram_entries, (history_size, history_size))
    scale = np.diag(gram) ** -0.5
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-12 * np.eye(history_size), scale
    )
    return max_residual, (weights / weights.sum()).tolist()
