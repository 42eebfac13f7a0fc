"""Weighted PageRank using extrapolated power iteration with a guaranteed error bound."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from shoplens.functions.numbers import safe_divide
from shoplens.primitives.joins import lookup
from shoplens.sources.workspace import materialize_and_cleanup, materialize, rolling

STEPS_PER_CYCLE = 6
# Extrapolation can stall on long chains. After this many cycles, use plain power iteration, which always converges.
EXTRAPOLATION_CYCLES = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, normalized to mean 1, with relative error within ``tolerance``.

    Dangling nodes distribute their score uniformly across all nodes. This only scales the solution, so their
    contribution is dropped during iteration and scores are normalized once at the end. Each cycle runs a few steps,
    then restarts from the linear combination of iterates that minimizes the residual (Sidi, "Vector Extrapolation
    Methods with Applications to Solution of Large Systems of Equations and to PageRank Computations", 2008). This
    halves the number of steps.

    Args:
        edges: One row per directed edge, with ``source``, ``target`` and a positive ``weight``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            f"need a damping between 0 and 1 and a positive tolerance, got {damping} and {tolerance}"
        )
    with rolling(edges.sparkSession) as checkpoint:
        return materialize_and_cleanup(
            edges.sparkSession,
            lambda: _iterate_until_converged(edges, damping, tolerance, checkpoint),
        )


def _iterate_until_converged(
    edges: DataFrame,
    damping: float,
    tolerance: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    edges = materialize(edges)
    nodes = materialize(
        edges.select(explode(array("source", "target")).alias("node")).distinct()
    )
    scores = nodes.withColumn("score", lit(1.0))
    node_count = nodes.count()
    if not node_count:
        return scores
    transitions = materialize(_build_transition_weights(edges, nodes, damping))

    steps = [col(f"step_{i}") for i in range(STEPS_PER_CYCLE + 1)]
    threshold = _convergence_threshold(steps[-1], node_count, damping, tolerance)
    residuals = [
        (current - previous) / threshold for previous, current in zip(steps, steps[1:])
    ]
    for cycle in itertools.count():
        history = scores.toDF("node", "step_0")
        for _ in range(STEPS_PER_CYCLE):
            history = _with_next_step(history, transitions, damping)
        history = checkpoint(history)
        weights = (
            _solve_extrapolation_weights(history, residuals)
            if cycle < EXTRAPOLATION_CYCLES
            else [0] * (STEPS_PER_CYCLE - 1) + [1]
        )
        score = _weighted_sum(steps[1:], weights)
        max_residual, mean_score = history.agg(
            F.max(F.abs(_weighted_sum(residuals, weights))), avg(score)
        ).first()
        if max_residual <= 1:
            return history.select("node", (score / mean_score).alias("score"))
        scores = history.select("node", greatest(score, lit(1 - damping)))


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return damped transition weights (``share``) from ``node`` to ``target``, plus a null-weight self-loop per node."""
    out_degrees = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup(edges, out_degrees, "source").select(
        "source", "target", damping * safe_divide("weight", "outgoing")
    )
    return transitions.toDF("node", "target", "share").union(
        nodes.select("node", "node", lit(None))
    )


def _with_next_step(
    history: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Add a column with the next step's scores. Self-loops carry earlier scores forward to avoid an extra join."""
    steps = history.columns[1:]
    previous_scores = [
        F.max(when(col("share").isNull(), col(step))).alias(step) for step in steps
    ]
    incoming_score = zeroifnull(F.sum(col("share") * col(steps[-1])))
    by_target = lookup(transitions, history, "node").groupBy(
        col("target").alias("node")
    )
    return by_target.agg(
        *previous_scores, (1 - damping + incoming_score).alias(f"step_{len(steps)}")
    )


def _convergence_threshold(
    score: Column, node_count: int, damping: float, tolerance: float
) -> Column:
    """Return the per-node residual threshold that guarantees all scores are within ``tolerance``.

    Residuals below a fraction f of the base score bound the relative error by f. So do residuals below f times the
    node's score divided by the mean length of walks ending at that node, which has a bound based on the node count.
    Combining both keeps the threshold for high-scoring hubs within double precision. Normalization at most doubles
    the error.
    """
    walk_length = (math.log(node_count / (1 - damping)) + 2) / (1 - damping)
    return (1 - damping + score / walk_length) * tolerance / (2 + tolerance) / 2


def _solve_extrapolation_weights(
    history: DataFrame, residuals: list[Column]
) -> list[float]:
    """Return the least-squares weights that minimize the combined residual, constrained to sum to 1."""
    cols = [f"change_{i}" for i in range(len(residuals))]
    sums = (
        history.select(residuals)
        .toDF(*cols)
        .selectExpr(*(f"sum({a} * {b})" for a in cols for b in cols))
        .first()
    )
    gram_matrix = np.reshape(sums, (len(cols), len(cols)))
    ridge = 1e-14 * max(np.trace(gram_matrix), 1) * np.eye(len(cols))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(cols)))
    return (weights / weights.sum()).tolist()


def _weighted_sum(values: list[Column], weights: list[float]) -> Column:
    return sum(value * weight for value, weight in zip(values, weights))
