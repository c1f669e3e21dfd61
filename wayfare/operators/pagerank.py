"""Weighted PageRank (Brin and Page, 1998), computed by iteratively joining edges with scores.

A dangling node distributes its score uniformly to all nodes, just like teleportation. This only
scales the result, so the iteration omits it and the scores are normalized at the end.

Disconnected components slow plain power iteration to well over a hundred iterations. Reduced rank
extrapolation (Sidi, 2008) cuts that to a third by periodically restarting from the weighted mean
of the recent iterates that minimizes the residual.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wayfare.operators.joins import skew_join
from wayfare.scratch import Steps, materialize

_STEPS_PER_EXTRAPOLATION = 10
_MAX_EXTRAPOLATIONS = 300


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``score`` of every ``node`` in ``edges`` (``origin, destination, weight``).

    Scores sum to 1. The iteration converges when the root mean square change in score, relative to
    the mean score, is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    with Steps(edges.sparkSession) as checkpoints:
        transitions = checkpoints.keep(_compute_transition_weights(edges, damping))
        scores = transitions.filter("is_own").selectExpr("node", "1D AS score_0")
        for _ in range(_MAX_EXTRAPOLATIONS):
            # These iterations form a single query plan, so later joins reuse the shuffled edges.
            for step in range(_STEPS_PER_EXTRAPOLATION):
                scores = _propagate_scores(
                    skew_join(transitions, scores, ["node"]), step, damping
                )
            scores, residual = _extrapolate(checkpoints.keep(scores))
            if residual <= tolerance:
                total = scores.agg(F.sum("score_0")).scalar()
                return materialize(
                    scores.select("node", (col("score_0") / total).alias("score"))
                )
    raise ArithmeticError(
        f"the scores still move by {residual}, more than the tolerance {tolerance}"
    )


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the fraction of its source node's score that each edge propagates.

    Every node also gets a zero-weight self-loop, which carries its score history forward.
    """
    endpoints = edges.selectExpr(
        "stack(2, origin, weight, destination, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    self_loops = nodes.selectExpr(
        "node", "node AS destination", "0D AS share", "true AS is_own"
    )
    out_edges = skew_join(edges.withColumnRenamed("origin", "node"), nodes, ["node"])
    return self_loops.union(
        out_edges.selectExpr(
            "node", "destination", f"{damping}D * weight / outgoing", "false"
        )
    )


def _propagate_scores(scored_edges: DataFrame, step: int, damping: float) -> DataFrame:
    """Sum edge contributions into each node's next score, keeping ``score_0`` to ``score_<step>``."""
    previous_scores = [
        f"max(score_{i}) FILTER (WHERE is_own) AS score_{i}" for i in range(step + 1)
    ]
    next_score = f"1 - {damping}D + sum(share * score_{step}) AS score_{step + 1}"
    return scored_edges.groupBy(col("destination").alias("node")).agg(
        *map(expr, [*previous_scores, next_score])
    )


def _extrapolate(score_history: DataFrame) -> tuple[DataFrame, float]:
    """Return the optimal weighted mean of the iterates as ``score_0``, and its RMS residual."""
    deltas = [
        f"(score_{step + 1} - score_{step})" for step in range(_STEPS_PER_EXTRAPOLATION)
    ]
    rows, columns = np.triu_indices(_STEPS_PER_EXTRAPOLATION)
    products = (
        f"coalesce(avg({deltas[i]} * {deltas[j]}), 0)" for i, j in zip(rows, columns)
    )
    gram = np.empty((_STEPS_PER_EXTRAPOLATION, _STEPS_PER_EXTRAPOLATION))
    gram[rows, columns] = gram[columns, rows] = score_history.selectExpr(
        *products
    ).first()
    # The deltas are nearly collinear, so add a small regularization term to the diagonal.
    weights = np.linalg.solve(
        gram + np.diag(gram.diagonal() * 1e-14 + 1e-100),
        np.ones(_STEPS_PER_EXTRAPOLATION),
    )
    weights /= weights.sum()
    mean = " + ".join(
        f"{weight:.17e} * score_{step + 1}" for step, weight in enumerate(weights)
    )
    return score_history.selectExpr("node", f"{mean} AS score_0"), math.sqrt(
        abs(weights @ gram @ weights)
    )
