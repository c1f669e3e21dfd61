"""Gradient-boosted trees over a few small integer features, compiled to a SQL expression.

The trees are fitted to feature patterns and their counts, pre-aggregated by Spark. Inference runs
entirely in Spark SQL.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wayfare.llm.training import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes rows with ``feature <= limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


class BoostedTrees(NamedTuple):
    trees: Sequence[Split | float]

    def margins(self, patterns: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of features."""
        return sum(
            (_predict(tree, patterns) for tree in self.trees), np.zeros(len(patterns))
        )

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the log-odds, given an expression for each feature."""

        def compile_node(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            condition = f"{feature_exprs[node.feature]} <= {node.limit}"
            return (
                f"if({condition}, {compile_node(node.low)}, {compile_node(node.high)})"
            )

        return " + ".join(map(compile_node, self.trees))


def fit_trees(
    patterns: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss; row i represents ``totals[i]`` examples."""
    trees, margins = [], np.zeros(len(patterns))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        gradients = totals * probs - positives
        hessians = totals * probs * (1 - probs)
        trees.append(
            _grow_tree(patterns, gradients, hessians, max_depth, learning_rate)
        )
        margins += _predict(trees[-1], patterns)
    return BoostedTrees(trees)


def _grow_tree(
    patterns: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_score = _structure_score(grad_sum, hess_sum) + _MIN_GAIN
    for feature, values in enumerate(patterns.T if max_depth and len(patterns) else ()):
        below = [
            np.bincount(values, weights).cumsum() for weights in (gradients, hessians)
        ]
        scores = _structure_score(*below) + _structure_score(
            grad_sum - below[0], hess_sum - below[1]
        )
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY))
    is_low = patterns[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(
            patterns[mask],
            gradients[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, low, high)


def _structure_score(grad_sum, hess_sum):
    return grad_sum**2 / (hess_sum + _L2_PENALTY)


def _predict(node: Split | float, patterns: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_low = patterns[:, node.feature] <= node.limit
    return np.where(is_low, _predict(node.low, patterns), _predict(node.high, patterns))
