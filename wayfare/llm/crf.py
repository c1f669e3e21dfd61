"""Exact inference in a linear-chain conditional random field with the tags inside and outside.

The score of a tag sequence is the sum of the inside tokens' scores, plus ``coupling`` for each
adjacent pair of inside tokens. With two tags, any transition matrix reduces to this form.
"""

from typing import NamedTuple

import numpy as np

from wayfare.llm.words import find_run_starts

# Clip scores to this magnitude to avoid overflow; probabilities are already saturated beyond it.
SCORE_LIMIT = 40
# Process whole chains in batches of about this many tokens to keep temporary arrays small.
_TOKENS_PER_BATCH = 1 << 15


class Marginals(NamedTuple):
    """Each token's probability of being inside, the expected number of adjacent inside pairs, and
    the log partition function."""

    inside: np.ndarray
    adjacent: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, coupling: float
) -> Marginals:
    """Compute marginals for concatenated chains; ``is_start`` marks each chain's first token."""
    starts = np.flatnonzero(is_start)
    split_points = starts[find_run_starts(starts // _TOKENS_PER_BATCH)[1:]]
    batches = zip(np.split(scores, split_points), np.split(is_start, split_points))
    inside, adjacent, log_partition = zip(
        *(_compute_marginals(*batch, coupling) for batch in batches)
    )
    return Marginals(np.concatenate(inside), sum(adjacent), sum(log_partition))


def _compute_marginals(
    scores: np.ndarray, is_start: np.ndarray, coupling: float
) -> Marginals:
    odds = np.exp(scores.clip(-SCORE_LIMIT, SCORE_LIMIT))
    transition = np.exp(np.clip(coupling, -SCORE_LIMIT, SCORE_LIMIT))
    has_prev = (~is_start).astype(float)
    has_next = np.roll(has_prev, -1)
    forward = _prefix_scan(odds * transition * has_prev, odds, has_prev)
    backward = _prefix_scan(
        (odds * transition * has_next)[::-1], odds[::-1], has_next[::-1]
    )[::-1]
    inside_odds = forward * backward / odds
    both_inside = transition * forward[:-1] * backward[1:]
    adjacent = has_prev[1:] @ (
        both_inside / (1 + forward[:-1] + backward[1:] + both_inside)
    )
    return Marginals(inside_odds / (1 + inside_odds), adjacent, np.log1p(forward).sum())


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all t, with initial state 0.

    This is the forward recursion on odds. These maps are closed under composition, so adjacent
    steps are merged pairwise, and a chain of length n takes O(log n) array operations.
    """
    if len(a) <= 1:
        return b
    a1, b1, c1 = (values[:-1:2] for values in (a, b, c))
    a2, b2, c2 = (values[1::2] for values in (a, b, c))
    scale = 1 / (c2 * b1 + 1)
    x = b.copy()
    x[1::2] = _prefix_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
