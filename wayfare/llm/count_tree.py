"""An R-tree over the count vectors of a bounded number of sets.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's
bounding box gives that bound for all sets in its subtree.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

TOKEN_BUCKETS = 256
FANOUT = 16


def count_vector(tokens: np.ndarray) -> np.ndarray:
    return np.bincount(
        (tokens % np.uint64(TOKEN_BUCKETS)).astype(np.intp), minlength=TOKEN_BUCKETS
    )


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check an overlap and set sizes against a Jaccard threshold using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A packed R-tree. Each level stores its nodes' upper corners and minimum set sizes."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        self._levels = [(corners, corners.sum(axis=1))]
        while len(self._levels[0][0]) > FANOUT:
            corners, sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                sizes, starts
            )
            self._levels.insert(0, parents)

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of all sets that may meet the threshold, best candidates first."""
        size, nodes = point.sum(), np.zeros(1, np.intp)
        for corners, sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlaps = np.minimum(corners[nodes], point).sum(axis=1)
            is_candidate = is_similar(
                overlaps, size, np.maximum(sizes[nodes], overlaps), threshold
            )
            nodes = nodes[is_candidate]
            overlaps = overlaps[is_candidate]
        return self._order[nodes[np.argsort(sizes[nodes] - 2 * overlaps)]]


class Page(NamedTuple):
    """A page of sorted token ``sets``. The first ``indexed`` sets are indexed in a tree, and each
    set from ``first_probe`` onward is joined with the indexed sets that precede it."""

    sets: Sequence[np.ndarray]
    indexed: int
    first_probe: int
    threshold: Fraction

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of each pair of similar sets."""
        for probe, candidates in self._candidates():
            for candidate in candidates:
                if jaccard := self._verify(probe, candidate):
                    yield probe, candidate, jaccard

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component.

        Pairs that already share a label skip verification, since they are already connected.
        """
        labels = labels.copy()
        for probe, candidates in self._candidates():
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._verify(probe, candidate):
                    smaller, larger = sorted((labels[probe], labels[candidate]))
                    labels[labels == larger] = smaller
        return labels

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        points = np.array([count_vector(tokens) for tokens in self.sets], np.int32)
        tree = CountTree(points[: self.indexed])
        for probe in range(max(self.first_probe, 1), len(points)):
            candidates = tree.search(points[probe], self.threshold)
            yield probe, candidates[candidates < probe]

    def _verify(self, probe: int, candidate: int) -> float | None:
        tokens = self.sets[probe]
        other_tokens = self.sets[candidate]
        overlap = np.count_nonzero(
            other_tokens.take(other_tokens.searchsorted(tokens), mode="clip") == tokens
        )
        if not is_similar(overlap, len(tokens), len(other_tokens), self.threshold):
            return None
        return overlap / (len(tokens) + len(other_tokens) - overlap)


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by bisecting at node boundaries on the highest-variance axis (size or count)."""
    if len(indices) <= FANOUT:
        return indices
    axes = np.column_stack([points[indices].sum(axis=1), points[indices]])
    indices = indices[np.argsort(axes[:, axes.var(axis=0).argmax()], kind="stable")]
    middle = 1 << (len(indices) - 1).bit_length() - 1
    halves = [
        _packing_order(points, half) for half in (indices[:middle], indices[middle:])
    ]
    return np.concatenate(halves)
