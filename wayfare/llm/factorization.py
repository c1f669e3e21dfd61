"""A second-order factorization machine for sparse rows (Rendle, "Factorization machines", 2010)."""

from typing import NamedTuple

import numpy as np

from wayfare.llm.training import sigmoid
from wayfare.llm.words import segment_offsets, segment_positions

_BATCH_ROWS = 32


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format; ``bounds`` holds offsets into ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.bounds)[indices]
        entries = np.repeat(self.bounds[indices], sizes) + segment_positions(sizes)
        return SparseRows(
            segment_offsets(sizes), self.features[entries], self.values[entries]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` within each row."""
        return np.add.reduceat(terms, self.bounds[:-1], axis=-1, dtype=float)


class FactorizationMachine(NamedTuple):
    """A ``bias``, a weight per feature, and one row of ``factors`` per latent dimension.

    The interaction weight of two features is the inner product of their factors.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row in time linear in its number of entries.

        The pairwise interactions sum to (square of the sum - sum of the squares) / 2.
        """
        margins = self.bias + rows.sums(self.weights[rows.features] * rows.values)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            margins += (rows.sums(terms) ** 2 - rows.sums(terms * terms)) / 2
        return margins


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    num_steps: int = 600,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.02,
) -> FactorizationMachine:
    """Minimize the logistic loss with mini-batch AdaGrad, using a fixed seed.

    Features unseen in training get zero weights and factors, so they do not affect predictions.
    """
    rng = np.random.default_rng(0)
    seen_ids, compact_ids = np.unique(rows.features, return_inverse=True)
    rows = rows._replace(features=compact_ids)
    theta = np.vstack(
        [np.zeros(len(seen_ids)), rng.normal(0, 0.01, (rank, len(seen_ids)))]
    )
    grad_sq_sums = np.ones_like(theta)
    bias = np.log((np.count_nonzero(labels) + 1) / (np.count_nonzero(labels == 0) + 1))
    for _ in range(num_steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        model = FactorizationMachine(bias, theta[0], theta[1:])
        errors = sigmoid(model.margins(batch)) - labels[batch_indices]
        sizes = np.diff(batch.bounds)
        terms = theta[1:, batch.features] * batch.values
        other_sums = np.repeat(batch.sums(terms), sizes, axis=1) - terms
        linear_grad = np.repeat(errors, sizes) * batch.values
        active_ids, inverse = np.unique(batch.features, return_inverse=True)
        gradient = np.array(
            [
                np.bincount(inverse, grad)
                for grad in (linear_grad, *(other_sums * linear_grad))
            ]
        )
        gradient += l2_penalty * theta[:, active_ids]
        grad_sq_sums[:, active_ids] += gradient**2
        theta[:, active_ids] -= (
            learning_rate * gradient / np.sqrt(grad_sq_sums[:, active_ids])
        )
    params = np.zeros((rank + 1, num_features), np.float32)
    params[:, seen_ids] = theta
    return FactorizationMachine(bias, params[0], params[1:])
