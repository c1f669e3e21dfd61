"""Shared classifier training utilities: bounded sampling and small numerical optimizers."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    crc32,
    isnotnull,
    octet_length,
    xxhash64,
    zeroifnull,
)

from wayfare.operators.key_ranges import array_literal
from wayfare.operators.ranking import top_k
from wayfare.scratch import Steps

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def is_held_out(doc_id: Column | str = "doc_id", num_folds: int = 5) -> Column:
    """Flag one in ``num_folds`` documents as held out, by a CRC32 other tools can reproduce."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(doc_id.cast("string")) % num_folds == 0


def get_binary_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` per labelled document. Conflicts resolve to 1."""
    label = F.max((col(label_col).cast("int") > 0).cast("int"))
    return (
        labels.filter(isnotnull(label_col))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(label.alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` labels by hashing ``doc_id``."""
    return labels.orderBy(xxhash64("doc_id")).limit(max_rows)


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on a training sample: number of whole documents and total text bytes."""

    documents: int
    text_bytes: int


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Return a bounded, deterministic sample of ``docs`` labelled by :func:`get_binary_labels`.

    ``weight`` is the number of labelled documents each sampled row represents.
    """
    sample_key = xxhash64("doc_id")
    with Steps(docs.sparkSession) as steps:
        negative, positive = (
            sample_labels(labels.filter(col("label") == label), limit.documents)
            for label in (0, 1)
        )
        candidates = docs.join(broadcast(negative.union(positive)), "doc_id")
        candidates = steps.keep(top_k(candidates, ["doc_id"], ["text"], 1).drop("rk"))
        selected_ids = []
        remaining_bytes = [limit.text_bytes] * 2
        sizes = candidates.select(
            sample_key, "doc_id", "label", zeroifnull(octet_length("text"))
        )
        for _, doc_id, label, size in sorted(sizes.collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append(doc_id)
        is_selected = array_contains(
            array_literal(selected_ids, "bigint"), col("doc_id")
        )
        sample = candidates.filter(is_selected).toArrow().sort_by("doc_id")
        class_counts = dict(labels.groupBy("label").count().collect())
    classes = sample["label"].to_numpy()
    weights = (
        np.array([class_counts[label] for label in classes])
        / np.bincount(classes)[classes]
    )
    return sample.append_column("weight", pa.array(weights))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(objective: Objective, x0: np.ndarray, iterations: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns the value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=6)
    for _ in range(iterations):
        if np.abs(gradient).max(initial=0) < 1e-6:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return x
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression to binomial counts and return the coefficients, intercept first."""
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ coefficients
        loss = totals @ np.logaddexp(0, logits) - positives @ logits
        gradient = design_matrix.T @ (totals * sigmoid(logits) - positives)
        return (
            loss + penalty * coefficients @ coefficients / 2,
            gradient + penalty * coefficients,
        )

    return minimize(objective, np.zeros(design_matrix.shape[1]), iterations=200)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
