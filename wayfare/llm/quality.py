"""A quality classifier: a factorization machine over words, text structure and metadata.

Pairwise interactions let a feature's effect depend on other features. For example, heavy
capitalization is normal in a short title but indicates low quality in a long, repetitive text. The
model is fitted on a bounded sample of labelled documents, has a fixed size, and scores every text
in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wayfare.llm.batches import limit_arrow_batch_size, slice_by_bytes
from wayfare.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from wayfare.llm.training import (
    SampleLimit,
    get_binary_labels,
    sample_labelled_docs,
    sigmoid,
)
from wayfare.llm.words import (
    WordBatch,
    segment_offsets,
    hash_strings,
    find_run_starts,
    to_utf8_buffers,
)
from wayfare.scratch import Steps

DEFAULT_SAMPLE_BOUND = SampleLimit(documents=2000, text_bytes=6 << 20)
FEATURE_BITS = 18

# The lowest feature indices are reserved for text statistics. Each statistic is encoded by linear
# interpolation between its two nearest knots.
_KNOTS = 16
_RESERVED_FEATURES = 32 * _KNOTS
_CHARACTER_CLASSES = (
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the metadata columns it reads in addition to ``text``."""

    machine: FactorizationMachine
    metadata: Sequence[str] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1.

        A null text is scored as empty, and null metadata is treated as a distinct value. Each row
        is scored independently, so duplicate rows get the same score.
        """
        limit_arrow_batch_size(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(self.machine))

        @arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorizationMachine(*broadcast_model.value)
            feature_batches = (
                _extract_features(texts[chunk], metadata[chunk])
                for chunk in slice_by_bytes(texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate([model.margins(batch) for batch in feature_batches])
                )
            )

        return docs.withColumn(
            "score", score(*_build_input_columns(docs, self.metadata))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_BOUND,
) -> QualityModel:
    """Fit a model on documents whose ``doc_id`` is in ``labels`` with a 0 or 1 in ``label_col``.

    ``metadata`` lists additional feature columns: numeric ones are bucketed by magnitude, and
    others are treated as categorical. With no training examples, every document scores 0.5.
    """
    inputs = docs.select(
        col("doc_id").cast("long"), *_build_input_columns(docs, metadata)
    )
    with Steps(docs.sparkSession) as steps:
        sample = sample_labelled_docs(
            inputs, steps.keep(get_binary_labels(docs, labels, label_col)), sample_limit
        )
    features = _extract_features(
        sample["text"].combine_chunks(), sample["metadata"].combine_chunks()
    )
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    model = fit_factorization_machine(features, targets, 1 << FEATURE_BITS, rank)
    # Correct the constant log-odds shift caused by sampling the classes at different rates.
    neg_weight, pos_weight = (
        weights[targets == label].max(initial=1) for label in (0, 1)
    )
    return QualityModel(
        model._replace(bias=model.bias + np.log(pos_weight / neg_weight)), metadata
    )


def _build_input_columns(
    docs: DataFrame, metadata: Sequence[str]
) -> tuple[Column, Column]:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return xxhash64(lit(name), value)

    hashes = array(*map(hash_column, metadata)).cast("array<long>")
    return make_valid_utf8("text").alias("text"), hashes.alias("metadata")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    words = WordBatch(texts)
    word_features = _hash_to_feature_index(hash_strings(words.plain_vocabulary))[
        words.codes
    ]
    keys = np.sort(words.owners << FEATURE_BITS | word_features)
    run_starts = find_run_starts(keys)
    word_keys = keys[run_starts]
    term_counts = np.diff(run_starts, append=len(keys))
    word_values = np.sqrt(term_counts / words.counts[word_keys >> FEATURE_BITS])

    knot_positions = np.sqrt(_compute_text_statistics(words).clip(0, 1)) * (_KNOTS - 2)
    stat_indices, doc_indices = np.indices(knot_positions.shape)
    knot_keys = (
        doc_indices << FEATURE_BITS | stat_indices * _KNOTS + knot_positions.astype(int)
    ).ravel()
    upper_weights = (knot_positions % 1).ravel()

    doc_prefixes = pc.list_parent_indices(metadata).to_numpy() << FEATURE_BITS
    metadata_keys = doc_prefixes | _hash_to_feature_index(
        metadata.flatten().to_numpy().view(np.uint64)
    )

    keys = np.concatenate([word_keys, knot_keys, knot_keys + 1, metadata_keys])
    values = np.concatenate(
        [word_values, 1 - upper_weights, upper_weights, np.ones(len(metadata_keys))]
    )
    order = np.argsort(keys, kind="stable")
    row_indices, feature_indices = np.divmod(keys[order], 1 << FEATURE_BITS)
    return SparseRows(
        segment_offsets(np.bincount(row_indices)),
        feature_indices,
        values[order].astype(np.float32),
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64((1 << FEATURE_BITS) - _RESERVED_FEATURES)).astype(
        np.int64
    ) + _RESERVED_FEATURES


def _compute_text_statistics(words: WordBatch) -> np.ndarray:
    """Compute per-text length, character, line and repetition statistics, on a 0 to 1 scale."""
    num_texts = len(words.counts)

    def average_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, num_texts) / words.counts.clip(1)

    def repeated_ngram_fraction(n: int) -> np.ndarray:
        starts = np.flatnonzero(words.remaining >= n)
        hashes = (words.run_hashes(starts, n) >> np.uint64(24)).astype(np.int64)
        keys = np.sort(words.owners[starts] << 40 | hashes)
        duplicates = keys[1:][keys[1:] == keys[:-1]]
        return np.bincount(duplicates >> 40, minlength=num_texts) / words.counts.clip(1)

    def fraction_of_words_containing(characters: bytes) -> np.ndarray:
        in_class = np.isin(np.arange(256), list(characters))
        return average_per_word(
            np.logical_or.reduceat(in_class[vocab_bytes], vocab_offsets[:-1])[
                words.codes
            ]
        )

    vocab_bytes, vocab_offsets = to_utf8_buffers(words.vocabulary)
    lengths = words.ends - words.starts
    newline_counts = np.diff(
        np.flatnonzero(words.data == 0x0A).searchsorted(words.byte_bounds)
    )
    return np.array(
        [
            (np.log2(words.counts + 1) / 16) ** 2,
            average_per_word(lengths) / 32,
            average_per_word(lengths <= 3),
            average_per_word(lengths > 15),
            newline_counts / words.counts.clip(1),
            average_per_word(
                (words.codes == np.roll(words.codes, 1)) & (words.positions > 0)
            ),
            *map(repeated_ngram_fraction, (1, 3)),
            *map(fraction_of_words_containing, _CHARACTER_CLASSES),
        ]
    )
