"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into it by the same small offset. Short anchors are hashed only at those positions. Any two
identical windows therefore contain a matching anchor at the same offset, regardless of alignment.

1. Shuffle the anchors and drop those that occur only once.
2. Extend the remaining anchors to their enclosing windows, and compare these by 128-bit hashes.
3. Keep the first occurrence of each window and remove the others from their documents.

Occurrences are never compared pairwise. Each task resolves duplicates within a batch locally and
shuffles one representative, so even a very frequent passage costs only one row per batch.

A shuffled window is several times larger than the word it starts at. Overlapping windows are
therefore stored as passages and hash-partitioned across passes. Each pass shuffles at most roughly
the size of the corpus, and only one pass's shuffle files are on disk at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    octet_length,
    rank,
)

from wayfare.llm.batches import (
    ARROW_BATCH_BYTES,
    limit_arrow_batch_size,
    slice_by_bytes,
    split_batches,
)
from wayfare.llm.screening import (
    select_id_and_text,
    bloom_filter_join,
    unique_column_name,
)
from wayfare.llm.words import (
    WordBatch,
    to_binary_array,
    segment_offsets,
    to_list_array,
    find_run_starts,
    mix64,
)
from wayfare.operators.joins import skew_join
from wayfare.scratch import Steps, materialize, short_lived_shuffles

# Perfect difference sets keyed by period: each non-zero residue is the difference of one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Compressed shuffle bytes per window, covering the shuffle by hash and the shuffle by document.
_WINDOW_BYTES = 40

_OCCURRENCE_SCHEMA = "doc_id long, start int, settled array<int>"
_PASSAGE_SCHEMA = "doc_id long, start long, n_windows long, text binary"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _AnchorLayout:
    """Anchor placement for a window size. Anchors span at least a third of it to stay selective."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if 3 * (period - 1) < 2 * self.window
        )

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    def hash_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in split_batches(batches, ARROW_BATCH_BYTES):
            words = WordBatch(batch["text"])
            start_indices = np.flatnonzero(
                in_cover[words.positions % self.period]
                & (words.remaining >= self.length)
            )
            keys = [words.run_hashes(start_indices, self.length)]
            first_indices = _first_occurrence_indices(keys)
            is_repeated = (
                np.bincount(first_indices, minlength=len(first_indices))[first_indices]
                > 1
            )
            row_indices = words.owners[start_indices]
            starts = words.positions[start_indices]
            yield from _build_occurrence_batches(
                batch, row_indices, starts, keys, first_indices, is_repeated
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend anchors to their enclosing windows, merging consecutive windows into passages."""
        for batch in split_batches(batches, ARROW_BATCH_BYTES):
            words = WordBatch(batch["text"])
            anchors = _to_batch_word_indices(words, batch["starts"])
            earliest_starts = anchors - np.minimum(
                words.positions[anchors], self.period - 1
            )
            is_candidate = _range_coverage_mask(
                earliest_starts, anchors + 1, len(words)
            )
            run_starts, run_ends = words.runs(
                is_candidate & (words.remaining >= self.window)
            )
            spans = map(
                slice, words.starts[run_starts], words.ends[run_ends + self.window - 2]
            )
            texts = pa.array(
                [words.data[span].tobytes() for span in spans], pa.binary()
            )
            doc_ids = batch["doc_id"].take(words.owners[run_starts])
            starts = words.positions[run_starts]
            column_names = ["doc_id", "start", "n_windows", "text"]
            yield pa.record_batch(
                [doc_ids, starts, run_ends - run_starts, texts], column_names
            )

    def hash_windows(
        self, pass_index: int, num_passes: int, passages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the windows that hash to ``pass_index``. Identical windows always share a pass."""
        for batch in split_batches(passages, ARROW_BATCH_BYTES):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            words = WordBatch(batch["text"])
            start_indices = np.flatnonzero(words.remaining >= self.window)
            hashes = words.run_hashes(start_indices, self.window)
            in_pass = hashes % np.uint64(num_passes) == pass_index
            start_indices = start_indices[in_pass]
            keys = [
                hashes[in_pass],
                words.run_hashes(start_indices, self.window, lane=1),
            ]
            first_indices = _first_occurrence_indices(keys)
            row_indices = words.owners[start_indices]
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            starts = (
                batch["start"].to_numpy()[row_indices] + words.positions[start_indices]
            )
            is_duplicate = (doc_ids != doc_ids[first_indices]) | (
                starts != starts[first_indices]
            )
            yield from _build_occurrence_batches(
                batch, row_indices, starts, keys, first_indices, is_duplicate
            )


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id`` or
    earlier in the same document. Duplicates are detected in the original input, before any removal.

    All rows and columns are returned. Duplicate words and their trailing whitespace are removed
    from ``text``. Adds or replaces ``n_words``, ``n_removed`` and ``removed`` (the removed ranges
    of word positions). A null text stays null and has no words. Rows with a null ``doc_id`` are
    unchanged. Rows that share a ``doc_id`` are treated as one document and have the same word
    positions removed.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[chunk], starts[chunk], window)
                for chunk in slice_by_bytes(texts)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    starts_col = unique_column_name()
    cleaned_col = unique_column_name()
    duplicates = _find_duplicate_windows(docs, _AnchorLayout(window)).toDF(
        "doc_id", starts_col
    )
    cleaned_df = skew_join(docs, duplicates, ["doc_id"], "left").withColumn(
        cleaned_col, clean_texts("text", starts_col)
    )
    fields = {
        name: col(cleaned_col)[name]
        for name in cleaned_df.schema[cleaned_col].dataType.names
    }
    return cleaned_df.withColumns(fields).drop(starts_col, cleaned_col)


def _find_duplicate_windows(docs: DataFrame, layout: _AnchorLayout) -> DataFrame:
    """Return the ``starts`` of duplicate windows per ``doc_id``, excluding first occurrences."""
    texts = select_id_and_text(docs).dropna()
    with short_lived_shuffles(docs.sparkSession), Steps(docs.sparkSession) as steps:
        anchors = texts.mapInArrow(
            layout.hash_anchors, f"key0 long, {_OCCURRENCE_SCHEMA}"
        )
        repeated_anchors = steps.keep(
            _collect_window_starts(
                anchors, count("*").over(Window.partitionBy("key0")) > 1
            )
        )
        passages = steps.keep(
            bloom_filter_join(texts, repeated_anchors).mapInArrow(
                layout.extend, _PASSAGE_SCHEMA
            )
        )
        occurrence_rank = rank().over(
            Window.partitionBy("key0", "key1").orderBy("doc_id", "start")
        )
        num_passes = _estimate_num_passes(texts, passages)
        duplicate_dfs = []
        for pass_index in range(num_passes):
            windows = passages.mapInArrow(
                partial(layout.hash_windows, pass_index, num_passes),
                f"key0 long, key1 long, {_OCCURRENCE_SCHEMA}",
            )
            duplicate_dfs.append(
                steps.keep(_collect_window_starts(windows, occurrence_rank > 1))
            )
        by_document = (
            reduce(DataFrame.union, duplicate_dfs)
            .repartition("doc_id")
            .groupBy("doc_id")
        )
        return materialize(
            by_document.agg(flatten(collect_list("starts")).alias("starts"))
        )


def _estimate_num_passes(texts: DataFrame, passages: DataFrame) -> int:
    """Estimate the number of passes needed to keep each shuffle no larger than the input text."""
    num_windows = passages.agg(F.sum("n_windows")).first()[0]
    if not num_windows:
        return 1
    return (
        num_windows * _WINDOW_BYTES // texts.agg(F.sum(octet_length("text"))).first()[0]
        + 1
    )


def _collect_window_starts(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Aggregate each document's start positions that match ``condition`` or were resolved locally."""
    matches = occurrences.withColumn("chosen", condition).filter(
        "chosen OR start IS NULL"
    )
    starts = concat(collect_list("start"), flatten(collect_set("settled")))
    by_document = matches.select("doc_id", "start", "settled").repartition("doc_id")
    return by_document.groupBy("doc_id").agg(starts.alias("starts"))


def _first_occurrence_indices(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Map each occurrence to the index of the first occurrence with the same keys."""
    order = np.argsort(keys[0])
    run_starts = find_run_starts(*(key[order] for key in keys))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, run_starts), np.diff(run_starts, append=len(order))
    )
    return first_indices


def _build_occurrence_batches(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    keys: Sequence[np.ndarray],
    first_indices: np.ndarray,
    is_resolved: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each key's first occurrence, and one per text with locally resolved starts."""
    doc_ids = batch["doc_id"].to_numpy()
    starts = starts.astype(np.int32)
    column_names = [
        *(f"key{lane}" for lane in range(len(keys))),
        "doc_id",
        "start",
        "settled",
    ]
    unique_indices = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    resolved_starts = to_list_array(
        starts[is_resolved], row_indices[is_resolved], len(doc_ids)
    )
    unique_keys = [key[unique_indices].view(np.int64) for key in keys]
    null_lists = pa.nulls(len(unique_indices), resolved_starts.type)
    yield pa.record_batch(
        [
            *unique_keys,
            doc_ids[row_indices[unique_indices]],
            starts[unique_indices],
            null_lists,
        ],
        column_names,
    )
    synthetic_keys = [mix64(doc_ids.view(np.uint64)).view(np.int64)] * len(keys)
    doc_rows = pa.record_batch(
        [*synthetic_keys, doc_ids, pa.nulls(len(doc_ids), pa.int32()), resolved_starts],
        column_names,
    )
    yield doc_rows.take(np.unique(row_indices[is_resolved]))


def _to_batch_word_indices(words: WordBatch, starts: pa.Array) -> np.ndarray:
    """Convert per-text word positions to batch-wide indices, dropping any past the end of a text."""
    row_indices = pc.list_parent_indices(starts).to_numpy()
    positions = starts.flatten().to_numpy()
    return (words.bounds[row_indices] + positions)[
        positions < words.counts[row_indices]
    ]


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:-1] > 0


def _remove_windows(texts: pa.Array, starts: pa.Array, window: int) -> pa.StructArray:
    words = WordBatch(texts)
    start_indices = _to_batch_word_indices(words, starts)
    is_removed = _range_coverage_mask(
        start_indices,
        start_indices + np.minimum(words.remaining[start_indices], window),
        len(words),
    )
    run_starts, run_ends = words.runs(is_removed)
    row_indices = words.owners[run_starts]

    next_word_start = np.append(words.starts, len(words.data))[run_ends]
    text_end = words.byte_bounds[row_indices + 1]
    byte_ranges = np.column_stack(
        [words.starts[run_starts], np.minimum(next_word_start, text_end)]
    )
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)).astype(np.int64)

    cleaned_sizes = np.diff(words.byte_bounds) - sum_per_text(
        byte_ranges[:, 1] - byte_ranges[:, 0]
    )
    cleaned_texts = (
        to_binary_array(retained_bytes, segment_offsets(cleaned_sizes))
        .cast(pa.binary())
        .view(pa.string())
    )
    cleaned_texts = pc.if_else(texts.is_valid(), cleaned_texts, None)
    word_ranges = [
        (indices - words.bounds[row_indices]).astype(np.int32)
        for indices in (run_starts, run_ends)
    ]
    removed_ranges = to_list_array(
        pa.StructArray.from_arrays(word_ranges, ["start", "end"]),
        row_indices,
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [
            cleaned_texts,
            words.counts,
            sum_per_text(run_ends - run_starts),
            removed_ranges,
        ],
        ["text", "n_words", "n_removed", "removed"],
    )
