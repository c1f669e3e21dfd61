"""Word shingling and rarest-first prefix filtering for Jaccard similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, least, lit, log2
from xxhash import xxh3_128_digest

from wayfare.llm.batches import limit_arrow_batch_size, split_batches
from wayfare.llm.words import WordBatch, segment_offsets

# Number of hash buckets for word counts, which bounds the data collected and broadcast.
WORD_COUNTERS = 1 << 18
_SHINGLES_PER_WITNESS = 50
_PROFILE_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard index of their sets of ``width``-word shingles is at least
    ``percent / 100``.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle, and
    a text without words has none. Shingles are compared by 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"width must be at least 1 and percent from 1 to 100, got {self}"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.percent, 100)

    def shingle_sets(
        self, texts: pa.Array, log_frequencies: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        If ``log_frequencies`` is given, the top six bits of each hash hold the log frequency of the
        shingle's rarest word, so rare shingles sort first in an order shared by all texts.
        """
        words = WordBatch(pc.ascii_lower(texts))
        start_indices = np.flatnonzero(
            (words.remaining >= self.width) | (words.positions == 0)
        )
        widths = np.minimum(words.remaining[start_indices], self.width)
        hashes = words.run_hashes(start_indices, widths)
        if log_frequencies is not None:
            word_frequencies = log_frequencies[_counter_index(words)]
            offsets = (np.minimum(offset, widths - 1) for offset in range(self.width))
            min_frequencies = np.minimum.reduce(
                [word_frequencies[start_indices + offset] for offset in offsets]
            )
            hashes = min_frequencies.astype(np.uint64) << np.uint64(
                58
            ) | hashes >> np.uint64(6)
        return [
            _deduplicate_sorted(shingles)
            for shingles in np.split(
                hashes, start_indices.searchsorted(words.bounds[1:-1])
            )
        ]

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that ensures :meth:`witnesses` matches with any similar set."""
        return size * (100 - self.percent) // 100 + 1 + size // _SHINGLES_PER_WITNESS

    def witnesses(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set of this size and any similar set."""
        divisor = lit(100 * _SHINGLES_PER_WITNESS)
        return call_function("div", size * self.percent, divisor) + 1

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the ``size``, ``digest`` and ``prefix`` of its shingle set."""
        limit_arrow_batch_size(texts.sparkSession)
        broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(
            _compute_log_word_frequencies(texts)
        )

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingle_sets = self.shingle_sets(
                    batch["text"], broadcast_frequencies.value
                )
                prefixes = [
                    shingles[: self.prefix_length(len(shingles))]
                    for shingles in shingle_sets
                ]
                offsets = segment_offsets([len(prefix) for prefix in prefixes])
                flat_prefixes = np.concatenate(prefixes).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": [len(shingles) for shingles in shingle_sets],
                        "digest": [
                            xxh3_128_digest(shingles) for shingles in shingle_sets
                        ],
                        "prefix": pa.ListArray.from_arrays(offsets, flat_prefixes),
                    }
                )

        return texts.mapInArrow(build_profiles, _PROFILE_SCHEMA)


def _compute_log_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled word count of each hash bucket, as an integer from 0 to 63."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_COUNTERS, np.int64)
        for batch in split_batches(batches):
            buckets = _counter_index(WordBatch(pc.ascii_lower(batch["text"])))
            counts += np.bincount(buckets, minlength=WORD_COUNTERS)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonempty_buckets, "words": counts[nonempty_buckets]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "counter long, words long"
    )
    log_count = least(floor(log2(F.sum("words")) * 1.5), lit(63))
    frequency_table = (
        partial_counts.groupBy("counter").agg(log_count.alias("level")).toArrow()
    )
    log_frequencies = np.zeros(WORD_COUNTERS, np.uint8)
    log_frequencies[frequency_table["counter"].to_numpy()] = frequency_table[
        "level"
    ].to_numpy()
    return log_frequencies


def _counter_index(words: WordBatch) -> np.ndarray:
    return words.hashes.view(np.int64) & (WORD_COUNTERS - 1)


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
