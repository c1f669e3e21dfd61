"""Vectorized word tokenization and hashing for a batch of texts within a task."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The two odd multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), values
    )


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the sizes of consecutive segments."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
    return mix64(hashes + np.uint64(seed)) if seed else hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_HASH_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_HASH_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


class WordBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return. ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` has
    ``counts[i]`` words, starting at word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_buffers(texts)
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each word within its text."""
        return segment_positions(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self.data[self._in_word], segment_offsets(self.ends - self.starts)
        )
        return words.view(pa.large_string()).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def plain_vocabulary(self) -> pa.Array:
        """The vocabulary, lowercased and stripped of leading and trailing punctuation."""
        return pc.utf8_lower(pc.utf8_trim(self.vocabulary, _PUNCTUATION))

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def character_ranges(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the given words' start and end offsets within their texts, in code points."""
        text_starts = self.byte_bounds[self.owners[word_indices]]
        offsets = np.array(
            [text_starts, self.starts[word_indices], self.ends[word_indices]]
        )
        offsets -= np.flatnonzero(self.data & 0xC0 == 0x80).searchsorted(offsets)
        return offsets[1:] - offsets[0]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open word ranges where ``mask`` is true, split at text boundaries."""
        is_run_start = mask & (~np.roll(mask, 1) | (self.positions == 0))
        is_run_end = mask & (~np.roll(mask, -1) | (self.remaining == 1))
        return np.flatnonzero(is_run_start), np.flatnonzero(is_run_end) + 1

    def run_hashes(
        self, start_indices: np.ndarray, n: int | np.ndarray, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the word n-gram at each of ``start_indices``.

        Uses a polynomial rolling hash of the word hashes, computed from prefix sums in constant
        time per n-gram. ``lane`` (0 or 1) selects one of two hash functions.
        """
        base = _HASH_MULTIPLIERS[lane]
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(base, -1, 1 << 64), np.uint64)
        )
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=sums[1:])
        return mix64(
            (sums[start_indices + n] - sums[start_indices])
            * inverse_powers[start_indices]
        )
