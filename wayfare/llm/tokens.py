"""Batch tokenization with a cache to avoid re-encoding repeated words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wayfare.llm.words import to_binary_array, segment_offsets, to_utf8_buffers

_CACHE_BYTES = 12 << 20
_CHUNKS_PER_CALL = 64
_ID_BYTES = 4


class TokenEncoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with a following space. Texts are split
    into chunks at these boundaries, and their token ids are cached up to a fixed memory limit.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_bytes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Null is treated as empty."""
        data, offsets = to_utf8_buffers(texts)
        if self._token_bytes is None:
            return self._encode_whole(to_binary_array(data, offsets))
        is_boundary = _safe_split_mask(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_utf8_buffers(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[chunk_offsets.searchsorted(offsets)] // _ID_BYTES,
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, encoding only cache misses."""
        cache_indices = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(cache_misses)])
        if self._known.nbytes + cache_misses.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks together where tokens can't merge, then split the ids by byte length."""
        data, offsets = to_utf8_buffers(chunks)
        needs_split = ~_safe_split_mask(data)[offsets]
        needs_split[::_CHUNKS_PER_CALL] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[needs_split]))
        token_offsets = segment_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return to_binary_array(ids.view(np.uint8), token_offsets * _ID_BYTES)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.view(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, segment_offsets([len(encoding) for encoding in encodings])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets where a space follows a character known not to be whitespace.

    The mask includes an entry for the end offset.
    """
    after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte_letter = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[2:-1] = (data[2:] == 0x20) & (after_ascii | after_two_byte_letter)
    return is_safe


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token id's byte length.

    Returns None unless the tokenizer preserves all bytes and splits at spaces.
    """
    pre_tokenizer, model, added_tokens = (
        config[key] for key in ("pre_tokenizer", "model", "added_tokens")
    )
    supports_chunking = (
        config["normalizer"] is None
        and (pre_tokenizer or {}).get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not supports_chunking:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths.update(
        (token["id"], len(token["content"].encode())) for token in added_tokens
    )
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
