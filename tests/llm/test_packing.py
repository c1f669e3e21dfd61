import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_docs_df, load_sample_texts
from tests.support import get_sample_data_dir
from wayfare.llm import packing, queries
from wayfare.llm.tokens import TokenEncoder

FRAGMENTS = [*"ab é1.'\n\t  \u0085😀", "  ", "'s", " the", "<|endoftext|>"]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400, database=None)
    @given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False)
            assert list(token_ids[start:end]) == expected.ids

    assert_token_ids_match()


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    lengths = [rng.randint(1, 20) for _ in range(400)]

    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, sequence, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        costs = {
            n: sum_squared_gap_counts(gaps | {n: gap - length})
            for n, gap in gaps.items()
            if gap >= length
        }
        assert costs[sequence] == min(costs.values()) if costs else sequence not in gaps
        assert offset == 20 - gaps.get(sequence, 20)
        gaps[sequence] = 20 - offset - length


def test_query_packs_all_tokens_with_high_utilization(spark, ids_of):
    rows = queries.packed_pieces(spark, get_sample_data_dir("sf0.01")).collect()
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in load_sample_texts()
    }
    sequences = defaultdict(list)
    packed_counts = Counter()
    for row in sorted(rows):
        assert row.start == packed_counts[row.doc_id] and (
            row.piece == 0 or row.length == 1024
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
        packed_counts[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert len(sequences) * 1024 < 1.01 * packed_counts.total()


def test_packing_round_trip_preserves_tokens_of_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "long text " * 3000),
        *[(4, "again")] * 300,
    ]
    pieces = packing.tokenize_and_split(
        create_docs_df(spark, rows), get_tokenizer_path(), 2, capacity=64
    )
    packed_df = packing.pack_pieces(pieces, capacity=64, pool_pieces=100)
    unpacked = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        unpacked.update(
            (doc_id, token)
            for doc_id, part in zip(sequence.doc_ids, parts)
            for token in part
        )
    assert unpacked == Counter(
        (doc_id, token) for doc_id, text in rows for token in ids_of(text)
    )
    assert (
        len({row.sequence_id >> 32 for row in packed_df.filter("doc_id = 4").collect()})
        == 4
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_plan(create_docs_df(spark, [])).collect() == []
