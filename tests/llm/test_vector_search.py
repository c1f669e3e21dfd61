import math
import random

import pytest

from tests.llm.corpus import run_corpus_sql
from tests.support import (
    assert_same_rows,
    create_df,
    get_sample_data_dir,
    collect_sorted_tuples,
)
from wayfare.llm import queries
from wayfare.llm.vector_search import top_k_search


def create_vectors_df(spark, rows, element_type="long"):
    schema = f"vec_id long, embedding array<{element_type}>, shard string"
    return create_df(spark, [(*row, "mine") for row in rows], schema)


def brute_force_knn(query_rows, corpus_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        candidates = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in corpus_rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbors


def test_nearest_vectors_matches_sql(spark):
    result_df = queries.nearest_vectors(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(result_df.toArrow(), run_corpus_sql("nearest_vectors"))


@pytest.mark.parametrize("scale", [1, 10**9 + 1])
def test_tiled_search_with_multi_level_merge_matches_brute_force(spark, scale):
    rng = random.Random(0)
    rows = [(n, [scale * rng.randint(-1, 1) for _ in range(3)]) for n in range(60)]
    queries_df = create_vectors_df(spark, rows[:12])
    corpus_df = create_vectors_df(spark, rows)
    result_df = top_k_search(queries_df, corpus_df, k=4, block_rows=10, fan_in=2)
    assert collect_sorted_tuples(result_df) == brute_force_knn(rows[:12], rows, 4)


def test_ignores_duplicate_and_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, [])]
    ignored_rows = [(1, [1.0, 2.0]), (4, None), (5, [None])]
    ignored_rows += [(6, [math.nan]), (7, [-math.inf]), (None, [9.0])]
    vectors_df = create_vectors_df(spark, valid_rows + ignored_rows, "double")
    assert collect_sorted_tuples(
        top_k_search(vectors_df, vectors_df, block_rows=1)
    ) == brute_force_knn(valid_rows, valid_rows, 10)


def test_scores_saturate_on_overflow_and_empty_inputs_return_no_rows(spark):
    overflow_df = create_vectors_df(spark, [(1, [2**62]), (2, [-(2**62)])])
    empty_df = create_vectors_df(spark, [])
    assert (
        collect_sorted_tuples(top_k_search(overflow_df, overflow_df), "score")
        == [(1 - 2**63,)] * 2
    )
    assert (
        top_k_search(overflow_df, empty_df).collect()
        == top_k_search(empty_df, overflow_df).collect()
        == []
    )
