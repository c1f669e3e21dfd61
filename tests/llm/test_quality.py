from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, held_out_accuracy
from tests.support import create_df, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.factorization import FactorizationMachine, SparseRows
from wayfare.llm.quality import fit_quality

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(4, 9)))
    features = np.array([1, 3, 4, 8])
    values = rng.normal(size=4)
    vectors = (model.factors[:, features] * values).T
    pairwise_sum = sum(u @ v for u, v in combinations(vectors, 2))
    margins = model.margins(SparseRows(np.array([0, 4]), features, values))
    assert margins == pytest.approx(
        [0.5 + model.weights[features] @ values + pairwise_sum]
    )


def test_query_is_accurate_on_held_out_documents(spark):
    scores = queries.quality_scores(spark, get_sample_data_dir("sf0.1"))
    assert held_out_accuracy(scores, "quality", "sf0.1") > 0.97


def test_model_learns_word_metadata_interaction(spark):
    cases = list(product(("tea", "oil"), ("menu", None))) * 20
    positive_cases = {("tea", "menu"), ("oil", None)}
    rows = [(n, *case, int(case in positive_cases)) for n, case in enumerate(cases)]
    docs = create_df(spark, rows, "doc_id long, text string, site string, quality int")
    scored_df = fit_quality(docs, docs, metadata=["site"]).score(docs)
    assert all(abs(row.score - row.quality) < 0.2 for row in scored_df.collect())


def test_scoring_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "spam " * 300_000),
        (4, "A b."),
        (4, "A b."),
        (None, "A b."),
    ]
    docs = create_docs_df(spark, rows)
    labels = create_df(
        spark, [(1, 0), (3, 0), (4, 1), (4, 1), (2, None), (None, 1)], LABEL_SCHEMA
    )
    _, scores = zip(
        *collect_sorted_tuples(fit_quality(docs, labels).score(docs), "doc_id", "score")
    )
    assert scores[0] == scores[4] == scores[5] > 0.5 > scores[1] == scores[2]
    assert 0 <= scores[3] < 0.5


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality(create_docs_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert (
        collect_sorted_tuples(
            model.score(create_docs_df(spark, [(1, "text"), (2, None)])), "score"
        )
        == [(0.5,)] * 2
    )
    assert model.score(create_docs_df(spark, [])).collect() == []
