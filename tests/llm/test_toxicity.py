import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    create_docs_df,
    held_out_accuracy,
    generate_random_words,
    load_sample_rows,
)
from tests.support import create_df, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.crf import forward_backward
from wayfare.llm.toxicity import fit_toxicity_model, fit_toxicity_model_from_spans
from wayfare.llm.training import SampleLimit, get_binary_labels, sample_labelled_docs

LABEL_SCHEMA = "doc_id long, toxic int"
# A made-up two-word insult.
TOXIC_PHRASE = "grumble snork"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        words = generate_random_words(rng, 40, vocabulary=300)
        words.insert(rng.randrange(40), TOXIC_PHRASE if doc_id % 4 == 0 else "fine")
        rows.append((doc_id, " ".join(words)))
    rows += [
        (doc_id, f"w1 harmless w2 {TOXIC_PHRASE} w3") for doc_id in range(200, 300, 4)
    ]
    rows += [(301, None), (None, TOXIC_PHRASE), rows[0]]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (1, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        create_docs_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 1.5])
def test_forward_backward_matches_brute_force(coupling):
    scores = np.random.default_rng(0).normal(0, 2, 11)
    is_first = np.isin(np.arange(11), (0, 1, 8))
    tag_sequences = np.array(list(product((0, 1), repeat=11)))
    adjacent_counts = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1] * ~is_first[1:]
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + coupling * adjacent_counts)
    marginals = forward_backward(scores, is_first, coupling)
    assert marginals.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.adjacent == pytest.approx(
        weights @ adjacent_counts / weights.sum()
    )
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))


def test_toxicity_scores_are_accurate_on_held_out_documents(spark):
    scores_df = queries.toxicity_scores(spark, get_sample_data_dir("sf0.1"))
    assert held_out_accuracy(scores_df, "toxic", "sf0.1") > 0.96
    # Some low-quality documents lost their toxic words but kept the label, which no model can predict.
    high_quality_ids = [
        row["doc_id"] for row in load_sample_rows("labels", "sf0.1") if row["quality"]
    ]
    assert (
        held_out_accuracy(
            scores_df.filter(f"doc_id IN {tuple(high_quality_ids)}"), "toxic", "sf0.1"
        )
        > 0.99
    )


def test_spans_use_code_point_offsets_and_reach_end_of_long_texts(spark, model):
    rows = [(1, "é😀 w7  Grumble snork! w9"), (2, "w5 w6 " * 100_000 + TOXIC_PHRASE)]
    for row in model.score(create_docs_df(spark, rows)).collect():
        (span,) = row.spans
        assert row.text[span.start : span.end].lower().rstrip("!") == TOXIC_PHRASE


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    rng, rows = random.Random(0), []
    for doc_id, phrase in enumerate([TOXIC_PHRASE, "grumble", "snork"] * 40):
        prefix, suffix = (
            " ".join(generate_random_words(rng, 9, vocabulary=30)) for _ in range(2)
        )
        spans = (
            [(len(prefix) + 3, len(prefix) + 3 + len(TOXIC_PHRASE))]
            if phrase == TOXIC_PHRASE
            else []
        )
        rows.append((doc_id, f"{prefix} é {phrase} {suffix}", spans))
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    model = fit_toxicity_model_from_spans(create_df(spark, rows, schema))
    (row,) = model.score(
        create_docs_df(spark, [(1, f"w1 snork w2 {TOXIC_PHRASE} w3 grumble w4")])
    ).collect()
    assert [span[:2] for span in row.spans] == [(12, 25)] and row.score > 0.5


def test_drop_toxic_keeps_non_toxic_and_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "w8 harmless w9"),
        (None, "w1"),
        (4, TOXIC_PHRASE),
        (4, TOXIC_PHRASE),
    ]
    filtered_df = model.drop_toxic(create_docs_df(spark, rows))
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (n, "mine") for n in (None, 1, 2, 3)
    ]


def test_model_fit_on_empty_data_flags_nothing(spark):
    model = fit_toxicity_model(
        create_docs_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert model.drop_toxic(create_docs_df(spark, [(1, TOXIC_PHRASE)])).count() == 1
    assert model.score(create_docs_df(spark, [])).collect() == []


def test_sampling_respects_limits_and_reweights_rows(spark):
    docs_df = create_docs_df(spark, [(n, "x" * 10) for n in range(100)]).select(
        "doc_id", "text"
    )
    labels_df = create_df(spark, [(n, int(n < 4)) for n in range(200)], LABEL_SCHEMA)
    sample = sample_labelled_docs(
        docs_df, get_binary_labels(docs_df, labels_df, "toxic"), SampleLimit(20, 85)
    )
    rows = sorted(zip(sample["label"].to_pylist(), sample["weight"].to_pylist()))
    assert rows == [(0, 12.0)] * 8 + [(1, 1.0)] * 4
