"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import create_docs_df, uses_python_workers, load_sample_texts
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.pii import fit_detector
from wayfare.llm.pii_examples import generate_synthetic_examples


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


STANDARD_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def find_standard_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_query_detects_standard_spans_without_flagging_clean_documents(spark):
    result = queries.personal_data(spark, get_sample_data_dir("sf0.01"))
    for row, (doc_id, text) in zip(
        sorted(result.collect()), sorted(load_sample_texts()), strict=True
    ):
        spans = [":".join(map(str, span)) for span in find_standard_spans(text)]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in STANDARD_FORMATS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
    assert not uses_python_workers(result)


def test_spans_marked_certain_match_reference_regexes_on_random_texts(spark, detector):
    rng = random.Random(0)
    fragments = [*"a_@@...--+  (é😀\n", "0", "00", "25", "256", "1.1"]
    fragments += ["b@c.d", "+4 1234", "4111111111111111"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(1500)]
    for row in detector.detect(create_docs_df(spark, rows)).collect():
        certain_spans = [span[:3] for span in row.spans if span.certain]
        assert sorted(certain_spans) == sorted(find_standard_spans(row.text)), row.text


def test_detector_outperforms_regex_baseline_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = list(enumerate(detector.detect(examples).collect()))
    true_spans = {(n, *span) for n, row in rows for span in row.truth}
    predicted_spans = {(n, *span[:3]) for n, row in rows for span in row.spans}
    certain_spans = {
        (n, *span[:3]) for n, row in rows for span in row.spans if span.certain
    }
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )
    assert len(true_spans & certain_spans) < 0.5 * len(true_spans)


def test_redaction_uses_context_and_handles_edge_cases(spark, detector):
    cases = [
        (None, None),
        ("", ""),
        ("😀 ann@site.org or bo [at] site [dot] com é", "😀 <EMAIL> or <EMAIL> é"),
        ("please call 4155550132 now", "please call <PHONE> now"),
        ("your order 4155550132 left", "your order 4155550132 left"),
        ("from 10.0.0.12 4111111111111111 on", "from <IP> <CARD> on"),
        ("from 10.0.0.12 4111111111111111 on", "from <IP> <CARD> on"),
    ]
    rows = [(n or None, text) for n, (text, _) in enumerate(cases)]
    redacted_df = detector.redact(create_docs_df(spark, rows))
    assert [
        text for _, text in collect_sorted_tuples(redacted_df, "doc_id", "text")
    ] == [case[1] for case in cases]
    assert detector.redact(create_docs_df(spark, [])).collect() == []


def test_long_repetitive_texts_avoid_overflow_and_quadratic_runtime(spark, detector):
    texts = ["7" * 300_000, "a" * 300_000 + " @", "x@y" + ".z" * 100_000]
    texts += ["1 " * 100_000, "a@b.c, " * 5000]
    redacted_df = detector.redact(create_docs_df(spark, enumerate(texts)))
    assert [
        len(spans) for _, spans in collect_sorted_tuples(redacted_df, "doc_id", "spans")
    ] == [0, 0, 1, 0, 5000]
