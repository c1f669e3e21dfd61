import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.llm.corpus import (
    create_docs_df,
    generate_random_words,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_rows, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.substring_dedup import DIFFERENCE_COVERS, remove_duplicate_substrings


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        results[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ], len(removed)
    return results


def get_file_sizes(directories):
    sizes = {}
    for parent, _, names in (
        entry for directory in directories for entry in os.walk(directory)
    ):
        for path in (os.path.join(parent, name) for name in names):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def measure_peak_disk_usage(spark, action):
    """Return the result of ``action`` and the peak bytes used by new shuffle and scratch files."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    directories = [
        *block_manager.localDirsString(),
        spark.conf.get("spark.checkpoint.dir"),
    ]
    baseline = get_file_sizes(directories)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            sizes = get_file_sizes(directories)
            peak_bytes = max(
                peak_bytes, sum(sizes[path] for path in sizes.keys() - baseline.keys())
            )
            time.sleep(0.02)
    return future.result(), peak_bytes


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_matches_sql(spark):
    result_df = queries.repeated_passages(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(result_df.toArrow(), run_corpus_sql("repeated_passages"))


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_finds_minimum_length_duplicates_at_every_offset(spark, window):
    rng, texts = random.Random(window), []
    for _ in range(400):
        passage = generate_random_words(rng, window + rng.choice((-1, 0, 0, 3)))
        for _ in range(2):
            texts.append(
                generate_random_words(rng, rng.randrange(32))
                + passage
                + generate_random_words(rng, rng.randrange(2))
            )
    texts += [generate_random_words(rng, 60_000, vocabulary=2), ["echo"] * 500]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    deduped_rows = remove_duplicate_substrings(
        create_docs_df(spark, rows), window
    ).collect()
    actual = {
        row.doc_id: (split_words(row.text), row.n_removed) for row in deduped_rows
    }
    assert actual == brute_force_dedup(rows, window)


def test_disk_usage_stays_near_input_size_when_every_passage_is_duplicated(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_random_words(rng, 500)) for _ in range(600)] * 2
    rows = list(enumerate(texts))
    docs_df = create_docs_df(spark, rows)
    deduped_rows, peak_bytes = measure_peak_disk_usage(
        spark, lambda: remove_duplicate_substrings(docs_df).collect()
    )
    actual = {
        row.doc_id: (split_words(row.text), row.n_removed) for row in deduped_rows
    }
    assert actual == brute_force_dedup(rows, 20)
    assert 0 < peak_bytes / sum(map(len, texts)) < 3


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "é b c"),
        (1, "é b c"),
        (2, " x\né b\tc  y "),
        (3, None),
        (4, ""),
        (None, "é b c"),
    ]
    deduped_df = remove_duplicate_substrings(create_docs_df(spark, rows), window=3)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_words", "removed", "start"
    ) == [
        (None, "é b c", 3, [], "mine"),
        (1, "é b c", 3, [], "mine"),
        (1, "é b c", 3, [], "mine"),
        (2, " x\ny ", 5, [(1, 4)], "mine"),
        (3, None, 0, [], "mine"),
        (4, "", 0, [], "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []
