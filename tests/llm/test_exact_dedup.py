from tests.llm.corpus import create_docs_df, run_corpus_sql, uses_python_workers
from tests.support import assert_same_rows, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries, screening
from wayfare.llm.exact_dedup import drop_exact_duplicates, find_duplicates

LONG_TEXT = "long " * 200_000
ROWS = [
    (5, "a  b\n"),
    (2, "a\t\x0b\x0c\r\nb "),
    (3, "a b"),
    (4, "a b"),
    (6, None),
    (7, ""),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, LONG_TEXT + "x"),
    (11, "twice"),
    (11, "twice"),
    (None, "a b"),
]


def test_query_matches_reference_sql(spark):
    result = queries.exact_copies(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(result.toArrow(), run_corpus_sql("exact_copies"))
    assert not uses_python_workers(result)


def test_find_duplicates_handles_edge_cases(spark):
    assert collect_sorted_tuples(find_duplicates(create_docs_df(spark, ROWS))) == [
        (None, 3, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 2, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
        (11, 11, 2, False),
        (11, 11, 2, True),
    ]


def test_deduplicates_and_preserves_columns_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", 1)
    docs = create_docs_df(spark, ROWS + [(100 + i, "hot") for i in range(200)])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "digest") == [
        (n, "mine") for n in (2, 3, 4, 6, 8, 9, 11, 100)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates(create_docs_df(spark, []), carry=["digest"]).collect() == []
