"""Test cell write, read and delete semantics on small inputs."""

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_tuples
from wayfare.operators import cell_deletes, cell_reads, cell_versions, cell_writes
from wayfare.operators.cell_versions import CELL_COLUMNS
from wayfare.sources.schemas import SCHEMAS

TIMESTAMPED_VALUE_TYPE = "struct<value: string, ts: bigint>"


@pytest.fixture
def cells(spark):
    rows = [
        (1, "ann", "basic", "dep", 10, "old"),
        (2, "ann", "basic", "dep", 20, "rewritten"),
        (3, "ann", "basic", "dep", 20, "newest"),
        (4, "ann", "basic", "dep", 5, "late"),
        (5, "ann", "meta", "dep", 10, ""),
        (6, "anna", "basic", "dep", 10, "other"),
    ]
    return create_df(spark, rows, SCHEMAS["cell_store"])


@pytest.fixture
def ann(spark):
    return create_df(spark, [("ann",), ("ann",), (None,), ("nobody",)], "rowkey string")


def requests(spark, data_type: str, *contents):
    rows = [("ann", 7, content) for content in contents]
    return create_df(spark, rows, f"rowkey string, put_ts bigint, content {data_type}")


def written(entries_df) -> list[tuple]:
    return collect_sorted_tuples(entries_df, *CELL_COLUMNS[1:])


def remaining(cells_df) -> list[int]:
    return [seq for (seq,) in collect_sorted_tuples(cells_df, "seq")]


def test_explode_columns_emits_one_cell_per_entry_and_skips_empty_maps(spark):
    requests_df = requests(spark, "map<string, int>", [("a", 1), ("b", 2)], [], None)
    entries_df = cell_writes.explode_columns(requests_df, "content", "meta")
    assert written(entries_df) == [("meta", "a", 7, "1"), ("meta", "b", 7, "2")]


def test_value_timestamp_overrides_put_timestamp(spark):
    values = [("x", 1), ("y", None)]
    expected = [("meta", "a", 1, "x"), ("meta", "b", 7, "y")]
    map_entries = list(zip("ab", values))
    map_df = requests(spark, f"map<string, {TIMESTAMPED_VALUE_TYPE}>", map_entries)
    array_df = requests(spark, f"array<{TIMESTAMPED_VALUE_TYPE}>", values)
    nested_df = requests(
        spark,
        f"map<string, map<string, {TIMESTAMPED_VALUE_TYPE}>>",
        [("meta", map_entries)],
    )
    assert written(cell_writes.explode_columns(map_df, "content", "meta")) == expected
    assert (
        written(cell_writes.explode_values(array_df, "content", "meta", "ab"))
        == expected
    )
    assert written(cell_writes.explode_families(nested_df, "content")) == expected


@pytest.mark.parametrize(
    "values, headers", [("xyz", "ab"), ("x", "ab"), ("", "ab"), ("xy", "")]
)
def test_explode_values_truncates_to_shorter_of_values_and_headers(
    spark, values, headers
):
    requests_df = requests(spark, "array<string>", list(values))
    entries_df = cell_writes.explode_values(requests_df, "content", "basic", headers)
    assert collect_sorted_tuples(entries_df, "qualifier", "value") == list(
        zip(headers, values)
    )


def test_upsert_replaces_only_matching_version(spark, cells):
    puts_df = create_df(
        spark, [(0, "ann", "basic", "dep", 10, "put")], SCHEMAS["cell_store"]
    )
    merged_df = cell_versions.upsert(cells, puts_df).filter(
        "rowkey = 'ann' AND family = 'basic'"
    )
    assert collect_sorted_tuples(merged_df, "ts", "value") == [
        (5, "late"),
        (10, "put"),
        (20, "newest"),
    ]


def test_union_keeps_duplicates(cells):
    assert remaining(cell_versions.union_cells(cells, cells)) == sorted(
        [1, 2, 3, 4, 5, 6] * 2
    )


@pytest.mark.parametrize("limit", [1, 2, 9])
def test_overwrites_do_not_count_toward_version_limit(cells, limit):
    latest_df = cell_versions.keep_latest_versions(cells.filter("seq < 5"), limit)
    assert (
        collect_sorted_tuples(latest_df, "version_no", "value")
        == [(1, "newest"), (2, "old"), (3, "late")][:limit]
    )


def test_read_columns_returns_empty_list_for_missing_family(cells):
    result_df = cell_reads.read_columns(
        cells, {"basic": ["dep"], "meta": ["dep"]}, with_ts=True
    )
    assert collect_sorted_tuples(result_df) == [
        ("ann", [("dep", "newest", 20)], [("dep", "", 10)]),
        ("anna", [("dep", "other", 10)], []),
    ]


def test_filter_matches_only_latest_values(cells):
    fields = cell_reads.text_fields("basic", ["dep"])
    filtered_df = cell_reads.filter_rows(cells, fields, col("dep").isin("old", "other"))
    assert remaining(filtered_df) == [6]


def test_adjacent_range_scans_have_no_gap_or_overlap(cells):
    assert remaining(cell_reads.scan_keys(cells, stop="anna")) == [1, 2, 3, 4, 5]
    assert remaining(cell_reads.scan_keys(cells, start="anna")) == [6]


def test_row_key_can_match_multiple_owner_prefixes(spark):
    keys = ["a_1220_1220x", "a_1220", "a_1221", "ab_1220", "_1220", "a%_1220"]
    keys_df = create_df(spark, [(key,) for key in keys], "rowkey string")
    owners_df = create_df(
        spark, [("a",), ("a",), ("a_1220",), ("",), (None,)], "owner string"
    )
    assert collect_sorted_tuples(
        cell_reads.scan_prefixes(keys_df, owners_df, "_1220")
    ) == [
        ("", "_1220"),
        ("a", "a_1220"),
        ("a", "a_1220_1220x"),
        ("a_1220", "a_1220_1220x"),
    ]


def test_wide_row_numbering_is_independent_of_partitioning(inputs, large):
    many_partitions_df = cell_reads.read_raw(
        large.read.parquet(inputs.path("cell_store")), 3
    )
    assert collect_sorted_tuples(many_partitions_df) == collect_sorted_tuples(
        cell_reads.read_raw(inputs.read("cell_store"), 3)
    )


@pytest.mark.parametrize(
    "whole_row, targets, left",
    [
        (True, [("meta", None, None)], [6]),
        (False, [("basic", None, 10)], [5, 6]),
        (False, [("meta", "dep", None)], [1, 2, 3, 4, 6]),
        (False, [("basic", "dep", 20)], [1, 4, 5, 6]),
        (False, [(None, "dep", 20), None, ("basic", "dep", 11)], [1, 2, 3, 4, 5, 6]),
        (False, [], [1, 2, 3, 4, 5, 6]),
        (False, None, [1, 2, 3, 4, 5, 6]),
    ],
)
def test_delete_removes_only_cells_in_scope(spark, cells, whole_row, targets, left):
    deletes_df = create_df(
        spark, [(1, "ann", whole_row, targets)], SCHEMAS["cell_deletes"]
    )
    assert (
        remaining(
            cell_deletes.delete_scopes(
                cells, cell_deletes.extract_delete_scopes(deletes_df)
            )
        )
        == left
    )


def test_scope_list_lookup_matches_per_level_joins(inputs, monkeypatch):
    cells_df = inputs.read("cell_store")
    scopes_df = cell_deletes.extract_delete_scopes(inputs.read("cell_deletes"))
    scopes_per_row = [
        count for _, count in scopes_df.groupBy("rowkey").count().collect()
    ]
    assert min(scopes_per_row) <= cell_deletes.MAX_SCOPES_PER_CELL < max(scopes_per_row)
    list_lookup_rows = collect_sorted_tuples(
        cell_deletes.with_last_delete(cells_df, scopes_df)
    )
    monkeypatch.setattr(cell_deletes, "MAX_SCOPES_PER_CELL", 0)
    assert list_lookup_rows == collect_sorted_tuples(
        cell_deletes.with_last_delete(cells_df, scopes_df)
    )


@pytest.mark.parametrize("columns", [{}, {"basic": []}])
def test_empty_column_list_deletes_nothing(cells, ann, columns):
    assert remaining(cell_deletes.delete_columns(cells, ann, columns)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_empty_family_list_is_rejected(cells, ann):
    with pytest.raises(ValueError, match="at least one family"):
        cell_deletes.delete_families(cells, ann, [])


def test_replayed_delete_keeps_puts_with_same_or_higher_seq(spark, cells):
    puts = [(seq, "ann", "basic", "dep", seq, f"put {seq}") for seq in (1, 2, 3)]
    deletes_df = create_df(spark, [(2, "ann", True, None)], SCHEMAS["cell_deletes"])
    replayed_df = cell_deletes.replay(
        cells,
        create_df(spark, puts, SCHEMAS["cell_store"]),
        cell_deletes.extract_delete_scopes(deletes_df),
    )
    assert collect_sorted_tuples(replayed_df, "value") == [
        ("other",),
        ("put 2",),
        ("put 3",),
    ]
