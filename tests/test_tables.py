"""Tests for published tables, cell tables and their file layouts."""

import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, collect_sorted_tuples
from wayfare.operators.cell_deletes import delete_families
from wayfare.operators.cell_layout import RangeLayout, HashLayout, AdaptiveLayout
from wayfare.operators.cell_reads import scan_keys
from wayfare.operators.cell_versions import deduplicate_versions
from wayfare.scratch import materialize, get_checkpoint_dir
from wayfare.sources.cell_table import CellTable, MissingFamilyError
from wayfare.sources.schemas import SCHEMAS

SPLIT_KEYS = ["anna", "hot", "hou"]


def read_sort_keys_by_file(table: CellTable) -> list[list[tuple]]:
    """Return the cell sort keys for each file of a table, in on-disk order."""
    paths = (uri.removeprefix("file://") for uri in table.writes().inputFiles())
    cells_by_file = (pq.ParquetFile(path).read().to_pylist() for path in paths)
    return [
        [(c["rowkey"], c["family"], c["qualifier"], -c["ts"]) for c in cells]
        for cells in cells_by_file
    ]


def get_region_index(rowkey: str) -> int:
    return sum(split_key <= rowkey for split_key in SPLIT_KEYS)


def create_cells_df(spark, *versions: tuple[int, str], family: str = "basic"):
    rows = [(0, "ann", family, "dep", ts, value) for ts, value in versions]
    return create_df(spark, rows, SCHEMAS["cell_store"])


def test_failed_write_preserves_existing_table(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_reader_has_snapshot_isolation_during_self_overwrite(spark, outputs):
    old_df = outputs.replace("numbers", spark.range(2))
    new_df = outputs.replace("numbers", old_df.selectExpr("id + 5 AS id"))
    assert (collect_sorted_tuples(old_df), collect_sorted_tuples(new_df)) == (
        [(0,), (1,)],
        [(5,), (6,)],
    )


def test_publish_from_stale_revision_fails(spark, outputs):
    table = outputs.table("numbers")
    base_revision = table.current()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(base_revision)


def test_current_returns_latest_revision(outputs):
    table = outputs.table("busy")
    for revision_number in range(20):
        assert table.current().number == revision_number
        table.publish(table.current())


def test_replace_partitions_changes_only_targeted_partitions(spark, outputs):
    table = outputs.table("days")
    schema = "dt string, n int"
    table.replace_partitions(
        create_df(spark, [("a", 1), ("b/c", 1), ("d", 1)], schema), "dt"
    )
    table.replace_partitions(create_df(spark, [("b/c", 2)], schema), "dt", ["dt=d"])
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b/c", 2)]


def test_snapshot_is_immutable(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(1))
    assert table.snapshot(at=datetime(2024, 12, 20, 6, 30)) == "numbers_20241220063000"
    table.snapshot("before")
    table.replace(spark.range(5))
    with pytest.raises(FileExistsError):
        table.snapshot("before")
    with pytest.raises(ValueError, match="not a snapshot name"):
        table.snapshot("../versions/9")
    assert collect_sorted_tuples(table.read_snapshot("before")) == [(0,)]


def test_unused_folders_excludes_current_revision_and_snapshots(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(1))
    table.snapshot("kept")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert [
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ] == [2]


def test_reading_missing_table_fails(outputs):
    assert not outputs.cell_table("missing").exists(["basic"])
    with pytest.raises(FileNotFoundError):
        outputs.cell_table("missing").versions()


def test_create_is_idempotent_and_validates_families(spark, outputs):
    table = outputs.cell_table("cells").create(["basic"])
    table.put(create_cells_df(spark, (1, "PEK")))
    assert table.create(["basic"]).versions().count() == 1
    with pytest.raises(MissingFamilyError, match="meta"):
        table.create(["basic", "meta"])


def test_undeclared_family_fails_put_and_is_skipped_by_bulk_load(spark, outputs):
    table = outputs.cell_table("cells").create(["basic"])
    mixed_families_df = create_cells_df(spark, (1, "PEK")).union(
        create_cells_df(spark, (1, "zh"), family="meta")
    )
    with pytest.raises(Exception, match="undeclared column family meta"):
        table.put(mixed_families_df)
    assert table.is_new()
    table.bulk_load(mixed_families_df, HashLayout())
    assert collect_sorted_tuples(table.versions(), "value") == [("PEK",)]


def test_last_write_wins_and_compaction_preserves_visible_versions(spark, outputs):
    table = outputs.cell_table("cells").create(max_versions=2)
    table.put(
        create_cells_df(spark, (1, "z"), (2, "z"), (3, "z")).withColumn("seq", lit(9))
    )
    table.bulk_load(create_cells_df(spark, (2, "b")), RangeLayout())
    table.put(create_cells_df(spark, (3, "a")))
    assert collect_sorted_tuples(table.versions(), "ts", "value") == [
        (2, "b"),
        (3, "a"),
    ]
    table.compact()
    assert collect_sorted_tuples(table.writes(), "ts", "value") == [(2, "b"), (3, "a")]


@pytest.mark.parametrize("keep_regions", [True, False])
def test_truncate_empties_table(spark, outputs, keep_regions):
    table = outputs.cell_table("cells").create(split_keys=SPLIT_KEYS)
    table.put(create_cells_df(spark, (1, "PEK")))
    table.truncate(keep_regions)
    assert table.versions().isEmpty()
    assert table.describe().split_keys == (SPLIT_KEYS if keep_regions else [])


@pytest.mark.parametrize("files, most", [(1, 1), (2, 2), (1000, 32)])
def test_hash_layout_files_are_sorted_and_partitioned_by_region_and_family(
    spark, inputs, outputs, files, most
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    cells_df = session.read.parquet(inputs.path("cell_store")).filter(
        "family IN ('basic', 'seen')"
    )
    table = CellTable(session, outputs.path("cells")).create(split_keys=SPLIT_KEYS)
    table.bulk_load(cells_df, HashLayout(files))

    file_counts = Counter()
    for keys in read_sort_keys_by_file(table):
        assert keys == sorted(keys)
        (partition,) = {
            (get_region_index(rowkey) + 1, family) for rowkey, family, *_ in keys
        }
        file_counts[partition] += 1
    assert most // 2 < max(file_counts.values()) <= most
    assert {
        (row.region_no, row.family): row.files for row in table.manifest().collect()
    } == file_counts
    assert collect_sorted_tuples(table.versions()) == collect_sorted_tuples(
        deduplicate_versions(cells_df)
    )


@pytest.mark.parametrize(
    "start, stop, regions",
    [("", "", "0123"), ("anna", "hot", "1"), ("b", "hott", "12")],
)
def test_scan_prunes_regions_outside_key_range(
    spark, inputs, outputs, start, stop, regions
):
    table = outputs.cell_table("cells").create(split_keys=SPLIT_KEYS)
    table.bulk_load(inputs.read("cell_store"), RangeLayout())
    table.put(create_cells_df(spark, (1, "PEK")).withColumn("rowkey", lit("bob")))
    scanned_df = table.scan(start, stop)
    assert set(re.findall(r"region=(\d)", " ".join(scanned_df.inputFiles()))) == set(
        regions
    )
    assert collect_sorted_tuples(scanned_df) == collect_sorted_tuples(
        scan_keys(table.writes(), start, stop)
    )


def test_published_input_is_scanned_in_place(inputs, outputs):
    table = outputs.cell_table("cells").create(split_keys=SPLIT_KEYS)
    table.put(inputs.read("cell_store"), layout=AdaptiveLayout())
    downstream_inputs = replace(inputs, locations={"cell_store": table.storage.path})
    scanned_df = downstream_inputs.scan_cells("anna", "hot")
    assert all(
        re.search("/cells/data/.*/region=1/", file) for file in scanned_df.inputFiles()
    )
    assert collect_sorted_tuples(scanned_df.drop("seq")) == collect_sorted_tuples(
        scan_keys(table.versions(), "anna", "hot")
    )


def test_deletes_rewrite_only_affected_regions_and_preserve_layout(
    spark, inputs, outputs
):
    def create_keys_df(*rowkeys):
        return create_df(spark, [(rowkey,) for rowkey in rowkeys], "rowkey string")

    table = outputs.cell_table("cells").create(split_keys=SPLIT_KEYS)
    table.put(inputs.read("cell_store"), layout=AdaptiveLayout(by_family=True))
    original_files = set(table.writes().inputFiles())
    for family in ("meta", "stat"):
        table.delete(
            partial(delete_families, families=[family]),
            create_keys_df("hot", "absent", None),
        )

    changed_files = original_files ^ set(table.writes().inputFiles())
    assert changed_files and all(
        "/region=2/of_family=" in file for file in changed_files
    )
    assert all(keys == sorted(keys) for keys in read_sort_keys_by_file(table))
    remaining_df = inputs.read("cell_store").filter(
        "rowkey != 'hot' OR family NOT IN ('meta', 'stat')"
    )
    assert collect_sorted_tuples(
        table.writes(), *remaining_df.columns
    ) == collect_sorted_tuples(remaining_df)
    result_df = table.get(create_keys_df("hot", "hot"), ["basic"])
    assert all("/region=2/of_family=basic/" in file for file in result_df.inputFiles())
    assert collect_sorted_tuples(
        result_df, *remaining_df.columns
    ) == collect_sorted_tuples(
        remaining_df.filter("rowkey = 'hot' AND family = 'basic'")
    )


def test_hash_layout_rejects_zero_files_per_region():
    with pytest.raises(ValueError, match="at least 1"):
        HashLayout(0)


@pytest.mark.parametrize("splits", [[], SPLIT_KEYS])
@pytest.mark.parametrize("whole_rows", [True, False])
def test_range_layout_files_are_sorted_and_do_not_overlap(
    spark, inputs, outputs, splits, whole_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cells_df = session.read.parquet(inputs.path("cell_store")).withColumn(
        "family", lit("basic")
    )
    table = CellTable(session, outputs.path("cells")).create(split_keys=splits)
    table.bulk_load(cells_df, RangeLayout(whole_rows=whole_rows))

    keys_by_file = sorted(read_sort_keys_by_file(table))
    all_keys = [key for keys in keys_by_file for key in keys]
    assert len(keys_by_file) > 1 and all_keys == sorted(set(all_keys))
    assert not whole_rows or all(
        prev[-1][0] < curr[0][0] for prev, curr in pairwise(keys_by_file)
    )
    assert not splits or all(
        get_region_index(keys[0][0]) == get_region_index(keys[-1][0])
        for keys in keys_by_file
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
