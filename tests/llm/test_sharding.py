import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import uses_python_workers, load_sample_texts
from tests.support import create_df, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    find_moved_records,
    salt_hot_keys,
    write_shards,
)


def compute_shard_sizes(slot_map, slot_bytes):
    totals = Counter()
    for shard_id, size in zip(slot_map.owners, slot_bytes):
        totals[shard_id] += size
    return [totals[shard] for shard in range(slot_map.shards)]


def test_query_returns_balanced_shards_with_contiguous_positions(spark):
    result = queries.shard_assignment(spark, get_sample_data_dir("sf0.01"))
    rows, shards = result.collect(), defaultdict(list)
    encoded = {doc_id: text.encode() for doc_id, text in load_sample_texts()}
    expected = {
        doc_id: (len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(40))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)
    assert not uses_python_workers(result)


@pytest.mark.parametrize("shards", [30, 40, 41, 60])
def test_rebalancing_keeps_data_movement_near_minimum(shards):
    rng = random.Random(0)
    sizes = [rng.randrange(1000) for _ in range(4096)]
    old_map = SlotMap.blank(4096).rebalanced(sizes, 40)
    new_map = old_map.rebalanced(sizes, shards)
    assert max(compute_shard_sizes(new_map, sizes)) < 1.02 * sum(sizes) / shards
    assert sum(compute_shard_sizes(new_map, sizes)) == sum(sizes)
    moved_bytes = sum(
        size
        for size, src, dst in zip(sizes, old_map.owners, new_map.owners)
        if src != dst
    )
    assert moved_bytes / sum(sizes) <= abs(shards - 40) / max(shards, 40) + 0.01


def test_slot_map_versions_persist_and_identify_moved_records(spark, tmp_path):
    records = spark.range(2000).selectExpr("id AS doc_id", "id % 7 AS size")
    store = SlotMapStore(spark, str(tmp_path / "map"), slots=512)
    old_map = store.rebalance(records, 4)
    new_map = store.rebalance(records, 5)
    assert (store.load(1), store.latest(), new_map.version) == (old_map, new_map, 2)
    assert 200 < find_moved_records(records, old_map, new_map).count() < 600
    write_shards(records, new_map, str(tmp_path / "shards"))
    actual_df = spark.read.parquet(str(tmp_path / "shards"))
    expected_df = assign_shards(records, new_map)
    assert collect_sorted_tuples(actual_df, "doc_id", "shard") == collect_sorted_tuples(
        expected_df, "doc_id", "shard"
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, 5, "x"), (None, None, "x"), *[(1, 9, "x")] * 2]]
)
def test_assign_shards_handles_edge_cases(spark, tmp_path, rows):
    records = create_df(spark, rows, "doc_id long, size long, count string")
    assigned_df = assign_shards(
        records, SlotMapStore(spark, str(tmp_path)).rebalance(records, 2)
    )
    expected = [(0, 0, "x"), (0, 1, "x"), (1, 0, "x"), (1, 1, "x")]
    assert (
        collect_sorted_tuples(assigned_df, "shard", "position", "count")
        == expected[: len(rows)]
    )


def test_hot_keys_do_not_skew_shards_or_tasks(large, tmp_path, rows_per_task):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1 END AS doc_id"
    docs = large.range(0, 9000, 1, 8).selectExpr(doc_id_expr, "'same text' AS text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    positions_by_shard = defaultdict(list)
    for row in queries.shard_assignment(large, str(tmp_path)).collect():
        positions_by_shard[row.shard].append(row.slot)
    assert [sorted(positions) for positions in positions_by_shard.values()] == [
        list(range(225))
    ] * 40
    assert max(rows_per_task()) < 1500


@pytest.mark.parametrize("ids", [[], [*range(50), 3, None, *[7] * 30]])
def test_salting_changes_slots_only_for_hot_keys(spark, ids):
    records = create_df(spark, [(n, "x") for n in ids], "doc_id long, count string")
    salted_df = salt_hot_keys(records)
    slot_of = SlotMap.blank().slot_of
    assert collect_sorted_tuples(salted_df.drop("slot_key")) == collect_sorted_tuples(
        records
    )
    moved_df = salted_df.filter(slot_of("slot_key") != slot_of("doc_id"))
    assert {row.doc_id for row in moved_df.collect()} == {7} & set(ids)


def test_salting_handles_thousands_of_hot_keys(large):
    records = large.range(0, 28_000, 1, 4).selectExpr(
        "IF(id < 27000, id % 3000, id) AS doc_id"
    )
    salts = (
        salt_hot_keys(records)
        .selectExpr("doc_id < 3000 AS hot", "slot_key.salt")
        .distinct()
    )
    assert collect_sorted_tuples(salts.filter("salt IS NULL"), "hot") == [(False,)]
    assert collect_sorted_tuples(
        salts.filter("salt IS NOT NULL").groupBy("hot").count()
    ) == [(True, 27_000)]
