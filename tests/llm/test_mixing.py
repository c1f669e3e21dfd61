import random
from collections import Counter, defaultdict
from itertools import accumulate

from tests.llm.corpus import uses_python_workers, load_sample_rows, split_words
from tests.support import create_df, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    build_source_schedule,
)

SCHEMA = "doc_id long, text string, source string, size string"


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert compute_capped_targets([1, 2, 3], [300, 50, 12], 100) == [38, 50, 12]
    assert compute_capped_targets([1, 0, 1], [10, 10, 0], 100) == [10, 0, 0]


def test_query_meets_all_source_targets(spark):
    result = queries.source_mix(spark, get_sample_data_dir("sf0.01"))
    rows = result.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in load_sample_rows("documents"):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    targets = compute_capped_targets(
        list(weights.values()), [3 * sizes[s] for s in weights], sizes.total()
    )
    for row in rows:
        sampled_sizes[row.source] += row.taken
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
    assert len(rows) == 1000
    assert sampled_sizes == dict(zip(weights, map(round, targets)))
    assert not uses_python_workers(result)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = [1700, 0, 40, 900, 360]
    scheduled = Counter()
    schedule = collect_sorted_tuples(build_source_schedule(spark, block_counts))
    for position, (slot, source, block) in enumerate(schedule):
        assert (slot, block) == (position, scheduled[source])
        scheduled[source] += 1
        assert all(
            abs(scheduled[i] - (slot + 1) * count / 3000) < 4
            for i, count in enumerate(block_counts)
        )
    assert [scheduled[i] for i in range(5)] == block_counts


def test_slots_are_full_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice("aaaab"), "mine") for n in range(150)
    ]
    docs = create_df(spark, rows, SCHEMA)
    pieces, repartitioned_pieces = (
        collect_sorted_tuples(
            mix_sources(
                docs.repartition(num_partitions), {"a": 1, "b": 1}, block_size=16
            ).pieces
        )
        for num_partitions in (1, 5)
    )
    assert pieces == repartitioned_pieces
    slots = defaultdict(list)
    for slot, offset, *_, length in pieces:
        slots[slot].append((offset, length))
    assert list(slots) == list(range(len(slots)))
    for offsets, lengths in (zip(*spans) for spans in slots.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    assert sum(sum(spans[-1]) != 16 for spans in slots.values()) <= 2


def test_mix_sources_handles_edge_cases(spark):
    rows = [(1, "w " * 100_000, "a"), (2, "x y", None), (2, "x y", None)]
    rows += [(3, None, "b"), (None, "z", "é")]
    docs = create_df(spark, [(*row, "mine") for row in rows], SCHEMA)
    mix = mix_sources(docs, queries.cycling_weights)
    expected_usage = [(None, 1, 3), (1, 100_000, 99_990), (2, 4, 12), (3, 0, 0)]
    assert (
        collect_sorted_tuples(mix.usage(), "doc_id", "size", "taken") == expected_usage
    )
    row_counts = Counter(collect_sorted_tuples(mix.resample(docs), "doc_id", "size"))
    assert row_counts == {(None, "mine"): 3, (1, "mine"): 1, (2, "mine"): 6}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_df(spark, [], SCHEMA), {}).usage().collect() == []
