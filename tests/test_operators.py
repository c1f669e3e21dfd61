"""Test the general-purpose operators against results computed in plain Python."""

from bisect import bisect_right
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tests.support import evaluate, create_df, collect_sorted_tuples
from wayfare.operators import key_ranges
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import latest, summarize_with_median, top_k
from wayfare.operators.running import as_of_join, running_aggregate

KEYS = ["", " a", "G", "a", "a ", "ab", "g", "é", "旅", "￮", "🛫"]


def test_median_uses_upper_middle_value_and_ignores_nulls(spark):
    groups = {"one": "a", "two": "ab", "three": "abc", "four": "abcd", "heavy": "aaab"}
    counts = [
        (key, day, days.count(day)) for key, days in groups.items() for day in set(days)
    ]
    counts += [("two", None, 9), ("none", None, 2)]
    df = create_df(spark, counts, "key string, day string, n int")
    medians = {key: days[len(days) // 2] for key, days in groups.items()} | {
        "none": None
    }
    assert dict(summarize_with_median(df, ["key"], "day", "n").collect()) == medians


def test_latest_keeps_most_recent_row_even_with_nulls(spark):
    rows = [("a", 1, "Y"), ("a", 2, None), (None, 1, "C")]
    df = create_df(spark, rows, "k string, t int, v string")
    assert collect_sorted_tuples(latest(df, ["k"], ["t"])) == [
        (None, 1, "C"),
        ("a", 2, None),
    ]


def test_top_k_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(1), ["id"], ["id"], 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, x string"
    )
    right_df = create_df(
        spark, [(1, "d"), (1, "e"), (3, "f"), (None, "g")], "key bigint, y string"
    )
    assert collect_sorted_tuples(
        skew_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


def test_running_sums_carry_across_blocks(spark):
    times = sorted(Random(1).sample(range(200), 60))
    df = create_df(
        spark, [(key, t, t) for key in "ab" for t in times], "k string, t int, v int"
    )
    sums_df = running_aggregate(df, ["k"], ["t"], expr("t div 10"), F.sum, ["v"])
    assert collect_sorted_tuples(sums_df) == [
        (key, *pair) for key in "ab" for pair in zip(times, accumulate(times))
    ]


def test_as_of_join_uses_latest_non_null_value_per_column(spark):
    history_df = create_df(
        spark,
        [("a", 10, "x1", "y1"), ("a", 20, None, "y2"), ("a", 55, "x3", None)],
        "k string, t int, x string, y string",
    )
    probe_rows = [("a", t) for t in (9, 10, 20, 54, 99)] + [("b", 99)]
    probes_df = create_df(spark, probe_rows, "k string, t int")
    assert collect_sorted_tuples(
        as_of_join(probes_df, history_df, ["k"], "t", expr("t div 10"))
    ) == [
        ("a", 9, None, None),
        ("a", 10, "x1", "y1"),
        ("a", 20, "x1", "y2"),
        ("a", 54, "x1", "y2"),
        ("a", 99, "x3", "y2"),
        ("b", 99, None, None),
    ]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    indexed_df, row_count = key_ranges.with_position(session.range(100), [desc("id")])
    assert (collect_sorted_tuples(indexed_df), row_count) == (
        [(i, 99 - i) for i in range(100)],
        100,
    )


@pytest.mark.parametrize("ranges", [1, 2, 4, len(KEYS), 50])
def test_split_keys_partition_distinct_keys_evenly(spark, ranges):
    df = create_df(spark, [(key,) for key in [*KEYS, *["a"] * 30, None]], "key string")
    num_ranges = min(ranges, len(KEYS))
    expected = [(i, KEYS[i * len(KEYS) // num_ranges]) for i in range(1, num_ranges)]
    assert collect_sorted_tuples(key_ranges.split_keys(df, "key", ranges)) == expected


@pytest.mark.parametrize("splits", [[], ["a"], KEYS[1::3], KEYS[1:]])
def test_range_start_returns_greatest_boundary_at_or_before_key(spark, splits):
    start_keys = evaluate(
        spark, lambda key: key_ranges.range_start(key, splits), KEYS, "key string"
    )
    assert start_keys == [["", *splits][bisect_right(splits, key)] for key in KEYS]


def test_collect_start_keys_rejects_too_many_ranges(spark):
    with pytest.raises(ValueError, match="key ranges"):
        key_ranges.collect_start_keys(spark.range(key_ranges.MAX_RANGES + 1), "id")
