"""Check that the physical plans scale to a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from tests.support import get_physical_plan
from wayfare.jobs.preferences import rank_routes
from wayfare.operators.cell_versions import keep_latest_versions
from wayfare.operators.joins import skew_join
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import get_all_queries

QUERIES = get_all_queries()


def entry(plan: str, field: str) -> str:
    return re.search(rf"^{field}: (.*)", plan, re.MULTILINE)[1]


def test_scoring_prunes_partitions_and_columns(inputs, tmp_path):
    inputs.read("search_log").write.partitionBy("dt").parquet(str(tmp_path / "log"))
    partitioned_inputs = replace(
        inputs, locations={"search_log": str(tmp_path / "log")}
    )
    plan = get_physical_plan(rank_routes(partitioned_inputs, RUN_DAY))
    assert len(re.findall("2024-12-", entry(plan, "PartitionFilters"))) == 15
    assert "GreaterThanOrEqual(pdate,2024-12-20)" in entry(plan, "PushedFilters")
    assert "search_time" not in entry(plan, "ReadSchema")


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("scan_key_range", "GreaterThanOrEqual(rowkey,G), LessThan(rowkey,g)"),
        ("read_families", "In(family, [meta,seen])"),
        ("read_columns", "And(EqualTo(family,meta),In(qualifier, [device,lang]))"),
        ("read_raw_versions", "LessThan(ts,1734220800000)"),
    ],
)
def test_cell_reads_push_down_filters(spark, odd_data, name, pushed):
    assert pushed in entry(
        get_physical_plan(QUERIES[name](spark, odd_data)), "PushedFilters"
    )


def test_group_limits_are_pushed_below_shuffle(inputs):
    for limited_df in (
        rank_routes(inputs, RUN_DAY),
        keep_latest_versions(inputs.read("cell_store"), 24),
    ):
        assert re.search(
            r"Exchange \(\d+\)\s+\+- WindowGroupLimit", get_physical_plan(limited_df)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(large, how):
    skewed_df = large.range(0, 90_000, 1, 9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    counts_df = large.range(1000).groupBy(expr("id % 100 AS key")).count()
    joined_df = skew_join(skewed_df, counts_df, ["key"], how).groupBy("key").sum()
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "decay_parameter_sweep",
        "fare_crawl_coverage",
        "hit_rate_by_rank",
        "read_cells_as_of",
        "region_load_report",
        "related_routes",
        "route_recommender",
        "scan_user_day_ranges",
        "search_conversion",
        "snapshot_diff",
        "ticket_fare_as_of",
    ],
)
def test_range_and_grid_queries_avoid_cross_joins_and_broadcasts(large, odd_data, name):
    plan = get_physical_plan(QUERIES[name](large, odd_data))
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)


def test_fare_line_json_is_parsed_once(spark, odd_data):
    plan = get_physical_plan(QUERIES["fare_calendar"](spark, odd_data))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("StructField(dc,VariantType") == 1
