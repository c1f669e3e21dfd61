"""Data skew tests: no single task reads all rows of a hot key that dominates the input."""

import json
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.odd_tables import TIMESTAMPS, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_tuples,
    write_table,
    write_tables,
)
from wayfare.jobs.cells import read_pending_deletes
from wayfare.operators.cell_deletes import with_last_delete
from wayfare.operators.cell_reads import read_raw
from wayfare.operators.overlap import find_similar_items
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import get_all_queries
from wayfare.sources.inputs import Inputs

HOT_ROWS = 24_000
NUM_FILES = 8
FARE = {"dc": "PEK", "ac": "SHA", "da": "2024-12-31", "dl": [[{"cs": [{"fp": "800"}]}]]}
PAYMENT = {"orderstatue": "5", "dt": str(RUN_DAY)}
BOOKING = {"user_id": "hot", "dep_code": "PEK", "arr_code": "SHA", "dt": str(RUN_DAY)}
BOOKING["dep_time"] = datetime(2024, 12, 31)


def make_hot_key_rows(index: int) -> dict[str, dict]:
    """Build one row per large table. Even indexes duplicate or overwrite; odd ones vary in time."""
    offset = index % 2 * index
    event_time = datetime(2024, 12, 19) - timedelta(seconds=20 * offset)
    route = {"dep": "PEK", "arr": "SHA"}
    search = {
        "userid": "hot",
        "pdate": "2024-12-31",
        "usecache": 1,
        "dt": str(event_time.date()),
    }
    cell = {"rowkey": "hot", "family": "basic", "qualifier": "dep", "value": "PEK"}
    crawl = {"search_day": RUN_DAY, "search_hour": offset % 24, "kind": "zhifei"}
    return {
        "search_log": {
            "log_id": -1 - offset,
            "search_time": event_time,
            **search,
            **route,
        },
        "live_searches": {"rowkey": f"hot_1220120001{index}", **route},
        "cell_store": {
            "seq": -1 - index,
            "ts": TIMESTAMPS[1] + 20_000 * offset,
            **cell,
        },
        "fare_lines": {"line_id": -1 - index, "line": json.dumps(FARE), **crawl},
        "air_orders": {"order_id": -1 - index, **PAYMENT},
        "air_order_details": {
            "order_id": -1 - offset,
            "create_time": event_time,
            **BOOKING,
        },
    }


@pytest.fixture(scope="module")
def hot_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    tables = generate_edge_case_tables()
    for index in range(HOT_ROWS):
        for name, row in make_hot_key_rows(index).items():
            tables[name].append(row)
    for name, rows in tables.items():
        for file_index in range(NUM_FILES):
            write_table(
                data_dir / f"{name}.parquet/{file_index}.parquet",
                name,
                rows[file_index::NUM_FILES],
            )
    return str(data_dir)


@pytest.mark.parametrize("broadcast_limit", ["-1", "5k"])
def test_hot_row_key_with_many_deletes_is_split_across_tasks(
    large, hot_data, rows_per_task, broadcast_limit
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    large.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    inputs = Inputs(large, hot_data)
    marked_df = with_last_delete(
        inputs.read("cell_store"), read_pending_deletes(inputs)
    )
    remaining_df = marked_df.filter("deleted_at IS NULL").drop("deleted_at")
    assert_matches_sql(remaining_df, "apply_delete_requests", hot_data)
    assert max(rows_per_task()) < HOT_ROWS / 5


def test_daily_run_avoids_join_explosion_on_duplicate_orders(
    large, tmp_path, rows_per_task
):
    tables = {
        "search_log": [],
        "live_searches": [{"rowkey": "hot_1220", "dep": "PEK", "arr": "SHA"}],
        "air_orders": [{"order_id": 1, **PAYMENT}] * 7000,
        "air_order_details": [{"order_id": 1, **BOOKING}] * 7000,
    }
    result_df = get_all_queries()["daily_run"](large, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(result_df) == [("hot", 1, 49_000_000, 49_000_000)]
    assert sum(rows_per_task()) < 20_000


def test_wide_row_cell_numbering_is_split_across_tasks(large, rows_per_task):
    columns = (
        "'hot' AS rowkey",
        "'seen' AS family",
        "format_string('q%06d', id) AS qualifier",
    )
    cells_df = large.range(0, HOT_ROWS, 1, 8).selectExpr(
        *columns, "id AS ts", "'' AS value"
    )
    assert read_raw(cells_df, 3).filter("cell_no = ts + 1").count() == HOT_ROWS
    assert max(rows_per_task()) < HOT_ROWS / 3


def test_similarity_shuffle_scales_linearly_with_routes_of_high_degree_users(
    large, rows_per_task
):
    rng, shuffle_counts = Random(5), []
    for num_routes in (500, 1000):
        memberships = [
            (user, n)
            for user in range(30)
            for n in range(num_routes)
            if rng.random() < 0.5
        ]
        find_similar_items(
            create_df(large, memberships, "member int, item int"), 5, 2
        ).toArrow()
        shuffle_counts.append(sum(rows_per_task()) - sum(shuffle_counts))
    assert shuffle_counts[1] < 2.3 * shuffle_counts[0]


def test_rows_per_task_detects_skewed_partition(large, hot_data, rows_per_task):
    large.read.parquet(f"{hot_data}/search_log.parquet").repartition("userid").toArrow()
    assert max(rows_per_task()) >= HOT_ROWS
