"""Check that streaming jobs match the batch result in any arrival order and recover on restart."""

import json
import re
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    run_sql,
    running_ahead,
    collect_sorted_tuples,
    write_table,
)
from wayfare.jobs.fares import REJECTED_LINES, read_yearly
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import load_expected_sql
from wayfare.sources.inputs import Inputs, SchemaError
from wayfare.sources.outputs import Outputs
from wayfare.sources.table import Table
from wayfare.streaming.cells import CellMutations
from wayfare.streaming.fares import FareDropAlerts, FareFiles, FareLoad
from wayfare.streaming.preferences import ComposedPreferences, RouteScores
from wayfare.streaming.searches import SearchIngest, SearchSessions, TrendingRoutes
from wayfare.streaming.sinks import KeyedTable
from wayfare.streaming.tickets import PaidTickets

# Maps each query name to its job and streaming source tables.
STREAMS = {
    "stream_search_ingest": (SearchIngest, ["search_log"]),
    "stream_trending_routes": (TrendingRoutes, ["search_log"]),
    "stream_search_sessions": (SearchSessions, ["search_log"]),
    "stream_route_scores": (partial(RouteScores, run_day=RUN_DAY), ["search_log"]),
    "stream_composed_preferences": (
        partial(ComposedPreferences, run_day=RUN_DAY),
        ["live_searches"],
    ),
    "stream_fare_load": (FareLoad, ["fare_lines"]),
    "stream_fare_drop_alerts": (FareDropAlerts, ["fare_lines"]),
    "stream_cell_mutations": (CellMutations, ["cell_puts", "cell_deletes"]),
    "stream_paid_tickets": (
        partial(PaidTickets, run_day=RUN_DAY),
        ["air_orders", "air_order_details"],
    ),
}
NUM_FILES = 4


def fail_before_next_commit(job) -> None:
    """Run a job until it writes one micro-batch, then fail before Spark commits the batch."""
    original_update = job.update

    def update_and_fail(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.update = update_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()


@pytest.fixture(scope="module")
def result_of(request, spark, odd_data, tmp_path_factory):
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        job_factory, source_tables = STREAMS[name]
        session, job_dir = spark.newSession(), root / name
        landing_dirs = {table: str(job_dir / table) for table in source_tables}
        inputs = Inputs(session, odd_data, landing_dirs, batch_bytes=1)
        create_job = partial(
            job_factory, inputs, Outputs(session, str(job_dir / "outputs"))
        )

        def write_input_files(*file_indexes):
            for table in source_tables:
                for i in file_indexes:
                    write_table(
                        job_dir / table / f"{i}.parquet",
                        table,
                        tables[table][i::NUM_FILES],
                    )

        write_input_files(0)
        create_job().catch_up()
        write_input_files(*range(1, NUM_FILES))
        fail_before_next_commit(create_job())
        create_job().catch_up()
        return create_job().catch_up()

    with running_ahead(request, run_stream) as get_result:
        yield get_result


def test_stream_accepts_empty_directory_and_rejects_schema_mismatch(
    spark, outputs, tmp_path
):
    landing_dir = tmp_path / "search_log.parquet"
    landing_dir.mkdir()
    job = SearchIngest(Inputs(spark, str(tmp_path)), outputs)
    assert job.catch_up().isEmpty()
    write_table(landing_dir / "orders.parquet", "air_orders", [])
    with pytest.raises(SchemaError, match="log_id should be bigint but is missing"):
        job.catch_up()


def test_late_search_merges_two_sessions(spark, outputs, tmp_path):
    noon = datetime(2024, 12, 20, 12)
    job = SearchSessions(Inputs(spark, str(tmp_path)), outputs)

    def ingest_and_get_sessions(*minute_offsets):
        searches = [
            {
                "log_id": offset,
                "userid": "ann",
                "search_time": noon + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]
        write_table(
            tmp_path / f"search_log.parquet/{minute_offsets[0]}.parquet",
            "search_log",
            searches,
        )
        return collect_sorted_tuples(job.catch_up(), "session_start", "searches")

    assert ingest_and_get_sessions(0, 60) == [(noon, 1), (noon + timedelta(hours=1), 1)]
    assert ingest_and_get_sessions(30, 0) == [(noon, 3)]


def test_ingest_reads_date_partitions_and_quarantines_missing_keys(
    inputs, outputs, tmp_path
):
    log_df = inputs.read("search_log")
    log_df.write.partitionBy("dt").parquet(str(tmp_path / "log"))
    job = SearchIngest(
        replace(inputs, locations={"search_log": str(tmp_path / "log")}), outputs
    )
    assert_matches_sql(job.catch_up(), "stream_search_ingest", inputs.folder)
    missing_key_df = log_df.filter(
        "userid IS NULL OR userid = '' OR search_time IS NULL"
    )
    assert collect_sorted_tuples(job.rejected.read()) == collect_sorted_tuples(
        missing_key_df
    )


def test_fare_stream_retains_all_hours_and_quarantines_invalid_lines(
    inputs, outputs, rows_per_task
):
    FareLoad(inputs, outputs).catch_up()
    assert sum(rows_per_task()) < 10
    assert_matches_sql(
        read_yearly(outputs).drop("family"), "fare_snapshot_load", inputs.folder
    )
    valid_count = run_sql(load_expected_sql("valid_fare_lines"), inputs.folder).num_rows
    assert (
        outputs.table(REJECTED_LINES).read().count()
        == inputs.read("fare_lines").count() - valid_count
    )


def test_fare_stream_keeps_part_count_bounded(spark, outputs, tmp_path, monkeypatch):
    monkeypatch.setattr("wayfare.sources.cell_table.MAX_PARTS", 2)
    monkeypatch.setattr("wayfare.streaming.sinks.BatchLog.merge_every", 2)
    raw_lines = (json.dumps({"dc": "A", "ac": "B", "da": "2024-12-31", "dl": []}), "")
    for hour in range(7):
        crawl = {"search_day": RUN_DAY, "search_hour": hour, "kind": "zhifei"}
        rows = [
            {"line_id": 2 * hour + i, "line": line, **crawl}
            for i, line in enumerate(raw_lines)
        ]
        write_table(tmp_path / f"fare_lines.parquet/{hour}.parquet", "fare_lines", rows)
    FareLoad(Inputs(spark, str(tmp_path), batch_bytes=1), outputs).catch_up()
    for table in map(outputs.table, ("fares_of_2024", REJECTED_LINES)):
        assert len(table.current().parts) <= 3 and table.read().count() == 7


def test_fare_files_load_exactly_once_and_unknown_kind_is_rejected(
    inputs, outputs, tmp_path
):
    def write_landing_file(partition_dir, filename, *lines):
        path = tmp_path / "landing" / f"search_day={RUN_DAY}" / partition_dir / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))

    def make_line(departure_date, itineraries):
        return json.dumps(
            {"dc": "A", "ac": "B", "da": departure_date, "dl": itineraries}
        )

    create_job = partial(FareFiles, inputs, outputs, str(tmp_path / "landing"))
    lines = [
        make_line("2024-12-31", [[]]),
        "",
        make_line("2024-12-31", []),
        make_line("2025-01-01", [[], []]),
    ]
    write_landing_file("search_hour=7/kind=zhifei", "first.json", *lines)
    write_landing_file("search_hour=7/kind=by bus", "stray.json", *lines)
    fail_before_next_commit(create_job())
    write_landing_file(
        "search_hour=7/kind=zhifei", "correction.json", make_line("2025-01-01", [1])
    )
    assert [row[3:] for row in collect_sorted_tuples(create_job().catch_up())] == [
        ("by bus", False, 4, 0, 0, 0, 0, 0),
        ("zhifei", True, 1, 1, 0, 0, 1, 3),
        ("zhifei", True, 4, 3, 1, 1, 1, 9),
    ]
    assert collect_sorted_tuples(read_yearly(outputs), "table_year", "value") == [
        (2024, "[]"),
        (2025, "[1]"),
    ]
    (rejected_row,) = outputs.table(REJECTED_LINES).read().collect()
    assert rejected_row.line == "" and rejected_row.file.endswith("/first.json")


@pytest.mark.parametrize(
    "name, row",
    [
        (
            "stream_composed_preferences",
            {"rowkey": "hot_1220late", "dep": "A", "arr": "B"},
        ),
        ("stream_cell_mutations", {"seq": 10**9, "rowkey": "hot", "whole_row": True}),
    ],
)
def test_single_row_batch_reads_one_bucket(
    inputs, outputs, tmp_path, monkeypatch, name, row
):
    job, source_tables = STREAMS[name]
    for table in source_tables:
        write_table(
            tmp_path / table / "0.parquet", table, generate_edge_case_tables()[table]
        )
    job = job(
        replace(inputs, locations={t: str(tmp_path / t) for t in source_tables}),
        outputs,
    )
    job.catch_up()
    scanned_files = []
    original_read_parts = Table.read_parts

    def read_parts_spy(table, *args):
        df = original_read_parts(table, *args)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read_parts", read_parts_spy)
    write_table(tmp_path / source_tables[-1] / "1.parquet", source_tables[-1], [row])
    job.start().awaitTermination()
    assert len({re.search(r"/bucket=\d+/", file)[0] for file in scanned_files}) == 1


def test_keyed_table_compaction_preserves_rows(spark, outputs):
    schema = "key int, value int"
    storage = outputs.table("keyed")
    table = KeyedTable(storage, schema, ["key"])
    table.merge_every = 2
    for batch_id in [0, 1, 2, 3, 4, 4]:
        rows = [(0, 0), (1, batch_id), (10 + batch_id, batch_id)]
        table.exchange(table.read(batch_id), create_df(spark, rows, schema), batch_id)
        assert collect_sorted_tuples(table.read()) == rows
    assert len(storage.current().parts) == 2
