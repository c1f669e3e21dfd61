"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    create_df,
    run_sql,
    stop_before,
    collect_sorted_tuples,
    write_tables,
)
from wayfare.jobs import cells, fares, preferences, searches
from wayfare.jobs.daily import STAGES, DailyRun
from wayfare.operators.cell_versions import CELL_COLUMNS
from wayfare.plans.preferences import (
    ScoringConfig,
    compute_route_churn,
    parse_stored_scores,
)
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import load_expected_sql
from wayfare.queries.cells.writes import bulk_load_multi_file
from wayfare.sources.cell_table import MissingFamilyError
from wayfare.sources.inputs import Inputs, SchemaError
from wayfare.sources.outputs import Outputs
from wayfare.sources.schemas import SCHEMAS

YESTERDAY = RUN_DAY - timedelta(1)


def make_fare_line(departure_date: str, price: str) -> str:
    return json.dumps(
        {
            "dc": "PEK",
            "ac": "SHA",
            "da": departure_date,
            "dl": [[{"cs": [{"fp": price}]}]],
        }
    )


def read_stored_prices(outputs: Outputs) -> list[tuple]:
    price_expr = "get_json_object(value, '$[0][0].cs[0].fp') AS price"
    return collect_sorted_tuples(
        fares.read_yearly(outputs).selectExpr("table_year", "ts", price_expr)
    )


def test_inactive_user_is_dropped_from_best_routes_but_still_served(
    spark, outputs, tmp_path
):
    search = {"log_id": 1, "dt": "2024-12-18", "pdate": "2025-01-01", "usecache": 1}
    for day, users in ((YESTERDAY, ["ann", "bob"]), (RUN_DAY, ["bob"])):
        log_rows = [search | {"userid": user} for user in users]
        input_dir = write_tables(tmp_path / str(day), {"search_log": log_rows})
        preferences.nightly(Inputs(spark, input_dir), outputs, day)
    rates_df = (
        outputs.cell_table(preferences.SERVING_CELLS)
        .versions()
        .filter("qualifier = 'rate'")
    )
    assert collect_sorted_tuples(rates_df, "rowkey", "value") == [
        ("ann", "0.7"),
        ("bob", "0.49"),
    ]
    assert collect_sorted_tuples(
        outputs.table(preferences.BEST_ROUTES).read(), "userid"
    ) == [("bob",)]


@pytest.mark.parametrize(
    "columns", ["* EXCEPT (pdate)", "* EXCEPT (pdate); 1 AS pdate"]
)
def test_schema_mismatch_fails_jobs_before_any_write(
    inputs, outputs, tmp_path, columns
):
    inputs.read("search_log").selectExpr(*columns.split(";")).write.parquet(
        str(tmp_path / "log")
    )
    invalid_inputs = replace(inputs, locations={"search_log": str(tmp_path / "log")})
    with pytest.raises(SchemaError, match="pdate should be string"):
        preferences.nightly(invalid_inputs, outputs, RUN_DAY)
    with pytest.raises(SchemaError):
        DailyRun(invalid_inputs, outputs, RUN_DAY).run()
    assert not Path(outputs.folder).exists()


@pytest.mark.parametrize("settings", [{"decay": 0}, {"decay": 2}, {"window_days": 0}])
def test_scoring_config_rejects_invalid_values(settings):
    with pytest.raises(ValueError):
        ScoringConfig(**settings)


def test_refresh_store_is_idempotent(inputs, outputs):
    preferences.refresh_store(inputs, outputs, RUN_DAY)
    rerun_df = preferences.refresh_store(inputs, outputs, RUN_DAY)
    assert_matches_sql(rerun_df, "preference_store_refresh", inputs.folder)


def test_put_routes_is_idempotent(inputs, outputs):
    ranked_df = preferences.rank_routes(inputs, RUN_DAY)
    first_result = collect_sorted_tuples(
        preferences.put_routes(ranked_df, outputs, RUN_DAY).writes(), *CELL_COLUMNS
    )
    assert (
        collect_sorted_tuples(
            preferences.put_routes(ranked_df, outputs, RUN_DAY).writes(), *CELL_COLUMNS
        )
        == first_result
    )


def test_malformed_stored_entries_are_quarantined(inputs, outputs):
    preferences.compose(inputs, outputs, RUN_DAY)
    entries = run_sql(load_expected_sql("stored_entries"), inputs.folder).to_pylist()
    malformed = sorted(
        (entry["userid"], entry["pos"]) for entry in entries if not entry["ok"]
    )
    quarantine_df = outputs.table(preferences.UNREADABLE_ENTRIES).read()
    assert (
        malformed and collect_sorted_tuples(quarantine_df, "userid", "pos") == malformed
    )


def test_evaluation_table_stores_predictions_as_text(spark, outputs, tmp_path, inputs):
    store_rows = [
        {"userid": "hot", "data": "(A,B,d,Y,0.5)#(C,D,e,null,2)", "written_on": RUN_DAY}
    ]
    input_dir = write_tables(tmp_path, {"pref_store": store_rows, "live_searches": []})
    order_paths = {
        name: inputs.path(name) for name in ("air_orders", "air_order_details")
    }
    preferences.evaluate(Inputs(spark, input_dir, order_paths), outputs, RUN_DAY)
    predictions = dict(
        outputs.table(preferences.EVALUATION).read()["userid", "predict"].collect()
    )
    assert predictions.pop("hot") == "(A,B,d,Y,0.5)#(C,D,e,null,2.0)"
    assert set(predictions.values()) == {""}


def test_daily_run_resumes_after_completed_stages(inputs, outputs):
    run = DailyRun(inputs, outputs, RUN_DAY)
    with stop_before(preferences.SERVED_ROUTES):
        run.run()
    assert run.run() == ["blend", "evaluate"]
    assert run.run() == []
    assert_matches_sql(run.result("evaluate"), "daily_run", inputs.folder)

    assert run.run(["blend"], redo=True) == ["blend"]
    assert [stage for stage in STAGES if not run.is_finished(stage)] == ["evaluate"]
    assert not replace(run, run_day=YESTERDAY).is_finished("train")


@pytest.mark.parametrize(
    "stage, complaint", [("polish", "unknown"), ("blend", "needs.*train")]
)
def test_daily_run_validates_stage_names_and_dependencies(
    inputs, outputs, stage, complaint
):
    with pytest.raises(ValueError, match=complaint):
        DailyRun(inputs, outputs, RUN_DAY).run([stage])


def test_backfill_writes_only_missing_or_forced_partitions(inputs, outputs):
    table = outputs.table(preferences.TOP_ROUTES_BY_DAY)
    preferences.backfill(inputs, outputs, YESTERDAY, RUN_DAY)
    initial_partitions = table.current().parts
    preferences.backfill(inputs, outputs, RUN_DAY, RUN_DAY, redo=True)
    backfill_df = preferences.backfill(inputs, outputs, RUN_DAY - timedelta(9), RUN_DAY)

    partitions = table.current().parts
    assert [
        day for day in initial_partitions if partitions[day] == initial_partitions[day]
    ] == [f"run_day={YESTERDAY}"]
    assert (len(partitions), table.current().number) == (10, 4)
    last_week_df = backfill_df.filter(backfill_df.run_day > RUN_DAY - timedelta(7))
    assert_matches_sql(last_week_df, "preferences_backfill", inputs.folder)


def test_backfill_recomputes_partitions_when_scoring_config_changes(inputs, outputs):
    new_config = ScoringConfig(decay=Decimal("0.5"))
    preferences.backfill(inputs, outputs, RUN_DAY, RUN_DAY)
    rerun_df = preferences.backfill(inputs, outputs, RUN_DAY, RUN_DAY, new_config)
    expected_df = preferences.backfill(
        inputs, Outputs.scratch(inputs.spark), RUN_DAY, RUN_DAY, new_config
    )
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(expected_df)


def test_route_churn_is_zero_after_refresh(spark, data_dir, outputs):
    inputs = Inputs(spark, data_dir)
    stored_df = parse_stored_scores(preferences.refresh_store(inputs, outputs, RUN_DAY))
    churn_df = compute_route_churn(stored_df, preferences.rank_routes(inputs, RUN_DAY))
    assert set(collect_sorted_tuples(churn_df, "entered", "dropped", "new_best")) == {
        (0, 0, False)
    }


def test_responses_are_served_from_nightly_cells_after_interrupted_run(
    spark, outputs, tmp_path
):
    search = {"log_id": 1, "userid": "ann", "dep": "A", "arr": "B", "usecache": 1}
    stored_prefs = {"ann": "(X,Y,d,F,9)", "bob": "(X,Y,d,F,0.5)#(cut", "cy": None}
    tables = {
        "search_log": [search | {"dt": str(YESTERDAY), "pdate": "2025-01-01"}],
        "pref_store": [
            {"userid": user, "data": stored_prefs[user], "written_on": RUN_DAY}
            for user in stored_prefs
        ],
        "live_searches": [
            {"rowkey": "bob_1220", "dep": "X", "arr": "Y", "depdate": "e"}
        ],
    }
    inputs = Inputs(spark, write_tables(tmp_path, tables))
    ann_route = "{'dep':'A','arr':'B','date':'2025-01-01','cabin':'null','rate':0.7}"
    bob_route_prefix = "{'dep':'X','arr':'Y','date':'e','cabin':'null','rate':"
    expected = [
        ("ann", "{'curday':null,'compose':[" + ann_route + "]}"),
        (
            "bob",
            "{'curday':["
            + bob_route_prefix
            + "1.0}],'compose':["
            + bob_route_prefix
            + "1.5}]}",
        ),
        ("cy", "{'curday':null,'compose':null}"),
    ]
    with stop_before(preferences.RESPONSES):
        preferences.load_and_serve(inputs, outputs, RUN_DAY)
    preferences.load_and_serve(inputs, outputs, RUN_DAY)
    assert (
        collect_sorted_tuples(outputs.table(preferences.RESPONSES).read()) == expected
    )
    preferences.serve(
        replace(inputs, locations={"search_log": "nowhere"}), outputs, RUN_DAY
    )
    assert (
        collect_sorted_tuples(outputs.table(preferences.RESPONSES).read()) == expected
    )
    assert collect_sorted_tuples(
        outputs.table(preferences.UNREADABLE_ENTRIES).read()
    ) == [("bob", 2, "(cut")]
    assert outputs.cell_table(preferences.SERVING_CELLS).writes().count() == 3 + 7


def test_every_log_row_is_either_clean_or_quarantined(inputs, outputs):
    searches.validate_log(inputs, outputs)
    searches.validate_log(inputs, outputs)
    log_df = inputs.read("search_log")
    clean_df = outputs.table(searches.CLEAN_LOG).read()
    rejected_df = outputs.table(searches.REJECTED_LOG).read()
    assert collect_sorted_tuples(
        clean_df.unionByName(rejected_df), *log_df.columns
    ) == collect_sorted_tuples(log_df)
    assert (
        clean_df.filter("verdict != 'ok'").isEmpty()
        and rejected_df.filter("verdict = 'ok'").isEmpty()
    )
    assert all("/dt=" in file for file in clean_df.inputFiles())


def test_revalidation_clears_only_repaired_partition_from_quarantine(
    spark, outputs, tmp_path
):
    search = {
        "log_id": 1,
        "usecache": 1,
        "pdate": "2025-01-01",
        "dep": "PEK",
        "arr": "SHA",
    }
    invalid_rows = [search | {"dt": day} for day in ("", "2024-12-18", "2024-12-19")]
    repaired_rows = [search | {"dt": "2024-12-19", "userid": "ann"}]
    for log_rows, status in ((invalid_rows, "no_user"), (repaired_rows, "ok")):
        input_dir = write_tables(tmp_path / status, {"search_log": log_rows})
        report_df = searches.validate_log(Inputs(spark, input_dir), outputs)
        assert collect_sorted_tuples(report_df, "dt", "verdict") == [
            (row["dt"], status) for row in log_rows
        ]
    assert outputs.table(searches.REJECTED_LOG).read().count() == 2


def test_fare_file_load_splits_by_year_and_is_idempotent(outputs, tmp_path):
    first_file = tmp_path / "first.json"
    second_file = tmp_path / "second.json"
    # The truncated line is synthetic test data.
    lines = [
        make_fare_line("2024-12-31", "9"),
        make_fare_line("2024-12-31", "1"),
        '{"dc": "PE',
    ]
    first_file.write_text("\n".join([*lines, make_fare_line("2025-01-01", "2")]))
    second_file.write_text(make_fare_line("2024-12-31", "3"))

    with stop_before(f"{fares.YEARLY_PREFIX}2025"):
        fares.load_file(outputs, str(first_file), RUN_DAY, 7, "zhifei")
    assert fares.load_file(outputs, str(first_file), RUN_DAY, 7, "zhifei") == 3
    assert read_stored_prices(outputs) == [(2024, 7, "1"), (2025, 7, "2")]

    fares.load_file(outputs, str(second_file), RUN_DAY, 7, "zhifei")
    for _ in range(2):
        fares.load_file(outputs, str(first_file), RUN_DAY, 7, "zhifei")
        assert read_stored_prices(outputs) == [(2024, 7, "3"), (2025, 7, "2")]
        fares.list_yearly_tables(outputs)[2024].compact()
    quarantine_df = outputs.table(fares.REJECTED_LINES).read()
    assert collect_sorted_tuples(quarantine_df, "line", "verdict") == [
        (lines[2], "bad_json")
    ]


def test_fare_file_load_keeps_last_line_across_input_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    outputs = Outputs(session, str(tmp_path / "outputs"))
    file = tmp_path / "fares.json"
    file.write_text(
        "\n".join(
            make_fare_line("2024-12-31", str(price)) for price in range(300, 99, -1)
        )
    )
    assert fares.load_file(outputs, str(file), RUN_DAY, 0, "zhongzhuan") == 201
    assert read_stored_prices(outputs) == [(2024, 0, "100")]
    assert outputs.cell_table(f"{fares.YEARLY_PREFIX}2025").exists(["basic"])


def test_highest_line_id_within_a_load_is_kept_across_compactions(spark, outputs):
    for line_id in (5, 7, 6):
        line = (
            line_id,
            RUN_DAY,
            0,
            "zhifei",
            make_fare_line("2024-12-31", str(line_id)),
        )
        fares.load_lines(
            create_df(spark, [line], SCHEMAS["fare_lines"]), outputs, str(line), 0
        )
        fares.list_yearly_tables(outputs)[2024].compact()
    assert read_stored_prices(outputs) == [(2024, 0, "7")]


@pytest.mark.parametrize(
    "hour, kind", [(7, "ZHIFEI"), (7, "bus"), (24, "zhifei"), (-1, "zhifei")]
)
def test_fare_file_load_rejects_invalid_kind_or_hour(outputs, hour, kind):
    with pytest.raises(ValueError):
        fares.load_file(outputs, "fares.json", RUN_DAY, hour, kind)


def test_invalid_fare_lines_are_quarantined_with_raw_text(inputs, outputs):
    fares.validate_lines(inputs, outputs)
    validated = run_sql(
        load_expected_sql("judged_fare_lines"), inputs.folder
    ).to_pylist()
    lines_by_id = dict(inputs.read("fare_lines")["line_id", "line"].collect())
    invalid = sorted(
        (row["line_id"], row["verdict"]) for row in validated if "bad" in row["verdict"]
    )
    quarantined = collect_sorted_tuples(
        outputs.table(fares.REJECTED_LINES).read(), "line_id", "verdict", "line"
    )
    assert quarantined == [
        (line_id, status, lines_by_id[line_id]) for line_id, status in invalid
    ]


def test_tall_fare_layout_converts_back_to_wide(inputs, outputs):
    tall, wide = fares.load_layouts(inputs, outputs)
    restored = fares.convert_to_wide(
        tall, fares.get_or_create_fare_table(outputs, "restored")
    )
    assert collect_sorted_tuples(restored.versions()) == collect_sorted_tuples(
        wide.versions()
    )
    assert {len(key) for key in tall.describe().split_keys} == {3}


def test_put_with_audit_stores_written_entries_and_quarantines_invalid_ones(
    inputs, outputs
):
    audit_df = cells.put_with_audit(inputs, outputs)
    stored_df = outputs.cell_table(cells.TRAVELLER_CELLS).writes()
    assert collect_sorted_tuples(stored_df, *CELL_COLUMNS) == collect_sorted_tuples(
        audit_df.filter("status = 'written'"), *CELL_COLUMNS
    )
    quarantine_df = outputs.table(cells.REJECTED_ENTRIES).read()
    assert collect_sorted_tuples(
        quarantine_df, *audit_df.columns
    ) == collect_sorted_tuples(audit_df.filter("status LIKE 'bad%'"))


def test_batch_put_is_idempotent(inputs, outputs):
    table = cells.get_or_create_live_table(inputs, outputs)
    table.put(cells.read_pending_puts(inputs))
    first_result = collect_sorted_tuples(table.versions())
    cells.get_or_create_live_table(inputs, outputs).put(cells.read_pending_puts(inputs))
    assert collect_sorted_tuples(table.versions()) == first_result


@pytest.mark.parametrize("job", [cells.apply_deletes, cells.replay, cells.compact])
def test_cell_table_jobs_are_atomic_and_idempotent(inputs, outputs, job):
    table = cells.get_or_create_live_table(inputs, outputs)
    initial_writes = collect_sorted_tuples(table.writes())
    with stop_before(cells.TRAVELLER_CELLS):
        job(inputs, outputs)
    assert collect_sorted_tuples(table.writes()) == initial_writes
    retry_result = collect_sorted_tuples(job(inputs, outputs).writes(), *CELL_COLUMNS)
    assert retry_result == collect_sorted_tuples(
        job(inputs, Outputs.scratch(inputs.spark)).writes(), *CELL_COLUMNS
    )
    assert (
        collect_sorted_tuples(job(inputs, outputs).writes(), *CELL_COLUMNS)
        == retry_result
    )


def test_bulk_load_manifest_describes_regions(spark, odd_data):
    manifest_df = bulk_load_multi_file(spark, odd_data)
    assert_matches_sql(manifest_df.drop("files"), "region_contents", odd_data)
    assert {1} < {row.files for row in manifest_df.collect()} <= {1, 2, 3, 4}


def test_published_cell_table_is_readable_by_downstream_job(inputs, outputs):
    table = cells.get_or_create_live_table(inputs, outputs)
    table.put(cells.read_pending_puts(inputs))
    downstream_inputs = replace(
        inputs, locations={"cell_store": outputs.path(cells.TRAVELLER_CELLS)}
    )
    downstream_table = cells.get_or_create_live_table(
        downstream_inputs, Outputs.scratch(inputs.spark)
    )
    assert collect_sorted_tuples(downstream_table.versions()) == collect_sorted_tuples(
        table.versions()
    )


def test_strict_family_check_lists_missing_families(inputs):
    with pytest.raises(MissingFamilyError, match=r"\['audit', 'extra'\]"):
        cells.check_families(inputs, ["basic", "extra"], strict=True)


def test_strict_family_check_reports_count_of_unlisted_missing_families(inputs):
    with pytest.raises(MissingFamilyError, match="and 21 more"):
        cells.check_families(inputs, [f"extra{i}" for i in range(120)], strict=True)


def test_missing_table_is_reported_and_treated_as_empty(inputs, outputs, tmp_path):
    missing_inputs = replace(
        inputs, locations={"cell_store": str(tmp_path / "missing")}
    )
    for strict in (False, True):
        exists, usage_df = cells.check_families(missing_inputs, ["basic"], strict)
        assert not exists and {row.present for row in usage_df.collect()} == {False}
    assert cells.export_preferences(missing_inputs, outputs).isEmpty()
