"""Test that every job can be run from the CLI."""

import json

import pytest

from tests.support import assert_matches_sql, running_ahead, collect_sorted_tuples
from wayfare.cli import main
from wayfare.sources.outputs import Outputs

RUN_DAY_ARG = "--run-day 2024-12-20"

# Maps each command to an output table it must populate.
COMMANDS = {
    f"daily {RUN_DAY_ARG} --stages train publish": "best_routes",
    f"nightly {RUN_DAY_ARG}": "serving_cells",
    f"compose {RUN_DAY_ARG}": "served_routes",
    f"respond {RUN_DAY_ARG}": "responses",
    f"load-and-serve {RUN_DAY_ARG}": "responses",
    f"evaluate {RUN_DAY_ARG}": "evaluation",
    "backfill --first-day 2024-12-19 --last-day 2024-12-20 --redo": "top_routes_by_day",
    "validate-log": "clean_log",
    "sketch-audiences": "audience_sketches",
    "validate-fares": "rejected_fare_lines",
    "load-fare-layouts --regions 2": "fares_tall",
    "put": "put_audit",
    "put --shape fixed": "cell_store",
    "bulk-load --shape map --files-per-region 2": "bulk_loaded",
    f"booking-stats {RUN_DAY_ARG}": "booking_stats",
    "presplit --regions 3": "presplit_3",
    "delete": "cell_store",
    "replay": "cell_store",
    "maintain": "cell_store",
    "export": "preference_export",
    "stream-trending": "trending_routes",
    f"stream-scores {RUN_DAY_ARG}": "route_scores_2024-12-20",
}


def run(command: str, outputs: Outputs, input_dir: str | None = None) -> None:
    main(
        [
            *command.split(),
            "--outputs",
            outputs.folder,
            *(["--inputs", input_dir] if input_dir else []),
        ]
    )


@pytest.fixture(scope="module")
def outputs_of(request, spark, odd_data):
    def run_isolated(command):
        outputs = Outputs.scratch(spark)
        run(command, outputs, odd_data)
        return outputs

    with running_ahead(request, run_isolated) as get_result:
        yield get_result


@pytest.mark.parametrize("command", COMMANDS)
def test_command_publishes_output_table(outputs_of, command):
    assert not outputs_of(command=command).table(COMMANDS[command]).read().isEmpty()


@pytest.mark.parametrize(
    "job, table", [("refresh-store", "pref_store"), ("nightly", "serving_cells")]
)
def test_custom_scoring_propagates_to_downstream_job(outputs, odd_data, job, table):
    run(f"{job} {RUN_DAY_ARG} --decay 0.5 --window-days 1", outputs, odd_data)
    run(
        f"compose {RUN_DAY_ARG} --location pref_store={outputs.path(table)}",
        outputs,
        odd_data,
    )
    served_df = outputs.table("served_routes").read().filter("userid = 'hot'")
    assert {row.rate % 1 for row in served_df.collect()} == {0, 0.5}


def test_fare_file_is_loaded_compacted_and_snapshotted(outputs, tmp_path, capsys):
    fare_file = tmp_path / "fares.json"
    fare_file.write_text(
        2 * (json.dumps({"dc": "A", "ac": "B", "da": "2024-12-21", "dl": []}) + "\n")
    )
    crawl_args = "--search-day 2024-12-20 --search-hour 9 --kind zhifei"
    run(f"load-fare-file --path {fare_file} {crawl_args}", outputs)
    run("compact --table fares_of_2024", outputs)
    run("snapshot --table fares_of_2024 --name morning", outputs)
    run("scan --table fares_of_2024 --start 0 --stop g --into found", outputs)
    assert collect_sorted_tuples(outputs.table("found").read(), "ts", "value") == [
        (9, "[]")
    ]
    assert capsys.readouterr().out == "lines written: 2\nsnapshot: morning\n"
    snapshot_df = outputs.table("fares_of_2024").read_snapshot("morning")
    assert collect_sorted_tuples(snapshot_df, "qualifier", "ts", "value") == [
        ("zhifei", 9, "[]")
    ]


def test_catalog_query_is_published_under_its_name(outputs, odd_data):
    run("query --query count_rows", outputs, odd_data)
    assert_matches_sql(outputs.table("count_rows").read(), "count_rows", odd_data)


@pytest.mark.parametrize(
    "command",
    [
        "nightly",
        "nightly --run-day 2024-02-30",
        f"nightly {RUN_DAY_ARG} --location log=somewhere",
        f"nightly {RUN_DAY_ARG} --decay much",
        "load-fare-file --path x --search-day 2024-12-20 --search-hour 9 --kind bus",
    ],
)
def test_invalid_arguments_are_rejected(outputs, command):
    with pytest.raises(SystemExit):
        run(command, outputs)


@pytest.mark.parametrize(
    "command, complaint",
    [
        (
            f"nightly {RUN_DAY_ARG} --location search_log=nowhere",
            "no table search_log at nowhere",
        ),
        (f"nightly {RUN_DAY_ARG} --decay 7", "decay must be"),
        ("bulk-load --files-per-region 0", "at least 1"),
    ],
)
def test_misconfigured_job_exits_with_error_message(
    outputs, odd_data, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        run(command, outputs, odd_data)


def test_check_families_fails_on_missing_family(spark, odd_data):
    with pytest.raises(SystemExit, match="lacks the families"):
        main(["check-families", "--inputs", odd_data, "--families", "basic", "extra"])
