"""Command-line interface with one subcommand per job.

Configure the cluster, shared checkpoint directory and tuning options through ``spark-submit``.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from wayfare.jobs import cells, fares, preferences, searches, warehouse
from wayfare.jobs.daily import STAGES, DailyRun
from wayfare.operators.cell_versions import newest
from wayfare.plans.fare_lines import KINDS
from wayfare.plans.preferences import ScoringConfig
from wayfare.queries.catalog import get_all_queries
from wayfare.session import session_builder
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.sources.schemas import SCHEMAS
from wayfare.streaming.cells import CellMutations
from wayfare.streaming.fares import FareDropAlerts, FareFiles, FareLoad
from wayfare.streaming.job import StreamJob
from wayfare.streaming.preferences import ComposedPreferences, RouteScores
from wayfare.streaming.searches import SearchIngest, SearchSessions, TrendingRoutes
from wayfare.streaming.tickets import PaidTickets

_DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}

# argparse option definitions, keyed by job parameter name.
_OPTIONS = {
    "inputs": {"default": ".", "help": "the folder of the input tables"},
    "outputs": {"required": True, "help": "the folder of the published tables"},
    "run_day": _DATE_OPTION,
    "first_day": _DATE_OPTION,
    "last_day": _DATE_OPTION,
    "search_day": _DATE_OPTION,
    "search_hour": {"type": int, "required": True},
    "kind": {"type": str.strip, "choices": KINDS, "required": True},
    "path": {"required": True, "help": "the JSON-lines file"},
    "landing": {"required": True, "help": "the folder of the hourly JSON-lines files"},
    "database": {
        "required": True,
        "help": "an existing database of the session's catalog",
    },
    "best_routes_table": {"required": True, "help": "the catalog table to replace"},
    "evaluation_table": {"required": True, "help": "the catalog table to replace"},
    "start": {"default": "", "help": "the first row key"},
    "stop": {"default": "", "help": "the row key before which to stop"},
    "into": {"required": True, "help": "the name under which to publish the result"},
    "stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "redo": {"action": "store_true", "help": "also run what is already finished"},
    "table": {
        "default": cells.TRAVELLER_CELLS,
        "help": "the name of a published cell table",
    },
    "name": {"help": "by default the table's name and the time"},
    "shape": {"choices": cells.REQUEST_FORMATS, "default": "nested"},
    "files_per_region": {"type": int, "default": 1},
    "regions": {"type": int, "default": fares.DEFAULT_REGIONS},
    "families": {"nargs": "+", "required": True},
    "interval": {
        "help": "such as '1 minute'; without it the job stops once it has caught up"
    },
    "query": {
        "required": True,
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
    },
}


def _run_daily(stages: Sequence[str], redo: bool, **settings: Any) -> None:
    """Train, publish, blend and evaluate, skipping completed stages."""
    print("stages run:", *DailyRun(**settings).run(stages, redo))


def _load_fare_file(**settings: Any) -> None:
    """Load one hourly JSON-lines file into the yearly fare tables."""
    print("lines written:", fares.load_file(**settings))


def _put(inputs: Inputs, outputs: Outputs, shape: str) -> None:
    """Write pending puts to the live table, auditing each entry of nested requests."""
    puts_df = cells.read_pending_puts(inputs, shape)
    table = cells.get_or_create_live_table(inputs, outputs)
    if shape == "nested":
        cells.put_with_audit(inputs, outputs)
    else:
        table.put(puts_df)


def _bulk_load(
    inputs: Inputs, outputs: Outputs, shape: str, files_per_region: int
) -> None:
    """Bulk load pending puts into a separate table as sorted files partitioned by region."""
    puts_df = cells.read_pending_puts(inputs, shape)
    cells.bulk_load(inputs, outputs, puts_df, files_per_region=files_per_region)


def _compact(outputs: Outputs, table: str) -> None:
    """Compact a cell table by region, dropping overwritten and excess versions."""
    outputs.cell_table(table).compact()


def _snapshot(outputs: Outputs, table: str, name: str | None) -> None:
    """Create a named snapshot of a table's current state."""
    print("snapshot:", outputs.table(table).snapshot(name))


def _check_families(inputs: Inputs, families: Sequence[str]) -> None:
    """Validate that the table has the given column families and those used by pending puts."""
    exists = cells.check_families(inputs, families, strict=True).table_exists
    print("the table has all families" if exists else "the table is missing")


def _scan(outputs: Outputs, table: str, start: str, stop: str, into: str) -> None:
    """Publish the latest cell versions in a key range, reading only the overlapping regions."""
    outputs.table(into).replace(newest(outputs.cell_table(table).scan(start, stop)))


def _run_query(inputs: Inputs, outputs: Outputs, query: str) -> None:
    """Run a predefined query on the input directory and publish the result under the query name."""
    outputs.table(query).replace(get_all_queries()[query](inputs.spark, inputs.folder))


def _list_queries() -> None:
    """List the predefined queries."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name}: {_get_help_summary(query)}")


def _make_stream_command(job_class: type[StreamJob]) -> Callable[..., None]:
    def run_stream(interval: str | None, **settings: Any) -> None:
        job_class(**settings).start(interval).awaitTermination()

    run_stream.__doc__ = job_class.__doc__
    return run_stream


# Maps each subcommand to its job and the job's space-separated parameter names.
_COMMANDS = {
    "daily": (_run_daily, "inputs outputs run_day scoring stages redo"),
    "nightly": (preferences.nightly, "inputs outputs run_day scoring"),
    "refresh-store": (preferences.refresh_store, "inputs outputs run_day scoring"),
    "compose": (preferences.compose, "inputs outputs run_day scoring"),
    "respond": (preferences.respond, "inputs outputs run_day scoring"),
    "serve": (preferences.serve, "inputs outputs run_day scoring"),
    "load-and-serve": (preferences.load_and_serve, "inputs outputs run_day scoring"),
    "import-tables": (warehouse.import_tables, "inputs database"),
    "warehouse": (
        warehouse.train_and_evaluate,
        "inputs run_day scoring best_routes_table evaluation_table",
    ),
    "evaluate": (preferences.evaluate, "inputs outputs run_day scoring"),
    "backfill": (
        preferences.backfill,
        "inputs outputs first_day last_day scoring redo",
    ),
    "validate-log": (searches.validate_log, "inputs outputs"),
    "sketch-audiences": (searches.sketch_audiences, "inputs outputs"),
    "validate-fares": (fares.validate_lines, "inputs outputs"),
    "load-fare-file": (_load_fare_file, "outputs path search_day search_hour kind"),
    "load-fare-layouts": (fares.load_layouts, "inputs outputs regions"),
    "export-fare-files": (fares.export_files, "inputs landing"),
    "fare-history": (fares.searched_price_history, "inputs outputs"),
    "scan": (_scan, "outputs table start stop into"),
    "put": (_put, "inputs outputs shape"),
    "bulk-load": (_bulk_load, "inputs outputs shape files_per_region"),
    "booking-stats": (cells.put_booking_stats, "inputs outputs run_day"),
    "presplit": (cells.load_presplit, "inputs outputs regions"),
    "delete": (cells.apply_deletes, "inputs outputs"),
    "replay": (cells.replay, "inputs outputs"),
    "maintain": (cells.compact, "inputs outputs"),
    "compact": (_compact, "outputs table"),
    "snapshot": (_snapshot, "outputs table name"),
    "export": (cells.export_preferences, "inputs outputs"),
    "check-families": (_check_families, "inputs families"),
    "stream-searches": (_make_stream_command(SearchIngest), "inputs outputs interval"),
    "stream-sessions": (
        _make_stream_command(SearchSessions),
        "inputs outputs interval",
    ),
    "stream-trending": (
        _make_stream_command(TrendingRoutes),
        "inputs outputs interval",
    ),
    "stream-scores": (
        _make_stream_command(RouteScores),
        "inputs outputs run_day scoring interval",
    ),
    "stream-served": (
        _make_stream_command(ComposedPreferences),
        "inputs outputs run_day scoring interval",
    ),
    "stream-tickets": (
        _make_stream_command(PaidTickets),
        "inputs outputs run_day interval",
    ),
    "stream-fares": (_make_stream_command(FareLoad), "inputs outputs interval"),
    "stream-fare-files": (
        _make_stream_command(FareFiles),
        "inputs outputs landing interval",
    ),
    "stream-fare-drops": (
        _make_stream_command(FareDropAlerts),
        "inputs outputs interval",
    ),
    "stream-cells": (_make_stream_command(CellMutations), "inputs outputs interval"),
    "query": (_run_query, "inputs outputs query"),
    "queries": (_list_queries, ""),
}


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _parse_location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfare", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, parameters) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(job), description=_get_help_summary(job)
        )
        for parameter in parameters.split():
            if parameter == "scoring":
                subparser.add_argument(
                    "--decay", type=float, default=ScoringConfig.decay
                )
                subparser.add_argument(
                    "--window-days", type=int, default=ScoringConfig.window_days
                )
            else:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
            if parameter == "inputs" and job is not _run_query:
                subparser.add_argument(
                    "--location",
                    type=_parse_location,
                    action="append",
                    metavar="TABLE=PATH",
                    help="an input outside the folder of inputs; table:NAME is a catalog table",
                )
    return parser


def _run_command(args: dict[str, Any]) -> None:
    job, parameters = _COMMANDS[args["command"]]
    spark = session_builder().getOrCreate() if parameters else None
    if "inputs" in args:
        args["inputs"] = Inputs(spark, args["inputs"], dict(args.get("location") or ()))
    if "outputs" in args:
        args["outputs"] = Outputs(spark, args["outputs"])
    if "decay" in args:
        args["scoring"] = ScoringConfig(
            Decimal(str(args["decay"])), args["window_days"]
        )
    job(**{parameter: args[parameter] for parameter in parameters.split()})


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, exiting with a one-line error on invalid arguments or input."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wayfare").setLevel(logging.INFO)
    try:
        _run_command(args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"wayfare {args['command']}: {exc}") from exc
