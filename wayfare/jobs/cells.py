"""Jobs that load, update, export and maintain the traveller table."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wayfare.functions.route_text import ROUTE_FIELDS
from wayfare.operators import cell_deletes, cell_reads, cell_stats, cell_writes
from wayfare.operators.cell_layout import (
    RangeLayout,
    Layout,
    HashLayout,
    AdaptiveLayout,
)
from wayfare.operators.cell_versions import CELL_COLUMNS
from wayfare.operators.key_ranges import collect_start_keys, split_keys
from wayfare.plans.serving import SERVING_FAMILY
from wayfare.plans.travellers import FAMILIES, MAX_VERSIONS, build_booking_stat_cells
from wayfare.sources.cell_table import CellTable, MissingFamilyError
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

TRAVELLER_CELLS = "cell_store"
BULK_LOADED = "bulk_loaded"
PRESPLIT = "presplit"
BOOKING_STATS = "booking_stats"
PUT_AUDIT = "put_audit"
REJECTED_ENTRIES = "rejected_entries"
PREFERENCE_EXPORT = "preference_export"
_MAX_REPORTED_FAMILIES = 100

# A request holds nested column families, a column map for family meta, or positional route values.
_REQUEST_SOURCES = {
    "nested": ("cell_puts", lambda df: cell_writes.explode_families(df, "families")),
    "map": ("flat_rows", lambda df: cell_writes.explode_columns(df, "attrs", "meta")),
    "fixed": (
        "flat_rows",
        lambda df: cell_writes.explode_values(df, "vals", "basic", ROUTE_FIELDS),
    ),
}
REQUEST_FORMATS = tuple(_REQUEST_SOURCES)

_log = logging.getLogger(__name__)


def _read_region_start_keys(inputs: Inputs) -> list[str]:
    return collect_start_keys(inputs.read("cell_regions"), "start_key")


def read_pending_puts(inputs: Inputs, request_format: str = "nested") -> DataFrame:
    """Read the valid cells from pending write requests in one of the ``REQUEST_FORMATS``."""
    table_name, explode_entries = _REQUEST_SOURCES[request_format]
    inputs.check(table_name)
    return cell_writes.filter_valid_entries(
        explode_entries(inputs.read(table_name)), FAMILIES
    )


def read_pending_deletes(inputs: Inputs) -> DataFrame:
    """Read the scopes of the pending delete requests."""
    inputs.check("cell_deletes")
    return cell_deletes.extract_delete_scopes(inputs.read("cell_deletes"))


def get_or_create_live_table(
    inputs: Inputs, outputs: Outputs, layout: Layout | None = AdaptiveLayout()
) -> CellTable:
    """Return the target table for puts and deletes, initializing it from the export on first use.

    The initial load is partitioned by the known regions, if any. Pass ``layout=None`` to skip
    that shuffle, which suits an append-only table that is read with full scans.
    """
    inputs.check("cell_store")
    start_keys = (
        _read_region_start_keys(inputs) if inputs.exists("cell_regions") else ()
    )
    table = outputs.cell_table(TRAVELLER_CELLS).create(split_keys=start_keys)
    if table.is_new():
        table.put(inputs.read("cell_store"), layout=layout)
    return table


def put_with_audit(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Apply pending write requests, quarantine invalid entries, and record each entry's status."""
    inputs.check("cell_puts")
    entries_df = cell_writes.explode_families(inputs.read("cell_puts"), "families")
    audit_df = outputs.replace(PUT_AUDIT, cell_writes.with_status(entries_df, FAMILIES))
    status = col("status")
    outputs.cell_table(TRAVELLER_CELLS).create(FAMILIES).put(
        audit_df.filter(status == cell_writes.WRITTEN)
    )
    outputs.table(REJECTED_ENTRIES).replace(audit_df.filter(status.startswith("bad")))
    return audit_df.select("seq", "entry_no", *CELL_COLUMNS, "status")


def put_booking_stats(inputs: Inputs, outputs: Outputs, run_day: date) -> CellTable:
    """Write each buyer's booking statistics to the ``stat`` column family, versioned by run day."""
    inputs.check("air_order_details")
    table = outputs.cell_table(BOOKING_STATS).create(
        ["stat"], max_versions=MAX_VERSIONS
    )
    table.put(
        build_booking_stat_cells(inputs.read("air_order_details"), run_day),
        label=str(run_day),
    )
    return table


def bulk_load(
    inputs: Inputs,
    outputs: Outputs,
    cells_df: DataFrame,
    families: Collection[str] | None = FAMILIES,
    files_per_region: int = 1,
) -> CellTable:
    """Bulk-load cells as sorted files, creating the table with the known regions if needed."""
    layout = HashLayout(files_per_region)
    table = outputs.cell_table(BULK_LOADED).create(
        families, _read_region_start_keys(inputs)
    )
    table.bulk_load(cells_df, layout)
    return table


def load_presplit(inputs: Inputs, outputs: Outputs, regions: int) -> CellTable:
    """Load the export into a new table, pre-split into ``regions`` with equal row key counts."""
    inputs.check("cell_store")
    cells_df = inputs.read("cell_store")
    splits = collect_start_keys(split_keys(cells_df, "rowkey", regions), "split_key")
    table = outputs.cell_table(f"{PRESPLIT}_{regions}").create(None, splits)
    table.replace(cells_df, RangeLayout())
    return table


def apply_deletes(inputs: Inputs, outputs: Outputs) -> CellTable:
    """Apply all pending delete requests to the live table."""
    deletes_df = read_pending_deletes(inputs)
    table = get_or_create_live_table(inputs, outputs)
    table.delete(cell_deletes.delete_scopes, deletes_df)
    return table


def replay(inputs: Inputs, outputs: Outputs) -> CellTable:
    """Rebuild the table from its export and the pending puts and deletes, in request order."""
    inputs.check("cell_store")
    puts_df = read_pending_puts(inputs)
    deletes_df = read_pending_deletes(inputs)
    versions_df = cell_deletes.replay(inputs.read("cell_store"), puts_df, deletes_df)
    table = outputs.cell_table(TRAVELLER_CELLS).create()
    table.replace(versions_df, RangeLayout(), settled=True)
    return table


def compact(inputs: Inputs, outputs: Outputs) -> CellTable:
    """Apply pending deletes, drop overwritten and excess versions, and rewrite by region.

    If the live table does not exist yet, it is built from the export in the same pass.
    """
    inputs.check("cell_store")
    deletes_df = read_pending_deletes(inputs)
    start_keys = _read_region_start_keys(inputs)
    table = outputs.cell_table(TRAVELLER_CELLS).create()
    writes_df = inputs.read("cell_store") if table.is_new() else table.writes()
    table.compact(
        cell_deletes.delete_scopes(writes_df, deletes_df), start_keys, MAX_VERSIONS
    )
    return table


def export_preferences(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Publish each row's route and rate, then add ``total_rows``. A missing table reads as empty."""
    fields = cell_reads.text_fields(SERVING_FAMILY, ["dep", "arr", "rate"])
    preferences_df = cell_reads.read_fields(
        inputs.read_or_empty("cell_store"), fields, keep_empty_rows=True
    )
    export_df = outputs.replace(PREFERENCE_EXPORT, preferences_df)
    return export_df.withColumn("total_rows", lit(export_df.count()).cast("long"))


class FamilyCheck(NamedTuple):
    """Whether a table exists, and the ``usage`` of each required or requested column family."""

    table_exists: bool
    usage: DataFrame


def check_families(
    inputs: Inputs, required_families: Collection[str], strict: bool = False
) -> FamilyCheck:
    """Report which required or requested column families are present in the export.

    With ``strict``, a missing family raises an error. A missing table is reported but never raises.
    """
    cells_df = inputs.read_or_empty("cell_store")
    usage_df = cell_stats.check_family_presence(
        cells_df, inputs.read("cell_puts"), required_families
    )
    if not inputs.exists("cell_store"):
        _log.warning("the table %s is missing", inputs.path("cell_store"))
        return FamilyCheck(False, usage_df)
    missing_df = usage_df.filter("NOT present")
    if strict and (
        reported_families := [
            row.family for row in missing_df.sort("family").take(_MAX_REPORTED_FAMILIES)
        ]
    ):
        raise MissingFamilyError(
            inputs.path("cell_store"),
            reported_families,
            missing_df.count() - len(reported_families),
        )
    return FamilyCheck(True, usage_df)
