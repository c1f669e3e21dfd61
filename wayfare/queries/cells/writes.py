"""Put and bulk load queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfare.functions.route_text import ROUTE_FIELDS
from wayfare.jobs import cells as jobs
from wayfare.operators import cell_reads
from wayfare.operators.cell_versions import with_origin
from wayfare.queries import RUN_DAY
from wayfare.sources.cell_table import CellTable
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def _run_bulk_load(spark: SparkSession, data_dir: str, put_format: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.scratch(spark)
    return jobs.bulk_load(
        inputs, outputs, jobs.read_pending_puts(inputs, put_format)
    ).versions_by_region()


def _apply_pending_puts(
    spark: SparkSession, data_dir: str, put_format: str
) -> CellTable:
    inputs = Inputs(spark, data_dir)
    puts = jobs.read_pending_puts(inputs, put_format)
    table = jobs.get_or_create_live_table(inputs, Outputs.scratch(spark), layout=None)
    table.put(puts)
    return table


def bulk_load_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load dynamic columns into the ``meta`` family of an empty table.

    Entry timestamps default to the request's timestamp. The last write to each version wins, and
    ``start_key`` identifies the cell's region.
    """
    return _run_bulk_load(spark, data_dir, "map")


def bulk_load_fixed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load positional values into the ``basic`` family of an empty table.

    Values are zipped with the headers, truncating to the shorter list. Nulls are skipped without
    shifting later values.
    """
    return _run_bulk_load(spark, data_dir, "fixed")


def bulk_load_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load rows with multiple column families into an empty table.

    Entries in undeclared families are silently dropped.
    """
    return _run_bulk_load(spark, data_dir, "nested")


def bulk_load_multi_file(
    spark: SparkSession, data_dir: str, files_per_region: int = 4
) -> DataFrame:
    """Bulk load the export with multiple files per region and family, and return the manifest.

    More files increase parallelism for large regions. The manifest has one summary row per region
    and family.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.scratch(spark)
    inputs.check("cell_store")
    cells = inputs.read("cell_store")
    table = jobs.bulk_load(
        inputs, outputs, cells, families=None, files_per_region=files_per_region
    )
    return table.manifest().drop("region_no")


def put_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put rows of dynamic columns into the ``meta`` family and return its latest cells.

    A put overwrites a stored cell with the same timestamp, but doesn't supersede a newer one.
    """
    table = _apply_pending_puts(spark, data_dir, "map")
    return cell_reads.select_families(table.newest(), ["meta"]).drop("family")


def put_fixed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put rows of positional values and return each traveller's resulting route.

    Each column resolves independently to its latest value, so a partial row leaves the remaining
    columns unchanged.
    """
    table = _apply_pending_puts(spark, data_dir, "fixed")
    return cell_reads.read_fields(
        table.writes(), cell_reads.text_fields("basic", ROUTE_FIELDS)
    )


def put_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put requests and report each entry as written, overwritten or quarantined.

    For an invalid entry, ``status`` is the first validation error in its row key, family or the
    entry itself. A valid entry is 'overwritten' if a later entry targets the same version.
    """
    return jobs.put_with_audit(Inputs(spark, data_dir), Outputs.scratch(spark))


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending puts and label each version as stored, inserted or replaced.

    A put replaces only the version with the same timestamp, so no version is lost.
    """
    table = _apply_pending_puts(spark, data_dir, "nested")
    return with_origin(
        table.writes(), is_put=col("load_no") == table.describe().last_load
    )


def write_typed_cells(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Write each buyer's booking statistics as binary cells in the ``stat`` family.

    The four cells hold the trip count, the last order ID, the share of premium cabin trips, and a
    flag for any premium cabin trip.
    """
    table = jobs.put_booking_stats(Inputs(spark, data_dir), Outputs.scratch(spark), day)
    return table.writes().select("rowkey", "qualifier", "value")


def mutation_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table by replaying interleaved puts and deletes on top of its export.

    A delete removes stored cells and earlier puts. Later puts are unaffected, regardless of their
    timestamps.
    """
    return jobs.replay(Inputs(spark, data_dir), Outputs.scratch(spark)).versions()
