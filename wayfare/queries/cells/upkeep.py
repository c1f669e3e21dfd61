"""Traveller table maintenance: size statistics, validation, snapshots and compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfare.jobs import cells as jobs
from wayfare.operators import cell_deletes, cell_stats
from wayfare.operators.cell_versions import CELL_COLUMNS, ROW_KEY, keep_latest_versions
from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import split_keys
from wayfare.plans.travellers import MAX_VERSIONS
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the table's rows, columns, versions, writes and bytes.

    ``cell_count`` minus ``version_count`` is the number of overwritten cells that compaction would
    remove. ``max_row_cells`` is the cell count of the largest row.
    """
    return cell_stats.compute_table_size(Inputs(spark, data_dir).read("cell_store"))


def region_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's size, share and largest row to identify hotspots and empty regions.

    Splitting a hot region won't help if a single row accounts for most of its data.
    """
    inputs = Inputs(spark, data_dir)
    return cell_stats.compute_region_stats(
        inputs.read("cell_store"), inputs.read("cell_regions")
    )


def preference_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each row's departure, arrival and rate, along with the total row count.

    Missing columns are exported as nulls, and a missing table is treated as empty.
    """
    return jobs.export_preferences(Inputs(spark, data_dir), Outputs.scratch(spark))


def check_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``basic``, ``meta``, ``audit`` and the column families of pending puts exist.

    Run this before a write to find misspelt families and how many ``requests`` reference them.
    """
    return jobs.check_families(
        Inputs(spark, data_dir), ["basic", "meta", "audit"]
    ).usage


def compute_splits(
    spark: SparkSession, data_dir: str, num_regions: int = 16
) -> DataFrame:
    """Compute split keys that distribute rows evenly across regions.

    Each row counts once, regardless of its cell count. The first region needs no split key.
    """
    return split_keys(Inputs(spark, data_dir).read("cell_store"), "rowkey", num_regions)


def presplit_table_load(
    spark: SparkSession, data_dir: str, num_regions: int = 8
) -> DataFrame:
    """Load a copy of the table, pre-split on its own row keys, and return per-region statistics.

    Statistics come from the written files. Writes to the same version are deduplicated, and no row
    spans two regions.
    """
    table = jobs.load_presplit(
        Inputs(spark, data_dir), Outputs.scratch(spark), num_regions
    )
    manifest = table.manifest(by_family=False)
    return manifest.select("region_no", "min_key", "max_key", "row_keys", "cells")


def retain_versions(
    spark: SparkSession, data_dir: str, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Return the latest ``max_versions`` versions of each column, numbered latest first.

    Multiple writes to the same version count once, and the last write wins.
    """
    return keep_latest_versions(
        Inputs(spark, data_dir).read("cell_store"), max_versions
    )


def compact_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table and return its versions by region.

    Pending deletes are applied first, so deleted versions don't count towards the limit of 24 per
    column.
    """
    return jobs.compact(
        Inputs(spark, data_dir), Outputs.scratch(spark)
    ).versions_by_region()


def snapshot_table(
    spark: SparkSession,
    data_dir: str,
    snapshot_time: datetime = datetime(2024, 12, 20, 6, 30),
) -> DataFrame:
    """Take a snapshot, delete rows from the live table, and read the snapshot back.

    ``still_live`` flags rows that remain in the live table. The snapshot is named after the table
    and ``snapshot_time``. It retains every write, including overwrites, and is unaffected by later
    changes to the table.
    """
    inputs = Inputs(spark, data_dir)
    inputs.check("cell_deletes")
    table = jobs.get_or_create_live_table(inputs, Outputs.scratch(spark))
    snapshot_name = table.storage.snapshot(at=snapshot_time)
    row_deletes = inputs.read("cell_deletes").filter("whole_row")
    table.delete(cell_deletes.delete_rows, row_deletes)
    snapshot = table.storage.read_snapshot(snapshot_name)
    snapshot_cells = snapshot.select(
        "seq", lit(snapshot_name).alias("snapshot_name"), *CELL_COLUMNS
    )
    live_keys = (
        table.writes().select(*ROW_KEY).distinct().withColumn("still_live", lit(True))
    )
    return skew_join(snapshot_cells, live_keys, ROW_KEY, "left").fillna(
        {"still_live": False}
    )
