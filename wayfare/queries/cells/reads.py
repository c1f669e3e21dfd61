"""Read queries on the traveller table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayfare.functions.clock import to_epoch_millis
from wayfare.jobs import cells as jobs
from wayfare.operators import cell_reads
from wayfare.operators.cell_layout import AdaptiveLayout
from wayfare.operators.cell_reads import Field
from wayfare.operators.cell_versions import newest
from wayfare.operators.key_ranges import range_start
from wayfare.plans import travellers
from wayfare.plans.searches import day_marker
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

_WANTED_COLUMNS = {"basic": ("dep", "arr", "rate"), "meta": ("lang", "device")}


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("cell_store")


def _read_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("air_order_details").select("user_id")


def read_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest route, rate, language and device as one nested record per row.

    Includes rows that have any of these columns. Both families' lists are always present, but may
    be empty.
    """
    return cell_reads.read_columns(_read_cells(spark, data_dir), _WANTED_COLUMNS)


def read_columns_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest route, rate, language and device cells with their timestamps.

    Versions are resolved by highest timestamp, so late-arriving older versions are ignored.
    """
    return newest(
        cell_reads.select_columns(_read_cells(spark, data_dir), _WANTED_COLUMNS)
    )


def read_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``meta`` and ``seen`` families as nested records.

    Returns one record per row and non-empty family, listing the latest values by qualifier.
    """
    return cell_reads.read_families(_read_cells(spark, data_dir), ["meta", "seen"])


def read_families_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``basic`` and ``seen`` families as nested records with each value's timestamp."""
    return cell_reads.read_families(
        _read_cells(spark, data_dir), ["basic", "seen"], with_ts=True
    )


def read_raw_versions(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 12, 1),
    stop: date = date(2024, 12, 15),
) -> DataFrame:
    """Read each column's three latest versions within a date range, numbered in storage order.

    Storage order is family, qualifier, then timestamp descending. Versions outside the range don't
    count towards the limit.
    """
    cells = cell_reads.scan_times(
        _read_cells(spark, data_dir), to_epoch_millis(start), to_epoch_millis(stop)
    )
    return cell_reads.read_raw(cells, max_versions=3)


def read_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``basic`` family for travellers who currently prefer a premium cabin or are VIPs.

    The predicate is evaluated on latest values only and may reference columns not in the output.
    """
    matching_cells = cell_reads.filter_rows(
        _read_cells(spark, data_dir),
        {"cabin": Field("basic", "cabin"), "vip": Field("meta", "vip")},
        col("cabin").isin("C", "F") | (col("vip") == "true"),
    )
    return newest(cell_reads.select_families(matching_cells, ["basic"])).drop("family")


def scan_key_range(
    spark: SparkSession, data_dir: str, start: str = "G", stop: str = "g"
) -> DataFrame:
    """Scan the latest cells in the row key range ``[start, stop)``.

    Keys are compared bytewise. The range is half-open, so adjacent scans have no gaps or
    overlaps.
    """
    return newest(Inputs(spark, data_dir).scan_cells(start, stop))


def published_table_reads(
    spark: SparkSession, data_dir: str, start: str = "J", stop: str = "e"
) -> DataFrame:
    """Run a range scan and a batch get on the published table after applying pending deletes.

    ``access`` is 'scan' for the latest cells in ``[start, stop)`` and 'get' for the latest cells in
    each buyer's ``basic`` family. Each read prunes files by region and column family.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.scratch(spark)
    jobs.get_or_create_live_table(inputs, outputs, AdaptiveLayout(by_family=True))
    table = jobs.apply_deletes(inputs, outputs)
    buyers = inputs.read("air_order_details").select(col("user_id").alias("rowkey"))
    start_key = range_start(col("rowkey"), table.describe().split_keys).alias(
        "start_key"
    )

    def label_latest_cells(access_type: str, writes: DataFrame) -> DataFrame:
        return newest(writes).select(lit(access_type).alias("access"), start_key, "*")

    scan_result = label_latest_cells("scan", table.scan(start, stop))
    return scan_result.union(label_latest_cells("get", table.get(buyers, ["basic"])))


def scan_user_day_ranges(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Prefix-scan the online search table for each buyer's rows on ``day``.

    Rows are returned as stored. A single join covers all key ranges, regardless of buyer count.
    """
    live_searches = Inputs(spark, data_dir).read("live_searches").drop("userid")
    return cell_reads.scan_prefixes(
        live_searches, _read_buyers(spark, data_dir), day_marker(day)
    )


def get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each buyer's stored row, flagging whether it was ``found``.

    ``cols`` lists the latest value of every column, and is empty for missing rows.
    """
    return cell_reads.get_rows(
        _read_cells(spark, data_dir), _read_buyers(spark, data_dir).toDF("rowkey")
    )


def typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text and JSON cells into typed columns; malformed values become null.

    Only each column's latest value is decoded, with no fallback to an older valid version.
    """
    return cell_reads.read_fields(
        _read_cells(spark, data_dir), travellers.PROFILE_FIELDS
    )


def decode_binary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ``stat`` family's binary cells into typed columns; malformed values become null.

    Values are hex-encoded big-endian bytes and must match their data type's width exactly.
    """
    stats = cell_reads.select_families(_read_cells(spark, data_dir), ["stat"])
    return cell_reads.read_fields(stats, travellers.STAT_FIELDS, keep_empty_rows=True)


def read_cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the buyer's stored route as of each order's creation time.

    Each column resolves independently to its latest version at or before the order's earliest
    detail record.
    """
    details = Inputs(spark, data_dir).read("air_order_details")
    return travellers.get_routes_at_order_time(_read_cells(spark, data_dir), details)
