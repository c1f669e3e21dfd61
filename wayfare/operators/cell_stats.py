"""Size and distribution statistics for cell DataFrames."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    input_file_name,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from wayfare.operators.cell_reads import scan_keys
from wayfare.operators.cell_versions import (
    COLUMN_KEY,
    ROW_KEY,
    VERSION_KEY,
    write_order_columns,
)
from wayfare.operators.key_ranges import collect_start_keys, range_index, range_start


def _sum_columns(*columns: str) -> list[Column]:
    return [zeroifnull(F.sum(column)).alias(column) for column in columns]


def compute_table_size(cells: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, columns, versions, writes and value bytes."""
    version_stats = cells.groupBy(*VERSION_KEY).agg(
        count("*").alias("cell_count"),
        F.sum(octet_length("value")).alias("value_bytes"),
    )
    column_stats = version_stats.groupBy(*COLUMN_KEY).agg(
        count("*").alias("version_count"), *_sum_columns("cell_count", "value_bytes")
    )
    row_stats = column_stats.groupBy(*ROW_KEY).agg(
        count("*").alias("column_count"),
        *_sum_columns("version_count", "cell_count", "value_bytes"),
    )
    return row_stats.agg(
        count("*").alias("row_count"),
        *_sum_columns("column_count", "version_count", "cell_count", "value_bytes"),
        zeroifnull(F.max("cell_count")).alias("max_row_cells"),
    )


def count_writes(cells: DataFrame) -> DataFrame:
    """Return each column's latest ``value`` and its total number of ``writes``."""
    return cells.groupBy(*COLUMN_KEY).agg(
        max_by("value", struct("ts", *write_order_columns(cells))).alias("value"),
        count("*").cast("int").alias("writes"),
    )


def compute_region_stats(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the size, share of cells and largest row of each region (``start_key, region_name``).

    Empty regions are included. Rows below the first start key belong to no region and are ignored.
    """
    start_keys = collect_start_keys(regions, "start_key")
    cells = scan_keys(cells, start=min(start_keys, default=""))
    cell_bytes = sum(octet_length(column) for column in (*COLUMN_KEY, "value"))
    row_stats = cells.groupBy(*ROW_KEY).agg(
        count("*").alias("cells"), F.sum(cell_bytes).alias("bytes")
    )
    region_stats = row_stats.groupBy(
        range_start(col("rowkey"), start_keys).alias("start_key")
    ).agg(
        *_sum_columns("cells", "bytes"),
        count("*").alias("row_keys"),
        min_by("rowkey", struct(-col("cells"), "rowkey")).alias("top_rowkey"),
        F.max("cells").alias("top_cells"),
    )
    share = try_divide("cells", cells.agg(count("*")).scalar())
    report = (
        regions.join(region_stats, "start_key", "left")
        .withColumn("share", share)
        .fillna(0)
    )
    return report.select(
        "start_key",
        "region_name",
        "cells",
        "row_keys",
        "bytes",
        "share",
        "top_rowkey",
        "top_cells",
    )


def build_region_manifest(
    cells: DataFrame, splits: Sequence[str], by_family: bool
) -> DataFrame:
    """Summarize each region's key range and its cell, row and file counts.

    ``cells`` must be read directly from its source files.
    """
    family_cols = ["family"] if by_family else []
    cell_counts = cells.groupBy(
        *ROW_KEY, *family_cols, xxhash64(input_file_name()).alias("file")
    ).count()
    return cell_counts.groupBy(
        (range_index(col("rowkey"), splits) + 1).alias("region_no"),
        range_start(col("rowkey"), splits).alias("start_key"),
        *family_cols,
    ).agg(
        F.sum("count").alias("cells"),
        count_distinct("rowkey").alias("row_keys"),
        F.min("rowkey").alias("min_key"),
        F.max("rowkey").alias("max_key"),
        size(collect_set("file")).alias("files"),
    )


def check_family_presence(
    cells: DataFrame, requests: DataFrame, required: Collection[str]
) -> DataFrame:
    """Report whether each family that is required or in a write request is ``present`` in cells."""
    requested_families = requests.select(
        explode(array_distinct("families.family")).alias("family")
    )
    required_families = cells.sparkSession.range(1).select(
        explode(lit(list(required)).cast("array<string>")).alias("family")
    )
    family_sources = (
        cells.select("family", lit("table").alias("source"))
        .unionByName(requested_families.dropna().withColumn("source", lit("request")))
        .unionByName(required_families.withColumn("source", lit("job")))
    )
    stored_count = count_if(col("source") == "table")
    return (
        family_sources.groupBy("family")
        .agg(
            (stored_count > 0).alias("present"),
            stored_count.alias("stored_cells"),
            count_if(col("source") == "request").alias("requests"),
            bool_or(col("source") != "table").alias("wanted"),
        )
        .filter("wanted")
        .drop("wanted")
    )
