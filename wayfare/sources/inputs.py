"""Batch and streaming readers for the input tables, using their declared schemas."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    try_url_decode,
)
from pyspark.sql.types import StructType

from wayfare.operators.cell_reads import scan_keys
from wayfare.sources.cell_table import CellTable
from wayfare.sources.files import HadoopFileSystem
from wayfare.sources.schemas import DAY_PARTITION_COLUMN, SCHEMAS, get_column_types
from wayfare.sources.table import Table, create_empty_df

# Locations with this prefix refer to a table in the session catalog.
CATALOG_PREFIX = "table:"
# Partition columns in an hourly fare file's path, e.g. search_day=2024-12-20.
FARE_FILE_PARTITION_COLUMNS = ("search_day", "search_hour", "kind")
# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1
# Maps a stored type to the declared type that Spark can losslessly read it as.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class Inputs:
    """The input tables of a run.

    Each table is read from ``<folder>/<name>.parquet`` unless overridden in ``locations``. It may
    be a Parquet file or a Parquet folder, optionally partitioned by ``dt``. Batch reads also accept
    a table published by another job, or a catalog table given as ``table:<name>``. Streams read
    about ``batch_bytes`` per micro-batch, and always at least one file.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = 256 << 30

    def path(self, name: str) -> str:
        return self.locations.get(name) or posixpath.join(
            self.folder, f"{name}.parquet"
        )

    def exists(self, name: str) -> bool:
        if catalog_table := self._catalog_name(name):
            return self.spark.catalog.tableExists(catalog_table)
        return self._files(name).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        if self._is_plain(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if self._catalog_name(name):
            return self._as_stored(name).to(StructType.fromDDL(SCHEMAS[name]))
        return self.scan_cells() if name == "cell_store" else self._as_stored(name)

    def scan_cells(self, start: str = "", stop: str = "") -> DataFrame:
        """Read a key range of ``cell_store``, pruning regions if it is a :class:`CellTable`."""
        if self._is_plain("cell_store") or self._catalog_name("cell_store"):
            return scan_keys(self.read("cell_store"), start, stop)
        return CellTable(self.spark, self.path("cell_store")).export(start, stop)

    def read_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table doesn't exist."""
        return (
            self.read(name)
            if self.exists(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's files as they arrive, validating the schema first if any exist."""
        try:
            self.check(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        path = self.path(name)
        if self._files(name).is_file(path):
            # The file source requires a folder or a glob, so pass a single file as a glob.
            folder, file_name = posixpath.split(path)
            path = posixpath.join(folder, f"{{{file_name}}}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(path)

    def stream_fare_files(self, folder: str) -> DataFrame:
        """Stream text lines with ``FARE_FILE_PARTITION_COLUMNS``, ``file`` and ``block_start``.

        A day or hour missing from the file path is null; a missing kind is an empty string.
        """
        reader = self.spark.readStream.schema("line string")
        reader = reader.options(
            maxBytesPerTrigger=self.batch_bytes, recursiveFileLookup=True
        )
        return reader.text(folder).select(
            _partition_value_from_path("search_day")
            .try_cast("date")
            .alias("search_day"),
            _partition_value_from_path("search_hour")
            .try_cast("int")
            .alias("search_hour"),
            _partition_value_from_path("kind").alias("kind"),
            "line",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block_start"),
        )

    def check(self, *names: str) -> None:
        """Validate tables against their declared schemas; raise :class:`SchemaError` on mismatch.

        Reading with an explicit schema fills missing columns with nulls, so jobs call this before
        writing.
        """
        for name in names:
            if not self.exists(name):
                raise FileNotFoundError(f"no table {name} at {self.path(name)}")
            actual_types = dict(self._as_stored(name).dtypes)
            if actual_types.get(DAY_PARTITION_COLUMN) == "date":
                actual_types[DAY_PARTITION_COLUMN] = "string"
            mismatches = [
                f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in get_column_types(name).items()
                if expected_type
                not in (
                    actual_types.get(column),
                    _COMPATIBLE_TYPES.get(actual_types.get(column)),
                )
            ]
            if mismatches:
                raise SchemaError(
                    f"{name} at {self.path(name)}: {'; '.join(mismatches)}"
                )

    def _catalog_name(self, name: str) -> str | None:
        location = self.path(name)
        return (
            location[len(CATALOG_PREFIX) :]
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    def _is_plain(self, name: str) -> bool:
        return not (
            self._catalog_name(name) or Table(self.spark, self.path(name)).exists()
        )

    def _as_stored(self, name: str) -> DataFrame:
        if catalog_table := self._catalog_name(name):
            return self.spark.table(catalog_table)
        table = Table(self.spark, self.path(name))
        return table.read() if table.exists() else self.spark.read.parquet(table.path)

    def _files(self, name: str) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path(name))


def read_fare_file(
    spark: SparkSession, path: str, search_day: date, search_hour: int, kind: str
) -> DataFrame:
    """Read an hourly JSON Lines file as ``fare_lines``; ``line_id`` increases in file order."""
    lines = spark.read.schema("line string").text(path)
    return lines.select(
        lit(search_day).alias("search_day"),
        lit(search_hour).alias("search_hour"),
        lit(kind).alias("kind"),
        "line",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
    ).transform(with_line_id)


def with_line_id(lines: DataFrame) -> DataFrame:
    """Replace ``block_start`` with a ``line_id`` that increases within each file.

    Apply this directly after reading, while the lines are still in file order.
    """
    position = monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
    return lines.withColumn("line_id", col("block_start") + position).drop(
        "block_start"
    )


def _partition_value_from_path(column: str) -> Column:
    """Extract a partition value from the file path, undoing both URI and partition escaping."""
    value = regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return replace(value, lit("__HIVE_DEFAULT_PARTITION__"))
