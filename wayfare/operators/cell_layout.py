"""Partition cells into sorted files by key range, so that scans can skip most files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from wayfare.operators.cell_versions import COLUMN_KEY, VERSION_KEY
from wayfare.operators.key_ranges import range_index
from wayfare.operators.tasks import spread, get_num_partitions

MAX_FILES_PER_REGION = 32

# Files are partitioned into directories by zero-based region index and, optionally, by family.
REGION_COLUMN = "region"
FAMILY_PARTITION_COLUMN = "of_family"
_BY_REGION = (REGION_COLUMN,)
_BY_REGION_AND_FAMILY = (REGION_COLUMN, FAMILY_PARTITION_COLUMN)


def cell_sort_order() -> list[Column | str]:
    """Return the sort order of cells in a table: row key, family, qualifier, then newest first."""
    return [*COLUMN_KEY, desc("ts")]


def _with_partition_columns(
    cells: DataFrame, splits: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    columns = {
        REGION_COLUMN: range_index(col("rowkey"), splits),
        FAMILY_PARTITION_COLUMN: col("family"),
    }
    return cells.withColumns({name: columns[name] for name in partition_cols})


@dataclass(frozen=True)
class HashLayout:
    """Layout with at most ``files`` sorted files per region and family, capped at 32.

    Cells are bucketed by a hash of the version key, so even a single hot row spans all the files.
    """

    files: int = 1
    folders = _BY_REGION_AND_FAMILY

    def __post_init__(self) -> None:
        if self.files < 1:
            raise ValueError(f"files per region must be at least 1, got {self.files}")

    def arrange(self, cells: DataFrame, splits: Sequence[str]) -> DataFrame:
        bucket = pmod(
            xxhash64(*VERSION_KEY), lit(min(self.files, MAX_FILES_PER_REGION))
        )
        partitioned = spread(
            _with_partition_columns(cells, splits, self.folders), *self.folders, bucket
        )
        return partitioned.sortWithinPartitions(*self.folders, *cell_sort_order())


@dataclass(frozen=True)
class RangeLayout:
    """Layout with as many sorted, evenly sized, non-overlapping files as each region needs.

    ``by_family`` writes each family to separate files. ``whole_rows`` keeps each row in one file,
    which suits tables whose rows are known to be small.
    """

    by_family: bool = False
    whole_rows: bool = False

    @property
    def folders(self) -> tuple[str, ...]:
        return _BY_REGION_AND_FAMILY if self.by_family else _BY_REGION

    def arrange(self, cells: DataFrame, splits: Sequence[str]) -> DataFrame:
        range_keys = ["rowkey"] if self.whole_rows else cell_sort_order()
        if self.by_family:
            # Without an explicit partition count, Spark would write the many small files in one task.
            ranges = cells.repartitionByRange(
                get_num_partitions(cells.sparkSession), "family", *range_keys
            )
        else:
            ranges = cells.repartitionByRange(*range_keys)
        partitioned = _with_partition_columns(ranges, splits, self.folders)
        return partitioned.sortWithinPartitions(*self.folders, *cell_sort_order())


@dataclass(frozen=True)
class AdaptiveLayout:
    """Layout with one sorted file per region, or several if Spark splits a large region.

    The cells are read only once. ``by_family`` writes each family to separate files.
    """

    by_family: bool = False

    @property
    def folders(self) -> tuple[str, ...]:
        return _BY_REGION_AND_FAMILY if self.by_family else _BY_REGION

    def arrange(self, cells: DataFrame, splits: Sequence[str]) -> DataFrame:
        partitioned = _with_partition_columns(cells, splits, self.folders).hint(
            "rebalance", *self.folders
        )
        return partitioned.sortWithinPartitions(*self.folders, *cell_sort_order())


Layout = HashLayout | RangeLayout | AdaptiveLayout
