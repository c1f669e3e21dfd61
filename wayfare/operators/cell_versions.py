"""The cell data model and last-write-wins version resolution.

A cell DataFrame has the columns ``rowkey, family, qualifier, ts, value``. Successively longer key
prefixes identify a row, a family, a column and a version. A version may be written more than once.
The last write wins, ordered by whichever ``WRITE_ORDER`` columns are present: the batch, the
request within the batch and the entry within the request.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, desc, lit, max_by, struct, when

from wayfare.operators.ranking import latest, top_k

ROW_KEY = ("rowkey",)
FAMILY_KEY = (*ROW_KEY, "family")
COLUMN_KEY = (*FAMILY_KEY, "qualifier")
VERSION_KEY = (*COLUMN_KEY, "ts")
CELL_COLUMNS = (*VERSION_KEY, "value")
WRITE_ORDER = ("load_no", "seq", "entry_no")

# Sentinel load number for puts that are overlaid on a table without being persisted to it.
PENDING_LOAD_NO = 2**63 - 1


def write_order_columns(cells: DataFrame) -> list[str]:
    """Return the ``WRITE_ORDER`` columns present in ``cells``."""
    return [column for column in WRITE_ORDER if column in cells.columns]


def with_write_order(cells: DataFrame) -> DataFrame:
    """Project to ``CELL_COLUMNS`` and ``WRITE_ORDER``, defaulting missing order columns to 0."""
    order_cols = write_order_columns(cells)
    return cells.selectExpr(
        *COLUMN_KEY,
        "CAST(ts AS bigint) AS ts",
        "value",
        *(
            f"CAST({name if name in order_cols else 0} AS bigint) AS {name}"
            for name in WRITE_ORDER
        ),
    )


def with_load_no(cells: DataFrame, load_no: int) -> DataFrame:
    """Set ``load_no`` on every cell, then apply :func:`with_write_order`."""
    return with_write_order(cells.withColumn("load_no", lit(load_no)))


def union_cells(*dfs: DataFrame) -> DataFrame:
    """Union cell DataFrames without deduplicating their writes."""
    return reduce(DataFrame.unionByName, map(with_write_order, dfs))


def _get_latest_writes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    order_by = [
        column for column in ("ts", *write_order_columns(cells)) if column not in keys
    ]
    return latest(
        cells.select(*CELL_COLUMNS, *write_order_columns(cells)), keys, order_by
    )


def get_visible_writes(cells: DataFrame, max_versions: int | None = None) -> DataFrame:
    """Return the last write of each version, including its write-order columns.

    If set, ``max_versions`` limits the versions per column and adds ``version_no`` (1 is latest).
    """
    if max_versions is None:
        return _get_latest_writes(cells, VERSION_KEY)
    if max_versions == 1:
        return _get_latest_writes(cells, COLUMN_KEY).withColumn("version_no", lit(1))
    return top_k(
        _get_latest_writes(cells, VERSION_KEY),
        COLUMN_KEY,
        [desc("ts")],
        max_versions,
        "version_no",
    )


def deduplicate_versions(cells: DataFrame) -> DataFrame:
    """Deduplicate to one cell per version, keeping the last write."""
    return get_visible_writes(cells).select(*CELL_COLUMNS)


def newest(cells: DataFrame) -> DataFrame:
    """Return the latest cell of each column: the last write at its highest ``ts``."""
    return _get_latest_writes(cells, COLUMN_KEY).select(*CELL_COLUMNS)


def keep_latest_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Keep each column's latest ``max_versions`` versions, adding ``version_no`` (1 is latest)."""
    return get_visible_writes(cells, max_versions).select(*CELL_COLUMNS, "version_no")


def append_puts(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Union both DataFrames, ordering every put after all existing writes."""
    return union_cells(existing, with_load_no(puts, PENDING_LOAD_NO))


def upsert(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``puts`` by version key, replacing matching versions and keeping all others."""
    return deduplicate_versions(append_puts(existing, puts))


def with_origin(cells: DataFrame, is_put: Column) -> DataFrame:
    """Return one cell per version, with ``origin`` 'stored', or 'inserted'/'replaced' by a put."""
    origin = when(bool_and(is_put), "inserted").when(bool_or(is_put), "replaced")
    return cells.groupBy(*VERSION_KEY).agg(
        max_by("value", struct(*write_order_columns(cells))).alias("value"),
        origin.otherwise("stored").alias("origin"),
    )
