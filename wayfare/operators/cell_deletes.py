"""Delete operations on cells.

A *scope* is a ``rowkey, family, qualifier, ts`` record whose trailing nulls are wildcards, so it
identifies a row, a family, a column or a single version. Deletes apply only to the input cells and
leave no tombstones to mask later writes.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    collect_list,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wayfare.operators.cell_reads import in_columns
from wayfare.operators.cell_versions import (
    COLUMN_KEY,
    PENDING_LOAD_NO,
    ROW_KEY,
    VERSION_KEY,
    append_puts,
    deduplicate_versions,
    write_order_columns,
)
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import top_k
from wayfare.scratch import materialize

# Maximum number of scopes attached to a single cell.
MAX_SCOPES_PER_CELL = 16


def extract_delete_scopes(requests: DataFrame) -> DataFrame:
    """Extract scopes and their ``seq`` from requests with ``whole_row`` and a ``targets`` array.

    A request with no target, or a target with no family, yields no scope. In particular, it is
    never treated as a whole-row delete.
    """
    whole_row = col("whole_row")
    targets = inline_outer(when(~whole_row, col("targets")))
    ts = when(isnotnull("qualifier"), col("ts"))
    return (
        requests.select("seq", "rowkey", "whole_row", targets)
        .filter(isnotnull("rowkey") & (whole_row | isnotnull("family")))
        .select("seq", *COLUMN_KEY, ts.alias("ts"))
    )


def filter_scopes_by_level(scopes: DataFrame, level: Sequence[str]) -> DataFrame:
    """Keep scopes that set exactly the key columns of ``level``: row, family, column or version."""
    predicates = (
        f"{key} IS {'NOT NULL' if key in level else 'NULL'}" for key in VERSION_KEY
    )
    return scopes.filter(" AND ".join(predicates))


def delete_matching(
    cells: DataFrame,
    keys: DataFrame,
    level: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Remove the cells that match ``keys`` on the ``level`` columns and satisfy ``condition``."""
    return skew_join(
        cells, keys.select(*level).distinct(), level, "left_anti", condition
    )


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows whose ``rowkey`` appears in ``keys``."""
    return delete_matching(cells, keys, ROW_KEY)


def delete_families(
    cells: DataFrame, keys: DataFrame, families: Collection[str]
) -> DataFrame:
    """Remove the given column families from every row in ``keys``."""
    if not families:
        raise ValueError(
            "name at least one family; whole rows are removed by delete_rows"
        )
    return delete_matching(cells, keys, ROW_KEY, col("family").isin(*families))


def delete_columns(
    cells: DataFrame, keys: DataFrame, columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Remove ``columns``, a mapping of family to qualifiers, from every row in ``keys``."""
    return delete_matching(cells, keys, ROW_KEY, in_columns(columns))


def delete_scopes(cells: DataFrame, scopes: DataFrame) -> DataFrame:
    """Remove every cell covered by a scope at any level."""
    return (
        with_last_delete(cells, scopes).filter(isnull("deleted_at")).drop("deleted_at")
    )


def with_last_delete(cells: DataFrame, scopes: DataFrame) -> DataFrame:
    """Add ``deleted_at``: the maximum ``seq`` of the scopes that cover a cell, or null.

    A single join attaches each row's scopes to its cells as a small array. For a hot row this would
    pair many cells with many scopes, so hot rows are joined once per level instead.
    """
    scopes = materialize(scopes.select("seq", *VERSION_KEY))
    scopes_by_row = (
        top_k(scopes, ROW_KEY, ["seq"], MAX_SCOPES_PER_CELL + 1)
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("seq", "family", "qualifier", "ts")).alias("_scopes"))
    )
    is_hot_row = zeroifnull(array_size("_scopes")) > MAX_SCOPES_PER_CELL
    return (
        skew_join(cells, scopes_by_row, ROW_KEY, "left")
        .filter(~is_hot_row)
        .withColumn("deleted_at", array_max(F.filter("_scopes", _covers_cell)["seq"]))
        .drop("_scopes")
        .unionByName(_mark_hot_row_deletes(cells, scopes))
    )


def _covers_cell(scope: Column) -> Column:
    return reduce(
        and_,
        (scope[key].isNull() | (scope[key] == col(key)) for key in VERSION_KEY[1:]),
    )


def _mark_hot_row_deletes(cells: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the cells of rows with many scopes, adding ``deleted_at`` with one join per level.

    The levels present are collected first: if a level turned out to be empty only after a hot row
    was shuffled for the join, Spark would no longer split that row's skewed partition.
    """
    hot_keys = (
        scopes.groupBy(*ROW_KEY)
        .count()
        .filter(col("count") > MAX_SCOPES_PER_CELL)
        .select(*ROW_KEY)
    )
    scopes = materialize(
        skew_join(scopes, hot_keys, ROW_KEY, "left_semi").hint("rebalance")
    )
    depths = scopes.select(
        sum(isnotnull(key).cast("int") for key in VERSION_KEY)
    ).distinct()
    # A semi join would share partitioning with a caller's semi join, preventing skew splits in both.
    cells = skew_join(cells, scopes.select(*ROW_KEY).distinct(), ROW_KEY)
    cells = cells.withColumn("deleted_at", lit(None).cast("long"))
    for level in sorted(VERSION_KEY[:depth] for (depth,) in depths.collect()):
        last_deletes = (
            filter_scopes_by_level(scopes, level)
            .groupBy(*level)
            .agg(F.max("seq").alias("_last"))
        )
        joined = skew_join(cells, last_deletes, level, "left")
        cells = joined.withColumn("deleted_at", greatest("deleted_at", "_last")).drop(
            "_last"
        )
    return cells


def apply_deletes(cells: DataFrame, scopes: DataFrame, written_at: Column) -> DataFrame:
    """Return the writes not covered by a later scope. A null ``written_at`` precedes all scopes."""
    is_retained = isnull("deleted_at") | (written_at >= col("deleted_at"))
    return with_last_delete(cells, scopes).filter(is_retained).drop("deleted_at")


def replay(stored: DataFrame, puts: DataFrame, scopes: DataFrame) -> DataFrame:
    """Apply puts and deletes, ordered by their shared ``seq``, and return the remaining versions.

    Only the last delete that covers a write matters, so mutations need not be applied sequentially.
    """
    written_at = when(col("load_no") == PENDING_LOAD_NO, col("seq"))
    return deduplicate_versions(
        apply_deletes(append_puts(stored, puts), scopes, written_at)
    )


def preview_deletes(cells: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the columns whose current value would be deleted, with their old and new values."""
    affected_cells = skew_join(
        cells, scopes.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
    )
    version = struct("ts", *write_order_columns(cells), "value")
    return (
        with_last_delete(affected_cells, scopes)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max(version).alias("old"),
            F.max(when(isnull("deleted_at"), version)).alias("new"),
        )
        .filter(~col("old.ts").eqNullSafe(col("new.ts")))
        .selectExpr(
            *COLUMN_KEY,
            "IF(new IS NULL, 'removed', 'uncovered') AS change",
            "old.ts AS old_ts",
            "old.value AS old_value",
            "new.ts AS new_ts",
            "new.value AS new_value",
        )
    )
