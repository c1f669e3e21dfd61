"""Skew-resistant running aggregates and as-of joins that distribute each key across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
    wanted: str = "true",
) -> DataFrame:
    """Replace ``columns`` with their running ``agg_func`` (sum, min or max) within ``keys``.

    ``bucket`` splits a key's rows into contiguous ranges and must be non-decreasing along
    ``order_by``. Buckets are aggregated first. Each is then scanned independently, seeded with an
    extra row holding the aggregate of all preceding buckets. Only rows matching the SQL predicate
    ``wanted`` are returned.
    """
    df = df.withColumn("_block", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(
            bool_or(expr(wanted)).alias("_carried"),
            *(agg_func(column).alias(column) for column in columns),
        )
        .withColumns(
            {column: agg_func(column).over(preceding_window) for column in columns}
        )
        .dropna(how="all", subset=list(columns))
        .filter("_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {column: agg_func(column).over(running_window) for column in columns}
        )
        .filter(isnull("_carried") & expr(wanted))
        .drop("_block", "_carried")
    )


def as_of_join(
    lookups: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket: Column,
) -> DataFrame:
    """Add to each lookup row its key's values from ``history`` as of the row's ``time_col``.

    ``history`` must have at most one row per key and time. Each value column resolves independently
    to its last non-null value at or before the lookup time. ``bucket`` is a coarser form of
    ``time_col``, such as its hour. The inputs are unioned and forward-filled in time order, which
    avoids a range join.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, time_col)
    ]
    timestamped = history.withColumns(
        {name: when(isnotnull(name), struct(time_col, name)) for name in value_cols}
    )
    events = lookups.withColumn("_probe", lit(True)).unionByName(
        timestamped, allowMissingColumns=True
    )
    filled = running_aggregate(
        events, keys, [time_col, "_probe"], bucket, F.max, value_cols, wanted="_probe"
    )
    return filled.select(
        *lookups.columns, *(col(name)[name].alias(name) for name in value_cols)
    )
