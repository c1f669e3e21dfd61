"""Per-group ranking operators: top-k, latest record and median."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rk",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1000), so a skewed group
    shuffles at most ``k`` rows from each task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values; other columns break ties.

    Partial aggregation reduces a skewed group to one row per task before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_rows.select(*keys, "_latest.*").select(df.columns)


def summarize_with_median(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    *aggs: Column,
) -> DataFrame:
    """Group a frequency table by ``keys``, computing ``aggs`` and the upper median of ``value_col``.

    ``count_col`` holds each value's frequency, and the median is returned in ``value_col``. The
    upper median of n values is the one at zero-based position n // 2. Nulls are ignored, and any
    sortable type is supported. Because the input is pre-aggregated, a task processes a group's
    distinct values rather than its raw rows.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    running_count = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    upper_half = frequencies.withColumn(
        "_upper", when(running_count * 2 > total, col(value_col))
    )
    return upper_half.groupBy(*keys).agg(F.min("_upper").alias(value_col), *aggs)
