"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that stays eligible for AQE skew handling.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Grouping by the join keys just before or
    after the join silently disables the optimization. A redundant join key gives the join its own
    partitioning and keeps it enabled. Spark can still broadcast a side that is small enough.
    """

    def hash_key(key: str) -> Column:
        return F.hash(col(key).cast("string"), lit(how))

    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key) == col(right_key) for key, right_key in right_keys.items()]
    conditions.append(hash_key(join_keys[0]) == hash_key(right_keys[join_keys[0]]))
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
