"""Partition a sorted key space into ranges, and look up the range that contains a key.

String keys compare by their UTF-8 bytes, which matches Python's sort order.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from wayfare.scratch import materialize

# Split keys are embedded in the query plan. At 10 GB per range, this limit covers a petabyte.
MAX_RANGES = 100_000
# monotonically_increasing_id() stores the partition ID above this many bits of row position.
_POSITION_BITS = 33


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``position`` in global sort order, and its row count.

    Each partition of the range sort numbers its own rows. Only one count per partition is collected
    to the driver, to offset the local indexes into global positions.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS)
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    local_index = col("_id") - shiftleft(partition_id, _POSITION_BITS)
    position = array_literal(offsets, "bigint")[partition_id] + local_index
    return indexed.withColumn("position", position).drop("_id"), offsets[-1]


def split_keys(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Compute split keys dividing the distinct values of ``key`` into ``num_ranges`` equal ranges.

    Returns a one-based ``split_no`` and ``split_key``, the key at position
    ``split_no * N // num_ranges``. The first range needs no split key. If there are fewer keys than
    ranges, each key gets its own range.
    """
    if not 1 <= num_ranges <= MAX_RANGES:
        raise ValueError(
            f"the number of ranges must be from 1 to {MAX_RANGES}, got {num_ranges}"
        )
    keys, num_keys = with_position(df.select(key).dropna().distinct(), [key])
    num_keys = max(num_keys, 1)
    num_ranges = min(num_ranges, num_keys)
    return (
        keys.withColumn(
            "split_no",
            expr(f"(position * {num_ranges} + {num_keys - 1}) div {num_keys}"),
        )
        .filter(f"position > 0 AND split_no * {num_keys} div {num_ranges} = position")
        .select(col("split_no").cast("int"), col(key).alias("split_key"))
    )


def collect_start_keys(df: DataFrame, column: str) -> list[str]:
    """Collect range start keys as a sorted list, raising if there are more than ``MAX_RANGES``."""
    rows = df.select(column).take(MAX_RANGES + 1)
    if len(rows) > MAX_RANGES:
        raise ValueError(f"a table can't have more than {MAX_RANGES} key ranges")
    return sorted({key for (key,) in rows})


def range_index(key: Column, splits: Sequence[str] | Sequence[int]) -> Column:
    """Binary search for a key's zero-based range index: the number of sorted ``splits`` <= key."""
    if not splits:
        return lit(0)
    bounds = array_literal(splits, "string" if isinstance(splits[0], str) else "bigint")
    step_sizes = [1 << power for power in reversed(range(len(splits).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(array_literal(step_sizes, "int"), lit(0), advance)


def range_start(key: Column, splits: Sequence[str]) -> Column:
    """Return the greatest of the sorted ``splits`` <= key, or an empty string if there is none."""
    return array_literal(["", *splits], "string")[range_index(key, splits)]
