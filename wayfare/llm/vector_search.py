"""Exact inner-product search using tiled matrix multiplication.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
multiplies one block by one shard in tiles and keeps each query's top ``k`` by partial selection.
A tree aggregation then merges the partial results, at most ``fan_in`` lists per query at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wayfare.llm.words import to_list_array, segment_ids, segment_positions
from wayfare.scratch import materialize

_MAX_SCORES_PER_TILE = 1 << 21
_MAX_EXACT_DOUBLE_INT = 1 << 53
_LONG_MAX = (1 << 63) - 1


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all of its components are non-null and finite."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
    ascending ``vec_id``, and ``exclude_self`` drops the candidate with the query's id. Integer
    vectors get exact integer scores, clamped to the range of a long. Shorter vectors are treated as
    zero-padded. Rows with a null id or an invalid vector are dropped, and the rest are deduplicated
    by id, keeping the smallest vector.
    """
    if k < 1 or block_rows < 1 or fan_in < 2:
        raise ValueError("k and block_rows must be at least 1, and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, num_blocks = _hash_partition(queries, dtype, block_rows, "block")
    candidates, num_shards = _hash_partition(candidates, dtype, block_rows, "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_search_tiles(block, shard, k, exclude_self)))

    results = (
        _replicate_and_group(queries, "shard", num_shards)
        .cogroup(_replicate_and_group(candidates, "block", num_blocks))
        .applyInArrow(
            search_shard,
            f"query_id long, shard long, best array<{_entry_schema(dtype)}>",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
    while num_shards > 1:
        parent_shard = expr(f"shard div {fan_in}").alias("shard")
        results = results.groupBy("query_id", parent_shard).agg(
            merged_top_k.alias("best")
        )
        num_shards = -(-num_shards // fan_in)
    entries = results.select("query_id", posexplode("best"))
    return entries.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def _entry_schema(dtype: str) -> str:
    """Return the entry schema. Scores are negated so entries sort best first, then by id."""
    return f"struct<loss: {dtype}, vec_id: long>"


def _hash_partition(
    df: DataFrame, dtype: str, target_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    vectors = materialize(
        df.filter(isnotnull("vec_id") & is_valid_vector("embedding"))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )
    num_partitions = max(1, -(-vectors.count() // target_rows))
    return (
        vectors.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _replicate_and_group(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    partition_ids = sequence(lit(0).cast("long"), lit(num_partitions - 1))
    return df.withColumn(partition_col, explode(partition_ids)).groupBy(
        "block", "shard"
    )


def _search_tiles(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("vec_id")
    candidate_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    candidate_vectors = _to_embedding_matrix(shard)
    query_vectors = _to_embedding_matrix(block)
    dim = min(candidate_vectors.shape[1], query_vectors.shape[1])
    tile_rows = max(1, _MAX_SCORES_PER_TILE // max(len(candidate_ids), 1))
    for start in range(0, max(len(query_ids), 1), tile_rows):
        tile = slice(start, start + tile_rows)
        scores = _compute_inner_products(
            query_vectors[tile, :dim], candidate_vectors[:, :dim]
        )
        rows, columns = _top_k_indices(scores, k + 1)
        if exclude_self:
            not_self = query_ids[tile][rows] != candidate_ids[columns]
            rows, columns = rows[not_self], columns[not_self]
        losses = -scores[rows, columns]
        order = np.lexsort((columns, losses, rows))[
            segment_positions(np.bincount(rows)) < k
        ]
        fields = [losses[order], candidate_ids[columns[order]]]
        entries = pa.StructArray.from_arrays(fields, ["loss", "vec_id"])
        yield pa.record_batch(
            {
                "query_id": query_ids[tile],
                "shard": block["shard"].to_numpy()[tile],
                "best": to_list_array(entries, rows[order], len(scores)),
            }
        )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all inner products, recomputing integer ones that may lose precision as doubles."""
    left = queries.astype(float)
    right = candidates.astype(float)
    scores = left @ right.T
    if queries.dtype.kind == "f":
        return np.nan_to_num(scores, copy=False)
    upper_bounds = np.outer(
        np.abs(left).sum(axis=1), np.abs(right).max(axis=1, initial=0)
    )
    inexact = upper_bounds >= _MAX_EXACT_DOUBLE_INT
    scores = np.where(inexact, 0, scores).astype(np.int64)
    for row, column in zip(*np.nonzero(inexact)):
        exact_score = queries[row].astype(object) @ candidates[column].astype(object)
        scores[row, column] = max(-_LONG_MAX, min(exact_score, _LONG_MAX))
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores. Ties go to the leftmost."""
    if scores.shape[1] <= k:
        return np.nonzero(np.ones_like(scores, bool))
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
