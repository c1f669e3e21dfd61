"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g unused tokens. Each piece is placed to
minimize the sum of N(g) squared (Csirik et al., "On the sum-of-squares algorithm for bin packing",
2006). This keeps gaps of every size available, so most pieces fill one exactly. Pieces are
hash-partitioned into pools of bounded size, which are packed in parallel.

A null or empty text produces one piece containing only the EOS token. Every row is packed, even if
its ``doc_id`` is null or duplicated. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wayfare.llm.batches import limit_arrow_batch_size, split_batches
from wayfare.llm.screening import (
    select_id_and_text,
    unique_column_name,
    add_bloom_filter_flag,
)
from wayfare.llm.tokens import TokenEncoder
from wayfare.llm.words import (
    to_binary_array,
    segment_offsets,
    segment_ids,
    segment_positions,
)
from wayfare.scratch import materialize

SEQUENCE_LENGTH = 1024
PIECES_PER_POOL = 32_768

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCE_BITS = 32
_REPEATS_PER_POOL = 64
_LAST_RESORT, _IMPOSSIBLE = 1 << 40, 1 << 50


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit token ids as bytes). Every piece of a document after the first has ``capacity`` tokens.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or TokenEncoder(broadcast_tokenizer.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = segment_ids(piece_counts)
            piece_indices = segment_positions(piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = to_binary_array(ids.view(np.uint8), segment_offsets(lengths) * 4)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": id_bytes.cast(pa.binary()),
                }
            )

    return (
        select_id_and_text(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack pieces into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are passed through. Longer pieces
    are placed first, with ties broken by ``doc_id`` and ``piece``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_pools = max(1, -(-pieces.count() // pool_pieces))
    pool_col = unique_column_name()
    is_hot_col = unique_column_name()
    doc_id_counts = pieces.filter("piece = 0").groupBy("doc_id").count()
    hot_keys = materialize(doc_id_counts.filter(col("count") > _REPEATS_PER_POOL))
    salt = when(col(is_hot_col), monotonically_increasing_id())
    pooled = add_bloom_filter_flag(pieces, hot_keys, is_hot_col).withColumn(
        pool_col, pmod(xxhash64("doc_id", "piece", salt), lit(num_pools))
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        sequence_ids, offsets = pack_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids += table[pool_col][0].as_py() << _SEQUENCE_BITS
        table = table.drop_columns(pool_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return table.append_column("offset", pa.array(offsets))

    output_template = pieces.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    )
    return (
        pooled.drop(is_hot_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, output_template.schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each.

    Ties are broken by best fit. Because a pool is finite, a speculatively opened sequence might
    never fill up, so a new one is opened only when a piece fits in no existing sequence.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    num_sequences = 0
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a gap, indexed by gap size.
    remove_cost = np.full(capacity + 1, _IMPOSSIBLE)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity], add_cost[0] = _LAST_RESORT, 0
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
        sequences_by_gap[new_gap].append(sequence_id)
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            remove_cost[changed_gap] = 1 - 2 * count if count else _IMPOSSIBLE
            add_cost[changed_gap] = 2 * count + 1
    return sequence_ids, offsets
