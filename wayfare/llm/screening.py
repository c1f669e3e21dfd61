"""Bloom filter and deduplication helpers that avoid shuffling the text of every document."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import top_k

# Maximum number of rows in the broadcast Bloom filter. Each row holds two longs.
MAX_FILTER_WORDS = 1 << 21
_IDS_PER_WORD = 4


def unique_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def add_bloom_filter_flag(
    docs: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's ``doc_id`` may be in ``lookup_df``.

    Uses a blocked Bloom filter that sets three bits in one 64-bit word per id. It has no false
    negatives and about 1% false positives. Its size is capped, so that rate rises beyond roughly
    ten million ids. ``lookup_df`` is scanned twice and should be backed by files.
    """
    num_words = min(MAX_FILTER_WORDS, lookup_df.count() // _IDS_PER_WORD + 1)
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(shiftright(id_hash, 18), lit(num_words))
    bit1, bit2, bit3 = (_bit_mask(shiftright(id_hash, shift)) for shift in (0, 6, 12))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    index_col = unique_column_name()
    bits_col = unique_column_name()
    bloom_filter = lookup_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return (
        docs.join(broadcast(bloom_filter), word_index == col(index_col), "left")
        .withColumn(flag_col, col(bits_col).bitwiseAND(mask).eqNullSafe(mask))
        .drop(index_col, bits_col)
    )


def bloom_filter_join(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, prefiltering ``docs`` with a Bloom filter to reduce the shuffle."""
    flag_col = unique_column_name()
    return skew_join(
        add_bloom_filter_flag(docs, lookup_df, flag_col)
        .filter(flag_col)
        .drop(flag_col),
        lookup_df,
        ["doc_id"],
    )


def keep_first_per_group(docs: DataFrame, group_col: str) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each group, ordering nulls last.

    Each task shuffles only one row per group.
    """
    rank_col = unique_column_name()
    return top_k(
        docs, [group_col], [asc_nulls_last("doc_id"), "text"], 1, rank_col
    ).drop(group_col, rank_col)


def _bit_mask(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
