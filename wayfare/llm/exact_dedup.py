"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

The first two steps group 24 bytes per document. Only the remaining duplicate candidates are hashed
in full, with SHA-256. Every step is an aggregation or a skew join, so a huge group of duplicates
is never shuffled to a single task.

Null text is treated as empty. Repeated rows count as ordinary duplicates, and exactly one row
per group is kept. A null ``doc_id`` sorts last.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wayfare.llm.screening import (
    keep_first_per_group,
    unique_column_name,
    add_bloom_filter_flag,
)
from wayfare.llm.text import single_spaced
from wayfare.operators.joins import skew_join
from wayfare.scratch import Steps, materialize

PREFIX_CHARACTERS = 256

Normalizer = Callable[[Column], Column]


def find_duplicates(
    docs: DataFrame, normalize: Normalizer = single_spaced, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Texts are compared after applying ``normalize``. The smallest ``doc_id`` in each group is kept.
    """
    candidate_col = unique_column_name()
    df = materialize(
        add_bloom_filter_flag(
            docs, _find_candidate_ids(docs, normalize), candidate_col
        ).select(
            "doc_id",
            when(col(candidate_col), _full_hash(normalize)).alias("digest"),
            monotonically_increasing_id().alias("row"),
            struct("doc_id", *carry).alias("carried"),
        )
    )
    hashed = df.filter("digest IS NOT NULL")
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row"))
    groups = hashed.groupBy("digest").agg(
        first_row.alias("first"), count("*").alias("members")
    )
    grouped = skew_join(hashed, groups.filter("members > 1"), ["digest"], "left")
    return grouped.unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = single_spaced
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all columns and original text."""
    candidate_col = unique_column_name()
    digest_col = unique_column_name()
    df = add_bloom_filter_flag(
        docs, _find_candidate_ids(docs, normalize), candidate_col
    )
    deduped = keep_first_per_group(
        df.filter(candidate_col).withColumn(digest_col, _full_hash(normalize)),
        digest_col,
    )
    return df.filter(~col(candidate_col)).union(deduped).drop(candidate_col)


def _find_candidate_ids(docs: DataFrame, normalize: Normalizer) -> DataFrame:
    """Return the ids of documents whose length and prefix hash match another document's."""
    normalized = docs.select("doc_id", _normalized_text(normalize).alias("content"))
    with Steps(docs.sparkSession) as steps:
        fingerprints = steps.keep(
            normalized.select(
                "doc_id",
                octet_length("content").alias("length"),
                xxhash64(substring("content", 1, PREFIX_CHARACTERS)).alias("prefix"),
            )
        )
        same_length = _filter_duplicate_keys(fingerprints, ["length"])
        return materialize(
            _filter_duplicate_keys(same_length, ["length", "prefix"]).select("doc_id")
        )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return skew_join(df, duplicate_keys, keys, "left_semi")


def _normalized_text(normalize: Normalizer) -> Column:
    return normalize(coalesce("text", lit("")))


def _full_hash(normalize: Normalizer) -> Column:
    return unhex(sha2(_normalized_text(normalize), 256))
