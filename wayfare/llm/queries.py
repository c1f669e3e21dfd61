"""Predefined corpus queries that run each operator on full tables with default settings.

The data directory contains ``documents``, ``labels`` and ``embeddings`` as Parquet. For large
outputs, such as texts or token ids, the query returns a digest instead.
"""

import os
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    transform,
    trim,
)

from wayfare.llm import packing
from wayfare.llm.exact_dedup import find_duplicates
from wayfare.llm.jaccard_join import find_similar_components
from wayfare.llm.mixing import Source, mix_sources
from wayfare.llm.pii import fit_detector
from wayfare.llm.pii_candidates import KINDS
from wayfare.llm.pii_examples import generate_synthetic_examples
from wayfare.llm.quality import fit_quality
from wayfare.llm.screening import select_id_and_text
from wayfare.llm.sharding import SlotMapStore, assign_shards, salt_hot_keys
from wayfare.llm.shingles import JaccardSimilarity
from wayfare.llm.substring_dedup import remove_duplicate_substrings
from wayfare.llm.text import null_to_empty, single_spaced
from wayfare.llm.toxicity import fit_toxicity_model
from wayfare.llm.training import is_held_out
from wayfare.llm.vector_search import is_valid_vector, top_k_search
from wayfare.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% of documents that are held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def cycling_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 1024 tokens, using the default tokenizer."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_split(docs, tokenizer_path, EOS_TOKEN_ID)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_documents(docs, tokenizer_dir)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def get_expected_sql(query_name: str) -> str:
    """Return the DuckDB SQL that computes the expected result of the named query."""
    return (Path(__file__).parent / f"{query_name}.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, returning one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams, and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(
        select_id_and_text(read_table(spark, data_dir, "documents")), window=20
    )
    text_hash = sha2(trim(single_spaced("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity (threshold 0.5) and list its toxic ``start:end`` spans."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity_model(docs, read_training_labels(spark, data_dir)).score(docs)
    spans = expr(
        "array_join(transform(spans, s -> concat(s.start, ':', s.`end`)), ',')"
    )
    return _select_predictions(scored, 0.5, spans.alias("spans"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(3, 90)
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of similar byte size; ``slot`` is the position within a shard."""
    text = null_to_empty("text")
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(text).alias("text_crc32")
    records = materialize(docs.select("doc_id", size.alias("size"), checksum))
    salted = salt_hot_keys(records)
    store = SlotMapStore(spark, new_scratch_path(spark, "slot-map"))
    return assign_shards(
        salted, store.rebalance(salted, num_shards, "slot_key"), "slot_key"
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication after collapsing whitespace."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.withColumn("text_sha256", sha2(single_spaced("text"), 256))
    return find_duplicates(hashed, carry=["text_sha256"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, ordered by kind and then by start.

    The counts and ``base_sha256`` cover only ``certain`` spans, while ``spans`` lists all of them.
    """
    detections = fit_detector(generate_synthetic_examples(spark)).detect(
        read_table(spark, data_dir, "documents")
    )

    def filter_spans_sql(kind: str, condition: str = "s.certain") -> str:
        return f"filter(spans, s -> s.kind = '{kind}' AND {condition})"

    def format_spans_sql(condition: str) -> str:
        spans = (
            f"concat({', '.join(filter_spans_sql(kind, condition) for kind in KINDS)})"
        )
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.`end`)), ',')"

    return detections.selectExpr(
        "doc_id",
        *(f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}" for kind in KINDS),
        f"sha2({format_spans_sql('s.certain')}, 256) AS base_sha256",
        f"{format_spans_sql('true')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix.

    Source weights cycle through 1, 2 and 3, and each source is capped at three epochs.
    """
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), cycling_weights
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and ``n_chars``; >= 0.3 is predicted good."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, read_training_labels(spark, data_dir), metadata=["n_chars"]
    )
    return _select_predictions(model.score(docs), 0.3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find the top 10 other vectors by inner product.

    Components are first floored to multiples of 1/1024, which makes all scores exact integers.
    """
    quantized = transform("embedding", lambda value: floor(value.cast("double") * 1024))
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def _select_predictions(scored: DataFrame, threshold: float, *extra_cols) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
