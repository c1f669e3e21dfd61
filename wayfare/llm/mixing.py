"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, and the resulting stream is split into
fixed-size blocks until the source's target is reached. Slot ``i`` of the mix maps to the point
``i`` times the golden ratio, modulo 1, and the cumulative weights map that point to a source. The
k-th slot assigned to a source gets its k-th block. As a result, the target proportions hold in
every contiguous range of slots as well as in the mix as a whole.

A null source is treated as a separate source. Rows with the same ``doc_id`` and ``source`` (using
null-safe equality) count as one document, with their sizes summed. Documents of size 0 are never
sampled. The result is deterministic given the rows and the seed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wayfare.llm.screening import unique_column_name
from wayfare.llm.text import word_count
from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import array_literal, range_index
from wayfare.operators.running import running_aggregate
from wayfare.scratch import materialize

# Per-source totals are embedded in the query plan, so a corpus with more sources is rejected.
MAX_SOURCES = 100_000
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_SOURCE_SHARE_TYPE = """struct<
    name: string, source_no: int, source_size: bigint, target: double, quota: bigint,
    stretches: bigint>"""

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``pieces`` defines the read order: each row places ``length`` words of ``doc_id``, beginning at
    word ``start``, at position ``offset`` in ``slot``. Slots are numbered consecutively from 0 and
    are full, except for the last slot of each source. ``documents`` holds each document's size
    along with its source's total size and target.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the amount sampled from each, including repeats."""
        taken = self.pieces.groupBy(_null_safe_join_key().alias("key")).agg(
            F.sum("length").alias("taken")
        )
        keyed_docs = self.documents.withColumn("key", _null_safe_join_key())
        return keyed_docs.join(taken, "key", "left").drop("key").fillna({"taken": 0})

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as many times as the mix samples it.

        Each source has at most one partially sampled document, which is rounded to whole copies.
        """
        key_col = unique_column_name()
        copies_col = unique_column_name()
        counts = self.usage().filter("size > 0 AND 2 * taken >= size")
        num_copies = expr("(2 * taken + size) div (2 * size)")
        counts = counts.select(
            _null_safe_join_key().alias(key_col), num_copies.alias(copies_col)
        )
        joined = skew_join(
            docs.withColumn(key_col, _null_safe_join_key()), counts, [key_col]
        )
        return joined.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(key_col, copies_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    block_size: int = 1024,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size, allocated across sources by ``weights``.

    ``weights`` is a mapping from source to weight (missing sources get 0), or a function that
    builds one from the list of all sources. No source is read more than ``max_epochs`` times.
    ``size`` defaults to the word count of ``text``; pass a token count column to mix by tokens.
    """
    if block_size < 1 or share < 0 or max_epochs < 0:
        raise ValueError(
            "block_size must be positive, and share and max_epochs not negative"
        )
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = docs.select("doc_id", col("source").cast("string"), size.alias("size"))
    doc_sizes = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    shares = _compute_source_shares(doc_sizes, weights, share, max_epochs)
    shares_df = docs.sparkSession.range(0, 1, 1, 1).select(
        inline(array_literal(shares, _SOURCE_SHARE_TYPE))
    )
    documents = doc_sizes.join(
        broadcast(shares_df), col("source").eqNullSafe(col("name"))
    )
    block_counts = [-(-entry["quota"] // block_size) for entry in shares]
    pieces = _split_into_blocks(documents, block_size, seed).join(
        build_source_schedule(docs.sparkSession, block_counts), ["source_no", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "source", "doc_id", "epoch", "start", "length"),
    )


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(weights)
    for i in sorted(
        nonzero_weights, key=lambda i: Fraction(caps[i]) / nonzero_weights[i]
    ):
        targets[i] = min(
            Fraction(caps[i]), remaining * nonzero_weights[i] / remaining_weight
        )
        remaining = remaining - targets[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Return one row per ``slot``, with its ``source_no`` and that source's next ``block``.

    The golden ratio is approximated by a fraction whose denominator is the number of slots, n. The
    points then hit every multiple of 1/n once, so source i gets exactly ``block_counts[i]`` slots.
    """
    num_slots = sum(block_counts)
    scaled = col("slot").cast("decimal(19)") * _find_golden_ratio_step(num_slots)
    point = (scaled % max(num_slots, 1)).cast("long")
    slots = spark.range(num_slots).toDF("slot").withColumn("point", point)
    source_no = range_index(col("point"), list(accumulate(block_counts))[:-1])
    slots = slots.select(
        "slot", source_no.alias("source_no"), lit(1).cast("long").alias("rank")
    )
    bucket = expr(f"slot div {math.isqrt(num_slots) + 1}")
    ranked = running_aggregate(slots, ["source_no"], ["slot"], bucket, F.sum, ["rank"])
    return ranked.select("slot", "source_no", (col("rank") - 1).alias("block"))


def _find_golden_ratio_step(num_slots: int) -> int:
    """Find the numerator near the golden section that spreads the points most evenly.

    The discrepancy of the points is bounded by the sum of the continued fraction's terms.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_slots * _GOLDEN_SECTION)
    candidates = range(max(ideal_step - 64, 1), ideal_step + 65)
    coprime_steps = (step for step in candidates if math.gcd(step, num_slots) == 1)
    return min(
        coprime_steps,
        key=lambda step: (sum_continued_fraction_terms(step), abs(step - ideal_step)),
    )


def _compute_source_shares(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> list[dict]:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    sources = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix can't have more than {MAX_SOURCES} sources")
    if callable(weights):
        weights = weights([row.source for row in sources])
    caps = [math.floor(row.size * Fraction(max_epochs)) for row in sources]
    total = Fraction(share) * sum(row.size for row in sources)
    targets = compute_capped_targets(
        [weights.get(row.source, 0) for row in sources], caps, total
    )
    return [
        {
            "name": row.source,
            "source_no": source_no,
            "source_size": row.size,
            "target": float(target),
            "quota": round(target),
            "stretches": math.isqrt(row.rows),
        }
        for source_no, (row, target) in enumerate(zip(sources, targets))
    ]


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Split each source's shuffled stream into blocks, returning one row per document piece."""
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", col("doc_id").cast("long")))
        .withColumn("end", col("size"))
    )
    bucket = col("epoch") * col("stretches") + pmod("draw", "stretches")
    doc_start = col("end") - col("size")
    doc_end = least("end", "quota")
    first_block, last_block = (
        call_function("div", pos, lit(block_size)) for pos in (doc_start, doc_end - 1)
    )
    block_start = col("block") * block_size
    piece_start = greatest(doc_start, block_start)
    return (
        running_aggregate(
            doc_epochs, ["source_no"], ["draw", "doc_id"], bucket, F.sum, ["end"]
        )
        .filter(doc_start < doc_end)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("start", piece_start - doc_start)
        .withColumn("length", least(doc_end, block_start + block_size) - piece_start)
        .withColumn("offset", piece_start - block_start)
    )


def _null_safe_join_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and ``source``."""
    return struct("doc_id", col("source").cast("string").alias("source"))
