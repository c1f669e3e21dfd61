"""Exact nearest neighbours by Jaccard similarity of the items' member sets.

Co-occurrence counting is quadratic in a member's item count, so high-degree members (*hubs*) would
dominate the cost. Their items are therefore never expanded into pairs. Instead, each item has a
bitmask of its hubs, and the overlap of two items is their non-hub co-occurrence count plus the
number of bits set in both masks. Items with too few members to reach the minimum overlap, such as
one member's typos, are pruned before pairing.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import with_position
from wayfare.operators.ranking import top_k
from wayfare.operators.tasks import spread, get_num_partitions
from wayfare.scratch import materialize

MAX_ORDINARY_ITEMS = 128
_ITEM_COLUMNS = ("item", "size", "hubs", "mask", "id")
_OTHER_ITEM_COLUMNS = ("other", "other_size", "other_hubs", "other_mask", "other_id")
_SHARED_HUB_COUNT_EXPR = """aggregate(
    zip_with(mask, other_mask, (a, b) -> bit_count(a & b)), 0L, (total, bits) -> total + bits)"""


def find_similar_items(
    memberships: DataFrame,
    k: int,
    min_overlap: int,
    hub_threshold: int = MAX_ORDINARY_ITEMS,
) -> DataFrame:
    """Find each item's top ``k`` neighbours by Jaccard similarity from (``member, item``) rows.

    Returns ``item, rk, other, shared, jaccard`` for pairs sharing at least ``min_overlap`` members.
    Ties are broken by ascending ``other``. The result doesn't depend on ``hub_threshold``.
    """
    memberships = materialize(memberships.select("member", "item").distinct())
    hub_members = (
        memberships.groupBy("member").count().filter(col("count") > hub_threshold)
    )
    hub_index, hub_count = with_position(hub_members.select("member"), ["member"])
    indexed = skew_join(memberships, hub_index, ["member"], "left")
    items = materialize(
        _summarize_item_members(indexed, hub_count).filter(col("size") >= min_overlap)
    )

    non_hub_memberships = skew_join(
        indexed.filter("position IS NULL"), items.select("item", "id"), ["item"]
    )
    pairs = skew_join(_count_cooccurrences(non_hub_memberships), items, ["id"])
    pairs = skew_join(pairs, items.toDF(*_OTHER_ITEM_COLUMNS), ["other_id"])
    initial_top_k = materialize(_select_top_k(_compute_jaccard(pairs, min_overlap), k))
    hub_top_k = _select_top_k(
        _compute_jaccard(
            _generate_hub_candidates(items, initial_top_k, k, min_overlap), min_overlap
        ),
        k,
    )
    # For a pair found by both passes, take the max: only the first pass counts the full overlap.
    aggs = (F.max(name).alias(name) for name in ("shared", "jaccard"))
    return _select_top_k(
        initial_top_k.union(hub_top_k).groupBy("item", "other").agg(*aggs), k
    )


def _summarize_item_members(memberships: DataFrame, hub_count: int) -> DataFrame:
    """Compute each item's member count (``size``), hub count (``hubs``), ``mask`` and ``id``."""
    mask_words = memberships.groupBy(
        "item", expr("coalesce(position div 64, -1) AS word")
    ).agg(
        count("*").alias("members"),
        expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"),
    )
    mask_expr = f"transform(sequence(0L, {hub_count // 64}L), word -> coalesce(words[word], 0L))"
    return (
        mask_words.groupBy("item")
        .agg(
            F.sum("members").alias("size"),
            F.sum(bit_count("bits")).alias("hubs"),
            map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
        )
        .withColumns({"mask": expr(mask_expr), "id": monotonically_increasing_id()})
        .select(*_ITEM_COLUMNS)
    )


def _count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count the non-hub members shared by each item pair, emitting the pair in both directions."""
    baskets = memberships.groupBy("member").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    return (
        baskets.selectExpr("ids", "posexplode(ids) AS (at, low)")
        .selectExpr("low", "explode(slice(ids, at + 2, size(ids))) AS high")
        .groupBy("low", "high")
        .count()
        .selectExpr(
            "stack(2, low, high, high, low) AS (id, other_id)", "count AS together"
        )
    )


def _generate_hub_candidates(
    items: DataFrame, initial_top_k: DataFrame, k: int, min_overlap: int
) -> DataFrame:
    """Generate candidate pairs that could reach the top ``k`` on shared hubs alone.

    Items with identical masks share the same hubs with any other item, so those with the fewest
    members score highest and ``k + 1`` representatives per mask suffice. A pair is pruned if its
    upper bound, with all hubs of one side shared, is below the item's current ``k``-th best score.
    The rest are scored within their tile of the join, which emits at most ``k`` pairs per item.
    """
    items = items.filter(col("hubs") >= min_overlap)
    thresholds = initial_top_k.filter(col("rk") == k).selectExpr(
        "item", "jaccard AS bar"
    )
    representatives = (
        top_k(items, ["mask"], ["size", "item"], k + 1)
        .select(*_ITEM_COLUMNS)
        .toDF(*_OTHER_ITEM_COLUMNS)
    )
    num_buckets = math.isqrt(get_num_partitions(items.sparkSession)) + 1

    def replicate_to_tiles(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket_expr = f"pmod(hash({key}), {num_buckets}) AS {bucket_col}"
        replica_expr = f"explode(sequence(0, {num_buckets - 1})) AS {replica_col}"
        return spread(
            df.selectExpr("*", bucket_expr, replica_expr), "lane", "other_lane"
        )

    max_overlap = least("hubs", "other_hubs")
    return (
        replicate_to_tiles(
            items.join(thresholds, "item", "left"), "id", "lane", "other_lane"
        )
        .join(
            replicate_to_tiles(representatives, "other_id", "other_lane", "lane"),
            ["lane", "other_lane"],
        )
        .filter("id != other_id")
        .filter(
            max_overlap / (col("size") + col("other_size") - max_overlap)
            >= zeroifnull("bar")
        )
        .withColumn("together", lit(0))
    )


def _compute_jaccard(pairs: DataFrame, min_overlap: int) -> DataFrame:
    return (
        pairs.withColumn("shared", col("together") + expr(_SHARED_HUB_COUNT_EXPR))
        .filter(col("shared") >= min_overlap)
        .selectExpr(
            "item",
            "other",
            "shared",
            "shared / (size + other_size - shared) AS jaccard",
        )
    )


def _select_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scored_pairs, ["item"], [desc("jaccard"), "other"], k)
    return ranked.select("item", "rk", "other", "shared", "jaccard")
