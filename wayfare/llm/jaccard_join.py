"""An exact n-gram Jaccard self-join on count-vector R-trees.

A tree over the whole corpus would not fit in one task, so documents are partitioned into pages of
bounded size, each with its own tree. A document probes only the pages that may contain a match:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar sets share several of their rarest shingles. The most frequent of these is a document's
   blocking key (``home``), so near duplicates are co-located.
3. Documents with a hot blocking key are first joined within one page for that key and one page for
   a randomly chosen shingle. These pages overlap at random, which connects a huge cluster without
   all-pairs comparison. Each large component gets its own block (``area``), which needs no further
   internal comparisons.
4. Every document probes the pages of its own block and of each block with which it shares enough
   rare shingles. Candidate pairs that the tree does not prune are verified on their full sets.

No step drops a pair that could connect two components, so the components are exact. Members of a
cluster that remain unconnected are compared against all its pages, in tasks of bounded size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from wayfare.llm.batches import split_batches
from wayfare.llm.components import connected_components
from wayfare.llm.count_tree import Page
from wayfare.llm.screening import (
    keep_first_per_group,
    select_id_and_text,
    unique_column_name,
    add_bloom_filter_flag,
)
from wayfare.llm.shingles import JaccardSimilarity
from wayfare.llm.words import find_run_starts
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import top_k
from wayfare.scratch import Steps, materialize
from wayfare.sources.table import create_empty_df

DOCUMENTS_PER_PAGE = 256
# A document uses one extra slot of page capacity per this many shingles.
_SHINGLES_PER_PLACE = 2048
# A task joins one work unit at a time: a page and one salt bucket (lane) of its probe documents.
_WORK_UNIT_KEYS = ("area", "page", "lane")
_JOINABLE_FILTER = "size > 0 AND doc_id IS NOT NULL"
_EDGE_SCHEMA = "node long, root long"
_PAIR_SCHEMA = "doc_id long, other_id long, jaccard double"


class SimilarPairs(NamedTuple):
    """``pairs`` has ``doc_id``, the larger ``other_id`` and ``jaccard``, for representatives only.

    ``members`` maps each ``doc_id`` to its ``representative``: the smallest id with the same set.
    """

    pairs: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other similar or duplicate rows.

        Duplicate groups are counted by size, so they are never expanded into pairs.
        """
        key = ["representative"]
        sizes = self.members.groupBy(*key).count()
        symmetric_expr = (
            "stack(2, doc_id, other_id, other_id, doc_id) AS (partner, representative)"
        )
        match_counts = skew_join(
            self.pairs.selectExpr(symmetric_expr), sizes, key
        ).select("partner", "count")
        duplicate_counts = sizes.withColumn("count", col("count") - 1)
        totals = (
            duplicate_counts.union(match_counts)
            .groupBy(*key)
            .agg(F.sum("count").alias("n_links"))
        )
        return skew_join(self.members, totals, key)


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    page_documents: int = DOCUMENTS_PER_PAGE,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, skipping rows without words or ``doc_id``.

    Near-duplicate clusters have quadratically many pairs; :func:`find_similar_components` avoids
    enumerating them.
    """
    texts = select_id_and_text(docs)
    with Steps(docs.sparkSession) as steps:
        profiles = steps.keep(similarity.profiles(texts)).filter(_JOINABLE_FILTER)
        pairs = _PagedJoin(steps, texts, similarity, page_documents).pairs(profiles)
        members = _add_representative_id(profiles).selectExpr(
            "doc_id", "node AS representative"
        )
        return SimilarPairs(materialize(pairs), materialize(members))


def find_similar_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    page_documents: int = DOCUMENTS_PER_PAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Rows with null text, no words or no ``doc_id`` match nothing. Rows that share a ``doc_id`` are
    treated as the same document. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with Steps(docs.sparkSession) as steps:
        profiles = steps.keep(similarity.profiles(texts))
        joinable = profiles.filter(_JOINABLE_FILTER)
        edges = _PagedJoin(steps, texts, similarity, page_documents).links(joinable)
        with_roots = skew_join(
            _add_representative_id(joinable),
            connected_components(edges, steps),
            ["node"],
            "left",
        )
        df = with_roots.unionByName(
            profiles.filter(f"NOT ({_JOINABLE_FILTER})"), allowMissingColumns=True
        )
        return materialize(
            df.select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("root", "node", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, along with all unmatched rows."""
    candidate_col = unique_column_name()
    group_col = unique_column_name()
    components = find_similar_components(docs, similarity).filter("n_shingles > 0")
    components = components.select("doc_id", col("component_id").alias(group_col))
    duplicate_groups = (
        components.groupBy(group_col).count().filter("count > 1").select(group_col)
    )
    members = materialize(
        skew_join(
            components, duplicate_groups, [group_col], "left_semi"
        ).dropDuplicates(["doc_id"])
    )
    flagged = add_bloom_filter_flag(docs, members, candidate_col)
    joined = skew_join(flagged.filter(candidate_col), members, ["doc_id"], "left")
    unmatched = flagged.filter(~col(candidate_col)).union(
        joined.filter(isnull(group_col)).drop(group_col)
    )
    return unmatched.union(
        keep_first_per_group(joined.filter(isnotnull(group_col)), group_col)
    ).drop(candidate_col)


def _add_representative_id(profiles: DataFrame) -> DataFrame:
    """Add ``node``, the smallest ``doc_id`` with the same shingle set."""
    return skew_join(
        profiles,
        profiles.groupBy("digest").agg(F.min("doc_id").alias("node")),
        ["digest"],
    )


class _PagedJoin:
    def __init__(
        self,
        steps: Steps,
        texts: DataFrame,
        similarity: JaccardSimilarity,
        page_documents: int,
    ):
        if page_documents < 1:
            raise ValueError(f"page_documents must be at least 1, got {page_documents}")
        self._steps, self._texts = steps, texts
        self._similarity = similarity
        self._page_documents = page_documents

    def links(self, profiles: DataFrame) -> DataFrame:
        """Return edges that span the connected components of the profiled sets."""
        candidates = self._homes(profiles)
        initial_edges = self._join(
            self._crowded_pages(candidates), _changed_labels, _EDGE_SCHEMA
        )
        initial_edges = connected_components(initial_edges, self._steps)
        assignments = self._seats(
            self._residents(candidates, initial_edges), candidates
        )
        return self._join(assignments, _changed_labels, _EDGE_SCHEMA).union(
            initial_edges
        )

    def pairs(self, profiles: DataFrame) -> DataFrame:
        """Return all similar pairs among the profiled sets."""
        candidates = self._homes(profiles)
        indexed_docs = self._residents(
            candidates, create_empty_df(profiles.sparkSession, _EDGE_SCHEMA)
        )
        return self._join(
            self._seats(indexed_docs, candidates), _find_verified_pairs, _PAIR_SCHEMA
        )

    def _homes(self, profiles: DataFrame) -> DataFrame:
        """Assign blocking keys to documents that share enough rare ``tokens`` to possibly match.

        ``home`` is the token with the highest document frequency, and ``crowd`` is that frequency.
        ``resort`` is a secondary key sampled from the tokens, favouring more frequent ones.
        """
        sampling_key = pmod(xxhash64("doc_id", "token"), lit(1 << 40)) / col("holders")
        distinct = top_k(profiles, ["digest"], ["doc_id"], 1)
        postings = distinct.select("doc_id", "size", explode("prefix").alias("token"))
        doc_freqs = postings.groupBy("token").agg(count("*").alias("holders"))
        return self._steps.keep(
            skew_join(postings, doc_freqs.filter("holders > 1"), ["token"])
            .groupBy("doc_id")
            .agg(
                F.min("size").alias("size"),
                collect_list("token").alias("tokens"),
                F.max(struct("holders", "token"))["token"].alias("home"),
                F.max("holders").alias("crowd"),
                min_by("token", sampling_key).alias("resort"),
            )
            .filter(size("tokens") >= self._similarity.witnesses(col("size")))
            .withColumn("places", expr(f"1 + size div {_SHINGLES_PER_PLACE}"))
        )

    def _crowded_pages(self, candidates: DataFrame) -> DataFrame:
        """Assign two pages to each document whose blocking key would overflow a single page.

        Near duplicates may match their original but not each other, so each block's smallest id,
        the most likely original, is replicated to all pages of the block.
        """
        hot_key_docs = candidates.filter(
            col("crowd") * col("places") > self._page_documents
        )
        exploded = hot_key_docs.selectExpr(
            "*", "posexplode(array(home, resort)) AS (turn, area)"
        )
        blocks = self._parts(
            exploded, ["area"], "pages", F.min("doc_id").alias("original")
        )
        paged = skew_join(exploded, blocks, ["area"]).withColumn(
            "page", _hash_bucket("pages", col("turn"))
        )
        originals = blocks.selectExpr(
            "original", "area", "explode(sequence(0, pages - 1))"
        )
        assignments = paged.select("doc_id", "area", "page").union(originals)
        return assignments.selectExpr(
            "*", "doc_id AS label", "0 AS lane", "false AS visits"
        )

    def _residents(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Assign each document an ``area`` and ``page``; ``core`` is the block's shared label."""
        labelled = candidates.join(components.toDF("doc_id", "root"), "doc_id", "left")
        label = coalesce("root", "doc_id").alias("label")
        labelled = self._steps.keep(labelled.select("doc_id", "home", "places", label))
        large_components = (
            labelled.groupBy("home", "label")
            .agg(F.sum("places").alias("filled"), count("*").alias("members"))
            .filter(f"members > 1 AND 2 * filled > {self._page_documents}")
            .select("home", "label", col("label").alias("core"))
        )
        assigned = skew_join(labelled, large_components, ["home", "label"], "left")
        assigned = self._steps.keep(
            assigned.withColumn("area", xxhash64("home", "core"))
        )
        paged = skew_join(assigned, self._parts(assigned, ["area"], "pages"), ["area"])
        return self._steps.keep(
            paged.withColumn("page", _hash_bucket("pages")).drop("home")
        )

    def _visits(self, indexed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the pages that each document must probe, excluding its own.

        Across blocks, the document in the smaller block is the probe side. Within a block, it is
        the document on the earlier page.
        """
        # Documents on a page share most tokens, so partial aggregation reduces the shuffle.
        with_tokens = indexed_docs.join(
            candidates.select("doc_id", "size", "tokens"), "doc_id"
        )
        postings = with_tokens.repartition("area", "page").withColumn(
            "token", explode("tokens")
        )
        block_index = postings.groupBy(
            "token",
            *(col(name).alias(f"host_{name}") for name in ("area", "pages", "core")),
        ).agg(F.min("size").alias("shortest"), F.max("size").alias("longest"))
        percent = self._similarity.percent
        probe_condition = expr(
            f"""size * {percent} <= longest * 100 AND shortest * {percent} <= size * 100
            AND NOT label <=> host_core
            AND (pages < host_pages OR pages = host_pages AND area < host_area
                 OR area = host_area AND page + 1 < pages)"""
        )
        first_page = expr("if(area = host_area, page + 1, 0)").alias("first_page")
        return self._steps.keep(
            skew_join(postings, block_index, ["token"], where=probe_condition)
            .groupBy(
                "doc_id",
                "label",
                "places",
                "size",
                "host_area",
                "host_pages",
                first_page,
            )
            .count()
            .filter(col("count") >= self._similarity.witnesses(col("size")))
            .select(
                "doc_id",
                "label",
                "places",
                col("host_area").alias("area"),
                expr("explode(sequence(first_page, host_pages - 1))").alias("page"),
            )
        )

    def _seats(self, indexed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Salt a page's probes into bounded lanes and replicate its indexed documents to each."""
        page_keys = ["area", "page"]
        probes = self._visits(indexed_docs, candidates)
        lane_counts = self._parts(probes, page_keys, "lanes")
        all_lanes = expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
        build_side = skew_join(indexed_docs, lane_counts, page_keys, "left").filter(
            "lanes > 0 OR core IS NULL"
        )
        build_side = build_side.withColumn("lane", all_lanes).withColumn(
            "visits", lit(False)
        )
        probe_side = skew_join(probes, lane_counts, page_keys).withColumn(
            "lane", _hash_bucket("lanes", col("page"))
        )
        columns = ["doc_id", "label", *_WORK_UNIT_KEYS, "visits"]
        return build_side.select(columns).union(
            probe_side.withColumn("visits", lit(True)).select(columns)
        )

    def _parts(
        self, df: DataFrame, keys: list[str], output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        """Compute the number of page-sized buckets needed for each group."""
        num_buckets = least(ceil(F.sum("places") / self._page_documents), count("*"))
        return df.groupBy(*keys).agg(num_buckets.alias(output_col), *extra_aggs)

    def _join(
        self,
        assignments: DataFrame,
        process_page: Callable[[Page, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Shuffle texts to their assigned work units and apply ``process_page`` to each unit."""
        similarity = self._similarity

        def join_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, starts in _align_batches_to_units(batches):
                sets = similarity.shingle_sets(batch["text"])
                results = []
                labels = batch["label"].to_numpy()
                lanes = batch["lane"].to_numpy()
                is_probe = batch["visits"].to_numpy(zero_copy_only=False)
                for unit in map(slice, starts, [*starts[1:], len(batch)]):
                    num_indexed = np.count_nonzero(~is_probe[unit])
                    # Self-join a page's indexed documents only in its first lane.
                    first_probe = num_indexed if lanes[unit.start] else 0
                    page = Page(
                        sets[unit], num_indexed, first_probe, similarity.threshold
                    )
                    results.append(pa.record_batch(process_page(page, labels[unit])))
                yield pa.concat_batches(results)

        assignments = self._steps.keep(assignments)
        texts = top_k(
            add_bloom_filter_flag(self._texts, assignments, "seat").filter("seat"),
            ["doc_id"],
            ["text"],
            1,
        )
        partitioned = assignments.join(
            texts.select("doc_id", "text"), "doc_id"
        ).repartition(*_WORK_UNIT_KEYS)
        ordered = partitioned.sortWithinPartitions(*_WORK_UNIT_KEYS, "visits", "doc_id")
        return ordered.mapInArrow(join_units, schema)


def _changed_labels(page: Page, labels: np.ndarray) -> dict[str, np.ndarray]:
    merged = page.merge(labels)
    return {"node": labels[labels != merged], "root": merged[labels != merged]}


def _find_verified_pairs(page: Page, ids: np.ndarray) -> dict[str, np.ndarray]:
    pairs = np.fromiter(
        page.pairs(), [("probe", int), ("other", int), ("jaccard", float)]
    )
    pair_ids = ids[pairs["probe"]], ids[pairs["other"]]
    return {
        "doc_id": np.minimum(*pair_ids),
        "other_id": np.maximum(*pair_ids),
        "jaccard": pairs["jaccard"],
    }


def _hash_bucket(num_buckets_col: str, *salt: Column) -> Column:
    return pmod(xxhash64("doc_id", *salt), num_buckets_col)


def _align_batches_to_units(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows at work unit boundaries; yield each batch with its unit start offsets."""
    pending = []
    for batch in split_batches(batches):
        batch = pa.concat_batches([*pending, batch])
        *starts, last_start = find_run_starts(
            *(batch[name].to_numpy() for name in _WORK_UNIT_KEYS)
        ).tolist()
        pending = [batch[last_start:]]
        if starts:
            yield batch[:last_start], starts
    for batch in pending:
        yield batch, [0]
