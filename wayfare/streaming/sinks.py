"""Incremental sinks that write each micro-batch without rewriting the whole table.

Each batch is stored as one labelled part of a published table. Writes are idempotent: a replayed
batch reads only earlier parts and overwrites its own, so every input row is counted exactly once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import latest
from wayfare.sources.table import Table, create_empty_df

RowFilter = Callable[[DataFrame], DataFrame]

_BUCKET_COLUMN = "bucket"


def build_key_filter(batch_df: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a semi-join filter that keeps rows whose ``keys`` occur in the batch."""
    return lambda df: skew_join(
        df, batch_df.select(*keys).distinct(), keys, "left_semi"
    )


def build_range_predicate(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate from the batch's min and max of ``column`` to enable file skipping."""
    return col(column).between(*batch_df.agg(F.min(column), F.max(column)).first())


def batches_to_merge(batch_id: int, merge_factor: int) -> range:
    """Return the IDs of the batches to compact, ending just before ``batch_id``.

    The range's length is the highest power of ``merge_factor`` that divides ``batch_id``.
    """
    num_batches = 1
    while batch_id and batch_id % (num_batches * merge_factor) == 0:
        num_batches *= merge_factor
    return range(batch_id - num_batches, batch_id)


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning on ``key``, so a batch reads only the buckets containing its keys.

    ``count`` must not change during the table's lifetime.
    """

    key: str
    count: int = 64

    def number(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.count))

    def of(self, batch_df: DataFrame) -> list[int]:
        return [
            bucket_id
            for (bucket_id,) in batch_df.select(self.number()).distinct().collect()
        ]


class BatchLog:
    """An append-only table, optionally hash-partitioned into ``buckets``.

    Compaction is tiered: every ``merge_every`` parts in a tier are merged into one part in the
    next, so the part count and write amplification grow logarithmically with the batch count.
    """

    merge_every = 16

    def __init__(self, table: Table, schema: str, buckets: HashBuckets | None = None):
        self._table = table
        self._empty = create_empty_df(table.spark, schema)
        self._buckets = buckets

    def exists(self) -> bool:
        return self._table.exists()

    def read(
        self,
        before_batch_id: int | None = None,
        row_filter: RowFilter = lambda df: df,
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read rows matching ``row_filter`` from all batches, or those before ``before_batch_id``.

        If ``bucket_ids`` is given, only those buckets are scanned.
        """
        return self._shown(
            self._rows(self._labels(0, before_batch_id), row_filter, bucket_ids)
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Publish a batch and return a DataFrame that reads it back from the written files."""
        self._merge_parts(batch_id)
        self._publish(str(batch_id), df.to(self._empty.schema))
        return self._table.read([str(batch_id)]).drop(_BUCKET_COLUMN)

    def _labels(self, start: int, stop: int | None) -> list[str]:
        labels = (label for label in self._table.current().parts if int(label) >= start)
        return [label for label in labels if stop is None or int(label) < stop]

    def _rows(
        self,
        labels: Sequence[str],
        row_filter: RowFilter,
        bucket_ids: Sequence[int] | None,
    ) -> DataFrame:
        if not labels:
            return self._empty
        revision = self._table.current()
        parts = {label: revision.parts[label] for label in labels}
        if bucket_ids is not None:
            parts = self._table.narrow(parts, _BUCKET_COLUMN, bucket_ids)
        df = row_filter(self._table.read_parts(revision, parts).drop(_BUCKET_COLUMN))
        return self._merged(df) if len(labels) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _shown(self, df: DataFrame) -> DataFrame:
        return df

    def _publish(
        self, label: str, df: DataFrame, replaced_labels: Sequence[str] = ()
    ) -> None:
        if self._buckets:
            df = df.withColumn(_BUCKET_COLUMN, self._buckets.number()).hint(
                "rebalance", _BUCKET_COLUMN
            )
        self._table.add(
            label, df, replaced_labels, [_BUCKET_COLUMN] if self._buckets else []
        )

    def _merge_parts(self, batch_id: int) -> None:
        labels = self._labels(
            batches_to_merge(batch_id, self.merge_every).start, batch_id
        )
        if len(labels) > 1:
            self._publish(labels[0], self._rows(labels, lambda df: df, None), labels)


class SearchDeduplicator(BatchLog):
    """Deduplicate searches across batches, regardless of how late a duplicate arrives.

    Seen IDs are stored in Parquet because streaming state would have to hold the entire log. IDs
    increase in arrival order, so a batch reads only the files whose ID range overlaps its own.
    """

    def admit(self, searches: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct searches not seen in any earlier batch."""
        min_id, max_id = (
            searches.agg(agg_func("log_id")).scalar() for agg_func in (F.min, F.max)
        )
        seen = self.read(
            batch_id, lambda df: df.filter(col("log_id").between(min_id, max_id))
        )
        new_searches = searches.distinct().join(
            seen.select("log_id"), "log_id", "left_anti"
        )
        return self.append(new_searches, batch_id)


class KeyedTable(BatchLog):
    """A merge-on-read table, stored as a changelog and resolved to the latest row per key.

    Row filters are applied before changes are resolved. A filter that matches one change for a key
    must also match all later changes for that key. Filters on key columns always satisfy this.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        keys: Sequence[str],
        buckets: HashBuckets | None = None,
    ):
        super().__init__(table, f"{schema}, batch_id bigint, present boolean", buckets)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key."""
        changes = df.withColumns({"batch_id": lit(batch_id), "present": lit(True)})
        self.append(changes, batch_id)

    def exchange(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace ``old_df`` rows with ``new_df``, writing only inserts, updates and tombstones."""
        values = struct(
            *(column for column in old_df.columns if column not in self._keys)
        )
        changes = (
            new_df.select(*self._keys, values.alias("new"))
            .join(old_df.select(*self._keys, values.alias("old")), self._keys, "full")
            .filter("NOT new <=> old")
            .selectExpr(
                *self._keys, "coalesce(new, old) AS row", "new IS NOT NULL AS present"
            )
        )
        self.append(
            changes.select("*", "row.*", lit(batch_id).alias("batch_id")), batch_id
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest(df, self._keys, ["batch_id"])

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.filter("present").drop("batch_id", "present")
