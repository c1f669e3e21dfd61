"""Hash sharding with a fixed number of virtual slots.

Each record's key always hashes to the same one of several thousand slots. A small, versioned map
assigns slots to shards. Rebalancing updates the map, so only records in reassigned slots move.
Only one aggregate per slot is collected to the driver.

Records with the same key, including null, share a slot; use :func:`salt_hot_keys` to spread skewed
keys across slots. A null size counts as 0, and an empty table produces empty shards.
"""

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wayfare.llm.screening import unique_column_name
from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import array_literal
from wayfare.scratch import Steps, materialize
from wayfare.sources.files import HadoopFileSystem

DEFAULT_SLOTS = 16_384
MAX_SLOTS = 1 << 20
RECORDS_PER_KEY = 8
# Maximum number of hot keys to broadcast. Every remaining key has under 0.1% of the records.
_MAX_HOT_KEYS = 1024


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping where ``owners[slot]`` is the slot's shard. Version 0 has no shards."""

    owners: Sequence[int]
    shards: int = 0
    version: int = 0

    @classmethod
    def blank(cls, slots: int = DEFAULT_SLOTS) -> "SlotMap":
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(
                f"the number of slots must be from 1 to {MAX_SLOTS}, got {slots}"
            )
        return cls([0] * slots)

    def slot_of(self, key: Column | str) -> Column:
        return pmod(xxhash64(key), lit(len(self.owners))).cast("int")

    def shard_of(self, slot: Column) -> Column:
        return array_literal(self.owners, "int")[slot]

    def rebalanced(self, slot_bytes: Sequence[int], num_shards: int) -> "SlotMap":
        """Return the next version, balancing bytes across ``num_shards`` while moving few slots.

        Each shard above the mean load releases the largest slots that fit within its excess. These
        and the slots of removed shards are assigned, largest first, to the least loaded shard.
        Empty slots are assigned round-robin, since they are expected to grow at the same rate.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError(
                f"shards must be from 1 to {len(self.owners)}, got {num_shards}"
            )
        mean_load = sum(slot_bytes) / num_shards
        loads = Counter()
        for owner, size in zip(self.owners, slot_bytes, strict=True):
            loads[owner] += size
        unassigned_slots = []
        for slot in sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot]):
            owner, size = self.owners[slot], slot_bytes[slot]
            if (
                owner >= min(num_shards, self.shards)
                or not size
                or loads[owner] - size >= mean_load
            ):
                loads[owner] -= size
                unassigned_slots.append(slot)

        owners = list(self.owners)
        load_heap = sorted((loads[shard], shard) for shard in range(num_shards))
        for slot in unassigned_slots:
            load, shard = load_heap[0]
            owners[slot] = shard if slot_bytes[slot] else slot % num_shards
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        return SlotMap(owners, num_shards, self.version + 1)


class SlotMapStore:
    """Stores each version of a slot map in its own file. Versions are never overwritten."""

    def __init__(self, spark: SparkSession, directory: str, slots: int = DEFAULT_SLOTS):
        self._files = HadoopFileSystem(spark, directory)
        self._folder = directory.rstrip("/")
        self._blank = SlotMap.blank(slots)

    def latest(self) -> SlotMap:
        filenames = [
            name for name in self._files.names(self._folder) if name.endswith(".json")
        ]
        return (
            self.load(int(filenames[-1].removesuffix(".json")))
            if filenames
            else self._blank
        )

    def load(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._files.read_text(self._file(version))))

    def rebalance(
        self,
        records: DataFrame,
        num_shards: int,
        key: str = "doc_id",
        size: Column | str = "size",
    ) -> SlotMap:
        """Sum record sizes per slot, then save and return a rebalanced version of the map."""
        current_map = self.latest()
        size_by_slot = dict(
            records.groupBy(current_map.slot_of(key)).agg(F.sum(size)).collect()
        )
        slot_bytes = [
            size_by_slot.get(slot) or 0 for slot in range(len(current_map.owners))
        ]
        new_map = current_map.rebalanced(slot_bytes, num_shards)
        self._files.create_text(
            self._file(new_map.version), json.dumps(asdict(new_map))
        )
        return new_map

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


def salt_hot_keys(
    records: DataFrame, key: str = "doc_id", max_records_per_key: int = RECORDS_PER_KEY
) -> DataFrame:
    """Add or replace ``slot_key``, a salted sharding key that avoids hot slots.

    Keys with more than ``max_records_per_key`` records, including null, are salted by input row
    position. All other records keep the slot of their unsalted key. The result is materialized so
    that task retries can't change a salt; store the column with the records to rebalance later.
    """
    temp_cols = hash_col, row_id_col, is_hot_col, is_hottest_col = [
        unique_column_name() for _ in range(4)
    ]
    key_counts = records.groupBy(xxhash64(key).alias(hash_col)).count()
    indexed_df = records.withColumns(
        {hash_col: xxhash64(key), row_id_col: monotonically_increasing_id()}
    )
    salt = when(col(is_hottest_col) | col(is_hot_col), col(row_id_col))
    salted_key = struct(col(key).alias("key"), salt.alias("salt"))
    with Steps(records.sparkSession) as steps:
        hot_keys = steps.keep(key_counts.filter(col("count") > max_records_per_key))
        hottest_keys = hot_keys.orderBy(desc("count"), hash_col).limit(_MAX_HOT_KEYS)
        hottest_keys = broadcast(
            hottest_keys.select(hash_col, lit(True).alias(is_hottest_col))
        )
        # Spark detects skewed join partitions by byte size, and identical keys compress too well to
        # trigger a split. The hottest keys don't need the second lookup, so use the row id as their
        # join key to spread them across partitions.
        rekeyed_df = indexed_df.join(hottest_keys, hash_col, "left").withColumn(
            hash_col,
            when(col(is_hottest_col), col(row_id_col)).otherwise(col(hash_col)),
        )
        hot_key_flags = hot_keys.select(hash_col, lit(True).alias(is_hot_col))
        flagged_df = skew_join(rekeyed_df, hot_key_flags, [hash_col], "left")
        return materialize(
            flagged_df.withColumn("slot_key", salted_key).drop(*temp_cols)
        )


def assign_shards(
    records: DataFrame, slot_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``virtual_slot``, ``shard`` and ``position``, a gapless index per shard.

    Records are numbered within each slot and offset by the counts of the shard's preceding slots,
    so no task has to process a whole shard.
    """
    slot = slot_map.slot_of(key)
    slot_counts = dict(records.groupBy(slot).count().collect())
    shard_counts = Counter()
    offsets = []
    for slot_id, owner in enumerate(slot_map.owners):
        offsets.append(shard_counts[owner])
        shard_counts[owner] += slot_counts.get(slot_id, 0)
    position_in_slot = row_number().over(Window.partitionBy(slot).orderBy(key)) - 1
    position = array_literal(offsets, "bigint")[slot] + position_in_slot
    return records.withColumns(
        {"virtual_slot": slot, "shard": slot_map.shard_of(slot), "position": position}
    )


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Return the records that change shards between two maps, with ``old_shard`` and ``shard``."""
    slot = new_map.slot_of(key)
    shard_columns = {
        "old_shard": old_map.shard_of(slot),
        "shard": new_map.shard_of(slot),
    }
    return records.withColumns(shard_columns).filter("old_shard != shard")


def write_shards(
    records: DataFrame, slot_map: SlotMap, output_dir: str, key: str = "doc_id"
) -> None:
    """Write Parquet to new ``shard=<n>`` partitions, splitting large shards across tasks and files."""
    sharded_df = records.withColumn("shard", slot_map.shard_of(slot_map.slot_of(key)))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
