"""A table of versioned cells with atomic commits."""

import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when, xxhash64
from pyspark.sql.types import StructType

from wayfare.operators.cell_layout import (
    FAMILY_PARTITION_COLUMN,
    REGION_COLUMN,
    RangeLayout,
    Layout,
    AdaptiveLayout,
)
from wayfare.operators.cell_reads import scan_keys, select_families
from wayfare.operators.cell_stats import build_region_manifest
from wayfare.operators.cell_versions import (
    CELL_COLUMNS,
    with_load_no,
    newest,
    get_visible_writes,
    with_write_order,
)
from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import range_index, range_start
from wayfare.sources.table import (
    PartPaths,
    Revision,
    Table,
    StagedWrite,
    parse_partition_value,
)

MAX_PARTS = 16

STORED_CELL_SCHEMA = """
    rowkey string, family string, qualifier string, ts bigint, value string,
    load_no bigint, seq bigint, entry_no bigint"""


class MissingFamilyError(ValueError):
    """Raised when a table is missing required column families."""

    def __init__(self, table: str, families: Collection[str], omitted_count: int = 0):
        suffix = f" and {omitted_count} more" if omitted_count else ""
        super().__init__(f"{table} lacks the families {sorted(families)}{suffix}")


class Description(NamedTuple):
    """Cell table metadata.

    ``families`` and ``max_versions`` are None when unrestricted. ``split_keys`` are the start keys
    of all regions except the first. ``last_load`` is the highest ``load_no`` so far. ``settled``
    means the files contain no overwritten cells or excess versions. ``adopted`` holds the label
    hash of every load that must not be applied twice.
    """

    families: list[str] | None
    split_keys: list[str]
    max_versions: int | None
    last_load: int = 0
    settled: bool = True
    adopted: Sequence[str] = ()

    def after_load(self, settled: bool) -> "Description":
        return self._replace(last_load=self.last_load + 1, settled=settled)


class CellTable:
    """A cell store backed by a :class:`Table`, with column families, regions and a version limit.

    Puts and bulk loads only append files, so their cost depends on the batch size alone. Readers
    see the latest write of each version, and :meth:`compact` drops the rest. Snapshots are managed
    by the underlying ``storage``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.storage = Table(spark, path)

    def exists(self, families: Collection[str] = ()) -> bool:
        """Return whether the table exists. Raise if it exists but lacks any of ``families``."""
        if not self.storage.exists():
            return False
        declared = self.describe().families
        if declared is not None and (missing := set(families) - set(declared)):
            raise MissingFamilyError(self.storage.path, missing)
        return True

    def create(
        self,
        families: Collection[str] | None = None,
        split_keys: Collection[str] = (),
        max_versions: int | None = None,
    ) -> "CellTable":
        """Create the table if it does not exist."""
        if not self.exists(families or ()):
            declared = None if families is None else sorted(families)
            metadata = Description(declared, _get_split_keys(split_keys), max_versions)
            schema = StructType.fromDDL(STORED_CELL_SCHEMA)
            self.storage.publish(Revision(), schema, properties=metadata._asdict())
        return self

    def describe(self) -> Description:
        return self._current()[1]

    def is_new(self) -> bool:
        """Return True if nothing has been written since the table was created."""
        return self.storage.current().number == 1

    def has_load(self, label: str) -> bool:
        """Return whether :meth:`adopt` ever committed this label with a nonzero load number."""
        return _hash_label(label) in self.describe().adopted

    def writes(self) -> DataFrame:
        """Return all stored writes with their write order, as input for any cell operator."""
        return self.storage.read()

    def scan(self, start: str = "", stop: str = "") -> DataFrame:
        """Return the :meth:`writes` in the key range ``[start, stop)``, pruning other regions."""
        revision, metadata = self._current()
        last_region = (
            bisect_left(metadata.split_keys, stop) if stop else len(metadata.split_keys)
        )
        regions = range(bisect_right(metadata.split_keys, start), last_region + 1)
        return scan_keys(self._read_regions(revision, regions), start, stop)

    def around(
        self, keys: DataFrame, families: Collection[str] | None = None
    ) -> DataFrame:
        """Return the :meth:`writes` in regions containing ``keys``, optionally for ``families``."""
        revision, metadata = self._current()
        return self._read_regions(
            revision,
            _collect_region_ids(keys.dropna(subset="rowkey"), metadata),
            families,
        )

    def get(
        self, keys: DataFrame, families: Collection[str] | None = None
    ) -> DataFrame:
        """Return the :meth:`writes` for the row ``keys``, pruning other regions and families."""
        keys = keys.select("rowkey")
        return skew_join(
            self.around(keys, families), keys.distinct(), ["rowkey"], "left_semi"
        )

    def versions(self) -> DataFrame:
        """Return one cell per version, up to the version limit."""
        revision, metadata = self._current()
        cells = self.storage.read_revision(revision)
        return (
            cells
            if metadata.settled
            else get_visible_writes(cells, metadata.max_versions)
        ).select(*CELL_COLUMNS)

    def versions_by_region(self) -> DataFrame:
        """Return :meth:`versions` with the ``start_key`` of each cell's region."""
        start_key = range_start(col("rowkey"), self.describe().split_keys)
        return self.versions().select(start_key.alias("start_key"), "*")

    def newest(self) -> DataFrame:
        """Return the latest cell for each column."""
        return newest(self.writes())

    def export(self, start: str = "", stop: str = "") -> DataFrame:
        """Return the versions from a :meth:`scan` in the export schema; ``seq`` is only an ID."""
        metadata = self.describe()
        cells = self.scan(start, stop)
        cells = (
            cells
            if metadata.settled
            else get_visible_writes(cells, metadata.max_versions)
        )
        return cells.select(xxhash64(*CELL_COLUMNS[:-1]).alias("seq"), *CELL_COLUMNS)

    def manifest(self, by_family: bool = True) -> DataFrame:
        """Summarize the stored writes per region, and per family if ``by_family`` is set."""
        return build_region_manifest(
            self.writes(), self.describe().split_keys, by_family
        )

    def put(
        self, cells: DataFrame, label: str | None = None, layout: Layout | None = None
    ) -> None:
        """Append cells as the next load, unsorted and unpartitioned unless ``layout`` is given.

        A cell in an undeclared family fails the whole put. Reusing a ``label`` replaces the earlier
        put with that label.
        """
        base, metadata = self._current()
        metadata = metadata.after_load(settled=False)
        if metadata.families is not None:
            cells = _validate_families(cells, metadata.families)
        cells = with_load_no(cells, metadata.last_load)
        staged_path = (
            self._stage_sorted(cells, layout, metadata)
            if layout
            else self.storage.stage(cells)
        )
        self._publish(
            base, metadata, {**base.parts, label or uuid.uuid4().hex: staged_path}
        )

    def adopt(self, label: str, staged_write: StagedWrite, load_no: int) -> None:
        """Like :meth:`put`, but for cells already staged by a multi-table write.

        Loads with the same number are treated as one load, ordered by ``seq``. Load 0 has the
        lowest precedence, so replaying a part of it masks nothing and its labels aren't recorded.
        """
        base, metadata = self._current()
        if load_no:
            metadata = metadata._replace(
                adopted=[*metadata.adopted, _hash_label(label)]
            )
        metadata = metadata._replace(
            last_load=max(metadata.last_load, load_no), settled=False
        )
        self._publish(
            base, metadata, {**base.parts, label: self.storage.stage(staged_write)}
        )

    def bulk_load(
        self,
        cells: DataFrame,
        layout: Layout,
        settled: bool = False,
        label: str | None = None,
    ) -> None:
        """Like :meth:`put`, but write sorted files per region and drop undeclared families.

        Set ``settled`` only if the input has no overwritten cells or excess versions.
        """
        base, metadata = self._current()
        metadata = metadata.after_load(settled=set(base.parts) <= {label})
        staged_path = self._stage_load(cells, layout, metadata, settled)
        self._publish(
            base, metadata, {**base.parts, label or uuid.uuid4().hex: staged_path}
        )

    def replace(self, cells: DataFrame, layout: Layout, settled: bool = False) -> None:
        """Like :meth:`bulk_load`, but overwrite the entire table."""
        base, metadata = self._current()
        metadata = metadata.after_load(settled=True)
        self._publish(
            base, metadata, {"all": self._stage_load(cells, layout, metadata, settled)}
        )

    def delete(
        self, delete_fn: Callable[[DataFrame, DataFrame], DataFrame], keys: DataFrame
    ) -> None:
        """Apply a delete operator, keeping only the writes ``delete_fn(writes, keys)`` returns.

        Only regions containing a ``rowkey`` from ``keys`` are rewritten, as sorted files. Puts that
        aren't yet partitioned by region are rewritten along with them.
        """
        base, metadata = self._current()
        stored_keys = self.around(keys).select("rowkey").distinct()
        if regions := _collect_region_ids(
            stored_keys.join(keys.select("rowkey").distinct(), "rowkey"), metadata
        ):
            affected_parts = self.storage.narrow(base.parts, REGION_COLUMN, regions)
            remaining = delete_fn(self.storage.read_parts(base, affected_parts), keys)
            self._exchange(
                base,
                self.storage.split(base.parts, REGION_COLUMN),
                affected_parts,
                remaining,
            )

    def tidy(self) -> None:
        """Compact as needed to limit the number of parts in a frequently written table.

        Once there are ``MAX_PARTS`` unpartitioned puts, they are merged into one part partitioned
        by region. ``MAX_PARTS`` partitioned parts trigger a full compaction.
        """
        base, _ = self._current()
        if len(base.parts) < MAX_PARTS:
            return
        split_parts = self.storage.split(base.parts, REGION_COLUMN).items()
        unpartitioned = {
            label: folder
            for label, folder in split_parts
            if parse_partition_value(folder, REGION_COLUMN) is None
        }
        if len(base.parts) - len(unpartitioned) >= MAX_PARTS:
            self.compact()
        elif len(unpartitioned) >= MAX_PARTS:
            self._exchange(
                base,
                base.parts,
                unpartitioned,
                self.storage.read_parts(base, unpartitioned),
            )

    def compact(
        self,
        writes: DataFrame | None = None,
        split_keys: Collection[str] | None = None,
        max_versions: int | None = None,
    ) -> None:
        """Rewrite the table as sorted files per region, dropping overwritten and excess versions.

        Each argument, if given, replaces the table's current data or setting. Pass the ``writes``
        that remain after a set of deletes to apply those deletes in the same pass.
        """
        base, metadata = self._current()
        metadata = metadata._replace(
            split_keys=(
                metadata.split_keys
                if split_keys is None
                else _get_split_keys(split_keys)
            ),
            max_versions=(
                metadata.max_versions if max_versions is None else max_versions
            ),
            settled=True,
        )
        if writes is None:
            writes = self.storage.read_revision(base)
        visible_writes = with_write_order(
            get_visible_writes(writes, metadata.max_versions)
        )
        staged_path = self._stage_sorted(
            visible_writes, RangeLayout(by_family=True), metadata
        )
        self._publish(base, metadata, {"all": staged_path})

    def truncate(self, keep_regions: bool = True) -> None:
        """Remove all cells, preserving the column families, version limit and snapshots."""
        base, metadata = self._current()
        self._publish(
            base, metadata if keep_regions else metadata._replace(split_keys=[]), {}
        )

    def _current(self) -> tuple[Revision, Description]:
        revision = self.storage.current()
        if revision.number == 0:
            raise FileNotFoundError(f"no cell table at {self.storage.path}")
        return revision, Description(**revision.properties)

    def _read_regions(
        self,
        revision: Revision,
        regions: Iterable[int],
        families: Collection[str] | None = None,
    ) -> DataFrame:
        parts = self.storage.narrow(revision.parts, REGION_COLUMN, regions)
        if families is None:
            return self.storage.read_parts(revision, parts)
        parts = self.storage.narrow(parts, FAMILY_PARTITION_COLUMN, families)
        return select_families(self.storage.read_parts(revision, parts), families)

    def _exchange(
        self, base: Revision, parts: PartPaths, old_parts: PartPaths, cells: DataFrame
    ) -> None:
        """Commit ``parts``, replacing ``old_parts`` with ``cells`` in a matching layout."""
        metadata = Description(**base.properties)
        layout = AdaptiveLayout(
            by_family=self.storage.split(old_parts, FAMILY_PARTITION_COLUMN)
            != old_parts
        )
        retained_parts = {
            label: folder for label, folder in parts.items() if label not in old_parts
        }
        staged_path = self._stage_sorted(cells, layout, metadata)
        self._publish(base, metadata, {**retained_parts, uuid.uuid4().hex: staged_path})

    def _stage_load(
        self, cells: DataFrame, layout: Layout, metadata: Description, settled: bool
    ) -> str:
        if metadata.families is not None:
            cells = select_families(cells, metadata.families)
        if not settled:
            cells = get_visible_writes(cells, metadata.max_versions)
        return self._stage_sorted(
            with_load_no(cells.select(*CELL_COLUMNS), metadata.last_load),
            layout,
            metadata,
        )

    def _stage_sorted(
        self, cells: DataFrame, layout: Layout, metadata: Description
    ) -> str:
        return self.storage.stage(
            layout.arrange(cells, metadata.split_keys), layout.folders
        )

    def _publish(self, base: Revision, metadata: Description, parts: PartPaths) -> None:
        self.storage.publish(base, parts=parts, properties=metadata._asdict())


def _hash_label(label: str) -> str:
    return hashlib.blake2b(label.encode(), digest_size=8).hexdigest()


def _collect_region_ids(df: DataFrame, metadata: Description) -> list[int]:
    """Collect the distinct region IDs of the row keys; the region count bounds the result size."""
    region_ids = df.select(range_index(col("rowkey"), metadata.split_keys)).distinct()
    return [region_id for (region_id,) in region_ids.collect()]


def _get_split_keys(start_keys: Collection[str]) -> list[str]:
    return sorted(set(start_keys) - {""})


def _validate_families(cells: DataFrame, families: list[str]) -> DataFrame:
    """Add a check that fails the job at execution time if a cell has an undeclared family."""
    error_expr = raise_error(format_string("undeclared column family %s", "family"))
    family = col("family")
    return cells.withColumn(
        "family", when(family.isin(families), family).otherwise(error_expr)
    )
