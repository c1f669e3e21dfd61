"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. A :class:`Table` instead
writes each change to a new folder, then commits a small manifest listing the table's folders::

    <table>/data/write=<id>/...        immutable Parquet files
    <table>/revisions/<number>.json    readers see the highest-numbered revision
    <table>/snapshots/<name>.json      a named copy of a revision

An interrupted write commits nothing. A table supports one writer at a time, and its revision files
must never be deleted.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfare.sources.files import HadoopFileSystem

SNAPSHOT_TIME_FORMAT = "%Y%m%d%H%M%S"

# Maps each part label to its data folder.
PartPaths = dict[str, str | None]

_log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def parse_partition_value(folder: str, column: str) -> str | None:
    """Return the value of a partition column in a folder path, or None if it is absent."""
    match = re.search(f"/{column}=([^/]*)", folder)
    return match and unquote(match[1]).replace("__HIVE_DEFAULT_PARTITION__", "")


class StagedWrite(NamedTuple):
    """One table's output from a multi-table write. Its folder is later moved into that table."""

    folder: str
    schema: StructType


@dataclass(frozen=True)
class Revision:
    """A committed state of a table. Revision 0 means the table doesn't exist yet.

    ``parts`` maps each label to a folder relative to the table root, or to None for an empty part.
    """

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    parts: PartPaths = field(default_factory=dict)
    partition_column: str | None = None
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table at ``path``, made up of labelled parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)

    def current(self) -> Revision:
        """Return the latest revision.

        Revision numbers are contiguous, so an exponential search avoids a directory listing.
        """
        latest, stride = 0, 1
        while stride:
            if self._has_revision(latest + stride):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return self._load(_revision_path(latest)) if latest else Revision()

    def exists(self) -> bool:
        return self._has_revision(1)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all current parts, or only ``labels``. Later commits don't affect the result."""
        return self.read_revision(self.current(), labels)

    def read_revision(
        self, revision: Revision, labels: Collection[str] | None = None
    ) -> DataFrame:
        if revision.number == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(revision.schema)
        folders = [
            f"{self.path}/{folder}"
            for label, folder in revision.parts.items()
            if folder and (labels is None or label in labels)
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if revision.partition_column is None:
            return reader.parquet(*folders, recursiveFileLookup=True)
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*folders)
            .select(schema.names)
        )

    def read_parts(self, revision: Revision, parts: PartPaths) -> DataFrame:
        """Like :meth:`read_revision`, but for parts returned by :meth:`split` or :meth:`narrow`."""
        return self.read_revision(replace(revision, parts=parts))

    def split(self, parts: PartPaths, column: str) -> PartPaths:
        """Expand each part that is partitioned by ``column`` into one part per partition."""
        split_parts = {}
        for label, folder in parts.items():
            names = self._files.names(f"{self.path}/{folder}") if folder else []
            if partition_paths := [
                f"{folder}/{name}" for name in names if name.startswith(f"{column}=")
            ]:
                split_parts.update(zip(partition_paths, partition_paths))
            elif any(not name.startswith("_") for name in names):
                split_parts[label] = folder
        return split_parts

    def narrow(self, parts: PartPaths, column: str, values: Iterable[Any]) -> PartPaths:
        """Like :meth:`split`, but prune partitions not in ``values``; keep unpartitioned parts."""
        allowed_values = {None, *map(str, values)}
        split_parts = self.split(parts, column).items()
        return {
            label: folder
            for label, folder in split_parts
            if parse_partition_value(folder, column) in allowed_values
        }

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Create or overwrite the table with ``df``."""
        base = self.current()
        parts = {"all": self.stage(df)}
        self.publish(
            Revision(base.number), df.schema, parts=parts, properties=properties
        )

    def add(
        self,
        label: str,
        data: DataFrame | StagedWrite,
        instead_of: Collection[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``data`` as a part, replacing any with the same ``label`` or in ``instead_of``."""
        base = self.current()
        retained_parts = {
            name: folder
            for name, folder in base.parts.items()
            if name not in instead_of
        }
        self.publish(
            base,
            data.schema,
            parts={**retained_parts, label: self.stage(data, partition_by)},
        )

    def replace_partitions(
        self,
        data: DataFrame | StagedWrite,
        column: str,
        labels: Iterable[str] = (),
        **properties: Any,
    ) -> DataFrame:
        """Overwrite only the ``column`` partitions present in ``data`` and read them back.

        Parts are labelled ``column=value``. Any in ``labels`` but absent from ``data`` are emptied.
        """
        base = self.current()
        staged_path = self.stage(data, [column])
        names = self._files.names(f"{self.path}/{staged_path}")
        written_parts = {
            name: f"{staged_path}/{name}"
            for name in names
            if name.startswith(f"{column}=")
        }
        parts = {**base.parts, **dict.fromkeys(labels), **written_parts}
        properties = base.properties | properties
        self.publish(
            base,
            data.schema,
            parts=parts,
            partition_column=column,
            properties=properties,
        )
        return self.read(written_parts)

    def stage(
        self, data: DataFrame | StagedWrite, partition_by: Sequence[str] = ()
    ) -> str:
        """Write or move ``data`` into a new, uncommitted folder and return its relative path."""
        folder = f"data/write=w{uuid.uuid4().hex}"
        if isinstance(data, StagedWrite):
            self._files.move(data.folder, f"{self.path}/{folder}")
        else:
            data.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def publish(
        self, base: Revision, schema: StructType | None = None, **changes: Any
    ) -> None:
        """Commit ``changes`` on top of ``base``. Fail if another writer has committed since."""
        if schema is not None:
            changes["schema"] = schema.jsonValue()
        revision = replace(base, number=base.number + 1, **changes)
        self._store(_revision_path(revision.number), revision)
        _log.info("published revision %d of %s", revision.number, self.path)

    def snapshot(self, name: str | None = None, at: datetime | None = None) -> str:
        """Save the current revision as a snapshot, named ``<table>_<yyyyMMddHHmmss>`` by default.

        No data is copied, since data files are immutable. Fails if the name is already in use.
        """
        if name is None:
            name = f"{posixpath.basename(self.path)}_{at or datetime.now():{SNAPSHOT_TIME_FORMAT}}"
        if not re.fullmatch(r"\w[\w.=-]*", name):
            raise ValueError(f"not a snapshot name: {name!r}")
        revision = self.current()
        if revision.number == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        self._store(f"snapshots/{name}.json", revision)
        return name

    def read_snapshot(self, name: str) -> DataFrame:
        return self.read_revision(self._load(f"snapshots/{name}.json"))

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current revision or any snapshot.

        The library never deletes them. They are safe to remove while no job is using the table.
        """
        names = self._files.names(f"{self.path}/snapshots")
        snapshots = [
            self._load(f"snapshots/{name}") for name in names if name.endswith(".json")
        ]
        referenced = {
            folder.split("/")[1]
            for revision in (self.current(), *snapshots)
            for folder in revision.parts.values()
            if folder
        }
        data_path = f"{self.path}/data"
        return [
            f"{data_path}/{name}"
            for name in self._files.names(data_path)
            if name not in referenced
        ]

    def _has_revision(self, number: int) -> bool:
        return self._files.exists(f"{self.path}/{_revision_path(number)}")

    def _load(self, relative_path: str) -> Revision:
        return Revision(
            **json.loads(self._files.read_text(f"{self.path}/{relative_path}"))
        )

    def _store(self, relative_path: str, revision: Revision) -> None:
        self._files.create_text(
            f"{self.path}/{relative_path}", json.dumps(asdict(revision))
        )


def _revision_path(number: int) -> str:
    return f"revisions/{number:012d}.json"
