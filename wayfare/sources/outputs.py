"""The output tables of a run."""

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayfare.scratch import new_scratch_path
from wayfare.sources.cell_table import CellTable
from wayfare.sources.files import HadoopFileSystem
from wayfare.sources.table import Table, StagedWrite


@dataclass(frozen=True)
class Outputs:
    """Output tables stored by name under a root folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Outputs":
        """Return outputs rooted at a new, empty folder in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "run"))

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def cell_table(self, name: str) -> CellTable:
        return CellTable(self.spark, self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the committed data."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def write_apart(
        self, df: DataFrame, column: str, partition_by: Sequence[str] = ()
    ) -> dict[str, StagedWrite]:
        """Stage rows for multiple tables in one pass; return the writes by ``column`` value."""
        staging_path = self.path(f"incoming/{uuid.uuid4().hex}")
        prefix = f"{column}="
        df.write.partitionBy(column, *partition_by).parquet(staging_path)
        schema = df.drop(column).schema
        return {
            name.removeprefix(prefix): StagedWrite(f"{staging_path}/{name}", schema)
            for name in HadoopFileSystem(self.spark, staging_path).names(staging_path)
            if name.startswith(prefix)
        }
