"""Maintain a cell table from streams of puts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from wayfare.operators.cell_deletes import extract_delete_scopes, apply_deletes
from wayfare.operators.cell_versions import COLUMN_KEY, ROW_KEY, newest
from wayfare.operators.cell_writes import explode_families, filter_valid_entries
from wayfare.plans.travellers import FAMILIES
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.streaming.job import StreamJob
from wayfare.streaming.sinks import BatchLog, HashBuckets, KeyedTable, build_key_filter


class CellMutations(StreamJob):
    """Maintain the current value of every column, regardless of mutation arrival order.

    A delete may expose an older version, and a late put may be masked by a delete received much
    earlier. All mutations are therefore logged, and each batch recomputes the columns it affects.
    The log and current values are bucketed by row key, so a batch reads only the buckets it needs.
    """

    name = "current_cells"
    buckets = HashBuckets("rowkey")

    def __init__(self, inputs: Inputs, outputs: Outputs):
        super().__init__(inputs, outputs)
        cell_schema = (
            "rowkey string, family string, qualifier string, ts bigint, value string"
        )
        self.mutations = BatchLog(
            outputs.table(f"{self.name}_mutations"),
            f"{cell_schema}, seq bigint, entry_no int, is_delete boolean",
            self.buckets,
        )
        self.current = KeyedTable(
            outputs.table(self.name), cell_schema, COLUMN_KEY, self.buckets
        )

    def source(self) -> DataFrame:
        puts = filter_valid_entries(
            explode_families(self.inputs.stream("cell_puts"), "families"), FAMILIES
        )
        delete_scopes = extract_delete_scopes(self.inputs.stream("cell_deletes"))
        return puts.withColumn("is_delete", lit(False)).unionByName(
            delete_scopes.withColumn("is_delete", lit(True)), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_mutations = self.mutations.append(batch_df, batch_id)
        buckets = self.buckets.of(new_mutations)

        def read_prior_rows(
            table: BatchLog, keys_df: DataFrame, key_columns: Sequence[str]
        ) -> DataFrame:
            return table.read(batch_id, build_key_filter(keys_df, key_columns), buckets)

        # A family-level or row-level delete marks every column in the row as affected.
        affected_row_cells = read_prior_rows(
            self.current, new_mutations.filter(isnull("qualifier")), ROW_KEY
        )
        affected_columns = new_mutations.select(*COLUMN_KEY).union(
            affected_row_cells.select(*COLUMN_KEY)
        )
        puts = read_prior_rows(
            self.mutations, affected_columns, COLUMN_KEY
        ).unionByName(new_mutations)
        deletes = read_prior_rows(self.mutations, new_mutations, ROW_KEY).unionByName(
            new_mutations
        )
        live_cells = apply_deletes(
            puts.filter("NOT is_delete"), deletes.filter("is_delete"), col("seq")
        )
        self.current.exchange(
            read_prior_rows(self.current, affected_columns, COLUMN_KEY),
            newest(live_cells),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.current.read()
