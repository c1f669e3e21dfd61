"""Delete queries, each applied to a new copy of the traveller table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.jobs import cells as jobs
from wayfare.operators import cell_deletes
from wayfare.operators.cell_reads import select_families
from wayfare.operators.cell_versions import CELL_COLUMNS, COLUMN_KEY, VERSION_KEY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def _apply_deletes_to_copy(
    spark: SparkSession,
    data_dir: str,
    delete_fn: Callable[[DataFrame, DataFrame], DataFrame],
    among: str = "true",
) -> DataFrame:
    """Apply ``delete_fn(cells, requests)`` to a table copy and return the remaining writes."""
    inputs = Inputs(spark, data_dir)
    inputs.check("cell_deletes")
    table = jobs.get_or_create_live_table(inputs, Outputs.scratch(spark))
    table.delete(delete_fn, inputs.read("cell_deletes").filter(among))
    return table.writes().select("seq", *CELL_COLUMNS)


def _delete_basic_targets(
    cells: DataFrame, requests: DataFrame, level: Sequence[str]
) -> DataFrame:
    scopes = select_families(cell_deletes.extract_delete_scopes(requests), ["basic"])
    return cell_deletes.delete_matching(
        cells, cell_deletes.filter_scopes_by_level(scopes, level), level
    )


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply whole-row delete requests.

    Deletes all column families and versions. Row keys match exactly rather than by prefix, and
    an unknown key is a no-op.
    """
    return _apply_deletes_to_copy(
        spark, data_dir, cell_deletes.delete_rows, among="whole_row"
    )


def delete_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ``meta`` and ``seen`` column families from every requested row.

    Only the requests' row keys are used. Other families are unaffected.
    """
    delete_fn = partial(cell_deletes.delete_families, families=["meta", "seen"])
    return _apply_deletes_to_copy(spark, data_dir, delete_fn)


def delete_fixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ``depdate`` and ``rate`` columns from every requested row.

    Deletes all versions of both columns, in the ``basic`` family only.
    """
    delete_fn = partial(
        cell_deletes.delete_columns, columns={"basic": ["depdate", "rate"]}
    )
    return _apply_deletes_to_copy(spark, data_dir, delete_fn)


def delete_columns_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a fixed set of columns across several families from every requested row.

    A qualifier matches only in the family it is listed under, and an empty list is a no-op.
    """
    columns = {
        "basic": ["cabin"],
        "meta": ["device", "note"],
        "stat": ["score"],
        "seen": [],
    }
    return _apply_deletes_to_copy(
        spark, data_dir, partial(cell_deletes.delete_columns, columns=columns)
    )


def delete_row_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ``basic`` family columns that each request specifies for its row.

    Deletes all versions of those columns. A request that specifies no columns is a no-op.
    """
    return _apply_deletes_to_copy(
        spark, data_dir, partial(_delete_basic_targets, level=COLUMN_KEY)
    )


def delete_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested cell versions from the ``basic`` family.

    Deletes every write with the exact timestamp; older and newer versions are retained.
    """
    return _apply_deletes_to_copy(
        spark, data_dir, partial(_delete_basic_targets, level=VERSION_KEY)
    )


def apply_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending row, family, column and version deletes.

    Each request applies to all stored cells, so the result is independent of request order.
    """
    table = jobs.apply_deletes(Inputs(spark, data_dir), Outputs.scratch(spark))
    return table.writes().select("seq", *CELL_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending deletes and report how current values would change.

    Returns one row per column whose latest version would be deleted, marked 'removed' if no
    version would remain or 'uncovered' if an older version would become current.
    """
    inputs = Inputs(spark, data_dir)
    return cell_deletes.preview_deletes(
        inputs.read("cell_store"), jobs.read_pending_deletes(inputs)
    )
