"""Cell read operators: scans that filter a cell DataFrame, and views that reshape it into rows.

Scans are plain filters, which Spark pushes down to the Parquet reader. Views reduce each column to
its latest cell before aggregating by row.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    instr,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from wayfare.operators.cell_versions import (
    FAMILY_KEY,
    ROW_KEY,
    keep_latest_versions,
    newest,
    write_order_columns,
)
from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import (
    MAX_RANGES,
    collect_start_keys,
    range_index,
    split_keys,
)
from wayfare.operators.running import as_of_join, running_aggregate
from wayfare.operators.tasks import get_num_partitions

_HOUR_MILLIS = 3_600_000


class Field(NamedTuple):
    """A cell column exposed by a view, with the function that decodes its string value."""

    family: str
    qualifier: str
    decode: Callable[[Column], Column] = lambda value: value

    def holds_cell(self) -> Column:
        return (col("family") == self.family) & (col("qualifier") == self.qualifier)


def text_fields(family: str, qualifiers: Sequence[str]) -> dict[str, Field]:
    """Build raw string fields for one column family, keyed by qualifier."""
    return {qualifier: Field(family, qualifier) for qualifier in qualifiers}


def select_families(cells: DataFrame, families: Collection[str]) -> DataFrame:
    return cells.filter(col("family").isin(*families))


def select_columns(
    cells: DataFrame, columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Filter cells to ``columns``, a mapping of family to qualifiers."""
    return cells.filter(in_columns(columns))


def in_columns(columns: Mapping[str, Collection[str]]) -> Column:
    """Build a predicate matching cells in ``columns``, a mapping of family to qualifiers."""
    predicates = (
        (col("family") == family) & col("qualifier").isin(*qualifiers)
        for family, qualifiers in columns.items()
    )
    return reduce(or_, predicates, lit(False))


def scan_keys(cells: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """Filter to row keys in ``[start, stop)``. An empty key leaves that end unbounded."""
    if start:
        cells = cells.filter(col("rowkey") >= start)
    return cells.filter(col("rowkey") < stop) if stop else cells


def scan_times(cells: DataFrame, start: int, stop: int) -> DataFrame:
    """Filter to versions with a timestamp in ``[start, stop)``."""
    return cells.filter((col("ts") >= start) & (col("ts") < stop))


def scan_prefixes(df: DataFrame, prefixes: DataFrame, delimiter: str) -> DataFrame:
    """Return, for each prefix, the rows whose key starts with it followed by ``delimiter``.

    ``prefixes`` has a single column, which is added to the result. The text before each occurrence
    of the delimiter in a key is a candidate prefix, so all the scans run as one equi-join.
    """
    (prefix_col,) = prefixes.columns
    key = col("rowkey")
    first_pos = instr(key, delimiter)
    delimiter_positions = F.filter(
        sequence(first_pos, length(key)),
        lambda pos: substr(key, pos).startswith(delimiter),
    )
    candidates = when(
        substr(key, first_pos + 1).contains(delimiter),
        transform(delimiter_positions, lambda pos: left(key, pos - 1)),
    ).otherwise(array(left(key, first_pos - 1)))
    exploded = df.filter(key.contains(delimiter)).select(
        explode(candidates).alias(prefix_col), "*"
    )
    return skew_join(exploded, prefixes.distinct(), [prefix_col], "left_semi")


def _collect_sorted(*fields: str, where: Column | None = None) -> Column:
    entry = struct(*fields)
    return sort_array(collect_list(entry if where is None else when(where, entry)))


def _entry_fields(with_ts: bool) -> tuple[str, ...]:
    return ("qualifier", "value", "ts") if with_ts else ("qualifier", "value")


def _latest_write(cells: DataFrame, field: Field) -> Column:
    """Aggregate to the ``ts`` and ``value`` of a field's latest cell, or null if it has none."""
    return F.max(
        when(field.holds_cell(), struct("ts", *write_order_columns(cells), "value"))
    )


def read_columns(
    cells: DataFrame, columns: Mapping[str, Collection[str]], with_ts: bool = False
) -> DataFrame:
    """Return one record per row with any of ``columns``, with a possibly empty array per family."""

    def build_entry(field: Field) -> Column:
        latest_write = _latest_write(cells, field)
        value_cols = (
            latest_write[name].alias(name) for name in _entry_fields(with_ts)[1:]
        )
        qualifier = lit(field.qualifier).alias("qualifier")
        return when(latest_write.isNotNull(), struct(qualifier, *value_cols))

    def build_family_array(family: str) -> Column:
        entries = (
            build_entry(Field(family, qualifier))
            for qualifier in sorted(set(columns[family]))
        )
        return array_compact(array(*entries)).alias(family)

    return (
        select_columns(cells, columns)
        .groupBy(*ROW_KEY)
        .agg(*map(build_family_array, columns))
    )


def read_families(
    cells: DataFrame, families: Collection[str], with_ts: bool = False
) -> DataFrame:
    """Return one record per row and non-empty requested family, with its columns in ``cols``."""
    cols = _collect_sorted(*_entry_fields(with_ts)).alias("cols")
    return newest(select_families(cells, families)).groupBy(*FAMILY_KEY).agg(cols)


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up each distinct ``rowkey`` in ``keys``, returning a ``found`` flag and its ``cols``."""
    keys = keys.select(*ROW_KEY).dropna().distinct()
    latest_cells = newest(skew_join(cells, keys, ROW_KEY, "left_semi"))
    cols = _collect_sorted("family", "qualifier", "value", where=isnotnull("family"))
    return (
        latest_cells.unionByName(keys, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg((count("family") > 0).alias("found"), cols.alias("cols"))
    )


def _select_fields(cells: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    return cells.filter(reduce(or_, (field.holds_cell() for field in fields.values())))


def _pivot_latest_values(
    cells: DataFrame, keys: Sequence[str], fields: Mapping[str, Field]
) -> DataFrame:
    """Pivot to the latest raw value of each field per ``keys``, in a single aggregation."""
    values = (
        _latest_write(cells, field)["value"].alias(name)
        for name, field in fields.items()
    )
    return cells.groupBy(*keys).agg(*values)


def _decode_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    return df.withColumns(
        {name: field.decode(col(name)) for name, field in fields.items()}
    )


def read_fields(
    cells: DataFrame, fields: Mapping[str, Field], keep_empty_rows: bool = False
) -> DataFrame:
    """Return a wide table of ``rowkey`` and each field's latest decoded value, or null if absent.

    Rows with none of the fields are dropped unless ``keep_empty_rows`` is set.
    """
    if not keep_empty_rows:
        cells = _select_fields(cells, fields)
    return _decode_fields(_pivot_latest_values(cells, ROW_KEY, fields), fields)


def filter_rows(
    cells: DataFrame, fields: Mapping[str, Field], predicate: Column
) -> DataFrame:
    """Return all cells of the rows whose latest values for ``fields`` satisfy ``predicate``."""
    matching_keys = read_fields(cells, fields).filter(predicate).select(*ROW_KEY)
    return skew_join(cells, matching_keys, ROW_KEY, "left_semi")


def read_as_of(
    cells: DataFrame, lookups: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Add point-in-time field values to each row of ``lookups`` (``rowkey``, ``ts``, ...)."""
    history = _pivot_latest_values(
        _select_fields(cells, fields), [*ROW_KEY, "ts"], fields
    )
    return _decode_fields(
        as_of_join(lookups, history, ROW_KEY, "ts", expr(f"ts div {_HOUR_MILLIS}")),
        fields,
    )


def read_raw(cells: DataFrame, max_versions: int) -> DataFrame:
    """Return each column's latest versions, numbered per row in storage order as ``cell_no``.

    Numbering is bucketed by qualifier range so that a wide row is distributed across all tasks.
    """
    latest_versions = keep_latest_versions(cells, max_versions).drop("version_no")
    order_by = ["family", "qualifier", desc("ts")]
    num_ranges = min(get_num_partitions(cells.sparkSession), MAX_RANGES)
    splits = collect_start_keys(split_keys(cells, "qualifier", num_ranges), "split_key")
    bucket = struct("family", range_index(col("qualifier"), splits).alias("stretch"))
    unit_counts = latest_versions.withColumn("cell_no", lit(1).cast("long"))
    return running_aggregate(unit_counts, ROW_KEY, order_by, bucket, F.sum, ["cell_no"])
