"""Convert write requests into cells.

A request has a ``rowkey``, a ``put_ts`` used as the default timestamp for its values, and an
optional ``seq``. A value is a string or a ``struct<value, ts>``. Empty requests produce no cells.
The ``explode_*`` functions and :func:`unpivot_table` keep every entry; :func:`filter_valid_entries`
then drops those that can't be stored.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType

from wayfare.operators.cell_versions import VERSION_KEY, write_order_columns
from wayfare.operators.joins import skew_join

WRITTEN = "written"
OVERWRITTEN = "overwritten"


def _entries_to_cells(
    entries: DataFrame, family: Column, qualifier: Column
) -> DataFrame:
    """Convert exploded requests to cells. ``_item`` is the value and ``_at`` its entry index."""
    has_timestamp = isinstance(entries.schema["_item"].dataType, StructType)
    ts = coalesce("_item.ts", "put_ts") if has_timestamp else col("put_ts")
    return entries.select(
        *(column for column in ("seq", "rowkey") if column in entries.columns),
        family.alias("family"),
        qualifier.alias("qualifier"),
        ts.cast("long").alias("ts"),
        col("_item.value" if has_timestamp else "_item").cast("string").alias("value"),
        (col("_at") + 1).alias("entry_no"),
    )


def _explode_dynamic_columns(
    requests: DataFrame, columns: str, family: Column, before: Column
) -> DataFrame:
    """Explode one family's columns into cells, offsetting their entry numbers by ``before``."""
    if isinstance(requests.schema[columns].dataType, MapType):
        aliases = ("_at", "_qualifier", "_item")
        qualifier = col("_qualifier")
    else:
        aliases = ("_at", "_item")
        qualifier = col("_item.qualifier")
    entries = requests.select("*", posexplode(columns).alias(*aliases))
    return _entries_to_cells(
        entries.withColumn("_at", col("_at") + before), family, qualifier
    )


def explode_columns(requests: DataFrame, columns: str, family: str) -> DataFrame:
    """Explode one family's dynamic columns into cells.

    ``columns`` names a map keyed by qualifier, or an array of (qualifier, value, ts).
    """
    return _explode_dynamic_columns(requests, columns, lit(family), before=lit(0))


def explode_values(
    requests: DataFrame, values_col: str, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Zip an array of values with ``qualifiers`` into cells, truncating to the shorter one."""
    exploded = posexplode(F.slice(values_col, 1, len(qualifiers))).alias("_at", "_item")
    qualifier = lit(list(qualifiers)).cast("array<string>")[col("_at")]
    return _entries_to_cells(requests.select("*", exploded), lit(family), qualifier)


def unpivot_table(df: DataFrame, columns: Sequence[str], family: str) -> DataFrame:
    """Unpivot ``columns`` into string-valued cells, using the column names as qualifiers."""
    values = array(*(col(name).cast("string") for name in columns))
    return explode_values(df.withColumn("_values", values), "_values", family, columns)


def explode_families(requests: DataFrame, families: str) -> DataFrame:
    """Explode the dynamic columns of multiple families into cells.

    ``families`` names a map keyed by family, or an array of (family, cols).
    """
    if isinstance(requests.schema[families].dataType, MapType):
        family_names = map_keys(families)
        family_cols = map_values(families)
    else:
        family_names = col(families)["family"]
        family_cols = col(families)["cols"]
    sizes = transform(family_cols, lambda cols: greatest(size(cols), lit(0)))
    groups = requests.withColumns({"_names": family_names, "_sizes": sizes}).select(
        "*", posexplode(family_cols).alias("_group", "_cols")
    )
    offset = aggregate(
        F.slice("_sizes", 1, col("_group")), lit(0), lambda acc, x: acc + x
    )
    groups = groups.withColumns({"_family": get("_names", "_group"), "_before": offset})
    return _explode_dynamic_columns(groups, "_cols", col("_family"), col("_before"))


def _validation_error(families: Collection[str]) -> Column:
    return (
        when(isnull("rowkey") | (col("rowkey") == ""), "bad_key")
        .when(isnull("family") | ~col("family").isin(*families), "bad_family")
        .when(isnull("qualifier") | isnull("value"), "bad_entry")
    )


def filter_valid_entries(entries: DataFrame, families: Collection[str]) -> DataFrame:
    """Keep entries that have a row key, a family in ``families``, a qualifier and a value."""
    return entries.filter(_validation_error(families).isNull())


def with_status(entries: DataFrame, families: Collection[str]) -> DataFrame:
    """Add each entry's ``status``: its validation error, or whether a later entry overwrites it."""
    write_order = struct(*write_order_columns(entries))
    last_writes = (
        filter_valid_entries(entries, families)
        .groupBy(*VERSION_KEY)
        .agg(F.max(write_order).alias("_winner"))
    )
    outcome = when(write_order == col("_winner"), WRITTEN).otherwise(OVERWRITTEN)
    joined = skew_join(entries, last_writes, VERSION_KEY, "left")
    return joined.withColumn(
        "status", coalesce(_validation_error(families), outcome)
    ).drop("_winner")
