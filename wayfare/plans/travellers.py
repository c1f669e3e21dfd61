"""Traveller table schema (column families and types) and statistics derived from orders."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wayfare.functions import binary, parsing
from wayfare.functions.clock import to_epoch_millis, epoch_millis
from wayfare.operators.cell_reads import Field, read_as_of, text_fields
from wayfare.operators.cell_writes import unpivot_table
from wayfare.plans.searches import PREMIUM_CABINS

# Declared column families, and the data types of the binary columns in the stat family.
FAMILIES = ("basic", "meta", "seen", "stat")
STAT_TYPES = {
    "tier": "smallint",
    "trips": "int",
    "miles": "bigint",
    "share": "float",
    "score": "double",
    "member": "boolean",
}
MAX_VERSIONS = 24


def _parse_tier(profile: Column) -> Column:
    return parsing.json_int(parsing.json_object(profile, "tier: variant")["tier"])


def _parse_tags(profile: Column) -> Column:
    return parsing.json_strings(parsing.json_object(profile, "tags: variant")["tags"])


PROFILE_FIELDS = {
    "rate": Field("basic", "rate", parsing.signed_number),
    "depdate": Field("basic", "depdate", parsing.real_date),
    "visits": Field("meta", "visits", parsing.signed_int),
    "vip": Field("meta", "vip", parsing.boolean),
    "tier": Field("meta", "profile", _parse_tier),
    "tags": Field("meta", "profile", _parse_tags),
}
STAT_FIELDS = {
    name: Field("stat", name, partial(binary.decode, data_type=data_type))
    for name, data_type in STAT_TYPES.items()
}


def build_booking_stat_cells(details: DataFrame, run_day: date) -> DataFrame:
    """Build binary cells for each buyer's trip count, last order and premium cabin usage."""
    premium_count = count_if(col("cabin").isin(*PREMIUM_CABINS))
    stats = (
        details.filter("user_id != ''")
        .groupBy(col("user_id").alias("rowkey"))
        .agg(
            count("*").cast("int").alias("trips"),
            F.max("order_id").alias("last_order"),
            (premium_count / count("*")).alias("premium_share"),
            (premium_count > 0).alias("premium"),
        )
    )
    dtypes = dict(stats.drop("rowkey").dtypes)
    encoded = stats.withColumns(
        {name: binary.encode(col(name), dtypes[name]) for name in dtypes}
    )
    return unpivot_table(
        encoded.withColumn("put_ts", lit(to_epoch_millis(run_day))), [*dtypes], "stat"
    )


def get_routes_at_order_time(cells: DataFrame, details: DataFrame) -> DataFrame:
    """Look up the buyer's stored ``dep``, ``arr`` and ``cabin`` as of each order's creation."""
    order_times = (
        details.dropna(subset=["user_id", "create_time"])
        .groupBy("order_id", col("user_id").alias("rowkey"))
        .agg(epoch_millis(F.min("create_time")).alias("ts"))
    )
    routes = read_as_of(
        cells, order_times, text_fields("basic", ["dep", "arr", "cabin"])
    )
    return routes.drop("ts").withColumnRenamed("rowkey", "user_id")
