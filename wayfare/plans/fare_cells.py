"""Convert fare snapshots to cells in tall and wide table layouts.

The tall layout has a row per route, departure day and lead time. The wide layout has a row per
route and departure day, with a column per lead time. Both use the search hour as the cell version.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    isnull,
    left,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
)

from wayfare.functions.fare_json import (
    min_itinerary_price,
    build_flight_list_json,
    extract_itineraries_json,
)
from wayfare.functions.fare_keys import (
    lead_label,
    route_salt,
    table_year,
    tall_key,
    build_wide_key,
    wide_key_length,
)
from wayfare.functions.parsing import json_object, unsigned_int
from wayfare.operators.cell_versions import WRITE_ORDER
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import latest
from wayfare.plans.fare_lines import (
    LEG_PRICES_SCHEMA,
    parse_direct_lines,
    is_valid,
    parse_valid_lines,
)

# The column family of all fare tables, and the tall layout's qualifier for direct fares.
FARE_FAMILY = "basic"
TALL_QUALIFIER = "linedata"
HOURLY_VERSIONS = 24

FLIGHT_KEY = ("dc", "ac", "da")


def _cell_columns(rowkey: Column, qualifier: Column, value: Column) -> list[Column]:
    return [
        rowkey.alias("rowkey"),
        lit(FARE_FAMILY).alias("family"),
        qualifier.alias("qualifier"),
        col("search_hour").cast("long").alias("ts"),
        value.alias("value"),
        col("line_id").alias("seq"),
    ]


def snapshot_cell_columns() -> list[Column]:
    """Return the tall cell columns for a valid line, using its ``kind`` as the qualifier."""
    rowkey = tall_key(*map(col, FLIGHT_KEY), col("search_day"))
    return _cell_columns(rowkey, col("kind"), extract_itineraries_json(col("line")))


def build_wide_cells(lines: DataFrame, as_flight_list: bool = False) -> DataFrame:
    """Build a wide cell per direct-flight line, holding its itineraries or a flat list of legs."""
    line = col("line")
    value = (
        build_flight_list_json(line, col("dl"))
        if as_flight_list
        else extract_itineraries_json(line)
    )
    qualifier = lead_label(col("da"), col("search_day"))
    return parse_direct_lines(lines).select(
        _cell_columns(build_wide_key(*map(col, FLIGHT_KEY)), qualifier, value)
    )


def wide_to_tall(cells: DataFrame) -> DataFrame:
    """Move the lead time from the qualifier to the end of the row key."""
    return cells.withColumns(
        {"rowkey": concat("rowkey", "qualifier"), "qualifier": lit(TALL_QUALIFIER)}
    )


def tall_to_wide(cells: DataFrame, qualifier: str = TALL_QUALIFIER) -> DataFrame:
    """Filter to one tall column and move the lead time from the row key to the qualifier."""
    return (
        cells.filter(col("qualifier") == qualifier)
        .withColumn("cut", wide_key_length(col("rowkey")))
        .withColumns(
            {
                "rowkey": left("rowkey", "cut"),
                "qualifier": substr("rowkey", col("cut") + 1),
            }
        )
        .drop("cut")
    )


def summarize_wide_rows(cell_versions: DataFrame) -> DataFrame:
    """Return one record per wide row, with each lead time's latest version and version count."""
    column_summaries = cell_versions.groupBy("rowkey", "qualifier").agg(
        F.max("ts").alias("ts"),
        max_by("value", "ts").alias("value"),
        count("*").cast("int").alias("versions"),
    )
    entry = struct("qualifier", "ts", "value", "versions")
    return column_summaries.groupBy("rowkey").agg(
        sort_array(collect_list(entry)).alias("cols")
    )


def with_wide_key(requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null flights (``dep, arr, da``) with their ``rowkey`` prefix."""
    flights = requests.select("dep", "arr", "da").dropna().distinct()
    return flights.withColumn("rowkey", build_wide_key(*map(col, flights.columns)))


def price_history(writes: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the lowest itinerary price in the latest snapshot per flight, kind and search day.

    ``writes`` come from the yearly tables, and ``flights`` from :func:`with_wide_key`. Row keys
    omit the year, so a cell matches a flight only if it is in the yearly table expected for that
    flight and lead time.
    """
    prefix_length = col("cut")
    lead_time = unsigned_int(substr("rowkey", prefix_length + 1))
    rekeyed_writes = writes.withColumn(
        "cut", wide_key_length(col("rowkey"))
    ).withColumns(
        {
            "rowkey": left("rowkey", prefix_length),
            "lead_days": lead_time,
            "kind": col("qualifier"),
        }
    )
    matched_writes = (
        skew_join(rekeyed_writes, flights, ["rowkey"])
        .withColumn("search_day", date_sub("da", "lead_days"))
        .filter(table_year(col("da"), col("search_day")) == col("table_year"))
    )
    key_cols = ["dep", "arr", "da", "kind", "search_day", "lead_days"]
    order_cols = ["ts", *WRITE_ORDER]
    line = concat(lit('{"dl":'), "value", lit("}"))
    price = min_itinerary_price(
        json_object(line, f"dl: array<array<struct<{LEG_PRICES_SCHEMA}>>>")["dl"]
    )
    latest_writes = latest(
        matched_writes.select(*key_cols, *order_cols, "value"), key_cols, order_cols
    )
    return latest_writes.select(
        *key_cols, col("ts").cast("int").alias("search_hour"), price.alias("price")
    )


def compute_file_stats(parsed_lines: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Compute per-file write and quarantine statistics from parsed lines with cell columns."""
    cell_key = when(is_valid(), struct("table_year", "rowkey")).alias("cell")
    cell_stats = parsed_lines.groupBy(*file_cols, cell_key).agg(
        count("*").alias("lines"),
        max_by(octet_length("value"), "line_id").alias("bytes"),
    )
    agg_exprs = (
        "sum(lines) AS line_count",
        "sum(if(cell IS NULL, 0, lines)) AS written",
        "sum(if(cell IS NULL, lines, 0)) AS quarantined",
        "count_if(cell.table_year = year(search_day)) AS cells_this_year",
        "count_if(cell.table_year > year(search_day)) AS cells_next_year",
        "sum(if(cell IS NULL, 0, bytes)) AS value_bytes",
    )
    return cell_stats.groupBy(*file_cols).agg(*map(expr, agg_exprs))


def get_known_routes(routes: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``scode, ecode`` pairs in the route list."""
    return routes.select("scode", "ecode").dropna().distinct()


def compute_salt_distribution(routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Count known routes, valid lines and valid lines on unknown routes per row key salt."""
    line_counts = (
        parse_valid_lines(lines)
        .groupBy("dc", "ac")
        .count()
        .toDF("scode", "ecode", "lines")
    )
    known_routes = get_known_routes(routes).withColumn("known", lit(True))
    return (
        known_routes.join(line_counts, ["scode", "ecode"], "full")
        .groupBy(route_salt(col("scode"), col("ecode")).alias("salt"))
        .agg(
            count("known").alias("routes"),
            F.sum("lines").alias("line_count"),
            F.sum(when(isnull("known"), col("lines"))).alias("unknown_lines"),
        )
        .fillna(0)
    )


def expand_routes(routes: DataFrame, departure_days: Sequence[date]) -> DataFrame:
    """Return one row per known route and departure day ``da``, with its wide ``rowkey``."""
    flights = get_known_routes(routes).withColumn(
        "da", explode(lit(list(departure_days)))
    )
    return flights.withColumn(
        "rowkey", build_wide_key(col("scode"), col("ecode"), col("da"))
    )


def compute_crawl_coverage(
    routes: DataFrame, lines: DataFrame, departure_days: Sequence[date]
) -> DataFrame:
    """Add the ``snapshots`` count and latest crawl day to each flight from :func:`expand_routes`."""
    crawl_stats = (
        parse_valid_lines(lines)
        .filter(col("da").between(min(departure_days), max(departure_days)))
        .groupBy(col("dc").alias("scode"), col("ac").alias("ecode"), "da")
        .agg(
            count_distinct("kind", "search_day", "search_hour").alias("snapshots"),
            F.max("search_day").alias("last_search_day"),
        )
    )
    expected_flights = expand_routes(routes, departure_days)
    return expected_flights.join(crawl_stats, ["scode", "ecode", "da"], "left").fillna(
        {"snapshots": 0}
    )
