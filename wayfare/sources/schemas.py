"""Declared schemas for all input tables."""

from pyspark.sql.types import StructType

_ENTRY_TYPE = "struct<qualifier: string, value: string, ts: bigint>"

SCHEMAS = {
    "search_log": """
        log_id bigint, userid string, dep string, arr string, searchcabincode string,
        pdate string, dt string, searchid string, usecache int, search_time timestamp_ntz""",
    "live_searches": """
        rowkey string, userid string, dep string, arr string, depdate string,
        searchcabincode string""",
    "pref_store": "userid string, data string, written_on date",
    "air_orders": "order_id bigint, orderstatue string, dt string",
    "air_order_details": """
        order_id bigint, user_id string, dep_code string, arr_code string,
        dep_time timestamp_ntz, cabin string, create_time timestamp_ntz, dt string""",
    "flight_routes": "scode string, ecode string",
    "fare_lines": "line_id bigint, search_day date, search_hour int, kind string, line string",
    "cell_store": """
        seq bigint, rowkey string, family string, qualifier string, ts bigint, value string""",
    "cell_puts": f"""
        seq bigint, rowkey string, put_ts bigint,
        families array<struct<family: string, cols: array<{_ENTRY_TYPE}>>>""",
    "flat_rows": f"""
        seq bigint, rowkey string, put_ts bigint, vals array<string>, attrs array<{_ENTRY_TYPE}>""",
    "cell_deletes": """
        seq bigint, rowkey string, whole_row boolean,
        targets array<struct<family: string, qualifier: string, ts: bigint>>""",
    "cell_regions": "start_key string, region_name string",
}

# Sources may store this column in partition paths (dt=2024-12-19) instead of in the data files.
DAY_PARTITION_COLUMN = "dt"


def get_column_types(table_name: str) -> dict[str, str]:
    """Return a mapping of column name to declared type for a table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return {field.name: field.dataType.simpleString() for field in schema}
