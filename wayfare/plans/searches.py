"""Filtering, validation and reconciliation of the search log and the online search table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    isnotnull,
    length,
    lit,
    substring,
    substring_index,
    to_date,
    when,
)

from wayfare.functions.airports import airport, normalize_route
from wayfare.functions.clock import day_start, date_range, month_to_second
from wayfare.functions.parsing import full_match, real_date

# Sentinel values logged by the search front end for guests and initial (non-follow-up) requests.
GUEST_USER_ID = "0"
FIRST_REQUEST_SEARCH_ID = "NULL"
# Business and first class.
PREMIUM_CABINS = ("C", "F")
# Online row key format: user ID, this separator, the time as MMddHHmmss and a sequence number.
KEY_SEPARATOR = "_"


def _is_new_search() -> Column:
    return (col("searchid") == FIRST_REQUEST_SEARCH_ID) | (col("usecache") == 1)


def members(df: DataFrame) -> DataFrame:
    """Filter out rows with a null or guest ``userid``."""
    return df.filter(col("userid") != GUEST_USER_ID)


def normalize_routes(log: DataFrame) -> DataFrame:
    """Drop searches with a null ``dep`` or ``arr`` and map city codes to airport codes."""
    non_null_routes = log.filter(isnotnull("dep") & isnotnull("arr"))
    return non_null_routes.withColumns(
        {name: airport(col(name)) for name in ("dep", "arr")}
    )


def deduplicate_searches(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``log_id`` and ``columns``; rows sharing a ``log_id`` are duplicates."""
    return log.select("log_id", *columns).distinct()


def filter_scorable_searches(
    log: DataFrame, run_days: Sequence[date], window_days: int
) -> DataFrame:
    """Return members' new searches in the lookback period of the run days.

    Departures before the first run day are excluded. Dates are listed explicitly so that Spark
    can prune partitions.
    """
    first_day, last_day = min(run_days), max(run_days)
    window_dates = date_range(
        first_day - timedelta(window_days), last_day - timedelta(1)
    )
    return (
        members(log)
        .filter(col("dt").isin([str(day) for day in window_dates]) & _is_new_search())
        .filter(col("pdate") >= str(first_day))
        .select(
            "log_id",
            "userid",
            *normalize_route(),
            col("pdate").alias("depdate"),
            col("searchcabincode").alias("cabin"),
            "dt",
        )
    )


def day_marker(day: date) -> str:
    """Return the date segment that follows the user ID in the online row keys for ``day``."""
    return f"{KEY_SEPARATOR}{day:%m%d}"


def _with_key_parts(live_searches: DataFrame) -> DataFrame:
    """Parse ``userid`` and ``marker`` from the row key, which is the source of truth."""
    user_id = substring_index("rowkey", KEY_SEPARATOR, 1)
    marker = substring("rowkey", length(user_id) + 1, len(day_marker(date.min)))
    return live_searches.withColumns({"userid": user_id, "marker": marker})


def get_online_searches(live_searches: DataFrame, day: date) -> DataFrame:
    """Return the online table's searches for ``day``, including guest searches."""
    day_searches = _with_key_parts(live_searches).filter(
        col("marker") == day_marker(day)
    )
    return day_searches.select(
        "rowkey",
        "userid",
        *normalize_route(),
        "depdate",
        col("searchcabincode").alias("cabin"),
    )


def has_online_key() -> Column:
    """Check that a log row has the user ID and search time needed to build an online row key."""
    return isnotnull("userid") & (col("userid") != "") & isnotnull("search_time")


def to_online_rows(log: DataFrame) -> DataFrame:
    """Convert log rows to the online table's schema, keeping ``log_id``."""
    formatted_time = month_to_second(col("search_time"))
    rowkey = concat(
        "userid", lit(KEY_SEPARATOR), formatted_time, col("log_id").cast("string")
    )
    return log.filter(has_online_key()).select(
        "log_id",
        rowkey.alias("rowkey"),
        "userid",
        "dep",
        "arr",
        col("pdate").alias("depdate"),
        "searchcabincode",
    )


def with_validation_result(log: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first scoring validation rule each row fails, or 'ok'."""
    dep = airport(col("dep"))
    arr = airport(col("arr"))
    rules = {
        "no_user": col("userid") != "",
        "guest": col("userid") != GUEST_USER_ID,
        "follow_up": _is_new_search(),
        "bad_date": real_date(col("pdate")).isNotNull(),
        "past_date": col("pdate") >= col("dt"),
        "bad_route": full_match(dep, "[A-Z]{3}")
        & full_match(arr, "[A-Z]{3}")
        & (dep != arr),
    }
    failures = (
        when(~condition.eqNullSafe(True), reason) for reason, condition in rules.items()
    )
    return log.withColumn("verdict", coalesce(*failures, lit("ok")))


def build_validation_report(validated_log: DataFrame) -> DataFrame:
    """Count rows and distinct searches per day and validation result."""
    return validated_log.groupBy("dt", "verdict").agg(
        count("*").alias("row_count"), count_distinct("log_id").alias("searches")
    )


def find_count_mismatches(
    log: DataFrame, live_searches: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the users and days whose search counts differ between the log and the online table."""
    recent_log = log.filter(
        has_online_key() & (col("search_time") >= day_start(min(days)))
    )
    logged_searches = deduplicate_searches(
        recent_log, "userid", to_date("search_time").alias("search_day")
    )
    marker_to_day = create_map(
        *(lit(item) for day in days for item in (day_marker(day), day))
    )
    online_searches = _with_key_parts(live_searches).select(
        "rowkey", "userid", marker_to_day[col("marker")].alias("search_day")
    )
    return (
        logged_searches.unionByName(online_searches, allowMissingColumns=True)
        .filter(col("search_day").isin(*days))
        .groupBy("userid", "search_day")
        .agg(count("log_id").alias("log_count"), count("rowkey").alias("live_count"))
        .filter("log_count != live_count")
    )
