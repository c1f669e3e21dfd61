"""Convert ranked routes to the formats read by the serving layer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from wayfare.functions.clock import to_epoch_millis
from wayfare.functions.route_text import (
    ROUTE_FIELDS,
    format_route_fields,
    packed_routes,
    format_quoted_routes,
    response_text,
)
from wayfare.operators.cell_reads import read_fields, text_fields
from wayfare.operators.cell_writes import explode_values
from wayfare.plans.preferences import USER_ROUTE_KEY, top_routes

# Column family and qualifiers of a user's row in the serving table.
SERVING_FAMILY = "basic"
SERVING_COLUMNS = (*ROUTE_FIELDS, "data", "offline")

_DAY_MILLIS = 86_400_000


def _collect_route_list(condition: Column | None = None) -> Column:
    entry = struct("rk", *ROUTE_FIELDS)
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )


def group_routes_by_user(ranked: DataFrame) -> DataFrame:
    """Collect each user's top routes into a ``routes`` array sorted by rank."""
    return ranked.groupBy("userid").agg(_collect_route_list().alias("routes"))


def _put_request_columns(run_day: date, *values: Column) -> list[Column]:
    return [
        col("userid").alias("rowkey"),
        lit(to_epoch_millis(run_day)).alias("put_ts"),
        array(*values).alias("vals"),
    ]


def serving_cells(ranked: DataFrame, run_day: date) -> DataFrame:
    """Build seven cells per user: the top route's fields plus the packed and quoted route lists."""
    routes = col("routes")
    request_cols = _put_request_columns(
        run_day,
        *format_route_fields(routes[0]),
        packed_routes(routes),
        format_quoted_routes(routes),
    )
    return explode_values(
        group_routes_by_user(ranked).select(request_cols),
        "vals",
        SERVING_FAMILY,
        SERVING_COLUMNS,
    )


def store_to_cells(store: DataFrame, run_day: date) -> DataFrame:
    """Convert the packed serving table to ``data`` cells, capping timestamps at the run day."""
    age_days = greatest(datediff(lit(run_day), "written_on"), lit(0)).cast("long")
    return store.select(
        col("userid").alias("rowkey"),
        lit(SERVING_FAMILY).alias("family"),
        lit("data").alias("qualifier"),
        (to_epoch_millis(run_day) - age_days * _DAY_MILLIS).alias("ts"),
        coalesce("data", lit("")).alias("value"),
    )


def cells_to_store(cells: DataFrame) -> DataFrame:
    """Return the packed ``data`` from the latest serving cell for each ``userid``."""
    return read_fields(cells, text_fields(SERVING_FAMILY, ["data"])).toDF(
        "userid", "data"
    )


def build_route_puts(ranked: DataFrame, run_day: date) -> DataFrame:
    """Build five cells per route, keyed by user and sequenced so the top route is written last."""
    request_cols = _put_request_columns(
        run_day, *format_route_fields(struct(*ROUTE_FIELDS))
    )
    requests = ranked.select(*request_cols, (-col("rk")).alias("seq"))
    return explode_values(requests, "vals", SERVING_FAMILY, ROUTE_FIELDS)


def upsert_route_lists(store: DataFrame, ranked: DataFrame, run_day: date) -> DataFrame:
    """Upsert ranked users' route lists into the packed serving table, leaving others unchanged."""
    updates = group_routes_by_user(ranked).select(
        "userid", packed_routes(col("routes")).alias("fresh")
    )
    written_on = when(isnull("fresh"), col("written_on")).otherwise(lit(run_day))
    return store.join(updates, "userid", "full").select(
        "userid",
        coalesce("fresh", "data").alias("data"),
        written_on.alias("written_on"),
    )


def responses(merged_scores: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Build the lookup ``response`` for every user in ``merged_scores`` or ``users``."""
    unpivoted_scores = merged_scores.selectExpr(
        *USER_ROUTE_KEY,
        "cabin",
        "stack(2, true, today_rate, today_depdate, false, rate, depdate) AS (today, rate, depdate)",
    )
    ranked = top_routes(unpivoted_scores.filter(isnotnull("rate")), k, per=["today"])
    response = response_text(
        _collect_route_list(col("today")), _collect_route_list(~col("today"))
    )
    return (
        ranked.unionByName(users.select("userid"), allowMissingColumns=True)
        .groupBy("userid")
        .agg(response.alias("response"))
    )
