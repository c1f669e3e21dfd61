"""Compute each purchased route's rank in the buyer's preferences as of the order time.

Re-ranking a user's routes for every order would join each of a hot user's orders to all of their
searches. Instead, the ranking is built once for each hour in which the user places an order. Within
an hour, scores (``rate``) only increase, by 1 per search. A route's rank is therefore 1, plus the
number of routes above its score at the start of the hour, plus the number that have passed it since.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from wayfare.functions.clock import day_start, time_bucket
from wayfare.functions.decay import RATE_DECIMAL_TYPE
from wayfare.operators.joins import skew_join
from wayfare.plans.preferences import USER_ROUTE_KEY, ScoringConfig
from wayfare.plans.searches import members, deduplicate_searches, normalize_routes
from wayfare.scratch import materialize

_ORDER_KEY = ("order_id", *USER_ROUTE_KEY)
_USER_HOUR_KEY = ("userid", "hour")
_DAY_EXPR = "floor(hour / 24) AS day"


def rank_routes_at_order_time(
    purchases: DataFrame, search_log: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Compute ``rk``, ``rate`` and ``hit`` for each member order and route from earlier searches.

    Searches are weighted by their age in calendar days at order time. Unsearched routes have a
    null rank.
    """
    hour_bucket = time_bucket(col("moment"), timedelta(hours=1))
    orders = (
        members(purchases).groupBy(*_ORDER_KEY).agg(F.min("moment").alias("moment"))
    )
    orders = materialize(orders.withColumn("hour", hour_bucket))
    lookback_start = date_sub(to_date(F.min("moment")), config.window_days)
    recent_searches = normalize_routes(search_log).filter(
        col("search_time") >= orders.agg(day_start(lookback_start)).scalar()
    )
    buyer_searches = skew_join(
        recent_searches, orders.select("userid").distinct(), ["userid"], "left_semi"
    )
    searches = deduplicate_searches(
        buyer_searches, *USER_ROUTE_KEY, col("search_time").alias("moment")
    ).dropna()
    searches = materialize(searches.drop("log_id").withColumn("hour", hour_bucket))

    order_hours = orders.select(*_USER_HOUR_KEY).distinct()
    events = materialize(
        _compute_running_rates(
            _compute_hour_start_rates(searches, order_hours, config),
            skew_join(searches, order_hours, _USER_HOUR_KEY, "left_semi"),
            orders,
        )
    )
    rank = when(isnotnull("rate"), F.sum("ahead") + 1).cast("int")
    return (
        _count_higher_ranked_at_hour_start(events)
        .unionByName(_find_rank_changes(events))
        .groupBy(*_ORDER_KEY, "rate")
        .agg(rank.alias("rk"))
        .selectExpr(
            *_ORDER_KEY,
            "rk",
            "CAST(rate AS double) AS rate",
            f"coalesce(rk <= {config.served_routes}, false) AS hit",
        )
    )


def _compute_hour_start_rates(
    searches: DataFrame, order_hours: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Score each route at the start of each order hour, from prior days and earlier hours that day."""
    searches = searches.selectExpr("*", _DAY_EXPR)
    order_hours = order_hours.selectExpr("userid", "hour AS order_hour", _DAY_EXPR)
    lookback_days = (
        order_hours.selectExpr("userid", "day AS order_day")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {config.window_days})) AS age")
        .selectExpr("*", "order_day - age AS day")
    )
    prior_day_rates = (
        skew_join(
            searches.groupBy(*USER_ROUTE_KEY, "day").count(),
            lookback_days,
            ["userid", "day"],
        )
        .groupBy(*USER_ROUTE_KEY, col("order_day").alias("day"))
        .agg(F.sum(config.weight(col("age"), col("count"))).alias("rate"))
    )
    hourly_rates = searches.groupBy(*USER_ROUTE_KEY, "day", "hour").agg(
        count("*").alias("rate")
    )
    contributions = hourly_rates.unionByName(prior_day_rates, allowMissingColumns=True)
    is_before_order_hour = isnull("hour") | (col("hour") < col("order_hour"))
    return (
        skew_join(
            contributions, order_hours, ["userid", "day"], where=is_before_order_hour
        )
        .groupBy(*USER_ROUTE_KEY, col("order_hour").alias("hour"))
        .agg(F.sum("rate").alias("rate"))
    )


def _compute_running_rates(
    hour_start_rates: DataFrame, searches: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union the order hours' events, tagged by ``kind``, with the route's running score after each."""
    events = (
        orders.selectExpr("*", "'order' AS kind")
        .unionByName(
            hour_start_rates.selectExpr("*", "'opening' AS kind"),
            allowMissingColumns=True,
        )
        .unionByName(
            searches.selectExpr("*", "'search' AS kind", "1 AS rate"),
            allowMissingColumns=True,
        )
    )
    running_window = (
        Window.partitionBy(*USER_ROUTE_KEY, "hour")
        .orderBy("moment", col("kind") == "search")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.withColumn(
        "rate", F.sum("rate").over(running_window).cast(RATE_DECIMAL_TYPE)
    )


def _count_higher_ranked_at_hour_start(events: DataFrame) -> DataFrame:
    """Count the routes whose score at the start of the hour outranks each order's score."""
    rank_window = (
        Window.partitionBy(*_USER_HOUR_KEY)
        .orderBy(desc("rate"), "dep", "arr", col("kind") == "opening")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.filter("kind != 'search'")
        .withColumn("ahead", count_if(col("kind") == "opening").over(rank_window))
        .filter("kind = 'order'")
        .select(*_ORDER_KEY, "rate", "ahead")
    )


def _route_sort_key(rate: Column) -> Column:
    """Build a sort key that orders routes by descending score, then by airport codes."""
    return struct((-rate).cast(RATE_DECIMAL_TYPE).alias("lead"), "dep", "arr")


def _find_rank_changes(events: DataFrame) -> DataFrame:
    """Return a row per earlier search in the hour that moved another route above an order's score.

    The resulting score is at most 1 above the order's, so the join only needs two integer buckets.
    """
    rate = col("rate")
    rate_bucket = floor("rate").cast("long")
    increments = events.filter("kind = 'search'").select(
        *_USER_HOUR_KEY,
        rate_bucket.alias("level"),
        col("moment").alias("lifted_at"),
        _route_sort_key(rate - 1).alias("before"),
        _route_sort_key(rate).alias("after"),
    )
    candidate_buckets = explode(array(rate_bucket, rate_bucket + 1))
    orders = events.filter("kind = 'order'").withColumn("level", candidate_buckets)
    crosses_order_rate = (col("after") < _route_sort_key(rate)) & (
        col("before") >= _route_sort_key(rate)
    )
    is_before_order = col("lifted_at") < col("moment")
    rank_changes = skew_join(
        orders,
        increments,
        [*_USER_HOUR_KEY, "level"],
        where=crosses_order_rate & is_before_order,
    )
    return rank_changes.selectExpr(*_ORDER_KEY, "rate", "1L AS ahead")
