"""Route demand metrics: search volume, distinct users, daily trends and conversion."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    nullif,
    rank,
    to_date,
    unix_date,
    xxhash64,
)

from wayfare.functions.clock import day_start, interval, time_bucket
from wayfare.operators.overlap import find_similar_items
from wayfare.plans.preferences import USER_ROUTE_KEY
from wayfare.plans.searches import (
    GUEST_USER_ID,
    members,
    deduplicate_searches,
    normalize_routes,
)

# HLL sketches with 2**14 registers have a standard error of 0.8% and take at most 16 KB.
SKETCH_BITS = 14


def count_route_searches(search_log: DataFrame) -> DataFrame:
    """Count the distinct ``searches`` per route."""
    searches = deduplicate_searches(normalize_routes(search_log), "dep", "arr")
    return searches.groupBy("dep", "arr").agg(count("*").alias("searches"))


def compute_daily_demand(search_log: DataFrame) -> DataFrame:
    """Count searches and members per day and route, with the day-over-day change and daily rank."""
    searches = deduplicate_searches(
        normalize_routes(search_log).filter(isnotnull("search_time")),
        to_date("search_time").alias("search_day"),
        "dep",
        "arr",
        nullif("userid", lit(GUEST_USER_ID)).alias("member"),
    )
    daily_counts = searches.groupBy("search_day", "dep", "arr").agg(
        count("*").alias("searches"), count_distinct("member").alias("users")
    )
    prev_day_window = (
        Window.partitionBy("dep", "arr")
        .orderBy(unix_date("search_day"))
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("search_day").orderBy(desc("searches"))
    return daily_counts.withColumns(
        {
            "change": col("searches")
            - coalesce(F.sum("searches").over(prev_day_window), lit(0)),
            "day_rank": rank().over(rank_window),
        }
    )


def conversion(
    search_log: DataFrame, purchases: DataFrame, start_date: date, max_delay: timedelta
) -> DataFrame:
    """Compute each route's share of searching members who bought within ``max_delay`` of a search.

    Events are grouped into time buckets of length ``max_delay``. A purchase is a conversion if it
    follows the first search in its bucket, or is within ``max_delay`` of the last search before
    that bucket. Only the first and last search and purchase per bucket are therefore needed,
    regardless of event volume.
    """
    searches = (
        members(normalize_routes(search_log))
        .filter(col("search_time") >= day_start(start_date))
        .select(*USER_ROUTE_KEY, "search_time")
    )
    buckets = (
        searches.unionByName(
            purchases.select(*USER_ROUTE_KEY, "moment"), allowMissingColumns=True
        )
        .groupBy(
            *USER_ROUTE_KEY,
            time_bucket(coalesce("search_time", "moment"), max_delay).alias("slot")
        )
        .agg(
            F.min("search_time").alias("first_search"),
            F.max("search_time").alias("last_search"),
            F.min("moment").alias("first_purchase"),
            F.max("moment").alias("last_purchase"),
        )
    )
    previous_search = lag("last_search").over(
        Window.partitionBy(*USER_ROUTE_KEY).orderBy("slot")
    )
    converted_in_bucket = col("first_search") <= col("last_purchase")
    converted_across_buckets = col("first_purchase") <= previous_search + interval(
        max_delay
    )
    searchers = (
        buckets.withColumn("bought", converted_in_bucket | converted_across_buckets)
        .groupBy(*USER_ROUTE_KEY)
        .agg(count("first_search").alias("searched"), bool_or("bought").alias("bought"))
        .filter("searched > 0")
    )
    return (
        searchers.groupBy("dep", "arr")
        .agg(count("*").alias("searchers"), count_if("bought").alias("buyers"))
        .withColumn("conversion", col("buyers") / col("searchers"))
    )


def related_routes(search_log: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find each route's top ``k`` related routes by Jaccard similarity of their searching members."""
    member_routes = members(normalize_routes(search_log)).selectExpr(
        "userid AS member", "struct(dep, arr) AS item"
    )
    return find_similar_items(member_routes, k, min_shared).selectExpr(
        "item.*",
        "rk",
        "other.dep AS other_dep",
        "other.arr AS other_arr",
        "shared",
        "jaccard",
    )


def find_hot_fare_keys(search_log: DataFrame, one_in: int) -> DataFrame:
    """Find the (route, departure day) keys that account for at least ``1 / one_in`` of log rows.

    Key cardinality is low relative to the row count, so partial aggregation before the shuffle is
    as cheap as a sketch and gives exact counts.
    """
    counts = (
        normalize_routes(search_log)
        .filter(isnotnull("pdate"))
        .groupBy("dep", "arr", "pdate")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") * one_in >= total).withColumnRenamed(
        "count", "searches"
    )


def audience_sketches(search_log: DataFrame) -> DataFrame:
    """Count member log rows and build a mergeable HLL sketch of user IDs per route and ``dt``."""
    # Hash the IDs because HLL sketches ignore the empty string, which is a valid user ID here.
    sketch = hll_sketch_agg(xxhash64("userid"), SKETCH_BITS)
    return (
        members(normalize_routes(search_log))
        .groupBy("dep", "arr", "dt")
        .agg(count("*").alias("searches"), sketch.alias("sketch"))
    )


def estimate_distinct_users(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum searches and estimate distinct ``users`` per route across all days in ``sketches``."""
    estimated_users = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("dep", "arr", *group_cols).agg(
        F.sum("searches").alias("searches"), estimated_users.alias("users")
    )
