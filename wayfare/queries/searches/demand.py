"""Queries on search demand for routes and airports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from wayfare.jobs.searches import sketch_audiences
from wayfare.plans import demand, network
from wayfare.plans.tickets import get_purchases
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def _read_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("search_log")


def route_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily searches per route, with the daily rank and day-over-day change.

    Searches are deduplicated and grouped by event date rather than log date. ``users`` excludes
    guests, and routes with equal search counts share a rank.
    """
    return demand.compute_daily_demand(_read_search_log(spark, data_dir))


def search_conversion(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Compute each route's three-day purchase conversion rate for the last week's searchers.

    Each member counts once per route, regardless of the number of searches or tickets.
    """
    inputs = Inputs(spark, data_dir)
    purchases = get_purchases(
        inputs.read("air_orders"), inputs.read("air_order_details")
    )
    return demand.conversion(
        _read_search_log(spark, data_dir),
        purchases,
        day - timedelta(7),
        timedelta(hours=72),
    )


def related_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar routes for each route, based on the members who searched them.

    Similarity is the Jaccard index of the two member sets, with at least two ``shared`` members
    required. The result is exact, and highly active accounts are not filtered or down-weighted.
    """
    return demand.related_routes(_read_search_log(spark, data_dir), k=5, min_shared=2)


def approx_hot_fare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, departure date) pairs that account for at least 1 in 5000 searches.

    These keys should be crawled most often and will be hot keys in the fare tables.
    """
    return demand.find_hot_fare_keys(_read_search_log(spark, data_dir), one_in=5000)


def approx_route_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's distinct users per day and overall from stored daily sketches.

    ``period`` is a log date or 'all'. ``searches`` is exact, and ``users`` is typically within 1%.
    """
    sketches = sketch_audiences(Inputs(spark, data_dir), Outputs.scratch(spark))
    period_sketches = sketches.withColumn("period", explode(array("dt", lit("all"))))
    return demand.estimate_distinct_users(period_sketches, "period")


def searched_route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leg count per searched route to identify demand without direct service.

    ``legs`` is 1 for a direct route, 0 if the origin equals the destination, and null if the
    destination is unreachable.
    """
    routes = Inputs(spark, data_dir).read("flight_routes")
    return network.compute_min_legs(_read_search_log(spark, data_dir), routes)


def airport_demand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by search demand using PageRank.

    ``score`` is computed on a graph with searches as edges, so demand originating at popular
    airports carries more weight.
    """
    return network.rank_airports(_read_search_log(spark, data_dir))
