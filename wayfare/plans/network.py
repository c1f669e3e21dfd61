"""Graph analysis of the airport network formed by routes, fares and searches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wayfare.operators.pagerank import pagerank
from wayfare.operators.paths import find_shortest_paths
from wayfare.plans.demand import count_route_searches
from wayfare.plans.fare_cells import get_known_routes
from wayfare.scratch import materialize


def compute_min_legs(search_log: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for each searched route, or null if it is unreachable."""
    edges = (
        get_known_routes(routes)
        .toDF("origin", "destination")
        .withColumn("cost", lit(1))
    )
    search_counts = materialize(count_route_searches(search_log))
    searched_pairs = search_counts.selectExpr("dep AS origin", "arr AS destination")
    paths = find_shortest_paths(edges, wanted=searched_pairs).select(
        "origin", "destination", "hops"
    )
    routes_with_hops = search_counts.join(
        paths.toDF("dep", "arr", "hops"), ["dep", "arr"], "left"
    )
    return routes_with_hops.selectExpr(
        "dep", "arr", "searches", "IF(dep = arr, 0, hops) AS legs"
    )


def find_cheapest_connections(prices: DataFrame, first_departure: date) -> DataFrame:
    """Find the cheapest path of direct flights for each airport pair and departure day."""
    edges = prices.filter(col("da") >= first_departure).selectExpr(
        "da", "dc AS origin", "ac AS destination", "price AS cost"
    )
    metric_exprs = ("total AS total_price", "hops AS legs", "cost AS direct_price")
    return find_shortest_paths(edges, ["da"]).selectExpr(
        "da", "origin", "destination", *metric_exprs
    )


def rank_airports(search_log: DataFrame) -> DataFrame:
    """Compute each airport's search-weighted PageRank ``score`` and inbound search count."""
    search_counts = count_route_searches(search_log).filter("dep != arr")
    edges = materialize(search_counts.toDF("origin", "destination", "weight"))
    inbound_searches = edges.groupBy(col("destination").alias("node")).agg(
        F.sum("weight").alias("searches_in")
    )
    airport_scores = pagerank(edges).join(inbound_searches, "node", "left")
    return airport_scores.fillna({"searches_in": 0}).withColumnRenamed(
        "node", "airport"
    )
