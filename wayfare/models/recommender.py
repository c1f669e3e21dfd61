"""Recommend the new routes a user is likely to search next.

Candidates come from three sources: routes from an origin the user has searched before, return legs
of searched routes, and globally popular routes. Source weights and destination popularity per
origin are learned from all users' searches. Each route gets its highest score across the sources.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log1p, row_number

from wayfare.operators.joins import skew_join
from wayfare.operators.key_ranges import with_position
from wayfare.operators.ranking import top_k
from wayfare.plans.preferences import USER_ROUTE_KEY
from wayfare.plans.searches import members, normalize_routes
from wayfare.scratch import materialize


class _SourceWeights(NamedTuple):
    """The fraction of users' additional routes attributed to each candidate source."""

    same_origin: float
    way_back: float
    popular: float


def recommend_routes(search_log: DataFrame, cutoff: date, k: int = 5) -> DataFrame:
    """Return the top ``k`` unsearched routes for each member with searches before ``cutoff``."""
    history = materialize(
        members(normalize_routes(search_log))
        .filter(col("dt") < str(cutoff))
        .groupBy(*USER_ROUTE_KEY)
        .agg(log1p(F.count("*")).alias("interest"))
    )
    weights = _fit_source_weights(history)
    by_origin, overall = _rank_routes_by_popularity(history)
    return_routes = history.selectExpr(
        "userid", "arr AS dep", "dep AS arr", f"{weights.way_back}D * interest AS score"
    )
    candidates = (
        _get_popular_candidates(history, by_origin, ["dep"], k, weights.same_origin)
        .unionByName(_get_popular_candidates(history, overall, [], k, weights.popular))
        .unionByName(skew_join(return_routes, overall, ["dep", "arr"], "left_semi"))
        .unionByName(history, allowMissingColumns=True)
        .groupBy(*USER_ROUTE_KEY)
        .agg(F.max("score").alias("score"), F.count("interest").alias("searched"))
        .filter("searched = 0")
    )
    recommendations = top_k(candidates, ["userid"], [desc("score"), "dep", "arr"], k)
    return recommendations.select("userid", "rk", "dep", "arr", "score")


def _fit_source_weights(history: DataFrame) -> _SourceWeights:
    """Estimate weights from how many routes repeat a user's origin, airport pair, or neither."""
    routes, users, origins, pairs = history.selectExpr(
        "count(*)",
        "count(DISTINCT userid)",
        "count(DISTINCT userid, dep)",
        "count(DISTINCT userid, least(dep, arr), greatest(dep, arr))",
    ).first()
    same_origin = routes - origins
    return_routes = routes - pairs
    counts = [
        same_origin,
        return_routes,
        max(routes - users - same_origin - return_routes, 0),
    ]
    return _SourceWeights(
        *((count + 1) / (sum(counts) + len(counts)) for count in counts)
    )


def _rank_routes_by_popularity(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each route's zero-based ``position`` and its ``chance``, per origin and overall."""
    order = [desc("users"), "dep", "arr"]
    users = col("users")
    user_counts = history.groupBy("dep", "arr").agg(F.count("*").alias("users"))
    routes, _ = with_position(user_counts, order)
    origin_window = Window.partitionBy("dep")
    by_origin = routes.withColumns(
        {
            "position": row_number().over(origin_window.orderBy(*order)) - 1,
            "chance": users / F.sum(users).over(origin_window),
        }
    )
    return by_origin, routes.withColumn(
        "chance", users / routes.agg(F.sum(users)).scalar()
    )


def _get_popular_candidates(
    history: DataFrame,
    rankings: DataFrame,
    group_keys: list[str],
    k: int,
    weight: float,
) -> DataFrame:
    """Generate candidates from the top of each popularity ranking that contains a user's routes.

    If a user has searched n routes in a ranking, its top k unsearched routes are within the first
    n + k. No better candidate is missed, and the candidate count stays linear in the history size.
    """
    positions = (
        history.groupBy("userid", *group_keys)
        .agg(F.sum("interest").alias("interest"), F.count("*").alias("known"))
        .selectExpr("*", f"explode(sequence(0L, known + {k - 1})) AS position")
    )
    candidates = skew_join(positions, rankings, [*group_keys, "position"])
    return candidates.selectExpr(
        *USER_ROUTE_KEY, f"round({weight}D * interest * chance, 12) AS score"
    )
