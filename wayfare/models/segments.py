"""Segment members by search behaviour using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wayfare.plans.searches import (
    PREMIUM_CABINS,
    members,
    deduplicate_searches,
    normalize_routes,
)
from wayfare.scratch import materialize

_FEATURES = ("ln(searches)", "ln(routes)", "ln(active_days)", "premium_share")


def search_profiles(search_log: DataFrame) -> DataFrame:
    """Aggregate ``searches``, distinct ``routes``, ``active_days`` and ``premium_share`` by member."""
    is_premium = col("searchcabincode").isin(*PREMIUM_CABINS).alias("premium")
    per_route = (
        deduplicate_searches(
            members(normalize_routes(search_log)),
            "userid",
            "dep",
            "arr",
            "dt",
            is_premium,
        )
        .groupBy("userid", "dep", "arr")
        .agg(
            count("*").alias("searches"),
            count_if("premium").alias("premium"),
            collect_set("dt").alias("days"),
        )
    )
    # Count route totals only on the first exploded day, so the same aggregation can count days too.
    is_first_day = col("at") == 0
    searches = F.sum(when(is_first_day, col("searches")))
    return (
        per_route.select("*", posexplode("days").alias("at", "dt"))
        .groupBy("userid")
        .agg(
            searches.alias("searches"),
            count_if(is_first_day).alias("routes"),
            size(collect_set("dt")).cast("long").alias("active_days"),
            (F.sum(when(is_first_day, col("premium"))) / searches).alias(
                "premium_share"
            ),
        )
    )


def segment(profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``segment`` from 1 to ``k``. No segment is empty given at least ``k`` distinct profiles.

    Many users have identical profiles, so clustering runs on distinct profiles weighted by count.
    """
    profiles = materialize(profiles)
    standardized = profiles.withColumn("point", _standardize_features(profiles))
    points = materialize(standardized.groupBy("point").count())
    centroids = _fit_centroids(points, k, seed) if points.count() > k else []
    nearest = _nearest_centroid(_reseed_empty_clusters(points, centroids, k))
    return standardized.withColumn("segment", nearest["centre"] + 1).drop("point")


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    weighted = points.withColumn("features", array_to_vector(col("point")))
    model = KMeans(k=k, seed=seed, weightCol="count", tol=0.01, maxIter=100).fit(
        weighted
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _standardize_features(profiles: DataFrame) -> Column:
    stats = profiles.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    return array(
        *(
            (expr(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURES, stats)
        )
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and index (``centre``) of the centroid nearest ``point``."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("centre"))

    return array_min(
        transform(
            lit(list(centroids)).cast("array<array<double>>"), distance_with_index
        )
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Drop the centroids of empty clusters and add the farthest points until there are ``k``."""
    while True:
        nearest = _nearest_centroid(centroids)
        used_indices, farthest = points.agg(
            collect_set(nearest["centre"]), F.max(struct(nearest["distance"], "point"))
        ).first()
        centroids = [centroids[index] for index in sorted(used_indices)]
        if len(centroids) == k or farthest is None or farthest[0] == 0:
            return centroids
        centroids.append(farthest.point)
