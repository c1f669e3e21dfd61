"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The number of edges
never grows, and high-degree nodes are processed only by aggregations and skew joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wayfare.operators.joins import skew_join
from wayfare.scratch import Steps


def connected_components(pairs: DataFrame, steps: Steps) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` has two columns of node ids. The result is valid for the lifetime of ``steps``.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = steps.keep(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = steps.keep(_small_star(steps.keep(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("root", "node")))
    degrees = endpoints.groupBy("col").agg(
        F.max("pos").alias("has_smaller"), count("*").alias("all")
    )
    return degrees.filter("has_smaller = 1 AND `all` > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["node"])
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("smallest").alias("root")).distinct()
