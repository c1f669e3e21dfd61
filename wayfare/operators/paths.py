"""Shortest paths in one or more directed graphs, computed by joining a frontier with the edges.

Every join here is hinted as a sort-merge join. Spark estimates a checkpoint's size from its files,
where millions of paths take only a few megabytes, and would otherwise collect and broadcast them on
every hop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when

from wayfare.operators.joins import skew_join
from wayfare.scratch import Steps, materialize


def find_shortest_paths(
    edges: DataFrame, graph_keys: Sequence[str] = (), wanted: DataFrame | None = None
) -> DataFrame:
    """Find the minimum-cost path from each node to every other reachable node.

    ``edges`` has the ``graph_keys`` columns, which identify each graph, and one row per ``origin``
    and ``destination`` with a non-negative 32-bit ``cost``. The result has the same key, the
    minimum ``total`` cost, the fewest ``hops`` at that total, and the ``cost`` of any direct edge.

    Each iteration extends and writes only the paths improved by the previous one. If ``wanted``
    lists keys, the search starts only from their origins and stops expanding an origin once its
    results are final.
    """
    path_keys = [*graph_keys, "origin", "destination"]
    with Steps(edges.sparkSession) as checkpoints:
        edges = checkpoints.keep(
            edges.filter("origin != destination").select(*path_keys, "cost")
        )
        next_edges = edges.toDF(*graph_keys, "destination", "next", "next_cost").hint(
            "merge"
        )
        frontier = edges.selectExpr(
            *path_keys, "CAST(cost AS bigint) AS total", "1 AS hops"
        )
        if wanted is not None:
            feasible_pairs = _semi_join(
                wanted.filter("origin != destination"),
                edges,
                [*graph_keys, "destination"],
            )
            wanted = checkpoints.keep(feasible_pairs.select(*path_keys))
            frontier = checkpoints.keep(_semi_join(frontier, wanted, path_keys[:-1]))

        known_paths = frontier
        while not frontier.isEmpty():
            if wanted is not None:
                frontier = _prune_frontier(frontier, known_paths, wanted)
            candidates = (
                skew_join(frontier, next_edges, [*graph_keys, "destination"])
                .filter("origin != next")
                .selectExpr(
                    *graph_keys, "origin", "next", "total + next_cost", "hops + 1"
                )
                .toDF(*path_keys, "total", "hops")
            )
            frontier = checkpoints.keep(
                _find_improved_paths(candidates, known_paths, path_keys)
            )
            known_paths = known_paths.union(frontier)

        result_paths = (
            known_paths
            if wanted is None
            else _semi_join(known_paths, wanted, path_keys)
        )
        return materialize(
            result_paths.groupBy(*path_keys).agg(
                expr("int(min(total) FILTER (WHERE hops = 1)) AS cost"),
                F.min("total").alias("total"),
                min_by("hops", "total").alias("hops"),
            )
        )


def _find_improved_paths(
    candidates: DataFrame, known_paths: DataFrame, path_keys: Sequence[str]
) -> DataFrame:
    """Return each node pair's lowest-cost candidate if it costs less than every known path."""
    known_costs = known_paths.selectExpr(*path_keys, "total AS earlier_total")
    return (
        candidates.unionByName(known_costs, allowMissingColumns=True)
        .groupBy(*path_keys)
        .agg(*(F.min(name).alias(name) for name in ("total", "hops", "earlier_total")))
        .filter("hops IS NOT NULL AND (earlier_total <= total) IS NOT TRUE")
        .drop("earlier_total")
    )


def _semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return skew_join(
        left, right.select(*join_keys).distinct().hint("merge"), join_keys, "left_semi"
    )


def _prune_frontier(
    frontier: DataFrame, known_paths: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Keep paths whose origin has a ``wanted`` destination that is unreached or costs more."""
    path_keys = wanted.columns
    origin_keys = wanted.columns[:-1]
    min_costs = known_paths.groupBy(*path_keys).agg(F.min("total").alias("best"))
    upper_bounds = (
        wanted.join(min_costs.hint("merge"), path_keys, "left")
        .groupBy(*origin_keys)
        .agg(when(count("best") == count("*"), F.max("best")).alias("dearest"))
        .hint("merge")
    )
    return skew_join(
        frontier, upper_bounds, origin_keys, "left_anti", col("total") >= col("dearest")
    )
