"""Test similarity, shortest paths and PageRank against brute-force implementations."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.support import create_df, run_sql, collect_sorted_tuples
from wayfare.operators.overlap import find_similar_items
from wayfare.operators.pagerank import pagerank
from wayfare.operators.paths import find_shortest_paths
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import load_expected_sql
from wayfare.queries.fares.prices import cheapest_connections
from wayfare.queries.searches.demand import airport_demand_rank


def brute_force_neighbours(memberships, k, min_shared):
    members_by_item = defaultdict(set)
    for member, item in memberships:
        members_by_item[item].add(member)
    for item, members in members_by_item.items():
        scored = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other_item,
                len(members & other_members),
            )
            for other_item, other_members in members_by_item.items()
            if other_item != item and len(members & other_members) >= min_shared
        )
        for rank, (neg_jaccard, other_item, shared_count) in enumerate(scored[:k], 1):
            yield item, rank, other_item, shared_count, -neg_jaccard


def brute_force_shortest_paths(edges):
    """Run Floyd-Warshall on (graph, origin, destination, cost) edges."""
    direct_costs = {(graph, a, b): cost for graph, a, b, cost in edges if a != b}
    shortest = {key: (cost, 1) for key, cost in direct_costs.items()}
    for graph in {key[0] for key in direct_costs}:
        nodes = {node for key in direct_costs if key[0] == graph for node in key[1:]}
        for via, a, b in product(nodes, repeat=3):
            first = shortest.get((graph, a, via))
            second = shortest.get((graph, via, b))
            if first and second and a != b:
                candidate = (first[0] + second[0], first[1] + second[1])
                shortest[graph, a, b] = min(
                    candidate, shortest.get((graph, a, b), candidate)
                )
    return sorted(
        (*key, *cost_and_hops, direct_costs.get(key))
        for key, cost_and_hops in shortest.items()
    )


def solve_expected_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        adjacency[nodes.index(destination), nodes.index(origin)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0), teleport
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-9)


@pytest.mark.parametrize(
    "max_ordinary_items, min_shared", [(1000, 2), (15, 1), (15, 2), (15, 3), (2, 2)]
)
def test_similar_items_are_exact_for_any_hub_threshold(
    spark, max_ordinary_items, min_shared
):
    rng = Random(3)
    sizes = [70, 60, 40, 25, 20, *rng.choices(range(1, 8), k=110)]
    memberships = [
        (f"m{member}", item)
        for member, size in enumerate(sizes)
        for item in rng.choices(range(80), k=size)
    ]
    memberships_df = create_df(spark, memberships, "member string, item int")
    result_df = find_similar_items(memberships_df, 4, min_shared, max_ordinary_items)
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_neighbours(memberships, 4, min_shared)
    )


@pytest.mark.parametrize("busy", [30, 200])
def test_similar_items_are_exact_with_many_high_degree_members(spark, busy):
    rng = Random(busy)
    sizes = [*rng.choices(range(129, 250), k=busy), *rng.choices(range(1, 6), k=300)]
    baskets = [rng.sample(range(300), size) for size in sizes]
    memberships = [
        (member, item) for member, items in enumerate(baskets) for item in items
    ]
    result_df = find_similar_items(
        create_df(spark, memberships, "member int, item int"), 5, 2
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_neighbours(memberships, 5, 2)
    )


@pytest.mark.parametrize("only_some", [False, True])
def test_shortest_paths_for_all_or_requested_pairs(spark, only_some):
    rng = Random(4)
    edges = [
        (graph, f"n{a}", f"n{b}", rng.choice([0, 1, 2, 5, 2**31 - 1]))
        for graph, a, b in product(range(3), range(9), range(9))
        if rng.random() < 0.25
    ]
    edges += [(3, f"spoke{i}", "hub", i) for i in range(150)] + [(3, "hub", "", 1)]
    edges_df = create_df(
        spark, edges, "graph int, origin string, destination string, cost int"
    )
    expected, pairs_df = brute_force_shortest_paths(edges), None
    if only_some:
        pairs = list(
            product(range(3), [f"n{a}" for a in range(7)], ["n2", "n8", "unknown"])
        )
        pairs_df = create_df(
            spark, pairs, "graph int, origin string, destination string"
        )
        expected = [path for path in expected if path[:3] in pairs]
    result_df = find_shortest_paths(edges_df, ["graph"], pairs_df)
    columns = ("graph", "origin", "destination", "total", "hops", "cost")
    assert collect_sorted_tuples(result_df, *columns) == expected


@pytest.mark.parametrize("only_some", [False, True])
def test_shortest_paths_avoid_broadcast_even_for_small_inputs(spark, only_some):
    session = spark.newSession()
    # Spark still plans a broadcast for tables it estimates to be small, but executing one fails.
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    edges = [(0, "a", "b", 1), (0, "b", "c", 1), (0, "c", "a", 1), (0, "a", "c", 5)]
    edges_df = create_df(
        session, edges, "graph int, origin string, destination string, cost int"
    )
    expected = brute_force_shortest_paths(edges)
    pairs_df = None
    if only_some:
        pairs_df = create_df(
            session, [(0, "a", "c")], "graph int, origin string, destination string"
        )
        expected = [(0, "a", "c", 2, 2, 5)]
    result_df = find_shortest_paths(edges_df, ["graph"], pairs_df)
    assert (
        collect_sorted_tuples(
            result_df, "graph", "origin", "destination", "total", "hops", "cost"
        )
        == expected
    )


def test_cheapest_connections(spark, data_dir):
    fares = run_sql(load_expected_sql("current_fares"), data_dir).to_pylist()
    edges = [
        (f["da"], f["dc"], f["ac"], f["price"]) for f in fares if f["da"] >= RUN_DAY
    ]
    assert collect_sorted_tuples(
        cheapest_connections(spark, data_dir)
    ) == brute_force_shortest_paths(edges)


def test_pagerank_with_dangling_node_self_loop_and_disconnected_component(spark):
    edges = [
        ("a", "b", 3),
        ("a", "end", 1),
        ("b", "a", 1),
        ("b", "b", 2),
        ("start", "a", 9),
    ]
    edges += [("x", "y", 1), ("y", "x", 5), ("y", "z", 1), ("z", "y", 1)]
    edges_df = create_df(spark, edges, "origin string, destination string, weight int")
    assert dict(pagerank(edges_df).collect()) == solve_expected_pagerank(edges)


def test_pagerank_when_initial_scores_are_already_converged(spark):
    cycle_edges = [("a", "b", 1), ("b", "c", 2), ("c", "a", 3)]
    edges_df = create_df(
        spark, cycle_edges, "origin string, destination string, weight int"
    )
    assert dict(pagerank(edges_df).collect()) == solve_expected_pagerank(cycle_edges)


def test_airport_demand_rank(spark, data_dir):
    searches = run_sql(load_expected_sql("routed_searches"), data_dir).to_pylist()
    edges = [
        (row["dep"], row["arr"], 1) for row in searches if row["dep"] != row["arr"]
    ]
    ranks = airport_demand_rank(spark, data_dir).collect()
    arrivals = [destination for _, destination, _ in edges]
    assert {row.airport: row.score for row in ranks} == solve_expected_pagerank(edges)
    assert all(row.searches_in == arrivals.count(row.airport) for row in ranks)
