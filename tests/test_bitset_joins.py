"""Test join-based reachability against a reference breadth-first search from each node."""

import random

import pytest

from shiptally.operators import bitset_joins, reachability
from shiptally.operators.bitset_joins import (
    PATHS_PER_EDGE,
    reach_by_joins,
    compute_bounded_shortest_paths,
)
from shiptally.sources.scratch import materialize, materialize_measuring
from tests.support import rows


def reference_traversal(graph: dict[int, set[int]]) -> list[tuple]:
    def bfs(source: int) -> tuple:
        distances, frontier, depth = {}, {source}, 0
        while frontier:
            neighbors = {target for node in frontier for target in graph.get(node, ())}
            frontier, depth = neighbors - distances.keys(), depth + 1
            distances |= dict.fromkeys(frontier, depth)
        cyclic = distances.pop(source, None) is not None
        flagged = sum(node % 3 == 0 for node in distances)
        return (
            source,
            len(distances),
            flagged,
            max(distances.values(), default=0),
            cyclic,
        )

    return list(map(bfs, sorted(graph)))


def make_edges_df(spark, graph: dict[int, set[int]]):
    edges = [
        (source, target, target % 3 == 0)
        for source in graph
        for target in graph[source]
    ]
    return materialize(
        spark.createDataFrame(edges, "source long, target long, flagged boolean")
    )


@pytest.fixture
def cells_per_pass(monkeypatch) -> list[int]:
    counts = []

    def materialize_and_count(frame, **measures):
        cells, metrics = materialize_measuring(frame, **measures)
        counts.append(cells.count())
        return cells, metrics

    monkeypatch.setattr(bitset_joins, "materialize_measuring", materialize_and_count)
    return counts


def test_random_graph_counts_are_exact_with_far_fewer_rows_than_pairs(
    spark, cells_per_pass
):
    rng, size = random.Random(0), 1500
    graph = {n: {rng.randrange(size + 50) for _ in range(4)} for n in range(size)}
    expected = reference_traversal(graph)
    assert (
        rows(reach_by_joins(make_edges_df(spark, graph), paths_per_lane=5)) == expected
    )
    assert 50 * max(cells_per_pass) < sum(
        reachable_count for _, reachable_count, *_ in expected
    )


def test_deep_graph_needs_far_fewer_passes_than_its_depth(spark, cells_per_pass):
    cycle = {n: {(n + 1) % 64} for n in range(64)}
    chain = {n: {n - 1} for n in range(101, 170)}
    graph = cycle | chain | {200: {0, 169}, 201: {201}, 202: {202, 105}}
    assert rows(reach_by_joins(make_edges_df(spark, graph))) == reference_traversal(
        graph
    )
    assert len(cells_per_pass) <= 5


def test_paths_through_hub_node_are_not_materialized(spark):
    graph = {n: {0} for n in range(1, 300)} | {0: set(range(299, 600))}
    edges = make_edges_df(spark, graph)
    paths, stride = compute_bounded_shortest_paths(edges, PATHS_PER_EDGE)
    assert (paths.count(), stride) == (edges.count(), 1)
    assert rows(reach_by_joins(edges, paths_per_lane=40)) == reference_traversal(graph)


def test_empty_graph_returns_no_rows(spark):
    assert rows(reach_by_joins(make_edges_df(spark, {}))) == []


def test_component_oversized_only_by_zero_in_degree_nodes_skips_joins(
    spark, monkeypatch
):
    rng = random.Random(1)
    graph = {n: {rng.randrange(40) for _ in range(2)} for n in range(40)}
    graph |= {n: {7} for n in range(40, 400)}
    monkeypatch.setattr(
        reachability, "reach_by_joins", lambda _: pytest.fail("searched by joins")
    )
    assert rows(
        reachability.reach(make_edges_df(spark, graph), max_edges_in_tile=100)
    ) == reference_traversal(graph)
