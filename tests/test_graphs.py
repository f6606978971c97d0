"""Test the pointer-doubling graph algorithms against naive edge-by-edge traversals."""

import random
from collections import Counter

import pytest

from shiptally.operators.hierarchies import find_roots, compute_subtree_sums
from shiptally.operators.reachability import MAX_EDGES_PER_TILE, reach
from shiptally.sources.scratch import materialize
from tests.support import rows


def make_chain(prefix: str, length: int, head_parent: str | None) -> dict:
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else head_parent for n in range(length)
    }


def make_random_hierarchy(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        f"r{n}": rng.choice([None, "r0", *[f"r{rng.randrange(130)}"] * 6])
        for n in range(120)
    }


HIERARCHIES = {
    "a chain as long as a power of two": make_chain("c", 17, None),
    "a long cycle with a longer tail": make_chain("ring", 21, "ring20")
    | make_chain("a", 40, "ring3"),
    "a bare cycle and a loop": make_chain("ring", 11, "ring10") | {"self": "self"},
    "a tangle with a hub and lost parents": make_random_hierarchy(1)
    | make_chain("c", 70, "lost"),
}


def ancestor_path(parents: dict, node: str) -> list[str]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roots_depths_and_subtree_sums(spark, parents):
    weights = {node: weight for weight, node in enumerate(parents, 1)}
    node_rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes = materialize(
        spark.createDataFrame(node_rows, "id string, parent_id string, weight long")
    )
    expected_roots, expected_sums = [], Counter()
    for node in sorted(parents):
        path = ancestor_path(parents, node)
        expected_roots.append(
            (node, None, None)
            if parents[path[-1]] in path
            else (node, path[-1], len(path) - 1)
        )
        expected_sums.update(dict.fromkeys(path, weights[node]))
    assert rows(find_roots(nodes)) == expected_roots
    assert rows(compute_subtree_sums(nodes, ["weight"])) == sorted(
        expected_sums.items()
    )


@pytest.mark.parametrize(
    ("random_edges", "length"), [(70, 40), (110, 40), (300, 40), (90, 4)]
)
def test_reach_matches_breadth_first_search(spark, random_edges, length):
    rng = random.Random(random_edges)
    edges = {
        (f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(random_edges)
    }
    edges |= {
        *make_chain("c", length, "r1").items(),
        *make_chain("ring", 9, "ring8").items(),
        ("self", "self"),
    }
    edges |= {(f"tip{n}", f"c{length - 1}") for n in range(50)}
    edges |= {
        *make_chain("into_ring", 3, "ring2").items(),
        ("fork", "c1"),
        ("fork", "self"),
    }

    def bfs(source: str) -> tuple:
        distances, frontier, depth = {}, {source}, 0
        while frontier:
            frontier, depth = {
                b for a, b in edges if a in frontier
            } - distances.keys(), depth + 1
            distances |= dict.fromkeys(frontier, depth)
        in_cycle = distances.pop(source, None) is not None
        flagged_count = sum("1" in node for node in distances)
        return (
            source,
            len(distances),
            flagged_count,
            max(distances.values(), default=0),
            in_cycle,
        )

    edge_rows = [(source, target, "1" in target) for source, target in edges]
    edges_df = materialize(
        spark.createDataFrame(
            edge_rows, "source string, target string, flagged boolean"
        )
    )
    expected = [bfs(source) for source in sorted({a for a, _ in edges})]
    assert (
        rows(reach(edges_df)) == rows(reach(edges_df, max_edges_in_tile=12)) == expected
    )


@pytest.mark.parametrize("in_tile", [MAX_EDGES_PER_TILE, 0])
def test_reach_handles_chain_too_long_for_full_transitive_closure(spark, in_tile):
    length = 50_000
    edges = spark.range(length).selectExpr(
        "id + 1 AS source", "id AS target", "id < 9 AS flagged"
    )
    expected = [(n, n, min(n, 9), n, False) for n in range(1, length + 1)]
    assert rows(reach(materialize(edges), in_tile)) == expected


def test_reach_is_exact_on_large_cyclic_dependency_graph(spark):
    """Each task depends on up to three of the previous 300; a few forward edges create cycles."""
    rng, size = random.Random(0), 20_000
    deps = {
        n: {max(0, n - rng.randrange(-3, 300)) for _ in range(3)} for n in range(size)
    }

    def bfs(source: int) -> tuple:
        distances, frontier, depth = {}, {source}, 0
        while frontier:
            neighbors = {target for node in frontier for target in deps.get(node, ())}
            frontier, depth = {
                node for node in neighbors if node not in distances
            }, depth + 1
            distances |= dict.fromkeys(frontier, depth)
        in_cycle = distances.pop(source, None) is not None
        flagged_count = sum(node % 3 == 0 for node in distances)
        return (
            source,
            len(distances),
            flagged_count,
            max(distances.values(), default=0),
            in_cycle,
        )

    edge_rows = [
        (source, target, target % 3 == 0) for source in deps for target in deps[source]
    ]
    edges = spark.createDataFrame(
        edge_rows, "source long, target long, flagged boolean"
    )
    actual = rows(reach(materialize(edges)))
    assert len(actual) == size and sum(row[1] for row in actual) > 100_000_000
    sampled_sources = [*range(0, size, 200), *(row[0] for row in actual if row[4])]
    assert [actual[source] for source in sampled_sources] == list(
        map(bfs, sampled_sources)
    )
