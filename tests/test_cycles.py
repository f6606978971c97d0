"""Test strongly connected components against a reference based on the transitive closure."""

import random
from collections import defaultdict

import pytest

from shiptally.operators.cycles import find_cyclic_components
from shiptally.operators.reachability import MAX_EDGES_PER_TILE
from shiptally.plans.navigation import task_deadlocks
from shiptally.sources.scratch import materialize
from tests.support import enum, links, rows


def reference_cycle_groups(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    reachable = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        reachable[source].add(target)
    for via, via_targets in reachable.items():
        for targets in reachable.values():
            if via in targets:
                targets |= via_targets
    cyclic = [node for node in reachable if node in reachable[node]]
    return {
        frozenset(n for n in reachable[node] if node in reachable[n]) for node in cyclic
    }


@pytest.mark.parametrize("in_tile", [MAX_EDGES_PER_TILE, 20])
def test_cyclic_components_match_transitive_closure(spark, in_tile):
    rng = random.Random(3)
    edges = [(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(80)]
    for cycle in range(4):
        edges += [(f"{cycle}-{n}", f"{cycle}-{(n + 1) % 3}") for n in range(3)]
        edges += [(f"{cycle}-0", f"bridge{cycle}"), (f"bridge{cycle}", f"r{cycle}")]
    edges += [("self", "self"), ("self", "self"), ("r1", "self")]
    null_edges = [("bridge0", None), (None, "0-0"), (None, None)]
    edges_df = materialize(
        spark.createDataFrame(edges + null_edges, "source string, target string")
    )
    actual = rows(find_cyclic_components(edges_df, in_tile))
    members = defaultdict(set)
    for node, component_id in actual:
        members[component_id].add(node)
    assert set(map(frozenset, members.values())) == reference_cycle_groups(edges)
    assert len(actual) == sum(map(len, members.values()))
    assert all(component_id in nodes for component_id, nodes in members.items())


def test_deadlocks_use_only_blocking_links_between_existing_tasks(spark, export):
    dependencies = links(
        "tms_TaskDependency",
        a=["b"],
        b=["c"],
        c=["a", "d"],
        d=["d", "lost"],
        lost=["a"],
    )
    data = export(
        tms_tasks=[
            {"id": "a", "status": enum("Done")},
            *({"id": name} for name in "bcde"),
        ],
        entity_links=[link | {"blocking": True} for link in dependencies]
        + links("tms_TaskDependency", d=["b"], e=["e"]),
    )
    expected = [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 1)]
    assert rows(task_deadlocks(spark, data)) == expected
