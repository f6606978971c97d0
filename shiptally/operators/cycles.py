"""Distributed strongly connected components (SCCs) of a directed graph.

Connected components that fit in a single task are solved in memory, in parallel. Larger ones use
forward and backward label propagation: each node is labeled with the minimum node, in hash order,
that it reaches and the minimum node that reaches it. If the two labels are equal, that node
identifies its SCC. An edge whose endpoints have different labels cannot be on a cycle, so it is
dropped, and the process repeats on the remaining subgraphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shiptally.operators.bitset_search import cycles_in_tile
from shiptally.operators.frames import semi_join_on_key, union_all
from shiptally.operators.reachability import (
    EDGES_PER_SHARED_TILE,
    MAX_EDGES_PER_TILE,
    assign_tile,
    with_components,
)
from shiptally.session import map_concurrently
from shiptally.sources.scratch import (
    discard,
    materialize,
    materialize_measuring,
    temporary_steps,
)


def find_cyclic_components(
    edges: DataFrame, max_edges_in_tile: int = MAX_EDGES_PER_TILE
) -> DataFrame:
    """Return each `node` on a cycle of (source, target) edges, with its SCC as `group`.

    A group consists of mutually reachable nodes and is identified by one of them. A node with a
    self-loop can form a group on its own. Duplicate edges and edges with a null endpoint do not
    affect the result.
    """
    schema = edges.selectExpr("source AS node", "source AS group").schema
    results = []
    fits_in_tile = col("size") <= max_edges_in_tile
    with temporary_steps() as retain:
        while True:
            component_edges, stats = materialize_measuring(
                with_components(materialize(_trim_dangling_edges(edges))),
                edges=count("*"),
                large=count_if(~fits_in_tile),
            )
            tile_col = assign_tile(1 + stats["edges"] // EDGES_PER_SHARED_TILE)
            tiled_edges = component_edges.filter(fits_in_tile).select(
                "source", "target", tile_col
            )
            results.append(
                tiled_edges.groupBy("tile").applyInArrow(cycles_in_tile, schema)
            )
            if not stats["large"]:
                return retain(materialize(union_all(results)))
            candidate_edges = materialize(
                _find_cycle_candidate_edges(
                    component_edges.filter(~fits_in_tile).select("source", "target")
                )
            )
            resolved_nodes = candidate_edges.filter("group IS NOT NULL").selectExpr(
                "source AS node", "group"
            )
            results.append(resolved_nodes.distinct())
            edges = candidate_edges.filter("group IS NULL")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has an incoming edge and whose target has an outgoing edge."""
    edges = edges.select("source", "target")
    with_predecessor = semi_join_on_key(
        edges, edges.selectExpr("target AS source"), "source"
    )
    return semi_join_on_key(
        with_predecessor, edges.selectExpr("source AS target"), "target"
    )


def _find_cycle_candidate_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that may be on a cycle, with `group` set for those confirmed to be."""
    reversed_edges = edges.selectExpr("target AS source", "source AS target")
    forward_labels, backward_labels = map_concurrently(
        edges.sparkSession, _find_min_reachable, [edges, reversed_edges]
    )
    labels = forward_labels.toDF("node", "ahead").join(
        backward_labels.toDF("node", "behind"), "node"
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            labels.selectExpr(
                f"node {endpoint}", f"struct(ahead, behind) at_{endpoint}"
            ),
            endpoint,
        )
    return edges.filter("at_source = at_target").selectExpr(
        "source",
        "target",
        "IF(at_source.ahead = at_source.behind, at_source.ahead.node, NULL) AS group",
    )


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Label each `node` with `first`, its minimum reachable node in hash order, including itself.

    A node receives labels from its successors and from its current minimum node. This pointer
    jumping speeds up convergence on long paths.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    state = materialize(
        nodes.selectExpr(
            "node", "struct(xxhash64(node) AS lot, node) AS first", "true AS changed"
        )
    )
    while True:
        changed_labels = state.filter("changed").selectExpr(
            "node AS target", "first AS offer"
        )
        all_labels = state.selectExpr("node AS target", "first AS offer")
        shortcuts = state.selectExpr("node AS source", "first.node AS target")
        messages = union_all(
            [edges.join(changed_labels, "target"), shortcuts.join(all_labels, "target")]
        )
        next_state = (
            union_all(
                [
                    state.select("node", "first"),
                    messages.selectExpr("source AS node", "offer"),
                ]
            )
            .groupBy("node")
            .agg(
                F.min("offer").alias("first"),
                (F.min("offer") < F.min("first")).alias("changed"),
            )
        )
        previous_state, (state, stats) = state, materialize_measuring(
            next_state, changed=count_if("changed")
        )
        discard(previous_state)
        if not stats["changed"]:
            return state.select("node", "first")
