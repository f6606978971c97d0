"""Per-node reachability in a directed graph, supporting cycles and paths of any length.

No path leaves a connected component, so components are searched in parallel, using bitsets of
sources instead of one row per pair. Small components share a tile, while the sources of a large one
are sharded across several tasks. A component with too many edges for one task is first reduced by
chain contraction. Anything still too large falls back to a join-based search, also using bitsets.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, xxhash64
from pyspark.sql.types import StructType

from shiptally.operators.bitset_joins import reach_by_joins
from shiptally.operators.bitset_search import compute_tile_reachability
from shiptally.operators.components import connected_components
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.operators.hierarchies import find_roots, compute_subtree_sums
from shiptally.sources.scratch import (
    materialize,
    materialize_measuring,
    temporary_steps,
)

MAX_EDGES_PER_TILE = 1_000_000
# A component gets one task per this many edges, up to `MAX_SHARDS`. Smaller components share tiles.
EDGES_PER_SHARD = 4096
MAX_SHARDS = 128
EDGES_PER_SHARED_TILE = 50_000
REACHABILITY_STATS_SCHEMA = "reached long, flagged long, farthest long, cyclic boolean"

ReachabilitySearch = Callable[[DataFrame], DataFrame]


def reach(edges: DataFrame, max_edges_in_tile: int = MAX_EDGES_PER_TILE) -> DataFrame:
    """Compute reachability statistics for each source of distinct (source, target, flagged) edges.

    Returns the number of other nodes `reached`, how many of them are `flagged` as a target, the
    distance to the `farthest` one, and whether the source is on a cycle (`cyclic`).
    """
    search_components = partial(
        _search_by_component, max_edges_in_tile=max_edges_in_tile
    )
    search_core = partial(search_components, search_large=reach_by_joins)
    stats_df = search_components(
        edges, search_large=partial(_search_with_chain_contraction, search=search_core)
    )
    return stats_df.withColumn("farthest", col("farthest").cast("int"))


def _search_by_component(
    edges: DataFrame, max_edges_in_tile: int, search_large: ReachabilitySearch
) -> DataFrame:
    with temporary_steps() as retain:
        component_edges_df, metrics = materialize_measuring(
            with_components(edges), edges=count("*"), largest=F.max("size")
        )
        retain(component_edges_df)
    fits_in_tile = col("size") <= max_edges_in_tile
    result_dfs = [
        _compute_tiled_reachability(
            component_edges_df.filter(fits_in_tile),
            1 + metrics["edges"] // EDGES_PER_SHARED_TILE,
        )
    ]
    if (metrics["largest"] or 0) > max_edges_in_tile:
        result_dfs.append(
            search_large(component_edges_df.filter(~fits_in_tile).select(edges.columns))
        )
    return union_all(result_dfs)


def with_components(edges: DataFrame) -> DataFrame:
    """Add each edge's `component` and its `size`. A hash collision only merges two components."""
    hashed_df = edges.withColumn("node", xxhash64("source"))
    roots_df = connected_components(hashed_df.withColumn("root", xxhash64("target")))
    labeled_df = hashed_df.join(roots_df, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    sizes_df = prepare_for_skew_join(
        labeled_df.groupBy("component").agg(count("*").alias("size"))
    )
    return labeled_df.join(sizes_df, "component").drop("node", "root")


def assign_tile(num_shared_tiles: int) -> Column:
    """Return the `tile` column for edges from `with_components`. Only small components share tiles."""
    shared_tile_sql = f"pmod(component, {num_shared_tiles})"
    return expr(f"IF(size <= {EDGES_PER_SHARD}, {shared_tile_sql}, component)").alias(
        "tile"
    )


def _compute_tiled_reachability(edges: DataFrame, num_shared_tiles: int) -> DataFrame:
    sharded_df = (
        edges.select("*", assign_tile(num_shared_tiles))
        .selectExpr(
            *("source", "target", "flagged", "tile"),
            f"least(ceil(size / {EDGES_PER_SHARD}), {MAX_SHARDS}) AS shares",
        )
        .selectExpr("*", "explode(sequence(0L, shares - 1)) AS share")
    )
    partition_cols = ["tile", "share", "shares"]
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = max(
        2 * edges.sparkSession.sparkContext.defaultParallelism, 4 * num_shared_tiles
    )
    return (
        sharded_df.repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(
            lambda key, table: compute_tile_reachability(
                table, key[1].as_py(), key[2].as_py()
            ),
            StructType(
                [edges.schema["source"], *StructType.fromDDL(REACHABILITY_STATS_SCHEMA)]
            ),
        )
    )


def _search_with_chain_contraction(
    edges: DataFrame, search: ReachabilitySearch
) -> DataFrame:
    """Contract chains, then run `search` on the remaining core of the graph.

    A node with out-degree 1 that no branching node can reach needs no search of its own. Its
    statistics are those of its chain plus those of the node where the chain ends. This avoids
    quadratic work on long chains and on hubs with many predecessors.
    """
    single_edges_df = (
        edges.groupBy("source")
        .agg(count("*").alias("ways"), F.min(struct("target", "flagged")).alias("edge"))
        .filter("ways = 1")
        .selectExpr(
            "source", "edge.target", "1 AS steps", "bigint(edge.flagged) AS flagged"
        )
    )
    with temporary_steps() as retain:
        chains_df = retain(
            materialize(_contract_chains(edges, materialize(single_edges_df)))
        )
    with temporary_steps() as retain:
        core_edges_df = materialize(edges.join(chains_df, "source", "left_anti"))
        core_stats_df = retain(materialize(search(core_edges_df)))
    endpoint_stats_df = core_stats_df.selectExpr(
        "source AS target", "struct(*) AS beyond"
    )
    chain_stats_df = chains_df.join(endpoint_stats_df, "target", "left").selectExpr(
        "source",
        "steps + coalesce(beyond.reached, 0) AS reached",
        "flagged + coalesce(beyond.flagged, 0) AS flagged",
        "steps + coalesce(beyond.farthest, 0) AS farthest",
        "false AS cyclic",
    )
    return core_stats_df.unionByName(chain_stats_df)


def _contract_chains(edges: DataFrame, single_edges_df: DataFrame) -> DataFrame:
    """Collapse acyclic chains of out-degree-1 nodes, stopping at any node a branch can reach."""
    branch_edges_df = edges.join(single_edges_df, "source", "left_anti")
    branch_counts_df = branch_edges_df.groupBy(col("target").alias("id")).count()
    nodes_df = single_edges_df.selectExpr(
        "source AS id", "target AS parent_id", "flagged"
    )
    upstream_counts_df = compute_subtree_sums(
        nodes_df.join(branch_counts_df, "id", "left").fillna({"count": 0}), ["count"]
    )
    paths_df = find_roots(
        nodes_df.join(upstream_counts_df.filter("count = 0"), "id", "left_semi"),
        ["flagged"],
    )
    last_edges_df = single_edges_df.selectExpr("source AS root_id", "struct(*) AS last")
    return paths_df.join(last_edges_df, "root_id").selectExpr(
        "id AS source",
        "last.target",
        "depth + 1 AS steps",
        "flagged + last.flagged AS flagged",
    )
