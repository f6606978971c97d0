"""Join-based multi-source breadth-first search for graphs too large for a single task.

Sources are indexed and packed 64 to a *word*. A *cell* is a (node, word) row whose bitset records
which of those sources have reached the node, so one join advances 64 searches at once. Each
iteration follows precomputed short paths instead of single edges, which divides the iteration count
on deep graphs by the path length. These paths are the only node pairs that are enumerated, and
their count is bounded by a multiple of the edge count.

Each iteration is materialized to shared scratch storage and replaces the previous one. A word's
cells are dropped as soon as all of its searches have finished.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shiptally.operators.frames import semi_join_on_key, union_all
from shiptally.sources.scratch import (
    discard,
    materialize,
    materialize_measuring,
    temporary_steps,
)

# Keep doubling the path length while the result has at most this many rows per edge.
PATHS_PER_EDGE = 32
# Salt the outgoing paths of high-degree nodes so that no single task joins all of a node's rows.
PATHS_PER_SALT = 4096

SOURCE_BIT_EXPR = "coalesce(shiftleft(1L, int(number & 63)), 0L)"


class SaltedPaths(NamedTuple):
    """All shortest `paths` of up to `stride` edges, and each node's salt bucket count (`lanes`)."""

    paths: DataFrame
    lanes: DataFrame
    stride: int


def reach_by_joins(
    edges: DataFrame,
    paths_per_edge: int = PATHS_PER_EDGE,
    paths_per_lane: int = PATHS_PER_SALT,
) -> DataFrame:
    """Compute the `reachability.reach` metrics. The tuning parameters do not affect the result."""
    with temporary_steps() as retain:
        sources = materialize(_index_sources(edges))
        salted_paths = _salt_paths(
            *compute_bounded_shortest_paths(edges, paths_per_edge), paths_per_lane
        )
        cells = sources.selectExpr(
            "source AS node", "number >> 6 AS word", "number", "0L AS seen"
        )
        cells = cells.withColumn("frontier", expr(SOURCE_BIT_EXPR))
        metrics = sources.selectExpr(
            "number",
            "0L AS reached",
            "0L AS flagged",
            "0 AS farthest",
            "false AS cyclic",
        )
        depth, has_frontier = 0, True
        while has_frontier:
            previous_dfs = cells, metrics
            cells, stats = materialize_measuring(
                _advance_cells(cells, salted_paths),
                moving=count_if(col("frontier") != 0),
            )
            metrics = materialize(
                _aggregate_metrics(
                    union_all([metrics, *_compute_metric_deltas(cells, depth)])
                )
            )
            discard(*previous_dfs)
            depth, has_frontier = depth + salted_paths.stride, stats["moving"]
        return retain(materialize(sources.join(metrics, "number").drop("number")))


def compute_bounded_shortest_paths(
    edges: DataFrame, paths_per_edge: int
) -> tuple[DataFrame, int]:
    """Return all shortest paths up to a length limit, with their `distance`, and that limit.

    The output of each doubling is counted before it runs, so that a high-degree node cannot cause
    a join explosion.
    """
    paths = edges.selectExpr("source", "target", "flagged", "1 AS distance")
    stride = 1
    max_paths = paths_per_edge * edges.count()
    while True:
        path_count, extension_count = _count_doubling_size(paths, stride)
        if not extension_count or path_count + extension_count > max_paths:
            return paths, stride
        longest = paths.filter(f"distance = {stride}").selectExpr(
            "source", "target AS via"
        )
        extended = longest.join(
            paths.withColumnRenamed("source", "via").hint("merge"), "via"
        )
        extended = extended.selectExpr(
            "source", "target", "flagged", f"distance + {stride}"
        )
        by_endpoints = paths.union(extended).groupBy("source", "target", "flagged")
        previous_paths = paths
        paths = materialize(by_endpoints.agg(F.min("distance").alias("distance")))
        discard(previous_paths)
        stride *= 2


def _count_doubling_size(
    paths: DataFrame, stride: int
) -> tuple[int | None, float | None]:
    """Return the current path count and the number of rows the next doubling join would produce."""
    endpoints = paths.selectExpr(
        f"stack(2, source, 0, 1, target, int(distance = {stride}), 0) AS (via, arriving, leaving)"
    )
    degrees = endpoints.groupBy("via").agg(
        *(F.sum(c).alias(c) for c in ("arriving", "leaving"))
    )
    return degrees.selectExpr("sum(leaving)", "sum(double(arriving) * leaving)").first()


def _index_sources(edges: DataFrame) -> DataFrame:
    """Index the sources, keeping those that share a target adjacent as they reach similar nodes."""
    sources = (
        edges.groupBy("source")
        .agg(F.min("target").alias("first"))
        .orderBy("first", "source")
    )
    return sources.select("source", monotonically_increasing_id().alias("number"))


def _salt_paths(paths: DataFrame, stride: int, paths_per_lane: int) -> SaltedPaths:
    paths = paths.withColumnRenamed("source", "node")
    num_salts = ceil(count("*") / paths_per_lane).alias("lanes")
    salt_counts = materialize(paths.groupBy("node").agg(num_salts))
    salted = paths.join(salt_counts, "node").withColumn(
        "lane", pmod(xxhash64("target"), "lanes")
    )
    return SaltedPaths(materialize(salted.drop("lanes")), salt_counts, stride)


def _advance_cells(cells: DataFrame, steps: SaltedPaths) -> DataFrame:
    """Advance the cells by one stride, recording the newly set bits per distance in `gained`.

    A source's own cell holds its index in `number`. In that cell, the source's bit never counts as
    new, and is set in `seen` only if the source is on a cycle.
    """
    frontier = cells.filter("frontier != 0").join(steps.lanes, "node")
    # Force a sort-merge join: paths and cells compress so well that their file sizes stay under the
    # broadcast threshold even when the data is too large to broadcast.
    propagated = (
        frontier.selectExpr(
            "node", "word", "frontier", "explode(sequence(0L, lanes - 1)) lane"
        )
        .join(steps.paths.hint("merge"), ["node", "lane"])
        .groupBy(col("target").alias("node"), "word", "flagged", "distance")
        .agg(bit_or("frontier").alias("bits"))
    )
    visited = semi_join_on_key(cells, cells.filter("frontier != 0"), "word").selectExpr(
        "node", "word", "number", "0 AS distance", "seen AS bits"
    )
    cell_window = Window.partitionBy("node", "word").orderBy("distance")
    preceding_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    with_old_bits = union_all([visited, propagated]).select(
        "*",
        coalesce(
            bit_or(expr(f"bits | {SOURCE_BIT_EXPR}")).over(preceding_window), lit(0)
        ).alias("old"),
    )
    delta = when(col("new") != 0, struct("distance", "flagged", "new"))
    return (
        with_old_bits.withColumn("new", expr("IF(distance = 0, 0L, bits & ~old)"))
        .groupBy("node", "word")
        .agg(
            F.max("number").alias("number"),
            bit_or("bits").alias("seen"),
            bit_or(expr(f"IF(distance = {steps.stride}, new, 0L)")).alias("frontier"),
            collect_list(delta).alias("gained"),
        )
    )


def _compute_metric_deltas(cells: DataFrame, depth: int) -> list[DataFrame]:
    """Compute one iteration's contribution to the metrics, keyed by source index (`number`).

    New bits are pre-aggregated by byte value, and only those aggregates are exploded into bits.
    This bounds the rows per word regardless of how many nodes its sources have reached.
    """
    by_byte = (
        cells.selectExpr("word", "inline(gained)")
        .selectExpr("*", "explode(sequence(0, 56, 8)) AS shift")
        .selectExpr("*", "word * 64 + shift AS first", "(new >> shift) & 255 AS byte")
        .filter("byte != 0")
        .groupBy("first", "byte")
        .agg(
            count("*").alias("reached"),
            count_if("flagged").alias("flagged"),
            (F.max("distance") + depth).alias("farthest"),
        )
    )
    by_bit = by_byte.selectExpr("*", "explode(sequence(0, 7)) bit").filter(
        "getbit(byte, bit) = 1"
    )
    return [
        by_bit.selectExpr("first + bit AS number", "reached", "flagged", "farthest"),
        cells.filter(f"seen & {SOURCE_BIT_EXPR} != 0").selectExpr(
            "number", "true AS cyclic"
        ),
    ]


def _aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in ("reached", "flagged")),
        *(F.max(name).alias(name) for name in ("farthest", "cyclic")),
    )
