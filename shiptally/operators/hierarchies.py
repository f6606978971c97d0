"""Traversal of hierarchies of any depth, including those with cycles.

Uses pointer jumping: each iteration doubles the distance covered, so paths of length d take about
log2(d) iterations. An iteration is a few joins over the unresolved nodes. Its result is written to
the shared scratch directory to truncate the lineage, and the convergence metrics are collected
during that write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct

from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.sources.scratch import materialize_measuring


def find_roots(nodes_df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return (id, root_id, depth) for each (id, parent_id) node.

    A root is a node whose `parent_id` is null or matches no node. `root_id` and `depth` are null
    for nodes on or below a cycle. Any `measures` are summed along the path to the root, excluding
    the root itself.
    """
    sum_cols = ["depth", *measures]
    parents_df = nodes_df.selectExpr("id AS sought", "true AS found")
    state_df = (
        nodes_df.selectExpr("*", "coalesce(parent_id, id) AS sought", "1L AS depth")
        .join(parents_df, "sought", "left")
        .withColumn("settled", expr("parent_id IS NULL OR found IS NULL"))
        .selectExpr(
            "id",
            "settled",
            "IF(settled, id, parent_id) AS up",
            *(f"IF(settled, 0, {m}) AS {m}" for m in sum_cols),
        )
    )
    resolved_dfs, jump_distance = [], 1
    while True:
        state_df, metrics = materialize_measuring(
            state_df, deepest=expr("max(IF(settled, depth, NULL))")
        )
        resolved_dfs.append(state_df.filter("settled"))
        unresolved_df = state_df.filter("NOT settled")
        # Depths are contiguous, so if no node has the maximum depth covered, only cycles remain.
        if metrics["deepest"] != jump_distance - 1:
            break
        ancestors_df = union_all([*resolved_dfs[:-1], state_df]).selectExpr(
            "id AS up", "struct(*) AS above"
        )
        state_df = unresolved_df.join(ancestors_df, "up").selectExpr(
            "id",
            "above.settled",
            "above.up",
            *(f"{m} + above.{m} AS {m}" for m in sum_cols),
        )
        jump_distance *= 2
    rooted_df = union_all(resolved_dfs).selectExpr(
        "id", "up AS root_id", "int(depth) AS depth", *measures
    )
    return union_all([rooted_df, unresolved_df.select("id")])


def compute_subtree_sums(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null `measures` over each (id, parent_id) node and all of its descendants.

    After k iterations, a node holds the sums of the nodes fewer than 2**k levels below it, and `up`
    points to its ancestor 2**k levels above. The next iteration propagates its sums to that
    ancestor. No (ancestor, descendant) pairs are generated, and the children of a hot parent are
    partially aggregated before the shuffle.

    On a cycle, sums propagate indefinitely. Eventually only cycle nodes still receive any, and each
    is then assigned the total of all nodes that lead into its cycle.
    """
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    active_df = nodes_df.select(
        "id",
        col("parent_id").alias("up"),
        col("id").alias("least_id"),
        struct(*measures).alias("own"),
        *measures,
    )
    resolved_dfs, prev_receiver_count = [], None
    while True:
        messages = active_df.filter("up IS NOT NULL").groupBy(col("up").alias("id"))
        messages = messages.agg(
            struct(F.min("least_id").alias("least_id"), *sum_exprs).alias("handed")
        )
        state_df = (
            active_df.join(messages, "id", "left")
            .withColumn("sought", coalesce("up", "id"))
            .join(
                active_df.selectExpr("id AS sought", "up AS further"), "sought", "left"
            )
            .selectExpr(
                "id",
                "further AS up",
                "least(least_id, handed.least_id) AS least_id",
                "own",
                *(f"{m} + coalesce(handed.{m}, 0) AS {m}" for m in measures),
                "handed IS NOT NULL AS received",
                "handed.least_id < least_id AS relabelled",
            )
        )
        state_df, metrics = materialize_measuring(
            state_df, receivers=count_if("received"), relabelled=count_if("relabelled")
        )
        if metrics["receivers"] == 0:
            return union_all([*resolved_dfs, state_df]).select("id", *measures)
        if metrics["receivers"] == prev_receiver_count and not metrics["relabelled"]:
            break
        prev_receiver_count = metrics["receivers"]
        resolved_dfs.append(state_df.filter("NOT received AND up IS NULL"))
        active_df = state_df.filter("received OR up IS NOT NULL")

    cycle_nodes_df = state_df.filter("received").select("id", "least_id")
    incoming_sums_df = (
        state_df.selectExpr("up AS id", "own.*").groupBy("id").agg(*sum_exprs)
    )
    cycle_sums_df = prepare_for_skew_join(
        incoming_sums_df.join(cycle_nodes_df, "id").groupBy("least_id").agg(*sum_exprs)
    )
    result_dfs = [
        *resolved_dfs,
        state_df.filter("NOT received"),
        cycle_nodes_df.join(cycle_sums_df, "least_id"),
    ]
    return union_all(result_dfs).select("id", *measures)
