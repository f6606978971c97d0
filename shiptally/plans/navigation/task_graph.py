"""Recursive traversal of the task hierarchy and the blocking dependency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from shiptally.functions.text import differs
from shiptally.operators.cycles import find_cyclic_components
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.operators.hierarchies import find_roots, compute_subtree_sums
from shiptally.operators.reachability import reach
from shiptally.operators.relations import filter_links, join_parent_columns
from shiptally.sources import Models, Source, open_models
from shiptally.sources.scratch import materialize


def task_hierarchy(spark: SparkSession, data: Source) -> DataFrame:
    """Return each task's root and depth, marking tasks that never reach a root as `cyclic`."""
    tasks = open_models(spark, data)["tms_Task"].select("id", "parent_id")
    return find_roots(tasks).selectExpr("*", "root_id IS NULL AS cyclic")


def task_subtree_points(spark: SparkSession, data: Source) -> DataFrame:
    """Sum tasks, points and completed points over each task's subtree; null points default to 1."""
    tasks = open_models(spark, data)["tms_Task"].selectExpr(
        "id",
        "parent_id",
        "1L AS tasks",
        "coalesce(points, 1) AS points",
        "IF(status.category = 'Done', coalesce(points, 1), 0) AS done_points",
    )
    return compute_subtree_sums(tasks, ["tasks", "points", "done_points"])


def task_blockers(spark: SparkSession, data: Source) -> DataFrame:
    """Summarize the direct and transitive blockers of each blocked task."""
    return reach(_get_blocking_edges(open_models(spark, data))).selectExpr(
        "source AS id",
        "reached AS blockers",
        "flagged AS open_blockers",
        "farthest AS max_distance",
        "cyclic AS in_cycle",
    )


def task_deadlocks(spark: SparkSession, data: Source) -> DataFrame:
    """Find groups of tasks that block each other (cyclic strongly connected components).

    Returns one row per task on a dependency cycle, with its component's smallest id, task count
    and open task count. A task that is blocked only by itself forms a component of size one.
    """
    edges = _get_blocking_edges(open_models(spark, data))
    members = find_cyclic_components(edges)
    open_flags = edges.selectExpr("target AS node", "flagged").distinct()
    component_stats = (
        members.join(open_flags, "node")
        .groupBy("group")
        .agg(
            F.min("node").alias("deadlock_id"),
            count("*").alias("tasks"),
            count_if("flagged").alias("open_tasks"),
        )
    )
    return (
        members.join(prepare_for_skew_join(component_stats), "group")
        .drop("group")
        .withColumnRenamed("node", "id")
    )


def _get_blocking_edges(models: Models) -> DataFrame:
    """Return edges where `source` is blocked by `target`, `flagged` if the target is open.

    Only edges between existing tasks are included.
    """
    dependencies = filter_links(
        models, "tms_TaskDependency", "dependent_task_id"
    ).filter("blocking")
    is_open = differs("status.category", "Done")
    edges = join_parent_columns(
        dependencies, "fulfilling_task_id", models["tms_Task"], "inner", flagged=is_open
    )
    return materialize(
        edges.selectExpr(
            "dependent_task_id AS source", "fulfilling_task_id AS target", "flagged"
        )
    )
