"""Completed issues per release. Releases with the same name and date are grouped together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from shiptally.functions.text import FilterValue, matches_filter, is_filter_set
from shiptally.functions.times import Days, utc_date
from shiptally.operators.frames import semi_join_on_key, union_all
from shiptally.operators.relations import filter_links, join_parent_columns
from shiptally.plans.dashboards.epics import TRACKER_SOURCE
from shiptally.sources import Models, Source, open_models

RELEASE_COLUMNS = ["release_name", "released_on"]


def get_released_tasks(
    models: Models, board: FilterValue, released: Days | None
) -> DataFrame:
    """Return one row per done tracker task and existing release that it is linked to."""
    tracker_tasks = models["tms_Task"].filter(col("source") == TRACKER_SOURCE)
    tasks = tracker_tasks.filter("status.category = 'Done'").selectExpr(
        "id AS task_id", "epic_id"
    )
    if is_filter_set(board):
        board_links = filter_links(
            models,
            "tms_TaskBoardRelationship",
            "board_id",
            matches_filter("name", board),
        )
        tasks = semi_join_on_key(tasks, board_links, "task_id")
    releases = models["tms_Release"]
    if released:
        releases = releases.filter(released.contain("released_at"))
    release_links = models["tms_TaskReleaseRelationship"].select(
        "task_id", "release_id"
    )
    return join_parent_columns(
        tasks.join(release_links, "task_id"),
        "release_id",
        releases,
        "inner",
        release_name="name",
        released_on=utc_date("released_at"),
    )


def release_summary(
    spark: SparkSession,
    data: Source,
    board: FilterValue = None,
    released: Days | None = None,
) -> DataFrame:
    """Count the done tasks per release and the distinct known users assigned to them."""
    models = open_models(spark, data)
    assignments = filter_links(models, "tms_TaskAssignment", "assignee_id").select(
        "task_id", "assignee_id"
    )
    tasks = get_released_tasks(models, board, released).select(
        *RELEASE_COLUMNS, "task_id"
    )
    return (
        union_all([tasks, tasks.join(assignments, "task_id").drop("task_id")])
        .groupBy(*RELEASE_COLUMNS)
        .agg(
            count_distinct("task_id").alias("done_tasks"),
            count_distinct("assignee_id").alias("developers"),
        )
    )


def release_done_by_epic(
    spark: SparkSession,
    data: Source,
    board: FilterValue = None,
    released: Days | None = None,
) -> DataFrame:
    """Count done tasks per release and epic name, grouping tasks with no known epic under null."""
    models = open_models(spark, data)
    counts = (
        get_released_tasks(models, board, released)
        .groupBy(*RELEASE_COLUMNS, "epic_id")
        .agg(count_distinct("task_id").alias("tasks"))
    )
    joined = join_parent_columns(
        counts, "epic_id", models["tms_Epic"], "left", epic_name="name"
    )
    return joined.groupBy(*RELEASE_COLUMNS, "epic_name").agg(
        F.sum("tasks").alias("done_tasks")
    )
