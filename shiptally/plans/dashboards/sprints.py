"""Completed points per sprint. Sprints with the same name and end date are grouped together.

`points` attributes a task to every project it belongs to, so a task in two projects counts twice
and the figures are additive across projects. `points_once` counts each task once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from shiptally.functions.text import (
    FilterValue,
    matches_filter,
    is_filter_set,
    is_not_empty,
)
from shiptally.functions.times import Days, utc_date
from shiptally.operators.frames import union_all
from shiptally.operators.relations import (
    filter_links,
    join_parent_columns,
    with_child_count,
)
from shiptally.plans.dashboards.epics import TRACKER_SOURCE
from shiptally.sources import Models, Source, open_models

SPRINT_COLUMNS = ["sprint_name", "ended_on"]


def sprint_velocity(
    spark: SparkSession,
    data: Source,
    project: FilterValue = None,
    ended: Days | None = None,
) -> DataFrame:
    """Sum the points of done tracker tasks per sprint and count their distinct known assignees."""
    models = open_models(spark, data)
    tasks = _get_done_sprint_tasks(models, project).filter(
        col("source") == TRACKER_SOURCE
    )
    point_sums = [F.sum(column).alias(column) for column in ("points", "points_once")]
    assignees = (
        tasks.selectExpr("id AS task_id", "sprint_id")
        .join(models["tms_TaskAssignment"], "task_id")
        .select("sprint_id", "assignee_id")
        .distinct()
    )
    known_assignees = join_parent_columns(
        assignees, "assignee_id", models["tms_User"], "left_semi"
    )
    return (
        _with_sprint(
            union_all([tasks.groupBy("sprint_id").agg(*point_sums), known_assignees]),
            models,
            ended,
        )
        .groupBy(*SPRINT_COLUMNS)
        .agg(*point_sums, count_distinct("assignee_id").alias("developers"))
    )


def sprint_points_by_epic(
    spark: SparkSession,
    data: Source,
    project: FilterValue = None,
    ended: Days | None = None,
) -> DataFrame:
    """Sum the points of done tasks from any source per sprint and epic name."""
    models = open_models(spark, data)
    total_points = F.sum("points").alias("points")
    totals = (
        _get_done_sprint_tasks(models, project)
        .groupBy("sprint_id", "epic_id")
        .agg(total_points)
    )
    joined = join_parent_columns(
        totals, "epic_id", models["tms_Epic"], "left", epic_name="name"
    )
    return (
        _with_sprint(joined, models, ended)
        .groupBy(*SPRINT_COLUMNS, "epic_name")
        .agg(total_points)
    )


def _get_done_sprint_tasks(models: Models, project: FilterValue) -> DataFrame:
    """Return done tasks that have a `sprint_id`; `project` filters by project uid."""
    link_model = "tms_TaskProjectRelationship"
    done_tasks = models["tms_Task"].filter(
        (col("status.category") == "Done") & is_not_empty("sprint_id")
    )
    if is_filter_set(project):
        project_links = filter_links(
            models, link_model, "project_id", matches_filter("uid", project)
        )
        tasks = with_child_count(
            done_tasks, project_links, "task_id", "projects"
        ).filter("projects > 0")
    else:
        tasks = with_child_count(done_tasks, models[link_model], "task_id", "projects")
    return tasks.withColumns(
        {"points_once": col("points"), "points": expr("points * greatest(projects, 1)")}
    )


def _with_sprint(totals: DataFrame, models: Models, ended: Days | None) -> DataFrame:
    sprints = models["tms_Sprint"]
    if ended:
        sprints = sprints.filter(ended.contain("ended_at"))
    sprint_columns = {"sprint_name": "name", "ended_on": utc_date("ended_at")}
    return join_parent_columns(
        totals, "sprint_id", sprints, "inner" if ended else "left", **sprint_columns
    )
