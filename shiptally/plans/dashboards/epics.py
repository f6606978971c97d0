"""Reports on epic progress and assignees.

Epic work means the issue tracker's tasks that belong to an existing epic and are not epics
themselves. Null points default to one, so teams that do not estimate get issue counts instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from shiptally.functions.text import FilterValue, matches_filter, differs, is_not_empty
from shiptally.functions.times import week_of
from shiptally.operators.frames import left_join_skewed, align_series, union_all
from shiptally.operators.relations import join_parent_columns
from shiptally.sources import Models, Source, open_models

TRACKER_SOURCE = "Jira"
IN_PROGRESS = "In Progress"


class EpicWork:
    """Task metrics for the selected epics, aggregated per epic id before the join to the epics."""

    def __init__(
        self, models: Models, epic_status: FilterValue = None, epic: FilterValue = None
    ):
        self.models = models
        self.epics = models["tms_Epic"].filter(
            matches_filter("status.detail", epic_status) & matches_filter("name", epic)
        )
        self.tasks = (
            models["tms_Task"]
            .filter((col("source") == TRACKER_SOURCE) & differs("type.detail", "Epic"))
            .withColumn("points", coalesce("points", lit(1.0)))
            .withColumn("is_done", col("status.category") == "Done")
        )

    def named(self, totals: DataFrame) -> DataFrame:
        return join_parent_columns(
            totals, "epic_id", self.epics, "inner", epic_name="name"
        )

    def points(self, *group_cols: Column | str) -> DataFrame:
        """Sum `points` and `done_points` per epic and `group_cols`."""
        done_points = F.sum(when(col("is_done"), col("points")).otherwise(0.0))
        aggregates = [F.sum("points").alias("points"), done_points.alias("done_points")]
        return self.named(self.tasks.groupBy("epic_id", *group_cols).agg(*aggregates))

    def assignments(self, *group_cols: Column) -> DataFrame:
        """Return the `count` of assignments per epic, `assignee_id` and `group_cols`."""
        tasks = self.tasks.select(col("id").alias("task_id"), "epic_id")
        task_assignments = self.models["tms_TaskAssignment"].join(tasks, "task_id")
        return self.named(
            task_assignments.groupBy("epic_id", "assignee_id", *group_cols).count()
        )

    def developers_weekly(self, *group_cols: str) -> DataFrame:
        """Count the distinct `developers` assigned a task, per `group_cols` and assignment week."""
        by_week = self.assignments(week_of("assigned_at").alias("week")).groupBy(
            *group_cols, "week"
        )
        return by_week.agg(count_distinct("assignee_id").alias("developers"))

    def done_points_weekly(self, *group_cols: str) -> DataFrame:
        """Sum `done_points` per `group_cols` and task completion week."""
        totals = self.points("is_done", week_of("status_changed_at").alias("week"))
        by_week = totals.filter("is_done").groupBy(*group_cols, "week")
        return by_week.agg(F.sum("done_points").alias("done_points"))

    def assignments_by_user_name(self, *group_cols: str) -> DataFrame:
        users = self.models["tms_User"].filter(is_not_empty("name"))
        joined = join_parent_columns(
            self.assignments(), "assignee_id", users, "inner", user_name="name"
        )
        return joined.groupBy(*group_cols, "user_name").agg(
            F.sum("count").alias("assignments")
        )


def _aggregate_completion(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        F.sum("points").alias("points"),
        F.sum("done_points").alias("done_points"),
        try_divide(F.sum("done_points"), F.sum("points")).alias("completion"),
    )


def epic_points_breakdown(
    spark: SparkSession, data: Source, epic: FilterValue = None
) -> DataFrame:
    """Return the points and completion rate of epic work by task status, by type, and in total."""
    totals = EpicWork(open_models(spark, data), epic=epic).points(
        col("status.detail").alias("status"), col("type.detail").alias("type")
    )
    unpivoted = totals.selectExpr(
        "stack(3, 'status', status, 'type', type, 'total', NULL) AS (dimension, label)",
        "points",
        "done_points",
    )
    default_total = spark.range(1).selectExpr(
        "'total' AS dimension", "0D AS points", "0D AS done_points"
    )
    return _aggregate_completion(
        union_all([unpivoted, default_total]), "dimension", "label"
    )


def epic_burnup(
    spark: SparkSession, data: Source, epic: FilterValue = None
) -> DataFrame:
    """Return cumulative created and done points, and developers assigned, per Sunday-start week."""
    burnup = compute_burnup_series(EpicWork(open_models(spark, data), epic=epic))
    return burnup.select("week", "total_points", "done_points", "developers")


def compute_burnup_series(epic_work: EpicWork) -> DataFrame:
    """Compute the weekly burn-up with `has_created`, `has_finished` and `has_assigned` flags."""
    task_events = epic_work.tasks.selectExpr(
        "epic_id",
        """stack(2, created_at, points, NULL, IF(is_done, status_changed_at, NULL), NULL, points)
           AS (moved_at, added, finished)""",
    )
    point_sums = [F.sum(column).alias(column) for column in ("added", "finished")]
    epic_points = epic_work.named(
        task_events.groupBy("epic_id", week_of("moved_at").alias("week")).agg(
            *point_sums
        )
    )
    weekly_totals = (
        union_all(
            [epic_points, epic_work.assignments(week_of("assigned_at").alias("week"))]
        )
        .filter("week IS NOT NULL")
        .groupBy("week")
        .agg(
            *point_sums,
            count_distinct("assignee_id").alias("developers"),
            (count("count") > 0).alias("has_assigned"),
        )
    )
    # An unpartitioned window is safe here: there is one row per week regardless of task volume.
    cumulative_window = Window.orderBy("week")
    return weekly_totals.select(
        "week",
        coalesce(F.sum("added").over(cumulative_window), lit(0.0)).alias(
            "total_points"
        ),
        coalesce(F.sum("finished").over(cumulative_window), lit(0.0)).alias(
            "done_points"
        ),
        "developers",
        isnotnull("added").alias("has_created"),
        isnotnull("finished").alias("has_finished"),
        "has_assigned",
    )


def epic_top_assignees(
    spark: SparkSession, data: Source, epic: FilterValue = None, top: int = 3
) -> DataFrame:
    """Return the `top` user names by assignments on epic work, breaking ties by ascending name."""
    sort_order = [desc("assignments"), asc("user_name")]
    counts = EpicWork(open_models(spark, data), epic=epic).assignments_by_user_name()
    position = row_number().over(Window.orderBy(*sort_order))
    return (
        counts.orderBy(*sort_order).limit(top).select(position.alias("position"), "*")
    )


def epic_list(
    spark: SparkSession,
    data: Source,
    epic_status: FilterValue = None,
    epic: FilterValue = None,
) -> DataFrame:
    """List the tracker's named epics with their status, most recent status change first.

    Epics have no status change timestamp, so it is taken from the mirror task with the same uid.
    """
    models = open_models(spark, data)
    epics = EpicWork(models, epic_status, epic).epics
    tracker_epics = epics.filter(
        (col("source") == TRACKER_SOURCE) & is_not_empty("name")
    ).selectExpr(
        "id AS epic_id", "uid", "name", "status.detail AS status_detail", "description"
    )
    tasks = models["tms_Task"].selectExpr("id AS task_id", "uid", "status_changed_at")
    return (
        left_join_skewed(tracker_epics, tasks, "uid")
        .select("epic_id", "task_id", *tracker_epics.columns[1:], "status_changed_at")
        .orderBy(desc_nulls_first("status_changed_at"), "epic_id", "task_id")
    )


def epics_completion(
    spark: SparkSession,
    data: Source,
    epic_status: FilterValue = IN_PROGRESS,
    epic: FilterValue = None,
) -> DataFrame:
    """Return the fraction of points completed per epic name."""
    return _aggregate_completion(
        EpicWork(open_models(spark, data), epic_status, epic).points(), "epic_name"
    )


def epics_points_by_status(
    spark: SparkSession,
    data: Source,
    epic_status: FilterValue = IN_PROGRESS,
    epic: FilterValue = None,
) -> DataFrame:
    """Sum points per epic name and task status."""
    epic_work = EpicWork(open_models(spark, data), epic_status, epic)
    totals = epic_work.points(col("status.detail").alias("status_detail"))
    return totals.groupBy("epic_name", "status_detail").agg(
        F.sum("points").alias("points")
    )


def epics_weekly_activity(
    spark: SparkSession,
    data: Source,
    epic_status: FilterValue = IN_PROGRESS,
    epic: FilterValue = None,
) -> DataFrame:
    """Return developers assigned and done points per epic name and Sunday-start week (or null)."""
    epic_work = EpicWork(open_models(spark, data), epic_status, epic)
    series = epic_work.developers_weekly("epic_name"), epic_work.done_points_weekly(
        "epic_name"
    )
    return align_series(["epic_name", "week"], *series).withColumns(
        {
            measure: coalesce(measure, lit(0))
            for measure in ("developers", "done_points")
        }
    )


def epics_assignments(
    spark: SparkSession,
    data: Source,
    epic_status: FilterValue = IN_PROGRESS,
    epic: FilterValue = None,
) -> DataFrame:
    """Count assignments per epic name and user name."""
    epic_work = EpicWork(open_models(spark, data), epic_status, epic)
    return epic_work.assignments_by_user_name("epic_name")
