"""Delivery metrics for teams that have an issue tracker but no deployment or incident data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, try_divide, when

from shiptally.functions.times import MICROS_PER_HOUR, to_utc, micros_between, month_of
from shiptally.operators.frames import align_series, union_all
from shiptally.operators.relations import join_parent_columns
from shiptally.sources import Source, open_models
from shiptally.sources.layout import DEFAULT_AS_OF

GROUP_COLUMNS = ["project_id", "month"]


def release_bug_scorecard(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return releases, bugs, bugs per release, lead time and fix time per project and month.

    A task's lead time ends at its first release and is attributed to that month. A bug is
    attributed to the month it was filed. Releases after `as_of` are treated as planned and
    excluded, and negative durations are ignored.
    """
    models = open_models(spark, data)
    tasks_df = models["tms_Task"].withColumnRenamed("id", "task_id")
    task_projects_df = (
        models["tms_TaskProjectRelationship"].select("task_id", "project_id").dropna()
    )
    released_tasks_df = join_parent_columns(
        models["tms_TaskReleaseRelationship"].select("task_id", "release_id"),
        "release_id",
        models["tms_Release"].filter(col("released_at") <= to_utc(as_of)),
        "inner",
        "released_at",
    ).join(tasks_df.select("task_id", "created_at"), "task_id")
    lead_times_df = (
        released_tasks_df.groupBy("task_id", "created_at")
        .agg(F.min("released_at").alias("first"))
        .select(
            "task_id",
            month_of("first").alias("month"),
            _hours_until("first").alias("lead"),
        )
    )
    fix_hours = when(
        col("status.category") == "Done", _hours_until("status_changed_at")
    )
    bugs_df = tasks_df.filter("type.detail = 'Bug' AND created_at IS NOT NULL").select(
        "task_id",
        month_of("created_at").alias("month"),
        lit(1).alias("bug"),
        fix_hours.alias("fix"),
    )
    task_metrics_df = (
        union_all([lead_times_df, bugs_df])
        .join(task_projects_df, "task_id")
        .groupBy(*GROUP_COLUMNS)
        .agg(
            count("bug").alias("bugs"),
            avg("lead").alias("lead_hours"),
            avg("fix").alias("fix_hours"),
        )
    )
    release_counts_df = (
        released_tasks_df.join(task_projects_df, "task_id")
        .groupBy("project_id", month_of("released_at").alias("month"))
        .agg(count_distinct("release_id").alias("releases"))
    )
    metrics_df = align_series(GROUP_COLUMNS, release_counts_df, task_metrics_df).fillna(
        0, ["releases", "bugs"]
    )
    bugs_per_release = try_divide("bugs", "releases").alias("bugs_per_release")
    return metrics_df.select(
        *GROUP_COLUMNS, "releases", "bugs", bugs_per_release, "lead_hours", "fix_hours"
    )


def _hours_until(end_column: str) -> Column:
    hours = micros_between("created_at", end_column) / MICROS_PER_HOUR
    return when(hours >= 0, hours)
