"""Daily counts of created and completed tasks, published once when the day's window closes.

A *report* records that a task was created or completed on a given day. On-time reports are held in
Spark's state in a daily event-time window. The watermark is driven by the arrival time of all
posts. When it passes a day's deadline, the window closes and the day's row is appended.

Spark would drop reports that arrive later, so every report is also kept in a side table until a
published row counts it. The published rows plus the side table always give the complete totals.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    window,
)

from shiptally.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_date
from shiptally.operators.frames import union_all
from shiptally.operators.merge import merge_rows
from shiptally.plans.ingest.loading import journal_and_validate_posts, posted_changes
from shiptally.plans.ingest.validation import valid_posts
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Store
from shiptally.sources.layout import FEED_SCHEMAS
from shiptally.streaming.runner import StreamJob, process_available_data

JOURNAL_TABLE = "task_day_posts"
CLOSED_DAYS_TABLE = "closed_task_days"
COUNTED_TABLE = "counted_task_reports"
UNCOUNTED_TABLE = "uncounted_task_reports"

REPORT_KEY = ["day", "measure", "id"]
MEASURES = ("created", "completed")
GRACE_MINUTES = 60


def task_days_job(grace_minutes: int = GRACE_MINUTES) -> StreamJob:
    prepare = partial(_prepare_posts_and_reports, grace_minutes=grace_minutes)
    return StreamJob("task_days", ["api_posts"], _publish, prepare, keeps_state=True)


def stream_close_task_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = 3,
    grace_minutes: int = GRACE_MINUTES,
) -> DataFrame:
    """Publish each day's created and completed task counts once, tracking late reports separately.

    A day's deadline is `grace_minutes` after it ends. Returns the totals for every reported day,
    open or closed, and how many of those tasks were first reported after the deadline.
    """
    store = process_available_data(
        spark, task_days_job(grace_minutes), data_dir, store_dir, batches
    )
    return task_day_totals(store, grace_minutes)


def task_day_totals(store: Store, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """Sum the published rows and the side table by day. Published rows hold no late reports."""
    is_late = _is_late(grace_minutes)
    late_counts = [
        count_if(is_late & (col("measure") == m)).alias(f"late_{m}") for m in MEASURES
    ]
    uncounted_df = _aggregate_by_day(store.read(UNCOUNTED_TABLE), *late_counts)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in uncounted_df.columns[1:]
    ]
    return (
        union_all([uncounted_df, store.read(CLOSED_DAYS_TABLE)])
        .groupBy("day")
        .agg(*sums)
    )


def _extract_reports(task_posts: DataFrame) -> DataFrame:
    """Map 'Todo' task posts to 'created' reports and 'Done' task posts to 'completed' reports."""
    tasks_df = posted_changes(task_posts, "tms_Task").rows.filter(
        "status.category IN ('Todo', 'Done')"
    )
    return tasks_df.select(
        utc_date(expr("IF(status.category = 'Todo', created_at, updated_at)")).alias(
            "day"
        ),
        expr("IF(status.category = 'Todo', 'created', 'completed') AS measure"),
        "id",
        col("position.at").alias("received_at"),
    )


def _prepare_posts_and_reports(posts: DataFrame, grace_minutes: int) -> DataFrame:
    """Return the reports from closed daily windows, unioned with the raw task posts.

    Only arrival time advances the watermark, so a future-dated report cannot close other days.
    """
    watermark_df = posts.selectExpr("received_at AS at").withWatermark(
        "at", f"{grace_minutes} minutes"
    )
    on_time_df = _extract_reports(valid_posts(posts, ["tms_task"])).filter(
        ~_is_late(grace_minutes)
    )
    events_df = on_time_df.select(
        timestamp_micros(_day_start_micros()).alias("at"), "measure", "id"
    )
    windowed_df = (
        union_all([watermark_df, events_df])
        .groupBy(window("at", "1 day"), "measure", "id")
        .count()
    )
    finalized_df = windowed_df.select(
        utc_date("window.start").alias("day"), "measure", "id"
    )
    return union_all([finalized_df, posts.filter("endpoint = 'tms_task'")])


def _publish(commit: Commit, batch: DataFrame) -> None:
    posts = batch.filter("endpoint IS NOT NULL").select(*FEED_SCHEMAS["api_posts"])
    finalized_df = batch.filter("id IS NOT NULL").select(REPORT_KEY)
    new_df = _extract_reports(journal_and_validate_posts(commit, JOURNAL_TABLE, posts))
    counted_df = commit.store.table_like(COUNTED_TABLE, finalized_df).rows_with(
        new_df.select(REPORT_KEY)
    )

    def merge_uncounted(*existing_dfs: DataFrame) -> DataFrame:
        earliest_df = (
            union_all([new_df, *existing_dfs])
            .groupBy(REPORT_KEY)
            .agg(F.min("received_at").alias("received_at"))
        )
        return earliest_df.join(
            union_all([counted_df, finalized_df]), REPORT_KEY, "left_anti"
        )

    affected_keys_df = union_all([finalized_df, new_df.select(REPORT_KEY)])
    steps = [
        partial(commit.append, CLOSED_DAYS_TABLE, _aggregate_by_day(finalized_df)),
        partial(
            merge_rows, commit, COUNTED_TABLE, finalized_df, lambda *_: finalized_df
        ),
        partial(merge_rows, commit, UNCOUNTED_TABLE, affected_keys_df, merge_uncounted),
    ]
    map_concurrently(commit.store.spark, lambda step: step(), steps)


def _aggregate_by_day(reports_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    counts = [
        count_if(col("measure") == measure).alias(measure) for measure in MEASURES
    ]
    return reports_df.groupBy("day").agg(*counts, *extra_aggs)


def _day_start_micros() -> Column:
    return unix_date("day").cast("long") * MICROS_PER_DAY


def _is_late(grace_minutes: int) -> Column:
    return (
        unix_micros("received_at")
        >= _day_start_micros() + MICROS_PER_DAY + grace_minutes * MICROS_PER_MINUTE
    )
