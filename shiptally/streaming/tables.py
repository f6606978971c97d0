"""Streaming upserts into tables. Rows are versioned, so arbitrarily late data merges correctly."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from shiptally.operators.frames import get_latest_per_key, union_all
from shiptally.operators.merge import merge_rows
from shiptally.operators.upsert import POSITION_TYPE
from shiptally.plans.dashboards.stages import aggregate_stage_totals
from shiptally.plans.ingest.endpoints import POSTED_MODELS
from shiptally.plans.ingest.loading import load_posts, posted_changes, replay_posts
from shiptally.plans.ingest.validation import valid_posts
from shiptally.plans.sync.catalog import PULL_REQUESTS
from shiptally.plans.sync.modes import merge_newest
from shiptally.plans.sync.records import (
    filter_by_kind,
    parse_records,
    get_invalid_records,
)
from shiptally.session import map_concurrently
from shiptally.sources import Commit
from shiptally.sources.scratch import cached
from shiptally.streaming.runner import StreamJob, process_available_data

STAGES_AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)

BUILDS_JOB = StreamJob(
    "builds",
    ["api_posts"],
    partial(
        load_posts,
        journal="live_build_posts",
        models=["cicd_Organization", "cicd_Pipeline", "cicd_Build"],
    ),
    lambda posts: posts.filter(
        "endpoint IN ('cicd_build', 'cicd_build_with_start_end')"
    ),
)


def stream_ingest_builds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert builds and stub rows for their parents, tolerating late and duplicate posts."""
    return process_available_data(spark, BUILDS_JOB, data_dir, store_dir, batches)[
        "cicd_Build"
    ].selectExpr(
        "id",
        "pipeline_id",
        "status.category AS status_category",
        "status.detail AS status_detail",
        "started_at",
        "ended_at",
        "origin",
        "refreshed_at",
    )


def _union_with_feed_index(*feeds: DataFrame) -> DataFrame:
    return union_all(
        posts.withColumn("feed", lit(index)) for index, posts in enumerate(feeds)
    )


# Either feed may contain writes and deletes. The job can also run on the first feed alone.
ALL_POSTS_JOB = StreamJob(
    "posts",
    ["api_posts", "delete_posts"],
    partial(replay_posts, journal="live_posts"),
    _union_with_feed_index,
)


def stream_ingest_with_deletes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply writes and deletes by origin to all models, regardless of how late they arrive.

    Returns the remaining rows, each with the timestamp of the post that last created it.
    """
    store = process_available_data(spark, ALL_POSTS_JOB, data_dir, store_dir, batches)
    string_columns = {"id": "string", "origin": "string"}
    time_columns = {"_created": POSITION_TYPE, "refreshed_at": "timestamp"}
    return store.read_together(POSTED_MODELS, string_columns | time_columns).selectExpr(
        "table AS model", "id", "origin", "_created.at AS inserted_at", "refreshed_at"
    )


def _merge_pull_requests(commit: Commit, lines: DataFrame) -> None:
    with cached(parse_records(lines, [PULL_REQUESTS])) as records_df:
        valid_df = filter_by_kind(records_df.filter("reason IS NULL"), PULL_REQUESTS)
        invalid_df = get_invalid_records(records_df)
        quarantine_table = "live_pull_requests_quarantine"
        steps = [
            partial(
                merge_newest, commit, "live_pull_requests", PULL_REQUESTS, valid_df
            ),
            partial(
                merge_rows,
                commit,
                quarantine_table,
                invalid_df.select("line_id"),
                lambda *_: invalid_df,
            ),
        ]
        map_concurrently(lines.sparkSession, lambda step: step(), steps)


PULL_REQUESTS_JOB = StreamJob("pull_requests", ["sync_lines"], _merge_pull_requests)


def stream_sync_pull_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the latest record per pull request. Late records apply unless a newer one exists."""
    store = process_available_data(
        spark, PULL_REQUESTS_JOB, data_dir, store_dir, batches
    )
    return store.read("live_pull_requests").select(
        "stream", "id", "updated_at", "title", "state", "line_id"
    )


def _replace_stages(commit: Commit, posts: DataFrame, as_of: datetime) -> None:
    """Replace each task's stage totals with those from its latest post.

    A task with no stages keeps a tombstone row with 0 visits, so older posts cannot restore any.
    """
    changes_df = posted_changes(posts, "tms_Task").rows
    latest_df = get_latest_per_key(
        changes_df.select("id", "position", "status_changelog"), ["id"], ["position"]
    )
    stages_df = aggregate_stage_totals(latest_df, as_of, keep_empty=True)

    def merge_stages(existing_df: DataFrame | None = None) -> DataFrame:
        if existing_df is None:
            return stages_df
        newest_first = Window.partitionBy("id").orderBy(
            desc("position"), desc("is_stored")
        )
        combined_df = union_all(
            [stages_df, existing_df.withColumn("is_stored", lit(True))]
        )
        ranked_df = combined_df.withColumn("rank", rank().over(newest_first))
        return ranked_df.filter("rank = 1").select(*stages_df.columns)

    merge_rows(commit, "live_task_stages", changes_df.select("id"), merge_stages)


def task_stages_job(as_of: datetime) -> StreamJob:
    return StreamJob(
        "task_stages",
        ["api_posts"],
        partial(_replace_stages, as_of=as_of),
        partial(valid_posts, endpoints=["tms_task"]),
    )


def stream_task_stages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = 3,
    as_of: datetime = STAGES_AS_OF,
) -> DataFrame:
    """Maintain visit counts and durations per task and stage from each task's latest changelog.

    Time in a task's current stage (`is_current`) is counted up to `as_of`.
    """
    store = process_available_data(
        spark, task_stages_job(as_of), data_dir, store_dir, batches
    )
    return store.read("live_task_stages").filter("visits > 0").drop("position")
