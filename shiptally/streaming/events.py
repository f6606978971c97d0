"""Streaming delivery metrics computed from CI and CD events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, unix_micros, when

from shiptally.functions.keys import entity_key
from shiptally.functions.times import (
    MICROS_PER_HOUR,
    from_epoch_ms,
    micros_between,
    week_start_monday,
    utc_date,
)
from shiptally.functions.uris import split_uri, is_valid_uri
from shiptally.operators.frames import union_all
from shiptally.operators.merge import merge_rows
from shiptally.sources import Commit
from shiptally.sources.journal import received_at_range_filter, filter_new_rows
from shiptally.streaming.runner import StreamJob, process_available_data

LATE_THRESHOLD = 168 * MICROS_PER_HOUR
MATCH_WINDOW = 336 * MICROS_PER_HOUR
MS_PER_MINUTE = 60_000
WEEKLY_KEY = ["pipeline_id", "week"]


def _extract_run_metrics(events: DataFrame) -> DataFrame:
    """Return each CI event's contribution to the totals per workflow and week (starting Monday)."""
    runs = events.filter(
        f"kind = 'CI' AND {is_valid_uri('run_uri')} "
        "AND run_start_ms IS NOT NULL AND run_end_ms IS NOT NULL"
    )
    start_ms, end_ms = (
        col(name).cast("decimal(20, 0)") for name in ("run_start_ms", "run_end_ms")
    )
    is_late = unix_micros("received_at") - end_ms * 1000 > LATE_THRESHOLD
    return runs.select(
        "event_id",
        "received_at",
        expr(entity_key(*split_uri("run_uri")[:3])).alias("pipeline_id"),
        week_start_monday(utc_date(from_epoch_ms("run_start_ms"))).alias("week"),
        (~is_late).cast("long").alias("runs"),
        (~is_late & col("run_status").eqNullSafe("Failed"))
        .cast("long")
        .alias("failed"),
        when(~is_late, end_ms - start_ms).alias("total_ms"),
        is_late.cast("long").alias("late_events"),
    )


def _update_weekly_totals(commit: Commit, runs: DataFrame) -> None:
    """Deduplicate a batch and add it to the weekly totals. Integer sums are order-independent."""
    journal_table = "live_timed_runs"
    new_runs_df = commit.append(
        journal_table, filter_new_rows(commit.store, journal_table, runs, "event_id")
    )
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("runs", "failed", "total_ms", "late_events")
    ]
    avg_minutes = expr(f"try_divide(CAST(total_ms AS DOUBLE), runs * {MS_PER_MINUTE})")

    def aggregate_totals(*existing_dfs: DataFrame) -> DataFrame:
        return (
            union_all([new_runs_df, *existing_dfs])
            .groupBy(*WEEKLY_KEY)
            .agg(*sum_exprs)
            .withColumn("avg_minutes", avg_minutes)
        )

    merge_rows(
        commit,
        "live_build_time_weekly",
        new_runs_df.select("pipeline_id"),
        aggregate_totals,
    )


BUILD_TIME_WEEKLY_JOB = StreamJob(
    "build_time_weekly", ["cicd_events"], _update_weekly_totals, _extract_run_metrics
)


def stream_build_time_weekly(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update weekly build counts and durations per workflow, counting each event once.

    An event received more than a week after its run ended counts only towards `late_events`.
    """
    store = process_available_data(
        spark, BUILD_TIME_WEEKLY_JOB, data_dir, store_dir, batches
    )
    weekly_df = store.read("live_build_time_weekly")
    return weekly_df.select(*WEEKLY_KEY, "runs", "failed", "avg_minutes", "late_events")


def _select_builds_and_releases(events: DataFrame) -> DataFrame:
    _, application, env, _ = split_uri("deploy_uri")
    is_release = f"""kind = 'CD' AND deploy_status = 'Success'
                     AND {is_valid_uri("deploy_uri")} AND lower({env}) = 'prod'"""
    filtered_df = events.filter(is_valid_uri("artifact_uri")).filter(
        f"kind = 'CI' OR {is_release}"
    )
    return filtered_df.selectExpr(
        "event_id",
        "received_at",
        "kind",
        "artifact_uri",
        "commit_uri",
        f"{application} AS application",
        "IF(kind = 'CI', run_end_ms, deploy_end_ms) AS ended_ms",
    )


def _join_builds_to_releases(builds: DataFrame, releases: DataFrame) -> DataFrame:
    """Range-join builds to releases by artifact, comparing only the same or adjacent time bins."""
    period = expr(f"unix_micros(received_at) DIV {MATCH_WINDOW}")
    ci_df = builds.filter("kind = 'CI'").withColumn("period", period)
    candidate_periods = explode(sequence(period - 1, period + 1))
    cd_df = releases.filter("kind = 'CD'").withColumn("period", candidate_periods)
    return (
        ci_df.alias("ci")
        .join(cd_df.alias("cd"), ["artifact_uri", "period"])
        .filter(
            F.abs(micros_between("ci.received_at", "cd.received_at")) <= MATCH_WINDOW
        )
        .selectExpr(
            "ci.event_id AS ci_event_id",
            "cd.event_id AS cd_event_id",
            "artifact_uri",
            "ci.commit_uri",
            "cd.application",
            f"(cd.ended_ms - ci.ended_ms) / {MS_PER_MINUTE} AS lead_minutes",
        )
    )


def _match_new_events(commit: Commit, events: DataFrame) -> None:
    """Append each build-release pair in the batch where its second event arrives.

    Earlier events are stored in a table rather than in stream-stream join state, which would have
    to drop late events to stay bounded and could not handle skew from a hot artifact key.
    """
    table = "live_builds_and_releases"
    existing_df = events.limit(0)
    if commit.store.has_written(table):
        existing_df = commit.store.read(table).filter(
            received_at_range_filter(events, MATCH_WINDOW)
        )
    deduped_df = events.dropDuplicates(["event_id"]).join(
        existing_df, "event_id", "left_anti"
    )
    new_df = commit.append(table, deduped_df)
    pair_dfs = [
        _join_builds_to_releases(new_df, union_all([existing_df, new_df])),
        _join_builds_to_releases(existing_df, new_df),
    ]
    commit.append("live_commit_to_production", union_all(pair_dfs))


COMMIT_TO_PRODUCTION_JOB = StreamJob(
    "commit_to_production",
    ["cicd_events"],
    _match_new_events,
    _select_builds_and_releases,
)


def stream_commit_to_production(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Compute lead times by joining each build to its artifact's successful production releases.

    The two events may arrive in either order, at most two weeks apart.
    """
    store = process_available_data(
        spark, COMMIT_TO_PRODUCTION_JOB, data_dir, store_dir, batches
    )
    return store.read("live_commit_to_production")
