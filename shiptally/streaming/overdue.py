"""Stateful detection of tasks that stay in a stage too long, even if no further posts arrive.

Spark keeps a small state with an event-time timeout for each unfinished task. The watermark is
driven by the arrival time of all posts. A task's posts are buffered in its state until the
watermark passes them and are then applied in order, so the output does not depend on batch
boundaries or duplicates.

A post that arrives behind the watermark could contradict an already published report, so it goes
to the journal's quarantine as 'out_of_order'. `delay_minutes` delays the watermark to tolerate
such late posts.
"""

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from shiptally.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from shiptally.operators.frames import union_all
from shiptally.plans.ingest.loading import posted_changes
from shiptally.plans.ingest.validation import validate_posts, valid_posts
from shiptally.sources import Commit
from shiptally.sources.journal import filter_new_rows, write_journal
from shiptally.sources.layout import FEED_SCHEMAS
from shiptally.streaming.runner import StreamJob, process_available_data

JOURNAL_TABLE = "task_stay_posts"
OVERDUE_TABLE = "overdue_tasks"
ALLOWED_HOURS = 312

_TRANSITION_TYPE = "struct<at: long, post_id: long, stage: string, is_open: boolean>"
_STATE_SCHEMA = (
    f"stay {_TRANSITION_TYPE}, is_reported boolean, waiting array<{_TRANSITION_TYPE}>"
)
_FINDING_SCHEMA = (
    "id string, finding string, entered_at long, move_id long, stage string"
)
_MAX_TICK = (2**63 - 1) // 1000


def overdue_tasks_job(
    allowed_hours: int = ALLOWED_HOURS, delay_minutes: int = 0
) -> StreamJob:
    allowed_micros = allowed_hours * MICROS_PER_HOUR
    prepare = partial(
        _detect_overdue_tasks,
        allowed=allowed_micros,
        delay=delay_minutes * MICROS_PER_MINUTE,
    )
    write_batch = partial(_write_findings, allowed=allowed_micros)
    return StreamJob(
        "overdue_tasks", ["api_posts"], write_batch, prepare, keeps_state=True
    )


def stream_overdue_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = 3,
    allowed_hours: int = ALLOWED_HOURS,
    delay_minutes: int = 0,
) -> DataFrame:
    """Emit one report for each visit to an unfinished stage that exceeds `allowed_hours`.

    A visit starts at the first of a task's consecutive posts with the same status. A task that
    re-enters a stage can be reported again. Returns all reports so far.
    """
    job = overdue_tasks_job(allowed_hours, delay_minutes)
    return process_available_data(spark, job, data_dir, store_dir, batches).read(
        OVERDUE_TABLE
    )


def _detect_overdue_tasks(posts: DataFrame, allowed: int, delay: int) -> DataFrame:
    """Return overdue and out-of-order findings, unioned with the raw task posts.

    Spark timeouts have millisecond precision while posts use microseconds, so `tick` encodes each
    microsecond as a millisecond. Tick rows only advance the watermark and are then filtered out.
    Transitions have no tick, so Spark never drops them as late data.
    """
    tick = timestamp_millis(least(unix_micros("received_at"), lit(_MAX_TICK)))
    watermark_df = posts.select(tick.alias("tick")).withWatermark(
        "tick", f"{delay} milliseconds"
    )
    transitions_df = posted_changes(
        valid_posts(posts, ["tms_task"]), "tms_Task"
    ).rows.selectExpr(
        "id",
        "unix_micros(position.at) AS at",
        "position.seq AS post_id",
        "to_json(array(status.category, status.detail)) AS stage",
        "NOT status.category <=> 'Done' AS is_open",
    )
    by_task = union_all(
        [watermark_df.where(unix_millis("tick") > _MAX_TICK), transitions_df]
    ).groupBy("id")
    findings_df = by_task.applyInPandasWithState(
        _make_state_updater(allowed),
        _FINDING_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return union_all([findings_df, posts.where("endpoint = 'tms_task'")])


def _make_state_updater(allowed: int) -> Callable:
    """Build the per-task state update function. It must not reference this package, which may
    not be installed on executors."""
    at_idx, stage_idx, is_open_idx = 0, 2, 3

    def update_state(key, pdf_iter, state):
        watermark = state.getCurrentWatermarkMs()
        findings = []
        visit, is_reported, pending = state.get if state.exists else (None, False, [])
        transitions = set(map(tuple, pending))
        for pdf in pdf_iter:
            for transition in zip(
                *(pdf[c].tolist() for c in ("at", "post_id", "stage", "is_open"))
            ):
                if transition[at_idx] < watermark:
                    findings.append((*key, "out_of_order", *transition[:is_open_idx]))
                else:
                    transitions.add(transition)

        pending = sorted(
            transition for transition in transitions if transition[at_idx] >= watermark
        )
        for transition in [*sorted(transitions.difference(pending)), None]:
            until = transition[at_idx] if transition else watermark
            if (
                visit
                and visit[is_open_idx]
                and not is_reported
                and until > visit[at_idx] + allowed
            ):
                findings.append((*key, "overdue", *visit[:is_open_idx]))
                is_reported = True
            if transition and (not visit or transition[stage_idx] != visit[stage_idx]):
                visit, is_reported = transition, False

        timeouts = [transition[at_idx] for transition in pending[:1]]
        if visit and visit[is_open_idx] and not is_reported:
            timeouts.append(visit[at_idx] + allowed)
        if pending or (visit and visit[is_open_idx]):
            state.update((visit and tuple(visit), is_reported, pending))
        else:
            state.remove()
        if timeouts:
            state.setTimeoutTimestamp(max(1, min(timeouts)))
        if findings:
            columns = ["id", "finding", "entered_at", "move_id", "stage"]
            yield pd.DataFrame(findings, columns=columns, dtype=object)

    return update_state


def _write_findings(commit: Commit, batch: DataFrame, allowed: int) -> None:
    stage_expr = "from_json(stage, 'array<string>')"
    overdue_df = batch.where("finding = 'overdue'").selectExpr(
        "id",
        "move_id AS post_id",
        f"{stage_expr}[0] AS stage_category",
        f"{stage_expr}[1] AS stage_detail",
        "timestamp_micros(entered_at) AS entered_at",
        f"timestamp_micros(entered_at + {allowed}) AS overdue_at",
    )
    commit.append(OVERDUE_TABLE, overdue_df)
    posts = batch.where("endpoint IS NOT NULL").select(*FEED_SCHEMAS["api_posts"])
    late_df = batch.where("finding = 'out_of_order'").selectExpr(
        "move_id AS post_id", "finding"
    )
    new_df = filter_new_rows(commit.store, JOURNAL_TABLE, posts, "post_id").join(
        late_df.distinct(), "post_id", "left"
    )
    validated_df = validate_posts(new_df).withColumn(
        "verdict", coalesce("finding", "verdict")
    )
    write_journal(
        commit,
        JOURNAL_TABLE,
        validated_df.drop("finding", "texts", "variants"),
        ["body", "at_fault"],
    )
