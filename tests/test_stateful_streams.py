"""Tests for streams with stateful windows and timers. The job restarts for each input file."""

from datetime import date, timedelta

import pytest

from shiptally import streaming
from shiptally.sources import Commit, Store
from shiptally.statements import load_statement
from shiptally.streaming import overdue, task_days
from tests.support import (
    START,
    assert_matches_sql,
    enum,
    make_post,
    read_rows,
    rows,
    stopped_at,
    write_export,
)


def task(
    post_id: int, hour: float, uid: str, category: str | None, day: str = "2025-07-01"
) -> dict:
    fields = dict(
        source="t", id=uid, type={}, status=enum(category), points=1, priority=""
    )
    fields |= dict.fromkeys(["created_at", "updated_at"], f"{day}T12:00:00Z")
    variables = {
        f"data_task_{k}": v for k, v in (fields | {"status_changelog": []}).items()
    }
    return make_post(post_id, "tms_task", 60 * hour, **variables)


def tick(post_id: int, hour: float, micros: int = 0) -> dict:
    """Build a non-task post, used to advance the watermark."""
    return make_post(post_id, "other") | {
        "received_at": START + timedelta(0, 3600 * hour, micros)
    }


def test_daily_window_is_emitted_once_and_uncounted_posts_go_to_side_table(land):
    job = task_days.task_days_job()
    first_day = date(2025, 7, 1)
    future_day = date(2030, 1, 1)
    posts = [
        task(1, 1, "a", "Todo"),
        task(2, 2, "a", "Todo"),
        task(3, 24.9, "a", "Done"),
    ]
    store = land(
        job,
        [*posts, task(4, 3, "b", "Todo", str(future_day)), make_post(5, "tms_task")],
    )
    assert rows(store.read(task_days.CLOSED_DAYS_TABLE)) == []
    assert rows(store.read("task_day_posts_quarantine"), "verdict") == [
        ("missing_variable",)
    ]

    store = land(job, [task(6, 25, "c", "Done"), task(7, 25, "d", "Done")])
    assert rows(store.read(task_days.CLOSED_DAYS_TABLE)) == [(first_day, 1, 1)]
    store = land(job, [posts[0], task(8, 30, "a", "Todo"), task(9, 4, "c", "Done")])
    assert rows(store.read(task_days.CLOSED_DAYS_TABLE)) == [(first_day, 1, 1)]
    assert rows(store.read(task_days.UNCOUNTED_TABLE), "id") == [
        ("t|b",),
        ("t|c",),
        ("t|d",),
    ]
    assert rows(task_days.task_day_totals(store)) == [
        (first_day, 1, 3, 0, 1),
        (future_day, 1, 0, 0, 0),
    ]


def test_overdue_stage_is_reported_once_on_timeout_without_new_task_post(land):
    def ingest_and_get_overdue(*posts: dict) -> list[tuple]:
        store = land(overdue.overdue_tasks_job(allowed_hours=10), list(posts))
        return rows(
            store.read(overdue.OVERDUE_TABLE), "id", "post_id", "stage_category"
        )

    initial_posts = [
        task(1, 0, "a", "Todo"),
        task(2, 0, "b", "Todo"),
        task(3, 0, "c", "Done"),
    ]
    initial_posts += [task(4, 5, "a", "Todo"), task(6, 10, "b", None)]
    assert ingest_and_get_overdue(*initial_posts) == []
    assert ingest_and_get_overdue(task(5, 10, "b", "Done"), tick(7, 10, micros=1)) == [
        ("t|a", 1, "Todo")
    ]
    reopen_posts = [task(8, 11, "a", "Done"), task(9, 12, "a", "Todo"), tick(10, 99)]
    expected = [("t|a", 1, "Todo"), ("t|a", 9, "Todo"), ("t|b", 6, None)]
    assert ingest_and_get_overdue(*initial_posts, *reopen_posts) == expected


@pytest.mark.parametrize(
    ("delay", "verdicts", "reports"), [(0, [("out_of_order",)], 0), (180, [], 1)]
)
def test_late_post_is_quarantined_unless_within_watermark_delay(
    land, delay, verdicts, reports
):
    job = overdue.overdue_tasks_job(allowed_hours=10, delay_minutes=delay)
    land(job, [tick(1, 3)])
    store = land(job, [task(2, 1, "a", "Todo"), tick(3, 99)])
    assert rows(store.read("task_stay_posts_quarantine"), "verdict") == verdicts
    assert store.read(overdue.OVERDUE_TABLE).count() == reports


def test_overdue_stream_resumes_after_crash_with_new_export_rows(
    spark, sample, tmp_path, store_dir
):
    posts = sorted(read_rows(sample, "api_posts"), key=lambda row: row["received_at"])
    export_dir = write_export(
        tmp_path / "growing", {"api_posts": posts[: len(posts) * 3 // 4]}
    )
    with stopped_at(Commit, "mark", lambda _, batch_id: batch_id == 1):
        streaming.stream_overdue_tasks(spark, export_dir, store_dir, batches=2)
    assert list(Store(spark, store_dir).state["marks"].values()) == [0]
    write_export(tmp_path / "growing", {"api_posts": posts})
    overdue_df = streaming.stream_overdue_tasks(spark, export_dir, store_dir, batches=2)
    assert (
        assert_matches_sql(overdue_df, load_statement("stream_overdue_tasks"), sample)
        > 0
    )
