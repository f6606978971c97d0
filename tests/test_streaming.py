from datetime import timedelta

import pytest

from shiptally import streaming
from shiptally.plans.ingest.endpoints import POSTED_MODELS
from shiptally.sources import Export, Store
from shiptally.sources.files import HadoopFolder
from shiptally.sources.journal import received_at_range_filter
from shiptally.statements import load_statement
from shiptally.streaming.events import BUILD_TIME_WEEKLY_JOB, COMMIT_TO_PRODUCTION_JOB
from shiptally.streaming.runner import apply_batch_once
from shiptally.streaming.tables import ALL_POSTS_JOB, task_stages_job
from tests.support import (
    START,
    assert_matches_sql,
    enum,
    make_post,
    rows,
    stopped_at,
)

# Tested separately: stream_overdue_tasks needs ordered posts; sync_landed_files reads no export.
ORDER_INDEPENDENT_JOBS = sorted(
    {*streaming.__all__} - {"stream_overdue_tasks", "sync_landed_files"}
)


def test_batch_replay_is_idempotent(spark, tiny, store_dir):
    store = Store(spark, store_dir)
    batch_df = COMMIT_TO_PRODUCTION_JOB.prepare(
        Export(spark, tiny).table("cicd_events")
    )
    for _ in range(2):
        apply_batch_once(store, COMMIT_TO_PRODUCTION_JOB, batch_df, 0)
    assert Store(spark, store_dir).version == 1


def test_late_post_does_not_restore_stages_of_cleared_changelog(land):
    def ingest_and_get_stages(post_id: int, changelog) -> list[tuple]:
        fields = dict(source="t", id="1", type={}, status={}, points=1, priority="")
        fields |= dict.fromkeys(["created_at", "updated_at"], "2025-07-01T00:00:00Z")
        variables = {
            f"data_task_{k}": v
            for k, v in (fields | {"status_changelog": changelog}).items()
        }
        store = land(
            task_stages_job(START), [make_post(post_id, "tms_task", **variables)]
        )
        return rows(
            store.read("live_task_stages").filter("visits > 0"),
            "stage_category",
            "visits",
        )

    status_changes = [
        {"status": enum("Todo"), "changedAt": 1},
        {"status": enum("Done"), "changedAt": "2"},
    ]
    assert (
        ingest_and_get_stages(2, status_changes)
        == ingest_and_get_stages(2, status_changes)
        == [("Todo", 1)]
    )
    assert (
        ingest_and_get_stages(3, "not an array")
        == ingest_and_get_stages(1, status_changes)
        == []
    )


def test_duplicate_events_count_once_and_late_events_are_not_dropped(land):
    end_ms = int(START.timestamp() * 1000)
    event = {"event_id": 1, "received_at": START, "kind": "CI", "run_uri": "s://a/b/c"}
    event |= {"run_start_ms": end_ms - 120_000, "run_end_ms": end_ms}
    land(
        BUILD_TIME_WEEKLY_JOB,
        [event, event | {"event_id": 3, "received_at": START + timedelta(400)}],
    )
    store = land(
        BUILD_TIME_WEEKLY_JOB, [event, event | {"event_id": 2, "run_start_ms": end_ms}]
    )
    weekly_stats = rows(
        store.read("live_build_time_weekly"), "runs", "avg_minutes", "late_events"
    )
    assert weekly_stats == [(2, 1.0, 1)]


def test_hot_artifact_key_is_joined_within_two_weeks_across_batches(land):
    def make_events(kind: str, days: range) -> list[dict]:
        base_event = {
            "kind": kind,
            "artifact_uri": "s://a/b/c",
            "deploy_uri": "s://shop/Prod/1",
        }
        base_event["deploy_status"] = "Success"
        return [
            base_event
            | {
                "event_id": 2 * day + (kind == "CD"),
                "received_at": START + timedelta(day),
            }
            for day in days
        ]

    build_days = range(0, 365, 2)
    release_days = range(0, 365, 7)
    land(
        COMMIT_TO_PRODUCTION_JOB,
        make_events("CI", build_days[::2]) + make_events("CD", release_days),
    )
    pairs = land(COMMIT_TO_PRODUCTION_JOB, make_events("CI", build_days)).read(
        "live_commit_to_production"
    )
    expected = [
        (2 * b, 2 * r + 1) for b in build_days for r in release_days if abs(b - r) <= 14
    ]
    assert rows(pairs, "ci_event_id", "cd_event_id") == expected


def test_single_late_row_does_not_force_full_history_scan(spark):
    history_df = spark.range(3000).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS received_at"
    )
    range_filter = received_at_range_filter(
        history_df.filter("id IN (3, 2998)"), margin_micros=86_400_000_000
    )
    assert rows(history_df.filter(range_filter), "id") == [
        (2,),
        (3,),
        (4,),
        (2997,),
        (2998,),
        (2999,),
    ]
    sparse_df = history_df.filter("id % 20 = 0")
    assert sparse_df.filter(received_at_range_filter(sparse_df)).count() == 150


def test_all_endpoints_can_be_loaded_as_a_stream(land):
    store = land(
        ALL_POSTS_JOB,
        [make_post(1, "compute_application", uid="shop", name="Shop", platform="k8s")],
    )
    assert rows(store.read_together(POSTED_MODELS, {"id": "string"})) == [
        ("shop", "compute_Application")
    ]


def test_late_deletes_and_writes_are_applied_in_event_time_order(land):
    def make_application_post(post_id: int, uid: str, origin: str) -> dict:
        return make_post(
            post_id,
            "compute_application",
            uid=uid,
            name="",
            platform="",
            data_origin=origin,
        )

    def ingest_and_get_state(*posts: dict) -> list[tuple]:
        store = land(ALL_POSTS_JOB, list(posts))
        delete_counts = rows(store.read("live_posts_deletes"), "rows_removed")
        return [*rows(store["compute_Application"], "id"), *delete_counts]

    ingest_and_get_state(
        make_application_post(1, "gone", "x"),
        make_application_post(2, "moved", "x"),
        make_application_post(9, "new", "x"),
    )
    assert ingest_and_get_state(
        make_post(5, "delete_compute_application", data_origin="x")
    ) == [("new",), (2,)]
    late_posts = make_application_post(3, "void", "x"), make_application_post(
        4, "moved", "y"
    )
    assert ingest_and_get_state(*late_posts) == [("moved",), ("new",), (2,)]


def test_export_is_streamed_exactly_once_without_copying(
    spark, tiny, tmp_path, store_dir
):
    with stopped_at(HadoopFolder, "create", lambda name, _: name.endswith("1.json")):
        streaming.stream_build_time_weekly(spark, tiny, store_dir, batches=2)
    for _ in range(2):
        weekly_df = streaming.stream_build_time_weekly(
            spark, tiny, store_dir, batches=2
        )
        assert Store(spark, store_dir).version == 3
    assert_matches_sql(weekly_df, load_statement("stream_build_time_weekly"), tiny)
    parquet_dirs = {
        file.relative_to(store_dir).parts[0]
        for file in tmp_path.glob("store/**/*.parquet")
    }
    assert parquet_dirs == {"data"}
