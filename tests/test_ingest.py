import pytest

from shiptally.plans import ingest
from shiptally.plans.dashboards import pr_summary
from shiptally.plans.ingest.endpoints import (
    ENDPOINTS,
    POSTED_MODELS,
    get_delete_endpoint,
)
from shiptally.plans.ingest.events import CD, CI
from shiptally.plans.quality import orphan_references
from shiptally.sources import Store
from tests.support import START, at, enum, make_post, rows

NOON = "2025-06-20T12:00:00Z"


def named(prefix: str, **fields: str) -> dict:
    return {f"data_{prefix}_{field}": value for field, value in fields.items()}


RUN = named("run", source="ci", organization="acme", pipeline="main", id="7")
ARTIFACT = named(
    "artifact", source="hub", organization="acme", repository="images", id="v1"
)
COMMIT = named("commit", source="git", organization="acme", repository="api", sha="abc")
DEPLOY = named("deploy", source="cd", id="9")
SEAT = named("user", source="git", uid="kim") | named("org", source="git", uid="acme")


def make_task_post(post_id: int, task_id: str, origin: str | None) -> dict:
    fields = named(
        "task", source="t", id=task_id, priority="", created_at=NOON, updated_at=NOON
    )
    fields |= named("task", type={}, status=enum("Todo"), points=1, status_changelog=[])
    return make_post(post_id, "tms_task", data_origin=origin, **fields)


def test_endpoints_and_delete_endpoints_are_declared():
    assert (len(ENDPOINTS), len(POSTED_MODELS)) == (28, 29)
    assert (
        get_delete_endpoint("vcs_PullRequestReview") == "delete_vcs_pull_request_review"
    )


EVENT = {
    "received_at": START,
    "origin": "script",
    "run_uri": "host://acme/api/1",
    "commit_uri": "host://acme/api/abc",
    "artifact_uri": "host://acme/api/v1",
    "deploy_uri": "host://shop/prod/9",
    "pull_request_number": 4,
    "run_status": "Success",
    "run_status_details": "cached",
    "run_start_ms": 1000,
    "run_end_ms": 2000,
    "deploy_end_ms": 4000,
}


@pytest.mark.parametrize(
    ("kind", "job"), [(CI, ingest.ingest_ci_events), (CD, ingest.ingest_cd_events)]
)
def test_event_ingestion_is_idempotent_and_writes_one_row_per_model(
    spark, export, store_dir, kind, job
):
    event = EVENT | {"event_id": 1, "kind": kind.kind}
    data_dir = export(
        cicd_events=[event, event, event | {"event_id": 2, "run_uri": "host://acme//1"}]
    )
    for _ in range(2):
        assert rows(job(spark, data_dir, store_dir), "model", "events") == [
            (m, 1) for m in sorted(kind.models)
        ]
    store = Store(spark, store_dir)
    assert set(
        rows(store.read_together(kind.models, {"origin": "string"}), "origin")
    ) == {("script",)}
    builds = rows(
        store["cicd_Build"],
        "status",
        "unix_millis(started_at)",
        "unix_millis(ended_at)",
    )
    assert builds == [(enum("Success", "cached"), 1000, 2000)]
    deployments = rows(
        store["cicd_Deployment"], "application_id", "build_id", "unix_millis(ended_at)"
    )
    assert deployments == ([("shop", "host|acme|api|1", 4000)] if kind is CD else [])
    quarantine = store.read(f"{kind.kind.lower()}_events_quarantine")
    assert rows(quarantine, "event_id", "verdict") == [(2, "malformed_run_uri")]
