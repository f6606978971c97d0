"""Test the delivery metrics against hand-computed results on a small dataset."""

from datetime import date

import pytest

from shiptally.plans import delivery
from shiptally.sources import Store
from tests.support import at, enum, links, rows, write_export

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
LAST_SUNDAY_OF_MAY = date(2025, 5, 25)


def deployment(
    name: str, started: str | None, env="Prod", status="Success", app="shop"
) -> dict:
    attributes = {"env": enum(env), "status": enum(status), "application_id": app}
    return {"id": name, "started_at": started and at(started)} | attributes


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    """Write a delivery history around 2025-06-01, a Sunday that starts both a week and a month."""
    deployments = [
        deployment("staged", "2025-05-31T20:00", env="Staging"),
        deployment("failed", "2025-05-31T23:59:59", status="Failed"),
        deployment("first a", "2025-06-01"),
        deployment("first b", "2025-06-01"),
        deployment("again", "2025-06-03"),
        deployment("never started", None),
        deployment("wrong case", "2025-06-02", env="prod"),
        deployment("nameless", "2025-06-02", app=None),
    ]
    incidents = [
        {
            "id": "early",
            "created_at": at("2025-05-30"),
            "resolved_at": at("2025-05-29"),
        },
        {
            "id": "at once",
            "created_at": at("2025-06-01"),
            "resolved_at": at("2025-06-01"),
        },
        {"id": "later", "created_at": at("2025-06-03T01:30")}
        | {"resolved_at": at("2025-06-03T07:30")},
        {"id": "undated"},
    ]
    pull_requests = [
        {"id": "shipped", "merged_at": at("2025-05-31T12:00"), "merge_commit_id": "c1"},
        {"id": "waiting", "merged_at": at("2025-05-31T12:00"), "merge_commit_id": "c2"},
        {"id": "open", "merge_commit_id": "c1"},
    ]
    deployment_ids = ["staged", "failed", "first b", "first a", "again"]
    artifact_links = links("cicd_ArtifactDeployment", v1=deployment_ids)
    artifact_links += links("cicd_ArtifactCommitAssociation", v1=["c1"], v2=["c2"])
    impacted_apps = dict.fromkeys(
        ["early", "at once", "later", "undated", "unknown"], ["shop"]
    )
    tables = {
        "cicd_deployments": deployments,
        "ims_incidents": incidents,
        "vcs_pull_requests": pull_requests,
        "entity_links": artifact_links
        + links("ims_IncidentApplicationImpact", **impacted_apps),
    }
    return write_export(tmp_path_factory.mktemp("history"), tables)


EXPECTED = {
    "deployment_frequency": [(None, JUNE, 1, 1), ("shop", JUNE, 3, 2)],
    "lead_time_for_changes": [
        ("shipped", "first a", "shop", at("2025-06-01"), 12),
        ("waiting", None, None, None, None),
    ],
    "change_failure_rate": [
        ("shop", LAST_SUNDAY_OF_MAY, 1, 1, 1),
        ("shop", JUNE, 3, 2, 2 / 3),
    ],
    "time_to_restore": [("shop", 4, 2, 3, 6)],
    "delivery_scorecard": [
        ("shop", MAY, 1, 0, 1, 1, None, None),
        ("shop", JUNE, 3, 3, 2, 2 / 3, 3, 12),
    ],
    "incident_suspect_deployment": [
        ("at once", "shop", "first b", 0),
        ("early", "shop", None, None),
        ("later", "shop", "again", 90),
        ("undated", "shop", None, None),
    ],
    "environment_promotion_times": [("shop", "Staging", "Prod", 1, 4)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_metric_matches_expected_rows(spark, history, name):
    assert rows(getattr(delivery, name)(spark, history)) == EXPECTED[name]


def test_commit_maps_to_first_deployment_of_same_or_later_commit(
    spark, export, store_dir
):
    commit_days = {"c1": 1, "c2": 2, "twin": 2, "c3": 3, "c4": 4}
    commits = [
        {"id": commit_id, "repository_id": "api", "created_at": at(f"2025-05-0{day}")}
        for commit_id, day in commit_days.items()
    ]
    commits += [
        commits[0] | {"id": "elsewhere", "repository_id": "web"},
        {"id": "undated"},
    ]
    data_dir = export(
        vcs_commits=commits,
        cicd_deployments=[
            deployment("failed", "2025-06-01", status="Failed"),
            deployment("early", "2025-06-02"),
            deployment("late", "2025-06-03"),
            deployment("rollback", "2025-06-04"),
            deployment("staged", "2025-06-05", env="Staging"),
        ],
        entity_links=links(
            "cicd_ArtifactCommitAssociation", v1=["c1"], v2=["c2"], v3=["c3"]
        )
        + links("cicd_ArtifactDeployment", v1=["rollback", "staged"], v2=["early"])
        + links("cicd_ArtifactDeployment", v3=["failed", "late"]),
    )
    for _ in range(2):
        changesets = delivery.deployment_changesets(spark, data_dir, store_dir)
    assert rows(changesets, "env_category", "commit_id", "deployment_id", "named") == [
        ("Prod", "c1", "early", False),
        ("Prod", "c2", "early", True),
        ("Prod", "c3", "late", True),
        ("Prod", "twin", "early", False),
        ("Staging", "c1", "staged", True),
    ]
    assert rows(Store(spark, store_dir)["cicd_DeploymentChangeset"], "id")[0] == (
        "early|c1",
    )


def test_release_bug_scorecard_counts_first_releases_and_skips_planned_ones(
    spark, export
):
    bug = {"type": enum("Bug", "Bug")}
    done = {"status": enum("Done")}
    tasks = [
        {"id": "story", "created_at": at("2025-05-30")},
        bug | done | {"id": "fixed", "created_at": at("2025-06-02")},
        bug | {"id": "open", "created_at": at("2025-04-30")},
    ]
    tasks[1]["status_changed_at"] = at("2025-06-02T05:00")
    dates = {
        "r1": "2025-05-31",
        "r2": "2025-06-01",
        "r3": "2025-06-30T12:00",
        "r4": "2025-07-01",
    }
    data_dir = export(
        tms_tasks=tasks,
        entities=[
            {"model": "tms_Release", "id": r, "ended_at": at(t)}
            for r, t in dates.items()
        ],
        entity_links=links("tms_TaskProjectRelationship", story=["P", None])
        + links("tms_TaskProjectRelationship", fixed=["P"], open=["P"])
        + links(
            "tms_TaskReleaseRelationship", story=["r1", "r2", "r3", "r4"], fixed=["r2"]
        ),
    )
    assert rows(delivery.release_bug_scorecard(spark, data_dir)) == [
        ("P", date(2025, 4, 1), 0, 1, None, None, None),
        ("P", MAY, 1, 0, 0, 24, None),
        ("P", JUNE, 2, 1, 0.5, None, 5),
    ]
