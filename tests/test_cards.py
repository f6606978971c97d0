"""Test all 44 published cards against hand-computed results for a small team."""

from datetime import date, timedelta

import pytest

from shiptally.functions.times import epoch_ms
from shiptally.plans.dashboards import refresh_all_dashboards
from shiptally.sources import Store
from tests.support import at, enum, links, rows, write_export

DAY_MS = 86_400_000


def june_timestamp(day: int):
    """Return a June 2025 timestamp. June 1 is a Sunday; the cards are as of noon on June 30."""
    return at(f"2025-06-{day:02}")


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_build(day: int, status: str, minutes: int, steps: int) -> dict:
    timestamps = dict.fromkeys(["created_at", "started_at"], june_timestamp(day))
    timestamps["ended_at"] = june_timestamp(day) + timedelta(minutes=minutes)
    outcome = {"status": enum(status), "steps": [{}] * steps}
    return {"id": str(day), "pipeline_id": "CI"} | timestamps | outcome


def task(name: str, task_type: str, points: int | None, *transitions: tuple) -> dict:
    log = [
        {"status": enum(*stage), "changed_at": epoch_ms(june_timestamp(day))}
        for *stage, day in transitions
    ]
    return (
        {
            "id": name,
            "name": name,
            "source": "Jira",
            "origin": "myjirasrc",
            "points": points,
        }
        | {
            "type": enum(task_type, task_type),
            "status": log[-1]["status"],
            "status_changelog": log,
        }
        | {
            "epic_id": "Checkout",
            "sprint_id": "S1",
            "created_at": june_timestamp(transitions[0][-1]),
        }
        | dict.fromkeys(
            ["updated_at", "status_changed_at"], june_timestamp(transitions[-1][-1])
        )
    )


@pytest.fixture(scope="module")
def team(spark, tmp_path_factory) -> str:
    models = {
        "CI": "cicd_Pipeline",
        "api": "vcs_Repository",
        "kim": "vcs_User",
        "Lee": "tms_User",
    }
    models |= {"Checkout": "tms_Epic", "S1": "tms_Sprint", "R1": "tms_Release"}
    common = {
        "source": "Jira",
        "status": enum(None, "In Progress"),
        "ended_at": june_timestamp(20),
    }
    base_pr = {
        "author_id": "kim",
        "repository_id": "api",
        "created_at": june_timestamp(2),
    }
    assignment = links("tms_TaskAssignment", done=["Lee"])[0] | {
        "assigned_at": june_timestamp(9)
    }
    tables = {
        "entities": [
            common | {"id": n, "name": n, "model": model} for n, model in models.items()
        ],
        "entity_links": [
            assignment,
            *links("tms_TaskReleaseRelationship", done=["R1"], open=["R1"]),
        ],
        "cicd_builds": [
            make_build(1, "Success", 10, 3),
            make_build(2, "Failed", 20, 0),
        ],
        "ims_incidents": [{"id": "outage"}],
        "tms_tasks": [
            task("done", "Story", 3, ("Todo", "New", 2), ("Done", "Closed", 16)),
            task("open", "Bug", None, ("Todo", "New", 27)),
        ],
        "vcs_pull_requests": [
            base_pr | {"id": "1", "merged_at": june_timestamp(3), "reviews": [{}, {}]},
            base_pr | {"id": "2", "merged_at": june_timestamp(8)},
            base_pr | {"id": "3"},
        ],
    }
    return write_export(tmp_path_factory.mktemp("team"), tables)


EPICS = [("Checkout", None, "Checkout", "Checkout", "In Progress", None, None)]
DONE_TASK = ("done", "done", "done", june_timestamp(2), "Done", june_timestamp(16))
EXPECTED_CARDS = {
    "welcome.pull_requests": [(3,)],
    "welcome.tasks": [(2,)],
    "welcome.builds": [(2,)],
    "welcome.incidents": [(1,)],
    "builds.by_name": [("CI", 2)],
    "builds.by_status": [("Failed", 1), ("Success", 1)],
    "builds.unsuccessful": [("CI", 1)],
    "builds.reliability": [(0.5,)],
    "builds.avg_minutes": [(15,)],
    "builds.weekly_minutes": [("CI", date(2025, 5, 26), 10), ("CI", june_date(2), 20)],
    "builds.avg_steps": [(2,)],
    "builds.per_week": [(2,)],
    "pull_requests.merged": [(2,)],
    "pull_requests.avg_reviews": [(2,)],
    "pull_requests.cycle_time": [(302_400, "3 days 12 hours")],
    "pull_requests.by_author": [("kim", 2)],
    "pull_requests.by_repository_week": [
        ("api", june_date(1), 1),
        ("api", june_date(8), 1),
    ],
    "tasks.open": [(1,)],
    "tasks.created": [(2,)],
    "tasks.completed": [(1,)],
    "tasks.created_daily": [(june_date(27), 1)],
    "tasks.completed_daily": [(june_date(16), 1)],
    "tasks.stage_durations": [
        (*DONE_TASK, "Done", "Closed", 14.5 * DAY_MS),
        (*DONE_TASK, "Todo", "New", 14 * DAY_MS),
        (
            "open",
            "open",
            "open",
            june_timestamp(27),
            "Todo",
            june_timestamp(27),
            "Todo",
            "New",
            3.5 * DAY_MS,
        ),
    ],
    "tasks.stage_distribution": [
        ("Todo", "New", "2-4", 1),
        ("Todo", "New", "over 12", 1),
    ],
    "epic_detail.completion": [(0.75,)],
    "epic_detail.points_by_status": [("Closed", 3), ("New", 1)],
    "epic_detail.points_by_type": [("Bug", 1), ("Story", 3)],
    "epic_detail.cumulative_points": [(june_date(1), 3), (june_date(22), 4)],
    "epic_detail.cumulative_done_points": [(june_date(15), 3)],
    "epic_detail.developers_weekly": [(june_date(8), 1)],
    "epic_detail.top_assignees": [(1, "Lee", 1)],
    "epic_detail.epics": EPICS,
    "epics_overview.developers_weekly": [("Checkout", june_date(8), 1)],
    "epics_overview.done_points_weekly": [("Checkout", june_date(15), 3)],
    "epics_overview.completion": [("Checkout", 4, 3, 0.75)],
    "epics_overview.points_by_status": [
        ("Checkout", "Closed", 3),
        ("Checkout", "New", 1),
    ],
    "epics_overview.assignments": [("Checkout", "Lee", 1)],
    "epics_overview.epics": EPICS,
    "releases.done": [("R1", june_date(20), 1)],
    "releases.developers": [("R1", june_date(20), 1)],
    "releases.done_by_epic": [("R1", june_date(20), "Checkout", 1)],
    "velocity.points": [("S1", june_date(20), 3, 3)],
    "velocity.developers": [("S1", june_date(20), 1)],
    "velocity.points_by_epic": [("S1", june_date(20), "Checkout", 3)],
}


def test_all_cards_match_hand_computed_rows(spark, team, store_dir):
    refresh_all_dashboards(spark, team, store_dir)
    store = Store(spark, store_dir)
    assert {card: rows(store.read(card)) for card in store.tables()} == EXPECTED_CARDS


def test_filters_apply_to_all_filterable_cards(spark, team):
    no_match_filters = dict.fromkeys(
        ["workflow", "origin", "epic", "board", "project"], "no such"
    )
    published = refresh_all_dashboards(spark, team, **no_match_filters)
    filterable = published.filter(
        "dashboard NOT IN ('welcome', 'pull_requests') AND row_count > 0"
    )
    scalar_cards = ["avg_minutes", "avg_steps", "completion", "per_week", "reliability"]
    unfiltered_cards = [
        "open",
        "created",
        "completed",
        "created_daily",
        "completed_daily",
    ]
    assert {card for (card,) in rows(filterable, "card")} == {
        *scalar_cards,
        *unfiltered_cards,
    }
