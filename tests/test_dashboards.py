from datetime import date

import pytest

from shiptally.functions.times import Days, epoch_ms
from shiptally.plans import dashboards
from shiptally.plans.dashboards.refresh import PUBLISHED_AS_OF_KEY, refresh_dashboards
from shiptally.sources import Commit, Export, Store
from shiptally.sources.layout import MODELS_BY_TABLE
from tests.support import assert_same_rows, at, enum, rows, stopped_at, write_export

MAY = Days(date(2025, 5, 1), date(2025, 6, 1))


@pytest.fixture(scope="module")
def two_teams(spark, tmp_path_factory) -> str:
    """Export one entity per model for teams `a` and `b`, named after the team; `a` ends in May."""
    tables = {"entities": [], "entity_links": [], "tms_tasks": [], "cicd_builds": []}
    models = MODELS_BY_TABLE["entities"]
    link_types = (
        "Assignment ProjectRelationship BoardRelationship ReleaseRelationship".split()
    )
    teams = [("a", "2025-05-20", "In Progress", 2), ("b", "2025-06-20", "Done", 5)]
    for team, end_date, status, points in teams:
        row = {
            "id": team,
            "name": team,
            "source": "Jira",
            "status": enum("Done", status),
        }
        tables["entities"] += [
            row | {"model": model, "ended_at": at(end_date)} for model in models
        ]
        tables["entity_links"] += [
            {"model": f"tms_Task{k}", "from_id": team, "to_id": team}
            for k in link_types
        ]
        tables["tms_tasks"].append(
            row | {"points": points, "epic_id": team, "sprint_id": team}
        )
        tables["cicd_builds"].append(
            row | {"pipeline_id": team, "created_at": at(end_date)}
        )
    tables["entity_links"].append(
        {"model": "tms_TaskProjectRelationship", "from_id": "a", "to_id": "b"}
    )
    return write_export(tmp_path_factory.mktemp("two-teams"), tables)


@pytest.mark.parametrize(
    ("report", "filters", "column", "expected"),
    [
        (dashboards.release_summary, {}, "release_name", ["a", "b"]),
        (dashboards.release_summary, {"board": "b"}, "release_name", ["b"]),
        (dashboards.release_summary, {"board": ""}, "release_name", []),
        (
            dashboards.release_done_by_epic,
            {"released": MAY, "board": []},
            "epic_name",
            ["a"],
        ),
        (dashboards.sprint_velocity, {}, "points", [4, 5]),
        (dashboards.sprint_velocity, {"project": "a"}, "points", [2]),
        (dashboards.sprint_velocity, {"project": "b"}, "points", [2, 5]),
        (dashboards.sprint_points_by_epic, {"ended": MAY}, "sprint_name", ["a"]),
        (dashboards.epics_completion, {}, "epic_name", ["a"]),
        (dashboards.epics_assignments, {"epic_status": None}, "epic_name", ["a", "b"]),
        (dashboards.epics_points_by_status, {"epic_status": ["Done"]}, "points", [5]),
        (dashboards.epics_weekly_activity, {"epic": "b"}, "epic_name", []),
        (dashboards.epic_points_breakdown, {"epic": "b"}, "points", [5, 5, 5]),
        (dashboards.epic_top_assignees, {"top": 1}, "user_name", ["a"]),
        (dashboards.epic_list, {"epic_status": "Done"}, "name", ["b"]),
    ],
)
def test_filters(spark, two_teams, report, filters, column, expected):
    assert [
        value for (value,) in rows(report(spark, two_teams, **filters), column)
    ] == expected


@pytest.mark.parametrize(
    ("filters", "names"),
    [({}, "b"), ({"days": None}, "ab"), ({"days": 60, "workflow": "a"}, "a")],
)
def test_builds_dashboard_filters_apply_to_cards(
    spark, two_teams, store_dir, filters, names
):
    dashboards.builds_dashboard(spark, two_teams, store_dir, **filters)
    store = Store(spark, store_dir)
    assert rows(store.read("builds_by_name"), "label") == [(name,) for name in names]
    assert rows(store.read("builds_by_status"), "value") == [(len(names),)]


def test_epics_are_sorted_by_status_change_desc_nulls_first(spark, sample):
    changes = [
        row.status_changed_at for row in dashboards.epic_list(spark, sample).collect()
    ]
    assert None in changes
    assert changes == [None] * changes.count(None) + sorted(
        filter(None, changes), reverse=True
    )


def test_stage_durations_respect_origin_and_as_of_time(spark, export):
    as_of = at("2025-01-01")

    def make_changelog(*entries: tuple) -> list[dict]:
        return [
            {"status": enum(*stage), "changed_at": epoch_ms(as_of) - age_ms}
            for *stage, age_ms in entries
        ]

    changelog = make_changelog(
        ("Doing", "QA", 10),
        ("Todo", None, 100),
        ("Doing", "QA", 70),
        ("Todo", None, 30),
    )
    tasks = [
        {
            "id": "done",
            "origin": "ours",
            "status": enum("DONE"),
            "status_changelog": changelog,
        },
        {
            "id": "open",
            "origin": "ours",
            "status_changelog": make_changelog(("Doing", "Review", -5)),
        },
        {
            "id": "other",
            "origin": "theirs",
            "status_changelog": make_changelog(("Doing", "Design", 5)),
        },
    ]
    durations = dashboards.task_stage_durations(
        spark, export(tms_tasks=tasks), "ours", as_of
    )
    assert rows(durations, "id", "stage_detail", "duration_ms") == [
        ("done", None, 0),
        ("done", None, 50),
        ("done", "QA", 50),
        ("done", "Review", 0),
        ("open", "Review", -5),
    ]


def test_cumulative_flow_ignores_same_category_transitions_and_fills_date_gaps(
    spark, export
):
    transitions = [
        ("Todo", "New", 1),
        ("InProgress", "Dev", 2),
        ("InProgress", "QA", 3),
        ("Done", "", 5),
    ]
    log = [
        {"status": enum(c, d), "changed_at": epoch_ms(at(f"2025-01-0{n}"))}
        for c, d, n in transitions
    ]
    data = export(tms_tasks=[{"id": "t", "status_changelog": log[::-1]}])
    flow = dashboards.task_cumulative_flow(spark, data)
    assert rows(flow.filter("category = 'InProgress'").drop("category")) == [
        (date(2025, 1, 2), 1, 0, 1),
        (date(2025, 1, 3), 0, 0, 1),
        (date(2025, 1, 4), 0, 0, 1),
        (date(2025, 1, 5), 0, 1, 0),
    ]
    assert rows(flow.groupBy("day").sum("tasks")) == [
        (date(2025, 1, n), 1) for n in range(1, 6)
    ]


def test_all_cards_are_published_and_match_their_reports(spark, tiny, store_dir):
    cards = rows(dashboards.refresh_all_dashboards(spark, tiny, store_dir))
    assert (len(cards), len({card[0] for card in cards})) == (44, 8)
    store = Store(spark, store_dir)
    assert set(store.tables()) == {
        f"{dashboard}.{card}" for dashboard, card, *_ in cards
    }
    for dashboard, card, row_count, _ in cards:
        assert store.read(f"{dashboard}.{card}").count() == row_count
    assert_same_rows(
        store.read("tasks.stage_durations"),
        dashboards.task_stage_durations(spark, tiny),
    )
    assert_same_rows(
        store.read("welcome.builds"),
        dashboards.welcome_totals(spark, tiny).select("builds"),
    )


def test_interrupted_refresh_publishes_nothing_and_resumes_from_failure(
    spark, tiny, store_dir
):
    computed = []

    def make_dashboard(name: str):
        def build_cards(models, as_of, filters):
            computed.append(name)
            return {"days": spark.range(as_of.day)}

        return build_cards

    def refresh(day: str) -> None:
        refresh_dashboards(
            Export(spark, tiny), Store(spark, store_dir), at(day), builders
        )

    def count_published_rows() -> list[int]:
        return [
            Store(spark, store_dir).read(f"{name}.days").count() for name in builders
        ]

    builders = {name: make_dashboard(name) for name in ("early", "late")}
    refresh("2025-07-01")
    with stopped_at(Commit, "replace", lambda table, _: "late" in table):
        refresh("2025-07-02")
    assert count_published_rows() == [1, 1]
    computed.clear()
    refresh("2025-07-02")
    assert (computed, count_published_rows()) == (["late"], [2, 2])
    assert (
        Store(spark, store_dir).mark(PUBLISHED_AS_OF_KEY) == "2025-07-02T00:00:00+00:00"
    )
