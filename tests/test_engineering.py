"""Test the build, author and tool reports against hand-computed results."""

from datetime import date

from shiptally.plans import insights
from tests.support import at, enum, rows
from tests.test_ingest import named


def test_build_recovery_time_spans_first_failure_to_strictly_later_success(
    spark, export
):
    outcomes = [
        ("Failed", 1),
        ("Failed", 2),
        ("Canceled", 3),
        ("Success", 4),
        ("Failed", 4),
    ]
    outcomes += [("Success", 5), ("Failed", 6), ("Failed", 7), ("Failed", None)]
    builds = [
        {"id": str(n), "pipeline_id": "ci", "status": enum(status)}
        | {"ended_at": hour and at(f"2025-01-01T0{hour}:00")}
        for n, (status, hour) in enumerate(outcomes)
    ]
    result = insights.build_recovery_times(spark, export(cicd_builds=builds))
    assert rows(result) == [("ci", 3, 2, 3, at("2025-01-01T06:00"))]


def test_build_step_failures_counts_every_run_and_skips_unnamed_steps(spark, export):
    runs = [
        ("test", "Failed"),
        ("test", "Success"),
        ("test", None),
        ("test", "failed"),
        (None, ""),
    ]
    steps = [{"name": name, "status_category": status} for name, status in runs]
    builds = [{"id": "1", "steps": steps}, {"id": "2", "steps": []}, {"id": "3"}]
    result = insights.build_step_failures(spark, export(cicd_builds=builds))
    assert rows(result) == [(None, "test", 4, 1, 0.25)]


def test_active_authors_uses_30_day_rolling_window(spark, export):
    author_days = [("kim", 1), ("kim", 1), ("lee", 30), ("lee", 31), (None, 15)]
    commits = [
        {"id": str(n), "repository_id": "api", "author_id": author}
        | {"created_at": at(f"2025-01-{day:02}T23:59")}
        for n, (author, day) in enumerate(author_days)
    ]
    entities = [{"model": "vcs_Repository", "id": "api", "parent_id": "acme"}]
    result = insights.active_authors_rolling(
        spark, export(vcs_commits=commits, entities=entities)
    )
    assert rows(result) == [
        ("acme", date(2025, 1, 1), 2, 1),
        ("acme", date(2025, 1, 30), 3, 2),
        ("acme", date(2025, 1, 31), 2, 1),
    ]
