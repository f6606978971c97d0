"""Tests for the physical plan properties that determine whether a report scales."""

import re

import pytest

from shiptally.plans import (
    dashboards,
    delivery,
    insights,
    maintenance,
    navigation,
    search,
)
from tests.support import enum

REPORTS = [
    getattr(package, name)
    for package in (delivery, insights)
    for name in package.__all__
]
REPORTS += [
    getattr(dashboards, name) for name in dashboards.__all__ if "dashboard" not in name
]
REPORTS += [navigation.builds_with_ancestors, navigation.commit_lineage]


@pytest.fixture
def plan(spark, tiny, capsys):
    """Return a function that gets a report's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_report(report) -> str:
        report(session, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain_report


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    plan, report
):
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan(report))


@pytest.mark.parametrize(
    "report",
    [
        dashboards.task_stage_pivot,
        search.commit_search,
        maintenance.expand_test_executions,
        maintenance.expand_quality_attributes,
    ],
)
def test_narrow_transformations_do_not_shuffle(plan, report):
    assert "Exchange" not in plan(report)


def test_filters_are_pushed_down(plan):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan(dashboards.prs_by_author))
    )
    assert (
        "GreaterThanOrEqual(merged_at" in pushed_filters
        and "EqualTo(model,vcs_User)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("report", "needed"),
    [
        (
            dashboards.build_health_by_workflow,
            "steps:array<struct<status_category:string>>",
        ),
        (
            insights.pr_review_wait_percentiles,
            "reviews:array<struct<submitted_at:timestamp>>",
        ),
    ],
)
def test_unused_nested_fields_are_pruned(plan, report, needed):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan(report)))
    assert needed in read_schemas and "attributes" not in read_schemas


def test_post_json_is_parsed_once_despite_filters(plan):
    assert plan(insights.tool_adoption_weekly).count("parseJson") == 1


def find_unshuffled_scans(node) -> list[str]:
    """Return the schemas of scans whose rows reach the plan root without an exchange."""
    if "Exchange" in node.nodeName():
        return []
    children = [node.children().apply(n) for n in range(node.children().size())]
    scans = [scan for child in children for scan in find_unshuffled_scans(child)]
    return scans if children else [node.schema().catalogString()]
