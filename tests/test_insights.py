import random
from collections import defaultdict
from datetime import timedelta
from math import ceil, floor

from shiptally.plans import dashboards, insights
from shiptally.sources import open_store
from shiptally.sources.models import NESTED_MODELS
from tests.support import START, read_rows, rows


def assert_within_rank_error(
    actual: list[tuple], values: dict, quantiles: list[float], error: float
):
    assert {row[0] for row in actual} == values.keys()
    for key, count, *percentiles in actual:
        sorted_values = sorted(values[key])
        assert count == len(sorted_values) and percentiles == sorted(percentiles)
        for quantile, percentile in zip(quantiles, percentiles, strict=True):
            min_rank = max(floor((quantile - error) * count), 1)
            max_rank = min(ceil((quantile + error) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= percentile <= sorted_values[max_rank - 1]
            )


def test_build_duration_percentiles(spark, tiny, export):
    rng = random.Random(3)
    hot_key_builds = [
        {
            "id": str(n),
            "started_at": START,
            "ended_at": START + timedelta(rng.expovariate(99)),
        }
        for n in range(30_000)
    ]
    builds = read_rows(tiny, "cicd_builds") + hot_key_builds
    durations = defaultdict(list)
    for build in builds:
        start = build["started_at"]
        end = build["ended_at"]
        if start and end and end >= start:
            durations[build.get("pipeline_id")].append((end - start).total_seconds())
    actual = rows(
        insights.build_duration_percentiles(spark, export(cicd_builds=builds))
    )
    assert_within_rank_error(actual, durations, [0.5, 0.9, 0.99], error=0.005)


def test_review_wait_percentiles(spark, sample):
    wait_hours = defaultdict(list)
    for pr in read_rows(sample, "vcs_pull_requests"):
        created, reviews = pr["created_at"], filter(None, pr["reviews"] or [])
        review_times = filter(None, (review["submitted_at"] for review in reviews))
        waits = [
            (t - created) / timedelta(hours=1)
            for t in review_times
            if created and t >= created
        ]
        if waits:
            wait_hours[pr["repository_id"]].append(min(waits))
    result = insights.pr_review_wait_percentiles(spark, sample)
    for scope, values in {
        "repository": wait_hours,
        "all": {None: sum(wait_hours.values(), [])},
    }.items():
        scope_rows = rows(result.filter(result.scope == scope).drop("scope"))
        assert_within_rank_error(scope_rows, values, [0.5, 0.9], error=0.01)


def test_review_wait_percentiles_is_empty_without_submitted_reviews(spark, export):
    data_dir = export(
        vcs_pull_requests=[{"id": "p", "created_at": START, "reviews": [None, {}]}]
    )
    assert insights.pr_review_wait_percentiles(spark, data_dir).isEmpty()


def test_reports_match_for_child_tables_and_nested_arrays(spark, export, store_dir):
    steps = [
        {"uid": str(n), "name": "test", "status_category": "Failed"} for n in range(2)
    ]
    reviews = [
        {"uid": str(n), "submitted_at": START + timedelta(hours=n)} for n in (-1, 2, 5)
    ]
    results = [
        {"test_case_id": "t", "status_category": s} for s in ("Success", "Failure")
    ]
    data_dir = export(
        cicd_builds=[{"id": "b", "steps": steps}, {"id": "bare"}],
        vcs_pull_requests=[{"id": "p", "created_at": START, "reviews": reviews}],
        qa_test_executions=[{"id": "x", "results": results}],
        entity_links=[
            {"model": "qa_TestExecutionCommitAssociation", "from_id": "x", "to_id": "c"}
        ],
    )
    store = open_store(spark, store_dir, start_from=data_dir)
    with store.commit() as commit:
        for child_model in NESTED_MODELS:
            commit.replace(child_model, store[child_model])
    for report in (
        insights.build_step_failures,
        insights.pr_review_wait_percentiles,
        insights.flaky_test_cases,
        dashboards.build_health_by_workflow,
    ):
        assert rows(report(spark, store_dir)) == rows(report(spark, data_dir)) != []
