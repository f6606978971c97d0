from statistics import mean, median

import pytest

from shiptally.plans.predictions import build_failure_risk, task_points_estimate
from shiptally.plans.predictions.build_risk import DEFAULT_CUTOFF
from shiptally.sources import Store
from tests.support import START, assert_same_rows, at, enum, read_rows, rows


def is_before_cutoff(row: dict) -> bool:
    return row["created_at"] is not None and row["created_at"] < DEFAULT_CUTOFF


def test_failed_builds_score_higher_risk_on_holdout_set(spark, sample, store_dir):
    scored = rows(build_failure_risk(spark, sample, store_dir), "failed", "risk")
    positives, negatives = (
        [risk for failed, risk in scored if failed == label] for label in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    assert len(scored) > 1000 and auc >= 0.7
    assert all(0 < risk < 1 for _, risk in scored)
    metrics = Store(spark, store_dir).read("build_risk_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tiny, export):
    builds = read_rows(tiny, "cicd_builds")
    flipped_status = {"Success": "Failed", "Failed": "Success"}
    for build in builds:
        if build["status"] and not is_before_cutoff(build):
            build["status"] = enum(flipped_status.get(build["status"]["category"]))
    risks = (
        build_failure_risk(spark, d).drop("failed")
        for d in (tiny, export(cicd_builds=builds))
    )
    assert_same_rows(*risks)


def test_estimates_beat_median_baseline_on_holdout_set(spark, sample, store_dir):
    tasks = read_rows(sample, "tms_tasks")
    train_points = [
        task["points"]
        for task in tasks
        if is_before_cutoff(task) and task["points"] is not None
    ]
    estimates = rows(
        task_points_estimate(spark, sample, store_dir), "points", "estimate"
    )
    labeled = [
        (points, estimate) for points, estimate in estimates if points is not None
    ]
    mae = mean(abs(points - estimate) for points, estimate in labeled)
    assert len(estimates) == len(tasks) - len(train_points) and len(labeled) > 100
    assert mae <= 0.85 * mean(
        abs(points - median(train_points)) for points, _ in labeled
    )
    assert all(0 <= estimate < 100 for _, estimate in estimates)
    metrics = Store(spark, store_dir).read("task_points_quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_holdout_points_do_not_leak_into_estimates(spark, tiny, export):
    tasks = [
        t if is_before_cutoff(t) else t | {"points": 99}
        for t in read_rows(tiny, "tms_tasks")
    ]
    estimates = (
        task_points_estimate(spark, d).drop("points")
        for d in (tiny, export(tms_tasks=tasks))
    )
    assert_same_rows(*estimates)


@pytest.mark.parametrize(
    ("known", "expected"), [([], 1), ([0, 0], 0), ([3, float("nan")], 3)]
)
def test_estimates_with_little_or_no_training_data(spark, export, known, expected):
    tasks = [
        {"id": str(n), "points": p, "created_at": at("2025-01-01")}
        for n, p in enumerate(known)
    ]
    estimates = task_points_estimate(spark, export(tms_tasks=[*tasks, {"id": "blank"}]))
    assert rows(estimates) == [("blank", None, expected)]


def test_risk_defaults_to_one_half_without_training_data(spark, export):
    export_dir = export(
        cicd_builds=[{"id": "b", "created_at": START, "status": enum("Failed")}]
    )
    assert rows(build_failure_risk(spark, export_dir)) == [("b", True, 0.5)]
