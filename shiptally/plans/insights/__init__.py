"""Reports beyond the dashboards: percentiles, flaky tests, custom metrics, surveys and tools."""

from shiptally.plans.insights.engineering import (
    active_authors_rolling,
    build_duration_percentiles,
    build_recovery_times,
    build_step_failures,
    flaky_test_cases,
    pr_review_wait_percentiles,
)
from shiptally.plans.insights.posted import (
    metric_series_by_tag,
    survey_results,
    tool_adoption_weekly,
    tool_impact_on_pull_requests,
)

__all__ = [
    "active_authors_rolling",
    "build_duration_percentiles",
    "build_recovery_times",
    "build_step_failures",
    "flaky_test_cases",
    "metric_series_by_tag",
    "pr_review_wait_percentiles",
    "survey_results",
    "tool_adoption_weekly",
    "tool_impact_on_pull_requests",
]
