"""Reports for the eight dashboards, and the job that refreshes all their cards."""

from shiptally.plans.dashboards.builds import (
    build_health_by_workflow,
    build_time_weekly,
    builds_dashboard,
)
from shiptally.plans.dashboards.epics import (
    epic_burnup,
    epic_list,
    epic_points_breakdown,
    epic_top_assignees,
    epics_assignments,
    epics_completion,
    epics_points_by_status,
    epics_weekly_activity,
)
from shiptally.plans.dashboards.overview import filter_choices, welcome_totals
from shiptally.plans.dashboards.pull_requests import (
    pr_summary,
    prs_by_author,
    prs_by_repository_week,
)
from shiptally.plans.dashboards.refresh import refresh_all_dashboards
from shiptally.plans.dashboards.releases import release_done_by_epic, release_summary
from shiptally.plans.dashboards.sprints import sprint_points_by_epic, sprint_velocity
from shiptally.plans.dashboards.stages import (
    task_cumulative_flow,
    task_stage_distribution,
    task_stage_durations,
    task_stage_pivot,
)
from shiptally.plans.dashboards.tasks import task_flow_daily, task_summary

__all__ = [
    "build_health_by_workflow",
    "build_time_weekly",
    "builds_dashboard",
    "epic_burnup",
    "epic_list",
    "epic_points_breakdown",
    "epic_top_assignees",
    "epics_assignments",
    "epics_completion",
    "epics_points_by_status",
    "epics_weekly_activity",
    "filter_choices",
    "pr_summary",
    "prs_by_author",
    "prs_by_repository_week",
    "refresh_all_dashboards",
    "release_done_by_epic",
    "release_summary",
    "sprint_points_by_epic",
    "sprint_velocity",
    "task_cumulative_flow",
    "task_flow_daily",
    "task_stage_distribution",
    "task_stage_durations",
    "task_stage_pivot",
    "task_summary",
    "welcome_totals",
]
