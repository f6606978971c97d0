"""Models derived from other models: deployments, incidents and the task creator ranking."""

from shiptally.plans.transforms.jobs import (
    builds_to_deployments,
    task_creator_null_tests,
    task_creator_ranking,
    tasks_to_incidents,
    transforms_full_refresh,
)

__all__ = [
    "builds_to_deployments",
    "task_creator_null_tests",
    "task_creator_ranking",
    "tasks_to_incidents",
    "transforms_full_refresh",
]
