"""Queries that traverse foreign key relationships between models."""

from shiptally.plans.navigation.catalog_reads import nested_reads_by_catalog
from shiptally.plans.navigation.nesting import (
    builds_with_ancestors,
    commit_lineage,
    task_commit_activity,
    tasks_with_children,
)
from shiptally.plans.navigation.task_graph import (
    task_blockers,
    task_deadlocks,
    task_hierarchy,
    task_subtree_points,
)

__all__ = [
    "builds_with_ancestors",
    "commit_lineage",
    "nested_reads_by_catalog",
    "task_blockers",
    "task_commit_activity",
    "task_deadlocks",
    "task_hierarchy",
    "task_subtree_points",
    "tasks_with_children",
]
