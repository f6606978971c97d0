"""Ingestion of source connector output into stream tables and canonical models."""

from shiptally.plans.sync.jobs import (
    snapshot_diff,
    sync_all_streams,
    sync_append_commits,
    sync_ci_runs_to_builds,
    sync_collaborators_to_users,
    sync_convert_all_sources,
    sync_dedup_pull_requests,
    sync_overwrite_branches,
    sync_owned_repositories,
    sync_pager_to_incidents,
    sync_route_records,
    sync_scope_and_cutoff,
    sync_snapshot_repositories,
    sync_tracker_to_tasks,
)

__all__ = [
    "snapshot_diff",
    "sync_all_streams",
    "sync_append_commits",
    "sync_ci_runs_to_builds",
    "sync_collaborators_to_users",
    "sync_convert_all_sources",
    "sync_dedup_pull_requests",
    "sync_overwrite_branches",
    "sync_owned_repositories",
    "sync_pager_to_incidents",
    "sync_route_records",
    "sync_scope_and_cutoff",
    "sync_snapshot_repositories",
    "sync_tracker_to_tasks",
]
