"""Store maintenance jobs: load, purge, migrate and backfill."""

from shiptally.plans.maintenance.flattening import (
    backfill_pull_request_columns,
    expand_quality_attributes,
    expand_test_executions,
)
from shiptally.plans.maintenance.lifecycle import load_model_store, purge_origin
from shiptally.plans.maintenance.migrations import migrate_store

__all__ = [
    "backfill_pull_request_columns",
    "expand_quality_attributes",
    "expand_test_executions",
    "load_model_store",
    "migrate_store",
    "purge_origin",
]
