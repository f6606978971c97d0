"""Sync, convert, transform and publish.

Each step checkpoints its own progress and detects new data independently. An interrupted run is
therefore resumed by the next one, and a run with no new input leaves all models unchanged.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiptally.functions.text import differs
from shiptally.operators.frames import union_all
from shiptally.plans.dashboards.refresh import DashboardFilters, refresh_dashboards
from shiptally.plans.sync import canonical, ci_runs, code_host, pager, tracker
from shiptally.plans.sync.conversion import (
    run_conversions,
    read_converted_records,
    build_converted_rows,
    get_stream_kinds,
)
from shiptally.plans.sync.modes import sync_streams
from shiptally.plans.transforms import models as derived
from shiptally.plans.transforms.materialization import reconcile
from shiptally.session import map_concurrently
from shiptally.sources import Export, Store, open_store
from shiptally.sources.layout import DEFAULT_AS_OF
from shiptally.sources.scratch import temporary_steps

TRANSFORMED_KEY = "refresh/transformed"

CONVERSIONS_BY_FEED = {
    "sync_lines": code_host.CONVERSIONS,
    "connector_lines": (
        *tracker.CONVERSIONS,
        *ci_runs.CONVERSIONS,
        *pager.CONVERSIONS,
        *canonical.CONVERSIONS,
    ),
}
CONVERSIONS = [
    conversion
    for feed_conversions in CONVERSIONS_BY_FEED.values()
    for conversion in feed_conversions
]

# The models included in the job's output, mapped to their event time columns.
REPORTED_TIME_COLUMNS = {
    "tms_Task": "created_at",
    "ims_Incident": "created_at",
    "cicd_Build": "created_at",
    "cicd_Deployment": "started_at",
    "vcs_PullRequest": "updated_at",
}


def refresh_sources_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    connections: Sequence[str] = (),
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync all connections into one store, run the transforms on it, and publish all dashboards.

    If `connections` is given, input from other connections is deferred until a run includes them.
    Returns the store's tasks, incidents, builds, deployments and pull requests, excluding those
    whose source `uid` is an empty string.
    """
    export = Export(spark, data_dir)
    store = open_store(spark, store_dir)
    code_host.upsert_repository_owners(store, export)
    for feed, conversions in CONVERSIONS_BY_FEED.items():
        sync_streams(
            store, export.spread(feed), get_stream_kinds(conversions), connections
        )
    run_conversions(store, CONVERSIONS)
    _transform(store, as_of)
    refresh_dashboards(store, store, as_of, filters=DashboardFilters(origin=None))
    return union_all(
        store[model]
        .filter(differs("uid", ""))
        .selectExpr(
            f"'{model}' AS model", "id", f"{time_column} AS happened_at", "origin"
        )
        for model, time_column in REPORTED_TIME_COLUMNS.items()
    )


def _transform(store: Store, as_of: datetime) -> None:
    """Update derived deployments, incidents and rankings if any conversion checkpoint has changed.

    A build is classified as a deployment using the workflow name from its own connection.
    """
    checkpoints = {
        conversion.name: store.mark(conversion.mark) for conversion in CONVERSIONS
    }
    if checkpoints == store.mark(TRANSFORMED_KEY):
        return
    deploy_runs = read_converted_records(store, ci_runs.BUILD_CONVERSION).filter(
        derived.is_deploy_workflow("workflow_name")
    )
    deploy_builds = derived.base(store, "cicd_Build").join(
        deploy_runs.select("unit.id"), "id", "left_semi"
    )
    tasks = derived.base(store, "tms_Task")
    task_incidents = derived.incidents_from_tasks(tasks)
    pager_incidents = build_converted_rows(
        store, pager.INCIDENT_CONVERSION, "ims_Incident"
    )
    with temporary_steps(), store.commit() as commit:
        steps = [
            partial(
                reconcile,
                commit,
                "cicd_Deployment",
                derived.to_deployments(deploy_builds),
                as_of,
            ),
            partial(
                reconcile,
                commit,
                "ims_Incident",
                task_incidents,
                as_of,
                pager_incidents,
            ),
            partial(
                commit.replace, derived.RANKING_TABLE, derived.rank_task_creators(tasks)
            ),
        ]
        map_concurrently(store.spark, lambda step: step(), steps)
        commit.mark(TRANSFORMED_KEY, checkpoints)
