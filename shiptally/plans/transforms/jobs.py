"""Jobs that build the derived models. `data_dir` may be an export or the store itself."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiptally.operators.frames import union_all
from shiptally.plans.quality.checks import run_not_null_tests
from shiptally.plans.transforms.materialization import as_table, merge_incrementally
from shiptally.plans.transforms.models import (
    RANKING_NOT_NULL,
    RANKING_TABLE,
    base,
    rank_task_creators,
    deployments_from_builds,
    incidents_from_tasks,
)
from shiptally.session import map_concurrently
from shiptally.sources import open_models, open_store
from shiptally.sources.layout import DEFAULT_AS_OF


def builds_to_deployments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert newly refreshed builds of deploy workflows into the deployments table."""
    store = open_store(spark, store_dir, start_from=data_dir)
    deployments_df = deployments_from_builds(
        base(store, "cicd_Build"), base(store, "cicd_Pipeline")
    )
    merge_incrementally(store, "cicd_Deployment", deployments_df, as_of)
    return store["cicd_Deployment"].selectExpr(
        "id",
        "uid",
        "source",
        "application_id",
        "build_id",
        "env.category AS env_category",
        "status.category AS status_category",
        "started_at",
        "ended_at",
        "origin",
        "refreshed_at",
    )


def tasks_to_incidents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert newly refreshed tasks of type 'Incident' into the incidents table."""
    store = open_store(spark, store_dir, start_from=data_dir)
    merge_incrementally(
        store, "ims_Incident", incidents_from_tasks(base(store, "tms_Task")), as_of
    )
    return store["ims_Incident"].selectExpr(
        "id",
        "uid",
        "source",
        "title",
        "severity.category AS severity_category",
        "priority.category AS priority_category",
        "priority.detail AS priority_detail",
        "status.category AS status_category",
        "created_at",
        "resolved_at",
        "origin",
        "refreshed_at",
    )


def task_creator_ranking(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank task creators by month and overwrite the ranking table."""
    store = open_store(spark, store_dir, start_from=data_dir)
    with store.commit() as commit:
        commit.replace(RANKING_TABLE, rank_task_creators(base(store, "tms_Task")))
    return store.read(RANKING_TABLE)


def task_creator_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the creator ranking's not-null tests and return the failure count for each."""
    ranking_df = rank_task_creators(base(open_models(spark, data_dir), "tms_Task"))
    return run_not_null_tests(ranking_df, RANKING_NOT_NULL)


def transforms_full_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild deployments, incidents and the creator ranking, and replace them atomically.

    The existing tables are fully overwritten, but stay readable until all three replacements are
    complete. Rows are not deduplicated, so ids may repeat. Returns the deployments and incidents,
    each with the id of its source build or task.
    """
    store = open_store(spark, store_dir, start_from=data_dir)
    builds_df = base(store, "cicd_Build")
    workflows_df = base(store, "cicd_Pipeline")
    tasks_df = base(store, "tms_Task")
    derived_dfs = {
        "cicd_Deployment": deployments_from_builds(builds_df, workflows_df),
        "ims_Incident": incidents_from_tasks(tasks_df),
    }
    tables = {
        name: as_table(df, name, as_of, ("source_row_id",))
        for name, df in derived_dfs.items()
    }
    tables[RANKING_TABLE] = rank_task_creators(tasks_df)
    with store.commit() as commit:
        map_concurrently(spark, lambda name: commit.replace(name, tables[name]), tables)

    def read_summary(table: str, label: str, timestamp_column: str) -> DataFrame:
        return store.read(table).selectExpr(
            f"'{label}' AS model",
            "source_row_id",
            "id",
            "status_category",
            f"{timestamp_column} AS happened_at",
            "origin",
        )

    deployments_df = read_summary("cicd_Deployment", "deployment", "started_at")
    return union_all(
        [deployments_df, read_summary("ims_Incident", "incident", "created_at")]
    )
