"""Queries that join records with their parent and child records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    struct,
)

from shiptally.operators.frames import align_series, prepare_for_skew_join
from shiptally.operators.relations import (
    filter_links,
    join_parent_columns,
    with_child_list,
    with_parent_struct,
)
from shiptally.sources import Source, open_models

# Matches an issue tracker task key, such as CORE-42.
TASK_KEY_PATTERN = "(?<![A-Z0-9])[A-Z0-9]++-[0-9]+"


def builds_with_ancestors(spark: SparkSession, data: Source) -> DataFrame:
    """Return each build with a nested workflow struct, which contains its organization."""
    models = open_models(spark, data)
    workflows = with_parent_struct(
        models["cicd_Pipeline"].select("id", "name", "organization_id"),
        "organization_id",
        models["cicd_Organization"].select("id", "uid", "source"),
        "organization",
    )
    builds = models["cicd_Build"].selectExpr(
        "id", "status.category AS status_category", "pipeline_id"
    )
    return with_parent_struct(builds, "pipeline_id", workflows, "workflow")


def tasks_with_children(spark: SparkSession, data: Source) -> DataFrame:
    """Return each task with sorted arrays and counts of its direct subtasks and assignees."""
    models = open_models(spark, data)
    tasks = models["tms_Task"]
    assignments = models["tms_TaskAssignment"]
    subtask = struct("id", col("status.category").alias("status_category"))
    nested_tasks = with_child_list(
        tasks.select("id"), tasks, "parent_id", subtask, "subtasks"
    )
    nested_tasks = with_child_list(
        nested_tasks, assignments, "task_id", col("assignee_id"), "assignee_ids"
    )
    return nested_tasks.selectExpr(
        "*",
        "CAST(size(subtasks) AS BIGINT) AS subtask_count",
        "CAST(size(assignee_ids) AS BIGINT) AS assignee_count",
    )


def task_commit_activity(spark: SparkSession, data: Source) -> DataFrame:
    """Return the count and first and last timestamps of the commits that mention each task.

    Matching task keys in commit messages links commits to tasks when no connector provides the link.
    """
    models = open_models(spark, data)
    task_keys = array_distinct(regexp_extract_all("message", lit(TASK_KEY_PATTERN), 0))
    activity = (
        models["vcs_Commit"]
        .select(explode(task_keys).alias("uid"), "created_at")
        .groupBy("uid")
        .agg(
            count("*").alias("commits"),
            F.min("created_at").alias("first_commit_at"),
            F.max("created_at").alias("last_commit_at"),
        )
    )
    tasks = models["tms_Task"].selectExpr("id AS task_id", "uid")
    return tasks.join(prepare_for_skew_join(activity), "uid").drop("uid")


def commit_lineage(spark: SparkSession, data: Source) -> DataFrame:
    """Return every commit-artifact-deployment path whose commit and deployment both exist.

    Each row includes the deployment's application and that application's incident count.
    """
    models = open_models(spark, data)
    impacts = models["ims_IncidentApplicationImpact"].groupBy("application_id")
    applications = align_series(
        ["application_id"],
        models["compute_Application"].selectExpr(
            "id AS application_id", "name AS application_name"
        ),
        impacts.agg(count("incident_id").alias("incidents")),
    )
    deployment_columns = {
        "application_id": "application_id",
        "application_name": "application_name",
        "env_category": "env.category",
        "status_category": "status.category",
        "started_at": "started_at",
        "application_incidents": coalesce("incidents", lit(0)),
    }
    deployments = models["cicd_Deployment"].join(
        prepare_for_skew_join(applications), "application_id", "left"
    )
    artifact_deployments = models["cicd_ArtifactDeployment"].select(
        "artifact_id", "deployment_id"
    )
    return (
        filter_links(models, "cicd_ArtifactCommitAssociation", "commit_id")
        .join(
            join_parent_columns(
                artifact_deployments,
                "deployment_id",
                deployments,
                "inner",
                **deployment_columns
            ),
            "artifact_id",
        )
        .select("commit_id", "artifact_id", "deployment_id", *deployment_columns)
    )
