"""Derived models, each defined as a function of its source tables.

These support teams whose tools do not track deployments or incidents, and who instead deploy from
a CI workflow and file incidents as tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiptally.functions.json import enum
from shiptally.functions.times import utc_date
from shiptally.operators.ranking import rank_by_count
from shiptally.sources import Models

DEPLOYMENT_SOURCE = "transformed_build"

RANKING_TABLE = "task_creator_ranking"
RANKING_NOT_NULL = ("year", "month", "creator_id", "num_tasks_created", "rank")

# Base projections: the only canonical columns that derived models may read.
BASE_COLUMNS = {
    "cicd_Build": "id uid pipeline_id status started_at ended_at origin refreshed_at",
    "cicd_Pipeline": "id name",
    "tms_Task": "id source uid name description url type priority status creator_id "
    "created_at updated_at origin refreshed_at",
}


def base(models: Models, model_name: str) -> DataFrame:
    return models[model_name].select(*BASE_COLUMNS[model_name].split())


def is_deploy_workflow(name_column: str) -> Column:
    return col(name_column).contains("deploy")


def deployments_from_builds(builds_df: DataFrame, workflows_df: DataFrame) -> DataFrame:
    """Return a deployment for each build of a workflow whose name contains 'deploy'."""
    deploy_workflows_df = workflows_df.filter(is_deploy_workflow("name")).selectExpr(
        "id AS pipeline_id"
    )
    return to_deployments(
        builds_df.join(deploy_workflows_df, "pipeline_id", "left_semi")
    )


def to_deployments(builds_df: DataFrame) -> DataFrame:
    return builds_df.selectExpr(
        f"concat('{DEPLOYMENT_SOURCE}|', uid) AS id",
        f"'{DEPLOYMENT_SOURCE}' AS source",
        "uid",
        "id AS build_id",
        "status",
        "started_at",
        "ended_at",
        "origin",
        "refreshed_at",
        "id AS source_row_id",
    )


def incidents_from_tasks(tasks_df: DataFrame) -> DataFrame:
    """Return an incident for each 'Incident' task, mapping its priority to a 'Custom' enum."""
    custom_priority = enum("'Custom'", "priority")
    return tasks_df.filter("type.detail = 'Incident'").selectExpr(
        "concat(source, '|', uid) AS id",
        "source",
        "uid",
        "name AS title",
        "description",
        "url",
        f"IF(priority IS NULL, NULL, {custom_priority}) AS priority",
        "status",
        "created_at",
        "updated_at",
        "origin",
        "refreshed_at",
        "id AS source_row_id",
    )


def rank_task_creators(tasks_df: DataFrame) -> DataFrame:
    """Rank creators by the number of tasks created in each UTC month; ties share a rank."""
    created_date = utc_date("created_at")
    year = F.year(created_date).alias("year")
    month = F.month(created_date).alias("month")
    counts_df = tasks_df.groupBy(year, month, "creator_id").agg(
        count("*").alias("num_tasks_created")
    )
    return rank_by_count(counts_df, ["year", "month"], "num_tasks_created", "rank")
