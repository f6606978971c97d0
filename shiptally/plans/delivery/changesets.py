"""Map each commit to its first deployment in each environment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from shiptally.model import MODELS
from shiptally.model.columns import conform_to_schema
from shiptally.operators.asof import as_of_join
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.operators.relations import join_parent_columns
from shiptally.sources import Models, open_store
from shiptally.sources.scratch import materialize, temporary_steps

CHANGESET_MODEL = MODELS["cicd_DeploymentChangeset"]


def deployment_changesets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the changeset table with the first successful deployment per commit and environment.

    A deployment references commits through its artifacts, and implicitly includes all earlier
    commits in their repositories. `named` is true if it references the commit directly.
    """
    store = open_store(spark, store_dir, start_from=data_dir)
    with temporary_steps(), store.commit() as commit:
        df = find_first_deployments(store).withColumn(
            "id", expr(CHANGESET_MODEL.id_from())
        )
        commit.replace(
            CHANGESET_MODEL.name,
            conform_to_schema(df, CHANGESET_MODEL, keep=df.columns),
        )
    return store.read(CHANGESET_MODEL.name).select(
        df.drop("id", "origin", "refreshed_at").columns
    )


def find_first_deployments(models: Models) -> DataFrame:
    """Return one row per environment and commit deployed to it.

    A commit's first deployment is the earliest one that references it or a later commit. This is
    computed as a running minimum over each repository's commits, newest first, which avoids a
    many-to-many join between commits and deployments.
    """
    commits_df = models["vcs_Commit"].selectExpr(
        "id AS commit_id", "repository_id", "created_at"
    )
    commits_df = commits_df.dropna()
    direct_df = materialize(
        _find_first_direct_deployments(models).join(commits_df, "commit_id")
    )
    cutoffs_df = direct_df.groupBy("env_category", "repository_id").agg(
        F.max("created_at").alias("newest")
    )
    deployed_df = commits_df.join(
        prepare_for_skew_join(cutoffs_df), "repository_id"
    ).filter("created_at <= newest")
    partition_key = struct("env_category", "repository_id").alias("line")
    first_deployments_df = as_of_join(
        deployed_df.select(partition_key, "commit_id", "created_at"),
        direct_df.select(partition_key, "created_at", "first"),
        "line",
        "created_at",
        forward=True,
        prefer=["first"],
    ).selectExpr("line.*", "commit_id", "match.first AS deployment")
    join_keys = ["env_category", "commit_id"]
    return first_deployments_df.join(
        direct_df.select(*join_keys, "first"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "repository_id",
        "deployment.id AS deployment_id",
        "deployment.application_id",
        "deployment.started_at AS deployed_at",
        "first.id <=> deployment.id AS named",
        "deployment.origin",
        "deployment.refreshed_at",
    )


def _find_first_direct_deployments(models: Models) -> DataFrame:
    """Per environment and commit, find the `first` deployment of an artifact linked to it."""
    deployments_df = models["cicd_Deployment"].filter(
        "status.category = 'Success' AND env.category IS NOT NULL AND started_at IS NOT NULL"
    )
    deployment_columns = {
        "env_category": "env.category",
        "first": struct("started_at", "id", "application_id", "origin", "refreshed_at"),
    }
    artifact_deployments_df = models["cicd_ArtifactDeployment"]
    earliest_deployment = F.min("first").alias("first")
    per_artifact_df = (
        join_parent_columns(
            artifact_deployments_df,
            "deployment_id",
            deployments_df,
            "inner",
            **deployment_columns,
        )
        .groupBy("artifact_id", "env_category")
        .agg(earliest_deployment)
    )
    commit_deployments_df = models["cicd_ArtifactCommitAssociation"].join(
        per_artifact_df, "artifact_id"
    )
    return commit_deployments_df.groupBy("env_category", "commit_id").agg(
        earliest_deployment
    )
