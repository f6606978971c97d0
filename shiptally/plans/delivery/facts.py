"""Fact tables used to compute the delivery metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shiptally.functions.times import MICROS_PER_HOUR, micros_between
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.operators.relations import join_parent_columns
from shiptally.sources import Models


def get_production_deployments(models: Models) -> DataFrame:
    """Return production deployments that have a start time, with a `successful` flag."""
    deployments_df = models["cicd_Deployment"].filter(
        "env.category = 'Prod' AND started_at IS NOT NULL"
    )
    return deployments_df.selectExpr(
        "id",
        "application_id",
        "started_at",
        "status.category = 'Success' AS successful",
    )


def get_incident_impacts(models: Models) -> DataFrame:
    """Return one row per stored incident and impacted application.

    `restore_hours` is null for unresolved incidents.
    """
    hours = micros_between("created_at", "resolved_at") / MICROS_PER_HOUR
    impacts_df = models["ims_IncidentApplicationImpact"].filter(
        "application_id IS NOT NULL"
    )
    return join_parent_columns(
        impacts_df.select("incident_id", "application_id"),
        "incident_id",
        models["ims_Incident"],
        "inner",
        "created_at",
        restore_hours=when(hours >= 0, hours),
    )


def compute_lead_times(models: Models, join_type: str) -> DataFrame:
    """Join each merged pull request to its first successful production deployment.

    Deployments are pre-aggregated per artifact and then per commit, which avoids a many-to-many
    join when an artifact has many commits and many deployments.
    """
    deployments_df = get_production_deployments(models).filter("successful")
    deployment_struct = struct("started_at", "id", "application_id")
    artifact_deployments_df = models["cicd_ArtifactDeployment"]
    per_artifact_df = (
        join_parent_columns(
            artifact_deployments_df,
            "deployment_id",
            deployments_df,
            "inner",
            first=deployment_struct,
        )
        .groupBy("artifact_id")
        .agg(F.min("first").alias("first"))
    )
    per_commit_df = (
        models["cicd_ArtifactCommitAssociation"]
        .join(prepare_for_skew_join(per_artifact_df), "artifact_id")
        .groupBy(col("commit_id").alias("merge_commit_id"))
        .agg(F.min("first").alias("first"))
    )
    merged_prs_df = models["vcs_PullRequest"].filter("merged_at IS NOT NULL")
    return merged_prs_df.join(
        prepare_for_skew_join(per_commit_df), "merge_commit_id", join_type
    ).select(
        col("id").alias("pull_request_id"),
        col("first.id").alias("deployment_id"),
        "first.application_id",
        col("first.started_at").alias("deployed_at"),
        (micros_between("merged_at", "first.started_at") / MICROS_PER_HOUR).alias(
            "lead_hours"
        ),
    )
