"""The four DORA metrics: deployment frequency, lead time, change failure rate, time to restore."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    expr,
    lag,
    try_divide,
)

from shiptally.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    month_of,
    utc_date,
    week_of,
)
from shiptally.operators.asof import as_of_join
from shiptally.operators.frames import union_all
from shiptally.operators.relations import join_parent_columns
from shiptally.plans.delivery.facts import (
    get_incident_impacts,
    compute_lead_times,
    get_production_deployments,
)
from shiptally.sources import Models, Source, open_models


def deployment_frequency(spark: SparkSession, data: Source) -> DataFrame:
    """Count successful production deployments and distinct deploy days per application and week."""
    return (
        get_production_deployments(open_models(spark, data))
        .filter("successful")
        .withColumn("weekday", dayofweek(utc_date("started_at")))
        .groupBy("application_id", week_of("started_at").alias("week"))
        .agg(
            count("*").alias("deployments"),
            expr("bit_count(bit_or(shiftleft(1, weekday)))")
            .cast("bigint")
            .alias("deploy_days"),
        )
    )


def lead_time_for_changes(spark: SparkSession, data: Source) -> DataFrame:
    """Return hours from each merge to its first successful production deployment, null if none."""
    return compute_lead_times(open_models(spark, data), "left")


def change_failure_rate(spark: SparkSession, data: Source) -> DataFrame:
    """Return incidents per production deployment (any status), by application and week."""
    events_df = _union_deployments_and_incidents(
        open_models(spark, data), week_of, "week"
    )
    return events_df.groupBy("application_id", "week").agg(*_build_failure_aggregates())


def time_to_restore(spark: SparkSession, data: Source) -> DataFrame:
    """Return the mean and maximum incident resolution time per impacted application."""
    return (
        get_incident_impacts(open_models(spark, data))
        .groupBy("application_id")
        .agg(
            count("*").alias("incidents"),
            count("restore_hours").alias("resolved"),
            avg("restore_hours").alias("avg_hours"),
            F.max("restore_hours").alias("max_hours"),
        )
    )


def delivery_scorecard(spark: SparkSession, data: Source) -> DataFrame:
    """Return the four DORA metrics per application and month.

    A change is attributed to the month it was deployed.
    """
    models = open_models(spark, data)
    lead_times_df = compute_lead_times(models, "inner").select(
        "application_id", month_of("deployed_at").alias("month"), "lead_hours"
    )
    deployment_count, incident_count, failure_rate = _build_failure_aggregates()
    return (
        union_all(
            [_union_deployments_and_incidents(models, month_of, "month"), lead_times_df]
        )
        .filter("application_id IS NOT NULL")
        .groupBy("application_id", "month")
        .agg(
            deployment_count,
            count_if("successful").alias("successful"),
            incident_count,
            failure_rate,
            avg("restore_hours").alias("restore_hours"),
            avg("lead_hours").alias("lead_hours"),
        )
    )


def _union_deployments_and_incidents(
    models: Models, to_period: Callable[[str], Column], period_column: str
) -> DataFrame:
    deployments_df = get_production_deployments(models).withColumn(
        period_column, to_period("started_at")
    )
    incidents_df = get_incident_impacts(models).withColumn(
        period_column, to_period("created_at")
    )
    return union_all([deployments_df, incidents_df]).dropna(
        subset=["application_id", period_column]
    )


def _build_failure_aggregates() -> list[Column]:
    deployment_count = count("started_at")
    incident_count = count("created_at")
    failure_rate = try_divide(incident_count, deployment_count).alias("failure_rate")
    return [
        deployment_count.alias("deployments"),
        incident_count.alias("incidents"),
        failure_rate,
    ]


def incident_suspect_deployment(spark: SparkSession, data: Source) -> DataFrame:
    """Return the latest preceding production deployment per incident and impacted application."""
    models = open_models(spark, data)
    deployments_df = get_production_deployments(models).selectExpr(
        "application_id", "started_at AS created_at", "id"
    )
    return as_of_join(
        get_incident_impacts(models), deployments_df, "application_id", "created_at"
    ).select(
        "incident_id",
        "application_id",
        col("match.id").alias("deployment_id"),
        (micros_between("match.created_at", "created_at") / MICROS_PER_MINUTE).alias(
            "minutes_since"
        ),
    )


def environment_promotion_times(spark: SparkSession, data: Source) -> DataFrame:
    """Return the mean hours between an artifact's first deployments to consecutive environments."""
    models = open_models(spark, data)
    artifact_deployments_df = join_parent_columns(
        models["cicd_ArtifactDeployment"].select("artifact_id", "deployment_id"),
        "deployment_id",
        models["cicd_Deployment"].filter("status.category = 'Success'"),
        "inner",
        "application_id",
        "started_at",
        to_env="env.category",
    )
    promotion_window = Window.partitionBy("artifact_id", "application_id").orderBy(
        "arrived_at", "to_env"
    )
    hours = (
        micros_between(lag("arrived_at").over(promotion_window), "arrived_at")
        / MICROS_PER_HOUR
    )
    return (
        artifact_deployments_df.dropna()
        .groupBy("artifact_id", "application_id", "to_env")
        .agg(F.min("started_at").alias("arrived_at"))
        .withColumns({"from_env": lag("to_env").over(promotion_window), "hours": hours})
        .filter("from_env IS NOT NULL")
        .groupBy("application_id", "from_env", "to_env")
        .agg(count("*").alias("promotions"), avg("hours").alias("avg_hours"))
    )
