"""Distributions and trends of builds, reviews, authors and tests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnull,
    lead,
    least,
    percentile_approx,
    when,
)

from shiptally.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from shiptally.operators.asof import as_of_join
from shiptally.operators.relations import join_embedded_children, join_parent_columns
from shiptally.sources import Source, open_models

# Approximate percentiles use bounded memory, with a relative rank error of 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _compute_percentiles(
    df: DataFrame, value_col: str, count_alias: str, *percentiles: int
) -> DataFrame:
    """Compute the row count and approximate percentiles of `value_col`, grouped by all other columns."""
    group_cols = df.drop(value_col).columns
    approx_percentiles = percentile_approx(
        value_col, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias(count_alias), approx_percentiles.alias("found"))
        .selectExpr(
            *group_cols,
            count_alias,
            *(f"found[{i}] AS p{p}_{value_col}" for i, p in enumerate(percentiles)),
        )
    )


def build_duration_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations per workflow, for builds with valid timestamps."""
    builds = open_models(spark, data)["cicd_Build"].filter("ended_at >= started_at")
    seconds = (micros_between("started_at", "ended_at") / MICROS_PER_SECOND).alias(
        "seconds"
    )
    return _compute_percentiles(
        builds.select("pipeline_id", seconds), "seconds", "builds", 50, 90, 99
    )


def build_recovery_times(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the number of breakages and the time to recovery per workflow.

    A breakage lasts from the end of a failed build to the end of the next successful one, and
    includes all failures in between. The start of an unresolved breakage is given in `broken_since`.
    """
    builds = open_models(spark, data)["cicd_Build"].dropna(
        subset=["pipeline_id", "ended_at"]
    )
    failures, successes = (
        builds.filter(col("status.category") == status).select(
            "pipeline_id", "ended_at"
        )
        for status in ("Failed", "Success")
    )
    recovery_hours = micros_between("broke_at", "fixed_at") / MICROS_PER_HOUR
    return (
        as_of_join(
            failures, successes, "pipeline_id", "ended_at", forward=True, strict=True
        )
        .groupBy("pipeline_id", col("match.ended_at").alias("fixed_at"))
        .agg(F.min("ended_at").alias("broke_at"))
        .groupBy("pipeline_id")
        .agg(
            count("*").alias("breakages"),
            avg(recovery_hours).alias("avg_hours"),
            F.max(recovery_hours).alias("max_hours"),
            F.max(when(isnull("fixed_at"), col("broke_at"))).alias("broken_since"),
        )
    )


def build_step_failures(spark: SparkSession, data: Source) -> DataFrame:
    """Count runs and failures per workflow step, to find where builds break."""
    models = open_models(spark, data)
    is_failed = col("step.status.category") == "Failed"
    return (
        join_embedded_children(
            models, models["cicd_Build"], "cicd_BuildStep", "step", ["name", "status"]
        )
        .filter("step.name IS NOT NULL")
        .groupBy("pipeline_id", col("step.name").alias("step_name"))
        .agg(count("*").alias("runs"), count_if(is_failed).alias("failures"))
        .withColumn("failure_rate", expr("failures / runs"))
    )


def pr_review_wait_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Compute approximate p50 and p90 time to first review, per repository and overall."""
    models = open_models(spark, data)
    pull_requests = models["vcs_PullRequest"]
    wait_times = (
        join_embedded_children(
            models, pull_requests, "vcs_PullRequestReview", "review", ["submitted_at"]
        )
        .filter("review.submitted_at >= created_at")
        .groupBy("id", "repository_id")
        .agg(
            (
                F.min(micros_between("created_at", "review.submitted_at"))
                / MICROS_PER_HOUR
            ).alias("hours")
        )
    )
    wait_times_by_scope = wait_times.selectExpr(
        "stack(2, 'repository', repository_id, 'all', NULL) AS (scope, repository_id)",
        "hours",
    )
    return _compute_percentiles(wait_times_by_scope, "hours", "pull_requests", 50, 90)


def active_authors_rolling(
    spark: SparkSession, data: Source, days: int = 30
) -> DataFrame:
    """Count commits and distinct authors over the trailing `days`, per organization and commit day.

    The author count is exact. Each commit day starts an active interval that lasts until the author's
    next commit day, or at most `days`. An author's intervals never overlap, so a running sum of +1 at
    each start and -1 at each end gives the distinct count. Both windows process one row per day,
    regardless of the number of commits.
    """
    models = open_models(spark, data)
    commits = models["vcs_Commit"].filter(
        "created_at IS NOT NULL AND author_id IS NOT NULL"
    )
    day = utc_date("created_at").alias("day")
    daily_counts = commits.groupBy("repository_id", "author_id", day).count()
    repositories = models["vcs_Repository"]
    next_commit_day = lead("day").over(
        Window.partitionBy("organization_id", "author_id").orderBy("day")
    )
    active_intervals = (
        join_parent_columns(
            daily_counts, "repository_id", repositories, "left", "organization_id"
        )
        .groupBy("organization_id", "author_id", "day")
        .agg(F.sum("count").alias("made"))
        .withColumn("expiry", date_add("day", days))
        .withColumn("until", least(next_commit_day, "expiry"))
    )
    deltas = active_intervals.selectExpr(
        "organization_id",
        """stack(3, day, made, 1, true, until, 0L, -1, false, expiry, -made, 0, false)
           AS (day, commits, active_authors, has_commits)""",
    )
    measures = ["commits", "active_authors"]
    cumulative_window = Window.partitionBy("organization_id").orderBy("day")
    return (
        deltas.groupBy("organization_id", "day")
        .agg(
            *(F.sum(m).alias(m) for m in measures),
            bool_or("has_commits").alias("has_commits"),
        )
        .withColumns(
            {measure: F.sum(measure).over(cumulative_window) for measure in measures}
        )
        .filter("has_commits")
        .drop("has_commits")
    )


def flaky_test_cases(spark: SparkSession, data: Source) -> DataFrame:
    """Count the commits each test case ran on, and those on which it both passed and failed."""
    models = open_models(spark, data)
    execution_commits = models["qa_TestExecutionCommitAssociation"].selectExpr(
        "test_execution_id AS id", "commit_id"
    )
    executions = models["qa_TestExecution"]
    columns = ["test_case_id", "status"]
    results = join_embedded_children(
        models, executions, "qa_TestCaseResult", "result", columns
    ).filter(
        "result.test_case_id IS NOT NULL AND result.status.category IN ('Success', 'Failure')"
    )
    # Deduplicate each test case's outcomes within an execution before joining to commits.
    outcomes = results.selectExpr(
        "id", "result.test_case_id", "result.status.category = 'Success' AS passed"
    ).distinct()
    return (
        outcomes.join(execution_commits.dropna(), "id")
        .groupBy("test_case_id", "commit_id")
        .agg((bool_or("passed") & ~bool_and("passed")).alias("flaky"))
        .groupBy("test_case_id")
        .agg(count("*").alias("commits"), count_if("flaky").alias("flaky_commits"))
        .withColumn("flaky_share", expr("flaky_commits / commits"))
    )
