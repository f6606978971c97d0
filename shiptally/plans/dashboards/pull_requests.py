"""Reports on pull requests merged on the `as_of` date or in the `days` before it, in any state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from shiptally.functions.times import (
    MICROS_PER_SECOND,
    Days,
    format_duration,
    micros_between,
    week_of,
)
from shiptally.operators.relations import with_embedded_child_count, join_parent_columns
from shiptally.sources import Models, Source, open_models
from shiptally.sources.layout import DEFAULT_AS_OF


def pr_summary(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return the merge count, mean reviews per reviewed pull request, and mean cycle time.

    Cycle time is reported both in seconds and as formatted text. It has no upper bound on the merge
    time, so it includes merges after `as_of`.
    """
    models = open_models(spark, data)
    date_range = Days.past(days, as_of, include_today=True)
    merged_prs = models["vcs_PullRequest"].filter(
        Days(date_range.first).contain("merged_at")
    )
    in_range = date_range.contain("merged_at")
    review_count = col("review_count")
    summary = with_embedded_child_count(
        models, merged_prs, "vcs_PullRequestReview", "review_count"
    ).agg(
        count_if(in_range).alias("merged"),
        avg(when(in_range & (review_count > 0), review_count)).alias("avg_reviews"),
        avg(micros_between("created_at", "merged_at")).alias("cycle"),
    )
    return summary.select(
        "merged",
        "avg_reviews",
        (col("cycle") / MICROS_PER_SECOND).alias("cycle_seconds"),
        format_duration(col("cycle")).alias("cycle_text"),
    )


def prs_by_author(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Count merged pull requests per author uid, grouping unknown authors under null."""
    models = open_models(spark, data)
    counts = _merged(models, as_of, days, "author_id")
    joined = join_parent_columns(
        counts, "author_id", models["vcs_User"], "left", author_uid="uid"
    )
    return joined.groupBy("author_uid").agg(F.sum("count").alias("merged"))


def prs_by_repository_week(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Count merged pull requests per repository name and Sunday-start week."""
    models = open_models(spark, data)
    counts = _merged(
        models, as_of, days, "repository_id", week_of("merged_at").alias("week")
    )
    joined = join_parent_columns(
        counts,
        "repository_id",
        models["vcs_Repository"],
        "left",
        repository_name="name",
    )
    return joined.groupBy("repository_name", "week").agg(F.sum("count").alias("merged"))


def _merged(
    models: Models, as_of: datetime, days: int, *group_cols: Column | str
) -> DataFrame:
    date_range = Days.past(days, as_of, include_today=True)
    return (
        models["vcs_PullRequest"]
        .filter(date_range.contain("merged_at"))
        .groupBy(*group_cols)
        .count()
    )
