"""Predict the failure probability of a build from historical builds.

The model is naive Bayes over a build's workflow, trigger and retry flag: each feature value shifts
the base log-odds of failure. Training is a single aggregation, and the model is stored as tables
rather than a vector because the number of workflows grows with the data.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, log

from shiptally.functions.times import to_utc
from shiptally.model.columns import to_select_exprs
from shiptally.sources import Commit, Store, open_store
from shiptally.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)

FEATURES = {
    "workflow": "pipeline_id",
    "trigger": "name",
    "is_retry": "CAST(run_attempt > 1 AS STRING)",
}
# Pseudo-count used to smooth each feature value's failure rate towards the base rate.
PRIOR_BUILDS = 5
BASE_RATE_KEY = "build_risk/base_rate"


def get_labelled_builds(builds: DataFrame) -> DataFrame:
    """Return successful and failed builds with their features and the `failed` label."""
    completed_builds = builds.filter(
        "created_at IS NOT NULL AND status.category IN ('Success', 'Failed')"
    )
    return completed_builds.selectExpr(
        "id",
        "created_at",
        "status.category = 'Failed' AS failed",
        *to_select_exprs(FEATURES),
    )


def train(commit: Commit, examples: DataFrame) -> None:
    """Save the base failure rate, and write log-odds shifts to `build_risk_<feature>` tables."""
    counts = materialize(
        examples.unpivot("failed", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("builds"), count_if("failed").alias("failures"))
    )
    all_build_counts = counts.filter("feature = 'is_retry'")
    base_rate = (
        all_build_counts.selectExpr("(sum(failures) + 1) / (sum(builds) + 2)").first()[
            0
        ]
        or 0.5
    )
    smoothed_rate = (col("failures") + PRIOR_BUILDS * base_rate) / (
        col("builds") + PRIOR_BUILDS
    )
    shifts = counts.filter("value IS NOT NULL").select(
        concat(lit("build_risk_"), "feature").alias("table"),
        "value",
        (_log_odds(smoothed_rate) - _log_odds(lit(base_rate))).alias("shift"),
    )
    schema = {"value": "string", "shift": "double"}
    commit.replace_split(
        shifts, {f"build_risk_{feature}": schema for feature in FEATURES}
    )
    commit.mark(BASE_RATE_KEY, base_rate)


def score(store: Store, builds: DataFrame) -> DataFrame:
    """Add `risk` by applying the saved model to the feature columns; unseen values are ignored."""
    scored = builds.withColumn("log_odds", _log_odds(lit(store.mark(BASE_RATE_KEY))))
    for feature in FEATURES:
        shifts = store.read(f"build_risk_{feature}").withColumnRenamed("value", feature)
        scored = (
            scored.join(shifts, feature, "left")
            .withColumn("log_odds", expr("log_odds + coalesce(shift, 0)"))
            .drop("shift")
        )
    return scored.selectExpr(*builds.columns, "1 / (1 + exp(-log_odds)) AS risk")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score, and the ROC AUC over at most 10,001 risk bins."""
    failed = col("failed")
    risk_bins = predictions.groupBy(F.round("risk", 4).alias("level")).agg(
        count_if(failed).cast("double").alias("bad"),
        count_if(~failed).cast("double").alias("good"),
        F.sum(F.pow(col("risk") - failed.cast("int"), 2)).alias("squared_error"),
    )
    cumulative_bins = risk_bins.withColumn(
        "good_so_far", F.sum("good").over(Window.orderBy("level"))
    )
    return cumulative_bins.selectExpr(
        "CAST(coalesce(sum(good + bad), 0) AS BIGINT) AS builds",
        "try_divide(sum(bad * (good_so_far - good / 2)), sum(bad) * sum(good)) AS area_under_roc",
        "sum(squared_error) / sum(good + bad) AS brier_score",
    )


def build_failure_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model on historical builds and predict the failure probability of later ones.

    Trains on builds created before `cutoff` and scores the rest with the saved model.
    Evaluation metrics are written to `build_risk_quality`.
    """
    store = open_store(spark, store_dir, start_from=data_dir)
    builds = get_labelled_builds(store["cicd_Build"])
    is_training = col("created_at") < to_utc(cutoff)
    with store.commit() as commit:
        train(commit, builds.filter(is_training))
    with store.commit() as commit:
        risks = score(store, builds.filter(~is_training)).select("id", "failed", "risk")
        commit.replace(
            "build_risk_quality",
            evaluate_predictions(commit.replace("build_risks", risks)),
        )
    return store.read("build_risks")


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
