"""Predict story points for unestimated tasks from their text and type.

The model is a ridge regression of log(1 + points) on a task's words and categorical fields. Points
follow a roughly geometric scale, so each token has a multiplicative rather than additive effect.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    flatten,
    isnotnull,
    lit,
    percentile_approx,
    transform,
)

from shiptally.functions.text import terms
from shiptally.functions.times import to_utc
from shiptally.plans.predictions.build_risk import DEFAULT_CUTOFF
from shiptally.sources import Commit, Store, open_store
from shiptally.sources.scratch import materialize_measuring, temporary_steps

MODEL_DIR = "task_points/model"
# Feature hashing avoids having to collect or truncate a vocabulary.
NUM_HASHED_FEATURES = 1 << 17
RIDGE_PENALTY = 3.0


def with_tokens(tasks: DataFrame) -> DataFrame:
    """Add a `tokens` column built from the task's type, priority, name and description."""

    def prefix_with_field(field: str, values: Column) -> Column:
        return transform(values, lambda value: concat_ws(":", lit(field), value))

    categorical_tokens = [
        prefix_with_field(field, array(field))
        for field in ("type.category", "type.detail", "priority")
    ]
    text_tokens = [
        prefix_with_field(field, array_distinct(terms(field)))
        for field in ("name", "description")
    ]
    return tasks.withColumn(
        "tokens", flatten(array_compact(array(*categorical_tokens, *text_tokens)))
    )


def train(commit: Commit, labelled_tasks: DataFrame) -> None:
    """Fit the model and save it in the store. Records no model if the training set is empty."""
    valid_tasks = with_tokens(labelled_tasks).filter("abs(points) < double('inf')")
    examples, metrics = materialize_measuring(
        valid_tasks.selectExpr("tokens", "log1p(greatest(points, 0)) AS label"),
        tasks=count("*"),
    )
    if not metrics["tasks"]:
        commit.mark(MODEL_DIR, None)
        return
    vectorizer = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        regParam=RIDGE_PENALTY / metrics["tasks"],
        maxIter=50,
    )
    model_path = f"models/task_points-{uuid4().hex}"
    Pipeline(stages=[vectorizer, regression]).fit(examples).save(
        commit.store.folder / model_path
    )
    commit.mark(MODEL_DIR, model_path)


def estimate(store: Store, tasks: DataFrame) -> DataFrame:
    """Add `estimate` using the saved model. Without one, default to 1, as the dashboards do."""
    if store.mark(MODEL_DIR) is None:
        return tasks.withColumn("estimate", lit(1.0))
    model = PipelineModel.load(store.folder / store.mark(MODEL_DIR))
    return model.transform(with_tokens(tasks)).selectExpr(
        *tasks.columns, "round(greatest(expm1(prediction), 0), 6) AS estimate"
    )


def task_points_estimate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model on task text and type to predict story points for unestimated tasks.

    Trains on tasks that have points and were created before `cutoff`, then scores all other tasks
    with the saved model. For scored tasks that have points, `task_points_quality` compares the
    mean absolute error against a baseline that predicts the training median.
    """
    store = open_store(spark, store_dir, start_from=data_dir)
    tasks = store["tms_Task"]
    is_training = isnotnull("points") & (col("created_at") < to_utc(cutoff))
    with temporary_steps(), store.commit() as commit:
        train(commit, tasks.filter(is_training))
    with store.commit() as commit:
        predictions = estimate(store, tasks.filter(~is_training.eqNullSafe(True)))
        estimates = commit.replace(
            "task_points_estimates", predictions.select("id", "points", "estimate")
        )
        median = (
            tasks.filter(is_training).agg(percentile_approx("points", 0.5)).scalar()
        )
        error_metrics = estimates.withColumn("median", median).selectExpr(
            "count(points) AS tasks",
            "avg(abs(points - estimate)) AS mean_absolute_error",
            "avg(abs(points - median)) AS error_of_median",
        )
        commit.replace("task_points_quality", error_metrics)
    return store.read("task_points_estimates")
