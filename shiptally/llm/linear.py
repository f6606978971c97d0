"""Logistic regression over hashed features, trained on soft (probabilistic) labels."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import fsum
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, transform

from shiptally.llm.label_models import sigmoid
from shiptally.sources.scratch import discard, materialize_measuring

# Feature hashing bounds the model size regardless of the number of distinct features.
NUM_BUCKETS = 1 << 20
EXAMPLES_PER_TASK = 100_000
# L2 regularization strength, relative to the loss of a single example.
L2_PENALTY = 0.2


@dataclass(frozen=True)
class LinearClassifier:
    weights: dict[int, float]
    intercept: float

    def weight(self, feature: str) -> float:
        return self.weights.get(_bucket(feature), 0.0)

    def probability(self, features: Iterable[str]) -> float:
        active_weights = (
            self.weights.get(bucket, 0.0) for bucket in set(map(_bucket, features))
        )
        return float(sigmoid(self.intercept + fsum(active_weights)))


def fit_classifier(examples: DataFrame) -> LinearClassifier:
    """Fit a classifier on `features` (strings) and `positive`, the probability of label 1.

    Each row is expanded into a positive and a negative example, weighted according to that
    probability. Empty input yields a model that always predicts the negative class.
    """
    train_df, metrics = materialize_measuring(
        examples.select("features", "positive"), n=count("*")
    )
    try:
        return (
            _fit(train_df, metrics["n"])
            if metrics["n"]
            else LinearClassifier({}, -10.0)
        )
    finally:
        discard(train_df)


def _fit(df: DataFrame, num_rows: int) -> LinearClassifier:
    # Sort so that floating-point sums are reproducible across runs.
    df = df.coalesce(1 + num_rows // EXAMPLES_PER_TASK).sortWithinPartitions(
        *df.columns
    )
    hashed_features = transform(
        "features", lambda feature: (F.crc32(feature) % NUM_BUCKETS).cast("string")
    )
    df = df.withColumn("features", hashed_features)
    bucket_rows = df.select(explode("features")).distinct().collect()
    vocabulary = sorted(bucket for (bucket,) in bucket_rows) or ["0"]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector", binary=True
    )
    weighted_df = vectorizer.transform(df).selectExpr(
        "vector",
        "stack(2, 1D, positive + 1e-9, 0D, 1 - positive + 1e-9) AS (label, weight)",
    )
    model = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=L2_PENALTY / num_rows,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    ).fit(weighted_df)
    weights = dict(
        zip(map(int, vocabulary), model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearClassifier(weights, model.intercept)


def _bucket(feature: str) -> int:
    return crc32(feature.encode()) % NUM_BUCKETS
