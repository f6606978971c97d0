"""Train a toxicity classifier on probabilistic labels derived from votes, and score texts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit

from shiptally.llm.corpus import bounded_sample, clean_text
from shiptally.llm.label_models import CorrelatedVoters
from shiptally.llm.linear import LinearClassifier, fit_classifier
from shiptally.llm.toxicity.induction import find_toxic_terms
from shiptally.llm.toxicity.voters import VoterScanner, get_builtin_lexicons
from shiptally.llm.workers import map_texts
from shiptally.sources.scratch import discard, materialize

THRESHOLD = 0.3
# Bounds the number of distinct vote patterns, each of which is collected to the driver.
MAX_VOTERS = 20

Lexicons = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    `voters` names the voters in `label_model`, and `terms` is the classifier's learned vocabulary.
    """

    lexicons: Lexicons
    voters: list[str]
    label_model: CorrelatedVoters
    terms: list[str]
    classifier: LinearClassifier

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text in `column` is toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scanner = VoterScanner(self.lexicons, self.terms)
            features = (scanner.features(text.as_py()) for text in texts)
            return pa.array(
                list(map(self.classifier.probability, features)), pa.float64()
            )

        return toxicity(clean_text(column))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Lexicons | None = None,
    max_labels: int = 25_000,
    max_examples: int = 25_000,
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text), with optional `labels` (doc_id, toxic) for a subset.

    Voter weights are estimated from the votes on all documents. At most `max_labels` labeled
    documents are used, and the classifier is trained on at most `max_examples` documents with
    probabilistic labels. `lexicons` overrides the built-in lexicons; its terms must be lowercase.
    """
    docs = docs.select("doc_id", "text")
    lexicons = get_builtin_lexicons() if lexicons is None else dict(lexicons)
    known_labels = _sample_known_labels(docs, labels, max_labels)
    if labels is not None:
        learned_terms = find_toxic_terms(docs.join(broadcast(known_labels), "doc_id"))
        lexicons["learned_words"] = [
            term for term in learned_terms if not term.endswith("*")
        ]
        lexicons["learned_stems"] = [
            term for term in learned_terms if term.endswith("*")
        ]
    voters = VoterScanner(lexicons).voters
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"there are {len(voters)} voters; merge lexicons to have {MAX_VOTERS}"
        )

    doc_votes = materialize(
        map_texts(
            docs,
            lambda texts: [list(map(VoterScanner(lexicons).votes, texts))],
            "votes long",
        )
    )
    label_model, posteriors = _fit_label_model(doc_votes, known_labels, len(voters))
    sample = bounded_sample(doc_votes.dropna(), max_examples, "doc_id", "votes")
    sample = sample.join(broadcast(posteriors), "votes").groupBy("doc_id")
    sample = sample.agg(F.max("positive").alias("positive"))
    examples = materialize(docs.join(broadcast(sample), "doc_id").distinct())
    terms = find_toxic_terms(examples)

    def extract_features(texts):
        return [list(map(VoterScanner(lexicons, terms).features, texts))]

    classifier = fit_classifier(
        map_texts(examples, extract_features, "features array<string>")
    )
    discard(known_labels, doc_votes, examples)
    return ToxicityModel(lexicons, voters, label_model, terms, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score`, from 0 (non-toxic) to 1 (toxic)."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _sample_known_labels(
    docs: DataFrame, labels: DataFrame | None, limit: int
) -> DataFrame:
    """Sample at most `limit` labeled documents, returning `doc_id` and `positive`."""
    if labels is None:
        return docs.select("doc_id", lit(0.0).alias("positive")).limit(0)
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("positive")
    )
    return materialize(bounded_sample(doc_labels, limit, "doc_id"))


def _fit_label_model(
    doc_votes: DataFrame, known_labels: DataFrame, num_voters: int
) -> tuple[CorrelatedVoters, DataFrame]:
    """Fit the label model and return it with its posterior (`positive`) per `votes` pattern."""
    pattern_counts = (
        doc_votes.join(broadcast(known_labels), "doc_id", "left")
        .groupBy("votes", "positive")
        .count()
    )
    rows = np.array([tuple(row) for row in pattern_counts.collect()], float).reshape(
        -1, 3
    )
    patterns, labels, counts = rows[np.lexsort(rows.T)].T

    def unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
        return bitmasks.astype(np.int64)[:, None] >> np.arange(num_voters) & 1

    model = CorrelatedVoters.fit(unpack_votes(patterns), counts, labels)
    unique_patterns = np.unique(patterns).astype(np.int64)
    posteriors = pa.table(
        {
            "votes": unique_patterns,
            "positive": model.posterior(unpack_votes(unique_patterns)),
        }
    )
    return model, doc_votes.sparkSession.createDataFrame(posteriors)
