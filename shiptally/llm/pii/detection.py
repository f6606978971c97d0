"""Train a model to classify candidate spans as PII, and use it to report or redact them."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, length

from shiptally.llm.corpus import hash_fraction, clean_text
from shiptally.llm.label_models import Reliabilities
from shiptally.llm.linear import LinearClassifier, fit_classifier
from shiptally.llm.pii.candidates import KINDS, find_candidates
from shiptally.llm.pii.labelers import LABELERS, Span
from shiptally.llm.workers import map_texts
from shiptally.sources.scratch import discard, materialize

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
VOTED_SPANS_SCHEMA = "voted array<struct<votes: array<int>, features: array<string>>>"
MAX_SHAPE_LENGTH = 10


@dataclass(frozen=True)
class PiiModel:
    """A label model and span classifier. `patterns` holds the vote patterns seen in training."""

    labelers: Reliabilities
    patterns: frozenset[tuple[int, ...]]
    classifier: LinearClassifier

    @property
    def reliabilities(self) -> dict[str, float]:
        names = (labeler.__name__ for labeler in LABELERS)
        return dict(zip(names, self.labelers.reliability.tolist(), strict=True))

    def score(self, span: Span) -> float:
        """Return the classifier's probability, or the label model's for an unseen vote pattern."""
        votes, features = _extract_votes_and_features(span)
        if tuple(votes) in self.patterns:
            return self.classifier.probability(features)
        return float(self.labelers.posterior(np.array(votes)))

    def spans(
        self, text: str, threshold: float
    ) -> list[tuple[str, int, int, bool, float]]:
        """Return (kind, start, end, is_base, score) tuples, sorted in `KINDS` order."""
        scored = [
            (span, self.score(Span.of(text, span))) for span in find_candidates(text)
        ]
        scored.sort(
            key=lambda pair: (
                pair[0].start,
                -pair[0].end,
                not pair[0].is_base,
                -pair[1],
            )
        )
        detected, max_end = [], 0
        for candidate, score in scored:
            if candidate.is_base or (score >= threshold and candidate.end > max_end):
                detected.append((*candidate, score))
                max_end = max(max_end, candidate.end)
        return sorted(detected, key=lambda span: (KINDS.index(span[0]), span[1:3]))

    def redacted(self, text: str, threshold: float) -> str | None:
        """Replace each span or overlapping group with a marker. Return None if there are none."""
        parts, cursor = [], 0
        spans = sorted(
            self.spans(text, threshold), key=lambda span: (span[1], -span[2])
        )
        for kind, start, end, *_ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def fit_pii_model(
    docs: DataFrame, *, balance: float = 0.3, max_examples: int = 50_000
) -> PiiModel:
    """Estimate labeler reliabilities from all candidate spans, then train the classifier.

    `balance` is the prior probability that a span is PII, which applies when all labelers abstain.
    The classifier is fitted on at most `max_examples` soft-labeled spans. The sample is stratified
    by vote pattern, with an equal quota for each, so that rare kinds of PII are represented.
    """

    def apply_labelers(texts):
        return [
            [
                [
                    _extract_votes_and_features(Span.of(text, span))
                    for span in find_candidates(text)
                ]
                for text in texts
            ]
        ]

    votes_df = materialize(
        map_texts(docs.select("doc_id", "text"), apply_labelers, VOTED_SPANS_SCHEMA)
        .selectExpr("doc_id", "posexplode(voted) AS (number, span)")
        .select("doc_id", "number", "span.*")
    )
    # Safe to collect: at most 3 ** len(LABELERS) rows.
    pattern_counts = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    votes = np.array(pattern_counts["votes"].to_pylist(), int).reshape(
        -1, len(LABELERS)
    )
    label_model = Reliabilities.fit(votes, pattern_counts["count"].to_numpy(), balance)
    soft_labels = pattern_counts.append_column(
        "positive", pa.array(label_model.posterior(votes))
    )
    sample_key = hash_fraction("doc_id", "number", "features")
    quota = max_examples / max(1, len(pattern_counts))
    labeled_df = votes_df.join(
        broadcast(docs.sparkSession.createDataFrame(soft_labels)), "votes"
    )
    sampled_df = labeled_df.filter(sample_key * col("count") < quota)
    classifier = fit_classifier(
        sampled_df.orderBy(sample_key * col("count")).limit(max_examples)
    )
    discard(votes_df)
    return PiiModel(label_model, frozenset(map(tuple, votes.tolist())), classifier)


def find_pii(docs: DataFrame, model: PiiModel, *, threshold: float = 0.5) -> DataFrame:
    """Return each row's `doc_id` and `spans`: base spans, plus others scoring at least `threshold`.

    Each span has `kind`, `start`, `end`, `is_base` and `score` fields. Offsets are in code points,
    and `end` is exclusive.
    """
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df,
        lambda texts: [[model.spans(text, threshold) for text in texts]],
        SPANS_SCHEMA,
    )


def redact(docs: DataFrame, model: PiiModel, *, threshold: float = 0.5) -> DataFrame:
    """Replace each PII span in `text` with a marker such as `[EMAIL]`.

    All rows and columns are preserved. If `n_chars` is present, it is recomputed for redacted rows.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.redacted(text.as_py(), threshold) for text in texts], pa.string()
        )

    redacted_text = redact_texts(clean_text("text"))
    updates = {"text": redacted_text, "n_chars": length(redacted_text)}
    return docs.withColumns(
        {c: coalesce(updates[c], c) for c in updates if c in docs.columns}
    )


def _extract_votes_and_features(span: Span) -> tuple[list[int], list[str]]:
    """Return the labeler votes and classifier features for a span."""
    votes = [labeler(span) for labeler in LABELERS]
    shape = "".join(symbol for symbol, _ in groupby(map(_symbol, span.value)))
    span_features = [
        "any",
        f"shape {shape if len(shape) <= MAX_SHAPE_LENGTH else 'irregular'}",
        f"length {len(span.value).bit_length()}",
        *(f"after {word}" for word in span.before[-2:]),
        *(f"before {word}" for word in span.after),
    ]
    vote_features = [
        f"{labeler.__name__} {vote}"
        for labeler, vote in zip(LABELERS, votes, strict=True)
        if vote
    ]
    return votes, [
        *vote_features,
        *(f"{span.kind}: {feature}" for feature in span_features),
    ]


def _symbol(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character
