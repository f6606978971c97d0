"""Toxicity classifier tests. All toxic text in this module is synthetic."""

import random
import re
import zlib

import numpy as np
import pytest

from shiptally.llm import jobs, toxicity
from shiptally.llm.label_models import CorrelatedVoters
from shiptally.llm.toxicity.voters import PATTERNS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
)
from tests.support import read_rows, rows

LABELS_SCHEMA = "doc_id long, toxic int"
KNOWN_TOXIC_TERMS = ["idiot", "moron", "pathetic", "worthless", "scum", "shut up"]
# Terms from a synthetic language that appear in no built-in lexicon.
FOREIGN_TOXIC_TERMS = ["zhvakor", "zhvakia", "zhvakum", "quorxel"]


def make_toxic_text(seed: int, toxic_terms: list[str], *extra_words: str) -> str:
    return " ".join(
        [prose(seed, 30), *random.Random(seed).sample(toxic_terms, 2), *extra_words]
    )


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Compute the expected score by matching each term with a separate regular expression."""
    normalized = " " + re.sub(r"[^\w ]+", " ", text.lower()) + " "

    def contains_term(term: str) -> bool:
        stem = term.rstrip("*")
        suffixes = set(re.findall(f" {re.escape(stem)}([^ ]*)", normalized))
        return (
            "" in suffixes if stem == term else len(suffixes) >= len(term) - len(stem)
        )

    fired_voters = [
        name for name, terms in model.lexicons.items() if any(map(contains_term, terms))
    ]
    fired_voters += [
        name for name, (_, pattern) in PATTERNS.items() if pattern.search(text)
    ]
    matched_terms = filter(
        contains_term, set(model.terms).union(*model.lexicons.values())
    )
    weights = map(
        model.classifier.weight,
        [*matched_terms, *(f"voter: {name}" for name in fired_voters)],
    )
    return 1 / (1 + np.exp(-model.classifier.intercept - sum(weights)))


def test_label_model_estimates_accuracies_without_double_counting_correlated_voters():
    rng, size = np.random.default_rng(1), 40_000
    true_labels = rng.random(size) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.03, 0.05, 0.02, 0.1]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(size) < 0.02)])
    labels = np.where(rng.random(size) < 0.05, true_labels, -1)
    patterns, counts = np.unique(
        np.column_stack([votes, labels]), axis=0, return_counts=True
    )
    known_labels = np.where(patterns[:, -1] < 0, np.nan, patterns[:, -1])
    model = CorrelatedVoters.fit(patterns[:, :-1], counts, known_labels)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.balance == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated < 0.1 and independent > 0.8


def test_learns_new_language_from_labels_without_overfitting_to_duplicates(spark):
    texts = [make_toxic_text(n, FOREIGN_TOXIC_TERMS) for n in range(40)]
    texts += [make_toxic_text(n, KNOWN_TOXIC_TERMS) for n in range(40, 80)]
    texts += [make_toxic_text(0, FOREIGN_TOXIC_TERMS, "gardening")] * 40
    texts += [prose(n, 30) for n in range(120, 500)]
    first_id = len(EDGE_CASE_TEXTS)
    labels = [(first_id + n, int(n < 120)) for n in range(0, 500, 2)]
    labels += [(first_id, 0), (first_id + 1, None), (None, 1), (10**6, 1)]
    docs = make_edge_case_documents(spark, texts)
    model = toxicity.fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))

    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.schema.names == docs.schema.names
    clean_ids = [
        None,
        *range(first_id),
        *range(first_id + 120, first_id + 500),
        first_id + 499,
    ]
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in clean_ids]
    unseen_df = documents(spark, ["Zhvakia, quorxel!", "about gardening", "", None])
    scores = collect_by_id(toxicity.score_toxicity(unseen_df, model), "score")
    assert scores[0] > 0.5 and 0 < scores[1] == scores[2] == scores[3] < 0.1


def test_classifier_learns_out_of_lexicon_term_without_labels(spark):
    texts = [
        make_toxic_text(n, KNOWN_TOXIC_TERMS, "zhvakor" * (n % 2)) for n in range(60)
    ]
    texts += [prose(n, 30) for n in range(60, 400)]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity_model(docs, max_examples=300)
    assert rows(toxicity.drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(60, 400)
    ]
    assert model.classifier.weight("zhvakor") > 0

    test_texts = [
        *texts[50:70],
        "You are such a MORON, idiots!",
        "SHUT UP!! I will hurt you",
    ]
    scores = collect_by_id(
        toxicity.score_toxicity(documents(spark, test_texts), model), "score"
    )
    assert scores == pytest.approx(
        {n: reference_score(model, text) for n, text in enumerate(test_texts)}
    )
    boundary_df = documents(spark, test_texts[:1])
    assert toxicity.drop_toxic(boundary_df, model, scores[0]).isEmpty()
    assert (
        toxicity.drop_toxic(boundary_df, model, np.nextafter(scores[0], 2)).count() == 1
    )


def test_empty_input_yields_no_scores_and_model_that_flags_nothing(spark):
    model = toxicity.fit_toxicity_model(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
    assert toxicity.drop_toxic(documents(spark, ["idiot"]), model).count() == 1


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, sample):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    assert not any(
        map(
            is_held_out,
            collect_by_id(jobs.read_training_labels(spark, sample), "toxic"),
        )
    )
    results = collect_by_id(
        jobs.toxicity_scores(spark, sample), "held_out", "score", "predicted"
    )
    assert len(results) == len(read_rows(sample, "documents"))
    for doc_id, (held_out, score, predicted) in results.items():
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.3,
        ) and 0 <= score <= 1
    labels = [row for row in read_rows(sample, "labels") if is_held_out(row["doc_id"])]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if results[row["doc_id"]][2]}
    assert len(toxic_ids & flagged_ids) >= max(
        0.9 * len(flagged_ids), 0.6 * len(toxic_ids)
    )


def test_held_out_precision_and_recall_reach_90_percent_with_more_labels(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_by_id(
        jobs.toxicity_scores(spark, data_dir).filter("held_out"), "predicted"
    )
    labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] in predictions
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if predictions[row["doc_id"]]}
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(flagged_ids), len(toxic_ids))
