import random
import re
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from shiptally.llm import averaging, jobs
from shiptally.llm.masked_lm import (
    OUTSIDE,
    oov_id_range,
    score_pseudo_likelihood,
    train_masked_model,
)
from shiptally.llm.window_network import NUM_ID_DIGITS, NetworkShape, WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.support import read_rows

TOKEN_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+|[^ \t-\r]"
SMALL_SHAPE = NetworkShape(reach=2, radix=3, embedding=8, hidden=16, words=25)


def generate_sentences(seed: int, count: int = 30) -> str:
    """Generate synthetic sentences whose three words share the same numeric suffix."""
    return " ".join(
        f"a{n} b{n} c{n}." for n in random.Random(seed).choices(range(6), k=count)
    )


def random_network() -> WindowNetwork:
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, SMALL_SHAPE.initial_weights(0).shape)
    return WindowNetwork(
        SMALL_SHAPE, rng.integers(0, 50, SMALL_SHAPE.vocabulary), weights
    )


def reference_log_probability(predictor, window: list[int]) -> float:
    """Run the forward pass for the center of a five-id window, digit by digit in float64."""
    embeddings, hidden_weights, bias, output_weights = SMALL_SHAPE.views(
        predictor.weights.astype(float)
    )
    hidden = np.tanh(
        embeddings[window[:2] + window[3:]].ravel() @ hidden_weights + bias[0]
    )
    ids = np.arange(SMALL_SHAPE.vocabulary)
    log_prob = 0
    for place, logits in enumerate(
        (hidden @ output_weights).reshape(NUM_ID_DIGITS, SMALL_SHAPE.radix)
    ):
        place_value = SMALL_SHAPE.radix**place
        same_suffix = ids % place_value == window[2] % place_value
        digit = ids // place_value % SMALL_SHAPE.radix
        odds = np.exp(logits) * np.bincount(
            digit[same_suffix], predictor.counts[same_suffix] + 0.5
        )
        log_prob += np.log(odds[digit[window[2]]] / odds.sum())
    return log_prob


# The corpus overflows the `SMALL_SHAPE` vocabulary with words that occur once, words that occur
# ten times, and one word that is too long for the in-memory lexicon.
LONG_WORD = "long" * 20
CORPUS = [
    f"{generate_sentences(n)} rare{n} odd{n % 40} {LONG_WORD * (n < 50)}"
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, CORPUS), shape=SMALL_SHAPE, batch_tokens=64, rate=0.2
    )


def test_probabilities_sum_to_one_and_initialize_to_corpus_frequencies():
    windows = np.array(
        [[3, 4, token, 5, 6] for token in range(SMALL_SHAPE.vocabulary)]
    ).ravel()
    centers = np.arange(2, len(windows), 5)
    assert np.exp(
        random_network().log_probabilities(windows, centers)
    ).sum() == pytest.approx(1)
    counts = np.arange(SMALL_SHAPE.vocabulary)
    untrained = WindowNetwork(SMALL_SHAPE, counts, SMALL_SHAPE.initial_weights(0))
    frequencies = (counts + 0.5) / (counts + 0.5).sum()
    assert np.exp(untrained.log_probabilities(windows, centers)) == pytest.approx(
        frequencies, 1e-5
    )


def test_gradient_matches_finite_differences():
    network = random_network()
    ids = np.random.default_rng(1).integers(0, 9, 24)
    positions = np.arange(2, 22)
    gradient = network.gradient(ids, positions)
    for i in range(0, len(gradient), 7):
        losses = []
        for step in (0.01, -0.02):
            network.weights[i] += step
            losses.append(-network.log_probabilities(ids, positions).sum())
        network.weights[i] += 0.01
        assert gradient[i] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=5e-3)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    fluent = generate_sentences(1000)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 90))
    scored_df = score_pseudo_likelihood(documents(spark, [fluent, shuffled]), model)
    perplexity = collect_by_id(scored_df, "pseudo_perplexity")
    assert perplexity[0] < 1.5 and perplexity[1] > 20


def test_predicts_token_from_left_or_right_context(model):
    ids, *_ = model.predictor.encode(["c0. a3 b3 c3. a1"])
    needs_right_context, needs_left_context = 4, 6
    positions = np.array([needs_right_context, needs_left_context])
    assert (
        np.exp(model.predictor.network().log_probabilities(ids, positions)).min() > 0.8
    )


@pytest.mark.parametrize("held", [0, 40, 1000])
def test_scores_match_per_token_reference_for_any_in_memory_lexicon_size(
    spark, model, held
):
    texts = ["a1 b1 rare7 c1.", "a2", "zzqq 😀", f"odd20 odd9 a1 odd9 {LONG_WORD}", ""]
    predictor, lexicon = model
    bigram_counts = predictor.byte_pair_counts.reshape(256, 256)
    oov_ids = oov_id_range(SMALL_SHAPE)
    token_counts = Counter(
        token.encode() for text in CORPUS for token in re.findall(TOKEN_PATTERN, text)
    )
    oov_counts = Counter(
        {t: n for t, n in token_counts.items() if t not in predictor.vocabulary}
    )

    def get_token_id(token: bytes) -> int:
        return predictor.vocabulary.get(token, oov_ids[crc32(token) % len(oov_ids)])

    def reference_log_likelihood(text: str) -> float:
        tokens = [token.encode() for token in re.findall(TOKEN_PATTERN, text)]
        ids = [OUTSIDE] * 2 + list(map(get_token_id, tokens)) + [OUTSIDE] * 2
        total = 0
        for i, token in enumerate(tokens):
            total += reference_log_probability(predictor, ids[i : i + 5])
            if token not in predictor.vocabulary:
                bigrams = zip(b" " + token, token + b" ")
                spelling_prob = np.prod(
                    [bigram_counts[a, b] / bigram_counts[a].sum() for a, b in bigrams]
                )
                bucket_count = sum(
                    n - 1
                    for t, n in oov_counts.items()
                    if get_token_id(t) == get_token_id(token)
                )
                smoothed_count = (
                    max(oov_counts[token] - 1, 0) + len(oov_counts) * spelling_prob
                )
                total += np.log(
                    smoothed_count / (bucket_count + len(oov_counts) / len(oov_ids))
                )
        return total

    model = model._replace(
        lexicon=replace(lexicon, frequent=lexicon.frequent.slice(0, held))
    )
    scores = collect_by_id(
        score_pseudo_likelihood(documents(spark, texts), model), "log_likelihood"
    )
    assert scores == pytest.approx(
        dict(enumerate(map(reference_log_likelihood, texts))), abs=1e-3
    )


def test_lexicon_counts_all_tokens_and_keeps_only_frequent_short_ones_in_memory(spark):
    model = train_masked_model(
        documents(spark, CORPUS), shape=SMALL_SHAPE, epochs=0, held_tokens=30
    )
    token_counts = Counter(
        token.encode() for text in CORPUS for token in re.findall(TOKEN_PATTERN, text)
    )
    assert collect_by_id(model.lexicon.counts, "n") == token_counts
    del token_counts[LONG_WORD.encode()]
    ranked = sorted(token_counts, key=lambda token: (-token_counts[token], token))
    assert model.lexicon.frequent["token"].to_pylist() == ranked[:30]


def test_oov_word_scores_higher_if_seen_in_corpus(spark, model):
    assert b"odd34" not in model.predictor.vocabulary
    docs = documents(spark, ["a1 odd34", "a1 odd43"])
    scores = collect_by_id(score_pseudo_likelihood(docs, model), "log_likelihood")
    assert scores[0] > scores[1] + 3


def test_trains_on_and_scores_all_edge_case_documents(spark):
    docs = make_edge_case_documents(spark, ["b a"])
    model = train_masked_model(docs, shape=SMALL_SHAPE._replace(radix=2, words=6))
    tokens = [
        re.findall(TOKEN_PATTERN, text or "")
        for text in [*EDGE_CASE_TEXTS, "b a", "b a"]
    ]
    token_counts = Counter(
        token.encode() for doc_tokens in tokens for token in doc_tokens
    )
    vocabulary = model.predictor.vocabulary
    assert (
        list(vocabulary)
        == sorted(token_counts, key=lambda token: (-token_counts[token], token))[:6]
    )
    assert model.predictor.counts.sum() == pytest.approx(token_counts.total(), abs=1e-6)
    num_oov_bigrams = sum(
        (len(t) + 1) * n for t, n in token_counts.items() if t not in vocabulary
    )
    assert (model.predictor.byte_pair_counts - 1).sum() == num_oov_bigrams

    scored_df = score_pseudo_likelihood(docs, model)
    actual = collect_by_id(scored_df, "n_tokens", "log_likelihood", "pseudo_perplexity")
    assert [actual[n] for n in (None, 0, 1, 2)] == [(0, 0, None)] * 4
    for n in range(3, 10):
        assert (
            actual[n][0] == len(tokens[n])
            and -np.inf < actual[n][1] < 0
            and actual[n][2] >= 1
        )


def test_model_is_independent_of_partitioning_and_aggregation_order(spark, monkeypatch):
    def train_weights(num_partitions: int) -> np.ndarray:
        docs = documents(spark, CORPUS).repartition(num_partitions)
        return train_masked_model(
            docs, shape=SMALL_SHAPE, shard_bytes=25_000
        ).predictor.weights

    expected = train_weights(1)
    monkeypatch.setattr(averaging, "FAN_IN", 2)
    assert np.array_equal(train_weights(32), expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    trained = train_masked_model(docs.filter("doc_id % 4 > 0"))
    unigram = replace(trained.predictor, weights=NetworkShape().initial_weights(0))
    model_scores, unigram_scores = (
        collect_by_id(
            score_pseudo_likelihood(docs.filter("doc_id % 4 = 0"), model),
            "log_likelihood",
        )
        for model in (trained, trained._replace(predictor=unigram))
    )
    assert np.mean([model_scores[n] > unigram_scores[n] for n in unigram_scores]) > 0.9


def test_empty_input_yields_usable_model_and_no_scores(spark):
    empty_df = documents(spark, [])
    model = train_masked_model(empty_df)
    assert score_pseudo_likelihood(empty_df, model).isEmpty()
    assert (
        collect_by_id(
            score_pseudo_likelihood(documents(spark, [None]), model), "log_likelihood"
        )[0]
        == 0
    )
    assert (
        collect_by_id(
            score_pseudo_likelihood(documents(spark, ["a"]), model), "log_likelihood"
        )[0]
        < 0
    )


def test_job_scores_every_document_without_truncation(spark, tiny):
    lengths = {
        r["doc_id"]: len(re.findall(TOKEN_PATTERN, r["text"]))
        for r in read_rows(tiny, "documents")
    }
    assert collect_by_id(jobs.pseudo_likelihoods(spark, tiny), "n_tokens") == lengths
