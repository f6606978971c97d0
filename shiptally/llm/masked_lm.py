"""Score documents by pseudo-log-likelihood under a masked language model.

Each token is masked in turn and predicted from its left and right context, and a document's score
is the sum of those log-probabilities. Per word, garbled or foreign-language text is far less likely
than typical corpus text, and boilerplate is far more likely. Junk that is common in the corpus
scores as typical text, so this is not a quality filter. The network is trained on every token in
the corpus: one replica trains on each shard, and the replicas are averaged between rounds. Sharding
depends only on the input rows, so the model is reproducible on any cluster. Only the averaged
weights are collected to the driver.

A token is a run of letters, digits and non-ASCII characters, or any other single non-whitespace
character. Frequent tokens have dedicated ids, and out-of-vocabulary (OOV) tokens are hashed into
the remaining ids, so the network can read and predict every token. Tokens that share an id are
weighted by their counts in the lexicon, a table of all tokens in the corpus. Each count is
discounted by one so that a masked token's own occurrence does not inflate its probability. The
discounted mass is redistributed by a byte bigram model. As a result, unseen tokens have a nonzero
probability, and gibberish scores lower than a rare word.

Long texts are not truncated for training or scoring. Null text is treated as empty. A text with no
tokens has log-likelihood 0 and null perplexity. Frequency ties in the vocabulary are broken
alphabetically. Every row is used for training and scored regardless of its `doc_id`, and identical
texts get identical scores. Other columns are ignored, and empty input produces empty output.
"""

import string
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from shiptally.llm.averaging import sum_over_shards
from shiptally.llm.chunks import concat_by_offsets
from shiptally.llm.corpus import hash_fraction, clean_text
from shiptally.llm.lexicon import Lexicon
from shiptally.llm.window_network import NetworkShape, WindowNetwork, iter_batches
from shiptally.llm.workers import (
    map_batches,
    map_texts,
    cache_per_worker,
    iter_text_slices,
)
from shiptally.sources.scratch import materialize

_BLANK, _WORD, _MARK = range(3)
_BYTE_CLASS = bytes(
    (
        _BLANK
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _MARK
    )
    for byte in (bytes([value]) for value in range(256))
)

OUTSIDE, FIRST_WORD = 0, 1

# Cumulative corpus fractions at which the replicas are averaged. Early rounds are short so that
# the replicas align their hidden units before training independently for longer.
ROUND_BOUNDARIES = (0, 0.05, 0.2, 0.5, 1)
SHARD_BYTES = 3 << 20
# Each replica's weight deltas are quantized to integer multiples of this step.
WEIGHT_QUANTIZATION_STEP = 2.0**-14
NUM_BYTE_PAIRS = 256 * 256
# This many tokens and their counts take at most 15 MB.
MAX_BROADCAST_TOKENS = 250_000
SCORES_SCHEMA = "n_tokens long, n_words long, partial double, unheld array<binary>, spelled array<double>"


@dataclass(frozen=True)
class Predictor:
    """The fixed-size part of the model: the network and the byte bigram model for OOV tokens.

    `counts` holds each id's frequency. For OOV ids, this is after discounting and redistribution.
    """

    shape: NetworkShape
    vocabulary: dict[bytes, int]
    counts: np.ndarray
    weights: np.ndarray
    byte_pair_counts: np.ndarray

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.shape, self.counts, self.weights)

    def encode(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]:
        """Return the token ids with `OUTSIDE` padding around each text, the token count of each
        text, and the OOV tokens."""
        tokens, text_offsets = tokenize(texts)
        vocab_indices = pc.index_in(
            tokens, pa.array(list(self.vocabulary), tokens.type)
        )
        lengths = np.diff(text_offsets)
        pad_width = self.shape.reach
        ids = np.full(len(tokens) + pad_width * len(text_offsets), OUTSIDE)
        pad_offsets = np.repeat(pad_width * np.arange(1, len(text_offsets)), lengths)
        positions = np.arange(len(tokens)) + pad_offsets
        is_oov = vocab_indices.is_null()
        ids[positions] = pc.add(vocab_indices, FIRST_WORD).fill_null(OUTSIDE)
        oov_tokens = tokens.filter(is_oov)
        oov_ids = oov_id_range(self.shape)
        checksums = np.fromiter(
            map(crc32, oov_tokens.to_numpy(zero_copy_only=False)),
            np.int64,
            len(oov_tokens),
        )
        ids[positions[is_oov.to_numpy(zero_copy_only=False)]] = (
            oov_ids.start + checksums % len(oov_ids)
        )
        return ids, lengths, oov_tokens


class MaskedModel(NamedTuple):
    predictor: Predictor
    lexicon: Lexicon


def oov_id_range(shape: NetworkShape) -> range:
    """Return the range of ids that out-of-vocabulary tokens are hashed into."""
    return range(FIRST_WORD + shape.words, shape.vocabulary)


def tokenize(texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all tokens and the offsets that delimit each text within it."""
    encoded = [text.encode() + b" " for text in texts]
    data = b"".join(encoded)
    classes = np.frombuffer(data.translate(_BYTE_CLASS), np.uint8)
    is_start = (classes == _MARK) | (classes == _WORD) & (np.roll(classes, 1) != _WORD)
    token_bytes = data.translate(None, string.whitespace.encode())
    token_offsets = np.append(
        np.flatnonzero(is_start.compress(classes != _BLANK)), len(token_bytes)
    )
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
    text_offsets = np.searchsorted(
        np.flatnonzero(is_start), np.cumsum([0, *map(len, encoded)])
    )
    return (
        pa.Array.from_buffers(pa.large_binary(), len(token_offsets) - 1, buffers),
        text_offsets,
    )


def train_masked_model(
    docs: DataFrame,
    *,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    batch_tokens: int = 2048,
    rate: float = 0.05,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
    held_tokens: int = MAX_BROADCAST_TOKENS,
) -> MaskedModel:
    """Count the tokens in the corpus, then train on every token once per epoch.

    Scoring broadcasts the counts of the `held_tokens` most frequent tokens and joins the rest
    against the lexicon, so `held_tokens` affects the shuffle size but not the scores.
    """
    texts_df = docs.select("doc_id", clean_text("text").alias("text"))
    texts_df = texts_df.select(xxhash64("doc_id", "text").alias("key"), "text")
    token_counts_df = map_batches(
        texts_df.select("text"), _count_tokens, "token binary, n long"
    )
    lexicon = Lexicon.of(token_counts_df, max(held_tokens, shape.words))
    predictor = _init_predictor(lexicon, shape, seed)
    round_filters = [
        (hash_fraction("key") >= start) & (hash_fraction("key") < end)
        for start, end in pairwise(ROUND_BOUNDARIES)
    ]
    round_bytes = texts_df.agg(
        *(F.sum(when(in_round, octet_length("text"))) for in_round in round_filters)
    ).first()
    for step, (in_round, num_bytes) in enumerate(
        list(zip(round_filters, round_bytes, strict=True)) * epochs
    ):
        if num_bytes:
            train_shard = _make_shard_trainer(
                predictor, batch_tokens, rate, [seed, step]
            )
            summed_updates = sum_over_shards(
                texts_df.filter(in_round), 1 + num_bytes // shard_bytes, train_shard
            )
            predictor = _average_updates(predictor, summed_updates)
    return MaskedModel(predictor, lexicon)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_words`, `log_likelihood` and `pseudo_perplexity`.

    Logarithms are natural. Perplexity is normalized per word, so padding a text with predictable
    punctuation does not improve it. It can overflow to infinity for texts with extremely long
    words, whereas `log_likelihood_per_token` cannot.
    """
    predictor, lexicon = model
    get_scorer = cache_per_worker(
        docs.sparkSession, _Scorer, predictor, lexicon.frequent, lexicon.distinct
    )
    scored_df = map_texts(
        docs.select("doc_id", "text"), lambda texts: get_scorer()(texts), SCORES_SCHEMA
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    # The gain is ln(1 + e^odds). Sum it as a decimal so the result is independent of row order.
    gains_df = (
        scored_df.selectExpr(
            "row", "inline(arrays_zip(unheld, spelled)) AS (token, spelled)"
        )
        .join(lexicon.counts.filter("n > 1"), "token")
        .selectExpr("row", "ln(n - 1) - spelled AS odds")
        .selectExpr("row", "greatest(odds, 0) + log1p(exp(-abs(odds))) AS gain")
        .groupBy("row")
        .agg(F.sum(col("gain").cast("decimal(18, 7)")).cast("double").alias("gain"))
    )
    return (
        scored_df.join(gains_df, "row", "left")
        .selectExpr(
            "doc_id", "n_tokens", "n_words", "partial + nvl(gain, 0) AS log_likelihood"
        )
        .selectExpr(
            "*", "exp(-try_divide(log_likelihood, n_words)) AS pseudo_perplexity"
        )
        .selectExpr(
            "*", "try_divide(log_likelihood, n_tokens) AS log_likelihood_per_token"
        )
    )


class _Scorer:
    """Compute the `SCORES_SCHEMA` columns for a batch of texts.

    `partial` is the log-likelihood with tokens missing from the broadcast counts treated as unseen.
    `unheld` lists those tokens, and `spelled` holds their log pseudo-counts under the byte bigram
    model.
    """

    def __init__(self, predictor: Predictor, frequent: pa.Table, distinct: int):
        self._encode = predictor.encode
        self._network = predictor.network()
        self._held = frequent["token"].combine_chunks().cast(pa.large_binary())
        self._counts = frequent["n"].combine_chunks()
        bigram_counts = predictor.byte_pair_counts.reshape(256, 256)
        self._log_follows = np.log(
            bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
        )
        self._log_freed = log(max(1, distinct - len(predictor.vocabulary)))
        self._id_counts = predictor.counts
        self._first_hashed = oov_id_range(predictor.shape).start

    def __call__(self, texts: list[str]) -> list:
        ids, lengths, oov_tokens = self._encode(texts)
        positions = np.flatnonzero(ids != OUTSIDE)
        log_probs = self._network.log_probabilities(ids, positions)

        counts = self._held_counts(oov_tokens)
        log_pseudo_counts = self._spelled(oov_tokens)
        is_oov = ids[positions] >= self._first_hashed
        log_probs[is_oov] -= np.log(self._id_counts[ids[positions[is_oov]]])
        with np.errstate(divide="ignore"):
            log_probs[is_oov] += np.logaddexp(
                np.log((counts - 1).clip(0)), log_pseudo_counts
            )

        text_indices = np.repeat(np.arange(len(texts)), lengths)
        missing_indices = np.flatnonzero(counts == 0)
        offsets = np.searchsorted(
            text_indices[is_oov][missing_indices], np.arange(len(texts) + 1)
        )
        return [
            lengths,
            list(map(_count_words, texts)),
            np.bincount(text_indices, log_probs, len(texts)),
            pa.ListArray.from_arrays(
                offsets, oov_tokens.take(missing_indices).cast(pa.binary())
            ),
            pa.ListArray.from_arrays(offsets, log_pseudo_counts[missing_indices]),
        ]

    def _held_counts(self, tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Look up each token's broadcast count, defaulting to zero.

        The hash table is built on `tokens` because it is the smaller side.
        """
        encoded = tokens.dictionary_encode()
        indices = pc.index_in(self._held, encoded.dictionary)
        counts = np.zeros(len(encoded.dictionary))
        counts[indices.drop_null()] = self._counts.filter(indices.is_valid())
        return counts.take(encoded.indices)

    def _spelled(self, tokens: pa.LargeBinaryArray) -> np.ndarray:
        num_pairs = pc.binary_length(tokens).to_numpy() + 1
        pair_log_probs = self._log_follows.take(_byte_pairs(tokens))
        return self._log_freed + np.add.reduceat(
            pair_log_probs, np.cumsum(num_pairs) - num_pairs
        )


def _count_tokens(batches):
    for _, texts in iter_text_slices(batches):
        yield tokenize(texts)[0].value_counts().flatten()


def _init_predictor(lexicon: Lexicon, shape: NetworkShape, seed: int) -> Predictor:
    """Build a predictor with a vocabulary of the top tokens, per-id counts and random weights."""
    top_tokens = lexicon.frequent.slice(0, shape.words)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(top_tokens["token"].to_pylist(), FIRST_WORD)
    }
    counts = np.zeros(shape.vocabulary)
    oov_ids = oov_id_range(shape)
    counts[FIRST_WORD : FIRST_WORD + len(top_tokens)] = top_tokens["n"].to_numpy()
    by_bucket = lexicon.counts.groupBy(
        (F.crc32("token") % len(oov_ids) + oov_ids.start).alias("id")
    )
    discounted = by_bucket.agg(F.sum(col("n") - 1).alias("n")).toArrow()
    counts[discounted["id"].to_numpy()] = discounted["n"].to_numpy()
    for token, token_id in vocabulary.items():
        counts[oov_ids[crc32(token) % len(oov_ids)]] -= counts[token_id] - 1
    counts[oov_ids.start :] += max(1, lexicon.distinct - len(vocabulary)) / len(oov_ids)
    return Predictor(
        shape, vocabulary, counts, shape.initial_weights(seed), np.ones(NUM_BYTE_PAIRS)
    )


def _make_shard_trainer(
    predictor: Predictor, batch_tokens: int, rate: float, seed: list[int]
):
    """Return a function that trains one replica on a shard.

    Its output concatenates a replica count of 1, the byte pair counts and the quantized weight
    deltas.
    """

    def train_shard(shard: int, text_batches) -> np.ndarray:
        rng = np.random.default_rng([*seed, shard])
        network = predictor.network()
        pair_counts = np.zeros(NUM_BYTE_PAIRS, np.int64)
        for texts in text_batches:
            ids, _, oov_tokens = predictor.encode(texts)
            for positions in iter_batches(
                rng.permutation(np.flatnonzero(ids != OUTSIDE)), batch_tokens
            ):
                network.learn(ids, positions, rate)
            pair_counts += np.bincount(
                _byte_pairs(oov_tokens), minlength=NUM_BYTE_PAIRS
            )
        weight_deltas = np.rint(
            (network.weights - predictor.weights) / WEIGHT_QUANTIZATION_STEP
        ).astype(np.int64)
        return np.concatenate([[1], pair_counts, weight_deltas])

    return train_shard


def _average_updates(predictor: Predictor, summed_updates: np.ndarray) -> Predictor:
    num_replicas, pair_counts, weight_deltas = np.split(
        summed_updates, [1, 1 + NUM_BYTE_PAIRS]
    )
    return replace(
        predictor,
        weights=(
            predictor.weights + weight_deltas * WEIGHT_QUANTIZATION_STEP / num_replicas
        ).astype(np.float32),
        byte_pair_counts=predictor.byte_pair_counts + pair_counts,
    )


def _byte_pairs(tokens: pa.LargeBinaryArray) -> np.ndarray:
    """Return the byte bigrams of all tokens in order, with a space before and after each token."""
    empty = pa.scalar(b"", tokens.type)
    space = pa.scalar(b" ", tokens.type)
    terminated = pc.binary_join_element_wise(tokens, empty, space)
    (concatenated,) = concat_by_offsets(terminated, np.array([0, len(tokens)]))
    values = np.frombuffer(b" " + concatenated, np.uint8).astype(np.uint16)
    return values[:-1] << 8 | values[1:]


def _count_words(text: str) -> int:
    is_non_space = (
        np.frombuffer(f" {text}".encode().translate(_BYTE_CLASS), np.uint8) != _BLANK
    )
    return np.count_nonzero(is_non_space[1:] > is_non_space[:-1])
