"""Lexicon induction: find the words and stems that are predictive of toxicity."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    min_by,
    split,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shiptally.llm.toxicity.voters import extract_terms, words_of
from shiptally.llm.workers import map_texts
from shiptally.sources.scratch import discard, materialize_measuring

MIN_PRECISION = 0.8
# Minimum log-likelihood ratio, in nats. About 1 in 3,000 terms reaches this by chance.
MIN_EVIDENCE = 8.0


def find_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the terms that predict toxicity, given `text` and `positive` (a label or probability).

    A term must occur mostly in toxic texts, and the association must be statistically significant.
    All qualifying terms are returned, so the result size is bounded only by the examples.
    Near-duplicate texts are counted once; otherwise all of their words would appear significant.
    """

    def extract_keys_and_terms(texts):
        tokenized = [words_of(text) for text in texts]
        return [_minhash_key(words) for words in tokenized], [
            " ".join(extract_terms(words)) for words in tokenized
        ]

    rows = examples.select("positive", xxhash64("text").alias("draw"), "text")
    deduplicated, metrics = materialize_measuring(
        map_texts(rows, extract_keys_and_terms, "family long, terms string")
        .groupBy("family")
        .agg(
            min_by(struct("positive", "terms"), struct("draw", "positive")).alias(
                "first"
            )
        )
        .select("family", "first.*"),
        # Weight the base rate by length, since longer texts contain more terms.
        usual=expr("try_divide(sum(positive * length(terms)), sum(length(terms)))"),
    )
    base_rate = min(max(metrics["usual"] or 0, 1e-6), 1 - 1e-6)
    occurrences = deduplicated.select(
        "family", "positive", explode(split("terms", " ")).alias("term")
    )
    precision = col("share")
    kl_divergence = precision * log(precision / base_rate) + coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    significant_terms = (
        occurrences.groupBy("term")
        .agg(count("*").alias("texts"), avg("positive").alias("share"))
        .filter((precision >= max(MIN_PRECISION, base_rate)) & (col("term") != ""))
        .select("term", (col("texts") * kl_divergence).alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    terms = sorted(row.term for row in significant_terms.collect())
    discard(deduplicated)
    return terms


def _minhash_key(words: list[str]) -> int:
    """Return the MinHash of a text's word bigrams, which most of its near-duplicates share."""
    bigrams = map(" ".join, pairwise([*words, ""]))
    return min(map(xxh64_intdigest, map(str.encode, bigrams)), default=0) >> 1
