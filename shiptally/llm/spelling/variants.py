"""Tokenize and count words, and map spelling variants to their canonical forms and roots."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from shiptally.llm.corpus import clean_text
from shiptally.llm.spelling.gram_index import IndexSettings, near_pairs
from shiptally.operators.hierarchies import find_roots
from shiptally.sources.scratch import materialize, temporary_steps

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"


def words_of(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return (doc_id, word) for each run of `min_length` or more Latin-1 letters, lowercasing A-Z."""
    tokens = regexp_extract_all(
        clean_text("text"), lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    token = col("run")
    # `translate` is slow, so only apply it to the few tokens that contain an uppercase letter.
    lowercased = when(lower(token) == token, token).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    occurrences = docs.select("doc_id", explode_outer(tokens).alias("run"))
    return occurrences.filter(token.isNotNull()).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return (word, n) for words with at least `min_length` code points and `min_count` rows."""
    # Tying the length check to the aggregate prevents predicate pushdown, so it runs once per
    # distinct word rather than once per row.
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.filter(when(length("word") >= min_length, col("n")) >= min_count)


def group_variants(
    words: DataFrame, *, dominance: float = 5, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Add `form`, `root`, `n_near` and `form_n` (the form's count) to distinct `words` (word, n).

    A word's canonical `form` is its most frequent neighbor at edit distance 1, provided that
    neighbor is at least `dominance` times as frequent as the word. `root` is found by following
    forms transitively; a word without a form is its own root.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    with temporary_steps() as keep:
        words = materialize(words.select("word", "n"))
        neighbors = near_pairs(words, index).selectExpr(
            "stack(2, left.word, right, right.word, left) AS (word, near)"
        )
        top_neighbor = F.min(struct((-col("near.n")).alias("falling"), "near.word"))
        neighbor_stats = neighbors.groupBy("word").agg(
            count("*").alias("n_near"), top_neighbor.alias("best")
        )
        is_variant = -col("best.falling") >= dominance * col("n")
        word_forms = words.join(neighbor_stats, "word", "left").select(
            "word",
            when(is_variant, col("best.word")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, -col("best.falling")).alias("form_n"),
        )
        word_forms = keep(materialize(word_forms))
    variants = word_forms.filter("form IS NOT NULL").selectExpr(
        "word AS id", "form AS parent_id"
    )
    root_forms = variants.selectExpr("id AS root_id", "parent_id AS root")
    roots = (
        find_roots(variants)
        .join(root_forms, "root_id")
        .selectExpr("id AS word", "root")
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
