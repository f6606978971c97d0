"""Document quality filters with adaptive thresholds per language and source.

Signal distributions vary by group: German words are long, and programming forums contain many
symbols. Each signal is therefore summarized in a quantile sketch per language and source, and a
document is dropped if it is an outlier relative to its group's quartiles. The tolerance depends on
the interquartile range and the text length, since short texts have higher sampling variance. No
signal cutoff is hard-coded. Sketches are mergeable, so small groups can fall back to their language
or the whole corpus, and sketches from earlier crawls can be reused. No Python runs on executors.

Long texts are not truncated. Null text is treated as empty and fails the base rule. A null language
or source forms its own group. Thresholds are inclusive. Duplicate rows get the same result and are
counted once in the sketches. Extra columns are ignored, and preserved by `drop_low_quality`.
Empty input produces empty output.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shiptally.llm.corpus import let, clean_text
from shiptally.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^a-z\x20\p{L}\p{M}\x09-\x0D]"
WINDOW_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Texts that are too short to measure or mostly repetitive. Also excluded from the sketches.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

SKETCH_SIZE = 1024
# Two-stage aggregation: this many tasks pre-merge a group's sketches before the final merge.
NUM_MERGE_TASKS = 32


class Signal(NamedTuple):
    """A quality signal, defined as a ratio of counts.

    `units` names the column used as the sample size for its standard error. Repetition signals
    use the line count, because text tends to repeat in whole lines.
    """

    sql: str
    units: str = "n_words"
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", low_is_bad=True),
    "symbols_per_word": Signal("try_divide(n_symbols, n_words)"),
    "duplicate_line_share": Signal("try_divide(n_dup_lines, n_lines)", "n_lines"),
    "repeated_word_share": Signal("try_divide(n_repeat_words, n_words)", "n_lines"),
    "capital_share": Signal("try_divide(n_capitals, word_chars)"),
    "non_letter_share": Signal("try_divide(n_non_letters, word_chars)"),
}


def evaluate_quality(
    docs: DataFrame, *, fence: float = 3.0, min_texts: int = 100
) -> DataFrame:
    """Return counts and pass/fail results for each row of `docs` (doc_id, text, lang, source).

    `failed_rules` lists the signals that are more than `fence` standard errors outside the bounds
    from `compute_thresholds`.
    """
    evaluated = _apply_thresholds(measure(docs), fence, min_texts)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame, *, fence: float = 3.0, min_texts: int = 100
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns.

    Each row is materialized with its signals, so the only join is to the small thresholds table.
    """
    metrics = measure(docs, row=struct("*"))
    return _apply_thresholds(metrics, fence, min_texts).filter("kept").select("row.*")


def measure(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Compute each text's counts and signals, plus any `extra_columns`, without a shuffle."""
    text = col("text")
    passthrough = ["doc_id", "content", "origin", *extra_columns]
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("content"),
        struct("lang", "source").alias("origin"),
        clean_text("text").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    ).select(
        "*",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
        "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
    }
    with_counts = tokenized.select(
        *passthrough, *(n.cast("long").alias(name) for name, n in counts.items())
    )
    signals = (f"{signal.sql} AS {name}" for name, signal in SIGNALS.items())
    return with_counts.selectExpr(
        "*", f"{BASE_FAILURE_CONDITION} AS base_failed", *signals
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count distinct texts and build a KLL sketch of each signal, per language and source.

    A union of these results (e.g. one per crawl) is also valid input for `compute_thresholds`.
    """
    texts = (
        metrics.filter("NOT base_failed")
        .select("origin", "content", *SIGNALS)
        .distinct()
    )
    salted = texts.withColumn("part", spark_partition_id() % NUM_MERGE_TASKS).groupBy(
        "origin", "part"
    )
    sketches = (
        kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in SIGNALS
    )
    return _merged(salted.agg(count("*").alias("texts"), *sketches), "origin")


def compute_thresholds(sketches: DataFrame, fence: float, min_texts: int) -> DataFrame:
    """Return a `bounds` struct with each signal's `low` and `high` bound, per language and source.

    Each bound is `fence` interquartile ranges beyond its quartile. Quartiles come from the most
    specific pool with at least `min_texts` texts: the group (`level` 0) or its language (1),
    falling back to the whole corpus (2).
    """
    pool_members = sketches.selectExpr(
        "*",
        """explode(array(
            struct(0 AS level, origin.lang AS lang, origin.source AS source),
            struct(1 AS level, origin.lang AS lang, NULL AS source),
            struct(2 AS level, NULL AS lang, NULL AS source))) AS pool""",
    )
    pools = _merged(pool_members, "pool")
    bounds = struct(*(_compute_bounds(name, fence).alias(name) for name in SIGNALS))
    eligible_pools = pools.filter(
        (col("texts") >= min_texts) | (col("pool.level") == 2)
    )
    return (
        pool_members.select("origin", "pool")
        .join(eligible_pools.select("pool", bounds.alias("bounds")), "pool")
        .groupBy("origin")
        .agg(
            F.min("pool.level").alias("level"),
            min_by("bounds", "pool.level").alias("bounds"),
        )
    )


def _merged(sketches: DataFrame, key: str) -> DataFrame:
    merge_exprs = (
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in SIGNALS
    )
    return sketches.groupBy(key).agg(F.sum("texts").alias("texts"), *merge_exprs)


def _apply_thresholds(metrics: DataFrame, fence: float, min_texts: int) -> DataFrame:
    metrics = materialize(metrics)
    # KLL sketches are non-deterministic, so materialize the bounds to keep task retries consistent.
    thresholds = materialize(
        compute_thresholds(sketch_signals(metrics), fence, min_texts)
    )
    violations = (when(_is_out_of_bounds(name, fence), name) for name in SIGNALS)
    return (
        metrics.join(thresholds, "origin", "left")
        .withColumn("failed_rules", array_compact(array(*violations)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _is_out_of_bounds(name: str, fence: float) -> Column:
    """Check whether a signal is more than `fence` standard errors outside its bounds.

    A proportion over n units has a standard error of at most 1 / (2 sqrt(n)). For ratios whose
    median exceeds one, that error is scaled by the median.
    """
    bounds = col("bounds")[name]
    stderr = try_divide(
        greatest(bounds["median"], lit(1)), 2 * sqrt(SIGNALS[name].units)
    )
    return ~col(name).between(
        bounds["low"] - fence * stderr, bounds["high"] + fence * stderr
    )


def _compute_bounds(name: str, fence: float) -> Column:
    q1, median, q3 = (
        kll_sketch_get_quantile_double(name, lit(n / 4)) for n in (1, 2, 3)
    )
    margin = fence * (q3 - q1)
    low = q1 - margin if SIGNALS[name].low_is_bad else lit(0.0)
    return struct(low.alias("low"), median.alias("median"), (q3 + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n).

    Sorting the n-grams by hash finds candidate duplicates; comparing their words then rules out
    hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(hashes, lambda x: shiftright(x, 32))
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    covered = transform(
        duplicates["start"], lambda i: sequence(i, i + WINDOW_WORDS - 1)
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(words) > WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key is not unique. Elements must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
