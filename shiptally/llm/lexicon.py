"""Token frequency table for a corpus. Its size grows with the corpus."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, floor, length, log2

from shiptally.sources.scratch import materialize_measuring

# Longer tokens are never collected, so limiting the token count also bounds the size in bytes.
MAX_BROADCAST_TOKEN_LENGTH = 48


@dataclass(frozen=True)
class Lexicon:
    """Token frequencies: `counts` has `distinct` rows of (`token`, `n`), with `n` totalling `total`.

    `frequent` is a bounded local copy of the top rows, sorted by descending count, then by token.
    """

    counts: DataFrame
    frequent: pa.Table
    distinct: int
    total: int

    @classmethod
    def of(cls, partial_counts: DataFrame, top_k: int) -> "Lexicon":
        """Sum `n` by `token`, materialize to shared storage and collect the `top_k` tokens."""
        counts, metrics = materialize_measuring(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n")),
            distinct=count("*"),
            total=F.sum("n"),
        )
        return cls(
            counts,
            _select_most_frequent(counts, top_k),
            metrics["distinct"],
            metrics["total"] or 0,
        )


def _select_most_frequent(counts: DataFrame, top_k: int) -> pa.Table:
    """Collect the `top_k` tokens, pruning rows before the sort with a histogram of <= 256 bins."""
    short_tokens = counts.filter(length("token") <= MAX_BROADCAST_TOKEN_LENGTH)
    count_bin = floor(4 * log2("n"))
    min_bin, running_total = 0, 0
    for min_bin, num_tokens in sorted(
        short_tokens.groupBy(count_bin).count().collect(), reverse=True
    ):
        running_total += num_tokens
        if running_total >= top_k:
            break
    return (
        short_tokens.filter(count_bin >= min_bin)
        .orderBy(desc("n"), "token")
        .limit(top_k)
        .toArrow()
    )
