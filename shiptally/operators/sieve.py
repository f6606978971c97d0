"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match a join.

A `Sieve` is a blocked Bloom filter (Putze et al., 2007) stored as a DataFrame: each key sets a few
bits in one 64-bit word. The number of words is capped, so the filter can be broadcast regardless of
the number of keys. Too many keys only send more false positives to the exact join.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shiptally.sources.files import HadoopFolder
from shiptally.sources.scratch import materialize

# At this load factor, the false positive rate is about 0.1%.
KEYS_PER_WORD = 2
BITS_PER_KEY = 5
# A word and its index are two longs, so a broadcast holds at most 32 MB of data.
MAX_WORDS = 1 << 21
# Many merges run concurrently, so each gets a quarter of that budget.
MERGE_WORDS = MAX_WORDS // 4

# Below this total input file size, shuffling the rows is cheaper than building a Bloom filter.
BLOOM_FILTER_MIN_BYTES_CONF = "spark.shiptally.sieveBytes"
DEFAULT_BLOOM_FILTER_MIN_BYTES = 4 << 20


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of `size` words. `words` holds the non-zero ones; `types` is the key schema."""

    words: DataFrame
    size: int
    types: dict[str, str]

    @classmethod
    def of(cls, keys_df: DataFrame, max_words: int = MAX_WORDS) -> "Sieve":
        """Build a filter from `keys_df`, which is scanned twice. Null is treated as a regular value."""
        num_words = min(max_words, 1 + keys_df.count() // KEYS_PER_WORD)
        key_types = dict(keys_df.dtypes)
        probes_df = keys_df.select(*_build_bloom_probe(key_types, num_words))
        words_df = probes_df.groupBy("word").agg(bit_or("bits").alias("held"))
        return cls(materialize(words_df), num_words, key_types)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that might match a key and rows that definitely do not."""
        probed_df = df.select(
            struct("*").alias("row"), *_build_bloom_probe(self.types, self.size)
        )
        probed_df = probed_df.join(broadcast(self.words), "word", "left")
        might_match = expr("coalesce(held, 0) & bits = bits")
        return probed_df.filter(might_match).select("row.*"), probed_df.filter(
            ~might_match
        ).select("row.*")

    def passed(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]


class BloomKeySet:
    """Exact semi and anti joins that pre-filter large inputs so only likely matches are shuffled.

    As in any join, a null key matches nothing. The keys are materialized on the first large input.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.distinct()

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that match a key and rows that do not."""
        candidates_df, non_candidates_df = (
            self._sieve.split(df) if should_use_bloom_filter(df) else (df, None)
        )
        matched_df, unmatched_df = (
            candidates_df.join(self._keys, self._keys.columns, how).select(df.columns)
            for how in ("left_semi", "left_anti")
        )
        return matched_df, (
            unmatched_df
            if non_candidates_df is None
            else unmatched_df.union(non_candidates_df)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]

    @cached_property
    def _sieve(self) -> Sieve:
        self._keys = materialize(self._keys)
        return Sieve.of(self._keys, MERGE_WORDS)


def split_by_bloom_filter(
    df: DataFrame, denied: DataFrame, allowed: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Pre-filter wide rows against denied and allowed keys without shuffling the rows.

    Every row's key must be in `denied`, `allowed` or both. Returns the rows that are definitely not
    denied, and the few that might be in both and so need an exact join. The remaining rows are
    definitely not allowed and are dropped. Each of the two results scans `df`.
    """
    denied_filter = Sieve.of(denied, max_words)
    overlap_filter = Sieve.of(materialize(denied_filter.passed(allowed)), max_words)
    maybe_denied_df, accepted_df = denied_filter.split(df)
    return accepted_df, overlap_filter.passed(maybe_denied_df)


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether the input files reach the Bloom filter size threshold, stopping once they do."""
    spark = df.sparkSession
    min_bytes = int(
        spark.conf.get(BLOOM_FILTER_MIN_BYTES_CONF, None)
        or DEFAULT_BLOOM_FILTER_MIN_BYTES
    )
    split_paths = (unquote(file).rpartition("/") for file in df.inputFiles())
    file_sizes = (
        HadoopFolder(spark, directory).size(name) for directory, _, name in split_paths
    )
    return any(total >= min_bytes for total in accumulate(file_sizes))


def _build_bloom_probe(
    key_types: dict[str, str], num_words: int
) -> tuple[Column, Column]:
    """Return a key's `word` index and `bits` mask. Shifts use only the low six bits of the distance."""
    key_hash = xxhash64(*(col(name).cast(dtype) for name, dtype in key_types.items()))
    bit_positions = (shiftright(F.hash(key_hash), 6 * n) for n in range(BITS_PER_KEY))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return pmod(key_hash, lit(num_words)).alias("word"), bitmask.alias("bits")
