"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

1. Words of length n and n + 1 share *length class* n, so each pair is compared in only one class.
2. A dictionary stores the grams that are too frequent within their class to be selective.
3. Each word is decomposed into its shortest substrings that are not in the dictionary.
4. Prefix filter: an edit only affects grams covering one position. All other grams are shared with
   the neighbor, so a word only needs to be indexed under one more gram than an edit can affect.
5. Count filter: words in the same posting list are verified if their gram overlap meets both
   words' lower bounds.

Words are treated as circular strings with an end marker. Wherever an edit occurs, the remainder is
a contiguous substring containing a full gram, so even the shortest words have a positive lower
bound and need no full scan.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    endswith,
    left,
    lit,
    log2,
    sequence,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StructType

from shiptally.llm.workers import map_batches, cache_per_worker
from shiptally.sources.scratch import materialize, materialize_measuring

END_MARKER = " "
WORDS_PER_TASK = 100_000
WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. They affect performance but never the result.

    Grams are `shortest` to `longest` characters long, and are extended while they occur more than
    `list_size` times. Because the dictionary is broadcast, this threshold is raised for large
    vocabularies so that at most `grams_per_length` grams of each length can exceed it.
    """

    shortest: int = 2
    longest: int = 12
    list_size: int = 32
    grams_per_length: int = 500_000


@dataclass(frozen=True)
class GramDictionary:
    """Frequent gram counts, as `frequent[class][gram]`. Their sub-grams are also frequent."""

    settings: IndexSettings
    frequent: dict[int, dict[str, int]]

    @classmethod
    def of(cls, settings: IndexSettings, *gram_tables: pa.Table) -> "GramDictionary":
        frequent = {}
        for table in gram_tables:
            for length_class, gram, count in zip(
                *table.to_pydict().values(), strict=True
            ):
                frequent.setdefault(length_class, {})[gram] = count
        return cls(settings, frequent)

    def decompose(self, word: str, length_class: int) -> list[tuple[int, str]]:
        """Split a word into (start offset, gram) pairs over its circular string."""
        frequent = self.frequent.get(length_class, {})
        size = len(word) + 1
        max_len = min(self.settings.longest, length_class)
        min_len = min(self.settings.shortest, max_len)
        circular = _circular_string(word, max_len)
        ends, end = [], 0
        for start in range(size):
            end = max(end, start + min_len)
            while end - start < max_len and circular[start:end] in frequent:
                end += 1
            ends.append(end)
        ends.append(ends[0] + size)
        # Skip a gram that ends at the same offset as the next one, since it contains that gram.
        return [
            (i, circular[i : ends[i]]) for i in range(size) if ends[i] < ends[i + 1]
        ]

    def signature(self, word: str, length_class: int) -> tuple[list[int], int]:
        """Return the word's distinct gram IDs, rarest first, and how many one edit can affect."""
        if not length_class:
            return [0], 0
        frequent = self.frequent.get(length_class, {})
        size = len(word) + 1
        gram_positions: dict[int, set[int]] = {}
        for start, gram in self.decompose(word, length_class):
            gram_id = frequent.get(gram, 0) << 32 | crc32(gram.encode())
            positions = {pos % size for pos in range(start, start + len(gram))}
            # An edit only removes a repeated gram if it overlaps every occurrence.
            gram_positions[gram_id] = gram_positions.get(gram_id, positions) & positions
        affected_counts = Counter(
            pos for positions in gram_positions.values() for pos in positions
        )
        del affected_counts[len(word)]
        return sorted(gram_positions), max(affected_counts.values(), default=0)


def near_pairs(
    words: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return each pair of rows at edit distance 1 once, as `left` and `right` structs.

    Values in the `word` column must be distinct.
    """
    words = words.filter("word IS NOT NULL")
    num_partitions = max(
        words.sparkSession.sparkContext.defaultParallelism,
        words.count() // WORDS_PER_TASK,
    )
    words, metrics = materialize_measuring(
        words.repartition(num_partitions, "word"),
        places=F.sum(2 * (F.length("word") + 1)),
    )
    gram_tables = list(find_frequent_grams(words, settings, metrics["places"] or 0))
    postings = materialize(_build_postings(words, settings, gram_tables))
    return (
        _find_candidate_pairs(postings)
        .filter(_is_one_edit_apart(col("left.row.word"), col("right.row.word")))
        .selectExpr("left.row AS left", "right.row AS right")
    )


def find_frequent_grams(
    words: DataFrame, settings: IndexSettings, num_positions: int
) -> Iterator[pa.Table]:
    """Yield one table of frequent grams (class, gram, count) per gram length.

    `num_positions` is the total number of gram start positions across all words and classes.
    Candidates are pruned Apriori-style: a gram is counted only if both its prefix and its suffix
    were frequent at the previous length.
    """
    spark, gram_table = words.sparkSession, None
    max_list_size = max(settings.list_size, num_positions // settings.grams_per_length)
    for length in range(settings.shortest, settings.longest + 1):
        get_previous = gram_table and cache_per_worker(
            spark, GramDictionary.of, settings, gram_table
        )

        def count_batch_grams(batches, length=length, get_previous=get_previous):
            for batch in batches:
                counts = _count_grams(
                    batch["word"].to_pylist(), length, get_previous and get_previous()
                )
                yield [c for c, _ in counts], [gram for _, gram in counts], list(
                    counts.values()
                )

        gram_table = (
            map_batches(
                words.select("word"),
                count_batch_grams,
                "class int, gram string, count long",
            )
            .groupBy("class", "gram")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > max_list_size)
            .toArrow()
        )
        if not gram_table:
            return
        yield gram_table


def _count_grams(
    words: list[str], length: int, prev_dictionary: GramDictionary | None
) -> Counter:
    counts = Counter()
    for word in words:
        circular = _circular_string(word, length)
        grams = [circular[start : start + length] for start in range(len(word) + 1)]
        for length_class in _length_classes(word):
            if length_class < length:
                continue
            if prev_dictionary is None:
                counts.update([(length_class, gram) for gram in grams])
            elif frequent := prev_dictionary.frequent.get(length_class):
                counts.update(
                    [
                        (length_class, g)
                        for g in grams
                        if g[1:] in frequent and g[:-1] in frequent
                    ]
                )
    return counts


def _build_postings(
    words: DataFrame, settings: IndexSettings, gram_tables: list[pa.Table]
) -> DataFrame:
    """Index each word's `row` under enough (class, gram) keys to share one with every neighbor.

    Each posting also carries all the word's `grams` and the minimum overlap required (`needs`).
    """
    get_dictionary = cache_per_worker(
        words.sparkSession, GramDictionary.of, settings, *gram_tables
    )

    def compute_signatures(batches):
        for batch in batches:
            for start in range(0, len(batch), WORD_BATCH_SIZE):
                rows = batch["row"].slice(start, WORD_BATCH_SIZE)
                signatures = [
                    (
                        row_index,
                        length_class,
                        *get_dictionary().signature(word, length_class),
                    )
                    for row_index, word in enumerate(rows.field("word").to_pylist())
                    for length_class in _length_classes(word)
                ]
                row_indices, *columns = map(list, zip(*signatures, strict=True))
                yield rows.take(row_indices), *columns

    rows = words.select(struct("*").alias("row"))
    signature_schema = StructType.fromDDL("class int, grams array<long>, affected int")
    return map_batches(
        rows, compute_signatures, StructType([*rows.schema, *signature_schema])
    ).selectExpr(
        "class",
        "explode(slice(grams, 1, affected + 1)) AS gram",
        "row",
        "grams",
        "size(grams) - affected AS needs",
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Self-join postings to find pairs with enough overlap, emitted only for their first shared gram."""
    overlap = "array_intersect(left.grams, right.grams)"
    same_length_postings = postings.filter("length(row.word) = class").alias("left")
    return (
        same_length_postings.join(
            postings.hint("merge").alias("right"), ["class", "gram"]
        )
        .filter("length(right.row.word) > class OR left.row.word < right.row.word")
        .filter(
            f"size({overlap}) >= greatest(left.needs, right.needs) AND {overlap}[0] = gram"
        )
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two distinct words are at edit distance 1.

    `other` must be the same length as `word` or one character longer. The common prefix is found
    by binary search, because `levenshtein` is quadratic even when given a threshold.
    """

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        new_len = prefix_len + call_function("shiftleft", lit(1), bit)
        return when(left(word, new_len) == left(other, new_len), new_len).otherwise(
            prefix_len
        )

    bits = sequence(log2(F.length(other) + 0.5).cast("int"), lit(0))
    suffix = substr(other, aggregate(bits, lit(0), extend_prefix) + 2)
    return endswith(word, suffix)


def _length_classes(word: str) -> range:
    return range(max(0, len(word) - 1), len(word) + 1)


def _circular_string(word: str, overlap: int) -> str:
    """Append the end marker and the word's first `overlap` characters, so grams can wrap around."""
    return word + END_MARKER + word[:overlap]
