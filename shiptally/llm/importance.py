"""Select documents that resemble a target corpus using importance resampling.

Word n-grams are hashed into buckets, and each corpus is modelled as a distribution over them. A
bucket's gain is its target-to-source log probability ratio, and a document's weight is the sum of
its n-grams' gains. Taking the top weights after adding Gumbel noise performs weighted sampling
without replacement (Xie et al., 2023). Gains and noise are integer thousandths of a nat, and the
noise is derived from `doc_id`, so the sample is deterministic across clusters and retries.

Text is processed as UTF-8 bytes. Only A-Z are lowercased, and a word is a run of ASCII letters,
digits and non-ASCII characters. Text is never shuffled: the shuffles carry only one count per task
and bucket, and four numbers per document.

Null or empty text has no n-grams and a weight of 0. Very long text is processed in chunks without
truncation. Ties are broken by ascending `doc_id`. A null `doc_id` sorts first and gets the same
noise as an empty string. Duplicate rows are counted and ranked separately. Other columns are
ignored. An empty target gives a uniform target distribution, and empty input produces empty output.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    lit,
    ln,
    sha2,
    struct,
    substring,
    when,
)

from shiptally.llm.corpus import clean_text
from shiptally.llm.workers import map_batches, map_texts, iter_text_slices
from shiptally.operators.ranking import add_row_number
from shiptally.session import map_concurrently
from shiptally.sources.scratch import materialize_measuring

UNITS_PER_NAT = 1000
STRETCH_BYTES = 1 << 16

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to `longest` words, hashed into `buckets` with CRC-32."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("longest and buckets must be positive")

    def count_into(self, counts: Counter, text: str) -> int:
        """Add the text's n-gram buckets to `counts` and return its word count.

        N-gram strings are never built: each prefix's checksum seeds the CRC of the next word.
        """
        to_bucket = self.buckets.__rmod__
        num_words = 0
        overlap = []
        for batch in _iter_word_batches(text.encode().translate(_NORMALIZATION_TABLE)):
            words = overlap + batch
            checksums = list(map(crc32, words))
            for length in range(1, self.longest + 1):
                if length > 1:
                    checksums = list(
                        map(crc32, map(b" ".__add__, words[length - 1 :]), checksums)
                    )
                already_counted = max(0, len(overlap) - length + 1)
                counts.update(map(to_bucket, checksums[already_counted:]))
            num_words += len(batch)
            overlap = words[max(0, len(words) - self.longest + 1) :]
        return num_words


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weights, where `gains[bucket]` is the target-to-source log probability ratio."""

    ngrams: HashedNgrams
    gains: list[int]

    def weigh(self, text: str) -> tuple[int, int, int]:
        """Return the text's word count, n-gram count and log importance weight."""
        counts = Counter()
        num_words = self.ngrams.count_into(counts, text)
        return (
            num_words,
            counts.total(),
            sum(self.gains[bucket] * n for bucket, n in counts.items()),
        )


def fit_importance(
    source: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on the `text` of all rows in both corpora, with add-one smoothing."""
    source_counts, target_counts = map_concurrently(
        source.sparkSession,
        lambda corpus: count_ngram_buckets(corpus, ngrams),
        [source, target],
    )
    source_total = float(source_counts.total() + ngrams.buckets)
    target_total = float(target_counts.total() + ngrams.buckets)
    ratios = (
        (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in range(ngrams.buckets)
    )
    return ImportanceModel(
        ngrams, [floor(UNITS_PER_NAT * log(ratio)) for ratio in ratios]
    )


def count_ngram_buckets(corpus: DataFrame, ngrams: HashedNgrams) -> Counter:
    """Count the corpus's n-grams per hash bucket."""

    def count_partition(batches):
        counts = Counter()
        for _, texts in iter_text_slices(batches):
            for text in texts:
                ngrams.count_into(counts, text)
        yield list(counts), list(counts.values())

    partial_counts = map_batches(
        corpus.select(clean_text("text").alias("text")),
        count_partition,
        "bucket int, n long",
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("n").collect()))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features`, `weight`, noisy `score` and `rank`.

    Samples `percent`% (rounded down) of the documents with at least `min_words` words. Sampled
    documents are ranked from 1 by descending score; all others have a null rank.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    weighted = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: map(list, zip(*map(model.weigh, texts), strict=True)),
        "n_words long, n_features long, weight long",
    )
    is_eligible = col("n_words") >= min_words
    scored, metrics = materialize_measuring(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)),
        taking_part=count_if(is_eligible),
    )
    sort_key = struct((-col("score")).alias("falling"), "doc_id")
    ranking_input = scored.select(
        "*", is_eligible.alias("takes_part"), sort_key.alias("order")
    )
    is_sampled = is_eligible & (col("place") <= percent * metrics["taking_part"] // 100)
    return add_row_number(ranking_input, "takes_part", "order", "place").select(
        *scored.columns, when(is_sampled, col("place")).alias("rank")
    )


def _iter_word_batches(normalized: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a normalized text in batches of bounded size."""
    start = 0
    while (end := normalized.find(b" ", start + STRETCH_BYTES)) >= 0:
        yield normalized[start:end].split()
        start = end
    yield normalized[start:].split()


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), clean_text("doc_id")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-UNITS_PER_NAT * ln(-ln(uniform)))
