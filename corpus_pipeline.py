"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Every
stage except the last preserves its input columns, regardless of their names. All stages process
texts without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shiptally.llm import jobs, pii, quality, simhash, toxicity
from shiptally.llm.corpus import read_table
from shiptally.sources.scratch import discard, materialize, temporary_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. A text exactly
    at a threshold is kept, and duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop those it flags as toxic.

    Null and empty texts score the same as any text with no toxic features; null labels are ignored.
    A score exactly at the threshold is dropped. Duplicate rows are either all kept or all dropped.
    """
    model = toxicity.fit_toxicity_model(docs, jobs.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 2).

    Null and empty texts count as duplicates of each other. Identical rows are deduplicated, and
    rows with a null `doc_id` are deduplicated by text.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and documents without PII are unchanged.

    A null text stays null. Overlapping spans share one placeholder, and duplicate rows are
    redacted identically.
    """
    return pii.redact(docs, pii.fit_pii_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position.

    A null or empty text yields only the end-of-text token, and long texts are split into pieces.
    Ties in length are broken by `doc_id`. Duplicate rows and rows with a null `doc_id` are
    packed too.
    """
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to the shared directory.

    See each stage for its edge cases. The result is empty if every document is filtered out.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        discard(previous_docs)
    return docs
