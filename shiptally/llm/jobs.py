"""Jobs that run the operators on a directory of tables with production settings.

The directory must contain whichever of these Parquet tables the job reads: `documents` (doc_id,
text, lang, source), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding), `conversations`
(conv_id, turn, role, text), `captures` (page_id, url, fetched_at), `list_entries` (list_name,
pattern, action, listed_at, expires_at), `pages` (page_id, url, html) and `benchmark` (text). When
an operator's output is large, the job returns digests instead, which can be used to compare runs or
implementations.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shiptally.llm import chat, spelling, toxicity, warc
from shiptally.llm.bpe import encode_documents, read_ranks
from shiptally.llm.chunks import tokenizer_path
from shiptally.llm.corpus import read_table
from shiptally.llm.embeddings import find_embedding_components
from shiptally.llm.importance import fit_importance, resample
from shiptally.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from shiptally.llm.packing import pack_documents
from shiptally.llm.pii import find_pii, fit_pii_model
from shiptally.llm.pii.candidates import BASE_KINDS
from shiptally.llm.quality import evaluate_quality
from shiptally.llm.simhash import find_simhash_components
from shiptally.llm.url_lists import evaluate_captures
from shiptally.sources.layout import DEFAULT_AS_OF
from shiptally.sources.scratch import materialize, new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# Shorter words have too many valid words with similar spellings; rarer ones give too little signal.
MIN_VARIANT_LENGTH = 6
MIN_VARIANT_COUNT = 5

# Hold out the labels of 25% of the documents from training so they can be used for evaluation.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its group."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the PII spans in each document."""
    docs = read_table(spark, sf_dir, "documents")
    return compute_span_digests(find_pii(docs, fit_pii_model(docs)))


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = encode_documents(
        read_table(spark, sf_dir, "documents"), ranks, decode_again=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first `doc_id` in its component."""
    return find_simhash_components(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest `vec_id` in its component."""
    return find_embedding_components(read_table(spark, sf_dir, "embeddings"))


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each one's pseudo-likelihood."""
    docs = read_table(spark, sf_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that the loss is computed on."""
    return chat.format_chats(read_table(spark, sf_dir, "conversations"))


def capture_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each capture passes the URL lists in effect at fetch time, and the reason."""
    captures = read_table(spark, sf_dir, "captures")
    return evaluate_captures(captures, read_table(spark, sf_dir, "list_entries"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank those in the 10% sample."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_importance(docs, read_table(spark, sf_dir, "benchmark"))
    resampled = resample(docs, model, percent=10, min_words=20, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def archived_pages(
    spark: SparkSession,
    sf_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each page's record."""
    pages = read_table(spark, sf_dir, "pages")
    archives = warc.write_archives(
        pages, archive_dir or new_scratch_path(spark, "warc"), captured_at
    )
    return compute_record_digests(warc.read_archives(archives))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each word in the documents to the much more frequent spelling it is a variant of."""
    return group_frequent_variants(
        spelling.words_of(read_table(spark, sf_dir, "documents"), MIN_VARIANT_LENGTH)
    )


def group_frequent_variants(occurrences: DataFrame) -> DataFrame:
    """Count the `word` column and group the variants that meet the minimum length and count."""
    word_counts = spelling.count_words(
        occurrences, MIN_VARIANT_LENGTH, MIN_VARIANT_COUNT
    )
    return spelling.group_variants(word_counts)


def compute_record_digests(records: DataFrame) -> DataFrame:
    """Return each page's payload size and digest, resolving revisits to their original record."""
    digests = records.selectExpr(
        "record_id",
        "record_type",
        "refers_to",
        "bigint(fields['page-id']) AS page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(digests), "page_id", *payload_cols
    ).selectExpr(
        "page_id",
        *(
            f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}"
            for name in payload_cols
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's token ids and checksum."""
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(docs, tokenizer_file, end_id=EOS_TOKEN_ID).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "cost", "ids"),
    )


def compute_span_digests(pii_df: DataFrame) -> DataFrame:
    """Summarize `find_pii` output as base span counts and digest, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trained text parsed back from the output.

    SHA-256 cannot be combined from partial results, so unlike the formatting step this collects
    each conversation into a single row.
    """
    parsed = chat.format_chats(turns).select(
        "conv_id",
        "part",
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_trained_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").alias("chars"),
    )
    lines = expr(
        r"concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n'))"
    )
    parts = sort_array(collect_list(struct("part", lines.alias("lines"), "trained")))
    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_ws("", parts["lines"]), 256).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(concat_ws("", parts["trained"]), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
