"""Tests for importance resampling. All texts are synthetic."""

import hashlib
import math
import re
import string
from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiptally.llm import importance, jobs
from shiptally.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    fit_importance,
    resample,
)
from shiptally.statements import load_statement
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_matches_sql, rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def hash_ngrams(text: str | None, ngrams: HashedNgrams) -> list[int]:
    words = words_of(text)
    return [
        crc32(" ".join(words[start : start + length]).encode()) % ngrams.buckets
        for length in range(1, ngrams.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_selection(
    docs: list[tuple], targets: list[str], ngrams: HashedNgrams
) -> Counter:
    """Compute the expected (doc_id, n_features, weight, score, rank) rows by brute force.

    Half of the documents with at least two words are selected; all others get a null rank.
    """
    source_counts = Counter(
        bucket for _, text in docs for bucket in hash_ngrams(text, ngrams)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, ngrams)
    )

    def compute_log_ratio(bucket: int) -> int:
        numerator = (target_counts[bucket] + 1) * (source_total + ngrams.buckets)
        denominator = (source_counts[bucket] + 1) * (target_total + ngrams.buckets)
        return math.floor(1000 * math.log(numerator / denominator))

    source_total = source_counts.total()
    target_total = target_counts.total()
    scored = []
    for doc_id, text in docs:
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_ratios = list(map(compute_log_ratio, hash_ngrams(text, ngrams)))
        scored.append(
            (
                len(words_of(text)) >= 2,
                (
                    doc_id,
                    len(log_ratios),
                    sum(log_ratios),
                    sum(log_ratios) + gumbel_noise,
                ),
            )
        )
    scored.sort(key=lambda item: (not item[0], -item[1][3], item[1][0] or 0))
    sample_size = sum(is_eligible for is_eligible, _ in scored) // 2
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, (_, row) in enumerate(scored, 1)
    )


@given(
    st.text("aB9 _\n\x85\xa0éÉ日", max_size=60), st.integers(1, 4), st.integers(1, 9)
)
def test_incremental_checksums_match_full_ngram_checksums(text, max_n, chunk_bytes):
    ngrams = HashedNgrams(max_n, 2**32)
    counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "STRETCH_BYTES", chunk_bytes)
        assert ngrams.count_into(counts, text) == len(words_of(text))
    assert counts == Counter(hash_ngrams(text, ngrams))


@pytest.mark.parametrize("ngrams", [HashedNgrams(), HashedNgrams(3, 97)])
def test_resampling_edge_cases_matches_brute_force(spark, ngrams):
    texts = [prose(seed, 40) for seed in range(30)]
    targets = [prose(3, 40), None, "Two words"]
    doc_rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    expected = reference_selection(
        [*doc_rows, doc_rows[-1], (None, None)], targets, ngrams
    )
    docs_df = make_edge_case_documents(spark, texts)
    model = fit_importance(docs_df, documents(spark, targets), ngrams)
    for input_df in (docs_df, docs_df.repartition(7)):
        resampled_df = resample(input_df, model, percent=50, min_words=2, seed=7)
        assert Counter(rows(resampled_df.drop("n_words"))) == expected


def test_selects_documents_similar_to_target(spark):
    on_topic = "orbit planet comet telescope " * 10
    docs_df = documents(
        spark, [on_topic if i % 10 == 0 else prose(i, 40) for i in range(50)]
    )
    model = fit_importance(
        docs_df, documents(spark, ["The planet, its orbit and a comet."] * 50)
    )
    selected_df = resample(docs_df, model, percent=10).filter("rank IS NOT NULL")
    assert sorted(collect_by_id(selected_df, "rank")) == [0, 10, 20, 30, 40]


def test_breaks_score_ties_by_smaller_id(spark):
    def collect_scores(log_ratios: list[int]) -> dict:
        docs_df = make_df(spark, [(2, "a"), (1, "d")], DOCUMENTS_SCHEMA)
        model = ImportanceModel(HashedNgrams(1, 2), log_ratios)
        return collect_by_id(resample(docs_df, model, percent=50), "score", "rank")

    noise = {doc_id: score for doc_id, (score, _) in collect_scores([0, 0]).items()}
    assert (crc32(b"d") % 2, crc32(b"a") % 2) == (0, 1)
    assert collect_scores([-noise[1], -noise[2]]) == {1: (0, 1), 2: (0, None)}


def test_empty_source_returns_no_rows_and_empty_target_is_uniform(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, ["word"])
    assert resample(
        empty_df, fit_importance(empty_df, single_doc_df), percent=10
    ).isEmpty()
    resampled_df = resample(
        single_doc_df, fit_importance(single_doc_df, empty_df), percent=100
    )
    assert collect_by_id(resampled_df, "weight", "rank") == {
        0: (math.floor(1000 * math.log(10_001 / 20_000)), 1)
    }


def test_job_matches_reference_sql(spark, sample):
    resampled_df = jobs.resampled_documents(spark, sample)
    assert (
        assert_matches_sql(resampled_df, load_statement("resampled_documents"), sample)
        > 0
    )
