import random
import re
from collections import Counter
from math import ceil, sqrt

import pytest

from shiptally.llm import jobs, quality
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
)
from tests.support import rows


def counted_by_hand(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def with_symbols(text: str) -> str:
    return text.replace(" ", "* ")


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    unique_words = [f"w{n}" for n in range(39)]
    texts += [
        "a a a",
        "a a a a",
        " ".join(unique_words + unique_words[:13]),
        " ".join(unique_words + unique_words[:14]),
    ]
    evaluated_df = quality.evaluate_quality(make_edge_case_documents(spark, texts))
    expected = dict(enumerate(map(counted_by_hand, EDGE_CASE_TEXTS + texts)))
    assert collect_by_id(
        evaluated_df, *quality.COUNT_COLUMNS, "base_failed"
    ) == expected | {None: expected[0]}
    assert evaluated_df.count() == len(expected) + 2
    assert evaluated_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    baseline_rows = [(n, prose(n), "en", "news") for n in range(90)]
    baseline_rows += [(n, with_symbols(prose(n)), "en", "code") for n in range(90, 110)]
    symbol_text = with_symbols(prose(0))
    test_rows = [
        (200, symbol_text, "en", "code"),
        (201, symbol_text, "en", "news"),
        (202, symbol_text, "en", None),
        (203, symbol_text, None, None),
        (204, prose(204).upper(), "en", "news"),
        (205, prose(205), "xx", "rare"),
    ]
    evaluated_df = quality.evaluate_quality(
        make_df(spark, baseline_rows + test_rows, DOCUMENTS_SCHEMA), min_texts=20
    )
    assert collect_by_id(evaluated_df.filter("NOT kept"), "failed_rules") == {
        **dict.fromkeys([201, 202, 203], ["symbols_per_word", "non_letter_share"]),
        204: ["capital_share"],
    }


@pytest.mark.parametrize("fence", [0, 1])
def test_verdicts_match_exact_per_source_quartiles_rather_than_a_global_cutoff(
    spark, fence
):
    """Both sources have the same upper quartile, so only the IQR separates their thresholds."""
    symbol_counts = {
        "narrow": [30] * 37 + [36, 50, 90],
        "wide": [0, 15, 30] * 12 + [30, 36, 50, 90],
    }
    records, expected = [], {}
    for source, counts in symbol_counts.items():
        q1, q3 = (
            sorted(counts)[ceil(len(counts) * quantile) - 1] / 120
            for quantile in (0.25, 0.75)
        )
        for count in counts:
            expected[len(records)] = count / 120 > q3 + fence * (
                q3 - q1 + 0.5 / sqrt(120)
            )
            records.append(
                (
                    len(records),
                    prose(len(records)).replace(" ", "* ", count),
                    "en",
                    source,
                )
            )
    evaluated_df = quality.evaluate_quality(
        make_df(spark, records, DOCUMENTS_SCHEMA), fence=fence, min_texts=40
    )
    assert (
        collect_by_id(evaluated_df, "array_contains(failed_rules, 'symbols_per_word')")
        == expected
    )
    assert evaluated_df.filter("kept != (size(failed_rules) = 0)").isEmpty()
    assert (expected[38], expected[78]) == (True, not fence)


def test_duplicate_low_quality_documents_do_not_skew_thresholds(spark):
    texts = [prose(n) for n in range(30)] + [with_symbols(prose(0))] * 60
    assert rows(quality.drop_low_quality(documents(spark, texts)), "doc_id") == [
        (n,) for n in range(30)
    ]


def test_merged_sketches_give_same_thresholds_as_full_dataset(spark):
    texts = [prose(n).replace(" ", "* ", n) for n in range(80)]
    metrics_df = quality.measure(documents(spark, texts))
    even_sketches, odd_sketches = (
        quality.sketch_signals(metrics_df.filter(f"doc_id % 2 = {n}")) for n in (0, 1)
    )
    merged, expected = (
        rows(quality.compute_thresholds(sketches, fence=3.0, min_texts=50))
        for sketches in (
            even_sketches.union(odd_sketches),
            quality.sketch_signals(metrics_df),
        )
    )
    assert merged == expected
    assert merged[0][2]["symbols_per_word"]["high"] == 59 / 120 + 3 * (
        59 / 120 - 19 / 120
    )


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    docs = make_edge_case_documents(spark, [prose(1)])
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.schema.names == docs.schema.names
    assert rows(filtered_df, "text", "kept") == [(prose(1), "extra")] * 2
    duplicate_id_rows = [
        (doc_id, text) for doc_id in (7, None) for text in (prose(2), "too short")
    ]
    filtered_df = quality.drop_low_quality(
        make_df(spark, duplicate_id_rows, DOCUMENTS_SCHEMA)
    )
    assert rows(filtered_df, "doc_id", "text") == [(None, prose(2)), (7, prose(2))]


def test_empty_input_yields_no_verdicts(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()


def test_measure_plan_has_no_python_udf_or_shuffle(spark, tiny, capsys):
    quality.measure(spark.read.parquet(f"{tiny}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_verdicts_match_quality_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    evaluated_df = (
        jobs.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert evaluated_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
