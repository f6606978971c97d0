"""Tests for the Bloom filter, which may return false positives but never false negatives."""

import pytest

from shiptally.operators.sieve import MAX_WORDS, Sieve, split_by_bloom_filter
from tests.support import rows


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = Sieve.of(spark.range(0, 200_000, 4))
    candidate_df, rejected_df = bloom_filter.split(
        spark.range(200_000).selectExpr("int(id) AS id")
    )
    assert candidate_df.filter("id % 4 = 0").count() == 50_000
    assert candidate_df.count() == 200_000 - rejected_df.count() < 50_000 + 300


def test_split_preserves_nulls_duplicates_and_conflicting_column_names(spark):
    records = [(None, 1, "a"), ("k", None, "b"), ("k", None, "b"), ("other", 2, "c")]
    df = spark.createDataFrame(records, "word string, bits int, `row.held` string")
    keys = df.filter("word IS DISTINCT FROM 'other'").select("word", "bits")
    assert list(map(rows, Sieve.of(keys).split(df))) == [records[:3], records[3:]]
    assert list(map(rows, Sieve.of(keys.limit(0)).split(df))) == [[], records]


@pytest.mark.parametrize(
    ("max_words", "most_undecided"), [(MAX_WORDS, 100), (8, 30_000)]
)
def test_split_is_exact_even_with_saturated_filters(spark, max_words, most_undecided):
    df = spark.range(30_000)
    allowed_df = df.filter("id % 3 > 0")
    accepted_df, undecided_df = split_by_bloom_filter(
        df, df.filter("id % 3 = 0 OR id = 1"), allowed_df, max_words
    )
    assert rows(accepted_df.union(undecided_df.join(allowed_df, "id"))) == rows(
        allowed_df
    )
    assert (1,) in rows(undecided_df) and undecided_df.count() <= most_undecided


def test_split_does_not_shuffle_rows(spark, capsys):
    for df in split_by_bloom_filter(
        spark.range(100), spark.range(10), spark.range(10, 100)
    ):
        df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
