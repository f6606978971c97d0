import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, rank, row_number

from shiptally.operators import frames
from shiptally.operators.asof import as_of_join
from shiptally.operators.ranking import add_row_number, rank_by_count
from tests.support import START, assert_same_rows, rows


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward, strict):
    rng = random.Random(5)
    times = [None, *(START + timedelta(minutes=20 * n) for n in range(60))]
    left_rows, right_rows = (
        [(n, rng.choice(["a", "a", "b", None]), rng.choice(times)) for n in range(size)]
        for size in (300, 60)
    )

    def find_nearest(key, time):
        matches = [(t, n) for n, k, t in right_rows if key and time and t and k == key]
        matches = [
            (t, n)
            for t, n in matches
            if (not strict if t == time else (t > time) == forward)
        ]
        return (min if forward else max)(matches)[1] if matches else None

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left, right = (
        session.createDataFrame(r, "n int, key string, at timestamp")
        for r in (left_rows, right_rows)
    )
    joined = as_of_join(left, right, "key", "at", forward=forward, strict=strict)
    assert rows(joined, "n", "match.n AS found") == [
        (n, find_nearest(key, time)) for n, key, time in left_rows
    ]


def test_as_of_join_splits_hot_key_and_timestamp_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left = session.range(8000).selectExpr("id", "'hot' AS key", "5 AS at")
    right = session.range(9).selectExpr(
        "'hot' AS key", "int(id) AS at", "id * 7 % 9 AS rank"
    )
    joined = as_of_join(left, right, "key", "at", prefer=["rank"])
    assert rows(joined.groupBy("match.at", "match.rank").count()) == [(5, 8, 8000)]
    partition_sizes = (
        session.read.parquet(*joined.inputFiles()).groupBy("_range").count()
    )
    assert max(size for _, size in rows(partition_sizes)) < 2000


def test_rank_by_count_matches_window_rank(spark):
    counts = spark.range(200).selectExpr(
        "id", "nullif(id % 3, 0) AS month", "id * id % 7 AS made"
    )
    expected_rank = rank().over(Window.partitionBy("month").orderBy(desc("made")))
    assert_same_rows(
        rank_by_count(counts, ["month"], "made", "rank"),
        counts.withColumn("rank", expected_rank),
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "least(id % 9, 2) AS list", "md5(string(id)) AS value"
    )
    expected_row_number = row_number().over(Window.partitionBy("list").orderBy("value"))
    numbered_df = add_row_number(df, "list", "value", "n")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, df.withColumn("n", expected_row_number))


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    old = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "name string")
    new = spark.createDataFrame([(None,), ("c",), ("a",), ("b",)], "name string")
    assert rows(frames.diff_rows(old, new)) == [("a", 2, 1), ("c", 0, 1)]
    assert frames.diff_rows(old, old.orderBy("name")).isEmpty()


def test_align_series_matches_null_keys(spark):
    created = spark.createDataFrame([(None, 1), (1, 2)], "day int, created int")
    done = spark.createDataFrame([(None, 3), (2, 4)], "day int, done int")
    assert rows(frames.align_series(["day"], created, done)) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


def test_left_join_skewed_matches_standard_left_join(spark):
    left = spark.range(6).selectExpr("nullif(id, 5) AS key", "id AS own")
    right = spark.range(9).selectExpr("nullif(id % 3, 2) AS key", "id AS other")
    assert_same_rows(
        frames.left_join_skewed(left, right, "key"), left.join(right, "key", "left")
    )


def test_prepare_for_skew_join_enables_aqe_skew_join_on_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts = session.range(0, 40_000, 1, 4).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined = facts.join(
        frames.prepare_for_skew_join(facts.groupBy("key").count()), "key", "left"
    )
    assert len(joined.collect()) == 40_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
