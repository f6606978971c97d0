"""Small helpers for composing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below this point.

    Catalyst pushes a filter down by inlining the expression of every column it references, so a
    filter on parsed JSON would reparse each document once per reference. It cannot push a filter
    through a generator. This also blocks column pruning, so select from `df` before calling.
    """
    return df.selectExpr("inline(array(struct(*)))")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key where the other side may be skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. Hiding the aggregate's existing partitioning from the planner forces that shuffle.
    """
    return block_filter_pushdown(aggregated_df)


def semi_join_on_key(df: DataFrame, other_df: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows whose key is in `other_df`, deduplicating its keys first to avoid skew."""
    return df.join(other_df.select(*join_keys).distinct(), list(join_keys), "left_semi")


def left_join_skewed(df: DataFrame, skewed_df: DataFrame, join_key: str) -> DataFrame:
    """Left join to a skewed right side, which Spark can split only in an inner join."""
    unmatched_df = df.join(skewed_df.select(join_key).distinct(), join_key, "left_anti")
    return union_all([df.join(skewed_df, join_key), unmatched_df])


def get_latest_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols`, along with any extra per-key aggregates.

    Uses an aggregation rather than a window, so a hot key is reduced before the shuffle.
    """
    row_struct = struct(*(column for column in df.columns if column not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        max_by(row_struct, struct(*order_cols)).alias("_newest"), *extra_aggs
    )
    agg_cols = latest_df.columns[len(key_cols) + 1 :]
    output_cols = [
        c if c in key_cols or c in agg_cols else f"_newest.{c}" for c in df.columns
    ]
    return latest_df.select(*output_cols, *(c for c in agg_cols if c not in df.columns))


def align_series(key_cols: list[str], *series_dfs: DataFrame) -> DataFrame:
    """Combine series that each have one row per key, like a null-safe full outer join."""
    combined_df = union_all(series_dfs)
    measures = [column for column in combined_df.columns if column not in key_cols]
    return combined_df.groupBy(*key_cols).agg(
        *(F.max(measure).alias(measure) for measure in measures)
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two DataFrames, with both counts."""
    return diff_tagged_rows(
        old_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )
    )


def diff_tagged_rows(tagged_df: DataFrame) -> DataFrame:
    """Like `diff_rows`, for a single DataFrame in which `is_new` distinguishes the two sides."""
    counts_df = tagged_df.groupBy(
        *(column for column in tagged_df.columns if column != "is_new")
    ).agg(
        count_if(~col("is_new")).alias("old_count"),
        count_if("is_new").alias("new_count"),
    )
    return counts_df.filter("old_count != new_count")
