"""Ranks and row numbers within groups that are too large for one task to sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shiptally.sources.scratch import materialize


def rank_by_count(
    df: DataFrame, group_cols: list[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the equivalent of SQL's `rank()` per group, ordered by `count_col` descending.

    The window runs over the distinct counts rather than the rows. Counts that sum to n have at
    most sqrt(2n) distinct values, so the window stays small even for very large groups.
    """
    keyed_df = df.withColumn("_level", struct(*group_cols, count_col))
    higher_counts_window = (
        Window.partitionBy(*(f"_level.{column}" for column in group_cols))
        .orderBy(desc(f"_level.{count_col}"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1
    ranks_df = (
        keyed_df.groupBy("_level")
        .count()
        .select("_level", rank.cast("int").alias(output_col))
    )
    return keyed_df.join(ranks_df, "_level").drop("_level")


def add_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the equivalent of SQL's `row_number()` per non-null `group_col`, ascending by `order_col`.

    Rows are range partitioned, numbered within each partition, and offset by the group's row count
    in the preceding partitions. The partitions are materialized first because Spark resamples the
    range boundaries on every evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .select(
            group_col,
            "_range",
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(order_col)
    )
    numbered_df = partitioned_df.join(offsets_df, [group_col, "_range"]).withColumn(
        output_col, col("_offset") + local_row_number
    )
    return numbered_df.select(*df.columns, output_col)
