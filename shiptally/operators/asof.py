"""As-of join: match each row to the nearest earlier or later row with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shiptally.operators.frames import union_all
from shiptally.sources.scratch import materialize


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    order_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Add `match`: the last right row with the same `join_key` at or before each left row.

    Rows are ordered by `order_col`. `forward` selects the first right row at or after the left row
    instead, and `strict` excludes equal `order_col` values. `match` is a struct of `order_col` and
    the other non-key right columns, which break ties (largest for a backward join, smallest for a
    forward join). Columns in `prefer` take precedence over `order_col` when ranking candidates.
    `match` is null if there is no candidate, or if `join_key` or `order_col` is null.

    To tolerate skew, the join never enumerates row pairs or sorts a whole key in one task. Both
    sides are range-partitioned into roughly equal sizes, regardless of their distribution in time.
    Each partition is seeded with the best candidate from the preceding partitions and then scanned
    independently.
    """
    best_agg, sort_direction = (F.min, desc) if forward else (F.max, asc)
    ranking_cols = dict.fromkeys(
        [*prefer, order_col, *(c for c in right_df.columns if c != join_key)]
    )
    is_matchable = col(join_key).isNotNull() & col(order_col).isNotNull()
    candidates_df = right_df.filter(is_matchable).select(
        join_key, order_col, struct(*ranking_cols).alias("match")
    )
    combined_df = union_all([left_df.withColumn("_asks", lit(True)), candidates_df])
    sort_order = sort_direction(order_col), (
        desc_nulls_last("_asks") if strict else asc_nulls_first("_asks")
    )
    # Materialize the partitions because Spark resamples the range bounds on every evaluation.
    partitioned_df = materialize(
        combined_df.repartitionByRange(
            join_key, *sort_order, F.hash(*combined_df.columns)
        ).withColumn("_range", spark_partition_id())
    )

    preceding_window = (
        Window.partitionBy(join_key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.filter(is_matchable)
        .groupBy(join_key, "_range")
        .agg(best_agg("match").alias("match"))
        .withColumn("match", best_agg("match").over(preceding_window))
        .filter("match IS NOT NULL")
        .select(join_key, f"match.{order_col}", "_range", "match")
    )
    running_window = (
        Window.partitionBy(join_key, "_range")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = union_all([partitioned_df, carryover_df]).withColumn(
        "match", best_agg("match").over(running_window)
    )
    match_col = when(is_matchable, col("match")).alias("match")
    return matched_df.filter("_asks").select(*left_df.columns, match_col)
