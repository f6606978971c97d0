"""Data tests for the constraints that a database would enforce and Parquet does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, isnull, lit, struct


def run_not_null_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single pass, returning one row per column."""
    results = [
        struct(lit(c).alias("column_name"), count_if(isnull(c)).alias("failures"))
        for c in columns
    ]
    return (
        df.agg(count("*").alias("tested"), array(*results).alias("results"))
        .selectExpr("tested", "inline(results)")
        .selectExpr("column_name", "tested", "failures", "failures = 0 AS passed")
    )


def find_unmatched_references(references: DataFrame, ids: DataFrame) -> DataFrame:
    """Return references whose (`target`, `missing_id`) has no matching (`target`, `id`) in `ids`.

    Duplicate references are pre-aggregated into `referring_rows` so hot keys do not skew the join.
    """
    reference_counts = (
        references.filter("target IS NOT NULL AND missing_id IS NOT NULL")
        .groupBy(*references.columns)
        .agg(count("*").alias("referring_rows"))
    )
    existing_ids = ids.withColumnRenamed("id", "missing_id")
    return reference_counts.join(existing_ids, ["target", "missing_id"], "left_anti")
