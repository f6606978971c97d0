"""Corpus table reader and DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from shiptally.sources.export import estimate_task_count
from shiptally.sources.files import HadoopFolder


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file that the scan cannot split."""
    table_dir = HadoopFolder(spark, directory)
    filename = f"{name}.parquet"
    df = spark.read.parquet(table_dir / filename)
    num_tasks = (
        estimate_task_count(spark, table_dir.size(filename))
        if table_dir.is_file(filename)
        else 1
    )
    is_small = 1 < num_tasks <= spark.sparkContext.defaultParallelism
    return df.repartition(num_tasks, df[0]) if is_small else df


def clean_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` reads it."""
    return transform(array(value), body)[0]


def document_join_key(*content_cols: str) -> Column:
    """Build a join key whose content hash distinguishes rows with a null or duplicate `doc_id`."""
    return struct(col("doc_id").alias("id"), xxhash64(*content_cols).alias("content"))


def hash_fraction(*key_cols: str) -> Column:
    """Hash the key columns to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*key_cols), lit(1 << 52)) / (1 << 52)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows, taking those whose key has the lowest `hash_fraction`.

    Rows are filtered before sorting to bound the input size of the sort task.
    """
    fraction = (2 * max_rows + 20) / max(1, df.count())
    return (
        df.filter(hash_fraction(*key_cols) < fraction)
        .orderBy(hash_fraction(*key_cols), *key_cols)
        .limit(max_rows)
    )
