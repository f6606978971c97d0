"""Test that retrying a partially completed Spark task does not affect the results."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shiptally.plans import sync
from shiptally.plans.sync.catalog import CATALOG
from shiptally.plans.sync.modes import build_run_report, sync_streams
from shiptally.sources import Export, Store
from shiptally.sources.scratch import materialize_measuring
from tests.support import assert_same_rows


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retried_write_counts_and_stores_each_row_once(spark):
    input_df = spark.range(0, 50_000, 1, 2)
    written_df, metrics = materialize_measuring(
        inject_task_failure(input_df), rows=count("*")
    )
    assert metrics["rows"] == 50_000
    assert_same_rows(written_df, input_df)


def test_sync_with_task_retries_produces_same_run_report(spark, tiny, store_dir):
    store = Store(spark, store_dir)
    sync_streams(
        store, inject_task_failure(Export(spark, tiny).table("sync_lines")), CATALOG
    )
    assert_same_rows(
        build_run_report(store, CATALOG), sync.sync_all_streams(spark, tiny)
    )
