"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A fan-out batch compiles more classes than the default 100-entry cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("shiptally")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to the items concurrently, submitted in order, so small jobs share the cluster.

    The threads inherit the caller's job group and tags: cancelling the caller cancels them too.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
