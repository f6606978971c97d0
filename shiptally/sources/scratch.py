"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from shiptally.sources.files import OwnedFolder

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_STEP_FOLDERS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_TEMPORARY_FOLDERS: ContextVar[list[OwnedFolder]] = ContextVar("temporary steps")


def _shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiptally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the `_SUCCESS` marker, for output read only after the write."""
    return frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


@contextmanager
def without_sorting(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Use concurrent file writers so that writes to at most `partitions` partitions skip the sort."""
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    spark.conf.set(OPEN_FILES_SETTING, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def materialize(
    frame: DataFrame, read_with: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the checkpoint directory and reading it back.

    Unlike `checkpoint()`, the result has accurate size statistics for planning later joins. It can
    be partitioned `by` a low-cardinality column whose values need no path escaping; use `part` to
    read a single partition.
    """
    spark = frame.sparkSession
    folder = OwnedFolder(spark, f"{_shared_folder(spark)}/step-")
    _TEMPORARY_FOLDERS.get([]).append(folder)
    parquet_writer(frame).parquet(folder.path, partitionBy=by)
    materialized_df = (
        (read_with or spark).read.schema(frame.schema).parquet(folder.path)
    )
    _STEP_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_measuring(
    frame: DataFrame, by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics during the same write."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(m.alias(name) for name, m in metrics.items())
    )
    return materialize(observed_df, by=by), observation.get


def part(materialized_df: DataFrame, by: str, name: str) -> DataFrame:
    """Read one partition of a DataFrame materialized `by` a column, with its own size statistics."""
    folder = _STEP_FOLDERS[materialized_df]
    partition = f"{by}={name}"
    if not folder.exists(partition):
        return materialized_df.limit(0)
    reader = materialized_df.sparkSession.read.schema(materialized_df.schema).option(
        "basePath", folder.path
    )
    return reader.parquet(folder / partition)


def discard(*frames: DataFrame) -> None:
    """Delete the files that `materialize` wrote for these DataFrames. Call after their last use.

    Other DataFrames are ignored, so only files written by the current run can be deleted.
    """
    for frame in frames:
        if folder := _STEP_FOLDERS.pop(frame, None):
            folder.discard()


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit.

    Yields a function that excludes a materialized DataFrame from this cleanup and returns it.
    """
    outer_folders = _TEMPORARY_FOLDERS.get([])
    folders = []

    def retain(frame: DataFrame) -> DataFrame:
        folders.remove(_STEP_FOLDERS[frame])
        outer_folders.append(_STEP_FOLDERS[frame])
        return frame

    token = _TEMPORARY_FOLDERS.set(folders)
    try:
        yield retain
    finally:
        _TEMPORARY_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes. Lost cache blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
