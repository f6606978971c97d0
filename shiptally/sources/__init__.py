"""Table sources and sinks."""

from pyspark.sql import SparkSession

from shiptally.sources.export import Export
from shiptally.sources.models import Models
from shiptally.sources.scratch import new_scratch_path
from shiptally.sources.store import Commit, Store

__all__ = [
    "Commit",
    "Export",
    "Models",
    "Source",
    "Store",
    "existing_store",
    "open_models",
    "open_store",
]

Source = str | Models


def open_models(spark: SparkSession, source: Source) -> Models:
    """Open the canonical tables in a directory that holds either a store or an export.

    A `Models` instance is returned unchanged, so several reports can share one snapshot.
    """
    if isinstance(source, Models):
        return source
    store = Store(spark, source)
    return store if store.version else Export(spark, source)


def existing_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"there is no store in {store_dir}")
    return store


def open_store(
    spark: SparkSession, store_dir: str | None, start_from: str | None = None
) -> Store:
    """The store in `folder`, or a new one under `spark.checkpoint.dir` if none is named.

    If `start_from` is an export, it supplies every table that the store has not written yet.
    If it is a store, that is the one to write to.
    """
    if start_from:
        source_store = Store(spark, start_from)
        if not source_store.folder.exists("."):
            raise FileNotFoundError(start_from)
        if source_store.version:
            if store_dir not in (None, start_from):
                raise ValueError(
                    f"{start_from} is a store; only an export can start another one"
                )
            return source_store
    return Store(spark, store_dir or new_scratch_path(spark, "store"), start_from)
