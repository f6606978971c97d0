"""Incremental merges into a store's tables, at a cost that scales with the batch size."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shiptally.functions.text import differs
from shiptally.model import Model, load_tiers
from shiptally.model.columns import to_storage_schema
from shiptally.model.spec import TEXT
from shiptally.operators.fanout import ChangeSet
from shiptally.operators.frames import union_all
from shiptally.operators.sieve import BloomKeySet
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import temporary_steps
from shiptally.sources.tables import Partitioning

# Unchanged rows are copied without a shuffle, unless their directories average more files than this.
FILES_PER_DIRECTORY = 8


@temporary_steps()
def merge_rows(
    commit: Commit,
    table: str,
    keys: DataFrame,
    merge: Callable[..., DataFrame],
    partitioning: Partitioning | None = None,
    holding: set[str] | None = None,
) -> None:
    """Replace the table rows that match `keys` with the result of calling `merge` on them.

    Only the keys' partitions are scanned, and only directories with a matching row are rewritten,
    so new keys cost no more than writing their own rows. A table whose buckets have doubled in size
    is rebucketed during the merge. Pass the directories that contain matching rows as `holding` to
    skip the lookup scan.

    A table that does not exist yet is created from `merge()`, partitioned by the keys by default.
    """
    if not commit.store.has_written(table):
        commit.replace(
            table, merge(), partitioning=partitioning or Partitioning(keys.columns)
        )
        return
    target = commit.store.table(table).by_partition()
    layout = target.partitioning
    if layout and (num_buckets := target.buckets_needed()) > layout.buckets:
        rows = _transform_matching_rows(target.rows(), keys, merge)
        commit.replace(table, rows, partitioning=replace(layout, buckets=num_buckets))
        return
    pruned_scan = target.near(keys)
    key_set = BloomKeySet(keys)
    matched_dirs = (
        pruned_scan.holding(key_set.matching)
        if holding is None
        else holding.intersection(pruned_scan.paths)
    )
    rewrite_dirs = sorted({*matched_dirs, *pruned_scan.fragments()})
    existing_df = target.only(rewrite_dirs).rows()
    matched_df, unchanged_df = key_set.split(existing_df)
    merged_df = merge(matched_df)
    if layout:
        merged_df = layout.placed(merged_df)
        unchanged_df = layout.placed(
            unchanged_df,
            len(existing_df.inputFiles()) > FILES_PER_DIRECTORY * len(rewrite_dirs),
        )
    rows = union_all([merged_df, unchanged_df])
    ordered_cols = dict.fromkeys([*target.columns, *rows.columns])
    commit.replace(table, rows.select(*ordered_cols), only=rewrite_dirs)


@temporary_steps()
def merge_model(
    commit: Commit,
    model: Model,
    ids: DataFrame,
    merge: Callable[[DataFrame | None], DataFrame],
    holding: set[str] | None = None,
) -> None:
    """Run `merge_rows` by `id`. A table from an export or in an older layout is fully rewritten."""
    store, ids = commit.store, ids.select("id")
    if store.has_columns(model.name, model.columns):
        merge_rows(
            commit,
            model.name,
            ids,
            lambda rows: to_storage_schema(merge(rows), model),
            holding=holding,
        )
    elif (existing_df := store.stored(model.name)) is None:
        commit.replace(model.name, to_storage_schema(merge(None), model))
    else:
        commit.replace(
            model.name,
            to_storage_schema(_transform_matching_rows(existing_df, ids, merge), model),
        )


@temporary_steps()
def folders_holding(store: Store, models: Collection[str], rows: DataFrame) -> set[str]:
    """Find the directories of written `models` that contain any of `rows` (model, id) in one pass."""
    keys = rows.selectExpr("model AS table", "id")
    scans = store.together(models, {"id": TEXT}, [keys])
    key_set = BloomKeySet(keys)
    return {directory for scan in scans for directory in scan.holding(key_set.matching)}


def merge_changes(commit: Commit, changes: ChangeSet) -> None:
    """Upsert a change set into its model's table."""
    merge_model(commit, changes.model, changes.rows, changes.merged_into)


def upsert_models(
    commit: Commit, models: Collection[str], get_changes: Callable[[str], ChangeSet]
) -> None:
    """Apply a batch's changes to several models concurrently, starting with the parent models."""
    load_order = [name for tier in load_tiers(models) for name in tier]
    map_concurrently(
        commit.store.spark,
        lambda name: merge_changes(commit, get_changes(name)),
        load_order,
    )


def delete_origin(commit: Commit, table: str, origin: str) -> None:
    """Delete an origin's rows. In a partitioned table, only that origin's partition is affected."""
    store = commit.store
    if store.has_written(table):
        keys = store.spark.range(0, 1, 1, 1).select(lit(origin).alias("origin"))
        merge_rows(commit, table, keys, lambda matched_df: matched_df.limit(0))
    else:
        commit.replace(table, store.read(table).filter(differs("origin", origin)))


def _transform_matching_rows(
    existing_df: DataFrame, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `existing_df` with `transform` applied to the rows that match `keys`.

    Unmatched rows bypass `transform` and, in a large table, are not shuffled.
    """
    matched_df, unmatched_df = BloomKeySet(keys).split(existing_df)
    return union_all([transform(matched_df), unmatched_df])
