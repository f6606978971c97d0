"""Change data capture (CDC) for tables with incremental consumers.

A consumer starts with a full read of the table. After that, writers also record each inserted
(`_sign` 1) or deleted (`_sign` -1) row in a changelog. The changelog is dropped once all consumers
have read it, and tables without consumers have no changelog.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shiptally.operators.frames import union_all
from shiptally.operators.merge import merge_rows
from shiptally.sources import Commit, Store
from shiptally.sources.tables import Partitioning


def append_with_changelog(commit: Commit, table: str, df: DataFrame) -> None:
    """Append rows with `Commit.append`, logging the changes if the table has consumers."""
    appended_df = commit.append(table, df)
    if _get_consumer_offsets(commit.store, table):
        _append_changelog(commit, table, appended_df)


def merge_with_changelog(
    commit: Commit,
    table: str,
    keys_df: DataFrame,
    merge_fn: Callable[..., DataFrame],
    partitioning: Partitioning | None = None,
) -> None:
    """Merge rows with `merge_rows`, logging the changes if the table has consumers."""
    if not _get_consumer_offsets(commit.store, table):
        merge_rows(commit, table, keys_df, merge_fn, partitioning)
        return
    old_df = commit.store.table(table).rows_with(keys_df)
    new_df = (
        _append_changelog(commit, table, merge_fn(old_df), old_df)
        .filter("_sign > 0")
        .drop("_sign", "_version")
    )
    merge_rows(commit, table, keys_df, lambda _: new_df)


def read_pending_changes(store: Store, table: str, consumer: str) -> DataFrame | None:
    """Return the changelog rows after the consumer's offset, or None if it is up to date."""
    offset = _get_consumer_offsets(store, table)[consumer]
    if store.mark(f"changed/{table}", 0) <= offset:
        return None
    return store.read(_get_changelog_table(table)).filter(col("_version") > offset)


def commit_consumer_offsets(
    commit: Commit, consumers_by_table: Mapping[str, Collection[str]]
) -> None:
    """Advance the consumers' offsets to the current version and drop fully consumed changelogs."""
    store = commit.store
    for table, consumers in consumers_by_table.items():
        offsets = _get_consumer_offsets(store, table) | dict.fromkeys(
            consumers, store.version
        )
        commit.mark(f"followers/{table}", offsets)
        if min(offsets.values()) >= store.mark(f"changed/{table}", 0):
            commit.drop(_get_changelog_table(table))


def _get_consumer_offsets(store: Store, table: str) -> dict[str, int]:
    return store.mark(f"followers/{table}", {})


def _get_changelog_table(table: str) -> str:
    return f"changes_to_{table}"


def _append_changelog(
    commit: Commit, table: str, inserted_df: DataFrame, *deleted_dfs: DataFrame
) -> DataFrame:
    version = commit.store.version + 1
    change_dfs = [inserted_df.selectExpr("*", "1 AS _sign")]
    change_dfs += [df.selectExpr("*", "-1 AS _sign") for df in deleted_dfs]
    commit.mark(f"changed/{table}", version)
    return commit.append(
        _get_changelog_table(table),
        union_all(change_dfs).withColumn("_version", lit(version)),
    )
