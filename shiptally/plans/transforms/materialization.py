"""Writing a derived model into a canonical table, incrementally or from scratch."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros, unix_micros

from shiptally.functions.times import to_utc
from shiptally.model import MODELS
from shiptally.model.columns import conform_to_schema, flatten
from shiptally.operators.frames import get_latest_per_key, diff_rows, union_all
from shiptally.operators.merge import merge_rows
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import (
    materialize,
    materialize_measuring,
    temporary_steps,
)


def as_table(
    rows: DataFrame, target: str, run_at: datetime, keep: tuple = ()
) -> DataFrame:
    """Rows as the target stores them: its columns only, flattened, and stamped with the run."""
    stamped = rows.withColumn("refreshed_at", lit(to_utc(run_at)))
    return flatten(conform_to_schema(stamped, MODELS[target], keep), MODELS[target])


def merge_incrementally(
    store: Store, target: str, derived: DataFrame, run_at: datetime
) -> None:
    """Merge into `target` the rows of `derived` that were refreshed after its own newest row.

    `derived` has each source row's `refreshed_at` and `source_row_id`, which decide between rows
    with one key. A merged row wholly replaces the stored row with its id. A target that does not
    exist is created from all rows.
    """
    model, exists = MODELS[target], target in store
    if exists:
        # As a literal, the mark reaches the scan of the source table.
        mark = store.read(target).agg(unix_micros(F.max("refreshed_at"))).first()[0]
        derived = derived.filter(col("refreshed_at") > timestamp_micros(lit(mark or 0)))
    keyed = derived.withColumn("id", expr(model.id_from()))
    winners = get_latest_per_key(keyed, ["id"], ["refreshed_at", "source_row_id"])
    rows = as_table(winners, target, run_at)

    with temporary_steps(), store.commit() as commit:
        if not exists:
            commit.replace(target, rows)
            return
        # Once written, a small increment is known to be small, and the target is not shuffled.
        increment, seen = materialize_measuring(rows, count=count("*"))
        if seen["count"]:
            replace_rows(commit, target, increment, increment)


def reconcile(
    commit: Commit,
    target: str,
    derived: DataFrame,
    run_at: datetime,
    *displaced: DataFrame
) -> None:
    """Make the derived rows of `target` equal `derived`, writing only those that differ.

    Unlike an incremental run, this notices a source row that comes late or no longer qualifies. Of
    derived rows with one id, that with the greatest `source_row_id` wins, and it replaces any other
    row with the id. Once it is no longer derived, the row with its id in `displaced` comes back.
    """
    store, model = commit.store, MODELS[target]
    winners = get_latest_per_key(derived, ["id"], ["source_row_id"])
    wanted = materialize(as_table(winners, target, run_at, ("source_row_id",)))
    compared = [
        column
        for column in (*model.columns, "source_row_id")
        if column != "refreshed_at"
    ]
    held = wanted.limit(0)
    if store.has_columns(target, {"source_row_id": "string"}):
        held = store.read(target).filter("source_row_id IS NOT NULL")
    differing = diff_rows(held.select(compared), wanted.select(compared)).select("id")
    ids, seen = materialize_measuring(differing, count=count("*"))
    if seen["count"]:
        back = (
            flatten(rows, model).join(wanted, "id", "left_anti") for rows in displaced
        )
        replace_rows(
            commit, target, ids, union_all([wanted, *back]).join(ids, "id", "left_semi")
        )


def replace_rows(commit: Commit, target: str, ids: DataFrame, rows: DataFrame) -> None:
    """Put flat `rows` in the place of those with the `ids`. A table that is not flat becomes so."""
    if commit.store.has_columns(target, dict(rows.dtypes)):
        merge_rows(commit, target, ids.select("id"), lambda _: rows)
    else:
        others = (
            [commit.store.read(target).join(ids, "id", "anti")]
            if target in commit.store
            else []
        )
        commit.replace(target, flatten(union_all([rows, *others]), MODELS[target]))
