"""Incrementally convert synced streams to canonical models using declarative mappings.

Each conversion maintains a table of *resolved* records: source records enriched with their lookup
results, the key of their target row (`unit`), and an `is_newest` flag marking the latest record for
that key. Only the latest record is written to the models.

A later sync can insert or delete records, or change lookup data. Only the affected records are
resolved again, and only their keys are deduplicated again. Writes from the previous latest records
are retracted and writes from the new ones are upserted, so the models always match a full refresh.

A record's connection becomes the `origin` of the rows it upserts, and each row must be upserted by
only one record at a time. Rows that are only referenced are stubs, with no origin or load time.
Stubs are kept while any record references them. This uses reference counting, so the referencing
records never need to be scanned.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from shiptally.functions.json import enum
from shiptally.model import load_tiers
from shiptally.operators.fanout import ChangeSet, FanOut, build_model_changes
from shiptally.operators.frames import get_latest_per_key, union_all
from shiptally.operators.merge import merge_model, merge_rows
from shiptally.operators.upsert import position, retract
from shiptally.plans.sync.catalog import StreamKind
from shiptally.plans.sync.changes import commit_consumer_offsets, read_pending_changes
from shiptally.plans.sync.lookups import Lookup, with_stream_scope
from shiptally.plans.sync.modes import sync_streams
from shiptally.plans.sync.records import RECORD_COLUMNS
from shiptally.plans.sync.seekers import ReverseLookupIndex
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import (
    materialize,
    materialize_measuring,
    temporary_steps,
)
from shiptally.sources.tables import Partitioning

QUARANTINE_TABLE = "conversion_quarantine"
UNIT_PARTITIONING = Partitioning(["unit"])

EMITTED_POSITION = position(
    "timestamp_micros(try_multiply(emitted_at, 1000))", "xxhash64(line_id)"
)
# Stubs sort after all other changes, so they never supersede the change that creates the row.
MAX_POSITION = (
    "named_struct('at', TIMESTAMP '9999-01-01 00:00:00Z', 'seq', 0L, 'feed', 0)"
)


@dataclass(frozen=True)
class Conversion:
    """A mapping from one stream kind to model writes. Records failing `record.when` are quarantined.

    `describes` is a SQL expression for the id of a record's target row. Both it and the writes can
    reference the record's fields, the `prepared` columns, the `lookups` results and the `derived`
    columns, which are computed in that order. `lists` defines additional writes for each `item` of
    an exploded array. Records with the same target row are deduplicated by highest `precedence`,
    then by recency.
    """

    name: str
    kind: StreamKind
    record: FanOut
    describes: str
    prepared: Mapping[str, str] = field(default_factory=dict)
    lookups: Sequence[Lookup] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, FanOut] = field(default_factory=dict)
    precedence: Sequence[str] = ()
    reason: str = "incomplete_key"

    @property
    def table(self) -> str:
        """The name of the table that stores the resolved records."""
        return f"resolved_{self.name}"

    @property
    def mark(self) -> str:
        """The metadata key for the `version` and `records` count of the last run that had work."""
        return f"converted/{self.name}"

    @property
    def inputs(self) -> list[str]:
        return [self.kind.table, *(lookup.table for lookup in self.lookups)]

    @property
    def models(self) -> set[str]:
        return {
            write.model
            for fanout in (self.record, *self.lists.values())
            for write in fanout.writes
        }


class Resolved(NamedTuple):
    conversion: Conversion
    rows: DataFrame

    def winners(self) -> DataFrame:
        return self.rows.filter(f"is_newest AND ({self.conversion.record.when})")

    def unconvertible(self) -> DataFrame:
        return self.rows.filter(f"({self.conversion.record.when}) IS NOT TRUE").select(
            lit(self.conversion.name).alias("conversion"),
            "line_id",
            "stream",
            to_json(struct(*self.conversion.kind.fields), {"timeZone": "UTC"}).alias(
                "data"
            ),
            lit(self.conversion.reason).alias("reason"),
        )


def build_category_enum(detail: str, *categories: str) -> str:
    """Return enum SQL that matches `detail` to a category, ignoring case; defaults to 'Custom'."""
    category_map = {category.lower(): category for category in categories}
    return enum(build_case_sql(f"lower({detail})", category_map, "Custom"), detail)


def build_case_sql(expr: str, mapping: Mapping[str, str], default: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{value}' THEN '{result}'" for value, result in mapping.items()
    )
    return f"CASE {expr} {when_clauses} ELSE '{default}' END"


def get_stream_kinds(conversions: Iterable[Conversion]) -> list[StreamKind]:
    """Return the distinct stream kinds that the conversions read directly or through lookups."""
    sources = [
        s
        for c in conversions
        for s in (c.kind, *(lookup.source for lookup in c.lookups))
    ]
    return list(
        {kind.name: kind for kind in sources if isinstance(kind, StreamKind)}.values()
    )


def read_converted_records(store: Store, conversion: Conversion) -> DataFrame:
    """Return the resolved records currently reflected in the models."""
    return Resolved(conversion, store.read(conversion.table)).winners()


def build_converted_rows(store: Store, conversion: Conversion, model: str) -> DataFrame:
    """Return the model rows that this conversion would produce on its own."""
    return _changes(
        model, [Resolved(conversion, store.read(conversion.table))]
    ).as_table()


def sync_and_convert(
    store: Store, lines: DataFrame, conversions: Sequence[Conversion]
) -> None:
    """Sync the streams that the conversions read, then run the conversions."""
    sync_streams(store, lines, get_stream_kinds(conversions))
    run_conversions(store, conversions)


def run_conversions(store: Store, conversions: Sequence[Conversion]) -> None:
    """Update the models from the synced streams in a single commit, parent models first.

    Invalid records stay in `conversion_quarantine` for as long as they cannot be converted.
    """
    pending = [
        conversion for conversion in conversions if _needs_refresh(store, conversion)
    ]
    with temporary_steps(), store.commit() as commit:
        updates = map_concurrently(
            store.spark, partial(_update_resolved_records, commit), pending
        )
        old = [
            Resolved(c, df) for c, (df, _) in zip(pending, updates) if df is not None
        ]
        new = [
            Resolved(c, df) for c, (_, df) in zip(pending, updates) if df is not None
        ]
        tiers = load_tiers(sorted({model for c, _ in new for model in c.models}))
        tasks = [
            partial(_update_model, commit, model) for tier in tiers for model in tier
        ]
        if new:
            tasks.append(partial(_update_quarantine, commit))
        map_concurrently(store.spark, lambda task: task(old, new), tasks)
        input_tables = {table for conversion in pending for table in conversion.inputs}
        commit_consumer_offsets(
            commit,
            {
                table: [c.name for c in pending if table in c.inputs]
                for table in input_tables
            },
        )


def _needs_refresh(store: Store, conversion: Conversion) -> bool:
    return not store.has_written(conversion.table) or any(
        read_pending_changes(store, table, conversion.name) is not None
        for table in conversion.inputs
    )


def _update_resolved_records(
    commit: Commit, conversion: Conversion
) -> tuple[DataFrame | None, DataFrame | None]:
    """Update the resolved records and return the old and new rows for the affected `unit` keys."""
    store = commit.store
    if not store.has_written(conversion.table):
        return None, _resolve_all(commit, conversion)
    changed_df = _find_changed_records(store, conversion)
    if changed_df is None:
        return None, None
    changed_df, metrics = materialize_measuring(changed_df, records=count("*"))
    commit.mark(conversion.mark, {"version": store.version, **metrics})
    resolved_df = materialize(
        _resolve_records(store, conversion, changed_df, are_few=True)
    )
    keys_df = resolved_df.selectExpr(
        "explode(array_compact(array(unit, former_unit))) AS unit"
    )
    old = materialize(store.table(conversion.table).rows_with(keys_df))
    unchanged_df = old.drop("is_newest").join(resolved_df, "line_id", "left_anti")
    candidates_df = unchanged_df.union(
        resolved_df.filter("NOT is_withdrawn").select(unchanged_df.columns)
    )
    new = materialize(_with_latest_flag(conversion, candidates_df))
    merge_rows(commit, conversion.table, keys_df, lambda _: new)
    ReverseLookupIndex(store, conversion.table, conversion.lookups).follow(
        commit, old, new
    )
    return old, new


def _resolve_all(commit: Commit, conversion: Conversion) -> DataFrame | None:
    store = commit.store
    stream_table = commit.store.table(conversion.kind.table)
    records_df = stream_table.rows().select(*RECORD_COLUMNS, *conversion.kind.fields)
    resolved_df = _with_latest_flag(
        conversion, _resolve_records(store, conversion, records_df, are_few=False)
    )
    commit.mark(conversion.mark, {"version": store.version, "records": "all"})
    commit.create(conversion.table, resolved_df, UNIT_PARTITIONING)
    return commit.replace(conversion.table, resolved_df) if stream_table.paths else None


def _find_changed_records(store: Store, conversion: Conversion) -> DataFrame | None:
    """Return records that were inserted, deleted (`is_withdrawn`) or affected by a lookup change.

    A lookup change can alter a record's `unit`, so affected records also carry their `former_unit`.
    """
    changes_df = read_pending_changes(store, conversion.kind.table, conversion.name)
    dependent_dfs = _find_dependent_records(store, conversion)
    if changes_df is None and not dependent_dfs:
        return None
    columns = [*RECORD_COLUMNS, *conversion.kind.fields]
    resolved_table = store.table(conversion.table)
    existing_df = (
        resolved_table.rows_with(union_all(dependent_dfs))
        if dependent_dfs
        else resolved_table.only([]).rows()
    )
    dfs = [existing_df.selectExpr(*columns, "unit AS former_unit", "0 AS _sign")]
    if changes_df is not None:
        dfs.append(changes_df.select(*columns, "_sign"))
    net_change_aggs = F.sum("_sign").alias("_sign"), F.max("former_unit").alias(
        "former_unit"
    )
    return (
        get_latest_per_key(union_all(dfs), ["line_id"], ["_sign"], *net_change_aggs)
        .filter("_sign != 0 OR former_unit IS NOT NULL")
        .selectExpr(*columns, "former_unit", "_sign < 0 AS is_withdrawn")
    )


def _find_dependent_records(store: Store, conversion: Conversion) -> list[DataFrame]:
    """For each lookup with changed results, return the affected records' `unit` and `line_id`."""
    reverse_index = ReverseLookupIndex(store, conversion.table, conversion.lookups)
    dependent_dfs = []
    for lookup in conversion.lookups:
        changes_df = read_pending_changes(store, lookup.table, conversion.name)
        if changes_df is None:
            continue
        changed_keys_df, metrics = materialize_measuring(
            lookup.changed_values(changes_df), values=count("*")
        )
        if metrics["values"]:
            dependent_dfs.append(reverse_index.of(lookup, changed_keys_df))
    return dependent_dfs


def _resolve_records(
    store: Store, conversion: Conversion, records_df: DataFrame, are_few: bool
) -> DataFrame:
    """Add the prepared columns, lookup results, derived columns and `unit` key to each record.

    Invalid records are keyed by `line_id` to avoid data skew from grouping them under one key.
    """
    df = prepared_df = _with_columns(with_stream_scope(records_df), conversion.prepared)
    for lookup in conversion.lookups:
        df = lookup.joined(df, lookup.results(store, prepared_df if are_few else None))
    unit_sql = f"""IF({conversion.record.when},
        named_struct('id', {conversion.describes}, 'line_id', NULL),
        named_struct('id', NULL, 'line_id', line_id))"""
    return _with_columns(df, {**conversion.derived, "unit": unit_sql})


def _with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    for name, sql in columns.items():
        df = df.withColumn(name, F.expr(sql))
    return df


def _with_latest_flag(conversion: Conversion, df: DataFrame) -> DataFrame:
    latest_agg = F.max(struct(*conversion.precedence, *conversion.kind.recency)).alias(
        "best"
    )
    latest_df = (
        df.groupBy("unit")
        .agg(latest_agg)
        .selectExpr("best.line_id", "true AS is_newest")
    )
    return df.join(latest_df, "line_id", "left").fillna({"is_newest": False})


def _changes(model: str, resolved_batches: Iterable[Resolved]) -> ChangeSet | None:
    """Build a model's change set from the latest valid records, or None if no batch targets it."""
    write_batches = []
    for resolved in resolved_batches:
        if model in resolved.conversion.models:
            events_df = resolved.winners().selectExpr("*", EMITTED_POSITION)
            write_batches.append((events_df, resolved.conversion.record.writes))
            for array_sql, item_fanout in resolved.conversion.lists.items():
                explode_sql = (
                    f"explode(array_distinct(array_compact({array_sql}))) AS item"
                )
                write_batches.append(
                    (events_df.selectExpr("*", explode_sql), item_fanout.writes)
                )
    if not write_batches:
        return None
    changes = build_model_changes(model, write_batches)
    overwrites = [
        columns if "origin" in columns else () for columns in changes.overwrites
    ]
    is_upsert = col("rule").isin(
        [rule for rule, columns in enumerate(overwrites) if columns]
    )
    metadata_columns = {
        name: when(is_upsert, col(name))
        for name in ("origin", "refreshed_at", "position")
    }
    metadata_columns["position"] = metadata_columns["position"].otherwise(
        F.expr(MAX_POSITION)
    )
    return ChangeSet(
        changes.model, changes.rows.withColumns(metadata_columns), overwrites
    )


def _update_model(
    commit: Commit, model: str, old: list[Resolved], new: list[Resolved]
) -> None:
    retractions = _changes(model, old)
    upserts = _changes(model, new)
    if retractions is None:
        merge_model(commit, upserts.model, upserts.rows, upserts.merged_into)
        return
    retractions_df = retractions.rows.selectExpr(
        "id", f"nullif(position, {MAX_POSITION}) AS position"
    )
    ids_df = union_all([retractions_df, upserts.rows.select("id")])
    merge_model(
        commit,
        upserts.model,
        ids_df,
        lambda df: upserts.merged_into(retract(df, retractions_df)),
    )


def _update_quarantine(
    commit: Commit, old: list[Resolved], new: list[Resolved]
) -> None:
    invalid_df = union_all(resolved.unconvertible() for resolved in new)
    keys_df = union_all(
        [invalid_df, *(resolved.unconvertible() for resolved in old)]
    ).select("conversion", "line_id")
    merge_rows(commit, QUARANTINE_TABLE, keys_df, lambda *_: invalid_df)
