"""Reconcile upserts with delete-by-origin operations that may arrive out of order.

Whether a delete removes a row depends only on the row's origin at that point. `DeleteLedger`
therefore maintains a narrow timeline of origins across all models, along with the resulting
removals. Each batch recomputes removals only for the rows affected by its deletes or late-arriving
writes. Changes before a row's last removal are discarded, and the rest are applied as an upsert.

The timeline is partitioned like the model tables. In both, a batch reads only the buckets of the
affected rows and the slots of the deleted origins. A model's stored rows are reconciled with the
timeline only if a load or another job has written to that model. The changed rows and their
partitions are computed once for all models, and each model's merge reads only its own subset.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from shiptally.model.spec import TEXT
from shiptally.operators.asof import as_of_join
from shiptally.operators.fanout import ChangeSet
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.operators.merge import folders_holding, merge_model, merge_rows
from shiptally.operators.sieve import BloomKeySet
from shiptally.operators.upsert import POSITION_TYPE, get_state_after, restore_state
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import materialize, materialize_measuring, part
from shiptally.sources.tables import Partitioning, Table

ROW_KEY = ["model", "id"]
DELETE_TARGET_KEY = ["model", "origin"]
ORIGIN_ROW_PARTITIONING = Partitioning(ROW_KEY, "origin", ["model"])

# Position assigned to rows that were loaded rather than upserted. Nulls sort first.
MIN_POSITION = (
    f"CAST(named_struct('at', NULL, 'seq', NULL, 'feed', NULL) AS {POSITION_TYPE})"
)

_REMOVALS_FOLD_EXPR = f"""aggregate(
    spells,
    named_struct('made', false, 'doom', CAST(NULL AS {POSITION_TYPE}),
                 'removals', CAST(array() AS ARRAY<{POSITION_TYPE}>)),
    (past, spell) -> named_struct(
        'made', true,
        'doom', CASE WHEN spell.setter IS NOT NULL THEN spell.setter.doom
                     WHEN NOT past.made OR past.doom < spell.first.position THEN spell.first.doom
                     ELSE past.doom END,
        'removals', IF(past.doom < spell.first.position,
                       array_append(past.removals, past.doom), past.removals)),
    past -> array_compact(array_append(past.removals, past.doom)))"""


def find_removals(timeline: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return one record per removal of a (model, id) row, with `removed_at` and `was_stored`.

    `was_stored` is true if it is set on any of the row's writes. `timeline` holds the writes as
    returned by `extract_written_keys`, and `deletes` has model, origin and position.

    Each write is matched to the next delete of its origin (`doom`). Between two deletes of a model,
    only a row's first write and its last origin-setting write matter. The fold therefore processes
    at most one interval (`spell`) per delete, regardless of how often the row is written.
    """

    def with_next_delete(
        writes: DataFrame, output_col: str, *key_cols: str
    ) -> DataFrame:
        join_key = struct(*key_cols).alias("alike")
        keyed_deletes = deletes.filter("origin IS NOT NULL").select(
            join_key, "position"
        )
        matched = as_of_join(
            writes.select("*", join_key),
            keyed_deletes,
            "alike",
            "position",
            forward=True,
        )
        return matched.select(*writes.columns, col("match.position").alias(output_col))

    annotated_writes = with_next_delete(
        with_next_delete(timeline, "doom", *DELETE_TARGET_KEY), "until", "model"
    )
    write = struct("position", "doom")
    was_stored = F.max("was_stored").alias("was_stored")
    first_write = F.min(write).alias("first")
    last_origin_write = F.max(when(col("sets"), write)).alias("setter")
    return (
        annotated_writes.groupBy(*ROW_KEY, "until")
        .agg(first_write, last_origin_write, was_stored)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_list(struct("first", "setter"))).alias("spells"),
            was_stored,
        )
        .selectExpr(
            *ROW_KEY, f"explode({_REMOVALS_FOLD_EXPR}) AS removed_at", "was_stored"
        )
    )


class DeleteLedger:
    """Records one batch in the `<name>_timeline`, `<name>_removals` and `<name>_deletes` tables.

    `written_keys` identifies the rows that the batch writes. `batch_deletes` holds its deletes,
    which are stored in `<name>_deletes` with a `rows_removed` count. After construction, call
    `apply` to update each of the `models`.
    """

    def __init__(
        self,
        commit: Commit,
        name: str,
        models: Collection[str],
        written_keys: DataFrame,
        batch_deletes: DataFrame,
    ):
        self._commit, self._name = commit, name
        timeline_table = f"{name}_timeline"
        written_keys = written_keys.selectExpr("*", "false AS was_stored")
        self._earlier = commit.store.table_like(timeline_table, written_keys)
        commit.create(timeline_table, written_keys, ORIGIN_ROW_PARTITIONING)
        self._named = commit.append(timeline_table, written_keys)
        targeted_writes = _lookup_rows(
            self._earlier, batch_deletes.select(DELETE_TARGET_KEY)
        )
        store, new_writes = commit.store, self._named
        unowned_models = (model for model in models if store.sole_writer(model) != name)
        self._shared = [
            model for model in unowned_models if store.stored(model) is not None
        ]
        if self._shared:
            new_writes = union_all(
                [
                    new_writes,
                    self._enter_stored_rows(
                        self._shared, targeted_writes, batch_deletes
                    ),
                ]
            )
        last_removals = self._enter_removals(targeted_writes, new_writes, batch_deletes)
        self._fates, self._models = materialize_measuring(
            last_removals.selectExpr("*", "NOT removed_at <=> before AS redone").hint(
                "rebalance", "model"
            ),
            by="model",
            removed=collect_set("model"),
            redone=expr("collect_set(IF(redone, model, NULL))"),
            stored_redone=expr("collect_set(IF(redone AND was_stored, model, NULL))"),
        )
        # Changed ids are only used to look up stored rows, so skip them when the store is empty.
        self._changed = self._holding = None
        if (written_models := list(filter(store.has_written, models))) or self._shared:
            changed_keys = (
                union_all([self._named, self._fates.filter("redone")])
                .select(ROW_KEY)
                .distinct()
            )
            self._changed = materialize(
                changed_keys.hint("rebalance", "model"), by="model"
            )
            self._holding = folders_holding(store, written_models, self._changed)

    @property
    def models_to_redo(self) -> list[str]:
        """The models in which this batch changed the last removal position of any row."""
        return self._models["redone"]

    def writes_to_repeat(self) -> DataFrame:
        """Return the model and `position` of each earlier write to replay when rebuilding rows.

        A delete that arrives in order requires no replay.
        """
        rebuild_keys = self._fates.filter("redone").select(*ROW_KEY, "removed_at")
        writes = _lookup_rows(self._earlier, rebuild_keys.select(ROW_KEY)).join(
            rebuild_keys, ROW_KEY
        )
        needs_replay = "NOT was_stored AND coalesce(position >= removed_at, true)"
        return writes.filter(needs_replay).select("model", "position")

    def apply(self, changes: ChangeSet, earlier_changes: DataFrame | None) -> None:
        """Upsert a model's new changes, skipping those that precede their row's last removal.

        Rows whose last removal changed are rebuilt from `earlier_changes`, which must include at
        least the `writes_to_repeat` and is only required for the `models_to_redo`. If a load or
        another job set a row's origin, the row also retains everything written since the removal.
        """
        model, change_rows = changes.model.name, changes.rows
        last_removals = part(self._fates, "model", model)
        rebuild_keys = last_removals.filter("redone")
        if model in self.models_to_redo:
            change_rows = union_all(
                [change_rows, earlier_changes.join(rebuild_keys, "id", "left_semi")]
            )
        if model in self._models["removed"]:
            precedes_removal = expr(
                "change.id = fate.id AND change.position < fate.removed_at"
            )
            change_rows = change_rows.alias("change").join(
                last_removals.alias("fate"), precedes_removal, "left_anti"
            )

        def merge_changes(existing_rows: DataFrame | None) -> DataFrame:
            valid_changes = replace(changes, rows=change_rows)
            if model not in self.models_to_redo or existing_rows is None:
                return valid_changes.merged_into(existing_rows)
            retained_rows = existing_rows.join(rebuild_keys, "id", "left_anti")
            external_keys = rebuild_keys.filter("was_stored")
            if model not in self._models["stored_redone"]:
                return valid_changes.merged_into(retained_rows)
            merged = valid_changes.merged_into(
                union_all(
                    [retained_rows, self._spared(model, existing_rows, external_keys)]
                )
            )
            if "_created" not in existing_rows.columns:
                return merged
            removed_rows = existing_rows.join(
                external_keys.select("id", "removed_at"), "id"
            )
            return restore_state(
                merged, get_state_after(removed_rows, "removed_at", changes.model.key)
            )

        changed_ids = (
            change_rows
            if self._changed is None
            else part(self._changed, "model", model)
        )
        merge_model(
            self._commit, changes.model, changed_ids, merge_changes, self._holding
        )
        if model not in self._shared:
            self._commit.sign(model, self._name)

    def _spared(
        self, model: str, stored_rows: DataFrame, rebuild_keys: DataFrame
    ) -> DataFrame:
        """Archive removed rows that cannot be rebuilt from changes, and return the rows to restore.

        A row is restored if a late-arriving write moved it to another origin before the delete.
        """
        archive_table = f"{self._name}_removed_{model}"
        archived_rows = self._commit.store.read_like(archive_table, stored_rows)
        restored_keys = rebuild_keys.filter("removed_at IS NULL")
        removed_keys = rebuild_keys.filter("before IS NULL")
        archive_dfs = [
            stored_rows.join(removed_keys, "id", "left_semi"),
            archived_rows.join(restored_keys, "id", "left_anti"),
        ]
        self._commit.replace(archive_table, union_all(archive_dfs))
        return archived_rows.join(restored_keys, "id", "left_semi")

    def _enter_stored_rows(
        self,
        models: Collection[str],
        targeted_writes: DataFrame,
        batch_deletes: DataFrame,
    ) -> DataFrame:
        """Backfill the timeline with writes that a load or another job made to this batch's rows.

        Each stored row is recorded as the write that set its origin. Returns the appended entries.
        """
        affected_keys = materialize(
            union_all([self._named, targeted_writes]).select(ROW_KEY).distinct()
        )
        stored_origins = _read_stored_origins(
            self._commit.store,
            models,
            affected_keys,
            batch_deletes.select(DELETE_TARGET_KEY),
        )
        matched, unmatched = BloomKeySet(affected_keys).split(stored_origins)
        stored_writes = materialize(
            union_all(
                [
                    matched,
                    BloomKeySet(batch_deletes.select(DELETE_TARGET_KEY)).matching(
                        unmatched
                    ),
                ]
            )
        )
        recorded_writes = _lookup_rows(self._earlier, stored_writes.select(ROW_KEY))
        stored_writes = stored_writes.join(
            recorded_writes, [*ROW_KEY, "position"], "left_anti"
        )
        stored_writes = stored_writes.selectExpr(
            "*", "true AS sets", "true AS was_stored"
        )
        return self._commit.append(
            f"{self._name}_timeline", stored_writes.select(self._named.columns)
        )

    def _enter_removals(
        self,
        targeted_writes: DataFrame,
        new_writes: DataFrame,
        batch_deletes: DataFrame,
    ) -> DataFrame:
        """Recompute the removals that may have changed and update each delete's `rows_removed`.

        Returns the affected rows with their current (`removed_at`) and previous (`before`) last
        removal positions.
        """
        commit, name = self._commit, self._name
        all_deletes = union_all(
            [batch_deletes, commit.store.read_like(f"{name}_deletes", batch_deletes)]
        )
        affected_keys = union_all(
            [targeted_writes, *self._decisive(new_writes, all_deletes)]
        )
        affected_keys, stats = materialize_measuring(
            affected_keys.select(ROW_KEY).distinct(), rows=count("*")
        )

        if stats["rows"]:
            timeline = union_all([self._earlier.near(affected_keys).rows(), new_writes])
            timeline = materialize(BloomKeySet(affected_keys).matching(timeline))
            new_removals = materialize(find_removals(timeline, all_deletes))
        else:
            new_removals = new_writes.selectExpr(
                *ROW_KEY, "position AS removed_at", "was_stored"
            ).limit(0)
        old_removals = commit.store.table_like(
            f"{name}_removals", new_removals
        ).rows_with(affected_keys)
        merge_rows(commit, f"{name}_removals", affected_keys, lambda *_: new_removals)
        signed_counts = [
            new_removals.selectExpr("removed_at", "1 AS n"),
            old_removals.selectExpr("removed_at", "-1 AS n"),
        ]
        count_deltas = (
            union_all(signed_counts)
            .groupBy("removed_at")
            .agg(F.sum("n").alias("gained"))
        )
        report = all_deletes.join(
            count_deltas, col("position") == col("removed_at"), "left"
        )
        old_count_expr = (
            "coalesce(rows_removed, 0)"
            if "rows_removed" in all_deletes.columns
            else "0"
        )
        report = report.selectExpr(
            *batch_deletes.columns, f"{old_count_expr} + nvl(gained, 0) AS rows_removed"
        )
        commit.replace(f"{name}_deletes", report)

        old_positions = old_removals.withColumnRenamed("removed_at", "before")
        max_aggs = [
            F.max(column).alias(column)
            for column in ("removed_at", "before", "was_stored")
        ]
        return union_all([new_removals, old_positions]).groupBy(*ROW_KEY).agg(*max_aggs)

    def _decisive(self, new_writes: DataFrame, deletes: DataFrame) -> list[DataFrame]:
        """Return the new writes that can affect when their row is removed.

        A write with no later delete of its own origin cannot cause a removal. It can only prevent
        or shift one, and only if its row was previously removed and its model has a later delete.
        """
        last_deletes = materialize(
            deletes.groupBy(*DELETE_TARGET_KEY).agg(F.max("position").alias("last"))
        )
        deleted_origin_writes = BloomKeySet(
            last_deletes.select(DELETE_TARGET_KEY)
        ).matching(new_writes)
        relevant_writes = [
            deleted_origin_writes.join(last_deletes, DELETE_TARGET_KEY).filter(
                "position <= last"
            )
        ]
        removals = self._commit.store.table_like(f"{self._name}_removals", new_writes)
        if removals.paths:
            removed_row_writes = BloomKeySet(
                removals.near(new_writes.select(ROW_KEY)).rows().select(ROW_KEY)
            ).matching(new_writes)
            last_delete_by_model = prepare_for_skew_join(
                last_deletes.groupBy("model").agg(F.max("last").alias("last"))
            )
            relevant_writes.append(
                removed_row_writes.join(last_delete_by_model, "model").filter(
                    "position <= last"
                )
            )
        return relevant_writes


def _lookup_rows(table: Table, keys: DataFrame) -> DataFrame:
    return BloomKeySet(keys).matching(table.near(keys).rows())


def _read_stored_origins(
    store: Store, models: Collection[str], *key_dfs: DataFrame
) -> DataFrame:
    """Read model, id, origin and the `position` that set it, pruning partitions by `key_dfs`."""
    columns = {
        "id": TEXT,
        "origin": TEXT,
        "_set_origin": POSITION_TYPE,
        "_created": POSITION_TYPE,
    }
    pruning_keys = [df.withColumnRenamed("model", "table") for df in key_dfs]
    tables = [
        store.read_together(
            list(filter(store.has_written, models)), columns, pruning_keys
        )
    ]
    for model in models:
        if (
            not store.has_written(model)
            and (stored_rows := store.stored(model)) is not None
        ):
            tables.append(stored_rows.select("id", "origin", lit(model).alias("table")))
    position_expr = f"coalesce(_set_origin, _created, {MIN_POSITION}) AS position"
    return union_all(tables).selectExpr("table AS model", "id", "origin", position_expr)
