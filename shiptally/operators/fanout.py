"""Declarative specs for the rows each event writes, and fan-out of events into those rows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from statistics import mode

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shiptally.model import MODELS, Model
from shiptally.model.columns import to_select_exprs, to_storage_schema
from shiptally.operators.frames import union_all
from shiptally.operators.upsert import upsert


@dataclass(frozen=True)
class WriteSpec:
    """A row to write for each event matching `when`. `values` maps columns to SQL over the event.

    The row's id is derived from its key columns, unless `values` provides one.
    """

    model: str
    values: Mapping[str, str]
    overwrites: tuple[str, ...]
    when: str

    @property
    def id(self) -> str:
        return self.values.get("id") or MODELS[self.model].id_from(self.values)


@dataclass
class FanOut:
    """Collects the write specs for one event type. Write methods return SQL for the row's id."""

    origin: str
    when: str = "true"
    writes: list[WriteSpec] = field(default_factory=list)

    def touch(self, model: str, /, **values: str) -> str:
        """Insert the row if it is missing; otherwise update only its `refreshed_at`."""
        return self._add(model, {"origin": self.origin, **values}, ())

    def put(
        self, model: str, insert_values: Mapping[str, str], /, **update_values: str
    ) -> str:
        """Upsert the row, overwriting its origin and the columns in `update_values`."""
        values = {"origin": self.origin, **insert_values, **update_values}
        return self._add(model, values, ("origin", *update_values))

    def link(self, model: str, *foreign_keys: str) -> str:
        """Upsert the many-to-many row between two ids, given in the order of the model's key."""
        return self.put(model, dict(zip(MODELS[model].key, foreign_keys, strict=True)))

    def key(self, model: str, *path: str) -> dict[str, str]:
        """Return the key columns of the row at a path like (source, organization, repository, uid).

        As a side effect, calls `touch` for each ancestor in the path.
        """
        scope_col, local_key_col = MODELS[model].key
        parent = MODELS[model].references.get(scope_col)
        scope_expr = (
            self.touch(parent, **self.key(parent, *path[:-1])) if parent else path[0]
        )
        return {scope_col: scope_expr, local_key_col: path[-1]}

    def stub(self, model: str, *path: str, **values: str) -> str:
        """Insert or refresh the row at a path, along with its ancestors."""
        return self.touch(model, **self.key(model, *path), **values)

    def only_if(self, condition: str) -> "FanOut":
        """Return a view whose added writes apply only to events that also match `condition`."""
        return FanOut(self.origin, f"({self.when} AND {condition})", self.writes)

    def _add(
        self, model: str, values: dict[str, str], overwrites: tuple[str, ...]
    ) -> str:
        """Register a write. If an event targets the same row twice, only the first rule applies."""
        write = WriteSpec(model, values, overwrites, self.when)
        dedup_conditions = [
            f"NOT ({earlier.when} AND {earlier.id} = {write.id})"
            for earlier in self.writes
            if earlier.model == model
        ]
        self.writes.append(
            replace(write, when=" AND ".join([self.when, *dedup_conditions]))
        )
        return write.id


@dataclass(frozen=True)
class ChangeSet:
    """The changes that a batch of events makes to one model, in the format `upsert` expects."""

    model: Model
    rows: DataFrame
    overwrites: list[tuple[str, ...]]

    def merged_into(self, existing_df: DataFrame | None) -> DataFrame:
        """Return the result of upserting these changes into the existing rows, if any."""
        return upsert(existing_df, self.rows, self.overwrites)

    def as_table(self) -> DataFrame:
        """Build a table from these changes alone, in the model's storage schema."""
        return to_storage_schema(self.merged_into(None), self.model)


MappedEvents = tuple[DataFrame, list[WriteSpec]]


def build_model_changes(model: str, batches: Iterable[MappedEvents]) -> ChangeSet:
    """Build one model's change set from pairs of event DataFrames and their write specs.

    Every event has a `position`, whose timestamp becomes the `refreshed_at` of the rows it writes.
    Each DataFrame is scanned once, regardless of how many writes apply to it.
    """
    model_batches = [
        (events_df, _deduplicate_writes(model, writes)) for events_df, writes in batches
    ]
    rules = [write for _, writes in model_batches for write in writes]
    written_cols = [
        *(column for write in rules for column in write.values),
        *MODELS[model].key,
    ]
    column_types = {column: MODELS[model].columns[column] for column in written_cols}
    change_dfs, rule_offset = [], 0
    for events_df, writes in model_batches:
        if writes:
            change_dfs.append(
                _explode_writes(
                    events_df, dict(enumerate(writes, rule_offset)), column_types
                )
            )
            rule_offset += len(writes)
    overwrites = [(*write.overwrites, "refreshed_at") for write in rules]
    explicit_id_cols = ["id"] if "id" in column_types else []
    changes_df = union_all(change_dfs).withColumn(
        "id", coalesce(*explicit_id_cols, expr(MODELS[model].id_from()))
    )
    return ChangeSet(MODELS[model], changes_df, overwrites)


def extract_written_keys(events_df: DataFrame, writes: list[WriteSpec]) -> DataFrame:
    """Return the `model` and `id` of every row each event writes, in one scan for all models.

    Each result also has the event's `position`, the `origin` used on insert, and a `sets` flag
    that indicates whether the write overwrites the origin of an existing row.
    """
    models = dict.fromkeys(write.model for write in writes)
    key_structs_sql = ", ".join(
        f"""IF({write.when}, struct('{model}' AS model, {write.id} AS id,
            CAST({write.values["origin"]} AS STRING) AS origin,
            {"origin" in write.overwrites} AS sets), NULL)"""
        for model in models
        for write in _deduplicate_writes(model, writes)
    )
    return events_df.selectExpr(
        "position", f"inline(array_compact(array({key_structs_sql})))"
    )


def _deduplicate_writes(model: str, writes: list[WriteSpec]) -> list[WriteSpec]:
    """Return a model's writes, merging those that differ only in their condition."""
    merged: dict[tuple, WriteSpec] = {}
    for write in writes:
        if write.model == model:
            dedup_key = (tuple(write.values.items()), write.overwrites)
            condition_prefix = (
                f"{merged[dedup_key].when} OR " if dedup_key in merged else ""
            )
            merged[dedup_key] = replace(write, when=f"{condition_prefix}({write.when})")
    return list(merged.values())


def _explode_writes(
    events_df: DataFrame, writes: dict[int, WriteSpec], column_types: dict[str, str]
) -> DataFrame:
    """Return one row per event and matching `rule`, populated with that rule's values."""

    def build_value_sql(column: str) -> str:
        sql_by_rule = {
            rule: write.values.get(column, "NULL") for rule, write in writes.items()
        }
        default_sql = mode(sql_by_rule.values())
        when_clauses = [
            f"WHEN {rule} THEN {sql}"
            for rule, sql in sql_by_rule.items()
            if sql != default_sql
        ]
        return (
            f"CASE rule {' '.join(when_clauses)} ELSE {default_sql} END"
            if when_clauses
            else default_sql
        )

    rules_sql = ", ".join(
        f"IF({write.when}, {rule}, NULL)" for rule, write in writes.items()
    )
    values = {
        column: f"CAST({build_value_sql(column)} AS {dtype})"
        for column, dtype in column_types.items()
    }
    return (
        events_df.selectExpr("*", f"explode(array({rules_sql})) AS rule")
        .filter("rule IS NOT NULL")
        .selectExpr(
            "rule", "position", "position.at AS refreshed_at", *to_select_exprs(values)
        )
    )
