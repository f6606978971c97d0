"""Upsert in which each change overwrites only the columns listed for its rule.

The result is equivalent to applying the changes one at a time in `position` order: each column
holds the value of the latest change that overwrites it, or else the value the row was inserted
with. This needs a single aggregation, so hot keys are partially aggregated before the shuffle.

Each merged row stores the position of the change that created it (`_created`) and of the latest
change to each column (`_set_<column>`). Changes can therefore arrive in any batches and in any
order, and replaying one affects only `_writes`, the number of changes applied to the row.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from shiptally.model.columns import to_select_exprs

POSITION_TYPE = "struct<at:timestamp,seq:bigint,feed:int>"


def position(at: str, seq: str, feed: str = "0") -> str:
    """Return the SQL for a change's global ordering key: a timestamp and two tie-breakers."""
    return f"named_struct('at', {at}, 'seq', {seq}, 'feed', {feed}) AS position"


def upsert(
    target: DataFrame | None,
    changes: DataFrame,
    columns_by_rule: Sequence[Collection[str]],
) -> DataFrame:
    """Merge `changes` into `target`, treating None as an empty table.

    A change has an `id`, a `position`, a `rule` and value columns. It inserts all its values if the
    id is new, and otherwise updates the columns in `columns_by_rule[rule]`. Target rows that have
    never been upserted are treated as older than every change. Target columns that are missing from
    `changes` are passed through.
    """
    value_columns = [
        column for column in changes.columns if column not in ("id", "position", "rule")
    ]
    rules_by_column = {
        column: tuple(
            rule
            for rule, rule_columns in enumerate(columns_by_rule)
            if column in rule_columns
        )
        for column in value_columns
    }
    df = _aggregate_changes(changes, rules_by_column, len(columns_by_rule)).alias("new")
    target_columns = [] if target is None else target.columns
    if target_columns:
        df = target.alias("old").withColumn("_stored", lit(True)).join(df, "id", "full")

    def old_value(column: str, default: str = "NULL") -> str:
        return f"old.`{column}`" if column in target_columns else default

    null_position = f"CAST(NULL AS {POSITION_TYPE})"
    creates_row = f"(_stored IS NULL OR new._first.position < {old_value('_created', null_position)})"
    creates_row = creates_row if target_columns else "true"
    exprs = {column: old_value(column) for column in target_columns if column != "id"}
    for column, rules in rules_by_column.items():
        initial_value = f"IF({creates_row}, new._first.`{column}`, {old_value(column)})"
        latest = f"new.{_get_last_change_column(rules)}"
        old_position = old_value(f"_set_{column}", null_position)
        if not rules:
            exprs[column] = (
                f"IF({old_position} IS NULL, {initial_value}, {old_value(column)})"
            )
            continue
        should_update = (
            f"coalesce({latest}.position >= {old_position}, {latest} IS NOT NULL)"
        )
        fallback = old_value(column)
        if len(rules) < len(columns_by_rule):
            fallback = f"IF({old_position} IS NULL, {initial_value}, {fallback})"
        exprs[column] = f"IF({should_update}, {latest}.`{column}`, {fallback})"
        exprs[f"_set_{column}"] = (
            f"IF({should_update}, {latest}.position, {old_position})"
        )
    exprs["_created"] = (
        f"IF({creates_row}, new._first.position, {old_value('_created', null_position)})"
    )
    exprs["_writes"] = (
        f"coalesce({old_value('_writes')}, 0) + coalesce(new._changes, 0)"
    )
    return df.selectExpr("id", *to_select_exprs(exprs))


def retract(target: DataFrame | None, changes: DataFrame) -> DataFrame | None:
    """Retract `changes` (id, position) that were previously merged into `target`.

    Columns last set by a row's latest retracted change become null, and rows with no remaining
    changes are deleted. Rows that were loaded rather than created by a change keep their values.
    """
    if target is None or "_writes" not in target.columns:
        return target
    aggregates = count("*").alias("_undone"), F.max("position").alias("_undone_at")
    joined = target.join(changes.groupBy("id").agg(*aggregates), "id", "left")
    updates = {"_writes": expr("_writes - coalesce(_undone, 0)")}
    for position_col in (
        column for column in target.columns if column.startswith("_set_")
    ):
        column, is_retracted = (
            position_col.removeprefix("_set_"),
            f"`{position_col}` = _undone_at",
        )
        updates[column] = expr(
            f"IF({is_retracted} AND _created IS NOT NULL, NULL, `{column}`)"
        )
        updates[position_col] = expr(f"IF({is_retracted}, NULL, `{position_col}`)")
    return (
        joined.withColumns(updates)
        .filter("_writes > 0 OR _created IS NULL")
        .select(target.columns)
    )


def get_state_after(
    merged: DataFrame, cutoff_col: str, key_columns: Collection[str]
) -> DataFrame:
    """Return the part of each merged row that was written after the position in `cutoff_col`.

    Older values become null, except in `key_columns`. `_created` is reset to the row's earliest
    remaining change, and rows with none are dropped. A null cutoff precedes all changes.
    """

    def if_after_cutoff(written_at: str, value: str) -> str:
        return f"IF(coalesce({written_at} > {cutoff_col}, {written_at} IS NOT NULL), {value}, NULL)"

    exprs = {
        column: if_after_cutoff(f"`{column}`", f"`{column}`")
        for column in _get_position_columns(merged)
    }
    exprs["_created"] = f"array_min(array({', '.join(exprs.values())}))"
    for column in merged.drop(cutoff_col, *exprs).columns:
        written_at = (
            f"coalesce(`_set_{column}`, _created)"
            if f"_set_{column}" in exprs
            else "_created"
        )
        exprs[column] = (
            f"`{column}`"
            if column in ("id", *key_columns)
            else if_after_cutoff(written_at, f"`{column}`")
        )
    return merged.selectExpr(*to_select_exprs(exprs)).filter("_created IS NOT NULL")


def restore_state(merged: DataFrame, saved_state: DataFrame) -> DataFrame:
    """Apply the changes captured in `saved_state`, a result of `get_state_after`, to `merged`.

    Changes that were already applied have no effect, not even on `_writes`.
    """
    df = merged.alias("own").withColumn("_merged", lit(True))
    df = df.join(saved_state.alias("rest"), "id", "full")
    position_cols = _get_position_columns(saved_state)
    creates_row = "(_merged IS NULL OR rest._created < own._created)"
    exprs = {column: f"own.`{column}`" for column in merged.columns if column != "id"}
    for column in saved_state.drop("id").columns:
        position_col, should_restore = (
            column if column.startswith("_set_") else f"_set_{column}"
        ), creates_row
        if position_col in position_cols:
            current = f"own.`{position_col}`"
            saved = f"rest.`{position_col}`"
            should_restore = f"IF({current} IS NULL, {saved} IS NOT NULL OR {creates_row}, {saved} > {current})"
        exprs[column] = f"IF({should_restore}, rest.`{column}`, own.`{column}`)"
    result_positions = ", ".join(exprs[position_col] for position_col in position_cols)
    applied_positions = ", ".join(
        f"own.`{position_col}`" for position_col in position_cols
    )
    new_positions = f"array_compact(array_except(array({result_positions}), array({applied_positions})))"
    exprs["_writes"] = f"coalesce(own._writes, 0) + size({new_positions})"
    return df.selectExpr("id", *to_select_exprs(exprs))


def _get_position_columns(merged: DataFrame) -> list[str]:
    return [
        "_created",
        *(column for column in merged.columns if column.startswith("_set_")),
    ]


def _aggregate_changes(
    changes: DataFrame, rules_by_column: dict[str, tuple[int, ...]], rule_count: int
) -> DataFrame:
    """Return each id's first change, and its latest per set of rules that overwrites a column."""

    def to_struct(columns: list[str]) -> str:
        return (
            f"struct({', '.join(f'`{column}`' for column in ['position', *columns])})"
        )

    initial_value_columns = [
        column for column, rules in rules_by_column.items() if len(rules) < rule_count
    ]
    aggregates = {
        "_changes": "count(*)",
        "_first": f"min_by({to_struct(initial_value_columns)}, position)",
    }
    for rules in sorted(set(rules_by_column.values()) - {()}):
        update_struct = to_struct(
            [column for column in rules_by_column if rules_by_column[column] == rules]
        )
        ordering_key = f"IF(rule IN ({', '.join(map(str, rules))}), position, NULL)"
        aggregates[_get_last_change_column(rules)] = (
            f"max_by({update_struct}, {ordering_key})"
        )
    return changes.groupBy("id").agg(*map(expr, to_select_exprs(aggregates)))


def _get_last_change_column(rules: tuple[int, ...]) -> str:
    return f"_last_{'_'.join(map(str, rules))}"
