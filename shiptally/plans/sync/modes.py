"""Load streams according to their sync modes.

Sync semantics are defined per run, but runs need not be processed in a loop. A run depends only on
the maximum cursor of earlier runs, which is a running maximum over one summary row per stream and
run. Joining that back to the records filters all streams and runs in a single pass.

A late-arriving run can raise the saved cursor of later runs that were already synced. Their records
are then re-evaluated, so table contents never depend on when a sync was called.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_arrays,
    when,
)

from shiptally.operators.frames import semi_join_on_key, get_latest_per_key, union_all
from shiptally.operators.merge import merge_rows
from shiptally.plans.sync.catalog import (
    CURSOR_TYPE,
    DEDUP_MODES,
    INCREMENTAL_MODES,
    SyncMode,
    StreamKind,
)
from shiptally.plans.sync.changes import append_with_changelog, merge_with_changelog
from shiptally.plans.sync.records import (
    filter_by_kind,
    read_connector_output,
    parse_records,
    get_invalid_records,
)
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import (
    materialize,
    materialize_measuring,
    temporary_steps,
    without_sorting,
)
from shiptally.sources.tables import Partitioning

RUN_LOG_TABLE = "sync_runs"
QUARANTINE_TABLE = "sync_quarantine"
RUN_KEY = ["stream", "run_started_at"]


def get_checkpoint_key(kind: StreamKind) -> str:
    """Return the key of the checkpoint that stores a kind's last synced `line_id`."""
    return f"sync/{kind.name}"


def sync_streams(
    store: Store,
    lines: DataFrame,
    kinds: Sequence[StreamKind],
    connections: Sequence[str] = (),
) -> None:
    """Load the lines that arrived since the last call into the tables for `kinds`.

    The tables, run log (which holds the cursors) and checkpoints are committed atomically, so a
    restart neither skips nor duplicates data. A run may arrive in several batches or out of order.
    If `connections` is given, lines from other connections are deferred until a call includes them.
    """
    if connections:
        lines = lines.filter(col("origin").isin(*connections))
    is_new_by_kind = {kind.name: _is_new(store, kind) for kind in kinds}
    new_lines = lines.filter(reduce(or_, is_new_by_kind.values()))
    if (
        all(store.has_written(kind.table) for kind in kinds)
        and new_lines.select("line_id").isEmpty()
    ):
        return
    is_pending = reduce(
        or_, ((col("kind") == name) & is_new for name, is_new in is_new_by_kind.items())
    )
    with temporary_steps(), store.commit() as commit:
        observation = Observation()
        parsed = materialize_records(
            new_lines.observe(observation, F.max("line_id").alias("last")), kinds
        )
        load_records(commit, parsed.filter(isnull("kind") | is_pending), kinds)
        _update_checkpoints(commit, kinds, observation.get["last"], connections)


def materialize_records(lines: DataFrame, kinds: Sequence[StreamKind]) -> DataFrame:
    """Materialize the output of `parse_records` so later steps can prune partitions and columns.

    The result is partitioned by target `table`, which is null for lines that have no target.
    """
    table_by_kind = create_map(
        *(lit(value) for kind in kinds for value in (kind.name, kind.table))
    )
    target_table = when(isnull("reason"), table_by_kind[col("kind")]).otherwise(
        QUARANTINE_TABLE
    )
    with without_sorting(lines.sparkSession, partitions=len(kinds) + 2):
        return materialize(
            parse_records(lines, kinds).withColumn("table", target_table), by="table"
        )


def load_records(
    commit: Commit, records: DataFrame, kinds: Sequence[StreamKind]
) -> None:
    """Load the output of `materialize_records` for lines that have not been synced yet."""
    store = commit.store
    records = records.filter(isnotnull("table"))
    runs, kinds_by_status = materialize_measuring(
        _get_runs_with_saved_cursor(store, records, kinds),
        landed=expr("collect_set(IF(has_landed, kind, NULL))"),
        resumed=expr(
            "collect_set(IF(has_landed AND saved_cursor IS NOT NULL, kind, NULL))"
        ),
        overtaken=expr("collect_set(IF(is_overtaken, kind, NULL))"),
    )
    reevaluated = {
        k.name: _reevaluate_accepted_records(store, k, runs)
        for k in kinds
        if k.name in kinds_by_status["overtaken"]
    }
    accepted = (
        records.filter("reason IS NULL")
        .join(
            runs.select(*RUN_KEY, "kind", "saved_cursor", "is_latest"),
            [*RUN_KEY, "kind"],
        )
        .filter("saved_cursor IS NULL OR cursor > saved_cursor")
    )

    def load_kind(kind: StreamKind) -> None:
        table_records = accepted.filter(col("table") == kind.table)
        new_records = filter_by_kind(table_records, kind)
        if kind.name not in kinds_by_status["landed"]:
            schema_template = (
                _newest(kind, new_records) if kind.mode in DEDUP_MODES else new_records
            )
            commit.create(kind.table, schema_template, _get_partitioning(kind))
        elif kind.mode == SyncMode.OVERWRITE:
            _overwrite(
                commit,
                kind,
                filter_by_kind(table_records.filter("is_latest"), kind),
                runs,
            )
        elif kind.mode == SyncMode.APPEND:
            _append(commit, kind, new_records, reevaluated.get(kind.name))
        else:
            _deduplicate(commit, kind, new_records, reevaluated.get(kind.name))

    is_resumed = col("table").isin(
        [kind.table for kind in kinds if kind.name in kinds_by_status["resumed"]]
    )
    steps = [
        *(partial(load_kind, kind) for kind in kinds),
        partial(
            _log_runs, commit, runs, accepted.filter(is_resumed), *reevaluated.values()
        ),
        partial(
            commit.append,
            QUARANTINE_TABLE,
            get_invalid_records(records.filter(col("table") == QUARANTINE_TABLE)),
        ),
    ]
    map_concurrently(store.spark, lambda step: step(), steps)


def sync_connector_output(
    store: Store,
    path: str,
    origin: str,
    run_started_at: datetime,
    kinds: Sequence[StreamKind],
) -> None:
    """Sync the text files output by one connector run.

    Line ids continue from the last one synced for these kinds.
    """
    last_line_id = max(
        max(
            store.mark(get_checkpoint_key(kind), 0),
            _get_connection_checkpoints(store, kind).get(origin, 0),
        )
        for kind in kinds
    )
    lines = read_connector_output(
        store.spark, path, origin, run_started_at, last_line_id
    )
    sync_streams(store, lines, kinds)


def read_stream(store: Store, stream: str) -> DataFrame:
    """Read the rows of one stream, such as `acme__codehost__commits`."""
    _, source, kind = stream.split("__")
    source_specific_table = f"stream_{source}__{kind}"
    table = (
        source_specific_table if source_specific_table in store else f"stream_{kind}"
    )
    return store.read(table).filter(col("stream") == stream)


def merge_newest(
    commit: Commit, table: str, kind: StreamKind, records: DataFrame
) -> None:
    """Upsert the latest record per stream and key, ordered by cursor, emit time, then arrival."""
    keys = records.select("stream", *kind.key)
    merge_rows(commit, table, keys, partial(_newest, kind, records))


def build_run_report(store: Store, kinds: Sequence[StreamKind]) -> DataFrame:
    """Return the run log with the stream's row count and time cursor, if any, after each run."""
    run_log = store.read(RUN_LOG_TABLE).filter(
        col("kind").isin([kind.name for kind in kinds])
    )
    dedup_tables = [kind.table for kind in kinds if kind.mode in DEDUP_MODES]
    new_key_counts = (
        store.read_together(
            dedup_tables, {"stream": "string", "first_seen_at": "timestamp"}
        )
        .groupBy("stream", col("first_seen_at").alias("run_started_at"))
        .agg(count("*").alias("new_keys"))
    )
    cumulative_window = Window.partitionBy("stream").orderBy("run_started_at")
    mode = col("mode")
    rows_after = (
        when(mode == SyncMode.OVERWRITE.value, col("accepted"))
        .when(mode == SyncMode.APPEND.value, F.sum("accepted").over(cumulative_window))
        .otherwise(coalesce(F.sum("new_keys").over(cumulative_window), lit(0)))
    )
    return run_log.join(new_key_counts, RUN_KEY, "left").select(
        *RUN_KEY,
        "mode",
        "records",
        "accepted",
        rows_after.alias("rows_after"),
        F.max("top_cursor.time").over(cumulative_window).alias("cursor_after"),
    )


def read_saved_cursors(store: Store) -> DataFrame:
    """Return the cursor each incremental stream resumes from, with one column per cursor type."""
    run_log = store.read(RUN_LOG_TABLE).filter("top_cursor IS NOT NULL")
    return (
        run_log.groupBy("stream")
        .agg(F.max("top_cursor").alias("top"))
        .select("stream", "top.*")
    )


def _get_runs_with_saved_cursor(
    store: Store, records: DataFrame, kinds: Sequence[StreamKind]
) -> DataFrame:
    """Return one row per stream and run, logged or new, with the cursor that the run starts from.

    `has_landed` flags runs with new records. `is_overtaken` flags runs that previously accepted
    records against a lower cursor. `usable` counts the valid new records before cursor filtering.
    """
    mode_by_kind = create_map(
        *(lit(value) for kind in kinds for value in (kind.name, kind.mode.value))
    )
    is_incremental = col("mode").isin([mode.value for mode in INCREMENTAL_MODES])
    is_usable = expr("reason IS NULL AND run_started_at IS NOT NULL").alias("is_usable")
    new_records = (
        records.filter("kind IS NOT NULL")
        .select(
            *RUN_KEY,
            "kind",
            "cursor",
            mode_by_kind[col("kind")].alias("mode"),
            is_usable,
        )
        .selectExpr(
            "*",
            "1 AS records",
            "0 AS accepted",
            f"CAST(NULL AS {CURSOR_TYPE}) AS saved_cursor",
        )
        .withColumns(
            {"top_cursor": when(is_incremental, col("cursor")), "is_new": lit(True)}
        )
    )
    logged_runs = (
        [store.read(RUN_LOG_TABLE)] if store.has_written(RUN_LOG_TABLE) else []
    )
    runs = (
        union_all([new_records, *logged_runs])
        .groupBy(*RUN_KEY, "kind", "mode")
        .agg(
            F.sum("records").alias("records"),
            F.sum("accepted").alias("accepted"),
            count_if("is_usable").alias("usable"),
            F.max("top_cursor").alias("top_cursor"),
            F.max("saved_cursor").alias("judged_by"),
            (count("is_new") > 0).alias("has_landed"),
        )
    )
    run_window = Window.partitionBy("stream").orderBy("run_started_at")
    prior_runs_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("saved_cursor", F.max("top_cursor").over(prior_runs_window))
        .withColumn("is_latest", lead("run_started_at").over(run_window).isNull())
        .withColumn(
            "is_overtaken", expr("accepted > 0 AND NOT saved_cursor <=> judged_by")
        )
        .drop("judged_by")
    )


def _get_partitioning(kind: StreamKind) -> Partitioning | None:
    return None if kind.mode == SyncMode.APPEND else Partitioning(kind.key, "stream")


def _get_accepted_table(kind: StreamKind) -> str:
    """Return the table of an incremental kind's accepted records, including superseded ones."""
    return kind.table if kind.mode == SyncMode.APPEND else f"accepted_{kind.name}"


def _reevaluate_accepted_records(
    store: Store, kind: StreamKind, runs: DataFrame
) -> DataFrame:
    """Recheck the accepted records of streams in which a late run raised a saved cursor.

    The `holds` column is true for records that still pass the cursor filter.
    """
    runs = runs.filter(col("kind") == kind.name)
    cursors = semi_join_on_key(runs, runs.filter("is_overtaken"), "stream")
    cursor_predicate = (
        f"saved_cursor IS NULL OR {kind.comparable(kind.cursor)} > saved_cursor"
    )
    accepted = store.read(_get_accepted_table(kind)).join(
        cursors.select(*RUN_KEY, "saved_cursor"), RUN_KEY
    )
    return accepted.withColumn("holds", expr(cursor_predicate)).drop("saved_cursor")


def _overwrite(
    commit: Commit, kind: StreamKind, latest_records: DataFrame, runs: DataFrame
) -> None:
    snapshots = runs.filter("is_latest AND has_landed").filter(col("kind") == kind.name)

    def merge_snapshot(*stored: DataFrame) -> DataFrame:
        return union_all(
            [
                latest_records,
                *(rows.join(snapshots, RUN_KEY, "left_semi") for rows in stored),
            ]
        )

    merge_with_changelog(
        commit,
        kind.table,
        snapshots.select("stream"),
        merge_snapshot,
        _get_partitioning(kind),
    )


def _append(
    commit: Commit, kind: StreamKind, new_records: DataFrame, rejudged: DataFrame | None
) -> None:
    if rejudged is None:
        append_with_changelog(commit, kind.table, new_records)
    else:
        retracted_ids = rejudged.filter("NOT holds").select("line_id")
        merge_with_changelog(commit, kind.table, retracted_ids, lambda _: new_records)


def _deduplicate(
    commit: Commit, kind: StreamKind, new_records: DataFrame, rejudged: DataFrame | None
) -> None:
    """Upsert the latest record per key.

    If a late run invalidates a record, its key is recomputed from the records that remain valid.
    """
    if kind.mode == SyncMode.APPEND_DEDUP:
        new_records = commit.append(_get_accepted_table(kind), new_records)
    key_columns = ["stream", *kind.key]
    retracted_keys = (
        [] if rejudged is None else [rejudged.filter("NOT holds").select(key_columns)]
    )

    def merge_latest(*stored: DataFrame) -> DataFrame:
        if not retracted_keys:
            return _newest(kind, new_records, *stored)
        still_valid = semi_join_on_key(
            rejudged.filter("holds").drop("holds"), *retracted_keys, *key_columns
        )
        return _newest(
            kind,
            union_all([new_records, still_valid]),
            stored[0].join(*retracted_keys, key_columns, "left_anti"),
        )

    affected_keys = union_all([new_records.select(key_columns), *retracted_keys])
    merge_with_changelog(
        commit, kind.table, affected_keys, merge_latest, _get_partitioning(kind)
    )


def _newest(kind: StreamKind, records: DataFrame, *stored: DataFrame) -> DataFrame:
    timestamped = records.withColumns(
        dict.fromkeys(["first_seen_at", "last_seen_at"], col(RUN_KEY[1]))
    )
    return get_latest_per_key(
        union_all([timestamped, *stored]),
        ["stream", *kind.key],
        kind.recency,
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def _log_runs(
    commit: Commit, runs: DataFrame, resumed: DataFrame, *rejudged: DataFrame
) -> None:
    """Rewrite the run log with updated counts of accepted records.

    A run without a saved cursor accepts every `usable` record, so its records need not be scanned.
    `resumed` holds the accepted records of kinds in which a new run starts from a saved cursor.
    """
    still_valid = (rows.filter("holds").select(RUN_KEY) for rows in rejudged)
    accepted_dfs = [resumed.selectExpr(*RUN_KEY, "true AS is_new"), *still_valid]
    count_exprs = [
        count("is_new").alias("new"),
        count_if(isnull("is_new")).alias("upheld"),
    ]
    run_counts = runs.join(
        union_all(accepted_dfs).groupBy(*RUN_KEY).agg(*count_exprs), RUN_KEY, "left"
    )
    previously_accepted = expr("IF(is_overtaken, coalesce(upheld, 0), accepted)")
    total_accepted = previously_accepted + expr(
        "IF(saved_cursor IS NULL, usable, coalesce(new, 0))"
    )
    temp_columns = "new", "upheld", "usable", "is_latest", "is_overtaken", "has_landed"
    commit.replace(
        RUN_LOG_TABLE,
        run_counts.withColumn("accepted", total_accepted).drop(*temp_columns),
    )


def _get_connection_checkpoints(store: Store, kind: StreamKind) -> dict[str, int]:
    """Return the last synced `line_id` of each connection that has been synced separately."""
    return store.mark(f"{get_checkpoint_key(kind)}/connections", {})


def _is_new(store: Store, kind: StreamKind) -> Column:
    line_id = col("line_id")
    last_line_id = store.mark(get_checkpoint_key(kind))
    checkpoints = _get_connection_checkpoints(store, kind)
    is_new = lit(True) if last_line_id is None else line_id > last_line_id
    if checkpoints:
        connection_checkpoint = map_from_arrays(
            lit(list(checkpoints)), lit(list(checkpoints.values()))
        )[col("origin")]
        is_new &= coalesce(line_id > connection_checkpoint, lit(True))
    return is_new


def _update_checkpoints(
    commit: Commit,
    kinds: Sequence[StreamKind],
    last_line_id: int | None,
    connections: Sequence[str],
) -> None:
    store = commit.store
    for kind in kinds if last_line_id is not None else ():
        checkpoint_key, checkpoints = get_checkpoint_key(
            kind
        ), _get_connection_checkpoints(store, kind)
        if connections:
            updates = {
                name: max(last_line_id, checkpoints.get(name, last_line_id))
                for name in connections
            }
            commit.mark(f"{checkpoint_key}/connections", checkpoints | updates)
        else:
            commit.mark(
                checkpoint_key,
                max(last_line_id, store.mark(checkpoint_key, last_line_id)),
            )
