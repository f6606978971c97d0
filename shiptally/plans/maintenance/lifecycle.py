"""Jobs that load a store from an export and purge an origin's rows from it."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from shiptally.model import MODELS, load_tiers
from shiptally.model.columns import conform_to_schema
from shiptally.operators.frames import union_all
from shiptally.operators.merge import delete_origin
from shiptally.session import map_concurrently
from shiptally.sources import Export, Store, open_store
from shiptally.sources.export import split_by_model
from shiptally.sources.layout import (
    MODELS_BY_TABLE,
    EXPORT_TABLE_BY_MODEL,
    SHARED_TABLES,
)
from shiptally.sources.scratch import materialize

LOADED_FROM_KEY = "loaded_from"


def load_model_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy an export into a store with one table per model, and return row counts by origin.

    An export that fails schema validation is rejected before anything is written. The load is
    idempotent: rerunning it from the same directory leaves the store unchanged, including anything
    feeds have written since. A store that already has these models from another source is rejected.
    """
    export = Export(spark, data_dir)
    store = open_store(spark, store_dir)
    if store.mark(LOADED_FROM_KEY) != export.folder.path:
        _copy_models(export, store)
    grouped = read_provenance(store, EXPORT_TABLE_BY_MODEL).groupBy(
        "table", "model", "origin"
    )
    return _with_export_names(
        grouped.agg(
            count("*").alias("row_count"),
            F.max("refreshed_at").alias("last_refreshed_at"),
        )
    )


def _copy_models(export: Export, store: Store) -> None:
    if existing_tables := sorted(filter(store.has_written, EXPORT_TABLE_BY_MODEL)):
        raise ValueError(
            f"loading would replace {existing_tables}; load into a new store instead"
        )
    map_concurrently(store.spark, export.check_schema, MODELS_BY_TABLE)

    def load_table(export_table: str) -> None:
        if export_table in SHARED_TABLES:
            df, schemas = split_by_model(export.table(export_table), export_table)
            for name in MODELS_BY_TABLE[export_table]:
                commit.create(name, df, export.partitioning(name))
            commit.append_split(df, schemas)
        else:
            (name,) = MODELS_BY_TABLE[export_table]
            df = export.read(name)
            df = conform_to_schema(df, MODELS[name], keep=df.columns)
            commit.replace(name, df, partitioning=export.partitioning(name))

    with store.commit() as commit:
        map_concurrently(store.spark, load_table, MODELS_BY_TABLE)
        commit.mark(LOADED_FROM_KEY, export.folder.path)


def purge_origin(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    origin: str = "demo-data",
) -> DataFrame:
    """Delete all rows written by `origin` from a store, or from a copy of an export.

    Returns the deleted and kept row counts by table and model.
    """
    return _with_export_names(
        purge(open_store(spark, store_dir, start_from=data_dir), origin)
    )


def purge(store: Store, origin: str) -> DataFrame:
    """Delete an origin's rows from every model. Deletes do not cascade to rows of other origins.

    Each tier of child tables is committed before its parents are modified, so an interrupted purge
    orphans none of the origin's rows and can be completed by rerunning it.
    """
    tables = [
        name
        for name in store.tables()
        if name in MODELS or name in EXPORT_TABLE_BY_MODEL
    ]
    deleted_counts = materialize(
        read_provenance(store, tables)
        .filter(col("origin") == origin)
        .groupBy("table", "model")
        .agg(count("*").alias("deleted"))
    )
    affected_tables = [
        row.table for row in deleted_counts.select("table").distinct().collect()
    ]
    for tier in reversed(load_tiers(affected_tables)):
        with store.commit() as commit:
            map_concurrently(
                store.spark, partial(delete_origin, commit, origin=origin), tier
            )
    remaining_df = read_provenance(store, tables).select(
        "table", "model", lit(True).alias("is_kept")
    )
    return (
        union_all([deleted_counts, remaining_df])
        .groupBy("table", "model")
        .agg(
            expr("coalesce(sum(deleted), 0) AS deleted"),
            count_if("is_kept").alias("kept"),
        )
    )


def read_provenance(store: Store, tables: Collection[str]) -> DataFrame:
    """Read `table`, `origin` and `refreshed_at` for every row of `tables`, batching the scans.

    `model` is set only for rows whose model is not defined in the export layout.
    """
    columns = {"model": "string", "origin": "string", "refreshed_at": "timestamp"}
    scans = [
        store.read_together(
            [name for name in tables if store.has_written(name)], columns
        )
    ]
    export_only_tables = [name for name in tables if not store.has_written(name)]
    for export_table in {EXPORT_TABLE_BY_MODEL[name] for name in export_only_tables}:
        df = store.export.table(export_table)
        if export_table in SHARED_TABLES:
            is_known_model = col("model").isin(*MODELS_BY_TABLE[export_table])
            table_col = when(is_known_model, col("model")).otherwise(
                SHARED_TABLES[export_table]
            )
            df = df.withColumns(
                {"table": table_col, "model": when(~is_known_model, col("model"))}
            )
            scans.append(
                df.filter(col("table").isin(export_only_tables)).select(
                    "table", *columns
                )
            )
        else:
            (name,) = MODELS_BY_TABLE[export_table]
            scans.append(df.select(lit(name).alias("table"), "origin", "refreshed_at"))
    return union_all(scans)


def _with_export_names(counts_df: DataFrame) -> DataFrame:
    """Replace `table` with the export's `table_name`, and set `model` only for shared tables."""
    map_args = ", ".join(
        f"'{table}', '{export_table}'"
        for table, export_table in EXPORT_TABLE_BY_MODEL.items()
    )
    mapped_df = counts_df.selectExpr(
        "*", f"coalesce(map({map_args})[table], table) AS table_name"
    )
    model_col = when(col("table_name").isin(*SHARED_TABLES), coalesce("model", "table"))
    return mapped_df.select(
        "table_name",
        model_col.alias("model"),
        *counts_df.drop("table", "model").columns,
    )
