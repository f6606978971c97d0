"""Ordered, additive schema migrations that upgrade tables to the current layout.

A migration takes and returns a mapping of table names to lazy DataFrames. Pending migrations are
composed before anything is written, so each table is rewritten once no matter how many apply.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiptally.model import MODELS
from shiptally.model.columns import conform_to_schema, flatten
from shiptally.operators.frames import union_all
from shiptally.session import map_concurrently
from shiptally.sources import Store, existing_store

APPLIED_MIGRATIONS_KEY = "migrations"
OLD_BUILD_TABLE = "ci_Build"

# The layout version implied by each table name, recorded on each row as `from_version`.
LAYOUT_VERSIONS = {OLD_BUILD_TABLE: 1, "cicd_Build": 2}

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Migration:
    version: int
    description: str
    apply: Callable[[Tables], Tables]


def derive_columns(model: str, *table_names: str) -> Callable[[Tables], Tables]:
    """Populate a model's flattened columns in each of the given tables, skipping missing tables."""
    return _map_tables(table_names, lambda df: flatten(df, MODELS[model]))


def add_column(table: str, column: str, sql_type: str) -> Callable[[Tables], Tables]:
    """Add a column of nulls if it does not already exist."""
    null_expr = f"CAST(NULL AS {sql_type}) AS {column}"
    return _map_tables(
        [table],
        lambda df: df if column in df.columns else df.selectExpr("*", null_expr),
    )


def rename_table(old_name: str, new_name: str) -> Callable[[Tables], Tables]:
    """Rename a table, unioning it with any rows that newer writers have written under the new name."""

    def apply(tables: Tables) -> Tables:
        if old_name not in tables:
            return tables
        combined_df = union_all(
            tables[name] for name in (new_name, old_name) if name in tables
        )
        return {name: df for name, df in tables.items() if name != old_name} | {
            new_name: combined_df
        }

    return apply


def _map_tables(
    table_names: Sequence[str], transform: Callable
) -> Callable[[Tables], Tables]:
    return lambda tables: {
        n: transform(df) if n in table_names else df for n, df in tables.items()
    }


MIGRATIONS = (
    Migration(1, "flat build status", derive_columns("cicd_Build", *LAYOUT_VERSIONS)),
    Migration(
        2, "builds take their model's name", rename_table(OLD_BUILD_TABLE, "cicd_Build")
    ),
    Migration(
        3, "attempt number of builds", add_column("cicd_Build", "run_attempt", "int")
    ),
    Migration(
        4,
        "usage report time",
        add_column("vcs_UserToolUsage", "recorded_at", "timestamp"),
    ),
)


def migrate(store: Store, migrations: Sequence[Migration] = MIGRATIONS) -> list[int]:
    """Apply pending migrations in version order and return their versions.

    The tables and the migration history are updated in one commit, so an interrupted run is safe
    to retry.
    """
    applied_versions = store.mark(APPLIED_MIGRATIONS_KEY, [])
    pending = sorted(
        (m for m in migrations if m.version not in applied_versions),
        key=lambda m: m.version,
    )
    if not pending:
        return []
    original = {
        name: _read_with_layout_version(store, name)
        for name in store.tables()
        if store.has_written(name)
    }
    migrated = original
    for migration in pending:
        migrated = migration.apply(migrated)

    def write_table(name: str) -> None:
        df = migrated[name]
        commit.replace(
            name,
            conform_to_schema(df, MODELS[name], df.columns) if name in MODELS else df,
        )

    new_versions = [migration.version for migration in pending]
    with store.commit() as commit:
        map_concurrently(
            store.spark,
            write_table,
            [n for n in migrated if migrated[n] is not original.get(n)],
        )
        for name in original.keys() - migrated.keys():
            commit.drop(name)
        commit.mark(APPLIED_MIGRATIONS_KEY, applied_versions + new_versions)
    return new_versions


def migrate_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Upgrade a store to the current layout and list all migrations, flagging those just applied."""
    applied_versions = migrate(existing_store(spark, store_dir))
    rows = [
        (m.version, m.description, m.version in applied_versions) for m in MIGRATIONS
    ]
    return spark.createDataFrame(
        rows, "version int, description string, applied_now boolean"
    )


def _read_with_layout_version(store: Store, table: str) -> DataFrame:
    df = store.read(table)
    if table not in LAYOUT_VERSIONS or "from_version" in df.columns:
        return df
    return df.withColumn("from_version", lit(LAYOUT_VERSIONS[table]))
