"""Read an export directory as raw tables or as canonical models."""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shiptally.functions import json
from shiptally.model import MODELS
from shiptally.model.columns import to_select_exprs
from shiptally.model.spec import CONDITION, MEASURE
from shiptally.sources.files import HadoopFolder
from shiptally.sources.layout import (
    MODELS_BY_TABLE,
    EXPORT_TABLE_BY_MODEL,
    SCHEMAS,
    SHARED_TABLES,
    to_ddl,
)
from shiptally.sources.models import Models
from shiptally.sources.tables import (
    BY_ORIGIN_AND_ID,
    Partitioning,
    estimate_bucket_count,
)

# Columns stored in the `attributes` JSON of `entities`, in addition to measures and conditions.
MODEL_ATTRIBUTES = {"compute_Application": ["platform"], "qa_TestCase": ["type"]}

ROW_GROUP_BYTES = 128 << 20
MIN_BYTES_PER_TASK = 256 << 10


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count: one per row group, or up to one per core if there is enough data."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    return max(1, usable_cores, size_bytes // ROW_GROUP_BYTES)


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


class Export(Models):
    """A directory of Parquet tables in the layout defined by `shiptally.sources.layout`."""

    def __init__(self, spark: SparkSession, export_dir: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, export_dir)
        self._opened: dict[str, DataFrame] = {}
        self._counted: dict[str, Counter] = {}
        json.allow_duplicate_json_keys(spark)

    def path(self, table: str) -> str:
        return self.folder / f"{table}.parquet"

    def size(self, table: str) -> int:
        return self.folder.size(f"{table}.parquet")

    def partitioning(self, model: str) -> Partitioning:
        """Return a model's store partitioning, with a bucket count based on its exported size.

        The size of a large shared table is apportioned among its models by row count.
        """
        export_table = EXPORT_TABLE_BY_MODEL[model]
        size_bytes = self.size(export_table)
        if (
            export_table in SHARED_TABLES
            and estimate_bucket_count(self.spark, size_bytes) > 1
        ):
            row_counts = self._rows_by_model(export_table)
            size_bytes = size_bytes * row_counts[model] // max(1, row_counts.total())
        return replace(
            BY_ORIGIN_AND_ID, buckets=estimate_bucket_count(self.spark, size_bytes)
        )

    def _rows_by_model(self, export_table: str) -> Counter:
        if export_table not in self._counted:
            known_model_expr = f"IF({_model_in_sql(MODELS_BY_TABLE[export_table])}, model, NULL) AS model"
            counts_df = (
                self.table(export_table)
                .selectExpr(known_model_expr)
                .groupBy("model")
                .count()
            )
            self._counted[export_table] = Counter(dict(counts_df.collect()))
        return self._counted[export_table]

    def table(self, table: str) -> DataFrame:
        """Read a feed or stored table as exported, using its declared schema."""
        if table not in self._opened:
            reader = self.spark.read.schema(to_ddl(SCHEMAS[table]))
            self._opened[table] = reader.parquet(self.path(table))
        return self._opened[table]

    def spread(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Repartition a table, or its subset `df`, for expensive per-row work such as parsing.

        A scan cannot split a row group, so a table with fewer row groups than cores is
        repartitioned across the cores. Larger tables keep their scan partitioning.
        """
        df = self.table(table) if df is None else df
        num_tasks = estimate_task_count(self.spark, self.size(table))
        should_repartition = 1 < num_tasks <= self.spark.sparkContext.defaultParallelism
        return df.repartition(num_tasks) if should_repartition else df

    def check_schema(self, table: str) -> None:
        """Raise `SchemaMismatch` on missing, extra or mistyped columns, which a read would hide.

        Timestamps written without a time zone are accepted and read as UTC.
        """
        file_dtypes = self.spark.read.parquet(self.path(table)).dtypes
        actual = {
            (name, dtype.replace("timestamp_ntz", "timestamp"))
            for name, dtype in file_dtypes
        }
        expected = set(SCHEMAS[table].items())
        if actual != expected:
            raise SchemaMismatch(
                f"{table} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
            )

    def tables(self) -> Collection[str]:
        return [table for table in EXPORT_TABLE_BY_MODEL if table in self]

    def __contains__(self, table: str) -> bool:
        return table in EXPORT_TABLE_BY_MODEL and self.folder.exists(
            f"{EXPORT_TABLE_BY_MODEL[table]}.parquet"
        )

    def stored(self, name: str) -> DataFrame | None:
        """Read a model's rows. A missing export table is an error, not an empty result."""
        return (
            self.read(name) if name in EXPORT_TABLE_BY_MODEL else super().stored(name)
        )

    def read(self, table: str) -> DataFrame:
        export_table = EXPORT_TABLE_BY_MODEL[table]
        df = self.table(export_table)
        if export_table not in SHARED_TABLES:
            return df
        if table not in MODELS:
            return df.filter(f"NOT {_model_in_sql(MODELS_BY_TABLE[export_table])}")
        return _parsed(df.filter(_model_in_sql([table]))).selectExpr(
            *to_select_exprs(_column_expressions(table))
        )


def split_by_model(
    df: DataFrame, export_table: str
) -> tuple[DataFrame, dict[str, dict[str, str]]]:
    """Route the rows of a shared table to per-model tables, for `Commit.append_split`.

    Returns a DataFrame with the columns of every model plus a `table` column naming each
    row's destination, and the schema of each destination table.
    """
    models = MODELS_BY_TABLE[export_table]
    fallback_table = SHARED_TABLES[export_table]
    cases_by_column: dict[str, dict[str, list[str]]] = {
        column: {} for column in SCHEMAS[export_table]
    }
    schemas = {fallback_table: SCHEMAS[export_table]}
    for model_name in models:
        column_exprs = _column_expressions(model_name)
        for column, sql in column_exprs.items():
            cases_by_column.setdefault(column, {}).setdefault(sql, []).append(
                model_name
            )
        export_columns = {
            column: dtype
            for column, dtype in schemas[fallback_table].items()
            if column in column_exprs
        }
        schemas[model_name] = {**MODELS[model_name].columns, **export_columns}
    output_exprs = {"table": f"IF({_model_in_sql(models)}, model, '{fallback_table}')"}
    for column, cases in cases_by_column.items():
        when_clauses = [
            f"WHEN {_model_in_sql(model_names)} THEN {sql}"
            for sql, model_names in cases.items()
        ]
        if column in SCHEMAS[export_table]:
            when_clauses.append(f"WHEN NOT {_model_in_sql(models)} THEN {column}")
        output_exprs[column] = f"CASE {' '.join(when_clauses)} END"
    return _parsed(df).selectExpr(*to_select_exprs(output_exprs)), schemas


def reference_targets(table: str, model_expr: str) -> dict[str, str]:
    """Map each foreign key column of a stored table to SQL for the model it references.

    `model_expr` is SQL for the row's own model, which determines the target in shared tables.
    """
    when_clauses: dict[str, str] = {}
    for model_name, column_renames in MODELS_BY_TABLE[table].items():
        for column in SCHEMAS[table]:
            if target := MODELS[model_name].references.get(
                column_renames.get(column, column)
            ):
                when_clauses[column] = (
                    f"{when_clauses.get(column, '')} WHEN '{model_name}' THEN '{target}'"
                )
    return {
        column: f"CASE {model_expr} {clauses} END"
        for column, clauses in when_clauses.items()
    }


def _model_in_sql(models: Iterable[str]) -> str:
    return f"model IN ({', '.join(map(repr, models))})"


def _parsed(df: DataFrame) -> DataFrame:
    """Parse the `attributes` column once, if present, preserving the original text of numbers."""
    if "attributes" not in df.columns:
        return df
    parsed_expr = json.parse(json.quote_numbers("attributes"))
    return df.selectExpr("*", f"{parsed_expr} AS parsed_attributes")


def _column_expressions(model_name: str) -> dict[str, str]:
    """Map a model's exported columns, and any extra ones, to SQL over its export table."""
    model = MODELS[model_name]
    export_table = EXPORT_TABLE_BY_MODEL[model_name]
    column_renames = MODELS_BY_TABLE[export_table][model_name]
    column_exprs = {
        column_renames.get(column, column): column for column in SCHEMAS[export_table]
    }
    column_exprs.pop("model", None)
    if "id" not in column_exprs:
        column_exprs["id"] = model.id_from(column_exprs)
    if "attributes" in column_exprs:
        for column, sql_type in model.columns.items():
            if sql_type in (MEASURE, CONDITION) or column in MODEL_ATTRIBUTES.get(
                model_name, ()
            ):
                json_key = re.sub("_(.)", lambda match: match[1].upper(), column)
                column_exprs[column] = (
                    f"try_variant_get(parsed_attributes, '$.{json_key}', '{sql_type}')"
                )
    return column_exprs
