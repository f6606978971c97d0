"""Audit jobs for primary keys and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode, expr, lit, xxhash64

from shiptally.functions.keys import register_key_function
from shiptally.model import MODELS
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.plans.quality.checks import find_unmatched_references
from shiptally.sources import Export, Models, Source, open_models, open_store
from shiptally.sources.export import reference_targets
from shiptally.sources.layout import MODELS_BY_TABLE, SHARED_TABLES
from shiptally.sources.models import NESTED_MODELS
from shiptally.sources.scratch import materialize

# Maps each single-model export table to its model.
MODEL_BY_UNSHARED_TABLE = {
    table: next(iter(table_models))
    for table, table_models in MODELS_BY_TABLE.items()
    if table not in SHARED_TABLES
}


def key_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute every id from its natural key; count mismatches, collisions and missing scopes.

    Mismatched and colliding rows are written to `key_findings`. The SQL function `entity_key` is
    registered in the session to help investigate them.
    """
    register_key_function(spark)
    store = open_store(spark, store_dir, start_from=data_dir)
    keys = union_all(
        store[name].selectExpr(
            f"'{table}' AS table_name",
            "id",
            f"{MODELS[name].id_from()} AS key",
            f"coalesce({MODELS[name].key[0]}, '') = '' AS without_scope",
        )
        for table, name in MODEL_BY_UNSHARED_TABLE.items()
    )
    with store.commit() as commit:
        violations = commit.replace("key_findings", _find_key_violations(keys))
    table_names = spark.range(1).select(
        explode(lit(list(MODEL_BY_UNSHARED_TABLE))).alias("table_name")
    )
    summary_inputs = [
        keys.select("table_name", "without_scope"),
        violations.drop("id", "key"),
        table_names,
    ]
    return (
        union_all(summary_inputs)
        .groupBy("table_name")
        .agg(
            count("without_scope").alias("row_count"),
            *(
                count_if(c).alias(c)
                for c in ("mismatched", "without_scope", "colliding")
            ),
        )
    )


def _find_key_violations(keys: DataFrame) -> DataFrame:
    """Return rows whose id differs from the recomputed key, or whose key is duplicated.

    The full dataset is shuffled only as 8-byte key hashes. The few rows with a duplicate hash are
    then compared by key.
    """
    hashed_keys = keys.select(
        "table_name", "id", "key", xxhash64("table_name", "key").alias("hash")
    )
    duplicate_hashes = materialize(
        hashed_keys.groupBy("hash").count().filter("count > 1")
    )
    candidates = hashed_keys.join(duplicate_hashes, "hash", "left").filter(
        "count > 1 OR id != key"
    )
    candidates = materialize(candidates.select("table_name", "id", "key"))
    key_counts = prepare_for_skew_join(candidates.groupBy("table_name", "key").count())
    flagged_keys = candidates.join(key_counts, ["table_name", "key"]).selectExpr(
        "table_name", "id", "key", "id != key AS mismatched", "count > 1 AS colliding"
    )
    return flagged_keys.filter("mismatched OR colliding")


def orphan_references(spark: SparkSession, data: Source) -> DataFrame:
    """List every foreign key value that has no matching row in its target model.

    Targets come from the model catalog. Each table is scanned once for all its references, and
    all references are checked in one anti-join. Table and column names follow the layout of `data`,
    so `model` is set only for export tables shared by multiple models.
    """
    models = open_models(spark, data)
    get_references = (
        _get_export_references if isinstance(models, Export) else _get_store_references
    )
    references, ids = get_references(models)
    return find_unmatched_references(union_all(references), union_all(ids)).select(
        "table_name", "model", "column_name", "missing_id", "referring_rows"
    )


def _get_export_references(export: Export) -> tuple[list[DataFrame], list[DataFrame]]:
    references, ids = [], []
    for table, table_models in MODELS_BY_TABLE.items():
        df = export.table(table)
        model_expr = (
            "model" if table in SHARED_TABLES else repr(MODEL_BY_UNSHARED_TABLE[table])
        )
        if "id" in df.columns:
            ids.append(
                df.filter(expr(model_expr).isin(*table_models)).selectExpr(
                    f"{model_expr} AS target", "id"
                )
            )
        if targets := reference_targets(table, model_expr):
            references.append(_unpivot_references(table, df, targets))
    return references, ids


def _get_store_references(store: Models) -> tuple[list[DataFrame], list[DataFrame]]:
    foreign_keys_by_model = {
        name: model.references for name, model in MODELS.items() if model.references
    }
    references = [
        _unpivot_references(
            name,
            store[name],
            {column: repr(target) for column, target in targets.items()},
        )
        for name, targets in foreign_keys_by_model.items()
        if name in store or name not in NESTED_MODELS
    ]
    target_models = sorted(
        {
            target
            for targets in foreign_keys_by_model.values()
            for target in targets.values()
        }
    )
    return references, [
        store[name].selectExpr(f"'{name}' AS target", "id") for name in target_models
    ]


def _unpivot_references(
    table: str, df: DataFrame, targets: dict[str, str]
) -> DataFrame:
    """Unpivot foreign key columns into rows; `targets` maps each to SQL for its target model."""
    stack_args = ", ".join(
        f"'{column}', {column}, {target}" for column, target in targets.items()
    )
    return df.selectExpr(
        f"'{table}' AS table_name",
        "model" if table in SHARED_TABLES else "CAST(NULL AS STRING) AS model",
        f"stack({len(targets)}, {stack_args}) AS (column_name, missing_id, target)",
    )
