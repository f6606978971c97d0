"""Nested reads over any foreign key declared in the model catalog."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from shiptally.model import MODELS
from shiptally.model.catalog import relations
from shiptally.operators.frames import semi_join_on_key, union_all
from shiptally.operators.relations import (
    join_parent_columns,
    with_child_count,
    with_child_list,
)
from shiptally.sources import Export, Models, Source, open_models
from shiptally.sources.export import reference_targets
from shiptally.sources.layout import MODELS_BY_TABLE, SHARED_TABLES

COUNT = "count"


def read_nested(
    models: Models, model: str, *paths: str, where: Column | str | None = None
) -> DataFrame:
    """Read a model's rows that match `where`, with related rows nested to any depth.

    Each path is a dot-separated list of names from `relations`, such as `pipeline.organization`.
    A parent becomes a struct (null if missing), and children become an array ordered by id. A path
    ending in `.count` adds the child count instead, as `<relation>_count`; prefer this for
    high-cardinality relations. Each level reads only the rows related to the previous level.
    """
    rows = models[model] if where is None else models[model].filter(where)
    return _nest_relations(models, model, rows, [path.split(".") for path in paths])


def _nest_relations(
    models: Models, model: str, rows: DataFrame, paths: list[list[str]]
) -> DataFrame:
    nested_df, columns = rows, list(rows.columns)
    for name in dict.fromkeys(path[0] for path in paths if path):
        if name not in relations(model):
            raise ValueError(
                f"{model} has no relation {name!r}, only {sorted(relations(model))}"
            )
        relation, subpaths = relations(model)[name], [
            p[1:] for p in paths if p[:1] == [name]
        ]
        left_key, right_key = (
            (relation.column, "id") if relation.to_parent else ("id", relation.column)
        )
        related_df = models[relation.model]
        join_keys_df = rows.select(col(left_key).alias(right_key))
        related_df = semi_join_on_key(related_df, join_keys_df, right_key).select(
            related_df.columns
        )
        if not relation.to_parent and [COUNT] in subpaths:
            nested_df = with_child_count(
                nested_df, related_df, right_key, f"{name}_{COUNT}"
            )
            columns.append(f"{name}_{COUNT}")
            subpaths = [path for path in subpaths if path != [COUNT]]
        if subpaths:
            related_df = _nest_relations(models, relation.model, related_df, subpaths)
            join_related = _with_parent if relation.to_parent else _with_children
            nested_df = join_related(nested_df, related_df, relation.column, name)
            columns.append(name)
    return nested_df.select(columns)


def _with_parent(
    rows: DataFrame, parents: DataFrame, reference: str, name: str
) -> DataFrame:
    return join_parent_columns(
        rows, reference, parents, "left", **{name: struct(*parents.columns)}
    )


def _with_children(
    rows: DataFrame, children: DataFrame, reference: str, name: str
) -> DataFrame:
    return with_child_list(rows, children, reference, struct(*children.columns), name)


def nested_reads_by_catalog(spark: SparkSession, data: Source) -> DataFrame:
    """Return every row with the parents it references and a summary of its children per relation.

    All relations of all models are resolved in one join. Children are aggregated before they are
    collected, so both arrays are bounded by the number of relations in the catalog. Column names
    match those in `data`.
    """
    entity_dfs, reference_dfs = [], []
    for rows, targets in _iter_tables_with_targets(open_models(spark, data)):
        if "id" in rows.columns:
            uid_expr = "uid" if "uid" in rows.columns else "string(NULL) AS uid"
            entity_dfs.append(rows.selectExpr("model", "id", uid_expr, "origin"))
        if targets:
            reference_dfs.append(_unpivot_references(rows, targets))
    rows = union_all(entity_dfs)
    references = union_all(reference_dfs).dropna(subset=["model", "id"])

    parent_struct = struct("column_name", "model", "id", "uid", "origin").alias(
        "parent"
    )
    parents = references.filter("referrer.id IS NOT NULL").join(rows, ["model", "id"])
    child_summary = expr(
        """struct(referrer.model AS model, column_name, count(*) AS row_count,
                             max(refreshed_at) AS refreshed_at) AS child"""
    )
    children = references.groupBy(
        "model", "id", col("referrer.model").alias("referring"), "column_name"
    ).agg(child_summary)
    union_inputs = [
        rows.selectExpr("model", "id", "true AS is_stored"),
        parents.select("referrer.*", parent_struct),
        children.select("model", "id", "child"),
    ]
    return (
        union_all(union_inputs)
        .groupBy("model", "id")
        .agg(
            sort_array(collect_list("parent")).alias("parents"),
            sort_array(collect_list("child")).alias("children"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )


def _iter_tables_with_targets(
    models: Models,
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Yield each table with a `model` column, plus SQL for the target model of each foreign key."""
    if isinstance(models, Export):
        for table, (first_model, *_) in MODELS_BY_TABLE.items():
            rows = models.table(table)
            rows = (
                rows
                if table in SHARED_TABLES
                else rows.withColumn("model", lit(first_model))
            )
            yield rows, reference_targets(table, "model")
    else:
        for name, model in MODELS.items():
            targets = {
                column: repr(target) for column, target in model.references.items()
            }
            yield models[name].withColumn("model", lit(name)), targets


def _unpivot_references(rows: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Unpivot to one row per source row (`referrer`) and foreign key, with the target `model` and `id`."""
    id_expr = "id" if "id" in rows.columns else "string(NULL) AS id"
    stack_args = ", ".join(
        f"'{column}', {target}, {column}" for column, target in targets.items()
    )
    return rows.selectExpr(
        f"struct(model, {id_expr}) AS referrer",
        "refreshed_at",
        f"stack({len(targets)}, {stack_args}) AS (column_name, target, target_id)",
    ).withColumnsRenamed({"target": "model", "target_id": "id"})
