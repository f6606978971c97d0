"""Foreign key joins between models: parents as structs, children as rows, arrays or counts.

These are plain equi-joins, structured so that adaptive query execution can broadcast a side that
turns out to be small and otherwise split skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from shiptally.model import MODELS
from shiptally.sources.models import NESTED_MODELS, Models


def join_parent_columns(
    rows: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    how: str,
    *parent_cols: str,
    **aliases: Column | str,
) -> DataFrame:
    """Join columns from each row's parent: `parent_cols` as they are, `aliases` under new names."""
    aliased_cols = [
        (col(c) if isinstance(c, str) else c).alias(name) for name, c in aliases.items()
    ]
    return rows.join(
        parents.select(col("id").alias(foreign_key), *parent_cols, *aliased_cols),
        foreign_key,
        how,
    )


def with_parent_struct(
    rows: DataFrame, foreign_key: str, parents: DataFrame, output_col: str
) -> DataFrame:
    """Replace the foreign key with a struct of all the parent's columns, or null if unmatched."""
    aliases = {output_col: struct(*parents.columns)}
    return join_parent_columns(rows, foreign_key, parents, "left", **aliases).drop(
        foreign_key
    )


def with_child_list(
    rows: DataFrame,
    children: DataFrame,
    foreign_key: str,
    element: Column,
    output_col: str,
) -> DataFrame:
    """Add a sorted array of the non-null `element` values of each row's children; empty if none.

    A parent's entire array is collected into one row. If only its length is needed, use
    `with_child_count`.
    """
    child_lists_df = (
        children.filter(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(sort_array(collect_list(element)).alias(output_col))
        .withColumnRenamed(foreign_key, "id")
    )
    return rows.join(child_lists_df, "id", "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def with_child_count(
    rows: DataFrame, children: DataFrame, foreign_key: str, output_col: str
) -> DataFrame:
    """Add the number of children that reference each row, or 0 if there are none."""
    counts_df = children.groupBy(foreign_key).agg(count("*").alias(output_col))
    return rows.join(
        counts_df.withColumnRenamed(foreign_key, "id"), "id", "left"
    ).fillna({output_col: 0})


def with_embedded_child_count(
    models: Models, parents: DataFrame, child_model: str, output_col: str
) -> DataFrame:
    """Like `with_child_count`, but skip the join if the child model is embedded in its parent."""
    embedding = NESTED_MODELS[child_model]
    if embedding.list_column in parents.columns:
        smallest_field, *_ = embedding.fields.values()
        child_count = array_size(f"{embedding.list_column}.{smallest_field}")
        return parents.withColumn(
            output_col, coalesce(child_count, lit(0)).cast("bigint")
        )
    return with_child_count(
        parents, models[child_model], embedding.parent_column, output_col
    )


def join_embedded_children(
    models: Models,
    parents: DataFrame,
    child_model: str,
    output_col: str,
    columns: list[str],
) -> DataFrame:
    """Return one row per child, embedded or not, with the child's `columns` as a struct."""
    embedding = NESTED_MODELS[child_model]
    if embedding.list_column not in parents.columns:
        parent_id = col(embedding.parent_column).alias("id")
        return parents.join(
            models[child_model].select(parent_id, struct(*columns).alias(output_col)),
            "id",
        )
    # Exploding the array directly would prevent nested column pruning and read all of its fields.
    fields = [embedding.fields[column] for column in columns]
    zipped_fields = arrays_zip(
        *(col(f"{embedding.list_column}.{f}").alias(f) for f in fields)
    )
    value_exprs = [expr(embedding.value(column)).alias(column) for column in columns]
    exploded_df = parents.withColumn("item", explode(zipped_fields)).withColumn(
        output_col, struct(*value_exprs)
    )
    return exploded_df.drop("item", embedding.list_column)


def filter_links(
    models: Models, link_model: str, foreign_key: str, condition: Column | str = "true"
) -> DataFrame:
    """Return the many-to-many rows whose `foreign_key` references a row matching `condition`."""
    targets_df = models[MODELS[link_model].references[foreign_key]].filter(condition)
    return models[link_model].join(
        targets_df.select(col("id").alias(foreign_key)), foreign_key, "left_semi"
    )
