"""A common interface for reading canonical models from an export or a store."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, min_by, struct

from shiptally.functions.json import enum
from shiptally.functions.keys import register_key_function
from shiptally.model import MODELS
from shiptally.model.columns import to_select_exprs, conform_to_schema, flatten
from shiptally.model.spec import ENUM


@dataclass(frozen=True)
class NestedModel:
    """A `child` model whose rows are nested in an array column of its parent.

    `fields` maps child columns to the struct fields of an array element, which stores only the
    category of an enum. Taking the array's size from the first (and smallest) field lets the scan
    prune the other fields.
    """

    child: str
    parent_column: str
    list_column: str
    fields: dict[str, str]

    @property
    def parent(self) -> str:
        return MODELS[self.child].references[self.parent_column]

    def value(self, column: str) -> str:
        """Return SQL that extracts a child column from the array element `item`."""
        field_expr = f"item.{self.fields[column]}"
        return (
            enum(field_expr)
            if MODELS[self.child].columns[column] == ENUM
            else field_expr
        )


_STEP_FIELDS = {"status": "status_category", "uid": "uid", "name": "name"}
_REVIEW_FIELDS = {"state": "state_category"} | {
    f: f for f in ("uid", "reviewer_id", "submitted_at")
}
_RESULT_FIELDS = {"status": "status_category", "test_case_id": "test_case_id"}

# These child models stay nested in their parent's row until they are written to their own table.
NESTED_MODELS = {
    nested_model.child: nested_model
    for nested_model in (
        NestedModel("cicd_BuildStep", "build_id", "steps", _STEP_FIELDS),
        NestedModel(
            "vcs_PullRequestReview", "pull_request_id", "reviews", _REVIEW_FIELDS
        ),
        NestedModel(
            "qa_TestCaseResult", "test_execution_id", "results", _RESULT_FIELDS
        ),
    )
}


class Models(ABC):
    """A set of tables where `models["cicd_Build"]` returns that model with its canonical schema."""

    spark: SparkSession

    @abstractmethod
    def tables(self) -> Collection[str]:
        """Return the table names that `read` accepts."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with all of its stored columns, including metadata columns."""

    def __contains__(self, table: str) -> bool:
        return table in self.tables()

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model's rows with its nested child arrays; empty if it was never written."""
        df = self.stored(name)
        if df is None:
            return conform_to_schema(
                self.spark.range(0).drop("id").limit(0), MODELS[name]
            )
        return self._conformed(name, df)

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        array_columns = [
            nested_model.list_column
            for child, nested_model in NESTED_MODELS.items()
            if nested_model.parent == name and child not in self
        ]
        return conform_to_schema(df, MODELS[name], keep=array_columns)

    def stored(self, name: str) -> DataFrame | None:
        """Read a model's table, falling back to rows nested in its parent; None if neither exists."""
        if name in self:
            return self.read(name)
        if name in NESTED_MODELS and NESTED_MODELS[name].parent in self:
            parent_df = self.read(NESTED_MODELS[name].parent)
            if NESTED_MODELS[name].list_column in parent_df.columns:
                return _explode_children(parent_df, name)
        return None

    def by_origin(self, name: str, origin: str | None) -> DataFrame:
        """Filter a model's rows by origin; None selects the rows with a null origin."""
        return self[name].filter(col("origin").eqNullSafe(origin))

    def count_by_origin(self, name: str) -> DataFrame:
        return self[name].groupBy("origin").agg(count("*").alias("row_count"))

    def create_views(self) -> None:
        """Register the `entity_key` SQL function and a flattened temp view per stored or nested model."""
        register_key_function(self.spark)
        for name in MODELS.keys() & {*self.tables(), *NESTED_MODELS}:
            flatten(self[name], MODELS[name]).createOrReplaceTempView(name)


def _explode_children(parent_df: DataFrame, child_model: str) -> DataFrame:
    """Explode nested children into rows, dropping null uids and keeping the first of any duplicates.

    If the array elements have no uid field, their 1-based position is used as the uid.
    """
    nested_model = NESTED_MODELS[child_model]
    column_exprs = {"uid": "string(place + 1)"} | {
        c: nested_model.value(c) for c in nested_model.fields
    }
    exploded_df = parent_df.selectExpr(
        f"id AS {nested_model.parent_column}",
        "origin",
        "refreshed_at",
        f"posexplode({nested_model.list_column}) AS (place, item)",
    )
    child_df = (
        exploded_df.selectExpr("*", *to_select_exprs(column_exprs))
        .drop("item")
        .filter("uid IS NOT NULL")
    )
    deduplicated_df = child_df.groupBy(
        expr(MODELS[child_model].id_from()).alias("id")
    ).agg(min_by(struct(*child_df.columns), "place").alias("row"))
    return conform_to_schema(deduplicated_df.select("id", "row.*"), MODELS[child_model])
