"""Conform DataFrames to a model's schema and derive flattened columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shiptally.functions import json
from shiptally.model.spec import CONDITION, ENUM, MEASURE, Model

# JSON fields extracted into top-level columns: JSON column -> {output column: JSON field}.
COUNT_FIELDS = {
    "diff_stats": {
        "lines_added": "linesAdded",
        "lines_deleted": "linesDeleted",
        "files_changed": "filesChanged",
    },
    "result_stats": {
        f"stats_{outcome}": outcome
        for outcome in ("failure", "success", "skipped", "unknown", "custom", "total")
    },
    "stats": {
        f"{kind}_count": f"{kind}Count"
        for kind in ("question", "invitation", "response")
    },
}
TEXT_FIELDS = {"tool": {"tool_category": "category", "tool_detail": "detail"}}
RAW_JSON_FIELDS = {
    "device_info": {
        f"device_{field}": field for field in ("name", "os", "browser", "type")
    }
}


def conform_to_schema(
    df: DataFrame, model: Model, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the model's columns in schema order, followed by the extra `keep` columns.

    Missing model columns are filled with nulls.
    """
    input_types = dict(df.dtypes)

    def build_cast_expr(column: str, sql_type: str) -> str:
        value = f"`{column}`" if column in input_types else "NULL"
        if input_types.get(column) == sql_type:
            return value
        return f"CAST({value} AS {sql_type}) AS `{column}`"

    extra_columns = [
        f"`{column}`"
        for column in keep
        if column in input_types and column not in model.columns
    ]
    return df.selectExpr(
        *(build_cast_expr(*column) for column in model.columns.items()), *extra_columns
    )


def derived_columns(model: Model) -> dict[str, str]:
    """Map each derived column to its SQL expression. `_x_parsed` is the parsed JSON column `x`."""
    derived_exprs = {}
    for column, sql_type in model.columns.items():
        struct_fields = {
            ENUM: ("category", "detail"),
            MEASURE: ("value",),
            CONDITION: ("description", "condition"),
        }
        for field in struct_fields.get(sql_type, ()):
            derived_exprs[f"{column}_{field}"] = f"`{column}`.{field}"
        parsed_column = f"_{column}_parsed"
        for name, json_field in COUNT_FIELDS.get(column, {}).items():
            derived_exprs[name] = json.as_rounded_int(
                json.get_field(parsed_column, json_field)
            )
        for name, json_field in TEXT_FIELDS.get(column, {}).items():
            derived_exprs[name] = json.get_field_text(parsed_column, json_field)
        for name, json_field in RAW_JSON_FIELDS.get(column, {}).items():
            derived_exprs[name] = _raw_json_field(column, parsed_column, json_field)
    return derived_exprs


def flatten(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's derived columns, recomputing any that already exist."""
    derived_exprs = derived_columns(model)
    parse_exprs = {
        f"_{column}_parsed": json.parse(column)
        for column in COUNT_FIELDS | TEXT_FIELDS | RAW_JSON_FIELDS
        if column in model.columns
    }
    parsed_df = df.drop(*derived_exprs).selectExpr("*", *to_select_exprs(parse_exprs))
    return parsed_df.selectExpr("*", *to_select_exprs(derived_exprs)).drop(*parse_exprs)


def to_storage_schema(df: DataFrame, model: Model) -> DataFrame:
    """Apply `conform_to_schema`, keeping extra columns and refreshing derived ones if present."""
    df = conform_to_schema(df, model, keep=df.columns)
    return flatten(df, model) if derived_columns(model).keys() & df.columns else df


def to_select_exprs(columns: dict[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into `selectExpr` arguments."""
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]


def _raw_json_field(column: str, parsed_column: str, json_field: str) -> str:
    """Build SQL to extract a field as JSON text, preserving string quotes and number formatting."""
    value = json.get_field(parsed_column, json_field)
    number_literal = json.get_field_text(
        json.parse(json.quote_numbers(column)), json_field
    )
    return f"IF({json.as_number(value)} IS NULL, {json.serialize(value)}, {number_literal})"
