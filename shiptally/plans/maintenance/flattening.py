"""Jobs that flatten enums and JSON fields into columns, for tools that cannot read nested data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shiptally.functions import json
from shiptally.model import MODELS
from shiptally.model.columns import COUNT_FIELDS, conform_to_schema, flatten
from shiptally.model.spec import MEASURE
from shiptally.operators.frames import block_filter_pushdown, union_all
from shiptally.sources import open_models, open_store


def backfill_pull_request_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the pull request table with its state and diff stats flattened into columns.

    A diff stats field that is not a valid count becomes null and is recorded, with its row id and
    raw value, in the `pull_request_bad_fields` table.
    """
    model = MODELS["vcs_PullRequest"]
    store = open_store(spark, store_dir, start_from=data_dir)
    stored_df = store.read(model.name)
    with store.commit() as commit:
        backfilled_df = commit.replace(
            model.name,
            flatten(conform_to_schema(stored_df, model, stored_df.columns), model),
        )
        bad_fields_df = commit.replace(
            "pull_request_bad_fields", find_invalid_counts(backfilled_df, "diff_stats")
        )
    bad_field_counts = bad_fields_df.groupBy("id").agg(
        count("*").cast("int").alias("bad_fields")
    )
    flattened_df = backfilled_df.select(
        "id", "state_category", "state_detail", *COUNT_FIELDS["diff_stats"]
    )
    return flattened_df.join(bad_field_counts, "id", "left").fillna({"bad_fields": 0})


def find_invalid_counts(flattened_df: DataFrame, column: str) -> DataFrame:
    """Return (id, field, value) for each non-null count field of a JSON column that failed to parse."""
    count_fields = COUNT_FIELDS[column]
    incomplete_df = flattened_df.filter(
        " OR ".join(f"{name} IS NULL" for name in count_fields)
    )
    parsed_df = block_filter_pushdown(
        incomplete_df.selectExpr(
            "id", *count_fields, f"{json.parse(column)} AS document"
        )
    )
    stack_args = ", ".join(
        f"'{field}', {json.get_field('document', field)}, {name}"
        for name, field in count_fields.items()
    )
    return (
        parsed_df.selectExpr(
            "id", f"stack({len(count_fields)}, {stack_args}) AS (field, sent, number)"
        )
        .filter("number IS NULL AND sent IS NOT NULL AND NOT is_variant_null(sent)")
        .selectExpr("id", "field", "to_json(sent) AS value")
    )


def expand_test_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten test executions, with result counts as numbers and device details as JSON strings."""
    executions = open_models(spark, data_dir)["qa_TestExecution"]
    flattened_df = flatten(executions, MODELS["qa_TestExecution"])
    device_cols = ["device_name", "device_os", "device_browser", "device_type"]
    return flattened_df.select(
        "id", "status_category", *COUNT_FIELDS["result_stats"], *device_cols
    )


def expand_quality_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten code quality measures and test case conditions into string columns."""
    models = open_models(spark, data_dir)

    def select_flattened(model_name: str, *columns: str) -> DataFrame:
        return flatten(models[model_name], MODELS[model_name]).selectExpr(
            f"'{model_name}' AS model", "id", *columns
        )

    measure_cols = [
        name
        for name, col_type in MODELS["qa_CodeQuality"].columns.items()
        if col_type == MEASURE
    ]
    condition_cols = [
        "before_description",
        "before_condition",
        "after_description",
        "after_condition",
    ]
    reports = select_flattened(
        "qa_CodeQuality", *(f"{measure}_value AS {measure}" for measure in measure_cols)
    )
    return union_all([reports, select_flattened("qa_TestCase", *condition_cols)])
