"""Welcome page totals and the available values for the dashboard filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shiptally.operators.frames import align_series, union_all
from shiptally.operators.ranking import add_row_number
from shiptally.sources import Source, open_models

TOTAL_CARD_MODELS = {
    "pull_requests": "vcs_PullRequest",
    "tasks": "tms_Task",
    "builds": "cicd_Build",
    "incidents": "ims_Incident",
}

# Maps each category filter to the model and column that supply its values.
FILTER_COLUMNS = {
    "workflow": ("cicd_Pipeline", "name"),
    "epic": ("tms_Epic", "name"),
    "epic_status": ("tms_Epic", "status.detail"),
    "board": ("tms_TaskBoard", "name"),
    "project": ("tms_Project", "uid"),
}


def welcome_totals(spark: SparkSession, data: Source) -> DataFrame:
    """Return a single row with the counts of pull requests, tasks, builds and incidents."""
    models = open_models(spark, data)
    return align_series(
        [],
        *(
            models[m].agg(count("*").alias(name))
            for name, m in TOTAL_CARD_MODELS.items()
        ),
    )


def filter_choices(spark: SparkSession, data: Source) -> DataFrame:
    """Return the distinct values of each category filter, numbered in sort order."""
    models = open_models(spark, data)
    filter_values = union_all(
        models[model].selectExpr(f"'{name}' AS filter_name", f"{column} AS value")
        for name, (model, column) in FILTER_COLUMNS.items()
    )
    return add_row_number(
        filter_values.dropna().distinct(), "filter_name", "value", "position"
    )
