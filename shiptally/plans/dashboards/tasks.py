"""Counts of open, recently created and recently completed tasks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from shiptally.functions.times import Days, utc_date
from shiptally.sources import Source, open_models
from shiptally.sources.layout import DEFAULT_AS_OF


def task_summary(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Count Todo tasks, and tasks created or completed in the past `days` days.

    Only the completed count includes the `as_of` date itself.
    """
    category = col("status.category")
    date_range = Days.past(days, as_of, include_today=True)
    return open_models(spark, data)["tms_Task"].agg(
        count_if(category == "Todo").alias("open_tasks"),
        count_if(Days.past(days, as_of).contain("created_at")).alias("created"),
        count_if((category == "Done") & date_range.contain("updated_at")).alias(
            "completed"
        ),
    )


def task_flow_daily(
    spark: SparkSession, data: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Count Todo tasks by creation date and Done tasks by last update date."""
    category = col("status.category")
    date_range = Days.past(days, as_of, include_today=True)
    is_created = (category == "Todo") & date_range.contain("created_at")
    is_completed = (category == "Done") & date_range.contain("updated_at")
    day = utc_date(when(is_created, col("created_at")).otherwise(col("updated_at")))
    return (
        open_models(spark, data)["tms_Task"]
        .filter(is_created | is_completed)
        .groupBy(day.alias("day"))
        .agg(
            count_if(is_created).alias("created"),
            count_if(is_completed).alias("completed"),
        )
    )
