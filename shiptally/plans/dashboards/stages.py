"""Time spent by tasks in each workflow stage, computed from their status changelogs.

A stage is a (status category, status detail) pair. Each changelog entry ends when the next one
starts, and the last ends at `as_of`. The changelog is an array column, so it is sorted within the
row and needs no window function.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    try_sum,
    when,
)

from shiptally.functions.text import FilterValue, matches_filter, differs
from shiptally.functions.times import epoch_ms, from_epoch_ms, utc_date
from shiptally.sources import Source, open_models
from shiptally.sources.layout import DEFAULT_AS_OF

DEFAULT_ORIGIN = "myjirasrc"
STAGE_COLUMNS = ["stage_category", "stage_detail"]

# Rounded ms-to-days factor for the distribution, and each bucket's exclusive upper bound in days.
DAYS_PER_MS = 1.15e-8
DURATION_BUCKETS = {"0-1": 2, "2-4": 5, "5-8": 9, "9-12": 13, "over 12": float("inf")}

IS_FINISHED_SQL = "lower(current_category) <=> 'done'"
# A stage with a null field never matches as visited, so finished tasks always count as skipping it.
IS_STAGE_INCOMPLETE_SQL = "(stage_category IS NULL OR stage_detail IS NULL)"

_SORTED_CHANGELOG_SQL = """sort_array(transform(
    filter(status_changelog, entry -> entry.changed_at IS NOT NULL),
    (entry, place) -> struct(
        entry.changed_at AS at, place AS place,
        entry.status.category AS category, entry.status.detail AS detail))) AS entries"""


def _build_visits_sql(as_of: datetime) -> str:
    return f"""transform(entries, (entry, place) -> struct(
        entry.category AS stage_category,
        entry.detail AS stage_detail,
        try_subtract(coalesce(get(entries, place + 1).at, {epoch_ms(as_of)}), entry.at) AS ms,
        place + 1 = size(entries) AS is_last))"""


def aggregate_stage_totals(
    tasks_df: DataFrame, as_of: datetime, keep_empty: bool = False
) -> DataFrame:
    """Return one row per task and visited stage, keeping all columns except `status_changelog`.

    With `keep_empty`, a task that visited no stage gets a single row with 0 visits.
    """
    task_columns = tasks_df.drop("status_changelog").columns
    return (
        tasks_df.selectExpr(*task_columns, _SORTED_CHANGELOG_SQL)
        .selectExpr(
            *task_columns,
            f"{'inline_outer' if keep_empty else 'inline'}({_build_visits_sql(as_of)})",
        )
        .groupBy(*task_columns, *STAGE_COLUMNS)
        .agg(
            count("is_last").alias("visits"),
            try_sum("ms").alias("duration_ms"),
            bool_or("is_last").alias("is_current"),
        )
    )


def task_stage_durations(
    spark: SparkSession,
    data: Source,
    origin: FilterValue = DEFAULT_ORIGIN,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return milliseconds per task and stage, with 0 for each stage a finished task skipped."""
    task_columns = [
        "id",
        "uid",
        "name",
        "created_at",
        "current_category",
        "status_changed_at",
    ]
    tasks_df = _read_tasks(spark, data, origin).select(
        *task_columns, "status_changelog"
    )
    needs_zero_row = (
        f"{IS_FINISHED_SQL} AND {IS_STAGE_INCOMPLETE_SQL} AND duration_ms != 0"
    )
    visited_df = aggregate_stage_totals(tasks_df, as_of).selectExpr(
        *task_columns,
        *STAGE_COLUMNS,
        f"explode(IF({needs_zero_row}, array(duration_ms, 0), array(duration_ms))) AS duration_ms",
    )
    skipped_df = _find_skipped_stages(tasks_df).selectExpr(
        *task_columns, "stage.*", "0L AS duration_ms"
    )
    return visited_df.unionByName(skipped_df)


def _find_skipped_stages(tasks_df: DataFrame) -> DataFrame:
    """Return one row per finished task and `stage` that it skipped but some task visited.

    Tasks are salted by hash (`lane`) and the distinct stages are replicated for each salt value.
    This gives an evenly distributed join key, and AQE broadcasts the stages if they are few.
    """
    num_salts = tasks_df.sparkSession.sparkContext.defaultParallelism * 4
    visited_stages = expr("""array_distinct(transform(
        filter(status_changelog, entry -> entry.changed_at IS NOT NULL),
        entry -> struct(entry.status.category AS stage_category,
                        entry.status.detail AS stage_detail)))""")
    salted_stages_df = (
        tasks_df.select(explode(visited_stages).alias("stage"))
        .distinct()
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    finished_df = tasks_df.filter(IS_FINISHED_SQL).withColumns(
        {"own": visited_stages, "lane": pmod(F.hash("id"), lit(num_salts))}
    )
    return finished_df.join(salted_stages_df, "lane").filter(
        "array_contains(own, stage) IS NOT TRUE"
    )


def task_stage_distribution(
    spark: SparkSession,
    data: Source,
    origin: FilterValue = DEFAULT_ORIGIN,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count tasks per stage and duration bucket (in days), excluding Done stages.

    A finished task that skipped a stage counts as spending zero time in it. Skips are computed as
    all finished tasks minus those that visited the stage, which avoids a task-by-stage cross join.
    """
    tasks_df = _read_tasks(spark, data, origin).select(
        "id", "current_category", "status_changelog"
    )
    days = col("duration_ms") * DAYS_PER_MS
    is_finished = expr(IS_FINISHED_SQL)
    bucket = coalesce(
        *(when(days < limit, name) for name, limit in DURATION_BUCKETS.items())
    )
    min_bucket = next(iter(DURATION_BUCKETS))
    is_accounted_for = is_finished & (
        ~expr(IS_STAGE_INCOMPLETE_SQL) | (col("bucket") == min_bucket)
    )
    counts_df = (
        aggregate_stage_totals(tasks_df, as_of)
        .filter(differs("stage_category", "Done"))
        .withColumn("bucket", bucket)
        .groupBy(*STAGE_COLUMNS)
        .agg(
            *(count_if(col("bucket") == name).alias(name) for name in DURATION_BUCKETS),
            count_if(is_accounted_for).alias("accounted_for"),
        )
    )
    finished_count = tasks_df.agg(count_if(is_finished)).scalar()
    return (
        counts_df.withColumn(
            min_bucket, col(min_bucket) + finished_count - col("accounted_for")
        )
        .unpivot(STAGE_COLUMNS, list(DURATION_BUCKETS), "bucket", "tasks")
        .filter("tasks > 0")
    )


def task_stage_pivot(
    spark: SparkSession,
    data: Source,
    origin: FilterValue = DEFAULT_ORIGIN,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return one row per task with the milliseconds spent in each status category.

    A category the task never entered is 0 if the task is finished, and null otherwise.
    """
    conditions = {
        "todo_ms": "visit.stage_category = 'Todo'",
        "in_progress_ms": "visit.stage_category = 'InProgress'",
        "done_ms": "visit.stage_category = 'Done'",
    }
    conditions["other_ms"] = f"({' OR '.join(conditions.values())}) IS NOT TRUE"
    total_exprs = [
        f"""aggregate(visits, IF(finished, 0L, NULL),
                (total, visit) -> IF({condition}, coalesce(total, 0) + visit.ms, total)) AS {name}"""
        for name, condition in conditions.items()
    ]
    return (
        _read_tasks(spark, data, origin)
        .filter(
            f"{IS_FINISHED_SQL} OR exists(status_changelog, entry -> entry.changed_at IS NOT NULL)"
        )
        .selectExpr("id", f"{IS_FINISHED_SQL} AS finished", _SORTED_CHANGELOG_SQL)
        .selectExpr(
            "id", "finished", f"coalesce({_build_visits_sql(as_of)}, array()) AS visits"
        )
        .selectExpr("id", *total_exprs)
    )


def task_cumulative_flow(
    spark: SparkSession, data: Source, origin: FilterValue = None
) -> DataFrame:
    """Return daily entries, exits and end-of-day task counts for each status category.

    Transitions between stages of the same category are ignored. Each category has a row for every
    day from its first transition to the last transition of any task. A growing in-progress count
    reveals a bottleneck earlier than stage durations do.
    """
    arrivals_sql = """filter(entries, (entry, place) ->
        place = 0 OR NOT entry.category <=> get(entries, place - 1).category) AS arrivals"""
    changelogs_df = (
        _read_tasks(spark, data, origin)
        .selectExpr(_SORTED_CHANGELOG_SQL)
        .selectExpr(arrivals_sql)
    )
    intervals_df = changelogs_df.selectExpr(
        """inline(transform(arrivals, (entry, place) -> struct(
        entry.category AS category, entry.at AS since, get(arrivals, place + 1).at AS until)))"""
    )
    transitions_df = intervals_df.selectExpr(
        "category", "stack(2, since, true, until, false) AS (ms, enters)"
    )
    daily_df = (
        transitions_df.groupBy(
            "category", utc_date(from_epoch_ms("ms")).alias("moved_on")
        )
        .agg(
            count_if("enters").alias("entered"),
            count_if(~col("enters")).alias("exited"),
        )
        .filter("moved_on IS NOT NULL")
    )
    category_window = Window.partitionBy("category").orderBy("moved_on")
    return (
        daily_df.withColumn(
            "tasks", F.sum(expr("entered - exited")).over(category_window)
        )
        .withColumn("quiet_until", lead("moved_on").over(category_window) - 1)
        .withColumn("last_day", daily_df.agg(F.max("moved_on")).scalar())
        .selectExpr(
            "*", "explode(sequence(moved_on, coalesce(quiet_until, last_day))) AS day"
        )
        .selectExpr(
            "category",
            "day",
            "IF(day = moved_on, entered, 0) AS entered",
            "IF(day = moved_on, exited, 0) AS exited",
            "tasks",
        )
    )


def _read_tasks(spark: SparkSession, data: Source, origin: FilterValue) -> DataFrame:
    tasks_df = open_models(spark, data)["tms_Task"].filter(
        matches_filter("origin", origin)
    )
    return tasks_df.withColumn("current_category", col("status.category"))
