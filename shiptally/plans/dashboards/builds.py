"""Build volume, reliability and duration by CI workflow name."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from shiptally.functions import times
from shiptally.functions.text import FilterValue, matches_filter
from shiptally.operators.frames import union_all
from shiptally.operators.relations import with_embedded_child_count, join_parent_columns
from shiptally.sources import Models, Source, open_models, open_store
from shiptally.sources.layout import DEFAULT_AS_OF
from shiptally.sources.scratch import materialize

CARD_COLUMNS = {"card": "string", "label": "string", "week": "date", "value": "double"}


def aggregate_build_totals(
    models: Models, condition: Column, *grain: Column
) -> DataFrame:
    """Aggregate the builds matching `condition` per workflow and `grain`, adding `pipeline_name`.

    Builds are aggregated before the name lookup so that a high-volume workflow does not skew the
    join. Only builds whose workflow exists (`is_known`) count towards `timed`.
    """
    builds = with_embedded_child_count(
        models, models["cicd_Build"].filter(condition), "cicd_BuildStep", "length"
    )
    duration = times.micros_between("started_at", "ended_at")
    totals = builds.groupBy("pipeline_id", *grain).agg(
        count("*").alias("builds"),
        count_if(col("status.category") == "Success").alias("successful"),
        count(duration).alias("timed"),
        F.sum(duration).alias("micros"),
        F.sum(greatest("length", lit(1))).alias("steps"),
    )
    workflow_columns = {"pipeline_name": "name", "is_known": lit(True)}
    joined = join_parent_columns(
        totals, "pipeline_id", models["cicd_Pipeline"], "left", **workflow_columns
    )
    return _mask_durations(joined, col("is_known"))


def _mask_durations(totals: DataFrame, condition: Column) -> DataFrame:
    return totals.withColumns({c: when(condition, col(c)) for c in ("timed", "micros")})


def _average_per_build(total_col: str) -> Column:
    return try_divide(F.sum(total_col), F.sum("builds"))


def _count_unsuccessful() -> Column:
    return F.sum("builds") - F.sum("successful")


def _mean_duration_minutes() -> Column:
    return (
        times.adjust_to_calendar_years(try_divide(F.sum("micros"), F.sum("timed")))
        / times.MICROS_PER_MINUTE
    )


def build_time_weekly(spark: SparkSession, data: Source) -> DataFrame:
    """Return all-time mean build duration per workflow name and creation week (starting Monday)."""
    week = times.week_start_monday(times.utc_date("created_at")).alias("week")
    totals = aggregate_build_totals(
        open_models(spark, data), isnotnull("created_at"), week
    )
    by_week = totals.filter("is_known").groupBy("pipeline_name", "week")
    return by_week.agg(_mean_duration_minutes().alias("avg_minutes"))


def build_health_by_workflow(spark: SparkSession, data: Source) -> DataFrame:
    """Return the volume, reliability, duration and step count of all builds per workflow name.

    A build with no status counts as unsuccessful, and one with no steps counts as one step. Builds
    with no creation time are grouped into a single null week and excluded from the mean duration.
    """
    week = times.week_of("created_at").alias("week")
    totals = aggregate_build_totals(open_models(spark, data), lit(True), week)
    return (
        _mask_durations(totals, isnotnull("week"))
        .groupBy("pipeline_name")
        .agg(
            F.sum("builds").alias("builds"),
            _count_unsuccessful().alias("unsuccessful"),
            _average_per_build("successful").alias("reliability"),
            _mean_duration_minutes().alias("avg_minutes"),
            _average_per_build("steps").alias("avg_steps"),
            (F.sum("builds") / count_distinct(struct("week"))).alias("builds_per_week"),
        )
    )


def compute_build_cards(
    models: Models, created_range: times.Days | None, workflow: FilterValue = None
) -> dict[str, DataFrame]:
    """Compute the eight builds dashboard cards from daily totals materialized in a single scan."""
    date_filter = created_range.contain("created_at") if created_range else lit(True)
    grain = [
        times.utc_date("created_at").alias("day"),
        col("status.category").alias("category"),
    ]
    totals = aggregate_build_totals(models, date_filter, *grain)
    daily_totals = materialize(totals.filter(matches_filter("pipeline_name", workflow)))

    def aggregate_card(metric: Column, *group_cols: Column) -> DataFrame:
        return daily_totals.groupBy(*group_cols).agg(
            metric.cast("double").alias("value")
        )

    name_label = col("pipeline_name").alias("label")
    build_count = F.sum("builds")
    return {
        "by_name": aggregate_card(build_count, name_label),
        "by_status": aggregate_card(build_count, col("category").alias("label")),
        "unsuccessful": aggregate_card(_count_unsuccessful(), name_label).filter(
            "value > 0"
        ),
        "reliability": aggregate_card(_average_per_build("successful")),
        "avg_minutes": aggregate_card(_mean_duration_minutes()),
        "weekly_minutes": daily_totals.filter("is_known")
        .groupBy(name_label, times.week_start_monday("day").alias("week"))
        .agg(_mean_duration_minutes().alias("value")),
        "avg_steps": aggregate_card(_average_per_build("steps")),
        "per_week": aggregate_card(build_count, times.week_start_sunday("day")).agg(
            avg("value").alias("value")
        ),
    }


def builds_dashboard(
    spark: SparkSession,
    data: Source,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int | None = 30,
    workflow: FilterValue = None,
) -> DataFrame:
    """Compute all builds dashboard cards for the `days` before `as_of` (None for all history).

    Writes each card to the table `builds_<card>` and returns all cards in long format.
    """
    created_range = None if days is None else times.Days.past(days, as_of)
    cards = compute_build_cards(open_models(spark, data), created_range, workflow)
    card_rows = union_all(
        card_df.selectExpr("*", f"'{card}' AS card", f"'builds_{card}' AS table")
        for card, card_df in cards.items()
    )
    schemas = {f"builds_{card}": CARD_COLUMNS for card in cards}
    store = open_store(spark, store_dir)
    with store.commit() as commit:
        commit.replace_split(card_rows, schemas)
    return store.read_together(schemas, CARD_COLUMNS).drop("table")
