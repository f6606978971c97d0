"""Refresh all 44 cards of the eight dashboards using a single as-of time.

Each dashboard is a function that computes its shared results once and derives its cards from them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode, expr, lit

from shiptally.functions.text import FilterValue
from shiptally.functions.times import Days, epoch_ms, to_utc
from shiptally.operators.frames import union_all
from shiptally.plans.dashboards import (
    epics,
    pull_requests,
    releases,
    sprints,
    stages,
    tasks,
)
from shiptally.plans.dashboards.builds import compute_build_cards
from shiptally.plans.dashboards.overview import TOTAL_CARD_MODELS
from shiptally.session import map_concurrently
from shiptally.sources import Models, Source, Store, open_models, open_store
from shiptally.sources.layout import DEFAULT_AS_OF
from shiptally.sources.scratch import materialize, temporary_steps

PUBLISHED_AS_OF_KEY = "dashboards/as_of"


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filters. Each applies to all cards that support it, as in the standalone reports."""

    workflow: FilterValue = None
    origin: FilterValue = stages.DEFAULT_ORIGIN
    epic: FilterValue = None
    epic_status: FilterValue = epics.IN_PROGRESS
    board: FilterValue = None
    released: Days | None = None
    project: FilterValue = None
    ended: Days | None = None


Cards = dict[str, DataFrame]
DashboardBuilder = Callable[[Models, datetime, DashboardFilters], Cards]


def _compute_welcome_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    return {
        name: models[model].agg(count("*").alias(name))
        for name, model in TOTAL_CARD_MODELS.items()
    }


def _compute_build_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    return compute_build_cards(models, Days.past(30, as_of), filters.workflow)


def _compute_pull_request_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    summary = materialize(pull_requests.pr_summary(models.spark, models, as_of))
    return {
        "merged": summary.select("merged"),
        "avg_reviews": summary.select("avg_reviews"),
        "cycle_time": summary.select("cycle_seconds", "cycle_text"),
        "by_author": pull_requests.prs_by_author(models.spark, models, as_of),
        "by_repository_week": pull_requests.prs_by_repository_week(
            models.spark, models, as_of
        ),
    }


def _compute_task_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    summary = materialize(tasks.task_summary(models.spark, models, as_of))
    daily_flow = materialize(tasks.task_flow_daily(models.spark, models, as_of))
    report_args = models.spark, models, filters.origin, as_of
    return {
        "open": summary.select("open_tasks"),
        "created": summary.select("created"),
        "completed": summary.select("completed"),
        "created_daily": daily_flow.filter("created > 0").select("day", "created"),
        "completed_daily": daily_flow.filter("completed > 0").select(
            "day", "completed"
        ),
        "stage_durations": stages.task_stage_durations(*report_args),
        "stage_distribution": stages.task_stage_distribution(*report_args),
    }


def _compute_epic_detail_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    report_args = models.spark, models, filters.epic
    breakdown = materialize(epics.epic_points_breakdown(*report_args))
    burnup = materialize(
        epics.compute_burnup_series(epics.EpicWork(models, epic=filters.epic))
    )
    return {
        "completion": breakdown.filter("dimension = 'total'").select("completion"),
        "points_by_status": breakdown.filter("dimension = 'status'").select(
            "label", "points"
        ),
        "points_by_type": breakdown.filter("dimension = 'type'").select(
            "label", "points"
        ),
        "cumulative_points": burnup.filter("has_created").select(
            "week", "total_points"
        ),
        "cumulative_done_points": burnup.filter("has_finished").select(
            "week", "done_points"
        ),
        "developers_weekly": burnup.filter("has_assigned").select("week", "developers"),
        "top_assignees": epics.epic_top_assignees(*report_args),
        "epics": epics.epic_list(models.spark, models, epic=filters.epic),
    }


def _compute_epics_overview_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    report_args = models.spark, models, filters.epic_status, filters.epic
    epic_work = epics.EpicWork(models, filters.epic_status, filters.epic)
    return {
        "developers_weekly": epic_work.developers_weekly("epic_name"),
        "done_points_weekly": epic_work.done_points_weekly("epic_name"),
        "completion": epics.epics_completion(*report_args),
        "points_by_status": epics.epics_points_by_status(*report_args),
        "assignments": epics.epics_assignments(*report_args),
        "epics": epics.epic_list(*report_args),
    }


def _compute_release_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    report_args = models.spark, models, filters.board, filters.released
    summary = materialize(releases.release_summary(*report_args))
    return {
        "done": summary.drop("developers"),
        "developers": summary.drop("done_tasks"),
        "done_by_epic": releases.release_done_by_epic(*report_args),
    }


def _compute_velocity_cards(
    models: Models, as_of: datetime, filters: DashboardFilters
) -> Cards:
    report_args = models.spark, models, filters.project, filters.ended
    velocity = materialize(sprints.sprint_velocity(*report_args))
    return {
        "points": velocity.drop("developers"),
        "developers": velocity.select(*sprints.SPRINT_COLUMNS, "developers"),
        "points_by_epic": sprints.sprint_points_by_epic(*report_args),
    }


DASHBOARDS: dict[str, DashboardBuilder] = {
    "welcome": _compute_welcome_cards,
    "builds": _compute_build_cards,
    "pull_requests": _compute_pull_request_cards,
    "tasks": _compute_task_cards,
    "epic_detail": _compute_epic_detail_cards,
    "epics_overview": _compute_epics_overview_cards,
    "releases": _compute_release_cards,
    "velocity": _compute_velocity_cards,
}


def refresh_dashboards(
    models: Models,
    store: Store,
    as_of: datetime,
    dashboards: dict[str, DashboardBuilder] = DASHBOARDS,
    filters: DashboardFilters = DashboardFilters(),
) -> dict[str, list[str]]:
    """Atomically publish all cards as `<dashboard>.<card>` tables and return the card names.

    Each completed dashboard is first committed to staging tables specific to this run. A rerun with
    the same `as_of` and filters reuses the staged dashboards and computes only the remaining ones.
    """
    staging_prefix = f"staged-{epoch_ms(as_of)}-{crc32(repr(filters).encode())}"

    def stage_dashboard(name: str) -> list[str]:
        if store.mark(f"{staging_prefix}.{name}") is None:
            with temporary_steps(), store.commit() as commit:
                cards = dashboards[name](models, as_of, filters)
                tables = [
                    (f"{staging_prefix}.{name}.{card}", card_df)
                    for card, card_df in cards.items()
                ]
                map_concurrently(
                    store.spark, lambda table: commit.replace(*table), tables
                )
                commit.mark(f"{staging_prefix}.{name}", list(cards))
        return store.mark(f"{staging_prefix}.{name}")

    staged_cards = dict(
        zip(dashboards, map_concurrently(store.spark, stage_dashboard, dashboards))
    )
    with store.commit() as commit:
        for name, cards in staged_cards.items():
            for card in cards:
                commit.rename(f"{staging_prefix}.{name}.{card}", f"{name}.{card}")
            commit.mark(f"{staging_prefix}.{name}", None)
        commit.mark(PUBLISHED_AS_OF_KEY, to_utc(as_of).isoformat())
    return staged_cards


def refresh_all_dashboards(
    spark: SparkSession,
    data: Source,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    workflow: FilterValue = None,
    origin: FilterValue = DashboardFilters.origin,
    epic: FilterValue = None,
    epic_status: FilterValue = DashboardFilters.epic_status,
    board: FilterValue = None,
    released: Days | None = None,
    project: FilterValue = None,
    ended: Days | None = None,
) -> DataFrame:
    """Refresh all cards with the given filters and publish them atomically. Safe to restart.

    Returns one row per card with the row count of its table, `<dashboard>.<card>`.
    """
    store = open_store(spark, store_dir)
    filters = DashboardFilters(
        workflow, origin, epic, epic_status, board, released, project, ended
    )
    published_cards = refresh_dashboards(
        open_models(spark, data), store, as_of, filters=filters
    )
    tables = [
        f"{name}.{card}" for name, cards in published_cards.items() for card in cards
    ]
    card_rows = store.read_together(tables, {}).withColumn("is_row", lit(True))
    placeholder_rows = spark.range(1).select(explode(lit(tables)).alias("table"))
    return (
        union_all([card_rows, placeholder_rows])
        .groupBy(
            expr("split_part(table, '.', -2) AS dashboard"),
            expr("split_part(table, '.', -1) AS card"),
        )
        .agg(count_if("is_row").alias("row_count"))
        .withColumn("as_of", lit(to_utc(as_of)))
    )
