"""End-to-end syncs for the `canonical` source, each building one report from connector lines alone.

`lines_df` has the `connector_lines` schema. Every step can resume after an interruption, and later
calls with additional lines convert only the resulting changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shiptally.operators.frames import union_all
from shiptally.operators.relations import join_parent_columns
from shiptally.plans.dashboards.refresh import DASHBOARDS, refresh_dashboards
from shiptally.plans.delivery import deployment_frequency
from shiptally.plans.sync import canonical
from shiptally.plans.sync.conversion import sync_and_convert
from shiptally.sources import Store
from shiptally.sources.layout import DEFAULT_AS_OF


def sync_pull_requests(
    store: Store, lines_df: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync pull requests and reviews, and publish the pull request dashboard cards.

    Returns each pull request with its reviews sorted by submission time. `is_stub` is true if the
    pull request is only referenced by reviews.
    """
    sync_and_convert(store, lines_df, canonical.PULL_REQUEST_CONVERSIONS)
    _publish(store, "pull_requests", as_of)
    sorted_reviews_sql = """transform(
        sort_array(collect_list(struct(submitted_at, uid, reviewer_id, state.category))),
        review -> struct(review.uid AS uid, review.reviewer_id AS reviewer_id,
            review.category AS state_category, review.submitted_at AS submitted_at))"""
    grouped_reviews = store["vcs_PullRequestReview"].groupBy(
        col("pull_request_id").alias("id")
    )
    reviews_df = grouped_reviews.agg(expr(sorted_reviews_sql).alias("reviews"))
    pull_requests_df = (
        store["vcs_PullRequest"].drop("reviews").join(reviews_df, "id", "left")
    )
    return pull_requests_df.selectExpr(
        *("id", "repository_id", "author_id", "merge_commit_id"),
        *("state.category AS state_category", "created_at", "merged_at"),
        "refreshed_at IS NULL AS is_stub",
        "coalesce(reviews, array()) AS reviews",
    )


def sync_releases(
    store: Store, lines_df: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync releases, boards and tasks, and publish the release dashboard cards.

    Returns the tasks in each release with their status and board.
    """
    sync_and_convert(store, lines_df, canonical.RELEASE_CONVERSIONS)
    _publish(store, "releases", as_of)
    task_boards_df = store["tms_TaskBoardRelationship"].select("task_id", "board_id")
    boards_df = join_parent_columns(
        task_boards_df, "board_id", store["tms_TaskBoard"], "left", board_name="name"
    )
    df = store["tms_TaskReleaseRelationship"].select("release_id", "task_id")
    release_columns = {"release_name": "name", "released_at": "released_at"}
    df = join_parent_columns(
        df, "release_id", store["tms_Release"], "left", **release_columns
    )
    df = join_parent_columns(
        df, "task_id", store["tms_Task"], "left", status_category="status.category"
    )
    return df.join(boards_df, "task_id", "left").select(
        "release_id",
        "task_id",
        *release_columns,
        "status_category",
        "board_id",
        "board_name",
    )


def sync_deployments(store: Store, lines_df: DataFrame) -> DataFrame:
    """Sync deployments and build steps, and write the `deployment_frequency` table.

    Returns the union of the deployment and build step rows.
    """
    sync_and_convert(store, lines_df, canonical.DEPLOYMENT_CONVERSIONS)
    with store.commit() as commit:
        commit.replace("deployment_frequency", deployment_frequency(store.spark, store))
    models = ["cicd_Deployment", "cicd_BuildStep"]
    return union_all(
        store[name].withColumn("model", lit(name)) for name in models
    ).selectExpr(
        *(
            "model",
            "id",
            "build_id",
            "name",
            "application_id",
            "env.category AS env_category",
        ),
        *("status.category AS status_category", "status.detail AS status_detail"),
        *("started_at", "ended_at"),
    )


def _publish(store: Store, dashboard: str, as_of: datetime) -> None:
    refresh_dashboards(store, store, as_of, {dashboard: DASHBOARDS[dashboard]})
