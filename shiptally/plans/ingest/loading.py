"""Exactly-once loading of API posts: journal the new posts, then upsert the rows they write."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, map_from_arrays

from shiptally.operators.deletes import DeleteLedger
from shiptally.operators.fanout import (
    ChangeSet,
    build_model_changes,
    extract_written_keys,
)
from shiptally.operators.merge import upsert_models
from shiptally.operators.sieve import BloomKeySet
from shiptally.operators.upsert import position
from shiptally.plans.ingest.endpoints import (
    ENDPOINTS,
    POSTED_MODELS,
    get_delete_endpoint,
    get_endpoints_for_models,
)
from shiptally.plans.ingest.validation import validate_posts
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Store
from shiptally.sources.journal import (
    received_at_range_filter,
    filter_new_rows,
    write_journal,
)
from shiptally.sources.scratch import (
    materialize,
    materialize_measuring,
    temporary_steps,
)

# Posts may come from several feeds, numbered by the `feed` column. Post ids are unique only per feed.
FEED_POSITION = position("received_at", "post_id", "feed")


def load_posts(
    commit: Commit,
    posts: DataFrame,
    journal: str = "posts",
    models: Collection[str] | None = None,
    endpoints: Collection[str] | None = None,
) -> None:
    """Upsert the posts not yet in `journal` into `models`. Deletes are not applied.

    By default, all posts are validated and all models are written. If `models` is given, only posts
    to the endpoints that write those models are read; `endpoints` can narrow that further.
    """
    if models:
        endpoints = endpoints or get_endpoints_for_models(*models)
        posts = posts.filter(col("endpoint").isin(*endpoints))
    valid_df = journal_and_validate_posts(commit, journal, posts)
    models_to_update = _get_models_to_update(
        commit.store, valid_df, models or POSTED_MODELS
    )
    upsert_models(commit, models_to_update, partial(posted_changes, valid_df))


def replay_posts(
    commit: Commit,
    posts: DataFrame,
    journal: str,
    models: Collection[str] | None = None,
) -> None:
    """Load posts like `load_posts`, also applying each model's deletes in order with the upserts.

    The `<journal>_deletes` table records how many rows each delete removed. Ordering holds across
    calls: a late-arriving upsert does not restore a row that a newer delete removed, and a
    late-arriving delete removes the rows that had its origin as of the delete's position.
    """
    model_by_delete_endpoint = {
        get_delete_endpoint(model): model for model in models or POSTED_MODELS
    }
    if models:
        posts = posts.filter(
            col("endpoint").isin(
                *get_endpoints_for_models(*models), *model_by_delete_endpoint
            )
        )
    store, models = commit.store, list(model_by_delete_endpoint.values())
    valid_df = journal_and_validate_posts(commit, journal, posts)
    journal_df = store.read_like(journal, valid_df.drop("position")).selectExpr(
        "*", FEED_POSITION
    )
    model_col = map_from_arrays(lit(list(model_by_delete_endpoint)), lit(models))[
        col("endpoint")
    ]
    deletes_df = valid_df.filter(
        col("endpoint").isin(*model_by_delete_endpoint)
    ).selectExpr("post_id", "position", "endpoint", "texts['data_origin'] AS origin")
    writes = [
        w
        for endpoint in ENDPOINTS.values()
        for w in endpoint.writes
        if w.model in models
    ]

    def apply_changes(model: str) -> None:
        replay_df = journal_df if model in models_to_replay else journal_df.limit(0)
        history_df = (
            posted_changes(replay_df, model).rows
            if model in ledger.models_to_redo
            else None
        )
        ledger.apply(posted_changes(valid_df, model), history_df)

    with temporary_steps():
        written_keys_df = extract_written_keys(valid_df, writes)
        ledger = DeleteLedger(
            commit,
            journal,
            models,
            written_keys_df,
            deletes_df.withColumn("model", model_col),
        )
        models_to_replay = []
        if ledger.models_to_redo and store.has_written(journal):
            replay_writes_df, metrics = materialize_measuring(
                ledger.writes_to_repeat(), models=collect_set("model")
            )
            models_to_replay = metrics["models"]
        if models_to_replay:
            in_time_range = received_at_range_filter(
                replay_writes_df.selectExpr("position.at AS received_at")
            )
            journal_df = materialize(
                BloomKeySet(replay_writes_df.select("position")).matching(
                    journal_df.filter(in_time_range)
                )
            )
        models_to_update = {
            *_get_models_to_update(store, valid_df, models),
            *ledger.models_to_redo,
        }
        map_concurrently(
            store.spark,
            apply_changes,
            [model for model in models if model in models_to_update],
        )


def posted_changes(valid_posts: DataFrame, model: str) -> ChangeSet:
    """Build the change set for one model from validated posts."""
    endpoints = get_endpoints_for_models(model)
    writes = [write for name in endpoints for write in ENDPOINTS[name].writes]
    return build_model_changes(
        model, [(valid_posts.filter(col("endpoint").isin(endpoints)), writes)]
    )


def _get_models_to_update(
    store: Store, valid_df: DataFrame, models: Collection[str]
) -> Collection[str]:
    """Return the models that have no table yet or are written by at least one valid post."""
    if not any(map(store.has_written, models)):
        return models
    called_endpoints = _collect_endpoints(
        valid_df.filter(col("endpoint").isin(*ENDPOINTS))
    )
    return [
        m
        for m in models
        if not store.has_written(m)
        or called_endpoints & set(get_endpoints_for_models(m))
    ]


def _collect_endpoints(posts: DataFrame) -> set[str]:
    return {row.endpoint for row in posts.select("endpoint").distinct().collect()}


def journal_and_validate_posts(
    commit: Commit, journal: str, posts: DataFrame
) -> DataFrame:
    """Journal the new posts, quarantine the invalid ones, and return the valid ones.

    The journal is sorted by endpoint so that each model's scan can skip irrelevant posts.
    """
    if "feed" not in posts.columns:
        posts = posts.withColumn("feed", lit(0))
    validated_df = validate_posts(
        filter_new_rows(commit.store, journal, posts, "post_id", "feed")
    )
    valid_df = write_journal(
        commit, journal, validated_df, ["body", "at_fault"], sorted_by=["endpoint"]
    )
    return valid_df.selectExpr("*", FEED_POSITION)
