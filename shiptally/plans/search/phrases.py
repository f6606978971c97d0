"""An incrementally maintained positional index of commit messages, with ranked phrase search.

`commit_postings` has one row per commit and term, listing all its positions. It is partitioned like
the commits table and sorted by term within each file, so an update touches only the partitions of
changed commits and a search reads only the pages containing its terms. `indexed_commits` tracks the
indexed version of each commit.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    inline,
    lit,
    ln,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from shiptally.functions.text import terms
from shiptally.model import MODELS
from shiptally.model.columns import to_storage_schema
from shiptally.operators.frames import diff_rows
from shiptally.operators.merge import delete_origin, merge_rows
from shiptally.operators.ranking import add_row_number
from shiptally.plans.search.commits import get_terms_by_search
from shiptally.plans.sync import code_host
from shiptally.plans.sync.conversion import sync_and_convert
from shiptally.session import map_concurrently
from shiptally.sources import Export, Store, open_store
from shiptally.sources.scratch import materialize_measuring, temporary_steps
from shiptally.sources.tables import BY_ORIGIN_AND_ID

COMMITS_TABLE = "vcs_Commit"
POSTINGS_TABLE = "commit_postings"
INDEXED_COMMITS_TABLE = "indexed_commits"
COMPLETED_STAGES_KEY = "commit_index/stages"

DEFAULT_PHRASES = (
    "fix cache",
    "cache cache",
    "in the cache",
    "Session TOKEN",
    "retry_count",
    "qqqq cache",
)
HIT_SCHEMA = {
    "phrase": "string",
    "commit_id": "string",
    "hits": "bigint",
    "score": "double",
}


def refresh_index(store: Store) -> int:
    """Incrementally update the index from the store's commits and return how many changed.

    Can run after any job that writes commits. Only version metadata is read for unchanged commits.
    The new index is published atomically, so an interrupted run leaves the previous one intact.
    """
    if not store.has_written(COMMITS_TABLE):
        with store.commit() as commit:
            commit.replace(COMMITS_TABLE, store[COMMITS_TABLE])
    versions = _get_commit_versions(store.read(COMMITS_TABLE))
    diff_ids = diff_rows(
        store.read_like(INDEXED_COMMITS_TABLE, versions), versions
    ).select("id")
    with temporary_steps(), store.commit() as commit:
        changed_ids, metrics = materialize_measuring(
            diff_ids.distinct(), changed=count("*")
        )
        if metrics["changed"] or not store.has_written(INDEXED_COMMITS_TABLE):
            changed_commits = store.table(COMMITS_TABLE).rows_with(changed_ids)
            postings_layout = replace(BY_ORIGIN_AND_ID, sorted_by=["term"])
            steps = [
                partial(
                    merge_rows,
                    commit,
                    POSTINGS_TABLE,
                    changed_ids,
                    lambda *_: _build_postings(changed_commits),
                    postings_layout,
                ),
                partial(
                    merge_rows,
                    commit,
                    INDEXED_COMMITS_TABLE,
                    changed_ids,
                    lambda *_: _get_commit_versions(changed_commits),
                ),
            ]
            map_concurrently(store.spark, lambda step: step(), steps)
    return metrics["changed"]


def search_phrases(store: Store, phrases: Sequence[str]) -> DataFrame:
    """Return commits whose message contains a phrase's terms consecutively, using only the index.

    `hits` counts occurrences, including overlapping ones. `score` normalizes `hits` by the log of
    the message length, and `place` ranks each phrase's commits by descending score, then by id.
    """
    terms_by_phrase = get_terms_by_search(store.spark, list(dict.fromkeys(phrases)))
    if not terms_by_phrase:
        return store.described(HIT_SCHEMA | {"place": "bigint"}).rows()
    postings = store.read(POSTINGS_TABLE).filter(
        col("term").isin(sorted(set().union(*terms_by_phrase.values())))
    )
    positions_by_term = map_from_entries(
        collect_list(struct("term", "positions"))
    ).alias("positions")
    phrase_hits = [
        struct(lit(phrase).alias("phrase"), _match_phrase_positions(phrase_terms))
        for phrase, phrase_terms in terms_by_phrase.items()
    ]
    score = col("hits") / (1 + ln("length"))
    matches = (
        postings.groupBy(col("id").alias("commit_id"), "length")
        .agg(positions_by_term)
        .select("commit_id", "length", inline(array(*phrase_hits)))
        .filter("hits > 0")
        .withColumns(
            {"score": score, "order": struct((-score).alias("falling"), "commit_id")}
        )
    )
    return add_row_number(matches, "phrase", "order", "place").select(
        *HIT_SCHEMA, "place"
    )


def commit_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    phrases: Sequence[str] = DEFAULT_PHRASES,
    purged_origin: str = "demo-data",
) -> DataFrame:
    """Maintain the index through a sync and a purge, running the phrase searches after each stage.

    The stages are 'stored' (the store's commits, initially loaded from the export), 'synced' and
    'purged'. An interrupted run resumes after the last completed stage.
    """
    export = Export(spark, data_dir)
    store = open_store(spark, store_dir)

    def load() -> None:
        if COMMITS_TABLE not in store:
            with store.commit() as commit:
                commit.replace(
                    COMMITS_TABLE,
                    to_storage_schema(
                        export.read(COMMITS_TABLE), MODELS[COMMITS_TABLE]
                    ),
                )

    def purge() -> None:
        with store.commit() as commit:
            delete_origin(commit, COMMITS_TABLE, purged_origin)

    sync = partial(
        sync_and_convert, store, export.spread("sync_lines"), [code_host.COMMITS]
    )
    stages = {"stored": load, "synced": sync, "purged": purge}
    for stage_number, (stage, run_stage) in list(enumerate(stages.items(), 1))[
        store.mark(COMPLETED_STAGES_KEY, 0) :
    ]:
        run_stage()
        refresh_index(store)
        with temporary_steps(), store.commit() as commit:
            commit.replace(f"phrase_hits.{stage}", search_phrases(store, phrases))
            commit.mark(COMPLETED_STAGES_KEY, stage_number % len(stages))
    results = store.read_together(
        [f"phrase_hits.{s}" for s in stages], HIT_SCHEMA | {"place": "bigint"}
    )
    return results.selectExpr(
        "substring_index(table, '.', -1) AS stage", *HIT_SCHEMA, "place"
    )


def _get_commit_versions(commits: DataFrame) -> DataFrame:
    """Hash each commit's origin and update markers into a `version` for change detection.

    Upserts update `_set_message` when they set the message; other writers update `refreshed_at`.
    """
    version_columns = [
        column
        for column in ("refreshed_at", "_set_message")
        if column in commits.columns
    ]
    return commits.select("id", xxhash64("origin", *version_columns).alias("version"))


def _build_postings(commits: DataFrame) -> DataFrame:
    """Build positional postings, repartitioning before the explode to shuffle fewer rows."""
    tokenized = commits.repartition("id").select(
        "id", "origin", terms("message").alias("terms")
    )
    return (
        tokenized.selectExpr(
            "id", "origin", "size(terms) AS length", "posexplode(terms) AS (at, term)"
        )
        .groupBy("id", "origin", "length", "term")
        .agg(sort_array(collect_list("at")).alias("positions"))
    )


def _match_phrase_positions(phrase_terms: list[str]) -> Column:
    """Count phrase occurrences by intersecting each term's positions, minus its phrase offset."""

    def get_start_positions(offset: int, term: str) -> Column:
        return transform(
            try_element_at("positions", lit(term)), lambda position: position - offset
        )

    match_positions = reduce(
        array_intersect,
        (
            get_start_positions(*indexed_term)
            for indexed_term in enumerate(phrase_terms)
        ),
    )
    return array_size(match_positions).cast("bigint").alias("hits")
