"""Tests for which files and rows are read or rewritten in a partitioned table."""

import re

import pytest

from shiptally.model import MODELS
from shiptally.model.columns import conform_to_schema
from shiptally.operators.deletes import DeleteLedger
from shiptally.operators.merge import delete_origin, merge_rows
from shiptally.operators.sieve import BLOOM_FILTER_MIN_BYTES_CONF
from shiptally.plans import maintenance
from shiptally.plans.ingest.loading import replay_posts
from shiptally.plans.sync.catalog import LABELS
from shiptally.plans.sync.modes import sync_streams
from shiptally.sources import Commit, Export, Store
from shiptally.sources.tables import (
    BUCKET_BYTES_SETTING,
    FOLDERS_PER_PARTITION,
    Partitioning,
    Table,
)
from tests.support import enum, line, make_post, rows, count_shuffled_rows
from tests.test_ingest import named, make_task_post

NUM_BUILDS = 40_000


def files(store: Store, table: str = "cicd_Build") -> set[str]:
    return set(store.read(table).inputFiles())


def count_parquet_rows(spark, paths: set[str]) -> int:
    return spark.read.parquet(*paths).count() if paths else 0


@pytest.fixture
def store(spark, store_dir) -> Store:
    """Create a store with builds from three origins and a null origin, in an isolated session."""
    store = Store(spark.newSession(), store_dir)
    builds = store.spark.range(0, NUM_BUILDS, 1, 2).selectExpr(
        "'ci|acme|main|' || id AS id",
        "sha2(string(id), 256) AS name",
        "array('web', 'mobile', 'a/b=%', NULL)[int(id % 4)] AS origin",
    )
    with store.commit() as commit:
        commit.replace("cicd_Build", conform_to_schema(builds, MODELS["cicd_Build"]))
    return store


@pytest.mark.parametrize("origin", ["a/b=%", None])
def test_read_by_origin_prunes_partitions(store, origin, capsys):
    origin_df = store.by_origin("cicd_Build", origin)
    origin_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*\(_slot#\d+ = \d", capsys.readouterr().out)
    assert rows(origin_df.groupBy("origin").count()) == [(origin, NUM_BUILDS // 4)]
    assert origin_df.columns == list(MODELS["cicd_Build"].columns)


def test_delete_origin_does_not_rewrite_other_partitions(spark, store):
    files_before = files(store)
    with store.commit() as commit:
        delete_origin(commit, "cicd_Build", "web")
    assert count_parquet_rows(spark, files_before & files(store)) >= NUM_BUILDS // 2
    assert {origin for origin, _ in rows(store.count_by_origin("cicd_Build"))} == {
        "mobile",
        "a/b=%",
        None,
    }
    (unused_folder,) = store.unused_folders()
    unused_files = {
        file for file in files_before if unused_folder.partition("/data/")[2] in file
    }
    assert unused_files == files_before - files(store)


def test_merge_shuffles_few_unchanged_rows(store, monkeypatch):
    store.spark.conf.set(BLOOM_FILTER_MIN_BYTES_CONF, "1")
    store.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_counts = []
    original_replace = Commit.replace

    def spy_replace(commit, table, merged_df, **kwargs):
        shuffled_counts.append(count_shuffled_rows(merged_df, "name"))
        return original_replace(commit, table, merged_df, **kwargs)

    monkeypatch.setattr(Commit, "replace", spy_replace)
    keys = store.spark.range(1000).selectExpr("'ci|acme|main|' || nullif(id, 0) AS id")
    with store.commit() as commit:
        merge_rows(
            commit,
            "cicd_Build",
            keys,
            lambda matched_df: matched_df.filter("origin = 'web'"),
        )
    assert store.read("cicd_Build").count() == NUM_BUILDS - 750
    assert len(shuffled_counts) == 1 and shuffled_counts[0] < 2500


def test_single_stream_snapshot_is_written_by_multiple_tasks(spark, export, store_dir):
    store = Store(spark.newSession(), store_dir)
    store.spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    labels = [line(n, 1, "c__host__labels", id=n, name=str(n)) for n in range(4000)]
    lines = Export(store.spark, export(sync_lines=labels)).table("sync_lines")
    sync_streams(store, lines.repartition(4), [LABELS])
    rows_per_file = [
        count_parquet_rows(spark, {file}) for file in files(store, LABELS.table)
    ]
    assert sum(rows_per_file) == len(labels) and max(rows_per_file) <= len(labels) // 2


def test_small_batches_are_compacted(spark, store_dir):
    store = Store(spark, store_dir)
    num_batches = 2 * FOLDERS_PER_PARTITION + 2
    for batch_id in range(num_batches):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        with store.commit() as commit:
            assert rows(commit.append("journal", batch_df)) == [(batch_id,)]
            merge_rows(commit, "keyed", batch_df, lambda *_: batch_df)
    for table in ("journal", "keyed"):
        assert len(store.paths(table)) <= FOLDERS_PER_PARTITION
        assert rows(store.read(table)) == [
            (batch_id,) for batch_id in range(num_batches)
        ]


@pytest.mark.parametrize(
    "job", [maintenance.load_model_store, maintenance.purge_origin]
)
def test_large_exported_table_is_bucketed_on_first_write(spark, export, store_dir, job):
    origins = ["web", "demo-data"]
    records = [{"id": f"ci|{n}", "origin": origins[n == 7]} for n in range(20_000)]
    entities = [row | {"model": "vcs_User"} for row in records]
    entities += [row | {"model": "tms_User"} for row in records[:8]]
    export_dir = export(cicd_builds=records, entities=entities)
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, str(50_000))
    job(session, export_dir, store_dir)
    store = Store(session, store_dir)
    key_df = session.createDataFrame([("ci|5",)], "id string")
    assert store.table("tms_User").partitioning.buckets == 1
    for table in map(store.table, ["cicd_Build", "vcs_User"]):
        assert (
            table.partitioning.buckets > 3 and table.near(key_df).rows().count() < 6000
        )
        assert rows(table.rows_with(key_df), "id") == [("ci|5",)]
        assert table.rows_of("web").count() == len(records) - 1


def test_append_only_table_is_rebucketed_as_it_grows(spark, store_dir):
    store = Store(spark.newSession(), store_dir)
    store.spark.conf.set(BUCKET_BYTES_SETTING, str(10_000))
    for batch_df in (
        store.spark.range(0, 10_000, 1, 1),
        store.spark.range(10_000, 10_010, 1, 1),
    ):
        with store.commit() as commit:
            commit.create("log", batch_df, Partitioning(["id"]))
            commit.append("log", batch_df)
    log_table = store.table("log")
    keys = store.spark.range(9_999, 10_001)
    assert log_table.partitioning.buckets > 2 and log_table.rows().count() == 10_010
    assert rows(log_table.rows_with(keys)) == rows(keys)


def test_replay_scans_only_relevant_history(spark, export, store_dir, monkeypatch):
    store = Store(spark.newSession(), store_dir)
    scanned_files = set()
    history_counts = []
    original_scan = Table._scan
    original_apply = DeleteLedger.apply

    def spy_scan(table, *args, **kwargs):
        df = original_scan(table, *args, **kwargs)
        scanned_files.update(df.inputFiles())
        return df

    def spy_apply(ledger, changes, history):
        history_counts.append(history and history.count())
        original_apply(ledger, changes, history)

    def replay(*posts: dict) -> None:
        posts_df = Export(store.spark, export(api_posts=posts)).table("api_posts")
        with store.commit() as commit:
            replay_posts(commit, posts_df, "calls", ["tms_Task"])

    replay(
        *(make_task_post(n, str(n), "rare" if n < 3 else "usual") for n in range(4000))
    )
    store.spark.conf.set(BUCKET_BYTES_SETTING, str(15_000))
    replay(make_task_post(4000, "0", "rare"))
    store.spark.conf.unset(BUCKET_BYTES_SETTING)
    monkeypatch.setattr(Table, "_scan", spy_scan)
    monkeypatch.setattr(DeleteLedger, "apply", spy_apply)

    replay(make_task_post(4001, "5", "other"))
    for table in ("tms_Task", "calls_timeline"):
        assert (
            0
            < count_parquet_rows(
                spark, {file for file in scanned_files if f"={table}/" in file}
            )
            < 2000
        )
    replay(make_post(4002, "delete_tms_task", data_origin="other"))
    replay(make_post(4003, "delete_tms_task", minute=3999, data_origin="rare"))
    assert history_counts == [None, 0, 1]
    assert rows(store.count_by_origin("tms_Task")) == [("rare", 1), ("usual", 3996)]


def test_replay_reprocesses_only_affected_posts_and_skips_reconciling_single_writer_tables(
    spark, export, store_dir, monkeypatch
):
    store = Store(spark, store_dir)
    history_counts = []
    reconciled_models = []
    original_apply = DeleteLedger.apply
    original_enter = DeleteLedger._enter_stored_rows

    def spy_apply(ledger, changes, history):
        history_counts.append(history and history.count())
        original_apply(ledger, changes, history)

    def spy_enter_stored_rows(ledger, models, *args):
        reconciled_models.append(models)
        return original_enter(ledger, models, *args)

    def replay(*posts: dict) -> None:
        posts_df = Export(spark, export(api_posts=posts)).table("api_posts")
        with store.commit() as commit:
            replay_posts(commit, posts_df, "calls", ["tms_Task"])

    monkeypatch.setattr(DeleteLedger, "apply", spy_apply)
    monkeypatch.setattr(DeleteLedger, "_enter_stored_rows", spy_enter_stored_rows)
    other_posts = [make_task_post(n, str(n), "usual") for n in range(4, 9)]
    replay(
        make_task_post(1, "a", "rare"),
        make_task_post(3, "a", "rare"),
        *other_posts,
        make_task_post(9, "a", "new"),
    )
    replay(make_post(2, "delete_tms_task", data_origin="rare"))
    assert (history_counts, reconciled_models) == ([None, 2], [])
    assert rows(store.count_by_origin("tms_Task")) == [("new", 1), ("usual", 5)]
    with store.commit() as commit:
        delete_origin(commit, "tms_Task", "usual")
    assert store.sole_writer("tms_Task") is None
