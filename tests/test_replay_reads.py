"""Tests for how much data each model scans when replaying a batch of posts and deletes."""

import pytest

from shiptally.operators.sieve import BLOOM_FILTER_MIN_BYTES_CONF
from shiptally.plans.ingest.loading import replay_posts
from shiptally.sources import Export, Store
from shiptally.sources.tables import Table
from tests.support import make_post, rows, scans_by_table
from tests.test_ingest import named, make_task_post

NUM_TASKS = 4000


def make_organization_post(
    post_id: int, source: str | None, uid: str, origin: str | None
) -> dict:
    key_fields = named("artifact", source=source, organization=uid)
    return make_post(post_id, "cicd_organization", data_origin=origin, **key_fields)


@pytest.fixture
def store(spark, store_dir) -> Store:
    return Store(spark.newSession(), store_dir)


@pytest.fixture
def replay(store, export):
    def run(*posts: dict) -> None:
        posts_df = Export(store.spark, export(api_posts=posts)).table("api_posts")
        with store.commit() as commit:
            replay_posts(commit, posts_df, "calls", ["cicd_Organization", "tms_Task"])

    return run


def test_model_does_not_scan_posts_ids_or_deletes_of_other_models(store, replay):
    replay(
        make_organization_post(0, "hub", "old", "a"), make_task_post(1, "first", "a")
    )
    with scans_by_table() as rows_scanned:
        replay(
            make_post(2, "delete_cicd_organization", data_origin="a"),
            make_organization_post(3, "hub", "new", "a"),
            *(make_task_post(4 + n, str(n), "ab"[n % 2]) for n in range(NUM_TASKS)),
            make_post(4 + NUM_TASKS, "delete_tms_task", data_origin="a"),
        )
    assert 0 < rows_scanned["cicd_Organization"] < NUM_TASKS / 4
    assert rows(store["cicd_Organization"], "uid") == [("new",)]
    assert rows(store.count_by_origin("tms_Task")) == [("b", NUM_TASKS / 2)]


def test_single_lookup_finds_changed_folders_for_all_models(store, replay, monkeypatch):
    lookup_results = []
    original_holding = Table.holding

    def spy_holding(table, selector):
        lookup_results.append(original_holding(table, selector))
        return lookup_results[-1]

    replay(
        make_organization_post(0, "t", "x", "a"),
        make_task_post(1, "x", None),
        make_task_post(2, "y", "b"),
    )
    unchanged_files = {
        file for file in store.read("tms_Task").inputFiles() if "_slot=0" in file
    }
    monkeypatch.setattr(Table, "holding", spy_holding)
    replay(make_organization_post(3, "t", "x", "b"), make_task_post(4, "y", "a"))
    assert [len(folders) for folders in lookup_results if folders] == [2]
    assert unchanged_files and unchanged_files < set(
        store.read("tms_Task").inputFiles()
    )
    assert rows(store["cicd_Organization"], "id", "origin") == [("t|x", "b")]
    assert rows(store["tms_Task"], "id", "origin") == [("t|x", None), ("t|y", "a")]


@pytest.mark.parametrize("sieve_bytes", [1, 1 << 30])
def test_late_deletes_with_nulls_duplicates_and_empty_batches(
    store, replay, sieve_bytes
):
    store.spark.conf.set(BLOOM_FILTER_MIN_BYTES_CONF, str(sieve_bytes))
    null_origin_post = make_organization_post(1, None, "x", None)
    origin_post = make_organization_post(2, "hub", "", "a")
    replay()
    replay(
        null_origin_post,
        null_origin_post,
        origin_post,
        make_task_post(3, "x", "a"),
        make_task_post(7, "x", "a"),
    )
    replay()
    replay(
        origin_post,
        make_post(4, "delete_cicd_organization", data_origin=None),
        make_post(5, "delete_cicd_organization", data_origin="a"),
        make_post(6, "delete_tms_task", data_origin="a"),
        make_post(8, "tms_task") | {"body": None},
    )
    assert rows(store["cicd_Organization"], "source", "uid", "origin") == [
        (None, "x", None)
    ]
    assert rows(store.read("tms_Task"), "uid", "_created.seq", "_writes") == [
        ("x", 7, 1)
    ]
    assert rows(store.read("calls_deletes"), "post_id", "rows_removed") == [
        (4, 0),
        (5, 1),
        (6, 1),
    ]
    assert rows(store.read("calls_quarantine"), "post_id", "verdict") == [
        (8, "bad_body")
    ]
