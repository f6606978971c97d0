import re
from math import log
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shiptally.model import MODELS
from shiptally.model.columns import conform_to_schema
from shiptally.operators.merge import delete_origin, merge_rows
from shiptally.plans.search.phrases import POSTINGS_TABLE, refresh_index, search_phrases
from shiptally.sources import Commit, Store
from tests.support import rows, stopped_at

MESSAGES = {
    "a": "Cache, cache; CACHE!",
    "b": "cache the cache cache",
    "c": None,
    "d": "fix cache",
}


@pytest.fixture
def store(spark, export, store_dir) -> Store:
    commits = [
        {"id": name, "origin": name, "message": text} for name, text in MESSAGES.items()
    ]
    store = Store(spark, store_dir, export(vcs_commits=commits))
    assert refresh_index(store) == len(MESSAGES)
    return store


def test_phrase_search_counts_overlaps_respects_word_order_and_pushes_down_terms(
    store, capsys
):
    results = search_phrases(
        store, ["cache cache", "cache fix", "FIX_cache", "FIX_cache", "?"]
    )
    assert rows(results) == [
        ("FIX_cache", "d", 1, pytest.approx(1 / (1 + log(2))), 1),
        ("cache cache", "a", 2, pytest.approx(2 / (1 + log(3))), 1),
        ("cache cache", "b", 1, pytest.approx(1 / (1 + log(4))), 2),
    ]
    assert (
        search_phrases(store, ["?"]).schema.simpleString()
        == results.schema.simpleString()
    )
    postings = store.read(POSTINGS_TABLE)
    for file in postings.inputFiles():
        terms = pq.ParquetFile(urlparse(file).path).read(["term"])["term"].to_pylist()
        assert terms == sorted(terms)
    postings.filter("term IN ('fix', 'cache')").explain("formatted")
    assert re.search(r"PushedFilters: .*In\(term", capsys.readouterr().out)


def test_refresh_indexes_only_changed_commits_and_removes_stale_postings(spark, store):
    raw_updates = spark.sql("VALUES ('b', 'fix cache'), ('e', 'x') t(id, message)")
    updates = conform_to_schema(
        raw_updates.selectExpr("*", "now() AS refreshed_at"), MODELS["vcs_Commit"]
    )
    with store.commit() as commit:
        merge_rows(commit, "vcs_Commit", updates.select("id"), lambda _: updates)
    with store.commit() as commit:
        delete_origin(commit, "vcs_Commit", "d")
    with stopped_at(Commit, "replace", lambda table, _: table == POSTINGS_TABLE):
        refresh_index(store)
    assert rows(search_phrases(store, ["fix cache"]), "commit_id") == [("d",)]
    assert refresh_index(store) == 3
    version = store.version
    assert refresh_index(store) == 0 and store.version == version
    expected = [("a", "cache"), ("b", "cache"), ("b", "fix"), ("e", "x")]
    assert rows(store.read(POSTINGS_TABLE), "id", "term") == expected
