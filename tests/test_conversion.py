"""Test that incremental conversion processes only affected records and matches a batch run."""

import random

import pytest

from shiptally.plans import refresh, sync
from shiptally.plans.sync import code_host, feeds, pager, tracker
from shiptally.plans.sync.conversion import (
    QUARANTINE_TABLE,
    run_conversions,
    get_stream_kinds,
    sync_and_convert,
)
from shiptally.plans.sync.modes import sync_streams
from shiptally.session import map_concurrently
from shiptally.sources import Commit, Export, Store
from tests.support import assert_same_rows, at, enum, line, read_rows, rows, stopped_at
from tests.test_sync import june_timestamp


@pytest.mark.parametrize(
    ("feed", "conversions"),
    [
        ("sync_lines", code_host.CONVERSIONS),
        ("connector_lines", (*tracker.CONVERSIONS, *pager.CONVERSIONS)),
    ],
)
def test_incremental_conversion_of_out_of_order_lines_matches_batch(
    spark, sample, export, tmp_path, feed, conversions
):
    input_rows = read_rows(sample, feed)
    random.Random(0).shuffle(input_rows)
    renumbered = [row | {"line_id": line_id} for line_id, row in enumerate(input_rows)]
    lines = Export(spark, export(**{feed: renumbered})).table(feed)
    incremental_store, batch_store = (
        Store(spark, str(tmp_path / name)) for name in "ab"
    )
    for store in (incremental_store, batch_store):
        code_host.upsert_repository_owners(store, Export(spark, sample))
    sync_and_convert(batch_store, lines, conversions)
    sync_and_convert(
        incremental_store,
        lines.filter(f"line_id < {len(input_rows) // 3}"),
        conversions,
    )
    for cutoff in (len(input_rows) - 40, len(input_rows)):
        sync_streams(
            incremental_store,
            lines.filter(f"line_id < {cutoff}"),
            get_stream_kinds(conversions),
        )
    run_conversions(incremental_store, conversions)

    def assert_model_matches(model: str) -> None:
        assert_same_rows(incremental_store[model], batch_store[model])

    map_concurrently(
        spark, assert_model_matches, {model for c in conversions for model in c.models}
    )
    assert_same_rows(
        incremental_store.read(QUARANTINE_TABLE), batch_store.read(QUARANTINE_TABLE)
    )
    assert not [
        table for table in incremental_store.tables() if table.startswith("changes_to_")
    ]


def test_new_line_reconverts_only_dependent_records(spark, export, store_dir):
    def make_issue(line_id: int, run: int, number: int, status: str) -> dict:
        fields = {"status": status, "project": "P", "updated": june_timestamp(run)}
        return line(
            line_id,
            run,
            "c__Jira__issues",
            id=str(number),
            key=f"K{number}",
            fields=fields,
        )

    def make_statuses(first_id: int, run: int, review_category: str) -> list[dict]:
        statuses = enumerate([("Open", "Todo"), ("Review", review_category)], first_id)
        return [
            line(n, run, "c__Jira__workflow_statuses", name=s, category=c)
            for n, (s, c) in statuses
        ]

    lines = [make_issue(n, 1, n, "Review" if n < 3 else "Open") for n in range(50)]
    store = Store(spark, store_dir)

    def sync_and_count_converted(*new_lines: dict):
        before = store.mark(tracker.TASK_CONVERSION.mark)
        lines.extend(new_lines)
        feed = Export(spark, export(connector_lines=lines)).table("connector_lines")
        sync_and_convert(store, feed, [tracker.TASK_CONVERSION])
        after = store.mark(tracker.TASK_CONVERSION.mark)
        return 0 if after == before else after["records"]

    assert sync_and_count_converted(*make_statuses(50, 1, "InProgress")) == "all"
    assert sync_and_count_converted(make_issue(60, 2, 7, "Review")) == 2
    assert sync_and_count_converted(*make_statuses(70, 2, "InProgress")) == 0
    assert sync_and_count_converted(*make_statuses(80, 3, "Done")) == 4
    version = store.version
    assert sync_and_count_converted() == 0 and store.version == version
    assert rows(store["tms_Task"].groupBy("status.category").count()) == [
        ("Done", 4),
        ("Todo", 46),
    ]
    assert rows(store.read("tms_Project"), "id", "origin", "_writes") == [
        ("Jira|P", None, 50)
    ]


def test_declared_owners_persist_across_syncs_and_can_reassign_repository(
    spark, export, store_dir
):
    stream = "c__git__repositories"

    def make_repository(line_id: int, record_id: int, name: str) -> dict:
        return line(
            line_id,
            line_id,
            stream,
            id=record_id,
            fields={"name": name, "dateModified": line_id},
        )

    def make_owner(record_id: int, organization: str) -> dict:
        return {
            "record_id": record_id,
            "stream": stream,
            "organization": organization,
            "repository": "api",
        }

    def read_repositories() -> list[tuple]:
        return rows(
            Store(spark, store_dir)["vcs_Repository"],
            "id",
            "organization_id",
            "name",
            "origin",
        )

    lines = [make_repository(1, 1, "The API"), make_repository(2, 2, "Web")]
    lines.append(line(3, 1, "c__git__branches", repository="acme/api", name="main"))
    initial_export = export(
        sync_lines=lines, sync_repository_owners=[make_owner(1, "acme")]
    )
    sync.sync_owned_repositories(spark, initial_export, store_dir)
    lines.append(make_repository(4, 1, "Renamed"))
    sync.sync_convert_all_sources(spark, export(sync_lines=lines), store_dir)
    assert read_repositories() == [
        ("git|acme|api", "git|acme", "Renamed", "c"),
        ("|git:2", None, "Web", "c"),
    ]
    assert rows(Store(spark, store_dir).read("unplaced_repositories"), "record_id") == [
        (2,)
    ]

    updated_export = export(
        sync_lines=lines,
        sync_repository_owners=[make_owner(1, "new"), make_owner(2, "new")],
    )
    with stopped_at(Commit, "replace", lambda table, _: table == "vcs_Repository"):
        sync.sync_convert_all_sources(spark, updated_export, store_dir)
    sync.sync_convert_all_sources(spark, updated_export, store_dir)
    assert read_repositories() == [
        ("git|acme|api", "git|acme", None, None),
        ("git|new|api", "git|new", "Renamed", "c"),
    ]


def test_late_arriving_pull_request_fills_stub_and_updates_dashboard(
    spark, export, store_dir
):
    review = {
        "pull_request_id": "p",
        "uid": "1",
        "reviewer_id": "kim",
        "submitted_at": june_timestamp(2),
    }
    pull_request = {
        "id": "p",
        "author_id": "lee",
        "state": enum("Merged"),
        "updated_at": june_timestamp(3),
    }
    timestamps = {"created_at": june_timestamp(1), "merged_at": june_timestamp(3)}
    input_rows = [
        line(1, 1, "w__canonical__reviews", **review, state_category="Commented"),
        line(2, 1, "w__canonical__reviews", **review, state_category="Approved"),
        line(3, 2, "w__canonical__pull_requests", **pull_request, **timestamps),
    ]
    store = Store(spark, store_dir)
    lines = Export(spark, export(connector_lines=input_rows)).table("connector_lines")
    for cutoff, expected in [(2, (True, None)), (3, (False, "lee"))]:
        pull_requests = feeds.sync_pull_requests(
            store, lines.filter(f"line_id <= {cutoff}")
        )
        actual = rows(pull_requests, "is_stub", "author_id", "reviews.state_category")
        assert actual == [(*expected, ["Approved"])]
    assert rows(store["vcs_User"], "id") == [("kim",), ("lee",)]
    assert rows(store.read("pull_requests.avg_reviews")) == [(1.0,)]
    assert rows(store.read("pull_requests.cycle_time"), "cycle_text") == [("2 days",)]


def test_refresh_resumes_applies_updates_and_backfills_added_connection(
    spark, export, store_dir
):
    def make_issue(line_id: int, run: int, issuetype: str) -> dict:
        fields = {
            "issuetype": issuetype,
            "created": june_timestamp(5),
            "updated": june_timestamp(run),
        }
        return line(line_id, run, "a__x__issues", id="1", key="I-1", fields=fields)

    def run_refresh(*connections: str) -> list[tuple]:
        data = export(connector_lines=lines)
        return rows(
            refresh.refresh_sources_to_dashboards(spark, data, store_dir, connections)
        )

    repo_fields = {"repository": "acme/api", "updated_at": june_timestamp(1)}
    lines = [
        line(1, 1, "b__ci__workflows", id=3, name="deploy", **repo_fields),
        line(
            2,
            1,
            "b__ci__workflow_runs",
            id=7,
            workflow_id=3,
            run_started_at=june_timestamp(2),
            **repo_fields,
        ),
        line(3, 1, "a__x__incidents", id="I-1", created_at=june_timestamp(1)),
        make_issue(4, 1, "Incident"),
    ]
    with stopped_at(
        Commit, "replace", lambda table, _: table == "task_creator_ranking"
    ):
        run_refresh("a")
    task = ("tms_Task", "x|I-1", at("2025-06-05"), "a")
    assert run_refresh("a") == [("ims_Incident", *task[1:]), task]
    lines.append(make_issue(5, 2, "Bug"))
    assert run_refresh() == [
        ("cicd_Build", "ci|acme|3|7", None, "b"),
        ("cicd_Deployment", "transformed_build|7", at("2025-06-02"), "b"),
        ("ims_Incident", "x|I-1", at("2025-06-01"), "a"),
        task,
    ]
    store = Store(spark, store_dir)
    assert rows(store.read("welcome.builds")) == [(1,)]
    with stopped_at(Commit, "replace"):
        run_refresh()
    assert Store(spark, store_dir).version == store.version
