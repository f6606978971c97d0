import json
import random
from itertools import product

import pytest

from shiptally.model import MODELS
from shiptally.plans import dashboards, delivery, sync
from shiptally.plans.quality import orphan_references
from shiptally.plans.sync.catalog import (
    CATALOG,
    PULL_REQUESTS,
    Field,
    SyncMode,
    StreamKind,
    parse_catalog,
)
from shiptally.plans.sync.modes import (
    QUARANTINE_TABLE,
    read_stream,
    sync_connector_output,
)
from shiptally.sources import Commit, Store
from tests.support import assert_same_rows, at, enum, line, read_rows, rows, stopped_at


def make_pull_request_line(
    line_id: int, run: int, pull_request_id: int | None, day: int
) -> dict:
    updated_at = f"2025-06-{day:02}T00:00:00Z"
    return line(
        line_id, run, "c__git__pull_requests", id=pull_request_id, updated_at=updated_at
    )


def test_interrupted_incremental_sync_matches_single_sync(
    spark, sample, export, tmp_path
):
    """Lines are shuffled, so most runs have records that arrive after later runs."""
    sample_lines = read_rows(sample, "sync_lines")
    random.Random(0).shuffle(sample_lines)
    lines = [row | {"line_id": line_id} for line_id, row in enumerate(sample_lines)]
    full_export = export(sync_lines=lines)
    incremental_dir = str(tmp_path / "a")
    single_sync_dir = str(tmp_path / "b")
    for num_lines in (len(lines) // 3, len(lines) - 30):
        sync.sync_all_streams(
            spark, export(sync_lines=lines[:num_lines]), incremental_dir
        )
    with stopped_at(Commit, "replace", lambda table, _: table == "sync_runs"):
        sync.sync_all_streams(spark, full_export, incremental_dir)
    sync.sync_all_streams(spark, full_export, incremental_dir)
    assert_same_rows(
        *(
            sync.sync_all_streams(spark, full_export, path)
            for path in (incremental_dir, single_sync_dir)
        )
    )
    for table in (QUARANTINE_TABLE, *(kind.table for kind in CATALOG)):
        assert_same_rows(
            Store(spark, incremental_dir).read(table),
            Store(spark, single_sync_dir).read(table),
        )


def test_late_run_does_not_overwrite_newer_snapshot(spark, export, store_dir):
    lines = [
        line(1, 2, "a__git__branches", name="new"),
        line(2, 1, "b__git__branches", name="b"),
    ]
    sync.sync_overwrite_branches(spark, export(sync_lines=lines), store_dir)
    lines.append(line(3, 1, "a__git__branches", name="old"))
    branches_df = sync.sync_overwrite_branches(
        spark, export(sync_lines=lines), store_dir
    )
    assert rows(branches_df, "name") == [("b",), ("new",)]


def test_saved_cursor_drops_late_records_even_for_new_keys(spark, export, store_dir):
    lines = [
        make_pull_request_line(*fields)
        for fields in [(1, 2, 7, 5), (2, 2, 8, 6), (3, 1, 9, 5)]
    ]
    lines += [
        make_pull_request_line(4, 1, None, 20),
        make_pull_request_line(5, 1, 6, 31),
    ]
    synced_df = sync.sync_dedup_pull_requests(
        spark, export(sync_lines=lines), store_dir
    )
    assert rows(synced_df, "id") == [(8,), (9,)]
    quarantined = rows(
        Store(spark, store_dir).read(QUARANTINE_TABLE), "line_id", "line", "reason"
    )
    assert quarantined == [
        (4, lines[3]["line"], "no_key"),
        (5, lines[4]["line"], "no_cursor"),
    ]


def test_late_run_retracts_later_run_records_not_past_its_cursor(
    spark, export, store_dir
):
    records = [(1, 0, 6, 1), (2, 2, 6, 4), (3, 2, 7, 5), (4, 2, 8, 6)]
    lines = [make_pull_request_line(*fields) for fields in records]
    sync.sync_dedup_pull_requests(spark, export(sync_lines=lines), store_dir)
    lines.append(make_pull_request_line(5, 1, 9, 5))
    synced_df = sync.sync_dedup_pull_requests(
        spark, export(sync_lines=lines), store_dir
    )
    assert rows(synced_df, "id", "line_id") == [(6, 1), (8, 4), (9, 5)]


def test_syncs_runs_from_connector_output_files(spark, tmp_path, store_dir):
    store = Store(spark, store_dir)
    for day in (1, 2):
        output_path = tmp_path / f"run-{day}.jsonl"
        output_path.write_text(
            '{"type": "LOG"}\n' + make_pull_request_line(0, day, 7, day)["line"] + "\n"
        )
        sync_connector_output(
            store, str(output_path), "c", at(f"2025-07-0{day}"), [PULL_REQUESTS]
        )
    assert rows(store.read(PULL_REQUESTS.table), "id", "updated_at") == [
        (7, at("2025-06-02"))
    ]


def test_snapshot_diff_compares_last_two_runs_and_counts_duplicates(spark, export):
    records = [(3, "same"), (3, "twice"), (3, None)]
    records += [(2, "same"), (2, "twice"), (2, "twice"), (1, "old")]
    lines = [
        line(n, run, "a__git__branches", name=name)
        for n, (run, name) in enumerate(records)
    ]
    lines.append(line(9, 1, "b__git__branches", name="only"))
    diff_df = sync.snapshot_diff(spark, export(sync_lines=lines))
    expected = [(None, 0, 1), ("only", 0, 1), ("twice", 2, 1)]
    assert rows(diff_df, "name", "old_count", "new_count") == expected


def test_stream_name_can_contain_json_escapes(spark, export):
    escaped_line = line(1, 1, "a__git__branches", name="main")
    escaped_line["line"] = escaped_line["line"].replace("branches", r"\u0062ranches")
    assert rows(
        sync.sync_overwrite_branches(spark, export(sync_lines=[escaped_line])), "name"
    ) == [("main",)]


def test_routing_partitions_by_stream_and_quarantines_bad_lines_unchanged(
    spark, export, tmp_path
):
    streams = [
        "a__git__tags",
        "ü/../x__git__tags",
        "a" * 400 + "__git__tags",
        "no_prefix",
    ]
    lines = [line(line_id, 1, stream) for line_id, stream in enumerate(streams)]
    # Deliberately truncate the JSON to produce a corrupt line.
    lines.append(lines[0] | {"line_id": 9, "line": lines[0]["line"][:30]})
    counts_df = sync.sync_route_records(
        spark, export(sync_lines=lines), str(tmp_path / "landing")
    )
    assert rows(counts_df.filter("outcome = 'record'"), "stream") == sorted(
        (s,) for s in streams[:3]
    )
    assert len(list(tmp_path.glob("landing/route=*"))) == 4
    quarantine_df = spark.read.parquet(str(tmp_path / "landing/route=quarantine"))
    assert rows(quarantine_df, "line_id", "line") == [
        (row["line_id"], row["line"]) for row in lines[3:]
    ]


def test_catalog_file_can_add_stream_kind_with_nested_composite_key(
    spark, export, store_dir
):
    fields = {"repo": {"path": "repo"}, "sha": {"path": "commit.sha"}}
    fields["seen"] = {"path": "seen", "type": "epoch_seconds"}
    entry = {
        "mode": "append_dedup",
        "key": ["repo", "sha"],
        "cursor": "seen",
        "fields": fields,
    }
    lines = [
        line(n, 1, "c__git__tags", repo=repo, commit={"sha": "x"}, seen=n)
        for n, repo in enumerate("aab")
    ]
    kinds = parse_catalog(json.dumps({"tags": entry}))
    sync.sync_all_streams(spark, export(sync_lines=lines), store_dir, kinds)
    assert rows(
        read_stream(Store(spark, store_dir), "c__git__tags"), "repo", "line_id"
    ) == [
        ("a", 1),
        ("b", 2),
    ]


def test_source_can_override_sync_mode_and_cursor_of_stream_kind(
    spark, export, store_dir
):
    fields = {"number": Field("number", "bigint"), "at": Field("at", "loose_timestamp")}
    kinds = [
        StreamKind("builds", SyncMode.APPEND, {"data": Field("", "json")}),
        StreamKind("counted__builds", SyncMode.APPEND, fields, cursor="number"),
        StreamKind("timed__builds", SyncMode.APPEND, fields, cursor="at"),
    ]
    builds = [
        (1, 9, "12:00:00+0000"),
        (2, 10, "13:00:00+0200"),
        (2, 8, "13:00:00+0000"),
    ]
    records = product(["counted", "timed", "other"], builds)
    lines = [
        line(n, run, f"c__{source}__builds", number=number, at=f"2025-06-01T{time}")
        for n, (source, (run, number, time)) in enumerate(records)
    ]
    sync.sync_all_streams(spark, export(sync_lines=lines), store_dir, kinds)
    store = Store(spark, store_dir)
    assert rows(read_stream(store, "c__counted__builds"), "number") == [(9,), (10,)]
    assert rows(read_stream(store, "c__timed__builds"), "number") == [(8,), (9,)]
    raw_records = rows(read_stream(store, "c__other__builds"), "data")
    assert sorted(json.loads(data)["number"] for (data,) in raw_records) == [8, 9, 10]


@pytest.mark.parametrize(
    ("key", "cursor", "complaint"),
    [
        ((), None, "needs a key"),
        (("id",), "name", "among its fields"),
        (("name",), "name", "a time, a number or a text"),
    ],
)
def test_rejects_invalid_catalog_entry(key, cursor, complaint):
    with pytest.raises(ValueError, match=complaint):
        StreamKind(
            "tags", SyncMode.APPEND_DEDUP, {"name": Field("name", "json")}, key, cursor
        )


def test_filters_commits_by_include_list_exclude_list_and_cutoff(
    spark, export, store_dir
):
    def make_commit_line(line_id: int, org: str, repo: str, date: str) -> dict:
        return line(
            line_id,
            0,
            "c__git__commits",
            oid="x",
            org=org,
            repo=repo,
            committer={"date": date},
        )

    lines = [
        make_commit_line(1, "acme", "api", "2025-06-30T00:00:00Z"),
        make_commit_line(2, "acme", "api", "2025-06-29T23:59:59Z"),
        make_commit_line(3, "acme", "old", "2025-06-30T00:00:00Z"),
        make_commit_line(4, "other", "api", "2025-06-30T00:00:00Z"),
        make_commit_line(5, "acme", "api", "yesterday"),
    ]
    options = {
        "organizations": ["acme"],
        "excluded_repositories": "acme/old",
        "cutoff_days": 1,
    }
    sync.sync_scope_and_cutoff(spark, export(sync_lines=lines), store_dir, **options)
    store = Store(spark, store_dir)
    assert rows(store.read("scoped_commits"), "line_id") == [(1,)]
    expected_skipped = [
        (2, "too_old"),
        (3, "out_of_scope"),
        (4, "out_of_scope"),
        (5, "incomplete"),
    ]
    assert rows(store.read("skipped_commits"), "line_id", "outcome") == expected_skipped


def test_converts_each_stream_kind_once_with_referential_integrity(
    spark, export, store_dir
):
    timestamp = "2025-06-01T00:00:00Z"
    repo_fields = {"repository": "acme/api"}
    lines = [
        line(
            1, 1, "c__git__branches", **repo_fields, name="main", commit={"sha": "abc"}
        ),
        line(
            2,
            1,
            "c__git__commits",
            oid="abc",
            org="acme",
            repo="api",
            message="Fix",
            committer={"date": timestamp},
        ),
        line(
            3,
            1,
            "c__git__pull_requests",
            **repo_fields,
            id=5,
            title="Fix",
            state="open",
            updated_at=timestamp,
        ),
        line(
            4, 1, "c__git__collaborators", **repo_fields, login="kim", type="Mannequin"
        ),
        line(5, 1, "c__git__collaborators", **repo_fields, login=""),
        line(6, 1, "c__git__labels", id=1, name="bug"),
        line(
            7,
            1,
            "c__git__repositories",
            id=1,
            fields={"name": "api", "dateModified": 60},
        ),
        line(
            0,
            1,
            "c__git__repositories",
            id=2,
            fields={"name": "web", "dateModified": 60},
        ),
    ]
    owner = {"record_id": 1, "stream": "c__git__repositories", "organization": "acme"}
    initial_export = export(
        sync_lines=lines, sync_repository_owners=[owner | {"repository": "api"}]
    )
    sync.sync_convert_all_sources(spark, initial_export, store_dir)
    later_timestamp = "2025-06-02T00:00:00Z"
    lines.append(
        line(
            8,
            2,
            "c__git__pull_requests",
            9,
            **repo_fields,
            id=5,
            state="merged",
            updated_at=later_timestamp,
        )
    )
    sync.sync_convert_all_sources(spark, export(sync_lines=lines), store_dir)
    store = Store(spark, store_dir)
    write_counts_df = store.read_together(
        MODELS.keys() & store.tables(), {"id": "string", "_writes": "long"}
    )
    assert rows(write_counts_df, "table", "id", "_writes") == [
        ("vcs_Branch", "git|acme|api|main", 1),
        ("vcs_BranchCommitAssociation", "git|acme|api|abc|git|acme|api|main", 1),
        ("vcs_Commit", "git|acme|api|abc", 2),
        ("vcs_Label", "bug", 1),
        ("vcs_Membership", "git|acme|git|kim", 1),
        ("vcs_Organization", "git|acme", 5),
        ("vcs_PullRequest", "git|acme|api|5", 1),
        ("vcs_Repository", "git|acme|api", 4),
        ("vcs_Repository", "|git:2", 1),
        ("vcs_User", "git|kim", 2),
    ]
    assert rows(store["vcs_PullRequest"], "state", "origin") == [
        (enum("Merged", "merged"), "c")
    ]
    assert rows(store["vcs_Commit"], "message") == [("Fix",)]
    repositories_df = store["vcs_Repository"].selectExpr(
        "id AS repository_id", "name AS shown"
    )
    for child_table in ("vcs_Branch", "vcs_PullRequest"):
        assert rows(
            store[child_table].join(repositories_df, "repository_id"), "shown"
        ) == [("api",)]
    quarantined = rows(store.read("conversion_quarantine"), "line_id", "reason")
    assert quarantined == [(5, "incomplete_key")]
    assert orphan_references(spark, store).isEmpty()


def test_declared_owner_resolves_ambiguous_repository(spark, export):
    stream = "c__git__repositories"
    lines = [
        line(n, 1, stream, id=n, fields={"name": "api", "dateModified": 1})
        for n in (1, 2)
    ]
    lines += [
        line(n, 1, "c__git__branches", repository=f"org{n}/api", name="x")
        for n in (3, 4)
    ]
    owners = [
        {
            "record_id": n,
            "stream": stream,
            "organization": organization,
            "repository": "api-v2",
        }
        for n, organization in [(1, "org3"), (2, "")]
    ]
    export_dir = export(sync_lines=lines, sync_repository_owners=owners)
    resolved = rows(
        sync.sync_owned_repositories(spark, export_dir), "record_id", "repository_id"
    )
    assert resolved == [(1, "git|org3|api-v2"), (2, None)]


def june_timestamp(day: int) -> str:
    return f"2025-06-{day:02}T00:00:00Z"


def test_tracker_sync_propagates_key_and_status_changes_and_feeds_dashboards(
    spark, export, store_dir
):
    def make_issue_line(line_id: int, run: int, key: str, **fields) -> dict:
        transitions = [(3, "Closed"), (2, "Open"), (2, "Unheard of")]
        changelog = [
            {
                "created": june_timestamp(day),
                "items": [{"field": "status", "to": status}],
            }
            for day, status in transitions
        ]
        fields |= {
            "status": "Closed",
            "epic": "E-1",
            "project": "P",
            "updated": june_timestamp(run),
        }
        return line(
            line_id,
            run,
            "c__Jira__issues",
            id="1",
            key=key,
            fields=fields,
            changelog=changelog,
        )

    epic_fields = {
        "summary": "Checkout",
        "status": "In Progress",
        "updated": june_timestamp(1),
    }
    lines = [
        make_issue_line(1, 1, "OLD-1", assignee="kim", labels=["a"]),
        line(2, 1, "c__Jira__workflow_statuses", name="Closed", category="Todo"),
        line(3, 1, "c__Jira__epics", id="9", key="E-1", fields=epic_fields),
        line(4, 1, "other__Jira__workflow_statuses", name="Open", category="Todo"),
    ]
    sync.sync_tracker_to_tasks(spark, export(connector_lines=lines), store_dir)
    lines.append(
        make_issue_line(5, 2, "NEW-1", assignee="lee", labels=["b", "b", 7], points=5)
    )
    lines.append(
        line(6, 2, "c__Jira__workflow_statuses", name="Closed", category="Done")
    )
    tasks_df = sync.sync_tracker_to_tasks(
        spark, export(connector_lines=lines), store_dir
    )

    assert rows(
        tasks_df, "id", "status_changelog.detail", "status_changelog.category"
    ) == [("Jira|NEW-1", ["Open", "Unheard of", "Closed"], [None, None, "Done"])]
    store = Store(spark, store_dir)
    assert rows(store["tms_TaskAssignment"], "id") == [("Jira|NEW-1|Jira|lee",)]
    assert rows(store["tms_TaskTag"], "id") == [("b|Jira|NEW-1",)]
    assert rows(dashboards.epics_completion(spark, store)) == [("Checkout", 5, 5, 1)]
    assert orphan_references(spark, store).isEmpty()


def test_retried_ci_run_upserts_one_build_and_preserves_existing_builds(
    spark, export, store_dir
):
    run_fields = {
        "id": 7,
        "workflow_id": 3,
        "repository": "acme/api",
        "head_sha": "abc",
    }
    failure_fields = {
        "status": "completed",
        "conclusion": "timed_out",
        "updated_at": june_timestamp(1),
    }
    lines = [
        line(
            1, 1, "c__ci__workflow_runs", **run_fields, **failure_fields, run_attempt=1
        ),
        line(
            2,
            1,
            "c__ci__workflow_runs",
            **run_fields | {"id": 8, "repository": "a/b/c"},
            **failure_fields,
        ),
        line(
            3,
            1,
            "c__ci__workflows",
            id=3,
            name="CI",
            repository="acme/api",
            updated_at=june_timestamp(1),
        ),
        line(
            4,
            2,
            "c__ci__workflow_runs",
            **run_fields,
            status="queued",
            updated_at=june_timestamp(2),
        ),
    ]
    with Store(spark, store_dir).commit() as commit:
        commit.replace("cicd_Build", spark.sql("SELECT 'stored' AS id"))
    for num_lines, expected_outcome in [
        (3, ("Failed", at("2025-06-01"))),
        (4, ("Queued", None)),
    ]:
        export_dir = export(connector_lines=lines[:num_lines])
        builds_df = sync.sync_ci_runs_to_builds(spark, export_dir, store_dir)
        actual = rows(
            builds_df, "id", "workflow_name", "commit_id", "status_category", "ended_at"
        )
        assert actual == [("ci|acme|3|7", "CI", "ci|acme|api|abc", *expected_outcome)]
    store = Store(spark, store_dir)
    assert rows(store["cicd_Build"], "id") == [("ci|acme|3|7",), ("stored",)]
    assert rows(store.read("conversion_quarantine"), "line_id") == [(2,)]


def test_incident_status_derives_from_log_and_reopens_on_retrigger(
    spark, export, store_dir
):
    events = [("a", "acknowledge", 2), ("a", "resolve", 3), ("a", "annotate", 4)]
    events += [("b", "resolve", 2), ("b", "trigger", 3), ("unknown", "resolve", 2)]
    lines = [
        line(
            -n,
            1,
            "c__pager__incidents",
            id=incident_id,
            service="shop",
            created_at=june_timestamp(1),
        )
        for n, incident_id in enumerate("ab", 1)
    ]
    for n, (incident_id, event_type, day) in enumerate(events):
        entry = {
            "id": str(n),
            "incident": {"id": incident_id},
            "type": event_type,
            "created_at": june_timestamp(day),
        }
        lines.append(line(n, 1, "c__pager__incident_log_entries", **entry))
    incidents_df = sync.sync_pager_to_incidents(
        spark, export(connector_lines=lines), store_dir
    )
    assert rows(
        incidents_df,
        "id",
        "status_category",
        "acknowledged_at",
        "resolved_at",
        "events",
    ) == [
        ("pager|a", "Resolved", at("2025-06-02"), at("2025-06-03"), 3),
        ("pager|b", "Created", None, None, 2),
    ]
    store = Store(spark, store_dir)
    assert rows(delivery.time_to_restore(spark, store)) == [("shop", 2, 1, 48, 48)]
    assert store["ims_IncidentEvent"].count() == 5
    assert rows(store.read("conversion_quarantine"), "line_id", "reason") == [
        (5, "no_incident")
    ]
