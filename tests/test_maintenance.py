import pyarrow.parquet as pq
import pytest

from shiptally.model import MODELS
from shiptally.plans import dashboards, delivery, maintenance, quality
from shiptally.plans.maintenance.migrations import MIGRATIONS, OLD_BUILD_TABLE, migrate
from shiptally.sources import Commit, Export, Store
from shiptally.sources.export import SchemaMismatch
from tests.support import assert_same_rows, at, rows, stopped_at


def test_load_is_idempotent_and_store_matches_export(spark, tiny, store_dir):
    first_load = maintenance.load_model_store(spark, tiny, store_dir)
    assert_same_rows(maintenance.load_model_store(spark, tiny, store_dir), first_load)
    store = Store(spark, store_dir)
    export = Export(spark, tiny)
    for name in MODELS.keys() & export.tables():
        assert_same_rows(store[name], export[name])
    for report in (
        dashboards.release_summary,
        dashboards.pr_summary,
        delivery.delivery_scorecard,
    ):
        assert_same_rows(report(spark, store_dir), report(spark, tiny))
    orphan_dfs = (
        quality.orphan_references(spark, data_dir) for data_dir in (store_dir, tiny)
    )
    assert_same_rows(*(df.select("missing_id", "referring_rows") for df in orphan_dfs))
    for origin, count in rows(store.count_by_origin("cicd_Build")):
        assert store.by_origin("cicd_Build", origin).count() == count


def test_load_rejects_export_with_schema_mismatch(spark, export, store_dir):
    data_dir = export()
    path = f"{data_dir}/vcs_commits.parquet"
    pq.write_table(pq.read_table(path).drop_columns("message"), path)
    with pytest.raises(SchemaMismatch, match="vcs_commits lacks.*message"):
        maintenance.load_model_store(spark, data_dir, store_dir)
    assert not Store(spark, store_dir).tables()


def test_naive_timestamps_are_loaded_as_utc(spark, export):
    data_dir = export(vcs_commits=[{"id": "c", "refreshed_at": at("2025-06-01T12:00")}])
    commits = pq.read_table(f"{data_dir}/vcs_commits.parquet")
    naive_timestamps = commits["refreshed_at"].cast("timestamp[us]")
    commits = commits.drop_columns("refreshed_at").append_column(
        "refreshed_at", naive_timestamps
    )
    pq.write_table(commits, f"{data_dir}/vcs_commits.parquet")
    result = maintenance.load_model_store(spark, data_dir)
    assert rows(result, "last_refreshed_at") == [(at("2025-06-01T12:00"),)]


def test_export_directory_cannot_be_used_as_store(spark, export):
    data_dir = export(tms_tasks=[{"id": "t"}])
    with pytest.raises(FileNotFoundError, match="no store"):
        maintenance.migrate_store(spark, data_dir)
    with pytest.raises(ValueError, match="holds an export"):
        dashboards.builds_dashboard(spark, data_dir, store_dir=data_dir)
    assert rows(dashboards.welcome_totals(spark, data_dir), "tasks") == [(1,)]


def test_purge_deletes_children_first_and_resumes_after_interruption(
    spark, export, store_dir
):
    demo = {"origin": "demo-data"}
    data_dir = export(
        entities=[demo | {"model": "cicd_Pipeline", "id": "p"}],
        cicd_builds=[
            demo | {"id": "a"},
            {"id": "b", "pipeline_id": "p"},
            {"id": "c", "origin": "Demo-data"},
        ],
    )
    maintenance.load_model_store(spark, data_dir, store_dir)
    with stopped_at(Commit, "replace", lambda table, _: table == "cicd_Pipeline"):
        maintenance.purge_origin(spark, store_dir)
    expected = [("cicd_builds", None, 0, 2), ("entities", "cicd_Pipeline", 1, 0)]
    assert rows(maintenance.purge_origin(spark, store_dir)) == expected
    assert rows(maintenance.purge_origin(spark, store_dir)) == expected[:1]


def test_migrations_apply_once_in_order_and_resume_after_interruption(spark, store_dir):
    store = Store(spark, store_dir)
    status_expr = "named_struct('category', 'Failed', 'detail', 'oom') AS status"
    with store.commit() as commit:
        commit.replace(OLD_BUILD_TABLE, spark.sql(f"SELECT {status_expr}, 'old' AS id"))
        commit.replace(
            "cicd_Build",
            spark.sql(f"SELECT 'new' AS id, {status_expr}, 2L AS run_attempt"),
        )
        commit.replace("tms_Label", spark.sql("SELECT 'untouched' AS id"))
    original_label_paths = store.paths("tms_Label")

    assert migrate(store, MIGRATIONS[:1]) == [1]
    with stopped_at(Commit, "drop"):
        migrate(store)
    assert migrate(Store(spark, store_dir), MIGRATIONS[::-1]) == [2, 3, 4]
    store = Store(spark, store_dir)
    assert (
        rows(maintenance.migrate_store(spark, store_dir), "applied_now")
        == [(False,)] * 4
    )

    builds = store.read("cicd_Build")
    expected_dtypes = list(MODELS["cicd_Build"].columns.items())
    assert builds.dtypes[: len(expected_dtypes)] == expected_dtypes
    migrated = rows(builds, "id", "from_version", "run_attempt", "status_detail")
    assert migrated == [("new", 2, 2, "oom"), ("old", 1, None, "oom")]
    assert (
        OLD_BUILD_TABLE not in store
        and store.paths("tms_Label") == original_label_paths
    )


def test_load_rejects_different_export_for_existing_store(spark, export, store_dir):
    maintenance.load_model_store(spark, export(tms_tasks=[{"id": "kept"}]), store_dir)
    with pytest.raises(ValueError, match="new store"):
        maintenance.load_model_store(spark, export(), store_dir)
    assert rows(Store(spark, store_dir)["tms_Task"], "id") == [("kept",)]


def test_backfill_reports_invalid_values_and_preserves_other_columns(
    spark, export, store_dir
):
    diff_stats = (
        '{"linesAdded": "12", "linesDeleted": 3000000000, "filesChanged": null}'
    )
    data_dir = export(
        vcs_pull_requests=[
            {"id": "p", "title": "Fix", "diff_stats": diff_stats, "reviews": [{}]}
        ]
    )
    maintenance.backfill_pull_request_columns(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    expected_bad_fields = [
        ("p", "linesAdded", '"12"'),
        ("p", "linesDeleted", "3000000000"),
    ]
    assert rows(store.read("pull_request_bad_fields")) == expected_bad_fields
    assert rows(store["vcs_PullRequest"], "title", "diff_stats", "size(reviews)") == [
        ("Fix", diff_stats, 1)
    ]


def test_key_audit_writes_mismatched_and_colliding_rows(spark, export, store_dir):
    tasks = [
        {"id": "a|b|c", "source": "a", "uid": "b|c"},
        {"id": "other", "source": "a|b", "uid": "c"},
        {"id": "|fine", "uid": "fine"},
        {"id": "A|1", "source": "a", "uid": "1"},
    ]
    quality.key_audit(spark, export(tms_tasks=tasks), store_dir)
    findings = rows(
        Store(spark, store_dir).read("key_findings"), "id", "mismatched", "colliding"
    )
    assert findings == [
        ("A|1", True, False),
        ("a|b|c", False, True),
        ("other", True, True),
    ]
