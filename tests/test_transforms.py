from shiptally.plans import transforms
from shiptally.plans.transforms.materialization import merge_incrementally
from shiptally.plans.transforms.models import incidents_from_tasks
from shiptally.sources import Commit, Export, Store
from tests.support import assert_same_rows, at, enum, rows, stopped_at, write_rows


def make_incident_task(task_id: str, uid: str, refreshed_at: str, **columns) -> dict:
    base_task = {"id": task_id, "uid": uid, "type": enum("Custom", "Incident")}
    return base_task | {"refreshed_at": at(refreshed_at)} | columns


def test_incremental_model_is_created_then_merges_only_newer_rows(
    spark, export, store_dir
):
    def run_merge(tasks: list[dict], run_at: str) -> list[tuple]:
        incidents_df = incidents_from_tasks(
            Export(spark, export(tms_tasks=tasks))["tms_Task"]
        )
        merge_incrementally(store, "ims_Incident", incidents_df, at(run_at))
        return rows(store.read("ims_Incident"), "id", "title", "priority_detail")

    store = Store(spark, store_dir)
    first_batch = [
        make_incident_task("a", "1", "2025-01-01", name="loses the tie"),
        make_incident_task("b", "1", "2025-01-01", name="one", priority='P0 "now"'),
        make_incident_task("c", "2", "1960-01-01", name="two"),
    ]
    assert run_merge(first_batch, "2025-02-01") == [
        ("|1", "one", 'P0 "now"'),
        ("|2", "two", None),
    ]
    second_batch = [
        make_incident_task("b", "1", "2025-02-02", name="replaced whole"),
        make_incident_task("c", "2", "2025-02-01", name="not after the mark"),
    ]
    assert run_merge(second_batch, "2025-03-01") == [
        ("|1", "replaced whole", None),
        ("|2", "two", None),
    ]
    assert "source_row_id" not in store.read("ims_Incident").columns

    version = store.version
    run_merge(second_batch, "2025-04-01")
    assert store.version == version


def test_target_missing_from_export_is_created_from_all_rows(spark, tmp_path):
    write_rows(
        tmp_path / "tms_tasks.parquet",
        "tms_tasks",
        [make_incident_task("a", "1", "1960-01-01")],
    )
    assert rows(transforms.tasks_to_incidents(spark, str(tmp_path)), "id") == [("|1",)]


def test_flattened_columns_are_independent_of_file_count(spark, tiny, tmp_path):
    def build_deployments(num_files: int):
        store_path = str(tmp_path / str(num_files))
        with Store(spark, store_path, tiny).commit() as commit:
            commit.replace(
                "cicd_Deployment",
                commit.store["cicd_Deployment"].repartition(num_files),
            )
        transforms.builds_to_deployments(spark, store_path)
        return Store(spark, store_path).read("cicd_Deployment")

    few_files_df = build_deployments(2)
    many_files_df = build_deployments(40)
    assert_same_rows(few_files_df, many_files_df)
    assert many_files_df.filter("NOT status_category <=> status.category").isEmpty()


def test_rerun_with_store_as_input_is_idempotent(spark, tiny, store_dir):
    first_run_df = transforms.builds_to_deployments(spark, tiny, store_dir)
    assert_same_rows(transforms.builds_to_deployments(spark, store_dir), first_run_df)


def test_interrupted_full_refresh_rolls_back_without_orphaned_files(
    spark, tiny, store_dir
):
    def get_refresh_timestamps() -> set:
        return set(
            rows(Store(spark, store_dir).read("cicd_Deployment"), "refreshed_at")
        )

    transforms.transforms_full_refresh(spark, tiny, store_dir, at("2025-07-01"))
    with stopped_at(Commit, "replace", lambda table, _: table == "ims_Incident"):
        transforms.transforms_full_refresh(spark, tiny, store_dir, at("2025-07-02"))
    assert get_refresh_timestamps() == {(at("2025-07-01"),)}
    assert Store(spark, store_dir).unused_folders() == []
    transforms.transforms_full_refresh(spark, tiny, store_dir, at("2025-07-03"))
    assert get_refresh_timestamps() == {(at("2025-07-03"),)}
