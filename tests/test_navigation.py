import pytest

from shiptally.plans import maintenance, navigation
from shiptally.plans.navigation.catalog_reads import read_nested
from shiptally.sources import Export
from tests.support import at, links, rows, write_export


@pytest.fixture(scope="module")
def family(spark, tmp_path_factory) -> str:
    tables = {
        "entities": [
            {"model": "tms_Project", "id": "shop", "name": "Shop"},
            {"model": "tms_Epic", "id": "e", "parent_id": "shop"},
        ],
        "tms_tasks": [
            {"id": "a", "parent_id": "a", "epic_id": "e", "sprint_id": "e"},
            {"id": "b", "parent_id": "a"},
            {"id": "c", "parent_id": "b"},
        ],
        "entity_links": links("tms_TaskDependency", a=["b", "c"], b=["a"]),
    }
    return write_export(tmp_path_factory.mktemp("family"), tables)


def test_read_nested_resolves_parents_children_and_counts_at_any_depth(spark, family):
    children = "tms_Task_by_parent"
    deps = "tms_TaskDependency_by_dependent_task"
    paths = [
        "epic.project",
        "sprint",
        f"{children}.{children}.count",
        f"{deps}.fulfilling_task",
    ]
    paths += [f"{deps}.count", "tms_TaskDependency_by_fulfilling_task.count"]
    (task,) = read_nested(
        Export(spark, family), "tms_Task", *paths, where="id = 'a'"
    ).collect()
    assert (task.epic.project.name, task.sprint) == ("Shop", None)
    assert [(c.id, c[f"{children}_count"]) for c in task[children]] == [
        ("a", 2),
        ("b", 1),
    ]
    assert [link.fulfilling_task.id for link in task[deps]] == ["b", "c"]
    assert (
        task[f"{deps}_count"],
        task.tms_TaskDependency_by_fulfilling_task_count,
    ) == (2, 1)
    with pytest.raises(ValueError, match="no relation 'owner'"):
        read_nested(Export(spark, family), "tms_Task", "epic.owner")


def test_self_reference_is_parent_and_child_and_foreign_keys_count_separately(
    spark, family, store_dir
):
    def get_task_a_relations(data_dir: str) -> list[tuple]:
        result = navigation.nested_reads_by_catalog(spark, data_dir).filter("id = 'a'")
        return rows(result, "parents.id", "children.column_name", "children.row_count")

    assert get_task_a_relations(family) == [
        (["e", "a"], ["parent_id", "from_id", "to_id"], [2, 2, 1])
    ]
    maintenance.load_model_store(spark, family, store_dir)
    columns = ["parent_id", "dependent_task_id", "fulfilling_task_id"]
    assert get_task_a_relations(store_dir) == [(["e", "a"], columns, [2, 2, 1])]


def test_task_commit_activity_counts_commit_once_per_exact_task_key_match(
    spark, export
):
    messages = [
        "CORE-1: fix CORE-1 and CORE-12",
        "see XCORE-1, core-1",
        None,
        "(CORE-1)",
    ]
    commits = [
        {"id": str(day), "message": message, "created_at": at(f"2025-01-0{day}")}
        for day, message in enumerate(messages, 1)
    ]
    data_dir = export(
        vcs_commits=commits, tms_tasks=[{"id": "CORE-1"}, {"id": "CORE-2"}]
    )
    expected = [("CORE-1", 2, at("2025-01-01"), at("2025-01-04"))]
    assert rows(navigation.task_commit_activity(spark, data_dir)) == expected
