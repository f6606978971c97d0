"""Tests that jobs match their reference SQL on sample, corrupted and empty exports."""

import json
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from shiptally.cli import jobs
from shiptally.sources.layout import SCHEMAS
from shiptally.statements import SQL_FILES, load_statement
from tests.support import assert_matches_sql, read_rows, write_export

JOBS = jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & SQL_FILES.keys())

# Non-nullable columns, and the columns that uniquely identify a table's rows.
REQUIRED_COLUMNS = ["uid", "refreshed_at", "received_at", "endpoint", "run_started_at"]
KEY_COLUMNS = {
    "entities": ["id", "model"],
    "entity_links": ["model", "from_id", "to_id"],
    "sync_repository_owners": ["record_id", "stream"],
}
JSON_COLUMNS = [
    "body",
    "line",
    "attributes",
    "diff_stats",
    "result_stats",
    "device_info",
]


def corrupt_json(value, rng: random.Random):
    if rng.random() < 0.02:
        return rng.choice([None, "", "7", 7, 2.5, -2.5, True, 2**31, 'a"\\\x1f é'])
    if isinstance(value, dict):
        return {
            k: corrupt_json(v, rng) for k, v in value.items() if rng.random() > 0.01
        }
    return (
        [corrupt_json(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def damaged(value, rng: random.Random):
    if rng.random() < 0.08:
        return "" if isinstance(value, str) and rng.random() < 0.3 else None
    if isinstance(value, dict):
        return {field: damaged(item, rng) for field, item in value.items()}
    return [damaged(item, rng) for item in value] if isinstance(value, list) else value


def corrupt_table(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows deliberately corrupted with nulls at any depth, ties and mistyped JSON."""
    key_columns = KEY_COLUMNS.get(table, list(SCHEMAS[table])[:1])
    non_null_columns = (
        [*REQUIRED_COLUMNS, "origin"] if table.endswith("_lines") else REQUIRED_COLUMNS
    )
    skipped_columns = {"model"} if table == "entity_links" else set(key_columns)
    rows_by_key = {}
    for row in map(dict, rows):
        same_model_rows = [
            other for other in rows if other.get("model") == row.get("model")
        ]
        for column in sorted(row.keys() - skipped_columns):
            if rng.random() < 0.1:
                row[column] = rng.choice(same_model_rows[:5])[column]
            if column in JSON_COLUMNS and (row[column] or "").endswith("}"):
                try:
                    row[column] = json.dumps(corrupt_json(json.loads(row[column]), rng))
                except ValueError:
                    continue
            elif column not in non_null_columns and row[column] is not None:
                row[column] = damaged(row[column], rng)
        if "model" in row and rng.random() < 0.02:
            row["model"] = rng.choice([row["model"].lower(), "", "cicd_Build"])
        rows_by_key[tuple(row[column] for column in key_columns)] = row
    unique_rows = list(rows_by_key.values())
    duplicates = (
        rng.sample(unique_rows, len(unique_rows) // 10)
        if table.endswith(("_posts", "_events"))
        else []
    )
    return rng.sample(unique_rows + duplicates, len(unique_rows + duplicates))


@pytest.fixture(scope="module")
def scrambled(spark, sample, tmp_path_factory) -> str:
    rng = random.Random(7)
    tables = {
        table: corrupt_table(table, read_rows(sample, table), rng) for table in SCHEMAS
    }
    return write_export(tmp_path_factory.mktemp("scrambled"), tables)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(name: str, export_dir: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark.newSession(), export_dir), load_statement(name), export_dir
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "scrambled", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0 or data == "empty"
