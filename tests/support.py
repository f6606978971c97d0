"""Test helpers for building small exports and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shiptally.sources import Commit
from shiptally.sources.layout import SCHEMAS, to_ddl

START = datetime(2025, 7, 1, tzinfo=timezone.utc)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def enum(category: str | None, detail: str | None = None) -> dict:
    return {"category": category, "detail": detail}


def links(model: str, **targets: list[str | None]) -> list[dict]:
    """Build link rows for a model. Each keyword is a `from_id` mapped to its `to_id` values."""
    return [
        {"model": model, "from_id": a, "to_id": b}
        for a, ids in targets.items()
        for b in ids
    ]


def make_post(
    post_id: int, endpoint: str, minute: int | None = None, **variables
) -> dict:
    """Build a post received `minute` minutes after START. `minute` defaults to `post_id`."""
    received_at = START + timedelta(minutes=post_id if minute is None else minute)
    body = json.dumps(variables)
    return {
        "post_id": post_id,
        "received_at": received_at,
        "endpoint": endpoint,
        "body": body,
    }


def line(line_id: int, run: int, stream: str, emitted_at: int = 0, **data) -> dict:
    """Build a row holding a RECORD message emitted by a connector in run number `run`."""
    record = {"stream": stream, "data": data, "emitted_at": emitted_at}
    return {
        "line_id": line_id,
        "origin": stream.split("__")[0],
        "run_started_at": START + timedelta(days=run),
        "line": json.dumps({"type": "RECORD", "record": record}),
    }


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table])))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write table rows to Parquet. Omitted columns get a default if non-nullable, else null."""
    filled = [
        {"uid": row.get("id"), "refreshed_at": at("2025-06-01")} | row for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled, arrow_schema(table)), path)


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        write_rows(export_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(export_dir)


def read_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with timestamps in UTC."""
    return _sorted_rows((frame.selectExpr(*columns) if columns else frame).toArrow())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_close(rows(actual), rows(expected))


def assert_matches_sql(frame: DataFrame, sql: str, export_dir: str) -> int:
    """Assert that schema and rows match a DuckDB query over an export; return the row count."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(export_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        expected = connection.sql(sql).to_arrow_table()
    assert (
        frame.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    _assert_close(rows(frame), _sorted_rows(expected))
    return expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> list:
        comparable = [str(v) if isinstance(v, (dict, list)) else v for v in row]
        floats_last = sorted(zip(is_float, comparable), key=lambda pair: pair[0])
        return [(value is not None, value) for _, value in floats_last]

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    columns = [map(normalize, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=sort_key)


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for left, right in zip(actual, expected):
        assert all(map(is_close, left, right)), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def count_shuffled_rows(frame: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles that include `column`."""

    def is_matching_exchange(node) -> bool:
        return node.nodeName() == "Exchange" and column in node.schema().catalogString()

    return _sum_plan_metric(frame, "shuffleRecordsWritten", is_matching_exchange)


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a DataFrame and count the rows scanned from Parquet files."""
    return _sum_plan_metric(
        frame, "numOutputRows", lambda node: node.nodeName().startswith("Scan parquet")
    )


@contextmanager
def scans_by_table() -> Iterator[Counter]:
    """Count the rows scanned to produce each store table written inside the `with` block."""
    counts, original_write = Counter(), Commit._write

    def counting_write(commit, table, frame, *args):
        counts[table] += count_scanned_rows(frame)
        return original_write(commit, table, frame, *args)

    with patch.object(Commit, "_write", counting_write):
        yield counts


def _sum_plan_metric(
    frame: DataFrame, metric: str, predicate: Callable[..., bool]
) -> int:
    def sum_subtree(node) -> int:
        if "QueryStage" in node.nodeName():
            return sum_subtree(node.plan())
        children = (node.children().apply(n) for n in range(node.children().size()))
        node_value = node.metrics().apply(metric).value() if predicate(node) else 0
        return node_value + sum(map(sum_subtree, children))

    execution = frame.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    return sum_subtree(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner, method: str, when: Callable[..., bool] = lambda *_: True):
    """Patch a method to raise on matching arguments and assert the block fails with that error."""
    original = getattr(owner, method)

    def failing_method(self, *args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(self, *args, **kwargs)

    with patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
