"""Test how often a sync scans its input. All lines, including corrupt ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from shiptally.plans.sync.catalog import LABELS, PULL_REQUESTS, REPOSITORIES
from shiptally.plans.sync.modes import (
    QUARANTINE_TABLE,
    RUN_LOG_TABLE,
    get_checkpoint_key,
    materialize_records,
    sync_streams,
)
from shiptally.sources import Export, Store
from shiptally.sources.scratch import OPEN_FILES_SETTING
from tests.support import line, rows, scans_by_table

NUM_LINES = 200


def label(line_id: int, run: int) -> dict:
    return line(line_id, run, "a__hub__labels", id=line_id, name="bug")


def make_pull_request_line(
    line_id: int, run: int, pull_request_id: int | None, day: int
) -> dict:
    updated_at = f"2025-06-{day:02}T00:00:00Z"
    return line(
        line_id, run, "a__hub__pull_requests", id=pull_request_id, updated_at=updated_at
    )


def run_counts(store: Store) -> list[tuple]:
    """Return (kind, record count, accepted count) per run, ordered by kind and start time."""
    run_log = rows(
        store.read(RUN_LOG_TABLE), "kind", "run_started_at", "records", "accepted"
    )
    return [(kind, *counts) for kind, _, *counts in run_log]


@pytest.fixture
def store(spark, store_dir) -> Store:
    return Store(spark, store_dir)


@pytest.fixture
def feed(spark, export):
    return lambda *lines: Export(spark, export(sync_lines=lines)).table("sync_lines")


def test_input_is_scanned_once_for_records_and_checkpoint(spark, store, feed):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_reads(line_id):
        rows_read.add(1)
        return line_id

    lines_df = feed(
        label(7, 0), label(3, 1), label(9, 1) | {"line": '{"type": "STATE"}'}
    )
    sync_streams(
        store, lines_df.withColumn("line_id", count_reads("line_id")), [LABELS]
    )
    assert store.mark(get_checkpoint_key(LABELS)) == 9
    assert rows_read.value == 3


def test_snapshot_run_log_scans_one_row_per_run(store, feed):
    with scans_by_table() as rows_scanned:
        sync_streams(
            store, feed(*(label(n, n % 2) for n in range(NUM_LINES))), [LABELS]
        )
    assert run_counts(store) == [("labels", NUM_LINES / 2, NUM_LINES / 2)] * 2
    assert rows_scanned[RUN_LOG_TABLE] == 2


@pytest.mark.parametrize("condition", ["line_id < 0", "false"])
def test_empty_input_does_not_set_checkpoint(store, feed, condition):
    sync_streams(store, feed(label(1, 0)).filter(condition).repartition(2), [LABELS])
    assert store.mark(get_checkpoint_key(LABELS)) is None
    assert (
        run_counts(store)
        == rows(store.read(LABELS.table))
        == rows(store.read(QUARANTINE_TABLE))
        == []
    )


def test_run_counts_with_nulls_duplicates_and_late_run(store, feed):
    kinds = [LABELS, PULL_REQUESTS, REPOSITORIES]
    lines = [
        *[label(1, 0)] * 2,
        label(2, 0) | {"run_started_at": None},
        label(3, 0) | {"line": None},
        line(4, 0, "a__hub__repositories", id=None),
        *[make_pull_request_line(5, 1, 1, day=10)] * 2,
        make_pull_request_line(6, 1, None, day=11),
        make_pull_request_line(7, 1, 2, day=5),
        make_pull_request_line(8, 2, 1, day=10),
        make_pull_request_line(9, 2, 1, day=12) | {"origin": None},
    ]
    sync_streams(store, feed(*lines), kinds)
    label_counts = [("labels", 1, 0), ("labels", 2, 2)]
    repository_counts = [("repositories", 1, 0)]
    pull_request_counts = [("pull_requests", 4, 3), ("pull_requests", 2, 1)]
    assert run_counts(store) == label_counts + pull_request_counts + repository_counts

    late_lines = [
        make_pull_request_line(10, 0, 3, day=7),
        make_pull_request_line(11, 1, 4, day=8),
        make_pull_request_line(12, 1, 5, day=6),
    ]
    sync_streams(store, feed(*lines, *late_lines), kinds)
    pull_request_counts = [
        ("pull_requests", 1, 1),
        ("pull_requests", 6, 3),
        ("pull_requests", 2, 1),
    ]
    assert run_counts(store) == label_counts + pull_request_counts + repository_counts
    quarantined = rows(store.read(QUARANTINE_TABLE), "line_id", "reason")
    assert quarantined == [(3, "corrupt"), (4, "no_key"), (6, "no_key")]
    assert store.mark(get_checkpoint_key(LABELS)) == 12


def test_each_table_scans_only_its_own_lines_when_streams_are_interleaved(store, feed):
    lines = [label(n, 0) for n in range(NUM_LINES)]
    lines[50], lines[150] = make_pull_request_line(
        50, 0, 1, day=1
    ), make_pull_request_line(150, 1, 1, day=2)
    lines[100]["line"] = "{"
    with scans_by_table() as rows_scanned:
        sync_streams(store, feed(*lines), [LABELS, PULL_REQUESTS])
    num_runs = store.read(RUN_LOG_TABLE).count()
    assert rows_scanned["accepted_pull_requests"] <= 2 + num_runs
    assert rows_scanned[RUN_LOG_TABLE] <= 2 + 2 * num_runs
    assert rows_scanned[QUARANTINE_TABLE] == 1
    assert rows(store.read(PULL_REQUESTS.table), "line_id") == [(150,)]
    assert store.read(LABELS.table).count() == NUM_LINES - 3


def test_materialize_records_avoids_sort_and_per_unknown_kind_partitions(spark, feed):
    unknown_kind_lines = (line(n, 0, f"a__hub__kind/{n}", id=n) for n in range(2, 6))
    lines_df = feed(
        label(0, 0), label(1, 0) | {"line": None}, *unknown_kind_lines, label(6, 0)
    )
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    parsed_df = materialize_records(lines_df, [LABELS])
    assert len({Path(file).parent for file in parsed_df.inputFiles()}) == 3
    assert spark.conf.get(OPEN_FILES_SETTING) == original_setting
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
