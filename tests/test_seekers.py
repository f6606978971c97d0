"""Tests that a lookup change reads only the buckets containing the affected records."""

from shiptally.plans.sync import tracker
from shiptally.plans.sync.conversion import sync_and_convert
from shiptally.plans.sync.seekers import ReverseLookupIndex
from shiptally.sources import Export, Store
from shiptally.sources.tables import Table
from tests.support import line, rows
from tests.test_sync import june_timestamp

NUM_BUCKETS = 16


def test_status_change_reads_only_buckets_of_affected_issues(
    spark, export, store_dir, monkeypatch
):
    def make_issue(line_id: int, run: int, number: int, status: str | None) -> dict:
        fields = {"status": status, "updated": june_timestamp(run)}
        stream = "c__Jira__issues"
        return line(
            line_id, run, stream, id=str(number), key=f"K{number}", fields=fields
        )

    def make_statuses(first_id: int, run: int, review_category: str) -> list[dict]:
        stream = "c__Jira__workflow_statuses"
        statuses = enumerate([("Open", "Todo"), ("Review", review_category)], first_id)
        return [
            line(n, run, stream, name=name, category=category)
            for n, (name, category) in statuses
        ]

    def sync_lines(*new_lines: dict) -> None:
        lines.extend(new_lines)
        lines_df = Export(spark, export(connector_lines=lines)).table("connector_lines")
        sync_and_convert(store, lines_df, [tracker.TASK_CONVERSION])

    def spy_lookup(*args):
        df = original_lookup(*args)
        buckets_read.update(
            file.split("/")[-2] for file in df.inputFiles() if "_bucket" in file
        )
        return df

    lines = []
    buckets_read = set()
    store = Store(spark, store_dir)
    original_lookup = ReverseLookupIndex.of
    monkeypatch.setattr(
        Table, "buckets_needed", lambda t: NUM_BUCKETS if "unit" in t.columns else 1
    )
    monkeypatch.setattr(ReverseLookupIndex, "of", spy_lookup)
    index_table = ReverseLookupIndex(
        store, tracker.TASK_CONVERSION.table, tracker.TASK_CONVERSION.lookups
    ).table

    issues = [make_issue(n, 1, n, "Review" if n < 2 else "Open") for n in range(80)]
    sync_lines(
        *issues, make_issue(80, 1, 80, None), *make_statuses(90, 1, "InProgress")
    )
    assert not store.has_written(index_table)
    sync_lines(make_issue(100, 2, 7, "Review"))
    num_entries = store.read(index_table).count()
    sync_lines(
        make_issue(110, 3, 8, "Review"),
        make_issue(111, 3, 0, "Open"),
        make_issue(112, 3, 9, "Open"),
    )
    assert store.read(index_table).count() == num_entries + 2

    sync_lines(*make_statuses(120, 4, "Done"))
    assert store.mark(tracker.TASK_CONVERSION.mark)["records"] == 3
    assert 0 < len(buckets_read) <= 4
    done_tasks = store["tms_Task"].filter("status.category = 'Done'")
    assert rows(done_tasks, "id") == [("Jira|K1",), ("Jira|K7",), ("Jira|K8",)]
    assert store["tms_Task"].filter("status.category = 'Todo'").count() == 77
