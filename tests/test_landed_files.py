import json

from shiptally.plans.sync.catalog import Field, SyncMode, StreamKind
from shiptally.plans.sync.modes import QUARANTINE_TABLE, read_stream, read_saved_cursors
from shiptally.sources import Commit, Store
from shiptally.streaming import landed, sync_landed_files
from tests.support import at, line, rows, stopped_at

FIELDS = {
    "id": Field("id", "bigint"),
    "version": Field("version"),
    "share": Field("share", "double"),
}
KINDS = [
    StreamKind("jobs", SyncMode.APPEND_DEDUP, FIELDS, key=("id",), cursor="version"),
    StreamKind("rollouts", SyncMode.APPEND, FIELDS, cursor="share"),
]


def make_output_line(stream_kind: str, **data) -> str:
    return line(0, 0, f"c__ci__{stream_kind}", **data)["line"]


def write_landed_file(landing_dir, day: int, *lines: str) -> None:
    run_dir = (
        landing_dir / "origin=a%2Fb+c" / f"run_started_at=2025-07-0{day}T00%3A00%3A00Z"
    )
    run_dir.mkdir(parents=True)
    (run_dir / "output.jsonl").write_text("".join(f"{text}\n" for text in lines))


def test_string_and_numeric_cursors_resume_and_handle_late_arriving_run(
    spark, tmp_path, store_dir
):
    landing_dir = tmp_path / "landing"
    write_landed_file(
        landing_dir,
        1,
        make_output_line("jobs", id=1, version="a"),
        make_output_line("rollouts", share=0.5),
    )
    sync_landed_files(spark, str(landing_dir), store_dir, KINDS)
    # The emoji sorts after U+FFFD by code point, but would sort before it in UTF-16.
    versions = enumerate(["Z", "b", "😀"], 1)
    rollout_lines = (make_output_line("rollouts", share=share) for share in (0.25, 2))
    write_landed_file(
        landing_dir,
        3,
        "",
        *(make_output_line("jobs", id=n, version=v) for n, v in versions),
        *rollout_lines,
    )
    with stopped_at(Commit, "mark"):
        sync_landed_files(spark, str(landing_dir), store_dir, KINDS)
    sync_landed_files(spark, str(landing_dir), store_dir, KINDS)
    jobs = read_stream(Store(spark, store_dir), "c__ci__jobs")
    assert rows(jobs, "id", "version") == [(1, "a"), (2, "b"), (3, "😀")]

    write_landed_file(landing_dir, 2, make_output_line("jobs", id=4, version="�"))
    synced_df = sync_landed_files(spark, str(landing_dir), store_dir, KINDS)
    positions = [(1, 1), (1, 2), (2, 1), (3, 4), (3, 6)]
    expected = [
        ("a/b+c", at(f"2025-07-0{day}"), line_number) for day, line_number in positions
    ]
    assert rows(synced_df, "origin", "run_started_at", "line_number") == expected
    store = Store(spark, store_dir)
    assert rows(read_saved_cursors(store), "number", "text") == [
        (2.0, None),
        (None, "😀"),
    ]
    quarantined = rows(
        store.read(QUARANTINE_TABLE),
        "right(line_id.file, 12)",
        "line_id.line_number",
        "reason",
    )
    assert quarantined == [("output.jsonl", 1, "corrupt")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, store_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines = [
        make_output_line("jobs", id=number, version="v") for number in range(1, 301)
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "loose.jsonl").write_text(
        "\r\n".join([*lines, json.dumps({"type": "LOG"})])
    )
    sync_landed_files(session, str(tmp_path / "landing"), store_dir, KINDS)
    jobs = read_stream(Store(spark, store_dir), "c__ci__jobs")
    assert rows(jobs, "id", "line_id.line_number") == [(n, n) for n in range(1, 301)]


def test_batch_partition_count_depends_on_size_not_file_count(
    spark, tmp_path, store_dir, monkeypatch
):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    partition_counts = []
    original = landed.numbered
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    landing_dir.mkdir()
    for number in range(100):
        (landing_dir / f"{number}.jsonl").write_text(
            make_output_line("rollouts", share=1)
        )

    def record_partition_count(lines):
        partition_counts.append(lines.rdd.getNumPartitions())
        return original(lines)

    monkeypatch.setattr(landed, "numbered", record_partition_count)
    sync_landed_files(session, str(landing_dir), store_dir, KINDS)
    assert rows(Store(spark, store_dir).read("sync_runs"), "sum(records)") == [(100,)]
    assert partition_counts == [2]
