"""Tests for the command-line interface. The conversation and URLs are synthetic."""

from datetime import UTC, datetime

import pytest

from shiptally.llm import __main__ as command_line
from tests.llm.support import collect_by_id, make_df

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """`run(job, table=(rows, schema))` runs the CLI on the given tables and returns its output."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def run_job(job: str, **tables):
        for name, table in tables.items():
            make_df(spark, *table).write.parquet(str(tmp_path / f"{name}.parquet"))
        command_line.main([job, str(tmp_path), str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_writes_conversations_as_transcripts(run):
    turns = [
        (7, 0, "assistant", "hi")
    ], "conv_id long, turn long, role string, text string"
    result_df = run("chat_transcripts", conversations=turns)
    assert collect_by_id(result_df, "text", "loss_spans") == {
        7: ("<|im_start|>assistant\nhi<|im_end|>\n", [{"start": 22, "end": 24}])
    }


def test_writes_capture_verdicts_as_of_fetch_time(run):
    captures = [(1, "https://a.example/x", JANUARY), (2, "https://a.example/x", MARCH)]
    entry_schema = "list_name string, pattern string, action string"
    result_df = run(
        "capture_verdicts",
        captures=(captures, "page_id long, url string, fetched_at timestamp"),
        list_entries=(
            [("spam", "a.example", "block", FEBRUARY, None)],
            f"{entry_schema}, listed_at timestamp, expires_at timestamp",
        ),
    )
    assert collect_by_id(result_df, "kept", "list_name") == {
        1: (True, None),
        2: (False, "spam"),
    }
