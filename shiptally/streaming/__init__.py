"""Structured Streaming jobs. Results are unaffected by micro-batch boundaries or duplicate input.

The `stream_*` functions process the available data in an exported feed and stop. To run a job
continuously, pass its `StreamJob` and live streams to `runner.start`.
"""

from shiptally.streaming.events import (
    stream_build_time_weekly,
    stream_commit_to_production,
)
from shiptally.streaming.landed import sync_landed_files
from shiptally.streaming.overdue import stream_overdue_tasks
from shiptally.streaming.tables import (
    stream_ingest_builds,
    stream_ingest_with_deletes,
    stream_sync_pull_requests,
    stream_task_stages,
)
from shiptally.streaming.task_days import stream_close_task_days

__all__ = [
    "stream_build_time_weekly",
    "stream_close_task_days",
    "stream_commit_to_production",
    "stream_ingest_builds",
    "stream_ingest_with_deletes",
    "stream_overdue_tasks",
    "stream_sync_pull_requests",
    "stream_task_stages",
    "sync_landed_files",
]
