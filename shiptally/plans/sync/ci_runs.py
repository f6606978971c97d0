"""CI service streams and their conversions to builds, pipelines and build-commit associations."""

from shiptally.functions.json import enum
from shiptally.operators.fanout import FanOut
from shiptally.plans.sync.catalog import Field, dedup_by_id_stream, string_fields
from shiptally.plans.sync.code_host import (
    HAS_REPOSITORY_SQL,
    REPOSITORY_PATH,
    REPOSITORY_NAME_PARTS,
)
from shiptally.plans.sync.conversion import Conversion, build_case_sql
from shiptally.plans.sync.lookups import build_latest_lookup

_COMMON_FIELDS = string_fields("repository") | {
    "id": Field("id", "bigint"),
    "updated_at": Field("updated_at", "timestamp"),
}

WORKFLOWS = dedup_by_id_stream(
    "workflows", _COMMON_FIELDS | string_fields("name"), "updated_at"
)
RUNS = dedup_by_id_stream(
    "workflow_runs",
    _COMMON_FIELDS
    | string_fields("head_sha", "status", "conclusion")
    | {
        "workflow_id": Field("workflow_id", "bigint"),
        "number": Field("run_number", "int"),
        "run_attempt": Field("run_attempt", "int"),
        "created_at": Field("created_at", "timestamp"),
        "started_at": Field("run_started_at", "timestamp"),
    },
    "updated_at",
)

# Maps a run's `conclusion` (if completed) or `status` (otherwise) to a status category.
STATUS_CATEGORIES = {
    "success": "Success",
    "failure": "Failed",
    "timed_out": "Failed",
    "cancelled": "Canceled",
    "queued": "Queued",
    "in_progress": "Running",
}


def _build_run_conversion() -> Conversion:
    fanout = FanOut(
        "connection", when=f"({HAS_REPOSITORY_SQL} AND workflow_id IS NOT NULL)"
    )
    build_id = fanout.put(
        "cicd_Build",
        fanout.key(
            "cicd_Build", "source", "organization", "string(workflow_id)", "string(id)"
        ),
        number="number",
        run_attempt="run_attempt",
        status=enum("status_category", "status_detail"),
        created_at="created_at",
        started_at="started_at",
        ended_at="ended_at",
    )
    commit_fanout = fanout.only_if("head_sha IS NOT NULL")
    commit_id = commit_fanout.stub("vcs_Commit", *REPOSITORY_PATH, "head_sha")
    commit_fanout.link("cicd_BuildCommitAssociation", build_id, commit_id)
    workflow_lookup = build_latest_lookup(
        WORKFLOWS, "workflow_id", "id", workflow_name="name"
    )
    derived_columns = {
        "status_detail": "IF(status = 'completed', conclusion, status)",
        "status_category": build_case_sql(
            "status_detail", STATUS_CATEGORIES, "Unknown"
        ),
        "ended_at": "IF(status = 'completed', updated_at, NULL)",
    }
    return Conversion(
        "builds",
        RUNS,
        fanout,
        build_id,
        REPOSITORY_NAME_PARTS,
        [workflow_lookup],
        derived_columns,
    )


def _build_workflow_conversion() -> Conversion:
    fanout = FanOut("connection", when=HAS_REPOSITORY_SQL)
    key = fanout.key("cicd_Pipeline", "source", "organization", "string(id)")
    pipeline_id = fanout.put("cicd_Pipeline", key, name="name")
    return Conversion(
        "workflows", WORKFLOWS, fanout, pipeline_id, REPOSITORY_NAME_PARTS
    )


BUILD_CONVERSION = _build_run_conversion()
CONVERSIONS = (BUILD_CONVERSION, _build_workflow_conversion())
