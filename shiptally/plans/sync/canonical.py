"""Streams and conversions for the `canonical` source, whose records already use canonical ids.

These connectors generate the ids themselves, e.g. when reading from another store or a warehouse.
They provide data that other sources lack: pull request authors and reviews, releases, boards,
deployments and build steps. A row that is only referenced becomes a stub containing just its id.
"""

from dataclasses import replace

from shiptally.functions import json
from shiptally.functions.json import enum
from shiptally.model import MODELS
from shiptally.operators.fanout import FanOut
from shiptally.plans.sync.catalog import (
    Field,
    SyncMode,
    StreamKind,
    dedup_by_id_stream,
    string_fields,
)
from shiptally.plans.sync.conversion import Conversion, build_category_enum

# Recognized categories for the `state` and `environment` fields.
STATES = ("Success", "Failed", "Canceled", "Running", "Queued", "RolledBack", "Unknown")
ENVIRONMENTS = ("Dev", "QA", "Staging", "Prod")


def _timestamp_fields(*names: str) -> dict[str, Field]:
    return {name: Field(name, "timestamp") for name in names}


PULL_REQUESTS = dedup_by_id_stream(
    "canonical__pull_requests",
    string_fields(
        "id", "uid", "repository_id", "title", "state.category", "state.detail"
    )
    | string_fields("diff_stats", "author_id", "merge_commit_id")
    | _timestamp_fields("created_at", "updated_at", "merged_at")
    | {"number": Field("number", "int")},
    "updated_at",
)
REVIEWS = StreamKind(
    "canonical__reviews",
    SyncMode.APPEND_DEDUP,
    string_fields("pull_request_id", "uid", "reviewer_id", "state_category")
    | _timestamp_fields("submitted_at"),
    key=("pull_request_id", "uid"),
    cursor="submitted_at",
)
VERSIONS = StreamKind(
    "canonical__project_versions",
    SyncMode.OVERWRITE,
    string_fields("id", "source_name", "uid", "name", "description")
    | _timestamp_fields("started_at", "released_at"),
)
BOARDS = StreamKind(
    "canonical__boards",
    SyncMode.OVERWRITE,
    string_fields("id", "source_name", "uid", "name"),
)
ISSUES = dedup_by_id_stream(
    "canonical__issues",
    string_fields(
        "id", "source_name", "uid", "name", "status.category", "status.detail"
    )
    | _timestamp_fields("created_at", "updated_at")
    | {"release_ids": Field("release_ids", "json")},
    "updated_at",
)
BOARD_ISSUES = dedup_by_id_stream(
    "canonical__board_issues",
    string_fields("id", "board_id") | _timestamp_fields("updated_at"),
    "updated_at",
)
DEPLOYMENTS = StreamKind(
    "canonical__deployments",
    SyncMode.OVERWRITE,
    string_fields(
        "id", "source_name", "uid", "application_id", "build_id", "state", "environment"
    )
    | _timestamp_fields("started_at", "ended_at"),
)
STEPS = StreamKind(
    "canonical__pipeline_steps",
    SyncMode.OVERWRITE,
    string_fields("build_id", "uid", "name", "state"),
)


def _build_conversion(
    kind: StreamKind, model: str, key: dict[str, str], **values: str
) -> Conversion:
    """Build a conversion that upserts a row by `key` and creates stubs for its foreign keys.

    In addition to `values`, stream fields are mapped to model columns of the same name.
    """
    fanout = FanOut(
        "connection", when=" AND ".join(f"{sql} IS NOT NULL" for sql in key.values())
    )
    matching_fields = {
        name: name
        for name in kind.fields
        if name in MODELS[model].columns.keys() - {"id"}
    }
    values = {
        column: sql
        for column, sql in (matching_fields | values).items()
        if column not in key
    }
    for column, sql in (key | values).items():
        if parent_model := MODELS[model].references.get(column):
            fanout.only_if(f"{sql} IS NOT NULL").touch(parent_model, id=sql)
    return Conversion(kind.name, kind, fanout, fanout.put(model, key, **values))


def _spelled(column: str, categories: tuple[str, ...]) -> str:
    return f"IF({column} IS NULL, NULL, {build_category_enum(column, *categories)})"


def _build_task_conversion() -> Conversion:
    release_fanout = FanOut("connection")
    release_fanout.link(
        "tms_TaskReleaseRelationship",
        "id",
        release_fanout.touch("tms_Release", id="item"),
    )
    conversion = _build_conversion(
        ISSUES,
        "tms_Task",
        _ID_KEY,
        status=enum("category", "detail"),
        **_SOURCE_MAPPING,
    )
    return replace(
        conversion,
        lists={json.as_string_array("try_parse_json(release_ids)"): release_fanout},
    )


def _build_step_conversion() -> Conversion:
    """Build the step conversion. Ids can collide across builds if a uid contains the separator."""
    key = {"build_id": "build_id", "uid": "uid"}
    conversion = _build_conversion(
        STEPS, "cicd_BuildStep", key, status=_spelled("state", STATES)
    )
    return replace(conversion, precedence=["build_id"])


_ID_KEY = {"id": "id"}
_SOURCE_MAPPING = {"source": "source_name"}

PULL_REQUEST_CONVERSIONS = (
    _build_conversion(
        PULL_REQUESTS, "vcs_PullRequest", _ID_KEY, state=enum("category", "detail")
    ),
    _build_conversion(
        REVIEWS,
        "vcs_PullRequestReview",
        {"pull_request_id": "pull_request_id", "uid": "uid"},
        state=enum("state_category"),
    ),
)
RELEASE_CONVERSIONS = (
    _build_conversion(VERSIONS, "tms_Release", _ID_KEY, **_SOURCE_MAPPING),
    _build_conversion(BOARDS, "tms_TaskBoard", _ID_KEY, **_SOURCE_MAPPING),
    _build_task_conversion(),
    _build_conversion(
        BOARD_ISSUES,
        "tms_TaskBoardRelationship",
        {"task_id": "id", "board_id": "board_id"},
    ),
)
DEPLOYMENT_CONVERSIONS = (
    _build_conversion(
        DEPLOYMENTS,
        "cicd_Deployment",
        _ID_KEY,
        status=_spelled("state", STATES),
        env=_spelled("environment", ENVIRONMENTS),
        **_SOURCE_MAPPING,
    ),
    _build_step_conversion(),
)
CONVERSIONS = (*PULL_REQUEST_CONVERSIONS, *RELEASE_CONVERSIONS, *DEPLOYMENT_CONVERSIONS)
