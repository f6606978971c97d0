"""Issue tracker streams and their conversions to tasks, epics, sprints, users and associations."""

from shiptally.functions import json
from shiptally.functions.json import enum
from shiptally.operators.fanout import FanOut
from shiptally.plans.sync.catalog import (
    Field,
    SyncMode,
    StreamKind,
    dedup_by_id_stream,
    string_fields,
)
from shiptally.plans.sync.conversion import Conversion, build_category_enum
from shiptally.plans.sync.lookups import build_latest_lookup

_UPDATED_AT_FIELD = {"updated_at": Field("fields.updated", "timestamp")}
_ISSUE_FIELDS = (
    string_fields("id", "key", "fields.summary", "fields.status", "fields.project")
    | _UPDATED_AT_FIELD
)

ISSUES = dedup_by_id_stream(
    "issues",
    _ISSUE_FIELDS
    | string_fields(
        "fields.issuetype", "fields.epic", "fields.creator", "fields.assignee"
    )
    | {
        "labels": Field("fields.labels", "json"),
        "points": Field("fields.points", "double"),
        "created_at": Field("fields.created", "timestamp"),
        "changelog": Field("changelog", "json"),
    },
    "updated_at",
)
EPICS = dedup_by_id_stream("epics", _ISSUE_FIELDS, "updated_at")
SPRINT_ISSUES = dedup_by_id_stream(
    "sprint_issues",
    string_fields("id") | {"sprint": Field("sprintId")} | _UPDATED_AT_FIELD,
    "updated_at",
)
SPRINTS = StreamKind(
    "sprints",
    SyncMode.OVERWRITE,
    string_fields("id", "name", "state")
    | {
        "started_at": Field("startDate", "timestamp"),
        "ended_at": Field("endDate", "timestamp"),
    },
)
STATUSES = StreamKind(
    "workflow_statuses", SyncMode.OVERWRITE, string_fields("name", "category")
)
USERS = StreamKind("users", SyncMode.OVERWRITE, string_fields("id", "name"))


def _get_json_string(json_expr: str, field_name: str) -> str:
    return json.as_string(json.get_field(json_expr, field_name))


_STATUS_CHANGES_SQL = f"""filter(
    flatten(transform({json.items("try_parse_json(changelog)")}, entry -> transform(
        filter({json.items(json.get_field("entry", "items"))},
            item -> {_get_json_string("item", "field")} = 'status'),
        item -> struct(
            {json.as_timestamp(json.get_field("entry", "created"))} AS changed_at,
            {_get_json_string("item", "to")} AS status)))),
    change -> change.changed_at IS NOT NULL)"""

_SORTED_CHANGES_SQL = """sort_array(transform(moves, (move, place) -> named_struct(
    'changed_at', move.changed_at, 'place', place,
    'category', try_element_at(categories, move.status), 'status', move.status)))"""


def _reference_id(fan_out: FanOut, model: str, uid: str) -> str:
    """Add a stub for the referenced row and return SQL for its id, or null if `uid` is null."""
    stub_id = fan_out.only_if(f"{uid} IS NOT NULL").stub(model, "source", uid)
    return f"IF({uid} IS NULL, NULL, {stub_id})"


def _build_task_conversion() -> Conversion:
    fan_out = FanOut("connection", when="key != ''")
    status = enum("change.category", "change.status")
    changed_at_ms = "unix_millis(change.changed_at)"
    task_id = fan_out.put(
        "tms_Task",
        fan_out.key("tms_Task", "source", "key"),
        name="summary",
        type=build_category_enum("issuetype", "Story", "Bug", "Task"),
        status=enum("category", "status"),
        points="points",
        created_at="created_at",
        updated_at="updated_at",
        status_changed_at="try_element_at(changes, -1).changed_at",
        status_changelog=f"transform(changes, change -> struct({status}, {changed_at_ms}))",
        creator_id=_reference_id(fan_out, "tms_User", "creator"),
        epic_id=_reference_id(fan_out, "tms_Epic", "epic"),
        sprint_id=_reference_id(fan_out, "tms_Sprint", "sprint"),
    )
    assignee_id = _reference_id(fan_out, "tms_User", "assignee")
    project_id = _reference_id(fan_out, "tms_Project", "project")
    fan_out.only_if("assignee IS NOT NULL").link(
        "tms_TaskAssignment", task_id, assignee_id
    )
    fan_out.only_if("project IS NOT NULL").link(
        "tms_TaskProjectRelationship", task_id, project_id
    )
    label_fan_out = FanOut("connection")
    label_fan_out.link(
        "tms_TaskTag", label_fan_out.touch("tms_Label", name="item"), task_id
    )
    return Conversion(
        "tasks",
        ISSUES,
        fan_out,
        task_id,
        prepared={
            "moves": _STATUS_CHANGES_SQL,
            "statuses": "array_append(moves.status, status)",
        },
        # Status meanings vary by connection, so categories are looked up per connection.
        lookups=[
            build_latest_lookup(STATUSES, "statuses", "name", categories="category"),
            build_latest_lookup(SPRINT_ISSUES, "id", "id", sprint="sprint"),
        ],
        derived={
            "category": "try_element_at(categories, status)",
            "changes": _SORTED_CHANGES_SQL,
        },
        lists={json.as_string_array("try_parse_json(labels)"): label_fan_out},
    )


def _build_epic_conversion() -> Conversion:
    fan_out = FanOut("connection", when="key != ''")
    epic_id = fan_out.put(
        "tms_Epic",
        fan_out.key("tms_Epic", "source", "key"),
        name="summary",
        status=enum("category", "status"),
        project_id=_reference_id(fan_out, "tms_Project", "project"),
    )
    category_lookup = build_latest_lookup(
        STATUSES, "status", "name", category="category"
    )
    return Conversion("epics", EPICS, fan_out, epic_id, lookups=[category_lookup])


def _build_sprint_conversion() -> Conversion:
    fan_out = FanOut("connection", when="id != ''")
    sprint_id = fan_out.put(
        "tms_Sprint",
        fan_out.key("tms_Sprint", "source", "id"),
        name="name",
        state=build_category_enum("state", "Active", "Closed", "Future"),
        started_at="started_at",
        ended_at="ended_at",
    )
    return Conversion("sprints", SPRINTS, fan_out, sprint_id)


def _build_user_conversion() -> Conversion:
    fan_out = FanOut("connection", when="id != ''")
    user_id = fan_out.put(
        "tms_User", fan_out.key("tms_User", "source", "id"), name="name"
    )
    return Conversion("tracker_users", USERS, fan_out, user_id)


TASK_CONVERSION = _build_task_conversion()
CONVERSIONS = (
    TASK_CONVERSION,
    _build_epic_conversion(),
    _build_sprint_conversion(),
    _build_user_conversion(),
)
