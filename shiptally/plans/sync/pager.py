"""Paging service streams and their conversion to incidents, events and application impacts."""

from shiptally.functions.json import enum
from shiptally.functions.keys import entity_key
from shiptally.operators.fanout import FanOut
from shiptally.plans.sync.catalog import (
    Field,
    SyncMode,
    StreamKind,
    dedup_by_id_stream,
    string_fields,
)
from shiptally.plans.sync.conversion import Conversion, build_case_sql
from shiptally.plans.sync.lookups import Lookup, build_latest_lookup

_CREATED_AT_FIELD = {"created_at": Field("created_at", "timestamp")}

INCIDENT_RECORDS = dedup_by_id_stream(
    "incidents",
    string_fields("id", "title", "service")
    | {"priority_id": Field("priority.id")}
    | _CREATED_AT_FIELD,
    "created_at",
)
LOG_ENTRIES = dedup_by_id_stream(
    "incident_log_entries",
    string_fields("id", "type")
    | {"incident": Field("incident.id"), "agent": Field("agent.id")}
    | _CREATED_AT_FIELD,
    "created_at",
)
PRIORITIES = StreamKind(
    "priorities_resource", SyncMode.OVERWRITE, string_fields("id", "name")
)

# Map each status-changing log entry type to the resulting incident status and event category.
STATUSES = {"trigger": "Created", "acknowledge": "Investigating", "resolve": "Resolved"}
EVENT_TYPES = {
    "trigger": "Created",
    "acknowledge": "Acknowledged",
    "resolve": "Resolved",
}


def _build_log_lookup() -> Lookup:
    """Build the lookup that derives an incident's status and response times from its log.

    An incident record is emitted only once, so it does not reflect later changes.
    """
    transition = f"struct({', '.join(LOG_ENTRIES.recency)}, type)"
    aggregates = {
        "entries": "count(*)",
        "acknowledged_at": "min(IF(type = 'acknowledge', created_at, NULL))",
        "last_move": f"max(IF(type IN {tuple(STATUSES)}, {transition}, NULL))",
    }
    return Lookup(
        LOG_ENTRIES, "id", "incident", aggregates, [*LOG_ENTRIES.recency, "type"]
    )


def _build_incident_conversion() -> Conversion:
    fan_out = FanOut("connection")
    incident = fan_out.put(
        "ims_Incident",
        fan_out.key("ims_Incident", "source", "id"),
        title="title",
        priority=enum("IF(priority IS NULL, NULL, 'Custom')", "priority"),
        status=enum("status_category", "last_move.type"),
        created_at="created_at",
        acknowledged_at="acknowledged_at",
        resolved_at="resolved_at",
    )
    with_service = fan_out.only_if("service IS NOT NULL")
    application = with_service.touch("compute_Application", uid="service")
    with_service.link("ims_IncidentApplicationImpact", incident, application)
    lookups = [
        _build_log_lookup(),
        build_latest_lookup(PRIORITIES, "priority_id", "id", priority="name"),
    ]
    derived_columns = {
        "status_category": build_case_sql("last_move.type", STATUSES, "Created"),
        "resolved_at": "IF(last_move.type = 'resolve', last_move.created_at, NULL)",
    }
    return Conversion(
        "incidents", INCIDENT_RECORDS, fan_out, incident, {}, lookups, derived_columns
    )


def _events() -> Conversion:
    """Build the conversion from log entries to incident events.

    An entry requires a matching incident from the same connection. It produces an event only if
    that connection has the latest record of the incident.
    """
    fan_out = FanOut("connection", when="array_contains(seen_by, connection)")
    fan_out.only_if("connection = last_seen_by").put(
        "ims_IncidentEvent",
        {"incident_id": entity_key("source", "incident"), "uid": "id"},
        type=enum(build_case_sql("type", EVENT_TYPES, "Custom"), "type"),
        detail="agent",
        created_at="created_at",
    )
    recency_columns = INCIDENT_RECORDS.recency
    aggregates = {
        "seen_by": "sort_array(collect_set(connection))",
        "last_seen_by": f"max_by(connection, struct({', '.join(recency_columns)}))",
    }
    incident_lookup = Lookup(
        INCIDENT_RECORDS, "incident", "id", aggregates, recency_columns, ["source"]
    )
    entry_key = entity_key("stream", "id")
    return Conversion(
        "events",
        LOG_ENTRIES,
        fan_out,
        entry_key,
        {},
        [incident_lookup],
        reason="no_incident",
    )


INCIDENT_CONVERSION = _build_incident_conversion()
CONVERSIONS = (INCIDENT_CONVERSION, _events())
