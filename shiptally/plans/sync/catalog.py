"""Stream catalog: the schema, sync mode, primary key and cursor of each stream kind."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from shiptally.functions.json import TYPE_CONVERTERS


class SyncMode(StrEnum):
    OVERWRITE = "overwrite"
    SNAPSHOT_DEDUP = "snapshot_dedup"
    APPEND = "append"
    APPEND_DEDUP = "append_dedup"


# Incremental modes skip records at or before the saved cursor. Dedup modes keep one row per key.
INCREMENTAL_MODES = (SyncMode.APPEND, SyncMode.APPEND_DEDUP)
DEDUP_MODES = (SyncMode.SNAPSHOT_DEDUP, SyncMode.APPEND_DEDUP)

TIME_TYPES = ("timestamp", "loose_timestamp", "epoch_ms", "epoch_seconds")

# All stream kinds share one cursor type so that a single join can filter all records. Each kind
# populates one struct field, which determines the ordering. Strings compare by code point.
CURSOR_TYPE = "struct<time:timestamp,whole:bigint,number:double,text:string>"
CURSOR_FIELDS = {
    "time": TIME_TYPES,
    "whole": ("int", "bigint"),
    "number": ("double",),
    "text": ("string",),
}


@dataclass(frozen=True)
class Field:
    """A typed field at a dotted path in a record's payload; '' selects the entire payload.

    `type` is a key of `TYPE_CONVERTERS`. Values of a different JSON type are treated as missing.
    """

    path: str
    type: str = "string"


@dataclass(frozen=True)
class StreamKind:
    """Configuration shared by the streams named `<connection>__<source>__<kind>`.

    `name` is the kind, or `<source>__<kind>` for a source-specific override. `key` and `cursor`
    refer to entries in `fields`.
    """

    name: str
    mode: SyncMode
    fields: Mapping[str, Field]
    key: tuple[str, ...] = ()
    cursor: str | None = None

    def __post_init__(self):
        unknown_types = {
            field.type for field in self.fields.values()
        } - TYPE_CONVERTERS.keys()
        if unknown_types:
            raise ValueError(
                f"{self.name} has fields of unknown types {sorted(unknown_types)}"
            )
        if not {*self.key, self.cursor} - {None} <= self.fields.keys():
            raise ValueError(
                f"the key and the cursor of {self.name} must be among its fields"
            )
        if self.mode in DEDUP_MODES and not (self.key and self.cursor):
            raise ValueError(f"{self.name} needs a key and a cursor to be deduplicated")
        orderable_types = {
            field_type for types in CURSOR_FIELDS.values() for field_type in types
        }
        if self.cursor and self.fields[self.cursor].type not in orderable_types:
            raise ValueError(
                f"the cursor of {self.name} must be a time, a number or a text"
            )

    def comparable(self, cursor_sql: str) -> str:
        """Return SQL that casts a value of this kind's cursor field to `CURSOR_TYPE`."""
        cursor_field_type = self.fields[self.cursor].type
        values = (
            cursor_sql if cursor_field_type in types else "NULL"
            for types in CURSOR_FIELDS.values()
        )
        return f"CAST(struct({', '.join(values)}) AS {CURSOR_TYPE})"

    @property
    def recency(self) -> list[str]:
        """The ordering columns that determine the latest record."""
        return [*filter(None, [self.cursor]), "emitted_at", "line_id"]

    @property
    def table(self) -> str:
        """The table shared by all streams of this kind; its `stream` column distinguishes them."""
        return f"stream_{self.name}"


def parse_catalog(text: str) -> list[StreamKind]:
    """Parse a JSON catalog: `{name: {mode, key, cursor, fields: {column: {path, type}}}}`."""
    return [
        StreamKind(
            name,
            SyncMode(entry["mode"]),
            {column: Field(**field) for column, field in entry["fields"].items()},
            tuple(entry.get("key", ())),
            entry.get("cursor"),
        )
        for name, entry in json.loads(text).items()
    ]


def string_fields(*paths: str) -> dict[str, Field]:
    """Return string fields, each named after the last segment of its path."""
    return {path.rpartition(".")[2]: Field(path) for path in paths}


def dedup_by_id_stream(
    name: str, fields: Mapping[str, Field], cursor: str
) -> StreamKind:
    """Define an incremental stream kind that keeps the latest record per `id` (the common case)."""
    return StreamKind(name, SyncMode.APPEND_DEDUP, fields, ("id",), cursor)


_ID_FIELD = {"id": Field("id", "bigint")}

BRANCHES = StreamKind(
    "branches",
    SyncMode.OVERWRITE,
    string_fields("repository", "name")
    | {"commit_sha": Field("commit.sha"), "protected": Field("protected", "boolean")},
)
COLLABORATORS = StreamKind(
    "collaborators",
    SyncMode.OVERWRITE,
    _ID_FIELD
    | string_fields("login", "type", "html_url", "repository")
    | {
        "site_admin": Field("site_admin", "boolean"),
        "permissions": Field("permissions", "json"),
    },
)
LABELS = StreamKind("labels", SyncMode.OVERWRITE, _ID_FIELD | string_fields("name"))
REPOSITORIES = StreamKind(
    "repositories",
    SyncMode.SNAPSHOT_DEDUP,
    _ID_FIELD
    | {
        "name": Field("fields.name"),
        "modified_at": Field("fields.dateModified", "epoch_seconds"),
    },
    key=("id",),
    cursor="modified_at",
)
PULL_REQUESTS = StreamKind(
    "pull_requests",
    SyncMode.APPEND_DEDUP,
    _ID_FIELD
    | string_fields("repository", "title", "body", "state")
    | {"updated_at": Field("updated_at", "timestamp")},
    key=("id",),
    cursor="updated_at",
)
COMMITS = StreamKind(
    "commits",
    SyncMode.APPEND,
    string_fields("oid", "org", "repo", "message")
    | {"committed_at": Field("committer.date", "timestamp")},
    key=("oid",),
    cursor="committed_at",
)

CATALOG = (BRANCHES, COLLABORATORS, LABELS, REPOSITORIES, PULL_REQUESTS, COMMITS)
