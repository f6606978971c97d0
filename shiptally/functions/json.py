"""SQL expression builders for strictly typed JSON parsing, based on Spark's VARIANT type.

`from_json` coerces `7` to the string '7' and cannot distinguish a mistyped field from a missing
one. Feed validation depends on those distinctions, so each document is parsed once to a variant and
a field is extracted only if it has the expected JSON type. No function here raises on bad input.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
# Randomized so that a document cannot contain the sentinel and spoof the end of input.
_END_SENTINEL = uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse(text: str, as_type: str = "VARIANT") -> str:
    """Parse `text`, returning null unless it is exactly one JSON value of type `as_type`.

    Spark stops parsing after the first value and would accept `{} junk`. Wrapping the text in an
    array that ends with a sentinel forces it to consume the whole input.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    is_complete = f"try_variant_get(framed, '$[1]', 'STRING') = '{_END_SENTINEL}'"
    return let(
        "framed",
        wrapped,
        f"IF({is_complete}, try_variant_get(framed, '$[0]', '{as_type}'), NULL)",
    )


def get_field(value: str, path: str) -> str:
    """Extract the field at a dotted path, or null if absent. An empty path returns `value`."""
    return f"try_variant_get({value}, '$.{path}')" if path else value


def get_field_text(value: str, path: str) -> str:
    """Extract a field of any type as text. Strings are unquoted and JSON null becomes SQL null."""
    return f"try_variant_get({value}, '$.{path}', 'STRING')"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object.

    Only objects can be cast to a struct, and the cast is cheaper than inferring the full schema.
    """
    return f"(try_cast({value} AS STRUCT<any_member: BOOLEAN>) IS NOT NULL)"


def as_string(value: str) -> str:
    """Extract a JSON string, or null for any other type.

    Only strings can be cast to BINARY, so the cast doubles as the type check.
    """
    return f"CAST(try_cast({value} AS BINARY) AS STRING)"


def as_string_map(value: str) -> str:
    """Convert an object to a map of strings. Non-string values become null."""
    return f"CAST(try_cast({value} AS MAP<STRING, BINARY>) AS MAP<STRING, STRING>)"


def items(value: str) -> str:
    """Return the elements of a JSON array, or an empty array for any other type."""
    return f"coalesce(try_cast({value} AS ARRAY<VARIANT>), array())"


def as_string_array(value: str) -> str:
    """Convert a JSON array to an array of strings. Non-string elements become null."""
    return f"transform({items(value)}, element -> {as_string('element')})"


def as_boolean(value: str) -> str:
    return _cast_if_type(value, "BOOLEAN")


def as_bigint(value: str) -> str:
    return _cast_if_type(value, "BIGINT")


def as_int(value: str) -> str:
    return f"try_cast({as_bigint(value)} AS INT)"


def as_number(value: str, sql_type: str = "DOUBLE") -> str:
    is_numeric = (
        f"left(schema_of_variant({value}), 7) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
    )
    return f"IF({is_numeric}, try_cast({value} AS {sql_type}), NULL)"


def as_rounded_int(value: str) -> str:
    """Round a number half away from zero, returning null if the result overflows 32 bits."""
    return f"try_cast(round({as_number(value, 'DECIMAL(38, 26)')}) AS INT)"


def as_timestamp(value: str) -> str:
    return parse_iso_timestamp(as_string(value))


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and an offset or `Z`, returning null if invalid."""
    return (
        f"try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 0) AS TIMESTAMP)"
    )


def as_loose_timestamp(value: str) -> str:
    """Parse a timestamp in any format Spark can cast, such as an offset without a colon."""
    return f"try_cast({as_string(value)} AS TIMESTAMP)"


def as_epoch_ms(value: str) -> str:
    return f"timestamp_micros(try_multiply({as_bigint(value)}, 1000))"


def as_epoch_seconds(value: str) -> str:
    return f"timestamp_micros(try_multiply({as_bigint(value)}, 1000000))"


def as_enum(value: str) -> str:
    """Convert `{category, detail}` to a struct of strings, or null if it is not an object."""
    return f"try_cast({value} AS STRUCT<category: STRING, detail: STRING>)"


def enum(category: str, detail: str = "CAST(NULL AS STRING)") -> str:
    return f"named_struct('category', {category}, 'detail', {detail})"


def quote_numbers(text: str) -> str:
    """Quote every number in JSON text so that parsing preserves literals like `1.50` exactly."""
    unquoted_number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'
    return f"""regexp_replace({text}, r'{unquoted_number_pattern}', '$1"$2"')"""


def serialize(value: str) -> str:
    """Serialize to compact JSON, escaping only quotes, backslashes and control characters."""
    tokens = r"regexp_extract_all(compact, r'\\u00\w\w|\\.|[^\\]+', 0)"
    normalized = rf"transform({tokens}, piece -> IF(startswith(piece, r'\u'), lower(piece), piece))"
    body = rf"IF(contains(compact, r'\u00'), array_join({normalized}, ''), compact)"
    return let("compact", f"to_json({value})", body)


def to_canonical_json(value: str) -> str:
    """Serialize to the canonical JSON form used in ids: `{"detail": "x", "category": "y"}`.

    Keys are sorted by length, then bytewise, at every nesting level. A variant stores fields in
    key order, so each key is prefixed with that sort key and the text is parsed again. A final
    pass strips the prefixes and adds a space after each separator.
    """
    field_name = "CAST(parse_json(left(token, length(token) - 1)) AS STRING)"
    sort_key = (
        f"lpad(CAST(octet_length({field_name}) AS STRING), 9, '0'), hex({field_name})"
    )
    prefixed = _rewrite_tokens(
        f"to_json({value})",
        f"""concat('"', {sort_key}, ' ', substr(token, 2))""",
        "token",
    )
    return _rewrite_tokens(
        serialize(f"try_parse_json({prefixed})"),
        """concat('"', substr(token, instr(token, ' ') + 1), ' ')""",
        "replace(token, ',', ', ')",
    )


def _rewrite_tokens(compact_json: str, key_expr: str, unquoted_expr: str) -> str:
    """Rewrite each `"name":` with `key_expr` and the text between strings with `unquoted_expr`.

    Both expressions refer to the current token as `token`.
    """
    tokens = f"""regexp_extract_all({compact_json}, r'{_STRING_PATTERN}:?|[^"]++', 0)"""
    rewritten = f"""CASE WHEN NOT startswith(token, '"') THEN {unquoted_expr}
                         WHEN endswith(token, ':') THEN {key_expr} ELSE token END"""
    return f"array_join(transform({tokens}, token -> {rewritten}), '')"


def _cast_if_type(value: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({value}) = '{sql_type}', try_cast({value} AS {sql_type}), NULL)"


# Maps each type name supported in declarations to the function that converts a variant to it.
TYPE_CONVERTERS = {
    "string": as_string,
    "boolean": as_boolean,
    "int": as_int,
    "bigint": as_bigint,
    "double": as_number,
    "timestamp": as_timestamp,
    "loose_timestamp": as_loose_timestamp,
    "epoch_ms": as_epoch_ms,
    "epoch_seconds": as_epoch_seconds,
    "json": serialize,
}
