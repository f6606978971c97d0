"""Parse connector output: JSON lines of the form `{type, record: {stream, data, emitted_at}}`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    substring_index,
    when,
)

from shiptally.functions import json
from shiptally.functions.times import to_utc
from shiptally.model.columns import to_select_exprs
from shiptally.operators.frames import block_filter_pushdown
from shiptally.plans.sync.catalog import CURSOR_TYPE, StreamKind

ENVELOPE_SCHEMA = "STRUCT<type: VARIANT, record: STRUCT<stream: VARIANT, data: VARIANT, emitted_at: VARIANT>>"
RECORD_COLUMNS = ["line_id", "stream", "run_started_at", "emitted_at"]
QUARANTINE_COLUMNS = ["line_id", "origin", "run_started_at", "line", "reason"]


def read_connector_output(
    spark: SparkSession,
    path: str,
    origin: str,
    run_started_at: datetime,
    after_line_id: int,
) -> DataFrame:
    """Read the text files output by one connector run into the `sync_lines` schema.

    Line ids start above `after_line_id`, the last synced id. They increase monotonically within
    each file but may have gaps.
    """
    return spark.read.text(path).select(
        (monotonically_increasing_id() + after_line_id + 1).alias("line_id"),
        lit(origin).alias("origin"),
        lit(to_utc(run_started_at)).alias("run_started_at"),
        col("value").alias("line"),
    )


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Add each line's `outcome` and, for records, `stream`, `kind`, `emitted_at` and `data`.

    The outcome is 'corrupt' if the line is not a JSON object, 'control' for non-record message
    types, 'record' if it has data, an emit time and a stream named connection__source__kind, and
    'invalid' otherwise.
    """
    json.allow_duplicate_json_keys(lines.sparkSession)
    parsed = lines.selectExpr(
        "*", f"{json.parse('line', ENVELOPE_SCHEMA)} AS message"
    ).selectExpr(
        *lines.columns,
        "message IS NULL AS is_corrupt",
        f"{json.as_string('message.type')} AS type",
        f"{json.as_string('message.record.stream')} AS stream",
        f"{json.as_bigint('message.record.emitted_at')} AS emitted_at",
        "message.record.data",
    )
    classified = parsed.selectExpr("*", "split(stream, '__') AS pieces").selectExpr(
        "*",
        f"""CASE WHEN is_corrupt THEN 'corrupt'
                 WHEN type != 'RECORD' THEN 'control'
                 WHEN type = 'RECORD' AND emitted_at IS NOT NULL AND {json.is_object("data")}
                      AND size(pieces) = 3 AND NOT array_contains(pieces, '') THEN 'record'
                 ELSE 'invalid' END AS outcome""",
    )
    record_exprs = {"stream": "stream", "kind": "pieces[2]", "emitted_at": "emitted_at"}
    return classified.selectExpr(
        *lines.columns,
        "outcome",
        *(
            f"IF(outcome = 'record', {sql}, NULL) AS {name}"
            for name, sql in record_exprs.items()
        ),
        "data",
    )


def parse_records(lines: DataFrame, kinds: Sequence[StreamKind]) -> DataFrame:
    """Parse lines for several stream kinds in a single pass.

    A record's `kind` is set to the name of its catalog entry, its typed fields are in the struct
    `<kind>_data`, and its `cursor` has type `CURSOR_TYPE`. A line that cannot be loaded keeps its
    raw text and gets a `reason`. Split the result with `filter_by_kind` and `get_invalid_records`.
    """

    def build_data_struct_sql(kind: StreamKind) -> str:
        fields = {
            column: json.TYPE_CONVERTERS[field.type](json.get_field("data", field.path))
            for column, field in kind.fields.items()
        }
        return f"IF(kind = '{kind.name}', struct({', '.join(to_select_exprs(fields))}), NULL)"

    reason_cases = ["WHEN outcome IN ('corrupt', 'invalid') THEN outcome"]
    cursor_cases = [f"WHEN reason IS NOT NULL THEN CAST(NULL AS {CURSOR_TYPE})"]
    for kind in kinds:
        required_columns = dict.fromkeys(kind.key, "no_key")
        if kind.cursor:
            required_columns[kind.cursor] = "no_cursor"
            cursor = kind.comparable(f"{kind.name}_data.{kind.cursor}")
            cursor_cases.append(f"WHEN kind = '{kind.name}' THEN {cursor}")
        reason_cases += [
            f"WHEN kind = '{kind.name}' AND {kind.name}_data.{column} IS NULL THEN '{reason}'"
            for column, reason in required_columns.items()
        ]
    qualified_kind = substring_index("stream", "__", -2)
    catalog_kind = when(
        qualified_kind.isin([kind.name for kind in kinds]), qualified_kind
    ).otherwise(col("kind"))
    records = (
        parse_envelopes(lines)
        .withColumn("kind", catalog_kind)
        .selectExpr(
            "*",
            *to_select_exprs(
                {f"{kind.name}_data": build_data_struct_sql(kind) for kind in kinds}
            ),
        )
        .selectExpr("*", f"CASE {' '.join(reason_cases)} END AS reason")
    )
    return records.drop("data", "outcome").withColumns(
        {
            "line": expr("IF(reason IS NULL, NULL, line)"),
            "cursor": expr(f"CASE {' '.join(cursor_cases)} END"),
        }
    )


def filter_by_kind(records: DataFrame, kind: StreamKind) -> DataFrame:
    """Return the records of one kind, with their fields flattened into columns."""
    return records.filter(col("kind") == kind.name).select(
        *RECORD_COLUMNS, f"{kind.name}_data.*"
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw text and reason for malformed lines and records missing a key or cursor."""
    return records.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def prefilter_lines(lines: DataFrame, kind: StreamKind) -> DataFrame:
    """Drop lines before parsing unless they contain the kind's name or a Unicode escape.

    Lines with escapes are kept because the name itself could be escaped.
    """
    return lines.filter(col("line").contains(kind.name) | col("line").contains("\\u"))


def read_records_of_kind(lines: DataFrame, kind: StreamKind) -> DataFrame:
    """Return all records of one kind, including those missing a key or cursor."""
    records = parse_records(prefilter_lines(lines, kind), [kind])
    projected = records.select(*RECORD_COLUMNS, "kind", f"{kind.name}_data")
    return filter_by_kind(block_filter_pushdown(projected), kind)
