"""Row ids built by joining the parts of a natural key with `|`.

A null part is written as an empty string and keeps its separator, so an incident without a source
has the id `|42`. A child's key includes its parent's id, giving ids such as `host|acme|api|17`.
"""

from pyspark.sql import SparkSession


def entity_key(*parts: str) -> str:
    """Return SQL that builds an id from the given string expressions."""
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"concat_ws('|', {coalesced_parts})"


def epoch_ms_text(timestamp: str) -> str:
    """Return SQL that formats a timestamp as truncated epoch milliseconds, for use in a key."""
    return f"CAST(unix_micros({timestamp}) DIV 1000 AS STRING)"


def register_key_function(spark: SparkSession) -> None:
    """Let SQL users build ids from any number of parts: `entity_key(array(source, uid))`."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION entity_key(parts ARRAY<STRING>) RETURNS STRING "
        "RETURN array_join(parts, '|', '')"
    )
