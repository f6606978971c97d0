"""Validation of each post against the variables its endpoint declares."""

from collections.abc import Collection
from dataclasses import asdict
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from shiptally.functions import json
from shiptally.operators.frames import block_filter_pushdown
from shiptally.operators.upsert import position
from shiptally.plans.ingest.endpoints import DELETE_PREFIX, ENDPOINTS, Endpoint

POST_POSITION = position("received_at", "post_id")

_TEXT = "texts[variable.name]"
_MEMBER = "members[variable.name]"
_IS_MISSING_SQL = f"({_MEMBER} IS NULL OR is_variant_null({_MEMBER}))"
_IS_UNPARSABLE_SQL = f"""CASE variable.type
    WHEN 'string' THEN {_TEXT} IS NULL
    WHEN 'timestamp' THEN {json.parse_iso_timestamp(_TEXT)} IS NULL
    WHEN 'json' THEN {_IS_MISSING_SQL}
    WHEN 'int' THEN {json.as_int(_MEMBER)} IS NULL
    WHEN 'double' THEN {json.as_number(_MEMBER)} IS NULL
    WHEN 'boolean' THEN {json.as_boolean(_MEMBER)} IS NULL END"""


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add the validation result (`verdict`), invalid variable names (`at_fault`) and parsed variables.

    Variables that are JSON strings go in the `texts` map, and the rest in the `variants` map.
    """
    json.allow_duplicate_json_keys(posts.sparkSession)
    return (
        posts.withColumns(
            {
                "declared": _lookup_endpoint_variables(),
                "document": expr(json.parse("body")),
            }
        )
        .selectExpr(
            "*",
            "try_cast(document AS MAP<STRING, VARIANT>) AS members",
            f"{json.as_string_map('document')} AS texts",
        )
        .selectExpr(
            "*",
            f"filter(declared.variables, variable -> {_IS_UNPARSABLE_SQL}) AS unread",
        )
        .selectExpr(
            "*",
            f"filter(unread, variable -> variable.required AND {_IS_MISSING_SQL}).name AS missing",
            f"filter(unread, variable -> NOT {_IS_MISSING_SQL}).name AS mistyped",
        )
        .selectExpr(
            *posts.columns,
            """CASE WHEN declared IS NULL THEN 'unknown_endpoint'
                    WHEN members IS NULL THEN 'bad_body'
                    WHEN size(missing) > 0 THEN 'missing_variable'
                    WHEN size(mistyped) > 0 THEN 'bad_type'
                    ELSE 'valid' END AS verdict""",
            """CASE WHEN members IS NULL THEN NULL
                    WHEN size(missing) > 0 THEN array_join(missing, ',')
                    WHEN size(mistyped) > 0 THEN array_join(mistyped, ',') END AS at_fault""",
            "texts",
            """map_from_arrays(declared.variants,
                    transform(declared.variants, name -> members[name])) AS variants""",
        )
    )


def valid_posts(posts: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return the valid posts to `endpoints`. Callers must tolerate duplicate posts."""
    validated_df = validate_posts(posts.filter(col("endpoint").isin(*endpoints)))
    projected_df = validated_df.selectExpr(
        POST_POSITION, "endpoint", "texts", "variants", "verdict"
    )
    return (
        block_filter_pushdown(projected_df).filter("verdict = 'valid'").drop("verdict")
    )


def _lookup_endpoint_variables() -> Column:
    """Look up the variables of a post's endpoint, sorted by name; null for an unknown endpoint.

    The lookup uses a literal map, so the query plan does not grow with the number of endpoints.
    """
    declarations = {
        name: {
            "variables": [
                asdict(variable) for _, variable in sorted(endpoint.variables.items())
            ],
            "variants": [v.name for v in endpoint.variables.values() if not v.is_text],
        }
        for name, endpoint in (
            ENDPOINTS | {DELETE_PREFIX: Endpoint(DELETE_PREFIX)}
        ).items()
    }
    schema = """map<string, struct<
        variables: array<struct<name: string, type: string, required: boolean>>,
        variants: array<string>>>"""
    lookup_key = (
        f"IF(startswith(endpoint, '{DELETE_PREFIX}'), '{DELETE_PREFIX}', endpoint)"
    )
    return from_json(lit(dumps(declarations)), schema)[expr(lookup_key)]
