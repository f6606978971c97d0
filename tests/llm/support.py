"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["a", "en", "ios"])
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row identity origin words lines kept score votes positive features spans fingerprint node root
    ids start length part level turns visit rule match entry digest slot draw token count n_words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "naïve 日本語 😀\u00a0no-break\u2003em\x1f\x85 İß",
    "it's  <|endoftext|>\n\n  they'll 12,5\x00 ",
    "x" * 300_000,
    "very long " * 50_000,
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its `doc_id`."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession, texts: list[str] = ()) -> DataFrame:
    """Build documents from `EDGE_CASE_TEXTS` followed by `texts`.

    Also adds a duplicate of the last row, an all-null row and the conflicting columns.
    """
    rows = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, *texts])
    ]
    return with_conflicting_columns(
        make_df(spark, [*rows, rows[-1], ()], DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    sampled_words = rng.choices(WORDS, k=words)
    return "\n".join(
        " ".join(sampled_words[start : start + 20]) + "."
        for start in range(0, words, 20)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`.

    Values are scalars for a single column and tuples for multiple columns.
    """
    table = df.selectExpr(df.columns[0], *columns).toArrow()
    keys, *values = (column.to_pylist() for column in table.columns)
    return dict(zip(keys, values[0] if len(values) == 1 else zip(*values)))
