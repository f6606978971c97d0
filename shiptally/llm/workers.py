"""Helpers for running Python text processing on executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiptally.llm.corpus import clean_text

SLICE_BYTES = 2 << 20


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield (non-text columns, texts) for slices of whole rows with about `SLICE_BYTES` of text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            rows = batch.slice(start, end - start)
            yield rows.drop_columns("text"), rows["text"].to_pylist()
            # Arrow's pool retains freed memory, and a worker lives as long as its executor.
            pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame, compute: Callable[[list[str]], Iterable], added_schema: str
) -> DataFrame:
    """Replace `text` with the `added_schema` columns that `compute` returns per batch of texts."""
    rows = rows.withColumn("text", clean_text("text"))

    def process_batches(batches):
        for passthrough, texts in iter_text_slices(batches):
            yield [*passthrough.columns, *compute(texts)]

    passthrough_fields = [field for field in rows.schema if field.name != "text"]
    return map_batches(
        rows,
        process_batches,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns as lists, NumPy or Arrow arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that calls `factory(*args)` once per Python worker, caching it across tasks.

    The arguments are broadcast, so they must not grow with the corpus. A vocabulary or a model is
    a typical use.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create
