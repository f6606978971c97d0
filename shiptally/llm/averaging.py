"""Data-parallel training: train a model replica on each shard of a corpus and sum the results.

Rows are assigned to shards by content and sorted within each shard. The per-shard results are
integer vectors, so their sum is order-independent. The output is therefore deterministic regardless
of file layout, partitioning or core count.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from shiptally.llm.workers import SLICE_BYTES, map_batches, iter_text_slices

SHARDS_PER_TASK = 4
# Result vectors are shuffled in segments and tree-reduced, summing at most `FAN_IN` at a time.
SEGMENT_SIZE = 1 << 15
FAN_IN = 128
SEGMENT_SCHEMA = "sender int, strip int, numbers binary"

ShardFunction = Callable[[int, Iterator[list[str]]], np.ndarray]


def sum_over_shards(
    texts_df: DataFrame, num_shards: int, shard_fn: ShardFunction
) -> np.ndarray:
    """Shard (`key`, `text`) rows by `key` and sum `shard_fn(shard, text_batches)` over the shards.

    Each shard's texts are passed in size-bounded batches. `texts_df` must not be empty, and
    `shard_fn` must return int64 vectors of equal length.
    """

    def process_partition(batches):
        slices = (
            zip(rows["shard"].to_pylist(), texts)
            for rows, texts in iter_text_slices(batches)
        )
        total = None
        for shard, rows in groupby(
            (row for pairs in slices for row in pairs), itemgetter(0)
        ):
            shard_result = shard_fn(shard, _batch_texts(text for _, text in rows))
            total = (
                shard_result
                if total is None
                else np.add(total, shard_result, out=total)
            )
        if total is not None:
            segments = [
                total[start : start + SEGMENT_SIZE].tobytes()
                for start in range(0, len(total), SEGMENT_SIZE)
            ]
            yield [TaskContext.get().partitionId()] * len(segments), range(
                len(segments)
            ), segments

    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_partials = min(num_shards, max(parallelism, num_shards // SHARDS_PER_TASK))
    sharded_df = texts_df.withColumn("shard", pmod("key", lit(num_shards)).cast("int"))
    sorted_df = sharded_df.repartitionById(num_partials, "shard").sortWithinPartitions(
        "shard", "key", "text"
    )
    sums_df = map_batches(
        sorted_df.select("shard", "text"), process_partition, SEGMENT_SCHEMA
    )
    while num_partials > 1:
        regrouped_df = sums_df.withColumn("sender", expr(f"int(sender DIV {FAN_IN})"))
        sums_df = map_batches(
            regrouped_df.repartition("sender", "strip"), _sum_segments, SEGMENT_SCHEMA
        )
        num_partials = -(-num_partials // FAN_IN)
    segments = sums_df.toArrow().sort_by("strip")["numbers"].to_pylist()
    return np.frombuffer(b"".join(segments), np.int64)


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Batch texts by size. Unlike with Arrow batches, the boundaries depend only on the texts."""
    batch, batch_size = [], 0
    for text in texts:
        batch.append(text)
        batch_size += len(text) + 1
        if batch_size >= SLICE_BYTES // 2:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _sum_segments(batches):
    sums = {}
    for batch in batches:
        keys = zip(batch["sender"].to_pylist(), batch["strip"].to_pylist(), strict=True)
        for key, segment in zip(keys, batch["numbers"], strict=True):
            sums[key] = sums.get(key, 0) + np.frombuffer(segment.as_buffer(), np.int64)
    for (sender_id, segment_id), total in sums.items():
        yield [sender_id], [segment_id], [total.tobytes()]
