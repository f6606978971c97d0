"""Read exported feeds in place as streams.

Spark's file source reads whole files and tracks them by path. An export may be a single file, and
a later export may have more rows at the same path. Spark therefore streams a folder of small
manifests instead, each listing file versions and an arrival range. Joining a manifest to the feed
produces one micro-batch, and the batches follow arrival order. No data is copied.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from shiptally.sources import Export
from shiptally.sources.files import HadoopFolder
from shiptally.sources.layout import FEED_SCHEMAS

MANIFEST_SCHEMA = "feed string, file string, modified long, first long, last long"
EARLIEST, LATEST = -(2**63), 2**63 - 1

_MANIFEST_READ_OPTIONS = {"pathGlobFilter": "*.json"}
_FILE_METADATA_SQL = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
    unix_micros(_metadata.file_modification_time)) AS file"""


@contextmanager
def delivered(
    export: Export, feeds: Sequence[str], folder: HadoopFolder, batches: int
) -> Iterator[list[DataFrame]]:
    """Yield one stream per feed, with its new and modified files split into `batches` batches.

    A modified file is redelivered in full, so jobs must be idempotent. Once the block has consumed
    the streams, their files are never read again.
    """
    spark = export.spark
    last_manifest = folder.last("*.json")
    num_manifests = int(last_manifest.removesuffix(".json")) + 1 if last_manifest else 0
    num_processed = int(
        (folder.last("_done-????????????") or "0").removeprefix("_done-")
    )
    feed_manifests = [
        _plan_new_manifests(export, feed, folder if num_manifests else None, batches)
        for feed in feeds
    ]
    for batch in zip(*filter(None, feed_manifests)):
        lines = (json.dumps(entry) for manifest in batch for entry in manifest)
        folder.create(_manifest_file(num_manifests), "\n".join(lines))
        num_manifests += 1
    pending_paths = [
        folder / _manifest_file(index) for index in range(num_processed, num_manifests)
    ]
    min_modified = (
        pending_paths
        and spark.read.schema(MANIFEST_SCHEMA)
        .json(pending_paths)
        .agg(F.min("modified"))
        .first()[0]
    )
    reader = spark.readStream.schema(MANIFEST_SCHEMA).options(
        maxFilesPerTrigger=1, **_MANIFEST_READ_OPTIONS
    )
    manifest_stream = reader.json(folder.path)
    yield [
        _read_manifest_rows(export, feed, manifest_stream, min_modified or 0)
        for feed in feeds
    ]
    if num_processed < num_manifests:
        folder.create(f"_done-{num_manifests:012d}", "")


def _plan_new_manifests(
    export: Export, feed: str, manifest_folder: HadoopFolder | None, batches: int
) -> list[list[dict]]:
    """Return each batch's manifest entries, one per file not fully covered by earlier manifests."""
    spark = export.spark
    files_df = spark.read.format("binaryFile").load(export.path(feed))
    files_df = files_df.selectExpr(
        _FILE_METADATA_SQL, "unix_micros(modificationTime) AS modified"
    )
    if manifest_folder:
        # A run interrupted before writing a file's final manifest has delivered only part of it.
        manifests_df = spark.read.schema(MANIFEST_SCHEMA).json(
            manifest_folder.path, **_MANIFEST_READ_OPTIONS
        )
        files_df = files_df.join(
            manifests_df.filter(col("last") == LATEST), "file", "left_anti"
        )
    files = [row.asDict() for row in files_df.collect()]
    if not files:
        return []
    feed_df = _read_modified_since(
        export, feed, min(file["modified"] for file in files)
    )
    quantiles = [i / batches for i in range(batches)]
    boundaries = (
        feed_df.agg(percentile_approx(_arrival_order(feed), quantiles)).first()[0]
        or [0] * batches
    )
    return [
        [{"feed": feed, **file, "first": start, "last": end - 1} for file in files]
        for start, end in pairwise([EARLIEST, *boundaries[1:], LATEST + 1])
    ]


def _read_manifest_rows(
    export: Export, feed: str, manifests_df: DataFrame, min_modified: int
) -> DataFrame:
    feed_df = _read_modified_since(export, feed, min_modified).selectExpr(
        "*", _FILE_METADATA_SQL
    )
    joined_df = manifests_df.filter(col("feed") == feed).join(feed_df, "file")
    in_range_df = joined_df.filter(
        _arrival_order(feed).between(col("first"), col("last"))
    )
    return export.spread(feed, in_range_df.select(*FEED_SCHEMAS[feed]))


def _read_modified_since(export: Export, feed: str, since_micros: int) -> DataFrame:
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(since_micros)
    )
    return export.table(feed).filter(is_recent)


def _arrival_order(feed: str) -> Column:
    order_col = (
        unix_micros("received_at")
        if "received_at" in FEED_SCHEMAS[feed]
        else col("line_id")
    )
    return coalesce(order_col, lit(0))


def _manifest_file(index: int) -> str:
    return f"{index:012d}.json"
