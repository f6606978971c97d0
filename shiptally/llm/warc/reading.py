"""Read WARC archives in parallel by byte range.

Each task scans its split for the gzip magic bytes and decompresses candidates until one contains a
WARC record. It then reads members sequentially and owns every member that starts inside its split,
even if the member ends beyond it.

Decoding alone can give false positives: deflate stores incompressible data verbatim, so a record
whose payload is itself an archive contains embedded members that look valid. However, a stored
block holds at most 65,535 bytes. A candidate is therefore trusted only if it starts a contiguous
run of valid members that exceeds that length or reaches the end of the file. If corruption prevents
the first members of a split from being trusted, the previous task reads on to the next trusted
member, so no records are lost or duplicated at any split size.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence, struct

from shiptally.llm.warc.records import VERSION_PREFIX, Record, resolve_filesystem
from shiptally.llm.workers import SLICE_BYTES, map_batches
from shiptally.operators.frames import (
    semi_join_on_key,
    prepare_for_skew_join,
    union_all,
)

GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_STORED_BLOCK_BYTES = 65_535
WINDOW_BYTES = 1 << 20
INFLATE_CHUNK_BYTES = 1 << 13

DAMAGED = "damaged"
_MEMBER_SCHEMA = (
    "path string, offset long, length long, fields map<string, string>, payload binary"
)


class ArchiveReader:
    """Buffered random-access reader for the gzip members of one archive file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._window, self._window_start = b"", 0

    def members_of(
        self, start: int, end: int
    ) -> Iterator[tuple[int, int, Record | None]]:
        """Yield (offset, length, record) for each member of a split; record is None if corrupt."""
        offset = (
            next(filter(self._is_trusted, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end or not self._is_trusted(offset):
            record, next_offset = self._member_at(offset) or (
                None,
                self._recover_after(offset),
            )
            yield offset, next_offset - offset, record
            offset = next_offset

    def _is_trusted(self, candidate: int) -> bool:
        offset = candidate
        while offset < self.size and offset - candidate <= MAX_STORED_BLOCK_BYTES:
            if not (member := self._member_at(offset)):
                return False
            _, offset = member
        return True

    def _recover_after(self, offset: int) -> int:
        return next(
            filter(self._member_at, self._candidates(offset + 1, self.size)), self.size
        )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, WINDOW_BYTES):
            chunk = self._read(
                chunk_start, min(WINDOW_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            index = -1
            while (index := chunk.find(GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _member_at(self, offset: int) -> tuple[Record, int] | None:
        """Return a member's record and end offset, or None if its checksum or fields are invalid."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        data = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, INFLATE_CHUNK_BYTES)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not VERSION_PREFIX.startswith(
                data[: len(VERSION_PREFIX)]
            ):
                return None
            offset += len(compressed)
        record = Record.parse(bytes(data))
        return record and (record, offset - len(decompressor.unused_data))

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if not 0 <= offset - self._window_start <= len(self._window) - length:
            read_size = min(max(length, WINDOW_BYTES), self.size - offset)
            self._window, self._window_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        start = offset - self._window_start
        return self._window[start : start + length]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `size` of every `*.warc.gz` file in a folder."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    return files_df.selectExpr("path", "length AS size")


def read_archives(archives: DataFrame, *, split_bytes: int = 32 << 20) -> DataFrame:
    """Read `archives` (path, size) into one row per record, regardless of `split_bytes`.

    Each row has the gzip member's `path`, `offset` and `length`, and the record's `record_type`,
    `record_id`, `url`, `refers_to` ID, header `fields` and `payload`. A byte range that contains no
    valid record produces a single row of type 'damaged'.
    """
    split_offsets = sequence(
        lit(0).cast("long"), col("size") - 1, lit(split_bytes).cast("long")
    )
    splits_df = archives.filter("size > 0").select(
        "path", explode(split_offsets).alias("start")
    )

    def read_partition(batches):
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(**split, split_bytes=split_bytes)

    bytes_per_task = max(split_bytes, WINDOW_BYTES)
    num_partitions = archives.agg(F.sum(ceil(col("size") / bytes_per_task))).first()[0]
    partitioned_df = splits_df.repartitionByRange(num_partitions or 1, "path", "start")
    return map_batches(partitioned_df, read_partition, _MEMBER_SCHEMA).selectExpr(
        "path",
        "offset",
        "length",
        f"coalesce(fields['warc-type'], '{DAMAGED}') AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-refers-to'] AS refers_to",
        "fields",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, or null.

    `records` is scanned several times, so prefer a materialized table. Only revisits and the
    records they reference are joined.
    """
    is_revisit = col("record_type") == "revisit"
    revisits_df = records.filter(is_revisit)
    non_revisits_df = records.filter(~is_revisit)
    lookup_df = non_revisits_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    originals = semi_join_on_key(lookup_df, revisits_df, "refers_to").groupBy(
        "refers_to"
    )
    originals = prepare_for_skew_join(
        originals.agg(F.min("original").alias("original"))
    )
    return union_all(
        [non_revisits_df, revisits_df.join(originals, "refers_to", "left")]
    )


def _read_split(path: str, start: int, split_bytes: int) -> Iterator[Iterator[list]]:
    """Yield a split's members as size-bounded batches of `_MEMBER_SCHEMA` columns."""
    filesystem, resolved_path = resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        reader, rows, buffered_bytes = ArchiveReader(file), [], 0
        end = min(start + split_bytes, reader.size)
        for offset, length, record in reader.members_of(start, end):
            content = (
                (list(record.fields.items()), record.payload)
                if record
                else (None, None)
            )
            rows.append((path, offset, length, *content))
            buffered_bytes += length + (len(record.block) if record else 0)
            if buffered_bytes >= SLICE_BYTES:
                yield map(list, zip(*rows, strict=True))
                rows, buffered_bytes = [], 0
        if rows:
            yield map(list, zip(*rows, strict=True))
