"""Write pages as WARC response and revisit records."""

import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, octet_length, sha2, struct

from shiptally.functions.times import to_utc
from shiptally.llm.corpus import clean_text
from shiptally.llm.warc.records import PAGE_ID_HEADER, Record, resolve_filesystem
from shiptally.llm.workers import map_batches
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.operators.sieve import split_by_bloom_filter
from shiptally.sources.files import HadoopFolder
from shiptally.sources.scratch import materialize, temporary_steps

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
ROW_BATCH_SIZE = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write `pages` (page_id, url, html) to a new folder and return each file's `path` and `size`.

    Payloads shorter than `min_revisit_bytes` are not deduplicated, since a reference would save no
    space. Each task writes its own partition and rolls over to a new file after `archive_bytes`.
    Files are renamed into place once complete, and retries are idempotent: a retried task writes
    the same bytes under the same name.
    """
    output_dir = HadoopFolder(pages.sparkSession, folder)
    if output_dir.exists("."):
        raise FileExistsError(output_dir.path)
    payload = clean_text("html").cast("binary")
    captures = pages.select(
        struct("page_id", "url", sha2(payload, 256).alias("digest")).alias("capture"),
        octet_length(payload).alias("length"),
        payload.alias("payload"),
    )
    date = to_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches):
        members = (
            zlib.compress(bytes(_build_record(date, **row)), wbits=GZIP_WBITS)
            for row in _iter_rows(batches)
        )
        format_name = partial(
            "part-{:05}-{:03}.warc.gz".format, TaskContext.get().partitionId()
        )
        for file_index, first_member in enumerate(members):
            size = _write_file(
                output_path,
                format_name(file_index),
                chain([first_member], members),
                archive_bytes,
            )
            yield [f"{output_path}/{format_name(file_index)}"], [size]

    output_path = output_dir.path
    with temporary_steps() as keep:
        metadata_df = materialize(captures.drop("payload"))
        revisits_df = _find_revisits(
            metadata_df.filter(col("length") >= min_revisit_bytes)
        )
        responses_df = _select_responses(captures, metadata_df, revisits_df)
        records_df = union_all([responses_df, revisits_df]).sortWithinPartitions(
            "capture"
        )
        return keep(
            materialize(
                map_batches(records_df, write_partition, "path string, size long")
            )
        )


def _select_responses(
    captures: DataFrame, metadata_df: DataFrame, revisits_df: DataFrame
) -> DataFrame:
    """Return non-revisit captures, shuffling only payloads the Bloom filters cannot classify."""
    page_id = col("capture.page_id")
    response_ids_df = metadata_df.join(revisits_df, "capture", "left_anti").select(
        page_id
    )
    confirmed_df, ambiguous_df = split_by_bloom_filter(
        captures.select("*", page_id), revisits_df.select(page_id), response_ids_df
    )
    return union_all(
        [confirmed_df, ambiguous_df.join(revisits_df, "capture", "left_anti")]
    ).drop("page_id")


def _find_revisits(metadata_df: DataFrame) -> DataFrame:
    """Return captures that duplicate another page's payload, each with its `original` capture."""
    digests_df = metadata_df.selectExpr("capture", "capture.digest", "length")
    canonical = F.min(struct(isnull("capture.page_id").alias("is_unnamed"), "capture"))
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(canonical["capture"].alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return materialize(
        digests_df.join(prepare_for_skew_join(duplicates_df), "digest")
        .filter("NOT capture.page_id <=> original.page_id")
        .select("capture", "length", "original")
    )


def _iter_rows(batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def _build_record(
    date: str, capture: dict, length: int, payload: bytes | None, original: dict | None
) -> Record:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, **capture),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["page_id"] is not None:
        fields[PAGE_ID_HEADER] = quote(str(capture["page_id"]))
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(date, **original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    return Record(fields, HTTP_HEADER_TEMPLATE % length + (payload or b""))


def _make_record_id(
    date: str, page_id: int | None, url: str | None, digest: str
) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{_escape_target_uri(url)} {date} {page_id} {digest}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL, including spaces and line breaks, to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _write_file(
    folder: str, name: str, members: Iterable[bytes], target_bytes: int
) -> int:
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{TaskContext.get().taskAttemptId()}.open"
    filesystem.create_dir(path)
    size = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            size += stream.write(member)
            if size >= target_bytes:
                break
    filesystem.move(temp_path, f"{path}/{name}")
    return size
