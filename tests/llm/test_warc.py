"""All pages, URLs and archives in these tests are synthetic, including the corrupt ones."""

import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from shiptally.llm import jobs, warc
from shiptally.llm.warc.reading import GZIP_MAGIC, ArchiveReader
from shiptally.llm.warc.records import Record
from shiptally.statements import load_statement
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose, with_conflicting_columns
from tests.support import assert_matches_sql, rows
from tests.test_task_failures import inject_task_failure

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)


def make_gzip_member(record_id: int, block: bytes, level: int = 6) -> bytes:
    """Build a gzipped WARC record as a third-party tool would write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
    )
    header += f"Note: folded\r\n\tline\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level, mtime=0)


def read_in_splits(data: bytes, split: int) -> list[tuple]:
    records = []
    for start in range(0, len(data), split):
        members = ArchiveReader(pa.BufferReader(data)).members_of(
            start, min(start + split, len(data))
        )
        records += [
            (offset, length, record and record.block)
            for offset, length, record in members
        ]
    return records


def expected_record_layout(
    members: list[bytes], blocks: list[bytes | None]
) -> list[tuple]:
    lengths = list(map(len, members))
    return list(zip(accumulate(lengths, initial=0), lengths, blocks))


@pytest.mark.parametrize("split", [1, 2, 3, 7, 100, 1000, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        GZIP_MAGIC * 40,
        prose(1, 40).encode(),
        gzip.compress(b"no record"),
        b"\r\n\r\n",
    ]
    members = [
        make_gzip_member(n, block, level=n % 2 * 6)
        for n, block in enumerate(blocks * 2)
    ]
    assert read_in_splits(b"".join(members), split) == expected_record_layout(
        members, blocks * 2
    )


@pytest.mark.parametrize("split", [997, 20_011, 70_001])
def test_archive_nested_in_payload_yields_no_extra_records(split):
    rng = random.Random(0)
    inner = b"".join(make_gzip_member(n, rng.randbytes(2000)) for n in range(100))
    blocks = [
        b"first",
        inner,
        inner[: len(make_gzip_member(0, b""))],
        b"between",
        inner,
    ]
    members = [make_gzip_member(n, block, level=0) for n, block in enumerate(blocks)]
    assert read_in_splits(b"".join(members), split) == expected_record_layout(
        members, blocks
    )


@pytest.mark.parametrize("split", [50, 333, 10**6])
def test_corrupt_members_are_reported_once_without_losing_valid_records(split):
    blocks = [prose(n, 20).encode() for n in range(8)]
    members = [make_gzip_member(n, block) for n, block in enumerate(blocks)]
    members[0] = b"junk"
    members[3] = members[3][:-6] + b"\xff" + members[3][-5:]
    members[5] = gzip.compress(
        gzip.decompress(members[5]).replace(b"Length: ", b"Length: 1")
    )
    members[7] = members[7][:-20]
    expected = [None if n in (0, 3, 5, 7) else block for n, block in enumerate(blocks)]
    assert read_in_splits(b"".join(members), split) == expected_record_layout(
        members, expected
    )


def test_header_parsing_ignores_case_and_unfolds_lines():
    record = Record.parse(gzip.decompress(make_gzip_member(1, b"a\r\n\r\nb")))
    assert (record.fields["note"], record.payload) == ("folded line", b"a\r\n\r\nb")


def test_edge_case_pages_round_trip_with_small_files_and_splits(spark, tmp_path):
    injection_url = "https://a.example/é x\r\nWARC-Type: revisit"
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    pages = make_df(
        spark,
        [(n, injection_url if n % 2 else None, t) for n, t in enumerate(texts)],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "with blank and 100%")
    archives = warc.write_archives(
        with_conflicting_columns(pages), output_dir, NOON, archive_bytes=5000
    )
    assert (
        rows(archives) == rows(warc.list_archives(spark, output_dir))
        and archives.count() > 4
    )
    urls = ["about:blank", "https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"]
    expected = [
        (n, "response", urls[n % 2], (t or "").encode()) for n, t in enumerate(texts)
    ]
    for split_bytes in (700, 1 << 20):
        records = warc.read_archives(archives, split_bytes=split_bytes)
        assert (
            rows(records, "int(fields['page-id'])", "record_type", "url", "payload")
            == expected
        )


def test_payloads_are_deduplicated_unless_below_min_size(spark, tmp_path):
    long = "é" * 50
    short = "x" * 99
    other = "y" * 100
    inputs = [(5, long), (3, long), (3, long), (9, long), (9, long), (None, long)]
    inputs += [(1, short), (2, short), (6, None), (7, ""), (None, other), (None, other)]
    pages = make_df(
        spark, [(n, f"https://a.example/{n}", html) for n, html in inputs], PAGES_SCHEMA
    )
    archives = warc.write_archives(pages, str(tmp_path / "warc"), NOON)

    def expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3) if html == long and page_id != 3 else ("response", None)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    actual = rows(jobs.compute_record_digests(warc.read_archives(archives)))
    assert sorted(actual, key=repr) == sorted(
        (expected_row(*page) for page in inputs), key=repr
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*")
    )
    assert content.count(long.encode()) == 2
    assert content.count(b"WARC-Refers-To-Target-URI: https://a.example/3\r\n") == 4
    assert (
        content.count(b"WARC/1.1\r\n")
        == content.count(b"\r\nWARC-Date: 2025-01-02T12:00:00Z")
        == 12
    )


def test_task_retries_produce_identical_archives(spark, tmp_path, monkeypatch):
    def write_and_read_files(name: str) -> dict[str, bytes]:
        archives = warc.write_archives(
            pages, str(tmp_path / name), NOON, archive_bytes=3000
        )
        files = {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}
        assert archives.count() == len(files)
        return files

    pages = make_df(spark, [(n, None, prose(n % 20)) for n in range(30)], PAGES_SCHEMA)
    baseline = write_and_read_files("once")
    map_batches = warc.writing.map_batches
    monkeypatch.setattr(
        warc.writing,
        "map_batches",
        lambda *args: inject_task_failure(map_batches(*args)),
    )
    assert write_and_read_files("retried") == baseline


def test_empty_input_writes_no_records_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    pages = make_df(spark, [], PAGES_SCHEMA)
    archives = warc.write_archives(pages, str(tmp_path / "warc"), NOON)
    assert jobs.compute_record_digests(warc.read_archives(archives)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path), NOON)


def test_archived_pages_matches_reference_sql(spark, sample):
    archived = jobs.archived_pages(spark, sample)
    assert assert_matches_sql(archived, load_statement("archived_pages"), sample) > 0
