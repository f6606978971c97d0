"""Serialize and parse WARC records: header fields, a blank line, a content block and two CRLFs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyarrow import fs

VERSION = b"WARC/1.1"
VERSION_PREFIX = b"WARC/1."
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END

# Custom header; the WARC standard allows extension fields.
PAGE_ID_HEADER = "Page-ID"


class Record(NamedTuple):
    """A WARC record. Field names are case-insensitive, so parsing lowercases them."""

    fields: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            VERSION,
            *(f"{name}: {value}".encode() for name, value in fields.items()),
        ]
        return b"".join([LINE_END.join(lines), BLANK_LINE, self.block, BLANK_LINE])

    @classmethod
    def parse(cls, data: bytes) -> "Record | None":
        """Parse `data`, returning None unless it is exactly one valid record."""
        header, _, body = data.partition(BLANK_LINE)
        unfolded = header.replace(LINE_END + b" ", b" ").replace(LINE_END + b"\t", b" ")
        lines = (
            line.partition(":")
            for line in unfolded.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block = body[: -len(BLANK_LINE)]
        length = fields.get("content-length", "")
        is_complete = (
            body.endswith(BLANK_LINE)
            and length.isdecimal()
            and int(length) == len(block)
        )
        has_valid_header = (
            header.startswith(VERSION_PREFIX)
            and {"warc-type", "warc-record-id"} <= fields.keys()
        )
        return cls(fields, block) if is_complete and has_valid_header else None

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers. Transfer and content encodings are not decoded."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to an Arrow filesystem and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
