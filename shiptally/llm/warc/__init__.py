"""Write web pages as WARC archives (ISO 28500) and read archives in parallel.

Each record is a separate gzip member. Payloads are deduplicated: a payload shared by several pages
is stored once in a response record, and the other pages get a revisit record that refers to it. The
reader splits files into byte ranges, so many tasks can read one large archive without an index.

Tasks open files directly through `pyarrow.fs`, so the folder must be accessible that way from every
executor: a shared mount, HDFS or an object store.

A null or empty `html` is written as an empty payload and a null `url` as `about:blank`. Large pages
are never split across records. Among pages with identical payloads, the smallest `page_id` gets the
response record, with nulls ordered last. Duplicate rows each get a record of the same type. Extra
columns are ignored. Empty input produces no files when writing and no records when reading.
"""

from shiptally.llm.warc.reading import list_archives, read_archives, resolve_revisits
from shiptally.llm.warc.writing import write_archives

__all__ = ["list_archives", "read_archives", "resolve_revisits", "write_archives"]
