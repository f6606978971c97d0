"""Row-level expressions built entirely from Spark's built-in functions.

`json`, `keys` and `uris` take and return SQL expression strings, because the declarative mappings
that use them are written in SQL. The other modules take and return Columns.
"""
