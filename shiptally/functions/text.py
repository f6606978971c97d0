"""Tokenization, number parsing and filter predicates for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
    when,
)

FilterValue = str | Sequence[str] | None


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, combining marks and digits, in order."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return transform(words, lambda word: lower(word))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal like ' -2.5 ' as a double. Anything else, including '1e3', is null."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double"))


def is_not_empty(column: str) -> Column:
    """Return a predicate that filters out nulls and empty strings."""
    return col(column) != ""


def differs(column: str, value: str) -> Column:
    """Return a null-safe inequality predicate, which is true when the column is null."""
    return ~col(column).eqNullSafe(value)


def is_filter_set(filter_value: FilterValue) -> bool:
    """Return whether a filter has a value. The empty string counts as a value."""
    return isinstance(filter_value, str) or bool(filter_value)


def matches_filter(column: Column | str, filter_value: FilterValue) -> Column:
    """Return a predicate matching one or more values. An unset filter matches every row."""
    if not is_filter_set(filter_value):
        return lit(True)
    values = [filter_value] if isinstance(filter_value, str) else list(filter_value)
    return (col(column) if isinstance(column, str) else column).isin(values)
