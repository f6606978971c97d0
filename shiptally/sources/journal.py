"""Feed journals, which record every row a job has ingested from a feed, valid or not.

A job writes its journal, quarantine table and results in one atomic commit, so a restarted job
sees either all of a batch or none of it. Input is deduplicated against the ids in the journal,
which makes ingestion idempotent for late or redelivered rows.
"""

from collections.abc import Collection
from functools import reduce
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros, when

from shiptally.functions.times import MICROS_PER_DAY
from shiptally.sources.store import Commit, Store

MAX_TIME_RANGES = 32

# Scans skip only whole pages, and the default 20,000 rows span many values even in a sorted file.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


def quarantine_table_name(journal: str) -> str:
    return f"{journal}_quarantine"


def received_at_range_filter(feed_df: DataFrame, margin_micros: int = 0) -> Column:
    """Build a pushdown predicate for the `received_at` ranges that a batch covers.

    A late row adds its own short range instead of widening the filter to all the time since. If
    there are more than `MAX_TIME_RANGES` ranges, they are merged across the smallest gaps.
    """
    micros = unix_micros("received_at")
    weekly_bounds_df = (
        feed_df.groupBy(floor(micros / (7 * MICROS_PER_DAY)))
        .agg(F.min(micros), F.max(micros))
        .dropna()
    )
    ranges = sorted(
        (low - margin_micros, high + margin_micros)
        for _, low, high in weekly_bounds_df.collect()
    )
    if not ranges:
        return lit(False)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges) if end < start]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], *(bound for gap in largest_gaps for bound in gap), ranges[-1][1]]
    )
    timestamps = (timestamp_micros(lit(bound)) for bound in bounds)
    return reduce(
        or_,
        (
            col("received_at").between(*time_range)
            for time_range in batched(timestamps, 2)
        ),
    )


def filter_new_rows(
    store: Store, journal: str, feed_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Deduplicate the feed by key and drop rows already in the journal or its quarantine table."""
    deduplicated_df = feed_df.dropDuplicates(list(key_columns))
    tables = list(filter(store.has_written, [journal, quarantine_table_name(journal)]))
    if not tables:
        return deduplicated_df
    history_df = store.read_together(
        tables, dict(feed_df.select(*key_columns, "received_at").dtypes)
    )
    # Duplicates share the original's `received_at`, so scan only the batch's time ranges.
    return deduplicated_df.join(
        history_df.filter(received_at_range_filter(feed_df)),
        list(key_columns),
        "left_anti",
    ).select(feed_df.columns)


def write_journal(
    commit: Commit,
    journal: str,
    validated_df: DataFrame,
    quarantine_only_columns: Collection[str] = (),
    sorted_by: Collection[str] = (),
) -> DataFrame:
    """Append rows to the journal or its quarantine table by `verdict`; return the valid rows."""
    is_valid = col("verdict") == "valid"
    routed_df = validated_df.withColumns(
        {"table": when(is_valid, journal).otherwise(quarantine_table_name(journal))}
        | {column: when(~is_valid, col(column)) for column in quarantine_only_columns}
    ).sortWithinPartitions("table", *sorted_by)
    full_schema = dict(validated_df.dtypes)
    journal_schema = {
        name: dtype
        for name, dtype in full_schema.items()
        if name not in ("verdict", *quarantine_only_columns)
    }
    schemas = {journal: journal_schema, quarantine_table_name(journal): full_schema}
    return commit.append_split(
        routed_df, schemas, **(SMALL_PAGE_OPTIONS if sorted_by else {})
    )(journal)
