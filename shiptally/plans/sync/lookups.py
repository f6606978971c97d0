"""Lookups that enrich records from other streams, and change detection for their results.

The first segment of a stream name is its `connection` and the second is its `source`. By default,
a lookup only matches streams with the same connection and source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
)

from shiptally.model.columns import to_select_exprs
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.plans.sync.catalog import StreamKind
from shiptally.sources import Store

STREAM_SCOPE_COLUMNS = ("connection", "source")


@dataclass(frozen=True)
class Lookup:
    """Aggregates of `source` rows, joined on record column `ours` = source column `theirs`.

    `source` is a stream kind, or the name of a table with a `stream` column and a changelog.
    `takes` maps output names to SQL aggregates, and `reads` lists the columns they depend on.
    If `ours` is an array column, each aggregate becomes a map keyed by array element.
    """

    source: StreamKind | str
    ours: str
    theirs: str
    takes: Mapping[str, str]
    reads: Sequence[str]
    shared: Sequence[str] = STREAM_SCOPE_COLUMNS

    @property
    def table(self) -> str:
        return self.source if isinstance(self.source, str) else self.source.table

    def sought_by(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per record and lookup key (`sought`), with `shared` and extra columns."""
        key_column = col(self.ours)
        lookup_key = (
            explode(array_distinct(key_column))
            if self._is_list(records)
            else key_column
        )
        return records.select(*extra_columns, *self.shared, lookup_key.alias("sought"))

    def results(self, store: Store, records: DataFrame | None) -> DataFrame:
        """Compute the aggregates for the lookup keys in `records`, or for all keys if None."""
        table = store.table(self.table)
        if records is None:
            rows = table.rows()
        else:
            rows = table.rows_with(
                self.sought_by(records).select("sought").toDF(self.theirs)
            )
        return prepare_for_skew_join(
            self._grouped(rows).agg(*map(expr, to_select_exprs(self.takes)))
        )

    def joined(self, records: DataFrame, results: DataFrame) -> DataFrame:
        """Left join the aggregates onto the records, leaving nulls where there is no match."""
        join_keys = [*self.shared, "sought"]
        if not self._is_list(records):
            keyed_records = records.withColumn("sought", col(self.ours))
            return keyed_records.join(results, join_keys, "left").drop("sought")
        entries = {name: collect_list(struct("sought", name)) for name in self.takes}
        map_columns = [
            map_from_entries(pairs).alias(name) for name, pairs in entries.items()
        ]
        matches = (
            self.sought_by(records, "line_id")
            .join(results, join_keys)
            .groupBy("line_id")
            .agg(*map_columns)
        )
        return records.join(matches, "line_id", "left")

    def changed_values(self, changes: DataFrame) -> DataFrame:
        """Return the lookup keys (`sought`) whose results may be affected by source `changes`.

        A snapshot replaces every record in its stream, mostly with identical values, so the values
        are compared to skip unchanged keys.
        """
        input_values = struct(*self.reads)
        has_changed = (F.sum("_sign") != 0) | (
            F.min(input_values) != F.max(input_values)
        )
        flagged_keys = self._grouped(changes).agg(has_changed.alias("differs"))
        return flagged_keys.filter("differs AND sought IS NOT NULL").drop("differs")

    def _grouped(self, rows: DataFrame):
        return with_stream_scope(rows).groupBy(
            *self.shared, col(self.theirs).alias("sought")
        )

    def _is_list(self, records: DataFrame) -> bool:
        return dict(records.dtypes)[self.ours].startswith("array")


def build_latest_lookup(
    kind: StreamKind, record_key: str, source_key: str, /, **columns: str
) -> Lookup:
    """Build a lookup of the latest matching record's `columns`, given as `alias="column"`."""
    ordering = f"struct({', '.join(kind.recency)})"
    aggregates = {
        name: f"max_by({column}, {ordering})" for name, column in columns.items()
    }
    return Lookup(kind, record_key, source_key, aggregates, list(columns.values()))


def with_stream_scope(rows: DataFrame) -> DataFrame:
    """Add the `connection` and `source` columns, parsed from each row's stream name."""
    return rows.selectExpr(
        "*",
        "split_part(stream, '__', 1) AS connection",
        "split_part(stream, '__', 2) AS source",
    )
