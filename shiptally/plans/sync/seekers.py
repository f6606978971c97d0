"""Reverse index for finding the resolved records that reference a lookup key without a full scan.

Resolved records are bucketed by `unit`, so those affected by a change such as a renamed epic can be
in any bucket. Once there are several buckets, an index table maps the hash of each lookup key to
the units that reference it. A changed key then requires reading only its index bucket and the
buckets of the units listed there.

The index is append-only: an entry is added when a unit first references a key and is never deleted.
Stale entries, like hash collisions, only produce extra candidate units.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shiptally.operators.frames import union_all
from shiptally.plans.sync.lookups import Lookup
from shiptally.sources import Commit, Store
from shiptally.sources.scratch import materialize
from shiptally.sources.tables import Partitioning


@dataclass(frozen=True)
class ReverseLookupIndex:
    """Index from the keys of `lookups` to the records that reference them in table `resolved`."""

    store: Store
    resolved: str
    lookups: Sequence[Lookup]

    @property
    def table(self) -> str:
        return f"seekers_in_{self.resolved}"

    def of(self, lookup: Lookup, changed_keys: DataFrame) -> DataFrame:
        """Return the `unit` and `line_id` of the records that reference any of `changed_keys`."""
        resolved_table = self.store.table(self.resolved)
        if self.store.has_written(self.table):
            index_entries = self.store.table(self.table).rows_with(
                changed_keys.select(self._hashed(lookup))
            )
            resolved_table = resolved_table.near(
                materialize(index_entries.select("unit"))
            )
        references = lookup.sought_by(resolved_table.rows(), "unit", "line_id")
        return references.join(changed_keys, changed_keys.columns, "semi").select(
            "unit", "line_id"
        )

    def follow(
        self, commit: Commit, old_records: DataFrame, new_records: DataFrame
    ) -> None:
        """Update the index for a commit that replaces some units' old records with new ones."""
        if self.store.has_written(self.table):
            commit.append(
                self.table,
                self._entries(new_records).subtract(self._entries(old_records)),
            )
        elif (
            self.lookups
            and (num_buckets := self.store.table(self.resolved).buckets_needed()) > 1
        ):
            entries = self._entries(self.store.read(self.resolved)).union(
                self._entries(new_records)
            )
            partitioning = Partitioning(
                ["value"], sorted_by=["value"], buckets=num_buckets
            )
            commit.replace(self.table, entries.distinct(), partitioning=partitioning)

    def _entries(self, records: DataFrame) -> DataFrame:
        return union_all(
            lookup.sought_by(records, "unit")
            .filter("sought IS NOT NULL")
            .select(self._hashed(lookup), "unit")
            for lookup in self.lookups
        )

    def _hashed(self, lookup: Lookup) -> Column:
        lookup_key = col("sought").try_cast(
            self.store.table(lookup.table).columns[lookup.theirs]
        )
        qualified_column = lit(f"{lookup.table}.{lookup.theirs}")
        return xxhash64(qualified_column, *lookup.shared, lookup_key).alias("value")
