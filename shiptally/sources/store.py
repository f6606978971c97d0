"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every result to a new folder under `data/`. A small JSON file under `commits/` then
records the folders of each table and each job's input progress. Readers use the latest commit
file, so they never see partial writes, and a job that fails midway leaves the store unchanged.
Committed data is never overwritten or deleted, and only one job may write at a time.

Models are partitioned by origin and id, and a job may replace a subset of a table's partitions.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from shiptally.functions.json import allow_duplicate_json_keys
from shiptally.model import MODELS
from shiptally.sources.export import Export
from shiptally.sources.files import HadoopFolder, OwnedFolder
from shiptally.sources.models import Models
from shiptally.sources.scratch import parquet_writer
from shiptally.sources.tables import (
    BUCKET,
    BY_ORIGIN_AND_ID,
    PARTITION,
    Partitioning,
    Table,
    prune_tables_by_keys,
)


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. The failed job is safe to retry."""


class Store(Models):
    """A snapshot of the store in `folder`, taken when it is opened.

    A store initialized from an `export` falls back to it for tables that it has not written yet.
    """

    def __init__(self, spark: SparkSession, folder: str, export: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(spark, folder)
        self.data = HadoopFolder(spark, self.folder / "data")
        self.version, self.state = self._load()
        export = self.state["export"] or export
        self.export = Export(spark, export) if export else None
        self._publishing = Lock()
        allow_duplicate_json_keys(spark)

    def tables(self) -> Collection[str]:
        return self.state["tables"].keys() | (
            self.export.tables() if self.export else ()
        )

    def __contains__(self, table: str) -> bool:
        return self.has_written(table) or (
            self.export is not None and table in self.export
        )

    def has_written(self, table: str) -> bool:
        return table in self.state["tables"]

    def sole_writer(self, table: str) -> str | None:
        """Return the job recorded by `Commit.sign`, or None if the table was written to since."""
        return self.state["tables"].get(table, {}).get("sole_writer")

    def has_columns(self, table: str, columns: dict[str, str]) -> bool:
        """Return whether the store has written the table with at least these columns and types."""
        return (
            self.has_written(table)
            and columns.items() <= self.table(table).columns.items()
        )

    def table(self, name: str) -> Table:
        """Return a committed table by name."""
        return self.described(**self.state["tables"][name])

    def described(
        self, columns: dict[str, str], paths=(), partitioning=None, **_
    ) -> Table:
        """Build a `Table` from its entry in a commit file."""
        partition_spec = partitioning and Partitioning(**partitioning)
        return Table(self.spark, self.data, columns, paths, partition_spec)

    def read(self, table: str) -> DataFrame:
        if self.export and not self.has_written(table):
            return self.export.read(table)
        return self.table(table).rows()

    def read_like(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read a committed table, or return an empty DataFrame with the schema of `template_df`."""
        return self.table_like(table, template_df).rows()

    def table_like(self, name: str, template_df: DataFrame) -> Table:
        return (
            self.table(name)
            if self.has_written(name)
            else self.described(dict(template_df.dtypes))
        )

    def read_together(
        self,
        tables: Collection[str],
        columns: dict[str, str],
        key_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Read the shared columns of several committed tables, plus each row's source `table`.

        Uses one scan for partitioned tables and one for the rest. If `key_dfs` are given, each with
        a `table` column, the scan is pruned to the partitions that can contain those keys.
        """
        scans = self.together(tables, columns, key_dfs)
        return reduce(
            DataFrame.union,
            (scan.located().drop("write", *PARTITION) for scan in scans),
        )

    def together(
        self,
        tables: Collection[str],
        columns: dict[str, str],
        key_dfs: Sequence[DataFrame] = (),
    ) -> list[Table]:
        """Group the tables' paths into one `Table` per scan of `read_together`."""
        unpartitioned = []
        partitioned = []
        tables_by_name = {name: self.table(name) for name in tables}
        for table in (
            prune_tables_by_keys(tables_by_name, key_dfs)
            if key_dfs
            else tables_by_name.values()
        ):
            (partitioned if table.partitioning else unpartitioned).extend(table.paths)
        scans = (
            [Table(self.spark, self.data, columns, unpartitioned)]
            if unpartitioned or not partitioned
            else []
        )
        if partitioned:
            scans.append(
                Table(self.spark, self.data, columns, partitioned, Partitioning())
            )
        return scans

    def by_origin(self, name: str, origin: str | None) -> DataFrame:
        if (
            self.has_columns(name, {"origin": "string"})
            and self.table(name).partitioning
        ):
            return self._conformed(name, self.table(name).rows_of(origin))
        return super().by_origin(name, origin)

    def mark(self, name: str, default=None):
        """Return the last committed value of a job's progress marker."""
        return self.state["marks"].get(name, default)

    def paths(self, table: str) -> list[str]:
        """Return the data folders of a committed table."""
        return [self.data / path for path in self.table(table).paths]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: replaced data, and output of killed or still running jobs."""
        referenced = {
            path for table in self.state["tables"].values() for path in table["paths"]
        }
        ancestors = {
            path.rsplit("/", depth)[0]
            for path in referenced
            for depth in range(1, path.count("/") + 1)
        }
        unused, patterns = [], ["write=*"]
        for pattern in patterns:
            candidates = set(self.data.glob(pattern)) - referenced
            patterns += [f"{path}/*=*" for path in candidates & ancestors]
            unused += candidates - ancestors
        return [self.data / path for path in sorted(unused)]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Commit the block's writes atomically, or roll them back if the block raises."""
        if not self.version and self.folder.last("*.parquet"):
            raise ValueError(
                f"{self.folder.path} holds an export, which a store there would hide"
            )
        commit = Commit(self)
        try:
            yield commit
        except Exception:
            for folder in commit.folders:
                folder.discard()
            raise
        if commit.tables or commit.marks:
            with self._publishing:
                self._publish(commit)

    def _publish(self, commit: "Commit") -> None:
        state = {"export": self.export.folder.path if self.export else None}
        for section, changes in {
            "tables": commit.tables,
            "marks": commit.marks,
        }.items():
            state[section] = {
                k: v
                for k, v in (self.state[section] | changes).items()
                if v is not None
            }
        if not self.folder.create(_commit_file(self.version + 1), json.dumps(state)):
            raise ConcurrentCommitError(f"another job has changed {self.folder.path}")
        self.version, self.state = self.version + 1, state

    def _load(self) -> tuple[int, dict]:
        """Load the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if version == 0:
            return 0, {"export": None, "tables": {}, "marks": {}}
        return version, json.loads(self.folder.read_text(_commit_file(version)))


class Commit:
    """Staged changes not yet visible to readers. Threads may write different tables in parallel."""

    def __init__(self, store: Store):
        self.store = store
        self.tables: dict[str, dict | None] = {}
        self.marks: dict = {}
        self.folders: list[OwnedFolder] = []

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partitioning: Partitioning | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with `rows`, or just the folders listed in `only`.

        Returns the written rows. The table keeps its partitioning unless a new one is given.
        """
        current = self._table(table)
        existing_paths = (
            [] if only is None else (current.by_partition() if only else current).paths
        )
        replaced_paths = set(only or ())
        partition_spec = partitioning or current.partitioning
        return self._write(
            table,
            rows,
            partition_spec,
            [path for path in existing_paths if path not in replaced_paths],
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the store's own data for a table and return the written rows."""
        current = self._tidied(table)
        return self._write(table, rows, current.partitioning, current.paths)

    def create(
        self,
        table: str,
        template_df: DataFrame,
        partitioning: Partitioning | None = None,
    ) -> None:
        """Create an empty table if it does not exist, without running a Spark job."""
        if not self._entry(table):
            self._enter(
                table,
                dict(template_df.dtypes),
                [],
                partitioning or self._table(table).partitioning,
            )

    def append_split(
        self, rows: DataFrame, schemas: dict[str, dict[str, str]], **writer_options: str
    ) -> Callable[[str], DataFrame]:
        """Append to several tables in one pass, routing each row by its `table` column.

        If any of the tables is a model, all are partitioned like models. Returns a function that
        reads the newly appended rows of a given table.
        """
        current_tables = {table: self._tidied(table) for table in schemas}
        default_spec = BY_ORIGIN_AND_ID if MODELS.keys() & schemas else None
        if default_spec:
            rows = default_spec.placed(rows, gather=False)
        partition_cols = ["table", *PARTITION] if default_spec else ["table"]
        bucket_overrides = [
            when(col("table") == table, partition_spec.known_from(rows.columns)[BUCKET])
            for table in schemas
            if (partition_spec := current_tables[table].partitioning)
            and partition_spec.buckets > 1
        ]
        if bucket_overrides:
            rows = rows.withColumn(BUCKET, coalesce(*bucket_overrides, BUCKET))
            rows = rows.hint("rebalance", *partition_cols)
        folder = self._new_folder()
        parquet_writer(rows).options(**writer_options).partitionBy(
            *partition_cols
        ).parquet(folder.path)
        new_paths = {}
        for table, columns in schemas.items():
            table_dir = f"table={table}"
            new_paths[table] = (
                [f"{folder.name}/{table_dir}"] if folder.exists(table_dir) else []
            )
            paths = [*current_tables[table].paths, *new_paths[table]]
            self._enter(
                table,
                columns,
                paths,
                current_tables[table].partitioning or default_spec,
            )
        return lambda table: self._table(table).only(new_paths[table]).rows()

    def replace_split(
        self, rows: DataFrame, schemas: dict[str, dict[str, str]]
    ) -> None:
        """Overwrite several tables in one pass, routing rows as `append_split` does."""
        for table in schemas:
            self.drop(table)
        self.append_split(rows, schemas)

    def drop(self, table: str) -> None:
        """Remove a table from the store's metadata without deleting its files."""
        self.tables[table] = None

    def rename(self, table: str, new_name: str) -> None:
        """Rename a written table without copying data, replacing any table named `new_name`."""
        entry = self._entry(table)
        self.tables[new_name] = entry and {
            key: entry[key] for key in entry if key != "sole_writer"
        }
        self.drop(table)

    def sign(self, table: str, writer: str) -> None:
        """Record `writer` as the table's sole writer. The next write clears this."""
        self.tables[table] = self._entry(table) | {"sole_writer": writer}

    def mark(self, name: str, value) -> None:
        """Set a progress marker to any JSON value; None deletes it."""
        self.marks[name] = value

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_spec: Partitioning | None,
        retained_paths: Collection[str],
    ) -> DataFrame:
        path = f"{self._new_folder().name}/table={table}"
        if partition_spec:
            partitioned_df = (
                rows if BUCKET in rows.columns else partition_spec.placed(rows)
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                *PARTITION, *partition_spec.sorted_by
            )
            writer = parquet_writer(sorted_df).partitionBy(*PARTITION)
        else:
            writer = parquet_writer(rows)
        writer.parquet(self.store.data / path)
        columns = {name: dtype for name, dtype in rows.dtypes if name not in PARTITION}
        self._enter(table, columns, [*retained_paths, path], partition_spec)
        return self._table(table).only([path]).rows()

    def _tidied(self, table: str) -> Table:
        """Rebucket the table or compact its small folders if needed, and return it."""
        current = self._table(table)
        partition_spec = current.partitioning
        if (
            partition_spec
            and current.paths
            and (buckets := current.buckets_needed()) > partition_spec.buckets
        ):
            self.replace(
                table,
                current.rows(),
                partitioning=replace(partition_spec, buckets=buckets),
            )
        elif paths_to_compact := current.fragments():
            self.replace(
                table, current.only(paths_to_compact).rows(), only=paths_to_compact
            )
        return self._table(table)

    def _enter(
        self,
        table: str,
        columns: dict,
        paths: list,
        partition_spec: Partitioning | None,
    ) -> None:
        serialized_spec = partition_spec and asdict(partition_spec)
        self.tables[table] = {
            "columns": columns,
            "paths": paths,
            "partitioning": serialized_spec,
        }

    def _new_folder(self) -> OwnedFolder:
        folder = OwnedFolder(self.store.spark, self.store.data / "write=")
        self.folders.append(folder)
        return folder

    def _entry(self, table: str) -> dict | None:
        return self.tables.get(table, self.store.state["tables"].get(table))

    def _table(self, name: str) -> Table:
        """Return the table including staged changes, or an empty one with default partitioning."""
        if entry := self._entry(name):
            return self.store.described(**entry)
        partition_spec = BY_ORIGIN_AND_ID if name in MODELS else None
        export = self.store.export
        if partition_spec and export is not None and name in export:
            partition_spec = export.partitioning(name)
        return Table(self.store.spark, self.store.data, {}, partitioning=partition_spec)


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"
