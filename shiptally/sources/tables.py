"""Parquet table layout, with partition pruning for reads and updates.

A partitioned table is written with `partitionBy("_slot", "_bucket")`. The slot is a hash of the
row's owner and the bucket a hash of its key, so the partition count is bounded for any data.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from shiptally.sources.files import HadoopFolder
from shiptally.sources.layout import to_ddl

SLOT, BUCKET = PARTITION = ("_slot", "_bucket")
NUM_SLOTS = 8
MAX_BUCKETS = 4096
FOLDERS_PER_PARTITION = 8

BUCKET_BYTES_SETTING = "spark.shiptally.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20


def owner_slot(owner: Column) -> Column:
    return (
        when(owner.isNull(), 0)
        .otherwise(pmod(xxhash64(owner), lit(NUM_SLOTS)))
        .cast("int")
    )


def estimate_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of buckets for `size_bytes` at the session's target bucket size."""
    target_bytes = int(
        spark.conf.get(BUCKET_BYTES_SETTING, None) or DEFAULT_BUCKET_BYTES
    )
    return min(MAX_BUCKETS, max(1, size_bytes // target_bytes))


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: hash-partition by `owner`, bucket by `key`, then sort by `sorted_by`."""

    key: Sequence[str] = ()
    owner: str | None = None
    sorted_by: Sequence[str] = ()
    buckets: int = 1

    def known_from(self, columns: Collection[str]) -> dict[str, Column]:
        """Return expressions for the partition columns that can be derived from `columns`."""
        partition_exprs = (
            {SLOT: owner_slot(col(self.owner))} if self.owner in columns else {}
        )
        if self.key and set(self.key) <= set(columns):
            partition_exprs[BUCKET] = pmod(xxhash64(*self.key), lit(self.buckets)).cast(
                "int"
            )
        return partition_exprs

    def placed(self, df: DataFrame, gather: bool | None = None) -> DataFrame:
        """Add the partition columns. `gather` rebalances on them, trading a shuffle for fewer files.

        By default the shuffle is skipped when there is one bucket. Each task then writes at most
        one file per slot, and rebalancing would send all of an owner's rows to one shuffle
        partition.
        """
        if gather is None:
            gather = self.buckets > 1
        df = df.withColumns(
            dict.fromkeys(PARTITION, lit(0)) | self.known_from(df.columns)
        )
        return df.hint("rebalance", *PARTITION) if gather else df


BY_ORIGIN_AND_ID = Partitioning(["id"], "origin")


@dataclass(frozen=True)
class Table:
    """A table stored in `paths` under `data`. Columns missing from older files are read as null."""

    spark: SparkSession
    data: HadoopFolder
    columns: dict[str, str]
    paths: Sequence[str] = ()
    partitioning: Partitioning | None = None

    def rows(self) -> DataFrame:
        if self.partitioning:
            return self.located().drop(*self._location)
        return self._scan(self.columns)

    def located(self) -> DataFrame:
        """Read the table including the partition columns derived from its paths."""
        return self._scan(self.columns | self._location, basePath=self.data.path)

    def rows_of(self, owner: str | None) -> DataFrame:
        """Read one owner's rows, using a partition filter so that Spark prunes the other slots."""
        owner_lit = lit(owner).cast("string")
        matches_owner = (col(SLOT) == owner_slot(owner_lit)) & owner_lit.eqNullSafe(
            col(self.partitioning.owner)
        )
        return self.located().filter(matches_owner).drop(*self._location)

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match `keys_df`, using a semi join on all of its columns."""
        return (
            self.near(keys_df)
            .rows()
            .join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def only(self, paths: Iterable[str]) -> "Table":
        return replace(self, paths=list(paths))

    def by_partition(self) -> "Table":
        """Return the same table with each write-level path expanded into its partition paths."""

        def expand_path(path: str) -> list[str]:
            is_write_root = self.partitioning and not _parse_partition_values(path)
            return (
                self.data.glob(f"{path}/{SLOT}=*/{BUCKET}=*")
                if is_write_root
                else [path]
            )

        return self.only(
            partition_path
            for path in self.paths
            for partition_path in expand_path(path)
        )

    def near(self, keys_df: DataFrame) -> "Table":
        """Prune the table to the partitions that can contain the given keys."""
        partition_exprs = (
            self.partitioning.known_from(keys_df.columns) if self.partitioning else {}
        )
        # A bucketed table that still fits in one bucket is too small to justify a pruning job.
        if (
            not partition_exprs
            or not self.paths
            or (BUCKET in partition_exprs and self.partitioning.buckets == 1)
        ):
            return self
        typed_keys_df = keys_df.select(
            *(col(name).cast(self.columns[name]) for name in keys_df.columns)
        )
        partitions = set(
            map(
                tuple,
                typed_keys_df.select(*partition_exprs.values()).distinct().collect(),
            )
        )
        paths = self.by_partition().paths
        return self.only(
            p
            for p in paths
            if tuple(map(_parse_partition_values(p).get, partition_exprs)) in partitions
        )

    def within(self, partitions: Collection[tuple[int | None, int | None]]) -> "Table":
        """Prune the table to the given (slot, bucket) `partitions`, where None is a wildcard."""

        def matches_partition(path: str) -> bool:
            slot, bucket = map(_parse_partition_values(path).get, PARTITION)
            return any(
                candidate in partitions
                for candidate in product((slot, None), (bucket, None))
            )

        if not partitions:
            return self.only([])
        if (None, None) in partitions or (
            (None, 0) in partitions and self.partitioning.buckets == 1
        ):
            return self
        return self.only(filter(matches_partition, self.by_partition().paths))

    def holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the folders with rows selected by `filter_fn`, reading only the columns it needs."""
        if not self.paths:
            return []
        locations_df = filter_fn(self.located()).select(*self._location)
        return [
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in locations_df.distinct().collect()
        ]

    def fragments(self) -> list[str]:
        """Return the folders to compact: the most recent ones of partitions that have too many.

        A folder larger than all newer ones combined is skipped, so both a partition's folder count
        and its write amplification grow only logarithmically with its size.
        """
        if len(self.paths) < FOLDERS_PER_PARTITION:
            return []
        paths_by_partition, paths_to_compact = {}, []
        for path in self.by_partition().paths:
            paths_by_partition.setdefault(
                tuple(_parse_partition_values(path).values()), []
            ).append(path)
        for paths in paths_by_partition.values():
            if len(paths) >= FOLDERS_PER_PARTITION:
                sizes = list(map(self.data.size, paths))
                start_indices = (
                    i for i in range(len(paths) - 1) if sizes[i] <= sum(sizes[i + 1 :])
                )
                paths_to_compact += paths[next(start_indices, len(paths)) :]
        return paths_to_compact

    def buckets_needed(self) -> int:
        """Return the required bucket count, which grows once bucket 0 is twice the target size.

        Bucket 0 serves as a sample for all buckets.
        """
        buckets = self.partitioning.buckets
        if BUCKET not in self.partitioning.known_from(self.columns):
            return buckets
        sample_paths = [
            path
            for path in self.by_partition().paths
            if _parse_partition_values(path)[BUCKET] == 0
        ]
        return min(
            MAX_BUCKETS,
            buckets
            * estimate_bucket_count(self.spark, sum(map(self.data.size, sample_paths))),
        )

    @property
    def _location(self) -> dict[str, str]:
        partition_schema = dict.fromkeys(PARTITION if self.partitioning else (), "int")
        return {"write": "string", "table": "string"} | partition_schema

    def _scan(self, columns: dict[str, str], **options: str) -> DataFrame:
        if not self.paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).options(**options)
        return reader.parquet(*(self.data / path for path in self.paths))


def prune_tables_by_keys(
    tables: dict[str, Table], key_dfs: Sequence[DataFrame]
) -> list[Table]:
    """Prune partitions like `Table.near`, for several tables and key DataFrames in one Spark job.

    Each key's `table` column names its table. At most one row per table partition is collected.
    """
    partition_specs = {
        name: table.partitioning or Partitioning() for name, table in tables.items()
    }
    names_by_spec: dict[str, list[str]] = {}
    for name, partition_spec in partition_specs.items():
        names_by_spec.setdefault(repr(partition_spec), []).append(name)

    def select_partitions(keys_df: DataFrame, names: list[str]) -> DataFrame:
        partition_exprs = partition_specs[names[0]].known_from(keys_df.columns)
        partition_cols = (
            partition_exprs.get(column, lit(None).cast("int")) for column in PARTITION
        )
        return keys_df.filter(col("table").isin(names)).select("table", *partition_cols)

    partition_dfs = [
        select_partitions(keys_df, names)
        for keys_df in key_dfs
        for names in names_by_spec.values()
    ]
    partitions_by_table = {name: set() for name in tables}
    for name, *partition in (
        reduce(DataFrame.union, partition_dfs).distinct().collect()
        if partition_dfs
        else ()
    ):
        partitions_by_table[name].add(tuple(partition))
    return [table.within(partitions_by_table[name]) for name, table in tables.items()]


def _parse_partition_values(path: str) -> dict[str, int]:
    segments = (segment.partition("=") for segment in path.split("/"))
    return {name: int(value) for name, _, value in segments if name in PARTITION}
