"""Incrementally ingest connector output files from a landing folder.

A run's files are stored under `origin=<connection>/run_started_at=<ISO time>/`, with special
characters percent-encoded as by Spark's `partitionBy`. A file outside this layout is treated as
its own run, timestamped with its modification time. Files are read in place, and arrival order
does not affect the result because late runs are applied in run order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from shiptally.functions.times import from_epoch_ms
from shiptally.operators.frames import union_all
from shiptally.plans.refresh.everything import CONVERSIONS
from shiptally.plans.sync.catalog import TIME_TYPES, StreamKind
from shiptally.plans.sync.conversion import get_stream_kinds
from shiptally.plans.sync.modes import load_records, materialize_records
from shiptally.sources import Commit, Store, open_store
from shiptally.sources.scratch import materialize, temporary_steps
from shiptally.streaming.runner import NO_FILE_AGE_LIMIT_OPTIONS, StreamJob, start

KNOWN_KINDS = tuple(get_stream_kinds(CONVERSIONS))

# A line id encodes the line's source position. It also breaks ties: the greater id is newer.
LINE_ID_TYPE = (
    "struct<run_started_at:timestamp,origin:string,file:string,line_number:bigint>"
)


# Spark's default file open cost is 4 MB. Here, an open costs about as much as parsing this many bytes.
OPEN_COST_BYTES = 64 << 10


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session, tuned so that the task count scales with data size, not file count.

    By default Spark runs one listing task per file in a batch, and reads only a few files per task.
    """
    session = spark.newSession()
    listing_parallelism = spark.sparkContext.defaultParallelism
    conf_overrides = {
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for name, value in (spark.conf.getAll | conf_overrides).items():
        if value != session.conf.get(name, None):
            session.conf.set(name, value)
    return session


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of the files under `folder`, each with its run, `file` and `split` offset."""

    def extract_partition_value(name: str) -> str:
        return _percent_decode(f"regexp_extract(file, '/{name}=([^/]*)/')")

    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    lines = reader.text(folder, recursiveFileLookup=True).selectExpr(
        "value AS line",
        f"{_percent_decode('_metadata.file_path')} AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS written_at",
    )
    run_start_expr = (
        f"try_cast({extract_partition_value('run_started_at')} AS TIMESTAMP)"
    )
    return lines.selectExpr(
        "line",
        "file",
        "split",
        f"replace({extract_partition_value('origin')}, '__HIVE_DEFAULT_PARTITION__') AS origin",
        f"coalesce({run_start_expr}, written_at) AS run_started_at",
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add a `line_id` (`LINE_ID_TYPE`) to a `read_file_stream` batch, independent of file splits.

    A task reads a split's lines in order, so lines are numbered per split and offset by the line
    counts of the preceding splits. This avoids sorting lines and keeps large files parallelized.
    """
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy("file", "split").agg(
        count("*").alias("n"), F.min("place").alias("start")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("n")
    offsets_df = materialize(
        split_stats_df.select(
            "file", "split", (preceding_count - col("start") + 1).alias("shift")
        )
    )
    line_id_expr = (
        "struct(run_started_at, origin, file, place + shift AS line_number) AS line_id"
    )
    return indexed_df.join(offsets_df, ["file", "split"]).selectExpr(
        line_id_expr, "origin", "run_started_at", "line"
    )


def _load_batch(commit: Commit, lines: DataFrame, kinds: Sequence[StreamKind]) -> None:
    with temporary_steps():
        load_records(commit, materialize_records(numbered(lines), kinds), kinds)


def landed_files_job(kinds: Sequence[StreamKind] = KNOWN_KINDS) -> StreamJob:
    """Build the job to `start` on the stream returned by `read_file_stream`."""
    return StreamJob("landed_files", [], partial(_load_batch, kinds=kinds))


def sync_landed_files(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    kinds: Sequence[StreamKind] = KNOWN_KINDS,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Load the connector files that have landed since the last call, using each stream's sync mode.

    Malformed lines go to `sync_quarantine` with their file and line number. Returns every record in
    the stream tables with its source location and, for time-based cursors, its cursor value.
    """
    store_dir = open_store(spark, store_dir).folder.path
    lines = read_file_stream(create_small_files_session(spark), folder, files_per_batch)
    start(
        landed_files_job(kinds), store_dir, lines, availableNow=True
    ).awaitTermination()
    store = Store(spark, store_dir)
    columns = {"line_id": LINE_ID_TYPE, "stream": "string", "emitted_at": "bigint"}
    record_dfs = [store.described(columns | {"cursor_at": "timestamp"}).rows()]
    for kind in kinds:
        if store.has_written(kind.table):
            has_time_cursor = (
                kind.cursor and kind.fields[kind.cursor].type in TIME_TYPES
            )
            cursor_exprs = [f"{kind.cursor} AS cursor_at"] if has_time_cursor else []
            record_dfs.append(
                store.read(kind.table).selectExpr(*columns, *cursor_exprs)
            )
    return union_all(record_dfs).select(
        *(
            "line_id.origin",
            "line_id.run_started_at",
            "line_id.file",
            "line_id.line_number",
        ),
        *("stream", from_epoch_ms("emitted_at").alias("emitted_at"), "cursor_at"),
    )


def _percent_decode(text: str) -> str:
    """Return SQL that percent-decodes a path. Unlike in form encoding, `+` stays a literal plus."""
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"
