"""Read feeds as streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiptally.sources import Commit, Export, Store, open_store
from shiptally.sources.files import HadoopFolder
from shiptally.sources.layout import FEED_SCHEMAS, to_ddl
from shiptally.sources.scratch import materialize, temporary_steps
from shiptally.streaming.deliveries import delivered

# By default, Spark skips files more than a week older than the newest file it has read.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: `prepare` combines the `feeds` streams, and `apply` writes each micro-batch.

    `keeps_state` marks jobs with state in Spark's checkpoint; others keep all state in the store.
    """

    name: str
    feeds: Sequence[str]
    apply: Callable[[Commit, DataFrame], None]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    keeps_state: bool = False


def follow(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the feed's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS}
    return (
        spark.readStream.schema(to_ddl(FEED_SCHEMAS[feed]))
        .options(**options)
        .parquet(folder)
    )


def apply_batch_once(
    store: Store, job: StreamJob, batch: DataFrame, batch_id: int
) -> None:
    """Apply a micro-batch idempotently by committing its batch ID together with its rows."""
    batch_id_key = f"stream/{job.name}"
    if batch_id > store.mark(batch_id_key, -1):
        with store.commit() as commit:
            job.apply(commit, batch)
            commit.mark(batch_id_key, batch_id)


def start(
    job: StreamJob, store_dir: str, *streams: DataFrame, **trigger
) -> StreamingQuery:
    """Start a job with one stream per feed, resuming from its checkpoint in the store.

    `trigger` options are passed to `DataStreamWriter.trigger`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            # Computing a batch updates Spark's state, so compute it exactly once, even on replay.
            if job.keeps_state:
                batch = materialize(batch, read_with=streams[0].sparkSession)
            apply_batch_once(Store(batch.sparkSession, store_dir), job, batch, batch_id)

    writer = job.prepare(*streams).writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{store_dir}/checkpoints/{job.name}")
    return (writer.trigger(**trigger) if trigger else writer).start()


def process_available_data(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    store_dir: str | None,
    batches: int,
) -> Store:
    """Run a job on the unprocessed data in the exported feeds and return the updated store."""
    export = Export(spark, data_dir)
    store = open_store(spark, store_dir)
    deliveries_dir = HadoopFolder(spark, store.folder / f"deliveries/{job.name}")
    with delivered(export, job.feeds, deliveries_dir, batches) as streams:
        start(job, store.folder.path, *streams, availableNow=True).awaitTermination()
    return Store(spark, store.folder.path)
