"""Structured Streaming plumbing shared by the continuous jobs.

Landing tables are read as file streams, so files that arrive later, in any
split and order, are picked up on the next trigger; nothing is dropped for
being late because no job here uses an event-time watermark. Progress lives
in a checkpoint folder: a restarted query resumes after the last committed
micro-batch, and a micro-batch that is replayed after a failure rewrites its
own versioned output, so no row is counted twice or skipped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.storage import TableStore
from loanlens.sources.landing import landing_path
from loanlens.sources.schemas import landing_schema


# A file may land with any modification time; Spark would skip old ones after a week.
ANY_AGE = "36500d"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, not in their memory.

    A provider that the session names itself is left as it is.
    """
    own = spark.conf.get(STATE_PROVIDER, None)
    if own is None or "HDFSBackedStateStoreProvider" in own:
        spark.conf.set(STATE_PROVIDER, DISK_STATE)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, own)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's Hadoop file system."""
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session exposes no SparkContext
    if context is None:
        return os.path.isdir(path.removeprefix("file:"))
    hpath = context._jvm.org.apache.hadoop.fs.Path(path)
    conf = context._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf).getFileStatus(hpath).isDirectory()


def stream_landing(spark: SparkSession, location: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a stream of arriving Parquet files, with its declared schema.

    The table may be a folder of part files (new files join the stream as
    they land), a single file, or the newest copy published by the ingest
    job. Files count as new whatever their modification time.
    """
    path = landing_path(spark, location, table)
    reader = spark.readStream.schema(landing_schema(table)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def version_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


BATCH_COLUMN = "__batch"


def run_to_store(stream: DataFrame, store: TableStore, name: str, checkpoint: str,
                 keys: list[str] | None = None, compact_every: int = 50,
                 available_now: bool = True) -> None:
    """Run a keyed streaming aggregate, publishing the keys each micro-batch changed.

    The query runs in update mode: a micro-batch emits only the keys whose
    aggregates it changed, with their full current values, so the amount
    written per micro-batch follows the arriving data rather than the size
    of the result. Each micro-batch's rows are published as a version keyed
    by its batch id, which makes a replayed micro-batch rewrite the same
    version; :func:`read_current` assembles the latest row of every key.
    Every ``compact_every`` micro-batches (when ``keys`` are given) the
    current result is also published as a snapshot, so reads stay bounded
    by the snapshot plus the changes after it.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.withColumn(BATCH_COLUMN, F.lit(batch_id)), name, version_id(batch_id))
        if keys is not None and compact_every and (batch_id + 1) % compact_every == 0:
            compact(store, name, keys, batch_id)

    writer = (stream.writeStream.outputMode("update").foreachBatch(publish)
                    .option("checkpointLocation", f"{checkpoint}/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(store.spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()


def _snapshot_name(name: str) -> str:
    return f"{name}__snapshot"


def compact(store: TableStore, name: str, keys: list[str], batch_id: int) -> None:
    """Publish the current result up to ``batch_id`` as a snapshot of ``name``."""
    current = read_current(store, name, keys, with_batch=True)
    store.write(current, _snapshot_name(name), version_id(batch_id))


def read_current(store: TableStore, name: str, keys: list[str],
                 with_batch: bool = False) -> DataFrame:
    """The current result of a keyed stream: each key's row from its latest micro-batch.

    Reads the newest snapshot (if any) and the changes published after it,
    then keeps each key's row with the highest batch id: a ``max`` over a
    struct led by the batch id, aggregated map-side, so a key updated in
    many micro-batches costs one partial row per task.
    """
    spark = store.spark
    since = store.newest_build(_snapshot_name(name))
    paths = list(store.published_versions(name, after=since).values())
    if since is not None:
        paths.append(store.published_path(_snapshot_name(name), since))
    if not paths:
        raise FileNotFoundError(f"no published micro-batch of {name}")
    changes = spark.read.parquet(*paths)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(f"`{c}`") for c in values])).alias("__row")
    kept = [BATCH_COLUMN] if with_batch else []
    return (changes.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(latest)
                   .select(*keys, *[F.col(f"__row.`{c}`").alias(c) for c in values + kept]))


def append_to_files(stream: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> None:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(stream.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
