"""Keyed results maintained from streams, stored as an idempotent changelog.

A streaming job writes each micro-batch's changed rows to a new folder
``<sink>/batch_id=<n>/attempt=<id>``; nothing is ever overwritten.  A batch
replayed after a failure recomputes the same rows (same input files, same
state version), and readers keep one committed attempt per batch, so a
restart neither loses nor repeats rows.  The checkpoint folder records which
input files were consumed and the state of stateful aggregations.  The
current table is the latest changelog row per key (or, for results that
merge with ``max``, the ``max`` over all of them).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` are picked up as
    they appear, and so are the files in folders of these names; the schema
    comes from the files already there.
    """
    paths = f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, oldest first (partition folders allowed)."""
    reader = spark.readStream.schema(schema).option("basePath", path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one attempt of a batch's rows to a folder of its own."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{sink}/batch_id={batch_id}/attempt={attempt}")


def batch_writer(sink: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to its own changelog folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id) if transform else batch, sink, batch_id)

    return write


def run_stateful(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], sink: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Aggregate a stream by key with state; write the updated keys of each batch to ``sink``."""
    agg = stream.groupBy(*keys).agg(*aggs)
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch of a stream."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def committed_attempts(sink: str) -> list[str]:
    """Folder of one finished attempt per batch: the greatest name that has a success marker."""
    import pyarrow.fs as pafs

    from sample_catalog.sources.snapshots import file_system

    fs, base = file_system(sink)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    chosen: dict[str, str] = {}
    for entry in fs.get_file_info(pafs.FileSelector(base, recursive=True)):
        if entry.base_name == "_SUCCESS":
            batch, attempt = entry.path.split("/")[-3:-1]
            chosen[batch] = max(attempt, chosen.get(batch, ""))
    return [f"{sink.rstrip('/')}/{batch}/{attempt}" for batch, attempt in sorted(chosen.items())]


def read_changelog(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """Changelog rows with their ``batch_id``, one finished attempt per batch.

    Attempts that were stopped before their success marker contribute nothing.
    Empty with ``schema`` if nothing was finished yet; a log that cannot be read
    is an error.
    """
    paths = committed_attempts(sink)
    if not paths and schema is not None:
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", sink).parquet(*paths or [sink]).drop("attempt")


def latest(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the greatest ``batch_id`` per key (null keys equal), as a partial aggregate."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    best = changelog.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in values])


def compact(table: DataFrame, base: str, name: str | None = None) -> str:
    """Write the current table derived from a changelog as a snapshot, for fast reads.

    The changelog stays as it is; readers switch to the newest snapshot and
    the stream keeps appending.
    """
    from sample_catalog.sources.snapshots import write_snapshot

    return write_snapshot(table, base, name)
