"""Streaming jobs run over a table folder until every file present has been consumed.

Each call takes a fresh sink and checkpoint under the session's work folder,
runs its stream with an available-now trigger and returns the result table
read from the sink.  In production the same stream functions run with a
processing-time trigger against folders where new files keep arriving.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT
from sample_catalog.operators.identifiers import max_key_number
from sample_catalog.operators.updates import patched_columns, upsert
from sample_catalog.session import work_dir
from sample_catalog.sources.tables import read_dictionary, read_records, table_path
from sample_catalog.streaming import jobs
from sample_catalog.streaming.changelog import table_stream


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    return f"{base}/sink", f"{base}/checkpoint"


def _known_groups(records: DataFrame) -> DataFrame:
    """Access groups of the records as ``__g``, computed once for all batches of a stream."""
    g = F.col(DEFAULT.group)
    return records.select(g.alias("__g")).filter(g.isNotNull() & (g != "")).distinct().checkpoint(eager=True)


def stream_listing_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current object catalog maintained from streamed listing rows."""
    sink, ckpt = _paths(spark, "listing-catalog")
    jobs.listing_catalog_stream(table_stream(spark, root, "object_listing"), sink, ckpt).awaitTermination()
    return jobs.listing_catalog(spark, sink)


def stream_daily_object_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Daily new object versions and bytes per bucket from streamed listing rows."""
    sink, ckpt = _paths(spark, "daily-bytes")
    jobs.daily_bytes_stream(table_stream(spark, root, "object_listing"), sink, ckpt).awaitTermination()
    return jobs.daily_bytes(spark, sink)


def stream_subject_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects whose streamed upload rows contradict each other."""
    sink, ckpt = _paths(spark, "subject-conflicts")
    jobs.subject_tuples_stream(table_stream(spark, root, "submissions"), sink, ckpt).awaitTermination()
    return jobs.subject_conflicts(spark, sink)


def stream_submission_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Records with streamed upload rows applied by key."""
    sink, ckpt = _paths(spark, "submission-upsert")
    records = read_records(spark, table_path(root, "records"))
    uploads = table_stream(spark, root, "submissions")
    cols = patched_columns(records, uploads, read_dictionary(spark, table_path(root, "dictionary")))
    winners, aside = jobs.upload_winners_stream(uploads, cols, sink, ckpt, sink + "-set-aside",
                                                ckpt + "-set-aside")
    winners.awaitTermination()
    aside.awaitTermination()
    return upsert(records, jobs.upload_winners(spark, sink, cols), cols)


def stream_id_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Record keys issued to streamed id requests, exactly once each."""
    sink, ckpt = _paths(spark, "id-allocation")
    records = read_records(spark, table_path(root, "records"))
    start, groups = max_key_number(records), _known_groups(records)
    jobs.id_allocation_stream(table_stream(spark, root, "id_requests"), groups, start, sink, ckpt).awaitTermination()
    return jobs.issued_ids(spark, sink)


def stream_refusals(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows without a key and id requests without a known group, with the reason."""
    sink, ckpt = _paths(spark, "refusals")
    groups = _known_groups(read_records(spark, table_path(root, "records")))
    jobs.refusals_stream(table_stream(spark, root, "submissions"), table_stream(spark, root, "id_requests"), groups,
                         sink, ckpt).awaitTermination()
    return jobs.refusals(spark, sink)
