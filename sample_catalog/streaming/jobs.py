"""Streaming versions of the catalog jobs.

Each job consumes a table's files as they arrive and keeps its result in a
changelog (see :mod:`sample_catalog.streaming.changelog`).  Results that
merge with ``max`` (latest listing row, latest upload row, largest version
size) or with counts are order-free, so rows arriving late, out of order or
twice change nothing beyond the batch rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.ids import format_id
from sample_catalog.functions.time import utc_date
from sample_catalog.functions.text import as_text, blank_to_null, col, is_blank_key
from sample_catalog.operators.identifiers import number_in_order
from sample_catalog.operators.objects import CATALOG_COLUMNS, ORDER, PAYLOAD
from sample_catalog.streaming.changelog import latest, read_changelog, run_batches, run_stateful, write_batch

# ---------------------------------------------------------------------------
# Object catalog
# ---------------------------------------------------------------------------


def listing_catalog_stream(listing: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the latest listing row per (bucket, key) in streaming state; log changed objects."""
    payload = [c for c in PAYLOAD if c in listing.columns]
    return run_stateful(listing, ["bucket", "key"], [F.max(F.struct(*ORDER, *payload)).alias("w")],
                        sink, checkpoint, **trigger)


def listing_catalog(spark: SparkSession, sink: str) -> DataFrame:
    """The current catalog from the changelog of :func:`listing_catalog_stream`."""
    cur = latest(read_changelog(spark, sink), ["bucket", "key"])
    return cur.select("bucket", "key", *[F.col(f"w.{c}").alias(c) for c in CATALOG_COLUMNS if c not in
                                         ("bucket", "key")])


def daily_bytes_stream(listing: DataFrame, sink: str, checkpoint: str, lateness_days: int = 1,
                       **trigger) -> StreamingQuery:
    """Log object versions per batch and count rows that arrive after their day closed.

    A day closes once the stream has seen a modification more than
    ``lateness_days`` days later.  Each batch writes its versions (largest size
    per version), its newest modification time and its late-row counts.  The
    newest time seen so far is kept between batches; after a restart it is
    read back from the progress log of the earlier batches.
    """
    spark = listing.sparkSession
    seen = {"next": None, "newest": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the batch feeds three outputs, so it is read once and kept for this handler
        batch = batch.persist()
        try:
            _daily_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _daily_batch(batch: DataFrame, batch_id: int) -> None:
        versions = (batch.groupBy("bucket", "key", "etag", "last_modified")
                    .agg(F.max("size").alias("size")))
        write_batch(versions, f"{sink}/versions", batch_id)
        if seen["next"] == batch_id:
            horizon = seen["newest"]
        else:
            earlier = read_changelog(spark, f"{sink}/progress", "newest timestamp").filter(F.col("batch_id") < batch_id)
            horizon = earlier.agg(F.max("newest").alias("h")).collect()[0]["h"]
        day = utc_date(F.col("last_modified"), spark)
        if horizon is not None:
            closed = F.date_sub(utc_date(F.lit(horizon), spark), lateness_days)
            late = (batch.filter(day < closed).groupBy("bucket", day.alias("day"))
                    .agg(F.count(F.lit(1)).alias("late_rows")))
        else:
            late = spark.createDataFrame([], "bucket string, day date, late_rows long")
        write_batch(late, f"{sink}/late", batch_id)
        newest = batch.agg(F.max("last_modified").alias("newest")).collect()[0]["newest"]
        write_batch(spark.createDataFrame([(newest,)], "newest timestamp"), f"{sink}/progress", batch_id)
        known = [t for t in (horizon, newest) if t is not None]
        seen["next"], seen["newest"] = batch_id + 1, (max(known) if known else None)

    return run_batches(listing, handle, checkpoint, **trigger)


def daily_bytes(spark: SparkSession, sink: str) -> DataFrame:
    """New versions and bytes per (bucket, UTC day of last_modified) from the version log."""
    versions = (read_changelog(spark, f"{sink}/versions")
                .groupBy("bucket", "key", "etag", "last_modified").agg(F.max("size").alias("size")))
    return (versions.groupBy("bucket", utc_date(F.col("last_modified"), spark).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("size").alias("total_size")))


def late_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Rows that arrived after their day closed, per (bucket, day)."""
    return (read_changelog(spark, f"{sink}/late", "bucket string, day date, late_rows long")
            .groupBy("bucket", "day").agg(F.sum("late_rows").alias("late_rows")))


# ---------------------------------------------------------------------------
# Uploads
# ---------------------------------------------------------------------------


def upload_winners_stream(uploads: DataFrame, columns: Sequence[str], sink: str, checkpoint: str,
                          set_aside: str, set_aside_checkpoint: str, config: CatalogConfig = DEFAULT,
                          order: Sequence[str] = ("submitted_at", "upload_file", "row_in_file"),
                          **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the winning upload row per key in state; write rows without a key aside.

    Returns the two running queries (winners, set-aside rows).
    """
    keyed = uploads.filter(~is_blank_key(col(config.key)))
    payload = [col(o).alias(o) for o in order] + [
        as_text(col(c), uploads.schema[c].dataType).alias(c) for c in columns]
    winners = run_stateful(keyed, [config.key], [F.max(F.struct(*payload)).alias("w")], sink, checkpoint,
                           **trigger)
    aside = (uploads.filter(is_blank_key(col(config.key))).writeStream.format("parquet")
             .option("path", set_aside).option("checkpointLocation", set_aside_checkpoint))
    aside = aside.trigger(availableNow=True) if trigger.get("available_now", True) else aside.trigger(
        processingTime=trigger.get("processing_time") or "1 minute")
    return winners, aside.start()


def upload_winners(spark: SparkSession, sink: str, columns: Sequence[str], config: CatalogConfig = DEFAULT,
                   order: Sequence[str] = ("submitted_at", "upload_file", "row_in_file")) -> DataFrame:
    """Winning upload rows per key from the changelog, shaped like the batch winners."""
    cur = latest(read_changelog(spark, sink), [config.key])
    return cur.select(col(config.key), *[F.col(f"w.{o}").alias(o) for o in order],
                      *[F.col("w").getField(c).alias(c) for c in columns])


def subject_tuples_stream(uploads: DataFrame, sink: str, checkpoint: str,
                          columns: Sequence[str] = ("study_name", "sex", "diagnosis"),
                          subject: str = "subject_id", **trigger) -> StreamingQuery:
    """Count upload rows per (subject, attribute tuple) in streaming state."""
    keys = [subject, *columns]
    cleaned = uploads.select(*[blank_to_null(col(c)).alias(c) for c in keys])
    return run_stateful(cleaned, keys, [F.count(F.lit(1)).alias("n_rows")], sink, checkpoint, **trigger)


def subject_conflicts(spark: SparkSession, sink: str, columns: Sequence[str] = ("study_name", "sex", "diagnosis"),
                      subject: str = "subject_id") -> DataFrame:
    """Subjects whose upload rows show two or more distinct attribute tuples."""
    tuples = latest(read_changelog(spark, sink), [subject, *columns])
    return (tuples.groupBy(subject).agg(F.count(F.lit(1)).alias("n_tuples"), F.sum("n_rows").alias("n_rows"))
            .filter(F.col("n_tuples") >= 2))


# ---------------------------------------------------------------------------
# Identifier allocation
# ---------------------------------------------------------------------------


def id_allocation_stream(requests: DataFrame, groups: DataFrame, start: int, sink: str, checkpoint: str,
                         config: CatalogConfig = DEFAULT, **trigger) -> StreamingQuery:
    """Serve id requests exactly once with numbers above ``start``.

    ``groups`` holds the known access groups (one column ``__g``), broadcast by
    the caller when its size is proven small.  Each batch
    skips requests served by earlier batches, numbers the rest in
    ``request_id`` order after the largest number issued so far, and writes
    them (the stub records) and the refused requests to its own folders.  A
    replayed batch sees only earlier batches, so it reissues the same numbers.
    """
    spark = requests.sparkSession
    ledger_schema = f"request_id long, {config.key} string, {config.group} string, number decimal(38,0)"

    def handle(batch: DataFrame, batch_id: int) -> None:
        served = read_changelog(spark, f"{sink}/issued", ledger_schema).filter(F.col("batch_id") < batch_id)
        top = served.agg(F.max("number").alias("m")).collect()[0]["m"]
        base = max(int(top), start) if top is not None else start
        fresh = batch.dropDuplicates(["request_id"]).join(served.select("request_id"), "request_id", "left_anti")
        g = col(config.group)
        known = fresh.join(groups, g == F.col("__g"), "left_semi")
        refused = (fresh.join(groups, g == F.col("__g"), "left_anti")
                   .withColumn("reason", F.when(g.isNull() | (g == ""), F.lit("missing_group"))
                               .otherwise(F.lit("unknown_group"))))
        numbered = number_in_order(known.select("request_id", g), "request_id", base)
        issued = numbered.select("request_id",
                                 format_id(F.col("__n"), config.id_prefix, config.id_digits).alias(config.key),
                                 g, F.col("__n").cast("decimal(38,0)").alias("number"))
        write_batch(issued, f"{sink}/issued", batch_id)
        write_batch(refused, f"{sink}/refused", batch_id)

    return run_batches(requests, handle, checkpoint, **trigger)


def issued_ids(spark: SparkSession, sink: str, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Ids issued so far: ``request_id``, key, group."""
    ledger_schema = f"request_id long, {config.key} string, {config.group} string, number decimal(38,0)"
    return read_changelog(spark, f"{sink}/issued", ledger_schema).select("request_id", col(config.key),
                                                                        col(config.group))


# ---------------------------------------------------------------------------
# Refusals
# ---------------------------------------------------------------------------

REFUSAL_SCHEMA = ("source string, upload_file string, row_in_file int, request_id long, {group} string, reason string")


def refusals_stream(uploads: DataFrame, requests: DataFrame, groups: DataFrame, sink: str, checkpoint: str,
                    config: CatalogConfig = DEFAULT, **trigger) -> StreamingQuery:
    """Log every upload row and id request that cannot be served, once each, with the reason.

    Both streams feed one query.  Its state keeps the identity of each refused item, so an item that
    arrives again, in a later batch or after a restart, is not logged again.  ``groups`` holds the
    known access groups (one column ``__g``).
    """
    item = ["source", "upload_file", "row_in_file", "request_id"]
    group = col(config.group)
    rows = uploads.filter(is_blank_key(col(config.key))).select(
        F.lit("submission").alias("source"), "upload_file", "row_in_file", F.lit(None).cast("long").alias("request_id"),
        group, F.lit("missing_key").alias("reason"))
    known = requests.join(groups, group == F.col("__g"), "left")
    reason = F.when(group.isNull() | (group == ""), "missing_group").otherwise("unknown_group")
    asked = known.filter(F.col("__g").isNull()).select(
        F.lit("id_request").alias("source"), F.lit(None).cast("string").alias("upload_file"),
        F.lit(None).cast("int").alias("row_in_file"), "request_id", group, reason.alias("reason"))
    refused = rows.unionByName(asked).dropDuplicates(item)
    return run_batches(refused, lambda batch, batch_id: write_batch(batch, sink, batch_id), checkpoint, **trigger)


def refusals(spark: SparkSession, sink: str, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Everything refused so far, from the log of :func:`refusals_stream`."""
    return read_changelog(spark, sink, REFUSAL_SCHEMA.format(group=config.group)).drop("batch_id")
