"""Streaming jobs: results equal the batch rule whatever the batching, order and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sample_catalog.operators.objects import catalog_table
from sample_catalog.streaming import jobs
from sample_catalog.streaming.changelog import folder_stream, table_stream
from tests.support import table_dir


def _split(spark, df, folder, name, parts, seed):
    """Stage ``df`` as ``parts`` files, rows shuffled across files; return (staged, inbox path) pairs."""
    shuffled = df.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        staged = os.path.join(folder, "staging", f"{name}-{i:03d}")
        shuffled.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        paths.append((os.path.join(staged, part), os.path.join(folder, "inbox", f"{name}-{i:03d}.parquet")))
    return paths


def _publish(paths):
    for src, dst in paths:
        os.link(src, dst)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))


def test_listing_catalog_is_order_free_and_survives_restart(spark):
    listing = spark.read.parquet(f"{table_dir('odd')}/object_listing.parquet")
    want = rows(catalog_table(listing).drop("n_versions"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    pieces = _split(spark, listing, work, "object_listing", 6, seed=7)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    # first run sees half the files, one per batch
    _publish(pieces[3:])
    stream = table_stream(spark, inbox, "object_listing", max_files_per_trigger=1)
    jobs.listing_catalog_stream(stream, sink, ckpt).awaitTermination()
    # restart on the same checkpoint with the rest (earlier files arrive late)
    _publish(pieces[:3])
    stream = table_stream(spark, inbox, "object_listing", max_files_per_trigger=2)
    jobs.listing_catalog_stream(stream, sink, ckpt).awaitTermination()
    assert rows(jobs.listing_catalog(spark, sink)) == want


def test_id_allocation_serves_each_request_once(spark):
    records = spark.createDataFrame([("M00000005", "g"), ("M00000002", "h")],
                                    "molecular_id string, redcap_data_access_group string")
    requests = spark.createDataFrame(
        [(i, ["g", "h", "x", None, ""][i % 5], "2024-01-01", "u") for i in range(40)],
        "request_id long, redcap_data_access_group string, requested_at string, requested_by string")
    work = tempfile.mkdtemp(prefix="ids-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    pieces = _split(spark, requests, work, "id_requests", 4, seed=3)
    groups = F.broadcast(spark.createDataFrame([("g",), ("h",)], "__g string"))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _publish(pieces[:2])
    jobs.id_allocation_stream(table_stream(spark, inbox, "id_requests", 1), groups, 5, sink, ckpt).awaitTermination()
    first = {r["request_id"]: r["molecular_id"] for r in jobs.issued_ids(spark, sink).collect()}
    _publish(pieces[2:])
    jobs.id_allocation_stream(table_stream(spark, inbox, "id_requests", 1), groups, 5, sink, ckpt).awaitTermination()
    issued = {r["request_id"]: r["molecular_id"] for r in jobs.issued_ids(spark, sink).collect()}
    valid = [i for i in range(40) if i % 5 in (0, 1)]
    assert sorted(issued) == valid
    assert sorted(issued.values()) == [f"M{n:08d}" for n in range(6, 6 + len(valid))]
    assert all(issued[k] == v for k, v in first.items())


def test_subject_conflicts_stream_matches_batch(spark):
    subs = spark.read.parquet(f"{table_dir('odd')}/submissions.parquet")
    work = tempfile.mkdtemp(prefix="conflict-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    _publish(_split(spark, subs, work, "submissions", 3, seed=11))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    jobs.subject_tuples_stream(table_stream(spark, inbox, "submissions", 1), sink, ckpt).awaitTermination()
    got = rows(jobs.subject_conflicts(spark, sink))
    cleaned = subs.select(*[F.nullif(F.col(c), F.lit("")).alias(c)
                            for c in ("subject_id", "study_name", "sex", "diagnosis")])
    tuples = cleaned.groupBy("subject_id", "study_name", "sex", "diagnosis").count()
    want = rows(tuples.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_tuples"),
                                                 F.sum("count").alias("n_rows")).filter("n_tuples >= 2"))
    assert got == want


def test_replayed_batch_counts_once(spark):
    from sample_catalog.streaming.changelog import read_changelog, write_batch

    sink = os.path.join(tempfile.mkdtemp(prefix="changelog-"), "sink")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write_batch(rows, sink, 0)
    write_batch(rows, sink, 0)  # the same batch written again after a restart
    write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), sink, 1)
    got = sorted(tuple(r) for r in read_changelog(spark, sink).select("batch_id", "k", "n").collect())
    assert got == [(0, "a", 1), (0, "b", 2), (1, "a", 5)]


def test_late_rows_survive_a_restart(spark):
    listing = spark.read.parquet(f"{table_dir('odd')}/object_listing.parquet")
    year = F.date_format("listed_at", "yyyy")
    years = sorted(r[0] for r in listing.select(year.alias("y")).distinct().collect())

    def run(split):
        work = tempfile.mkdtemp(prefix="late-test-")
        inbox, sink, ckpt = (os.path.join(work, n) for n in ("inbox", "sink", "ckpt"))
        parts = []
        for y in years:
            staged = os.path.join(work, "staging", y)
            listing.filter(year == y).coalesce(1).write.parquet(staged)
            name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
            parts.append((os.path.join(staged, name), os.path.join(inbox, f"object_listing-{y}.parquet")))
        os.makedirs(inbox)
        for chunk in (parts[:split], parts[split:]) if split else (parts,):
            _publish(chunk)
            stream = table_stream(spark, inbox, "object_listing", max_files_per_trigger=1)
            jobs.daily_bytes_stream(stream, sink, ckpt).awaitTermination()
        return rows(jobs.late_rows(spark, sink)), rows(jobs.daily_bytes(spark, sink))

    straight = run(0)
    restarted = run(len(years) // 2)
    assert straight == restarted
    assert straight[0]


def test_refusals_are_logged_once_in_any_order_and_after_a_restart(spark):
    # upload rows and id requests made up for the test
    uploads = [("u1", 1, "M1", "g"), ("u1", 2, None, "g"), ("u1", 2, None, "g"), ("u2", 1, "NA", None), ("u2", 2, " ", "g")]
    requests = [(1, "g"), (2, None), (3, ""), (4, "G"), (4, "G"), (5, "other")]
    groups = spark.createDataFrame([("g",)], "__g string")
    want = sorted(map(str, [
        ("submission", "u1", 2, None, "g", "missing_key"), ("submission", "u2", 1, None, None, "missing_key"),
        ("id_request", None, None, 2, None, "missing_group"), ("id_request", None, None, 3, "", "missing_group"),
        ("id_request", None, None, 4, "G", "unknown_group"), ("id_request", None, None, 5, "other", "unknown_group")]))
    for step in (1, -1):
        base = tempfile.mkdtemp(prefix="refusals-")
        for part in range(2):  # the second part arrives after the query ended, and repeats rows of the first
            spark.createDataFrame(uploads[::step][part * 2:part * 2 + 3],
                                  "upload_file string, row_in_file int, molecular_id string, redcap_data_access_group string"
                                  ).coalesce(1).write.parquet(f"{base}/uploads/part={part}")
            spark.createDataFrame(requests[::step][part * 3:part * 3 + 4], "request_id long, redcap_data_access_group string"
                                  ).coalesce(1).write.parquet(f"{base}/requests/part={part}")
            streams = [folder_stream(spark, f"{base}/{name}", spark.read.parquet(f"{base}/{name}").schema).drop("part")
                       for name in ("uploads", "requests")]
            jobs.refusals_stream(*streams, groups, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
        assert sorted(str(tuple(r)) for r in jobs.refusals(spark, f"{base}/sink").collect()) == want
