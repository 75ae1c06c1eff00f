"""Published snapshots: new folders only, reruns are stable, content matches the jobs."""

import os
import tempfile

import pytest

from sample_catalog import session
from sample_catalog.operators.updates import copy_patch
from sample_catalog.plans import publish, updates
from sample_catalog.sources.snapshots import claim_next, latest_snapshot, write_snapshot
from tests.support import table_dir


def test_upsert_snapshot(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    folder = table_dir("sf0.001")
    path = publish.publish_upsert(spark, folder, out, name="a")
    assert path.endswith("records/snapshot=a")
    again = publish.publish_upsert(spark, folder, out, name="a")
    assert again == path
    written = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    expected = sorted(tuple(r) for r in updates.upsert_records(spark, folder).collect())
    assert written == expected
    assert latest_snapshot(f"{out}/records") == path


def test_snapshot_never_writes_over_its_input(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    first = write_snapshot(spark.range(3), f"{out}/t", name="1")
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(first), f"{out}/t", name="1/inner")
    second = write_snapshot(spark.read.parquet(first), f"{out}/t", name="2")
    assert latest_snapshot(f"{out}/t") == second


def test_rerun_after_a_stop_gives_the_snapshot(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    os.makedirs(f"{out}/t/snapshot=x")
    assert latest_snapshot(f"{out}/t") is None
    path = write_snapshot(spark.range(1), f"{out}/t", name="x")
    assert write_snapshot(spark.range(9), f"{out}/t", name="x") == path == latest_snapshot(f"{out}/t")
    assert spark.read.parquet(path).count() == 1 and os.listdir(f"{out}/t/snapshot=x") == []


def test_each_record_job_builds_on_the_one_before(spark):
    out, folder = tempfile.mkdtemp(prefix="publish-"), table_dir("sf0.001")
    publish.publish_upsert(spark, folder, out, name="1")
    first = spark.read.parquet(publish.publish_allocation(spark, folder, out, name="2")).select("molecular_id")
    path = publish.publish_allocation(spark, folder, out, name="3")
    second = spark.read.parquet(path).select("molecular_id")
    issued = first.count() - spark.read.parquet(f"{out}/records/snapshot=1").count()
    assert issued > 0 and second.count() == first.count() + issued == second.distinct().count()
    copied = spark.read.parquet(publish.publish_copies(spark, folder, out, name="4"))
    assert copied.select("molecular_id").exceptAll(second).isEmpty() and copied.count() == second.count()


def test_second_writer_is_refused(spark):
    out, folder = tempfile.mkdtemp(prefix="publish-"), table_dir("sf0.001")
    base = f"{out}/records"
    assert claim_next(spark, base, "b") is None  # run b has begun
    with pytest.raises(RuntimeError, match="'b'"):
        publish.publish_allocation(spark, folder, out, name="c")
    assert latest_snapshot(base) is None
    first = publish.publish_upsert(spark, folder, out, name="b")  # b again, to its end
    second = publish.publish_allocation(spark, folder, out, name="a")
    assert latest_snapshot(base) == second  # built on b, though its name sorts before
    assert claim_next(spark, base, "d") == claim_next(spark, base, "d") == second != first
    with pytest.raises(ValueError):
        claim_next(spark, base, "a")


def test_ledger_never_issues_an_id_twice(spark):
    out, folder = tempfile.mkdtemp(prefix="publish-"), table_dir("sf0.001")
    first = publish.publish_ledger(spark, folder, out, name="1")
    assert publish.publish_ledger(spark, folder, out, name="1") == first
    before, after = (spark.read.parquet(p) for p in (first, publish.publish_ledger(spark, folder, out, name="2")))
    assert after.select("molecular_id", "request_id").exceptAll(before.select("molecular_id", "request_id")).isEmpty()
    ids = spark.read.parquet(latest_snapshot(f"{out}/records")).select("molecular_id")
    assert ids.count() == ids.distinct().count()


def test_other_publishers(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    folder = table_dir("sf0.001")
    records = spark.read.parquet(f"{folder}/records.parquet")
    alloc = spark.read.parquet(publish.publish_allocation(spark, folder, out, name="ids"))
    assert alloc.count() > records.count()
    copies = spark.read.parquet(publish.publish_copies(spark, folder, out, name="copies"))
    assert copies.count() == alloc.count()  # builds on the allocation
    assert spark.read.parquet(publish.publish_extract(spark, folder, out)).count() == records.count()
    catalog = spark.read.parquet(publish.publish_catalog(spark, folder, out))
    assert "bucket" in catalog.columns
    csv = publish.publish_upload_csv(spark, folder, out)
    back = spark.read.option("header", True).csv(csv)
    assert back.columns[0] == "molecular_id"
    assert back.count() == spark.read.parquet(f"{folder}/submissions.parquet").count()


def test_group_extract_fails_before_writing(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    folder = table_dir("sf0.001")
    with pytest.raises(ValueError):
        publish.publish_extract(spark, folder, out, name="g", groups="no such group")
    assert latest_snapshot(f"{out}/extract") is None
    group = spark.read.parquet(f"{folder}/records.parquet").select("redcap_data_access_group").first()[0]
    path = publish.publish_extract(spark, folder, out, name="h", groups=[group], harmonized_only=True)
    assert spark.read.parquet(path).columns[:2] == ["molecular_id", "redcap_data_access_group"]


def test_stream_catalog_compacts_to_a_snapshot(spark):
    from sample_catalog.operators.objects import catalog_table
    from sample_catalog.streaming import jobs
    from sample_catalog.streaming.changelog import compact, table_stream

    work = tempfile.mkdtemp(prefix="compact-")
    folder = table_dir("sf0.001")
    jobs.listing_catalog_stream(table_stream(spark, folder, "object_listing"), f"{work}/sink",
                                f"{work}/ckpt").awaitTermination()
    path = compact(jobs.listing_catalog(spark, f"{work}/sink"), f"{work}/catalog", name="1")
    want = catalog_table(spark.read.parquet(f"{folder}/object_listing.parquet")).drop("n_versions")
    assert spark.read.parquet(path).count() == want.count()


def test_records_are_joined_in_shares_of_bounded_size(spark, monkeypatch):
    partitions, folder = "spark.sql.shuffle.partitions", tempfile.mkdtemp(prefix="publish-")
    rows = [(f"M{i:08d}", "g", str(i)) for i in range(1000)]
    spark.createDataFrame(rows, "molecular_id string, redcap_data_access_group string, sex string").write.parquet(
        f"{folder}/records.parquet")
    monkeypatch.setattr(session, "TASK_CELLS", 100)
    before = spark.conf.get(partitions)
    records = publish.rewritten_records(spark, folder, f"{folder}/out", "a")
    assert int(records.sparkSession.conf.get(partitions)) == 30
    assert records.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get(partitions) == before and records.count() == 1000


def test_copies_keep_the_other_records_in_one_join(spark):
    schema = "molecular_id string, redcap_data_access_group string, sex string, diagnosis string"
    records = spark.createDataFrame([("M1", "g", "", "a"), ("M2", "g", "", "b"), ("M2", "h", "F", "c"), (None, "g", "", "d")], schema)
    cells = spark.createDataFrame([(1, "M1", "sex", None, False), (1, "M1", "diagnosis", "z", True)],
                                  "pair_id long, molecular_id string, field_name string, value string, changed boolean")
    every = copy_patch(records, cells, blanks_to_null=True, keep_others=True)
    assert sorted(map(str, (tuple(r) for r in every.collect()))) == sorted(map(str, [
        ("M1", "g", None, "z"), ("M2", "g", "", "b"), ("M2", "h", "F", "c"), (None, "g", "", "d")]))
    assert [tuple(r) for r in copy_patch(records, cells).collect()] == [("M1", "g", "", "z")]
