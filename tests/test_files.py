"""Listing and summary readers, and the object copier, on files the tests write."""

import os
import tempfile

import pytest
from sample_catalog.operators.objects import plan_object_copy
from sample_catalog.sources.objects import read_object_listing, read_object_summary


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_listing_files_align_by_name(spark):
    root = tempfile.mkdtemp(prefix="listing-")
    # listing rows made up for the test, with a quoted key, a blank tag and padded text
    _write(f"{root}/tg/apptags/b1-tg-listing.csv",
           'bucket,key,size,last_modified,etag,storage_class,molecular_id,stage,omics_type,listed_at\n'
           '"b1","a/x.bam","10","2024-01-02T03:04:05.123456Z","e1","STANDARD","M1","raw"," RNA ",'
           '"2024-02-01T00:00:00.000000Z"\n'
           '"b1","a/""q"",y","","2024-01-02T03:04:05.000000Z","e2","STANDARD",,"","rna","2024-02-01T00:00:00Z"\n')
    # a second bucket's file written later: other column order, no omics_type column
    _write(f"{root}/tg/apptags/b2-tg-listing.csv",
           'listed_at,stage,molecular_id,storage_class,etag,last_modified,size,key,bucket\n'
           '"2024-03-01T00:00:00Z","qc","M2","GLACIER","e3","2024-01-01T00:00:00Z","7","k","b2"\n')
    _write(f"{root}/tg/apptags/other-xx-listing.csv", "bucket\n\"zzz\"\n")
    df = read_object_listing(spark, root, all_buckets=True)
    got = {r["key"]: r for r in df.collect()}
    assert len(got) == 3
    assert got["a/x.bam"]["omics_type"] == " RNA " and got["a/x.bam"]["size"] == 10
    assert got["a/x.bam"]["listing_file"] == "tg/apptags/b1-tg-listing.csv"
    odd = got['a/"q",y']
    assert odd["molecular_id"] is None and odd["stage"] == "" and odd["size"] is None
    assert got["k"]["omics_type"] is None and got["k"]["bucket"] == "b2" and got["k"]["storage_class"] == "GLACIER"
    assert str(got["a/x.bam"]["last_modified"]).startswith("2024-01-02 03:04:05.123456")
    one = read_object_listing(spark, root, bucket="b2")
    assert [r["key"] for r in one.collect()] == ["k"]


def test_summary_files(spark):
    root = tempfile.mkdtemp(prefix="summary-")
    _write(f"{root}/tg/apptags/summary/b1-tg-summary.csv",
           "bucket,prefix,stage,n_objects,total_size,generated_at\nb1,tg,,3,30,2024-01-01T00:00:00Z\n")
    _write(f"{root}/tg/apptags/summary/b2-tg-summary.csv",
           "generated_at,bucket,prefix,n_objects,total_size\n2024-01-01T00:00:00Z,b2,tg,1,2\n")
    df = read_object_summary(spark, root, all_buckets=True)
    assert df.columns[0] == "summary_file"
    got = sorted((r["bucket"], r["stage"], r["n_objects"]) for r in df.collect())
    assert got == [("b1", None, 3), ("b2", None, 1)]


def test_empty_manifest_gives_no_rows(spark):
    manifest = spark.createDataFrame([], "molecular_id string, s3Bucket string, s3Prefix string, "
                                         "s3DestinationBucket string, s3DestinationPrefix string")
    assert plan_object_copy(manifest).count() == 0


def test_manifest_without_required_column(spark):
    import pytest

    manifest = spark.createDataFrame([("M1", "b")], "molecular_id string, s3Bucket string")
    with pytest.raises(ValueError):
        plan_object_copy(manifest)


def test_vocabulary_readers(spark):
    from sample_catalog.sources.vocabulary import read_definitions, read_value_half

    root = tempfile.mkdtemp(prefix="vocab-")
    _write(f"{root}/defs.csv", 'Annotation,AnnotationDescription,Type,Category,Value,ValueDescription,bioScale,'
                               'centralDogma,genomeScale,DiseaseSpecific\n'
                               'sex,"Sex, as recorded ",categorical,Subject,female,,n/a,n/a,n/a,no\n')
    row = read_definitions(spark, f"{root}/defs.csv").collect()[0]
    assert row["AnnotationDescription"] == "Sex, as recorded " and row["ValueDescription"] is None
    _write(f"{root}/values.json", '[{"Annotation": "sex", "Value": "male"}, {"Annotation": null, "Value": "x"}]')
    rows = read_value_half(spark, f"{root}/values.json", document=True).collect()
    assert [(r["Annotation"], r["Value"], r["bioScale"]) for r in rows] == [("sex", "male", None), (None, "x", None)]


def test_missing_listing_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_object_listing(spark, tempfile.mkdtemp(prefix="listing-") + "/no-such-folder", all_buckets=True)
