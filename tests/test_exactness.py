"""Texts, files and logs at their edges; all rows and files are made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F
from sample_catalog.functions.text import utc_text
from sample_catalog.operators.extract import annotate
from sample_catalog.operators.imputation import impute_categorical
from sample_catalog.operators.objects import current_objects
from sample_catalog.operators.vocabulary import case_variant_values, standard_values, undefined_annotations
from sample_catalog.plans import updates
from sample_catalog.plans.publish import current_records, publish_ledger
from sample_catalog.streaming.changelog import read_changelog
from tests.support import table_dir


def test_only_finished_attempts_of_a_batch_are_read(spark):
    for partial in ("attempt=a", "attempt=z"):
        sink = tempfile.mkdtemp(prefix="log-")
        spark.range(8).write.parquet(f"{sink}/batch_id=0/attempt=m")
        spark.range(2).write.parquet(f"{sink}/batch_id=0/{partial}")
        os.unlink(f"{sink}/batch_id=0/{partial}/_SUCCESS")
        assert sorted(r.id for r in read_changelog(spark, sink).collect()) == list(range(8))
    assert read_changelog(spark, f"{sink}/none", "id long").columns == ["id", "batch_id"]


def test_utc_text_in_any_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            text = spark.range(1).select(utc_text(F.timestamp_micros(F.lit(1710037800000000))).alias("t"),
                                         utc_text(F.timestamp_micros(F.lit(-1))).alias("early"))
            assert tuple(text.first()) == ("2024-03-10 02:30:00", "1969-12-31 23:59:59")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


DEFINITIONS = ("Annotation string, AnnotationDescription string, Type string, Category string, Value string, "
               "ValueDescription string, bioScale string, centralDogma string, genomeScale string, DiseaseSpecific string")


def definitions(spark, values):
    return spark.createDataFrame([("size", None, "categorical", "c", v, "d", None, None, None, None) for v in values],
                                 DEFINITIONS)


def test_case_folding(spark):
    records = spark.createDataFrame([(str(i), v) for i, v in enumerate((" GROSS", "ı", "groß", "Klein "))],
                                    "molecular_id string, size string")
    found = case_variant_values(records, definitions(spark, ["groß", "i", "klein"])).collect()
    assert {(r.Value, r.defined_value, r.n_records) for r in found} == {(" GROSS", "groß", 1), ("Klein ", "klein", 1)}


def test_undefined_annotations_lists_values_and_fields(spark):
    records = spark.createDataFrame([("1", "big", "x"), ("2", "small", None)],
                                    "molecular_id string, size string, remark string")
    found = {(r.Annotation, r.Value) for r in undefined_annotations(records, definitions(spark, ["big"])).collect()}
    assert ("size", "small") in found and ("size", "big") not in found and ("remark", "") in found


def test_suggestions_for_every_spelling_of_missing(spark):
    rows = [("1", "S1", "f"), ("2", "S1", "NA"), ("3", "S1", ""), ("4", "S1", None), ("5", "S2", "NA"), ("6", "S2", None)]
    records = spark.createDataFrame(rows, "molecular_id string, subject_id string, sex string")
    found = {r.molecular_id: r.suggested_value for r in impute_categorical(records, ["sex"]).collect()}
    assert found == {"2": "f", "3": "f", "4": "f"}


def test_versions_and_current_rows_share_one_shuffle(spark):
    listing = spark.createDataFrame([("b", "k", 1, 1, "e", "f", 1)], (
        "bucket string, key string, last_modified int, listed_at int, etag string, listing_file string, size int"))
    plan = current_objects(listing, with_versions=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_standard_values(spark):
    records = spark.createDataFrame([("1", " GROSS"), ("2", "Klein"), ("3", "klein"), ("4", ""), ("5", None), ("6", "no")],
                                    "molecular_id string, size string")
    once = standard_values(records, definitions(spark, ["groß", "klein", "KLEIN"]))
    assert {r.molecular_id: r["size"] for r in once.collect()} == {
        "1": "groß", "2": "Klein", "3": "klein", "4": "", "5": None, "6": "no"}
    assert standard_values(once, definitions(spark, ["groß", "klein", "KLEIN"])).exceptAll(once).isEmpty()


def test_receipts_add_up(spark):
    folder = table_dir("odd")
    found = updates.upload_receipts(spark, folder).collect()
    uploads = spark.read.parquet(f"{folder}/submissions.parquet")
    rows = {r.upload_file: (r["n"], r["total"]) for r in uploads.groupBy("upload_file").agg(
        F.count_distinct("row_in_file").alias("n"), F.count(F.lit(1)).alias("total")).collect()}
    assert {r.upload_file: (r.n_rows, r.n_rows + r.n_copies) for r in found} == rows
    assert all(r.n_rows == r.n_set_aside + r.n_superseded + r.n_inserted + r.n_updated + r.n_unchanged for r in found)
    keys = lambda df: df.select("molecular_id").distinct().count()
    records = spark.read.parquet(f"{folder}/records.parquet")
    assert sum(r.n_inserted for r in found) == keys(updates.upsert_records(spark, folder)) - keys(records)
    changed = updates.upload_record_diffs(spark, folder).select("molecular_id").distinct().count()
    assert sum(r.n_updated for r in found) == changed


def test_update_round_keeps_every_step(spark):
    folder = table_dir("sf0.001")
    final = updates.record_update_round(spark, folder)
    uploaded = updates.upsert_records(spark, folder)
    assert uploaded.select("molecular_id").exceptAll(final.select("molecular_id")).isEmpty()
    assert final.count() == final.select("molecular_id").distinct().count() > uploaded.count()
    targets = spark.read.parquet(f"{folder}/copy_pairs.parquet").select(F.col("copy_to").alias("molecular_id"))
    same = final.join(targets, "molecular_id", "left_anti").join(uploaded.select("molecular_id"), "molecular_id", "left_semi")
    assert same.exceptAll(uploaded).isEmpty()


def test_ledger_run_again_issues_nothing(spark):
    out, folder = tempfile.mkdtemp(prefix="ledger-"), table_dir("sf0.001")
    first = spark.read.parquet(publish_ledger(spark, folder, out, "1"))
    again = spark.read.parquet(publish_ledger(spark, folder, out, "2"))
    assert first.exceptAll(again).isEmpty() and first.count() == again.count()
    records = current_records(spark, folder, out)
    new = first.filter(F.col("batch_id") == first.agg(F.max("batch_id")).first()[0]).select("molecular_id")
    assert new.count() > 0 and new.exceptAll(records.select("molecular_id")).isEmpty()


def test_harmonized_extract_by_hand(spark):
    fields = [(1, "sex", "rep_patient"), (2, "notes", "laboratory"), (3, "age", "rep_patient"), (4, "flag", "rep_genomics"),
              (5, "absent", "rep_patient")]
    dictionary = spark.createDataFrame([(*f, "text", "", "subject") for f in fields], (
        "position int, field_name string, form_name string, field_type string, field_label string, field_annotation string"))
    records = spark.createDataFrame([("M1", "g", "61", "x", "f", "0", "2"), ("M2", "", "", "y", "", "0", "1")], (
        "molecular_id string, redcap_data_access_group string, age string, notes string, sex string, flag string, "
        "rep_patient_complete string"))
    out = annotate(records, dictionary, harmonized_only=True)
    assert out.columns == ["molecular_id", "redcap_data_access_group", "sex", "age"]
    assert sorted(tuple(r) for r in out.collect()) == [("M1", "g", "f", "61"), ("M2", None, None, None)]
