"""Vocabulary, upload and group audits and the work list, on small made-up tables with expected rows written by hand."""

from sample_catalog.operators.extract import access_groups
from sample_catalog.operators.objects import storage_history
from sample_catalog.operators.upload import validate_upload
from sample_catalog.operators.vocabulary import DEFINITION_COLUMNS, merge_definitions, unused_annotations, used_values
from sample_catalog.plans import  vocabulary

RECORDS = [("M00000001", "lab_a", "S1", "female", "x"), ("M00000002", "", "S1", "male", None), ("M00000003", None, "S2", "", "x"),
           ("m4", "lab_a", "S3", "femal", "y")]
COLUMNS = "molecular_id string, redcap_data_access_group string, subject_id string, sex string, lab_notes string"
DICTIONARY = [(1, "molecular_id", "rep_entry_ids", "id"), (2, "subject_id", "rep_ids", "subject"), (3, "sex", "rep_patient", "subject"),
              (4, "lab_notes", "local", None), (5, "biospecimen_id", "rep_ids", None), (6, "assay_material_id", "rep_ids", None)]


def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "position int, field_name string, form_name string, field_annotation string")


def definitions(spark, rows):
    """Rows (annotation, type, category, value) in the columns of the vocabulary."""
    full = [tuple({"Annotation": a, "Type": t, "Category": c, "Value": v}.get(name) for name in DEFINITION_COLUMNS) for a, t, c, v in rows]
    return spark.createDataFrame(full, ", ".join(f"{name} string" for name in DEFINITION_COLUMNS))


def test_access_groups_and_used_values(spark):
    records = spark.createDataFrame(RECORDS, COLUMNS)
    assert {tuple(r) for r in access_groups(records).collect()} == {("lab_a", 2), (None, 2)}
    assert sorted(map(str, (tuple(r) for r in used_values(records, ["sex", "lab_notes"]).collect()))) == sorted(map(str, [
        ("female", "sex"), ("male", "sex"), (None, "sex"), ("femal", "sex"), ("x", "lab_notes"), ("y", "lab_notes"), (None, "lab_notes")]))


def test_unused_annotations(spark):
    rows = [("sex", "categorical", "Subject", "male"), ("eye_colour", "categorical", "Subject", "blue"),
            ("eye_colour", "categorical", "Subject", "blue"), ("aligner", "text", "Bioinformatics", None), ("shoe_size", "text", None, None)]
    found = unused_annotations(spark.createDataFrame(RECORDS, COLUMNS), definitions(spark, rows)).collect()
    assert [(r.Annotation, r.Value) for r in found] == [("eye_colour", "blue")] * 2


def test_merged_halves_keep_rows_of_either_side(spark):
    annotations = spark.createDataFrame([("sex", "a", "categorical", "Subject"), ("sex", "b", "categorical", "Subject"), ("age", "c", "text", None)],
                                        "Annotation string, AnnotationDescription string, Type string, Category string")
    values = spark.createDataFrame([("sex", "male"), ("organ", "skin")], "Annotation string, Value string")
    found = [(r.Annotation, r.AnnotationDescription, r.Category, r.Value) for r in merge_definitions(annotations, values).collect()]
    assert sorted(found[:2]) == [("sex", "a", "Subject", "male"), ("sex", "b", "Subject", "male")]
    assert found[2:] == [("age", "c", None, None), ("organ", None, None, "skin")]


def test_upload_is_split_and_reported(spark):
    upload = spark.createDataFrame([("M1", "female", True, "q"), ("M1", "NA", None, "q"), ("NA", None, False, None), (None, "male", None, None)],
                                   "molecular_id string, sex string, passed boolean, colour string")
    check = validate_upload(upload, dictionary(spark))
    assert sorted(tuple(r) for r in check.valid.collect()) == [("", ""), ("", "male"), ("M1", ""), ("M1", "female")]
    assert check.invalid.columns == ["molecular_id", "passed", "colour"] and check.invalid.count() == 4
    assert {tuple(r) for r in check.assessment.collect()} == {
        ("passed", "unknown_field", 4), ("colour", "unknown_field", 4), ("passed", "boolean_field", 4),
        ("molecular_id", "blank_key", 2), ("molecular_id", "duplicate_key", 2)}


def test_storage_at_the_end_of_every_month(spark):
    versions = [("a", "k", 10, "2024-01-05"), ("a", "k", 10, "2024-01-05"), ("a", "k", 7, "2024-01-31 23:59:59"),
                ("a", "k", None, "2024-04-01"), ("a", "l", 5, "2024-03-02"), ("b", "k", 1, "2024-02-29")]
    listing = spark.createDataFrame(versions, "bucket string, key string, size long, at string").selectExpr(
        "bucket", "key", "size", "cast(at as timestamp) last_modified", "cast(at as timestamp) listed_at", "at etag",
        "'f' listing_file")
    assert sorted((r[0], str(r[1])[:7], *r[2:]) for r in storage_history(listing).collect()) == [
        ("a", "2024-01", 1, 7), ("a", "2024-02", 1, 7), ("a", "2024-03", 2, 12), ("a", "2024-04", 2, 5),
        ("b", "2024-02", 1, 1), ("b", "2024-03", 1, 1), ("b", "2024-04", 1, 1)]
