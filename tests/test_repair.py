"""Agreement on entity attributes and project packages, on small tables with expected rows written by hand."""

import tempfile

from sample_catalog.operators.release import release_objects, write_packages
from sample_catalog.operators.repair import apply_repairs, repair_plan

# records and dictionary made up for the test
FIELDS = [(1, "molecular_id", "rep_entry_ids"), (2, "subject_id", "rep_ids"), (3, "biospecimen_id", "rep_ids"),
          (4, "ext_biospecimen_id", "rep_ids"), (5, "sex", "rep_patient"), (6, "vital_status", "outcomes"),
          (7, "tissue_type", "rep_specimen_acquisition"), (8, "lab_notes", "local")]
COLUMNS = ("molecular_id", "redcap_data_access_group", "subject_id", "biospecimen_id", "ext_biospecimen_id", "sex",
           "vital_status", "tissue_type", "lab_notes", "data_is_public", "data_is_shared")
RECORDS = [
    ("M1", "g", "S1", "B1", "E1", "female", "alive", "blood", "x", "1", "1"),
    ("M2", "g", "S1", "B1", "E1", "female", "", "marrow", "y", "0", None),
    ("M3", "g", "S1", "B2", "E1", "male", "dead", "blood", "z", "1", "0"),
    ("M4", "", "S2", "B3", None, None, "alive", "blood", None, None, " 1"),
    ("M5", "h", "S2", "B3", "E3", "", "alive", "blood", None, "1", None),
    ("M6", "h", "", "", "E4", "male", None, "blood", None, "0", None),
    ("M7", "h", None, None, "E5", "female", None, "skin", None, "0", None),
]


def tables(spark):
    return (spark.createDataFrame(RECORDS, ", ".join(f"{c} string" for c in COLUMNS)),
            spark.createDataFrame([(*f, None) for f in FIELDS],
                                  "position int, field_name string, form_name string, field_annotation string"))


def test_plan_proposes_what_most_records_hold(spark):
    records, dictionary = tables(spark)
    plan = repair_plan(records, dictionary)
    assert {tuple(r) for r in plan.collect()} == {
        ("subject_id", "S1", "sex", "female", 3, 1),
        ("subject_id", "S1", "vital_status", None, 3, None),
        ("biospecimen_id", "B1", "tissue_type", None, 2, None),
        ("biospecimen_id", "B3", "ext_biospecimen_id", "E3", 2, 1),
    }
    assert repair_plan(records.limit(0), dictionary).collect() == []


def test_only_ties_are_left_after_repair(spark):
    records, dictionary = tables(spark)
    repaired = apply_repairs(records, repair_plan(records, dictionary).checkpoint())
    assert repaired.columns == records.columns and repaired.count() == len(RECORDS)
    assert {(r.molecular_id, r.sex, r.ext_biospecimen_id) for r in repaired.collect()} == {
        ("M1", "female", "E1"), ("M2", "female", "E1"), ("M3", "female", "E1"), ("M4", None, "E3"), ("M5", "", "E3"),
        ("M6", "male", "E4"), ("M7", "female", "E5")}
    assert {r.field_name for r in repair_plan(repaired, dictionary).collect()} == {"vital_status", "tissue_type"}


def test_each_package_can_be_read_alone(spark):
    records, dictionary = tables(spark)
    listing = spark.createDataFrame(
        [("b", "k1", 5, "e1", "M1"), ("b", "k2", None, "e2", "M1"), ("b", "k3", 7, "e3", "M3"), ("b", "k4", 1, "e4", "m1"),
         ("b", "k5", 1, "e5", None), ("b", "k6", 1, "e6", "M2")],
        "bucket string, key string, size long, etag string, molecular_id string")
    objects = release_objects(records, listing, dictionary)
    sample = ("molecular_id", "redcap_data_access_group", "subject_id", "biospecimen_id", "ext_biospecimen_id", "sex", "tissue_type")
    assert objects.columns == ["project", "bucket", "key", "size", "etag", *sample]
    path = write_packages(objects, tempfile.mkdtemp(prefix="packages-") + "/releases")
    shared = spark.read.parquet(f"{path}/package=data_is_shared").select(*objects.columns).collect()
    first = ("M1", "g", "S1", "B1", "E1", "female", "blood")
    assert {tuple(r) for r in shared} == {("data_is_shared", "b", "k1", 5, "e1", *first),
                                          ("data_is_shared", "b", "k2", None, "e2", *first)}
    public = spark.read.parquet(f"{path}/package=data_is_public")
    assert {(r.key, r.molecular_id) for r in public.collect()} == {("k1", "M1"), ("k2", "M1"), ("k3", "M3")}
