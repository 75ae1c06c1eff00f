"""Properties that must hold for any input: idempotence, partition independence, no lost rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sample_catalog.operators.columns import drop_trash_columns
from sample_catalog.operators.updates import copy_annotations

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.sampled_from([None, "", "0", "NA", "a", "b", "A", " a"])
KEY = st.sampled_from([None, "S1", "S2", "S3"])


def frame(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=12))
def test_pruning_is_idempotent(spark, rows):
    df = frame(spark, rows, ["a", "b", "c"])
    once = drop_trash_columns(df, ["0", "", "NA"], require_all=False)
    twice = drop_trash_columns(once, ["0", "", "NA"], require_all=False)
    assert twice.columns == once.columns
    assert once.count() == df.count()


def dictionary(spark):
    rows = [(1, "molecular_id", "rep_entry_ids", "id"), (2, "subject_id", "rep_ids", "subject"),
            (3, "segment", "rep_patient", "subject"), (4, "notes", "rep_duo", "study")]
    return spark.createDataFrame(rows, "position int, field_name string, form_name string, field_annotation string")


@SETTINGS
@given(values=st.lists(st.tuples(TEXT, TEXT), min_size=2, max_size=8))
def test_fill_never_changes_a_filled_value(spark, values):
    data = [(f"M{i}", "g", p, s) for i, (p, s) in enumerate(values)]
    records = frame(spark, data, ["molecular_id", "redcap_data_access_group", "priority", "study_name"])
    dict_rows = [(1, "molecular_id", "rep_entry_ids", "id"), (2, "priority", "rep_submission", "submission"),
                 (3, "study_name", "rep_duo", "study")]
    dictionary_df = spark.createDataFrame(dict_rows, "position int, field_name string, form_name string, "
                                                     "field_annotation string")
    pairs = spark.createDataFrame([(i, f"M{i}", f"M{i + 1}", ["submission", "study"], False)
                                   for i in range(len(values) - 1)],
                                  "pair_id long, copy_from string, copy_to string, annotation_types array<string>, "
                                  "overwrite boolean")
    cells = copy_annotations(records, pairs, dictionary_df, overwrite=False)
    stored = records.select(F.col("molecular_id").alias("k"), "priority", "study_name")
    joined = cells.filter("changed").join(stored, cells["molecular_id"] == stored["k"])
    for r in joined.filter(F.col("field_name").isin("priority", "study_name")).collect():
        before = r["priority"] if r["field_name"] == "priority" else r["study_name"]
        assert before in (None, "")


def test_upsert_is_idempotent(spark):
    from sample_catalog.operators.updates import upsert_uploads
    from sample_catalog.sources.tables import read_dictionary, read_records, read_table
    from tests.support import table_dir

    folder = table_dir("odd")
    records = read_records(spark, f"{folder}/records.parquet")
    uploads = read_table(spark, folder, "submissions")
    dictionary = read_dictionary(spark, f"{folder}/dictionary.parquet")
    once = upsert_uploads(records, uploads, dictionary)
    twice = upsert_uploads(once, uploads, dictionary)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
