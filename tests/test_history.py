"""Value history against upserts of the uploads up to a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sample_catalog.operators.history import records_at, value_intervals
from sample_catalog.operators.updates import patched_columns, upsert_uploads
from sample_catalog.sources.tables import read_dictionary, read_records, read_table, table_path
from tests.support import table_dir

DAY = [dt.datetime(2024, 5, day) for day in range(1, 8)]


def test_periods_by_hand(spark):
    # records and uploads made up for the test
    records = spark.createDataFrame([("M1", "g", "female", "raw"), ("M2", "g", "", None)],
                                    "molecular_id string, redcap_data_access_group string, sex string, note string")
    dictionary = spark.createDataFrame([(1, "molecular_id", "f", None), (2, "sex", "f", None)],
                                       "position int, field_name string, form_name string, field_annotation string")
    uploads = spark.createDataFrame(
        [("u1", 1, DAY[0], "M1", "male"), ("u2", 1, DAY[1], "M1", "male"), ("u3", 1, DAY[2], "M1", "NA"),
         ("u3", 2, DAY[2], "M1", ""), ("u4", 1, DAY[3], "M9", None), ("u5", 1, DAY[4], "M9", "male"), ("u5", 2, DAY[4], "NA", "male"),
         ("u0", 9, DAY[4], "M9", "female")],
        "upload_file string, row_in_file int, submitted_at timestamp, molecular_id string, sex string")
    intervals = value_intervals(records, uploads, dictionary)
    assert {tuple(r) for r in intervals.collect()} == {
        ("M1", "sex", "female", None, DAY[0]), ("M1", "sex", "male", DAY[0], DAY[2]), ("M1", "sex", "female", DAY[2], None),
        ("M2", "sex", "", None, None), ("M9", "sex", None, DAY[3], DAY[4]), ("M9", "sex", "male", DAY[4], None)}
    assert {tuple(r) for r in records_at(intervals, DAY[1]).collect()} == {("M1", "male"), ("M2", "")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_values_at_any_time_are_those_of_an_upsert_up_to_then(spark, scale):
    folder = table_dir(scale)
    records, dictionary = (read(spark, table_path(folder, name)) for read, name in
                           ((read_records, "records"), (read_dictionary, "dictionary")))
    uploads = read_table(spark, folder, "submissions")
    columns = sorted(patched_columns(records, uploads, dictionary))
    intervals = value_intervals(records, uploads, dictionary).cache()
    repeated = intervals.groupBy("molecular_id", "field_name", "valid_from").count().filter("count > 1")
    assert repeated.isEmpty()
    times = [r[0] for r in uploads.select("submitted_at").distinct().orderBy("submitted_at").collect()]
    for time in (times[0] - dt.timedelta(days=1), times[len(times) // 3], times[len(times) // 2], times[-1]):
        want = upsert_uploads(records, uploads.filter(F.col("submitted_at") <= time), dictionary)
        got = records_at(intervals, time).select("molecular_id", *columns)
        want = want.select("molecular_id", *columns)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
