"""Rules of the column, consistency, identifier and copy operators on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from sample_catalog.operators.columns import drop_empty_columns, drop_trash_columns
from sample_catalog.operators.extract import annotate
from sample_catalog.operators.updates import chain_roots, copy_annotations, upsert_uploads


def frame(spark, **columns):
    """A table of text columns, each given as its values."""
    return spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{name} string" for name in columns))


def test_a_column_of_one_junk_value_goes(spark):
    df = frame(spark, kept=["1", "0"], zeros=["0", "0"], gaps=["0", None])
    assert drop_trash_columns(df, ["0"]).columns == ["kept"]
    assert drop_trash_columns(df).columns == ["kept", "zeros", "gaps"]


def test_mixed_junk_goes_only_by_the_looser_rule(spark):
    df = frame(spark, kept=["x", "NA"], mixed=["", "NA"])
    assert drop_trash_columns(df, ["", "NA"]).columns == ["kept", "mixed"]
    assert drop_trash_columns(df, ["", "NA"], require_all=False).columns == ["kept"]


def test_exempt_columns_stay_and_move_to_the_end(spark):
    df = frame(spark, legacy=["", ""], kept=["x", "y"], empty=["", ""])
    assert drop_trash_columns(df, [""], keep=["legacy", "unknown"]).columns == ["kept", "legacy"]


def test_rows_that_differ_only_in_junk_columns_become_one(spark):
    df = frame(spark, kept=["x", "x", None, None], junk=["", "NA", "", "NA"])
    found = drop_trash_columns(df, ["", "NA"], require_all=False, unique=True)
    assert sorted(found.collect(), key=str) == sorted([("x",), (None,)], key=str)


def test_numbers_are_compared_by_value(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 7)], "zero double, count int")
    assert drop_trash_columns(df, ["0"]).columns == ["count"]


@pytest.mark.parametrize("values,empty,same,anyrule", [
    ([None, None, None], True, True, True),
    (["0", "0", None], True, True, True),
    (["0", "x", "x"], False, False, True),
    (["0", "x", None], False, False, False),
    (["0.0", "0", "0"], False, False, False),
])
def test_null_rules(spark, values, empty, same, anyrule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, c string")
    assert ("c" not in drop_empty_columns(df, keep=["k"]).columns) == empty
    assert ("c" not in drop_trash_columns(df, ["0", "x"]).columns) == same
    assert ("c" not in drop_trash_columns(df, ["0", "x"], require_all=False).columns) == anyrule


def test_pruning_keeps_schema_of_empty_input(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert drop_trash_columns(df, ["0"]).columns == ["a", "b"]
    assert drop_empty_columns(df).columns == ["a", "b"]


def test_null_trash_is_rejected(spark):
    with pytest.raises(ValueError):
        drop_trash_columns(frame(spark, a=["x"]), [None])


def records_frame(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def dictionary_frame(spark):
    rows = [(1, "molecular_id", "rep_entry_ids", "id"), (2, "subject_id", "rep_ids", "subject"),
            (3, "segment", "rep_patient", "subject"), (4, "priority", "rep_submission", "submission"),
            (5, "study_name", "rep_duo", "study"), (6, "notes", "local", None)]
    return spark.createDataFrame(rows, "position int, field_name string, form_name string, field_annotation string")


# records made up for the test: clean, conflicting, null-against-value and null-key subjects
SUBJECT_ROWS = [
    ("M1", "g", "S1", "a"), ("M2", "g", "S1", "a"),
    ("M3", "g", "S2", "a"), ("M4", "g", "S2", "a"), ("M5", "g", "S2", "b"),
    ("M6", "g", "S3", "a"), ("M7", "g", "S3", None),
    ("M8", "g", "S4", ""), ("M9", "g", "S4", None),
    ("M10", "g", "S5", "a"), ("M11", "h", "S5", "a"),
    ("M12", "g", None, "a"), ("M13", "g", None, "b"),
]
SUBJECT_COLS = ["molecular_id", "redcap_data_access_group", "subject_id", "segment"]


def test_annotate_group_rules(spark):
    cols = ["molecular_id", "redcap_data_access_group", "x_complete", "a", "zeros"]
    records = records_frame(spark, [("M1", "g", "2", "", "0"), ("M2", "h", "2", "v", None)], cols)
    assert annotate(records).columns == ["molecular_id", "redcap_data_access_group", "a"]
    assert annotate(records, groups="g").columns == ["molecular_id", "redcap_data_access_group"]
    assert annotate(records, groups=["g", "h"]).count() == 2
    assert annotate(records, groups="all").count() == 2
    with pytest.raises(ValueError):
        annotate(records, groups="nobody")


def test_copy_fill_and_overwrite(spark):
    cols = ["molecular_id", "redcap_data_access_group", "priority", "study_name"]
    records = records_frame(spark, [("M00000001", "g", None, "s1"), ("M00000002", "h", "low", None)], cols)
    pairs = spark.createDataFrame([(1, "M00000001", "M00000002", ["submission", "study"], False),
                                   (2, "M00000001", "M00000002", ["submission", "study"], True)],
                                  "pair_id long, copy_from string, copy_to string, annotation_types array<string>, "
                                  "overwrite boolean")
    fill_pairs = pairs.filter("pair_id = 1")
    fill = {r["field_name"]: r["value"] for r in
            copy_annotations(records, fill_pairs, dictionary_frame(spark), overwrite=False).collect()}
    assert fill == {"molecular_id": "M00000002", "redcap_data_access_group": "h", "priority": "low",
                    "study_name": "s1"}
    over_pairs = pairs.filter("pair_id = 2")
    over = {r["field_name"]: r["value"] for r in
            copy_annotations(records, over_pairs, dictionary_frame(spark), overwrite=True).collect()}
    assert over == {"molecular_id": "M00000002", "redcap_data_access_group": "h", "priority": None,
                    "study_name": "s1"}
    # the same target in two pairs is refused in both modes
    assert copy_annotations(records, pairs, dictionary_frame(spark), overwrite=False).count() == 0


def test_upsert_rules(spark):
    records = records_frame(spark, [("M1", "g", "a", "x")], ["molecular_id", "redcap_data_access_group",
                                                             "segment", "notes"])
    uploads = spark.createDataFrame(
        [("f1", 1, "2024-01-01", "M1", "NA", "b"), ("f1", 2, "2024-01-02", "M1", "h", ""),
         ("f2", 1, "2024-01-01", "M2", None, "c"), ("f2", 2, "2024-01-01", "", "g", "z")],
        "upload_file string, row_in_file int, submitted_at string, molecular_id string, "
        "redcap_data_access_group string, segment string").withColumn("submitted_at", F.to_timestamp("submitted_at"))
    out = {r["molecular_id"]: tuple(r) for r in upsert_uploads(records, uploads, dictionary_frame(spark)).collect()}
    assert out == {"M1": ("M1", "h", "a", "x"), "M2": ("M2", None, "c", None)}


def brute_chain(pairs):
    latest = {}
    for pid, src, dst, at in pairs:
        if src is None or src == dst:
            continue
        if dst not in latest or (at, pid) > latest[dst][0]:
            latest[dst] = ((at, pid), src)
    parent = {k: v[1] for k, v in latest.items()}
    out = {}
    for node in parent:
        seen, cur, depth = {node}, parent[node], 1
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[node] = (None, None, True) if cur in parent else (cur, depth, False)
    return out


def test_chain_roots_match_brute_force(spark):
    pairs = [(1, "A", "B", 1), (2, "B", "C", 1), (3, "C", "D", 1), (4, "X", "Y", 1), (5, "Y", "X", 1),
             (6, "X", "Z", 1), (7, "Q", "Q", 1), (8, None, "R", 1), (9, "P", "C", 2), (10, "E", "F", 1),
             (11, "F", "G", 1), (12, "G", "E", 1), (13, "G", "H", 1)]
    df = spark.createDataFrame(pairs, "pair_id long, copy_from string, copy_to string, requested_at long")
    got = {r["molecular_id"]: (r["root"], r["depth"], r["in_cycle"]) for r in chain_roots(df).collect()}
    assert got == brute_chain(pairs)


def test_group_filter_and_missing_to_blank(spark):
    from sample_catalog.operators.upload import upload_text
    from sample_catalog.operators.extract import filter_access_groups

    df = spark.createDataFrame([("M1", "g", "NA", 3, True), ("M2", "h", None, None, None)],
                               "molecular_id string, redcap_data_access_group string, a string, n int, f boolean")
    assert filter_access_groups(df, ["g"]).count() == 1
    assert filter_access_groups(df, "all").count() == 2
    with pytest.raises(ValueError):
        filter_access_groups(df, ["g", "nobody"])
    rows = [tuple(r) for r in df.select(upload_text(df, df.columns)).orderBy("molecular_id").collect()]
    assert rows == [("M1", "g", "", "3", "TRUE"), ("M2", "h", "", "", "")]


def test_undefined_fields_only_populated(spark):
    from sample_catalog.operators.vocabulary import undefined_fields

    records = spark.createDataFrame([("M1", "", "x")], "molecular_id string, empty_col string, full_col string")
    definitions = spark.createDataFrame([], "Annotation string, AnnotationDescription string, Type string, "
                                            "Category string, Value string, ValueDescription string")
    everything = {r["Annotation"] for r in undefined_fields(records, definitions).collect()}
    populated = {r["Annotation"] for r in undefined_fields(records, definitions, only_populated=True).collect()}
    assert everything == {"molecular_id", "empty_col", "full_col"}
    assert populated == {"molecular_id", "full_col"}


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    from sample_catalog.functions.time import utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(utc_date(F.col("ts"), spark)).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_valid_pairs_need_exactly_one_record_per_end(spark):
    from sample_catalog.operators.updates import valid_copy_pairs

    records = spark.createDataFrame([("M1",), ("M2",), ("M3",), ("M3",), ("M5",)], "molecular_id string")
    pairs = spark.createDataFrame([(1, "M1", "M2", ["study"]), (2, "M1", "M3", ["study"]),
                                   (3, "M5", "M5", []), (4, "M9", "M1", ["study"]), (5, "M2", "M1", ["x"])],
                                  "pair_id long, copy_from string, copy_to string, annotation_types array<string>")
    assert sorted(r["pair_id"] for r in valid_copy_pairs(pairs, records).collect()) == [1, 3]


def test_fill_rates_of_an_empty_table(spark):
    from sample_catalog.operators.profiling import field_fill_rates

    out = {r["field_name"]: tuple(r) for r in field_fill_rates(spark.createDataFrame([], "a string, b string")).collect()}
    assert out == {"a": ("a", 0, 0, 0, None), "b": ("b", 0, 0, 0, None)}
