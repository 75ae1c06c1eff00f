"""Record and dictionary readers, and dictionary-driven projections."""

import os
import tempfile

from sample_catalog.operators.columns import dictionary_fields, select_fields
from sample_catalog.sources.tables import read_dictionary, read_records
from tests.support import table_dir


def test_read_records_narrows_fields_and_ids(spark):
    folder = table_dir("sf0.001")
    ids = spark.read.parquet(f"{folder}/records.parquet").select("molecular_id").limit(5)
    wanted = [r[0] for r in ids.collect()]
    df = read_records(spark, f"{folder}/records.parquet", fields=["sex", "no_such_field"],
                      ids=spark.createDataFrame([(w,) for w in wanted], "molecular_id string"))
    assert df.columns == ["molecular_id", "redcap_data_access_group", "sex"]
    assert sorted(r["molecular_id"] for r in df.collect()) == sorted(wanted)
    assert all(t == "string" for _, t in df.dtypes)


def test_dictionary_csv_takes_row_order(spark):
    root = tempfile.mkdtemp(prefix="dict-")
    path = os.path.join(root, "dictionary.csv")
    with open(path, "w") as fh:
        fh.write("field_name,form_name,field_annotation\n"
                 "molecular_id,rep_entry_ids,id\nsex,rep_patient,subject\nsex,rep_patient,subject\n"
                 "tissue_type,rep_specimen_acquisition,biospecimen\n")
    dictionary = read_dictionary(spark, path, format="csv")
    fields = [(r["field_name"], r["position"]) for r in dictionary_fields(dictionary).collect()]
    assert fields == [("molecular_id", 1), ("sex", 2), ("tissue_type", 4), ("redcap_data_access_group", 5)]


def test_select_fields_by_form_and_tag(spark):
    folder = table_dir("sf0.001")
    records = read_records(spark, f"{folder}/records.parquet")
    dictionary = read_dictionary(spark, f"{folder}/dictionary.parquet")
    by_form = select_fields(records, dictionary, forms=["rep_patient"], lead=["molecular_id"])
    assert by_form.columns == ["molecular_id", "sex", "age_at_diagnosis", "diagnosis", "race_ethnicity"]
    by_tag = select_fields(records, dictionary, tags=["genomics"])
    assert by_tag.columns == ["sequencing_platform", "library_strategy", "read_length", "genome_build"]
