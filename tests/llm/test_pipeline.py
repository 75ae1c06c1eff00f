"""The corpus pipeline and its stages, over small tables; all texts, keys and labels are made up for the test."""

import os

import numpy as np
import pytest

import corpus_pipeline
from sample_catalog.session import fresh_path

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, secrets string, kinds string, "
          "candidate int, quality_score string, row_key int, item_id string")
ITEM = "which of the four bridges was closed to carts after the flood of the spring"
TOKEN = "q7Zk" * 5
WORDS = ("river mill miller grain evening light water heron reeds bell village supper road cart horse bridge field "
         "barn winter snow window lamp table bread letter garden apple tree stone wall").split()


def prose(seed, words=80):
    random = np.random.default_rng(seed)
    return "\n".join(" ".join(random.choice(WORDS, 10)) + "." for _ in range(words // 10))


@pytest.fixture(scope="module")
def folder(spark):
    """Documents, labels and a benchmark with odd rows, in a new folder; other columns have names that stages use."""
    junk = lambda seed: prose(seed).replace(" ", "$$$ ")
    texts = [(i, junk(i) if i % 4 == 0 else prose(i)) for i in range(60)]
    texts += [(100, prose(1)), (101, prose(2).replace("mill", "farm", 1)), (102, f"{prose(102)} {ITEM} {prose(103)}"),
              (103, f"{prose(104)}\npassword = {TOKEN}"), (104, None), (105, ""), (None, prose(106)),
              (None, f"{prose(107)} {ITEM}"), (107, prose(108)), (107, prose(108)), (107, prose(109)), (108, prose(110, 40_000))]
    rows = [(i, t, "en", None, None if t is None else len(t), "s", "k", 1, "q", 2, "i") for i, t in texts]
    path = fresh_path(spark, "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(50)] + [(None, 1, None), (51, None, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage, docs=None):
    """Rows (id, text) after a stage, which must leave the columns as they are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    rows = found.collect()
    assert all((r.secrets, r.kinds, r.candidate, r.quality_score, r.row_key, r.item_id) == ("s", "k", 1, "q", 2, "i") for r in rows)
    return [(r.doc_id, r.text) for r in rows]


def test_low_quality_goes_and_clean_documents_stay(spark, folder):
    ids = [i for i, _ in kept(spark, folder, corpus_pipeline.drop_low_quality)]
    assert {i for i in ids if i is not None and i < 60} == {i for i in range(60) if i % 4}
    assert ids.count(107) == 3 and ids.count(None) == 2 and 108 in ids


def test_one_document_of_each_group_stays(spark, folder):
    rows = kept(spark, folder, corpus_pipeline.drop_near_duplicates)
    ids = [i for i, _ in rows]
    assert 1 in ids and 100 not in ids and 2 in ids and 101 not in ids
    assert sorted(t for i, t in rows if i == 107) == sorted([prose(108), prose(109)])  # one id, two texts
    assert ids.count(104) == 1 and 105 not in ids  # null and empty texts are equal
    assert ids.count(None) == 2 and len(ids) == 60 + 12 - 4


def test_benchmark_passages_go_by_the_text_of_each_row(spark, folder):
    rows = kept(spark, folder, corpus_pipeline.drop_benchmark_passages)
    assert len(rows) == 60 + 12 - 2 and not any(ITEM in (t or "") for _, t in rows)
    assert [t for i, t in rows if i is None] == [prose(106)]


def test_secrets_are_masked_and_nothing_else_changes(spark, folder):
    rows = kept(spark, folder, corpus_pipeline.mask_secrets)
    before = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    changed = [(i, None if t is None else t.replace(f"password = {TOKEN}", "[secret]")) for i, t in before]
    assert sorted(rows, key=str) == sorted(changed, key=str)


@needs_tokenizer
def test_stages_take_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert kept(spark, folder, stage, empty) == []
    assert corpus_pipeline.pack(spark, empty, folder).count() == 0


@needs_tokenizer
def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    good = {i for i in range(60) if i % 4}
    assert good <= ids and not ids & ({i for i in range(60) if i % 4 == 0} | {100, 101, 102}) and {103, 107, 108, None} <= ids
    sizes = {}
    for r in pieces:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert max(sizes.values()) <= 4096
