"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents
that go on, with the same columns; the last returns the pieces of sequences.
``run`` writes each stage's result to the shared work folder before the next
one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.llm.batches import written
from sample_catalog.llm.decontamination import without_benchmark
from sample_catalog.llm.jobs import KEPT_SCORE, packing_tokenizer, table
from sample_catalog.llm.near_duplicates import one_per_class
from sample_catalog.llm.packing import pack_documents
from sample_catalog.llm.quality import good_documents, train_quality_model
from sample_catalog.llm.secrets import without_secrets


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, train_quality_model(docs, table(spark, sf_dir, "labels")), KEPT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths counted anew."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack_documents(docs, packing_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
