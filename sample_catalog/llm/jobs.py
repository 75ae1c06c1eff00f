"""The operators with production settings, each applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sample_catalog.llm.alignment import align_texts, aligned_with_support
from sample_catalog.llm.archives import archive_round_trip
from sample_catalog.llm.decontamination import benchmark_matches
from sample_catalog.llm.extraction import main_text
from sample_catalog.llm.near_duplicates import duplicate_classes
from sample_catalog.llm.packing import pack_documents
from sample_catalog.llm.quality import quality_scores, train_quality_model
from sample_catalog.llm.scoring import score_texts
from sample_catalog.llm.secrets import find_secrets
from sample_catalog.llm.sharding import shard_by_size
from sample_catalog.llm.urls import Rule, judge_urls

# Sites decided by hand: a host with its subdomains, below a path.
SITE_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
              Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))
# Documents with a lower probability of a good label are rejected.
KEPT_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_tokenizer() -> str:
    """Path of the tokenizer that documents are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the place and its edits."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return duplicate_classes(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(table(spark, folder, "pages"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), packing_tokenizer())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by rule or by its characters."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES).drop("score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record reads back."""
    records = archive_round_trip(table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(documents, table(spark, folder, "labels").filter(~held_out))
    return quality_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEPT_SCORE).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    secrets = F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("secrets", secrets).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["order"] < 3)), 256).alias("base_sha256"),
        places("secrets").alias("spans"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(table(spark, folder, "documents"), held_out)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual those links are."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_texts(table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_with_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, and their places there."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    return shard_by_size(documents, size, 40).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
