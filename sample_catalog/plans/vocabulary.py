"""Jobs that audit records against the controlled vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators import vocabulary as ops
from sample_catalog.operators.typos import typo_suggestions
from sample_catalog.sources.tables import read_records, read_table, table_path


def _records(spark, root):
    return read_records(spark, table_path(root, "records"))


def _definitions(spark, root):
    return read_table(spark, root, "definitions")


def merge_definitions(spark: SparkSession, root: str) -> DataFrame:
    """The two vocabulary halves joined into one sorted table."""
    return ops.merge_definitions(read_table(spark, root, "vocab_annotations"), read_table(spark, root, "vocab_values"))


def used_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (annotation, value) pairs in use, nulls included."""
    return ops.used_values(_records(spark, root))


def undefined_values(spark: SparkSession, root: str) -> DataFrame:
    """Categorical values in use that the vocabulary does not define."""
    return ops.undefined_values(_records(spark, root), _definitions(spark, root))


def undefined_fields(spark: SparkSession, root: str) -> DataFrame:
    """Non-categorical record columns without a described definition."""
    return ops.undefined_fields(_records(spark, root), _definitions(spark, root))


def undefined_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in template of undefined values and undescribed fields."""
    return ops.undefined_annotations(_records(spark, root), _definitions(spark, root))


def unused_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary rows naming no record column."""
    return ops.unused_annotations(_records(spark, root), _definitions(spark, root))


def case_variant_values(spark: SparkSession, root: str) -> DataFrame:
    """Undefined values that match a defined value up to white space and case."""
    return ops.case_variant_values(_records(spark, root), _definitions(spark, root))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of every value of every categorical field."""
    return ops.value_frequencies(_records(spark, root), _definitions(spark, root))


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Five most frequent values of each categorical field."""
    return ops.top_values(_records(spark, root), _definitions(spark, root), 5)


def impute_missing_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Suggested values, with confidence, for empty categorical fields of records."""
    from sample_catalog.operators.imputation import impute_categorical

    records = _records(spark, root)
    present = set(records.columns)
    targets = [c for c in ops.categorical_names(_definitions(spark, root)) if c in present]
    return impute_categorical(records, targets)


def vocabulary_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Annotations and values added, removed or redescribed by the newer vocabulary release."""
    new = ops.merge_definitions(read_table(spark, root, "vocab_annotations"), read_table(spark, root, "vocab_values"))
    return ops.release_diff(_definitions(spark, root), new)


def records_standard_values(spark: SparkSession, root: str) -> DataFrame:
    """Records whose categorical values are spelled as the vocabulary defines them."""
    return ops.standard_values(_records(spark, root), _definitions(spark, root))


def value_typo_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Defined values that misspelt values of records, uploads and enrollment forms were probably meant to be."""
    tables = [_records(spark, root), read_table(spark, root, "submissions"), read_table(spark, root, "enrollments")]
    return typo_suggestions(tables, _definitions(spark, root))
