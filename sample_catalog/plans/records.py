"""Jobs over the record export: extracts, column pruning and record profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators.columns import dictionary_fields, drop_trash_columns
from sample_catalog.operators.extract import access_groups, annotate
from sample_catalog.sources.tables import read_dictionary, read_records, read_table, table_path

# Junk values of the record export: zero flags, blanks and the text "NA".
RECORD_TRASH = ("0", "", "NA")
# Junk values of uploads, whose flags are typed: blanks and "NA" only.
UPLOAD_TRASH = ("", "NA")
# Columns kept whatever they hold: scratch and legacy columns still read by labs.
EXEMPT_COLUMNS = ("scratch_flag", "legacy_code")
# The access group of the per-group extract.
EXTRACT_GROUP = "lab_cedar"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, table_path(root, "records"))


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_dictionary(spark, table_path(root, "dictionary"))


def annotate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned extract of all records, empty and all-zero columns dropped."""
    return annotate(_records(spark, root))


def annotate_extract_full(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned extract keeping every column; the input of the vocabulary audits."""
    return annotate(_records(spark, root), keep_empty=True)


def annotate_extract_group(spark: SparkSession, root: str, group=EXTRACT_GROUP) -> DataFrame:
    """Cleaned extract of one access group; columns empty within the group are dropped."""
    return annotate(_records(spark, root), groups=group)


def annotate_extract_harmonized(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned extract limited to harmonized fields, in dictionary order."""
    return annotate(_records(spark, root), _dictionary(spark, root), harmonized_only=True)


def drop_trash_columns_same(spark: SparkSession, root: str) -> DataFrame:
    """Drop record columns that are empty or hold one junk value throughout."""
    return drop_trash_columns(_records(spark, root), RECORD_TRASH, require_all=True)


def drop_trash_columns_any(spark: SparkSession, root: str) -> DataFrame:
    """Drop record columns whose every value is some junk value."""
    return drop_trash_columns(_records(spark, root), RECORD_TRASH, require_all=False)


def drop_trash_columns_keep(spark: SparkSession, root: str) -> DataFrame:
    """As the any-junk rule, with exempt columns kept and moved to the end."""
    return drop_trash_columns(_records(spark, root), RECORD_TRASH, require_all=False, keep=EXEMPT_COLUMNS)


def drop_trash_columns_unique(spark: SparkSession, root: str) -> DataFrame:
    """Drop junk columns of the uploads, then keep distinct rows."""
    return drop_trash_columns(read_table(spark, root, "submissions"), UPLOAD_TRASH, require_all=False,
                              unique=True)


def access_groups_report(spark: SparkSession, root: str) -> DataFrame:
    """Access groups present in records, with record counts."""
    return access_groups(_records(spark, root))


def dictionary_field_list(spark: SparkSession, root: str) -> DataFrame:
    """Legal upload column names in dictionary order, then the access group."""
    return dictionary_fields(_dictionary(spark, root))
