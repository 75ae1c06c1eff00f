"""Jobs that prepare record updates: uploads, upserts and annotation copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators import updates as ops
from sample_catalog.operators import upload
from sample_catalog.operators.history import value_intervals
from sample_catalog.operators.profiling import submission_trend as trend
from sample_catalog.sources.tables import read_dictionary, read_records, read_table, table_path


def _records(spark, root):
    return read_records(spark, table_path(root, "records"))


def _dictionary(spark, root):
    return read_dictionary(spark, table_path(root, "dictionary"))


def upsert_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with the latest upload values applied and new keys inserted."""
    return ops.upsert_uploads(_records(spark, root), read_table(spark, root, "submissions"), _dictionary(spark, root))


def upload_record_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Stored values the next upsert would change."""
    return ops.upload_diffs(_records(spark, root), read_table(spark, root, "submissions"), _dictionary(spark, root))


def group_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows that would move a record to another access group."""
    return ops.group_changes(read_table(spark, root, "submissions"), _records(spark, root))


def copy_pairs_check(spark: SparkSession, root: str) -> DataFrame:
    """Refused copy requests with every reason."""
    return ops.check_copy_pairs(read_table(spark, root, "copy_pairs"), _records(spark, root))


def copy_annotations_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill empty target fields from the source, per pair and field."""
    return ops.copy_annotations(_records(spark, root), read_table(spark, root, "copy_pairs"),
                                _dictionary(spark, root), overwrite=False)


def copy_annotations_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace target fields with the source's values, per pair and field."""
    return ops.copy_annotations(_records(spark, root), read_table(spark, root, "copy_pairs"),
                                _dictionary(spark, root), overwrite=True)


def copy_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """The record each copy target's annotations ultimately come from."""
    return ops.chain_roots(read_table(spark, root, "copy_pairs"))


def validate_upload_valid(spark: SparkSession, root: str) -> DataFrame:
    """Upload-ready part of the submissions."""
    return upload.valid_part(read_table(spark, root, "submissions"), _dictionary(spark, root))


def validate_upload_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Submission columns the dictionary does not know, with the record key."""
    return upload.invalid_part(read_table(spark, root, "submissions"), _dictionary(spark, root))


def validate_upload_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Problem report of the submissions."""
    return upload.assessment(read_table(spark, root, "submissions"), _dictionary(spark, root))


def submission_trend(spark: SparkSession, root: str) -> DataFrame:
    """Records per access group and month of submission."""
    return trend(_records(spark, root))


def upload_rows_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows the upsert sets aside because their key is null, "" or "NA"."""
    return ops.set_aside_uploads(read_table(spark, root, "submissions"))


def copy_patched_records(spark: SparkSession, root: str) -> DataFrame:
    """Target records after applying every valid annotation copy, all columns."""
    records = _records(spark, root)
    pairs = read_table(spark, root, "copy_pairs")
    dictionary = _dictionary(spark, root)
    cells = ops.copy_annotations(records, pairs, dictionary, overwrite=None)
    return ops.copy_patch(records, cells)


def upload_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Per upload file, how many rows the upsert inserts, updates, leaves, passes over or sets aside."""
    return ops.upload_receipts(_records(spark, root), read_table(spark, root, "submissions"), _dictionary(spark, root))


def record_update_round(spark: SparkSession, root: str) -> DataFrame:
    """Records after uploads, annotation copies and new ids, each step from the snapshot of the one before."""
    from sample_catalog.plans.publish import publish_round
    from sample_catalog.session import fresh_path

    return spark.read.parquet(publish_round(spark, root, fresh_path(spark, "update-round"), "round"))


def record_value_intervals(spark: SparkSession, root: str) -> DataFrame:
    """What every record value that uploads can change was, from when and until when."""
    return value_intervals(_records(spark, root), read_table(spark, root, "submissions"), _dictionary(spark, root))
