"""Jobs that check proposed identifiers and issue new record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators import identifiers as ops
from sample_catalog.sources.tables import read_records, read_table, table_path


def _records(spark, root):
    return read_records(spark, table_path(root, "records"))


def available_identifiers_global(spark: SparkSession, root: str) -> DataFrame:
    """Proposed identifiers no record uses in the column of their type."""
    return ops.available_identifiers(read_table(spark, root, "candidates"), _records(spark, root))


def available_identifiers_group(spark: SparkSession, root: str) -> DataFrame:
    """Proposed identifiers not used within the candidate's own access group."""
    return ops.available_identifiers(read_table(spark, root, "candidates"), _records(spark, root), by_group=True)


def candidate_report(spark: SparkSession, root: str) -> DataFrame:
    """Free, used or malformed status of every distinct proposed identifier."""
    return ops.candidate_report(read_table(spark, root, "candidates"), _records(spark, root))


def malformed_molecular_ids(spark: SparkSession, root: str) -> DataFrame:
    """Record keys that break the key format, with the kind of defect."""
    return ops.malformed_keys(_records(spark, root))


def allocate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Next sequential record keys for valid id requests, as stub records."""
    return ops.allocate_ids(_records(spark, root), read_table(spark, root, "id_requests"))


def id_requests_refused(spark: SparkSession, root: str) -> DataFrame:
    """Id requests that get no id, with the reason."""
    return ops.invalid_requests(read_table(spark, root, "id_requests"), _records(spark, root))


def issued_id_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every record id issued so far, after serving the requests still open."""
    return ops.issue_ledger(read_table(spark, root, "issued_ids"), read_table(spark, root, "id_requests"),
                            _records(spark, root))
