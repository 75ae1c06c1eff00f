"""Jobs over the object listing: current catalog, checks, summaries and copy plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators import objects as ops
from sample_catalog.operators.release import release_objects, write_packages
from sample_catalog.session import fresh_path
from sample_catalog.sources.tables import read_dictionary, read_records, read_table, table_path


def _listing(spark, root):
    return read_table(spark, root, "object_listing")


def _current(spark, root):
    return ops.current_objects(_listing(spark, root))


def _records(spark, root):
    return read_records(spark, table_path(root, "records"))


def object_catalog_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest listing row of every object, with its version count."""
    return ops.catalog_table(_listing(spark, root))


def objects_per_record(spark: SparkSession, root: str) -> DataFrame:
    """Current objects, bytes, stages and modification range per record tag."""
    return ops.objects_per_record(_current(spark, root))


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current objects without a record tag or tagged with an unknown record."""
    return ops.orphan_objects(_current(spark, root), _records(spark, root))


def records_without_objects(spark: SparkSession, root: str) -> DataFrame:
    """Records that no current object is tagged with."""
    return ops.records_without_objects(_current(spark, root), _records(spark, root))


def bucket_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current objects, bytes and records per bucket and stage."""
    return ops.bucket_stage_summary(_current(spark, root))


def storage_by_access_group(spark: SparkSession, root: str) -> DataFrame:
    """Current object bytes per access group of the tagged record."""
    return ops.storage_by_access_group(_current(spark, root), _records(spark, root))


def duplicate_content_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current objects sharing an etag with another object."""
    return ops.duplicate_content(_current(spark, root))


def late_listed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object versions first listed more than 30 days after modification."""
    return ops.late_listed(_listing(spark, root))


def storage_history(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes of every bucket at the end of every month."""
    return ops.storage_history(_listing(spark, root))


def summary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored summaries against counts of the current catalog."""
    return ops.summary_drift(_current(spark, root), read_table(spark, root, "object_summaries"))


def approx_object_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of object sizes per stage."""
    return ops.size_quantiles(_current(spark, root))


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Refused copy-manifest rows with reasons."""
    return ops.check_manifest(read_table(spark, root, "manifest"), _records(spark, root))


def plan_object_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy instructions with tag maps built from the manifest."""
    return ops.plan_object_copy(read_table(spark, root, "manifest"))


def project_release_objects(spark: SparkSession, root: str) -> DataFrame:
    """The data packages of all projects, written to the work folder and read back."""
    listing = _listing(spark, root).drop("storage_class")
    objects = release_objects(_records(spark, root), ops.current_objects(listing),
                              read_dictionary(spark, table_path(root, "dictionary")))
    path = write_packages(objects, fresh_path(spark, "releases"))
    return spark.read.schema(objects.schema).parquet(path).drop("package")
