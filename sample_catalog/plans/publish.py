"""Jobs that publish results as tables: new record snapshots, extracts, catalogs and upload files.

Each returns the path it wrote.  Inputs are read from ``root`` (a folder of
tables); outputs go under ``out`` and never replace what was read.  Jobs that
change records start from the latest snapshot committed under ``out``, and from
the table in ``root`` if there is none, so each keeps the changes of those
before it.  While one of them runs, another that would start from the same
snapshot is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sample_catalog.operators import identifiers, objects, updates, upload
from sample_catalog.operators.extract import annotate
from sample_catalog.session import session_for_cells
from sample_catalog.sources.snapshots import (claim_next, find_snapshot, latest_snapshot, snapshot_name, write_snapshot,
                                              write_upload_csv)
from sample_catalog.sources.tables import read_dictionary, read_records, read_table, table_path


def current_records(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Records of the latest committed snapshot under ``out``, else of the table in ``root``."""
    return read_records(spark, latest_snapshot(f"{out}/records") or table_path(root, "records"))


def claimed_records(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    """The current records, after claiming for ``name`` the right to build the next snapshot on them."""
    claim_next(spark, f"{out}/records", name)
    return current_records(spark, root, out)


def rewritten_records(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    """The claimed records, in a session with enough shuffle partitions to join them whole."""
    records = claimed_records(spark, root, out, name)
    return current_records(session_for_cells(spark, records.count() * len(records.columns)), root, out)


def _finished(out: str, name: str | None) -> str | None:
    """Path of the committed records snapshot ``name``, if there is one."""
    path, committed = find_snapshot(f"{out}/records", name) if name else ("", False)
    return path if committed else None


def publish_upsert(spark: SparkSession, root: str, out: str, name: str | None = None) -> str:
    """Apply the uploads to the records and write the result as a new records snapshot."""
    if done := _finished(out, name):
        return done
    name = name or snapshot_name()
    records = rewritten_records(spark, root, out, name)
    spark = records.sparkSession
    merged = updates.upsert_uploads(records, read_table(spark, root, "submissions"),
                                    read_dictionary(spark, table_path(root, "dictionary")))
    return write_snapshot(merged, f"{out}/records", name)


def publish_allocation(spark: SparkSession, root: str, out: str, name: str | None = None) -> str:
    """Issue ids to valid requests and write the records with the stub records added."""
    if done := _finished(out, name):
        return done
    name = name or snapshot_name()
    records = claimed_records(spark, root, out, name)
    stubs = identifiers.allocate_ids(records, read_table(spark, root, "id_requests")).drop("request_id")
    return write_snapshot(records.unionByName(stubs, allowMissingColumns=True), f"{out}/records", name)


def publish_copies(spark: SparkSession, root: str, out: str, name: str | None = None) -> str:
    """Apply valid annotation copies and write the records as a new snapshot."""
    if done := _finished(out, name):
        return done
    name = name or snapshot_name()
    records = rewritten_records(spark, root, out, name)
    spark = records.sparkSession
    pairs = read_table(spark, root, "copy_pairs")
    dictionary = read_dictionary(spark, table_path(root, "dictionary"))
    cells = updates.copy_annotations(records, pairs, dictionary, overwrite=None)
    merged = updates.copy_patch(records, cells, blanks_to_null=True, keep_others=True)
    return write_snapshot(merged, f"{out}/records", name)


def publish_round(spark: SparkSession, root: str, out: str, name: str) -> str:
    """Run a whole update round: uploads, then annotation copies, then new ids.

    Each step has its own snapshot, so a rerun under the same name continues
    after the last finished step.
    """
    publish_upsert(spark, root, out, f"{name}-1-uploads")
    publish_copies(spark, root, out, f"{name}-2-copies")
    return publish_allocation(spark, root, out, f"{name}-3-ids")


def publish_ledger(spark: SparkSession, root: str, out: str, name: str) -> str:
    """Serve open id requests, keeping the ledger that later runs start from.

    The ledger is written before the stub records: if the run stops in between,
    its ids are never issued again, and a rerun under the same name adds the
    records that are missing.
    """
    ledger, listed = find_snapshot(f"{out}/ledger", name)
    if listed and _finished(out, name):
        return ledger
    requests, records = read_table(spark, root, "id_requests"), claimed_records(spark, root, out, name)
    if not listed:
        log = claim_next(spark, f"{out}/ledger", name)
        issued = spark.read.parquet(log) if log else read_table(spark, root, "issued_ids")
        ledger = write_snapshot(identifiers.issue_ledger(issued, requests, records), f"{out}/ledger", name)
    served = (spark.read.parquet(ledger).join(requests, "request_id")
              .select("molecular_id", "redcap_data_access_group").dropDuplicates(["molecular_id"])
              .join(records, "molecular_id", "left_anti"))
    write_snapshot(records.unionByName(served, allowMissingColumns=True), f"{out}/records", name)
    return ledger


def publish_extract(spark: SparkSession, root: str, out: str, name: str | None = None, groups=None,
                    harmonized_only: bool = False, keep_empty: bool = False) -> str:
    """Write a cleaned extract (all groups or some, optionally harmonized) as a snapshot table.

    A named group that no record carries fails the job before anything is written.
    """
    dictionary = read_dictionary(spark, table_path(root, "dictionary")) if harmonized_only else None
    extract = annotate(read_records(spark, table_path(root, "records")), dictionary, groups=groups,
                       harmonized_only=harmonized_only, keep_empty=keep_empty)
    return write_snapshot(extract, f"{out}/extract", name)


def publish_catalog(spark: SparkSession, root: str, out: str, name: str | None = None) -> str:
    """Write the current object catalog as a snapshot table, partitioned by bucket."""
    return write_snapshot(objects.catalog_table(read_table(spark, root, "object_listing")), f"{out}/catalog",
                          name, partition_by=["bucket"])


def publish_upload_csv(spark: SparkSession, root: str, out: str) -> str:
    """Write the upload-ready part of the submissions as CSV for import."""
    valid = upload.valid_part(read_table(spark, root, "submissions"),
                              read_dictionary(spark, table_path(root, "dictionary")))
    return write_upload_csv(valid, f"{out}/upload-ready")
