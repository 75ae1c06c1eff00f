"""Data packages of projects: the current objects of a project's records with their sample annotations.

Records belong to the projects whose membership column is ``"1"``.  Objects join their record once, however many
projects it is in; records are one row per key, so a tag that a large share of all objects carries is
skew on one side only, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import col
from sample_catalog.operators.extract import annotate
from sample_catalog.sources.snapshots import write_snapshot

OBJECT_COLUMNS = ("bucket", "key", "size", "etag")


def release_objects(records: DataFrame, current: DataFrame, dictionary: DataFrame,
                    config: CatalogConfig = DEFAULT) -> DataFrame:
    """One row per project and current object tagged with one of its records.

    Columns: ``project`` (its membership column), the object, then the record's key, access group and harmonized
    fields in dictionary order, empty ones included; ``""`` in them becomes null.
    """
    projects = [c for c in records.columns if c.startswith(config.membership_prefix)]
    member = F.array_compact(F.array(*[F.when(col(c) == "1", F.lit(c)) for c in projects]))
    members = records.select("*", member.alias("__projects")).filter(F.size("__projects") > 0)
    fields = annotate(records.limit(0), dictionary, harmonized_only=True, keep_empty=True, config=config).columns
    samples = members.select(col(config.key).alias("__tag"), "__projects", F.struct(*[
        F.nullif(col(c), F.lit("")).alias(c) for c in fields]).alias("__sample"))
    objects = current.select(*OBJECT_COLUMNS, F.col(config.key).alias("__tag"))
    return (objects.join(samples, "__tag")
            .select(F.explode("__projects").alias("project"), *OBJECT_COLUMNS, "__sample.*"))


def write_packages(objects: DataFrame, base: str, name: str | None = None) -> str:
    """Write one folder ``package=<project>`` per project, in one pass, as a new snapshot; returns its path.

    Every package holds all columns, so it can be read, moved or handed over alone.
    """
    return write_snapshot(objects.withColumn("package", F.col("project")), base, name, partition_by=["package"])
