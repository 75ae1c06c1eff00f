"""Upload validation: split a submission into known and unknown columns and report problems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import as_text, col, is_blank_key, missing_to_blank
from sample_catalog.operators.columns import dictionary_rows


@dataclass
class UploadCheck:
    """The three results of :func:`validate_upload`."""

    valid: DataFrame
    invalid: DataFrame
    assessment: DataFrame


def known_columns(upload: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> set[str]:
    """Upload columns that are dictionary fields or the access group (exact names)."""
    fields = {r["field_name"] for r in dictionary_rows(dictionary)} | {config.group}
    return {c for c in upload.columns if c in fields}


def upload_text(upload: DataFrame, columns) -> list:
    """Columns rendered as upload text with null and ``"NA"`` written as ``""``."""
    return [missing_to_blank(as_text(col(c), upload.schema[c].dataType)).alias(c) for c in columns]


def check_upload_shape(upload: DataFrame, config: CatalogConfig = DEFAULT) -> None:
    """Reject an upload without the key column or without rows (one small job)."""
    if config.key not in upload.columns:
        raise ValueError(f"the upload has no {config.key} column")
    if upload.isEmpty():
        raise ValueError("the upload has no rows")


def valid_part(upload: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT,
               check: bool = True) -> DataFrame:
    """Key first, then the other known columns in input order, all as upload text."""
    if check:
        check_upload_shape(upload, config)
    known = known_columns(upload, dictionary, config)
    cols = [config.key] + [c for c in upload.columns if c in known and c != config.key]
    return upload.select(upload_text(upload, cols))


def invalid_part(upload: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """The key, then columns the dictionary does not know, in input order, as upload text."""
    known = known_columns(upload, dictionary, config)
    cols = [config.key] + [c for c in upload.columns if c not in known and c != config.key]
    return upload.select(upload_text(upload, cols))


def assessment(upload: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Problem report rows ``field_name, concern, n_rows`` with ``n_rows > 0``.

    Concerns: unknown_field and boolean_field per column (n_rows = all rows),
    blank_key (null, ``""`` or ``"NA"`` keys) and duplicate_key (rows whose
    non-blank key occurs more than once).
    """
    known = known_columns(upload, dictionary, config)
    k = col(config.key)
    unknown = [c for c in upload.columns if c not in known and c != config.key]
    booleans = [f.name for f in upload.schema.fields if isinstance(f.dataType, T.BooleanType)]
    n = F.count(F.lit(1))
    entries = ([F.struct(F.lit(c).alias("field_name"), F.lit("unknown_field").alias("concern"), n.alias("n_rows"))
                for c in unknown]
               + [F.struct(F.lit(c).alias("field_name"), F.lit("boolean_field").alias("concern"), n.alias("n_rows"))
                  for c in booleans]
               + [F.struct(F.lit(config.key).alias("field_name"), F.lit("blank_key").alias("concern"),
                           F.count_if(is_blank_key(k)).alias("n_rows"))])
    single = upload.agg(F.array(*entries).alias("__e")).select(F.explode("__e").alias("__c")).select("__c.*")
    dup = (upload.filter(~is_blank_key(k)).groupBy(k).agg(F.count(F.lit(1)).alias("__n"))
           .filter(F.col("__n") > 1)
           .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"))
           .select(F.lit(config.key).alias("field_name"), F.lit("duplicate_key").alias("concern"), "n_rows"))
    return single.unionByName(dup).filter(F.col("n_rows") > 0)


def validate_upload(upload: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> UploadCheck:
    """Check an upload and split it into its valid part, invalid part and a problem report."""
    check_upload_shape(upload, config)
    return UploadCheck(valid_part(upload, dictionary, config, check=False),
                       invalid_part(upload, dictionary, config), assessment(upload, dictionary, config))
