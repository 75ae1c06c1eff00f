"""History of record values: what each was, from when and until when.

The latest upload of a key decides all its patched values, so only the moments at which a key was uploaded
matter.  At each of them the winning row is found by an aggregate; windows over the moments of a key then drop
those that changed nothing.  Records that no upload names, usually most, go through neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import as_text, col, is_blank_key
from sample_catalog.operators.updates import patched_columns


def value_intervals(records: DataFrame, uploads: DataFrame, dictionary: DataFrame,
                    config: CatalogConfig = DEFAULT) -> DataFrame:
    """One row per record key, patched column and longest period in which its value stays the same.

    Columns: the key, ``field_name, value, valid_from`` (null if records held the value from the start) and
    ``valid_to`` (null if it still holds).  The values at any time are those of an upsert of the uploads up to then.
    """
    columns = patched_columns(records, uploads, dictionary, config)
    payload = [as_text(col(c), uploads.schema[c].dataType).alias(c) for c in columns]
    moments = (uploads.filter(~is_blank_key(col(config.key))).groupBy(col(config.key), F.col("submitted_at").alias("__from"))
               .agg(F.max(F.struct("upload_file", "row_in_file", *payload)).alias("__upload")))
    stored = records.select(col(config.key), F.struct(*[col(c) for c in columns]).alias("__stored"))
    uploaded = moments.select(config.key).distinct()
    start = F.lit(None).cast("timestamp").alias("__from")

    def melted(rows: DataFrame, value) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("field_name"), value(c).alias("value")) for c in columns])
        return rows.select(config.key, "__from", F.inline(cells))

    held = lambda c: F.col("__stored")[c]
    given = lambda c: F.nullif(F.nullif(F.col("__upload")[c], F.lit("")), F.lit("NA"))
    before = melted(stored.join(uploaded, config.key, "left_semi").select("*", start), held)
    after = melted(moments.join(stored, config.key, "left"), lambda c: F.coalesce(given(c), held(c)))
    order = Window.partitionBy(config.key, "field_name").orderBy("__from")
    changes = (before.unionByName(after)
               .withColumn("__new", (F.row_number().over(order) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(order)))
               .filter("__new").withColumn("valid_to", F.lead("__from").over(order)))
    constant = melted(stored.join(uploaded, config.key, "left_anti").select("*", start), held).withColumn("valid_to", start)
    rows = ["field_name", "value", F.col("__from").alias("valid_from"), "valid_to"]
    return changes.select(config.key, *rows).unionByName(constant.select(config.key, *rows))


def records_at(intervals: DataFrame, time: dt.datetime, config: CatalogConfig = DEFAULT) -> DataFrame:
    """All records that existed at a time, with the values their patched columns had then."""
    at = F.lit(time).cast("timestamp")
    valid = intervals.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    names = sorted(r[0] for r in intervals.select("field_name").distinct().collect())
    return valid.groupBy(config.key).agg(*[F.max(F.when(F.col("field_name") == n, F.col("value"))).alias(n) for n in names])
