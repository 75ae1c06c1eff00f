"""Readers for the catalog's tables.

Records are read as text whatever their stored type, with their access group,
optionally narrowed to some fields and some record keys.  The narrowing is a
projection and a semi join, so Catalyst prunes the scan's columns and the key
set never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import col


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _reader(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("inferSchema", False).csv(path))
    if fmt == "json":
        return spark.read.option("multiLine", True).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_records(spark: SparkSession, path: str, format: str = "parquet",
                 fields: Sequence[str] | None = None, ids: DataFrame | None = None,
                 config: CatalogConfig = DEFAULT) -> DataFrame:
    """Scan the record export with every column as text.

    ``fields`` keeps the key, the access group and the named fields that exist;
    ``ids`` (a DataFrame with a key column) keeps only those records.
    """
    df = _reader(spark, path, format)
    if fields is not None:
        wanted = list(dict.fromkeys([config.key, config.group] + list(fields)))
        df = df.select([col(c) for c in df.columns if c in set(wanted)])
    df = df.select([col(f.name) if isinstance(f.dataType, T.StringType) else col(f.name).cast("string").alias(f.name)
                    for f in df.schema.fields])
    if ids is not None:
        keys = ids.select(col(config.key).alias("__id")).distinct()
        df = df.join(keys, df[config.key] == keys["__id"], "left_semi")
    return df


def read_dictionary(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Scan field metadata; a file without ``position`` gets one from its row order."""
    df = _reader(spark, path, format)
    if "position" in df.columns:
        return df.withColumn("position", F.col("position").cast("int"))
    # Row order of a single small metadata file: ids increase with file order.
    return df.withColumn("position", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("int"))
