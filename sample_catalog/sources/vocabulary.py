"""Readers for the controlled vocabulary: one published CSV, or two JSON halves.

All vocabulary columns are text.  The schema is given explicitly so that a
column missing from a file (JSON writers omit null fields) reads as null
instead of disappearing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANNOTATION_COLUMNS = ("Annotation", "AnnotationDescription", "Type", "Category")
VALUE_COLUMNS = ("Annotation", "Value", "ValueDescription", "bioScale", "centralDogma", "genomeScale",
                 "DiseaseSpecific")
DEFINITION_COLUMNS = ANNOTATION_COLUMNS + VALUE_COLUMNS[1:]


def _schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_definitions(spark: SparkSession, path: str, format: str = "csv",
                     columns: Sequence[str] = DEFINITION_COLUMNS, document: bool = False) -> DataFrame:
    """Read vocabulary rows as text.

    ``format`` is ``csv`` (header line, text kept exactly), ``json`` (one object
    per line, or with ``document`` one JSON array per file) or ``parquet``.
    """
    schema = _schema(columns)
    if format == "csv":
        return (spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    if format == "json":
        return spark.read.schema(schema).option("multiLine", document).json(path)
    if format == "parquet":
        return spark.read.parquet(path).select(*columns)
    raise ValueError(f"unsupported format {format!r}")


def read_annotation_half(spark: SparkSession, path: str, document: bool = False) -> DataFrame:
    """The annotation half of a vocabulary release (JSON)."""
    return read_definitions(spark, path, "json", ANNOTATION_COLUMNS, document)


def read_value_half(spark: SparkSession, path: str, document: bool = False) -> DataFrame:
    """The value half of a vocabulary release (JSON)."""
    return read_definitions(spark, path, "json", VALUE_COLUMNS, document)
