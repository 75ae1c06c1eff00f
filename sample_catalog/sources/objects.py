"""Readers for object listing and summary files.

Listing files are named ``tg/apptags/<bucket>-<prefix>-listing.csv`` and
summary files live under ``tg/apptags/summary/``.  Files written at
different times have different headers, and Spark's multi-file CSV read maps
columns by position, so the readers first read each file's header line (one
short read per file, on executors when there are many files), read each group
of files sharing a header in one scan, and stack the groups by column name.  A file
may also be a folder of part files, as Spark's own CSV writer produces.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sample_catalog.sources.snapshots import file_system

# Stored types of listing and summary columns; other columns stay text.
LISTING_TYPES = {"size": "bigint", "last_modified": "timestamp", "listed_at": "timestamp"}
SUMMARY_TYPES = {"n_objects": "bigint", "total_size": "bigint", "generated_at": "timestamp"}
# Column order of the stacked tables.
LISTING_COLUMNS = ("listing_file", "bucket", "key", "size", "last_modified", "etag", "storage_class",
                   "molecular_id", "stage", "omics_type", "listed_at")
SUMMARY_COLUMNS = ("summary_file", "bucket", "prefix", "stage", "n_objects", "total_size", "generated_at")

# A quoted empty field is read as this marker and turned back into "", so it
# stays apart from an unquoted empty field, which is null.
EMPTY_MARK = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": EMPTY_MARK,
}


def _uri(root: str, path: str) -> str:
    scheme, separator, _ = root.partition("://")
    return f"{scheme}://{path}" if separator else path


def find_files(root: str, folder: str, pattern: str) -> list[tuple[str, str]]:
    """(logical file, data file) pairs under ``root/folder`` whose name matches a glob.

    A logical file that is a folder contributes each visible part file inside it.  A missing folder is an error.
    """
    import pyarrow.fs as pafs

    fs, base = file_system(root)
    top = f"{base}/{folder}".rstrip("/")
    entries = fs.get_file_info(pafs.FileSelector(top, recursive=False))
    out = []
    for e in sorted(entries, key=lambda e: e.path):
        if not fnmatch.fnmatchcase(e.base_name, pattern):
            continue
        logical = f"{folder}/{e.base_name}" if folder else e.base_name
        if e.type == pafs.FileType.Directory:
            for part in sorted(fs.get_file_info(pafs.FileSelector(e.path, recursive=True)), key=lambda p: p.path):
                name = part.base_name
                if part.type == pafs.FileType.File and not name.startswith(("_", ".")) and part.size:
                    out.append((logical, part.path))
        elif e.type == pafs.FileType.File:
            out.append((logical, e.path))
    return out


def _first_line_names(fs, path: str) -> tuple[str, ...]:
    with fs.open_input_stream(path) as f:
        chunk = b""
        while b"\n" not in chunk:
            more = f.read(65536)
            if not more:
                break
            chunk += more
    line = chunk.split(b"\n", 1)[0].decode("utf-8").rstrip("\r")
    return tuple(next(csv.reader(io.StringIO(line)), []))


def read_headers(spark: SparkSession, root: str, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """Header of every file, one short read each, on executors."""
    from sample_catalog.session import ship_package

    ship_package(spark)

    def heads(batches):
        import pandas as pd

        fs, _ = file_system(root)
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"],
                                "header": [list(_first_line_names(fs, p)) for p in pdf["path"]]})

    files = spark.createDataFrame([(p,) for p in paths], "path string")
    n = max(1, min(len(paths) // 16, spark.sparkContext.defaultParallelism * 4))
    rows = files.repartition(n).mapInPandas(heads, "path string, header array<string>").collect()
    return {r["path"]: tuple(r["header"]) for r in rows}


def read_csv_aligned(spark: SparkSession, root: str, files: list[tuple[str, str]], source_column: str,
                     types: dict[str, str], columns: tuple[str, ...], folder: str = "") -> DataFrame:
    """Read CSV files with differing headers and stack them by column name.

    ``source_column`` records each row's logical file (``folder/<name>``,
    relative to ``root``, taken from the path of the file read); ``types``
    converts stored text to typed columns; ``columns`` fixes the output order,
    with columns no file has filled with nulls.
    """
    headers = read_headers(spark, root, [p for _, p in files])
    groups: dict[tuple[str, ...], list[str]] = {}
    for _, path in files:
        groups.setdefault(headers[path], []).append(path)
    logical = r".*(" + re.escape(folder.strip("/")) + r"/[^/]+)" if folder else r".*/([^/]+)$"
    frames = []
    for header, members in groups.items():
        schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        df = spark.read.options(**CSV_OPTIONS).schema(schema).csv([_uri(root, p) for p in members])
        frames.append(df.withColumn(source_column, F.regexp_extract(F.col("_metadata.file_path"), logical, 1)))
    if not frames:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        stacked = spark.createDataFrame([], schema)
    else:
        stacked = frames[0]
        for f in frames[1:]:
            stacked = stacked.unionByName(f, allowMissingColumns=True)

    def text(name):
        return F.when(F.col(name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(name))

    out = []
    for c in columns:
        value = text(c) if c in stacked.columns else F.lit(None).cast("string")
        # an empty typed field is missing; any other malformed value fails the read
        out.append(F.nullif(value, F.lit("")).cast(types[c]).alias(c) if c in types else value.alias(c))
    extra = [text(c).alias(c) for c in stacked.columns if c not in columns]
    return stacked.select(*out, *extra)


def read_object_listing(spark: SparkSession, root: str, bucket: str | None = None, prefix: str = "tg",
                        all_buckets: bool = False) -> DataFrame:
    """Rows of one bucket's listing file, or of every bucket's with ``all_buckets``."""
    if not all_buckets and bucket is None:
        raise ValueError("name a bucket or ask for all buckets")
    name = f"*-{prefix}-listing.csv" if all_buckets else f"{bucket}-{prefix}-listing.csv"
    files = find_files(root, "tg/apptags", name)
    return read_csv_aligned(spark, root, files, "listing_file", LISTING_TYPES, LISTING_COLUMNS, "tg/apptags")


def read_object_summary(spark: SparkSession, root: str, bucket: str | None = None, prefix: str = "tg",
                        all_buckets: bool = False) -> DataFrame:
    """Rows of one bucket's summary files, or of every summary file with ``all_buckets``."""
    if not all_buckets and bucket is None:
        raise ValueError("name a bucket or ask for all buckets")
    name = "*.csv" if all_buckets else f"{bucket}-{prefix}-summary*.csv"
    files = find_files(root, "tg/apptags/summary", name)
    return read_csv_aligned(spark, root, files, "summary_file", SUMMARY_TYPES, SUMMARY_COLUMNS,
                            "tg/apptags/summary")
