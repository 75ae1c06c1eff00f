"""Helpers for tests: table folders, DuckDB statements and order-free comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

TABLES = ("records", "issued_ids", "dictionary", "definitions", "vocab_annotations", "vocab_values", "object_listing",
          "object_summaries", "submissions", "candidates", "copy_pairs", "id_requests", "manifest")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return str(Path(data_root()) / scale)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, folder: str, sql: str):
    """Return (ok, message) comparing a DataFrame with a statement as row multisets."""
    names, rows = duckdb_rows(folder, sql)
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    got = Counter(spark_rows(df))
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    if want == got:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
                   f"only in spark {extra}; only in duckdb {missing}")
