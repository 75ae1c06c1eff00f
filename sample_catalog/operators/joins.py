"""Join helpers.

Nothing is broadcast by hint: adaptive execution measures a key set in bytes and
broadcasts it if it is small; otherwise the join shuffles, and skewed
partitions of a hot key are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from sample_catalog.functions.text import col

def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality of each (left, right) column pair where null equals null."""
    cond = None
    for lname, rname in pairs:
        c = col_of(left, lname).eqNullSafe(col_of(right, rname))
        cond = c if cond is None else cond & c
    return cond


def col_of(df: DataFrame, name: str) -> Column:
    return df[name] if "." not in name and "`" not in name else df[f"`{name}`"]


def semi_join_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str], null_safe: bool = True,
                   anti: bool = False, distinct: bool = True) -> DataFrame:
    """Keep (or, with ``anti``, drop) rows of ``df`` whose key tuple is in ``keys``.

    ``keys`` holds the same column names.  It is de-duplicated (unless the
    caller knows it is unique).
    """
    renamed = keys.select([col(c).alias(f"__key{i}") for i, c in enumerate(columns)])
    if distinct:
        renamed = renamed.distinct()
    pairs = [(c, f"__key{i}") for i, c in enumerate(columns)]
    if null_safe:
        cond = null_safe_condition(df, renamed, pairs)
    else:
        cond = None
        for lname, rname in pairs:
            c = col_of(df, lname) == renamed[rname]
            cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left_anti" if anti else "left_semi")
