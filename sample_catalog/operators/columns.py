"""Column-level operators: affixes, dictionary projections and data-dependent pruning.

Pruning rules decide which columns survive from the data.  Catalyst fixes a
schema at analysis time, so these operators run one aggregate job that
profiles every column at once (a single scan with partial aggregation, one row
back to the driver) and then return a lazy ``select`` of the survivors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import as_text, blank_to_null, col


def drop_by_affix(df: DataFrame, prefixes: Iterable[str] = (), suffixes: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose name starts with a prefix or ends with a suffix."""
    prefixes, suffixes = tuple(prefixes), tuple(suffixes)
    keep = [c for c in df.columns
            if not (prefixes and c.startswith(prefixes)) and not (suffixes and c.endswith(suffixes))]
    return df.select([col(c) for c in keep])


def drop_status_columns(df: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Drop form-status flags (names ending ``_complete``)."""
    return drop_by_affix(df, suffixes=(config.status_suffix,))


def blanks_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``""`` becomes null in every string column (or the named ones), in one projection."""
    names = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and (names is None or f.name in names):
            out.append(blank_to_null(col(f.name)).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(out)


def dictionary_rows(dictionary: DataFrame) -> list[dict]:
    """Collect the field dictionary (a small metadata table) in position order."""
    cols = [c for c in ("position", "field_name", "form_name", "field_annotation") if c in dictionary.columns]
    rows = dictionary.select(cols).collect()
    rows = [r.asDict() for r in rows]
    if "position" in cols:
        rows.sort(key=lambda r: (r["position"] is None, r["position"]))
    return rows


def dictionary_fields(dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Legal upload column names: dictionary fields by position, then the group column.

    A repeated name appears once, at its first position; the group row takes one
    more than the largest position.  Runs entirely inside Spark.
    """
    fields = (dictionary.groupBy("field_name")
              .agg(F.min("position").cast("int").alias("position")))
    group_row = dictionary.agg((F.max("position") + 1).cast("int").alias("position")).select(
        F.lit(config.group).alias("field_name"), "position")
    known = fields.filter(F.col("field_name") != F.lit(config.group))
    return known.unionByName(group_row).orderBy("position")


def select_fields(df: DataFrame, dictionary: DataFrame, forms: Sequence[str] | None = None,
                  form_pattern: str | None = None, tags: Sequence[str] | None = None,
                  lead: Sequence[str] = (), config: CatalogConfig = DEFAULT) -> DataFrame:
    """Project the columns that the dictionary assigns to forms or annotation tags.

    ``forms`` matches form names exactly, ``form_pattern`` as a substring and
    ``tags`` matches ``field_annotation`` exactly.  ``lead`` columns come first;
    the rest follow in dictionary position order, each once, skipping fields
    absent from the data and status columns.
    """
    wanted = []
    for r in dictionary_rows(dictionary):
        name = r["field_name"]
        ok = True
        if forms is not None:
            ok = ok and r.get("form_name") in set(forms)
        if form_pattern is not None:
            ok = ok and r.get("form_name") is not None and form_pattern in r["form_name"]
        if tags is not None:
            ok = ok and r.get("field_annotation") in set(tags)
        if ok:
            wanted.append(name)
    present = set(df.columns)
    order = []
    for name in list(lead) + wanted:
        if name in present and name not in order and not name.endswith(config.status_suffix):
            order.append(name)
    return df.select([col(c) for c in order])


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _text_of(df: DataFrame, name: str, values: Sequence[str] = ()) -> F.Column:
    """Text form of a column for value comparison.

    Numbers equal to a value (read as a number of the column's type) take that
    value's text, so ``0.0`` matches ``"0"``; other values keep their text form.
    """
    dtype = df.schema[name].dataType
    text = as_text(col(name), dtype)
    if isinstance(dtype, NUMERIC) and values:
        expr = text
        for v in reversed(list(values)):
            expr = F.when(col(name) == F.lit(v).try_cast(dtype), F.lit(v)).otherwise(expr)
        return expr
    return text


def profile_columns(df: DataFrame, values: Sequence[str] = (), extra: dict | None = None) -> dict:
    """One aggregate job: row count, non-null count and count of each value per column.

    Values are compared with each column's text form.  ``extra`` maps a name
    to a (column, value) pair counted in the same pass.  The frame is melted
    into (column, text) rows and aggregated per column, so the aggregate stays
    narrow (and inside whole-stage code generation) however wide the table;
    one row per column reaches the driver.  Returns ``{"n": rows, "nn":
    {col: count}, "m": {col: {value: count}}, "extra": {name: count}}``.
    """
    cols = list(df.columns)
    extra = dict(extra or {})
    out = {"n": 0, "nn": {c: 0 for c in cols}, "m": {c: {v: 0 for v in values} for c in cols},
           "extra": {k: 0 for k in extra}}
    if not cols:
        out["n"] = df.count()
        return out
    names = [f"__c{i}" for i in range(len(cols))]
    wanted = list(dict.fromkeys(list(values) + [v for _, v in extra.values()]))
    text = df.select([_text_of(df, c, wanted).alias(n) for c, n in zip(cols, names)])
    long = text.unpivot([], names, "__col", "__val")
    aggs = [F.count(F.lit(1)).alias("n"), F.count("__val").alias("nn")]
    aggs += [F.count_if(F.col("__val") == F.lit(v)).alias(f"m{j}") for j, v in enumerate(wanted)]
    rows = long.groupBy("__col").agg(*aggs).collect()
    index = dict(zip(names, cols))
    for r in rows:
        c = index[r["__col"]]
        out["n"] = r["n"]
        out["nn"][c] = r["nn"]
        out["m"][c] = {v: r[f"m{j}"] for j, v in enumerate(wanted) if v in values}
        for k, (ec, ev) in extra.items():
            if ec == c:
                out["extra"][k] = r[f"m{wanted.index(ev)}"]
    return out


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ("molecular_id",), zero: str = "0",
                       profile: dict | None = None) -> DataFrame:
    """Drop columns with no non-null value or whose every non-null value is ``zero``.

    Runs one aggregate job unless a ``profile`` (from :func:`profile_columns`
    with ``zero`` among its values) is passed.  ``"0.0"`` and ``"00"`` are not zero.
    """
    prof = profile or profile_columns(df, (zero,))
    if prof["n"] == 0:
        return df
    survivors = [c for c in df.columns
                 if c in keep or not (prof["nn"][c] == 0 or prof["m"][c].get(zero) == prof["nn"][c])]
    return df.select([col(c) for c in survivors])


def trash_survivors(columns: Sequence[str], prof: dict, trash: Sequence[str], require_all: bool) -> list[str]:
    """Apply the junk-column rules to a profile; return the surviving column names."""
    distinct_trash = list(dict.fromkeys(trash))
    n = prof["n"]
    out = []
    for c in columns:
        nn = prof["nn"][c]
        m = prof["m"][c]
        drop = nn == 0 or any(m[t] == nn for t in distinct_trash)
        if not require_all and distinct_trash:
            drop = drop or sum(m[t] for t in distinct_trash) == n
        if not drop:
            out.append(c)
    return out


def drop_trash_columns(df: DataFrame, trash: Sequence[str] = (), require_all: bool = True,
                       keep: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Drop columns that are all null or all junk.

    A column goes when it has no non-null value, or when every non-null value
    equals one single ``trash`` value.  With ``require_all=False`` a column also
    goes when every row (nulls included, so one null saves it) holds some trash
    value.  Values are compared as text.  ``keep`` columns are exempt and move to
    the end in table order; unknown names are ignored.  ``unique`` de-duplicates
    the surviving rows, null equal to null.  Runs one aggregate job.
    """
    if any(t is None for t in trash):
        raise ValueError("trash values must be text; nulls are always dropped")
    keep_set = set(keep)
    candidates = [c for c in df.columns if c not in keep_set]
    prof = profile_columns(df.select([col(c) for c in candidates]), tuple(trash))
    survivors = trash_survivors(candidates, prof, trash, require_all) if prof["n"] else candidates
    exempt = [c for c in df.columns if c in keep_set]
    out = df.select([col(c) for c in survivors + exempt])
    return out.distinct() if unique else out
