"""Record profiles: fill rates, distinct counts, form completeness and submission trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import blank_to_null, col
from sample_catalog.operators.columns import dictionary_rows
from sample_catalog.operators.vocabulary import melt


def profiled_columns(records: DataFrame, config: CatalogConfig = DEFAULT) -> list[str]:
    return [c for c in records.columns if not c.endswith(config.status_suffix)]


def field_fill_rates(records: DataFrame, columns: Sequence[str] | None = None,
                     config: CatalogConfig = DEFAULT) -> DataFrame:
    """Per column: all records, filled (non-blank) values, distinct values and the fill rate.

    Values are melted and counted per (column, value), nulls included, with
    partial aggregation; the per-column totals then give the record count,
    the filled count and the number of distinct filled values in one pass.
    """
    cols = list(columns) if columns is not None else profiled_columns(records, config)
    per_value = (melt(records, cols, "field_name", "value")
                 .groupBy("field_name", "value").agg(F.count(F.lit(1)).alias("__c")))
    per_field = (per_value.groupBy("field_name")
                 .agg(F.sum("__c").alias("n_records"),
                      F.sum(F.when(F.col("value").isNotNull(), F.col("__c")).otherwise(0)).alias("n_filled"),
                      F.count("value").alias("n_distinct")))
    # every column gets a row, also when the table is empty
    names = records.sparkSession.createDataFrame([(c,) for c in cols], "field_name string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_filled", "n_distinct")]
    return (names.join(per_field, "field_name", "left").select("field_name", *counts)
            .withColumn("fill_rate", F.col("n_filled") / F.nullif(F.col("n_records"), F.lit(0))))


SKETCH_GROUPS = 32


def approx_distinct_values(records: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14,
                           config: CatalogConfig = DEFAULT) -> DataFrame:
    """Estimated distinct non-blank values per column from HLL sketches, in one pass.

    Sketches are merged in ``SKETCH_GROUPS`` groups of records first, so the last
    task reads one sketch per group and column, whatever the number of partitions.

    With ``lg_k=14`` the relative standard error is under 1%; small sets stay in
    the sketch's exact list and set modes.
    """
    cols = list(columns) if columns is not None else profiled_columns(records, config)
    sketches = [F.hll_sketch_agg(blank_to_null(col(c).cast("string")), lg_k).alias(f"__{i}") for i, c in enumerate(cols)]
    group = F.pmod(F.xxhash64(col(config.key)), F.lit(SKETCH_GROUPS)).alias("__group")
    row = records.groupBy(group).agg(*sketches).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(f"__{i}")).alias(f"__{i}") for i in range(len(cols))])
    entries = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(f"__{i}").cast("double")
                                 .alias("n_distinct_estimate")) for i, c in enumerate(cols)])
    return row.select(F.explode(entries).alias("__e")).select("__e.*")


def form_completeness(records: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Share of records per access group whose fields on each form are all filled.

    One aggregate per group with one ``count_if`` per form, then unpivoted.
    """
    present = set(records.columns)
    forms: dict[str, list[str]] = {}
    for r in dictionary_rows(dictionary):
        if r["field_name"] in present and r.get("form_name") is not None:
            forms.setdefault(r["form_name"], [])
            if r["field_name"] not in forms[r["form_name"]]:
                forms[r["form_name"]].append(r["field_name"])
    g = F.nullif(col(config.group), F.lit("")).alias(config.group)
    aggs = [F.count(F.lit(1)).alias("n_records")]
    names = sorted(forms)
    for i, f in enumerate(names):
        filled = None
        for c in forms[f]:
            e = col(c).isNotNull() & (col(c) != "")
            filled = e if filled is None else filled & e
        aggs.append(F.count_if(filled).alias(f"__f{i}"))
    per_group = records.groupBy(g).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("form_name"), F.col(f"__f{i}").alias("n_complete"))
                        for i, f in enumerate(names)])
    return (per_group.select(col(config.group), "n_records", F.explode(entries).alias("__e"))
            .select(col(config.group), "__e.form_name", "n_records", "__e.n_complete",
                    (F.col("__e.n_complete") / F.col("n_records")).alias("share")))


def submission_month(c):
    """First day of the month of a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date; null for other text."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
    return F.trunc(F.coalesce(iso, us), "month")


def submission_trend(records: DataFrame, date_column: str = "submission_date",
                     config: CatalogConfig = DEFAULT) -> DataFrame:
    """Records per access group and month of submission."""
    g = F.nullif(col(config.group), F.lit("")).alias(config.group)
    return (records.groupBy(g, submission_month(col(date_column)).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_records")))
