"""Jobs without a SQL statement: checked against brute force, exact counts or held-out values."""

import math

import duckdb
from pyspark.sql import functions as F

from sample_catalog.operators.imputation import impute_categorical
from sample_catalog.operators.linkage import linkage_components
from sample_catalog.operators.objects import current_objects, size_quantiles
from sample_catalog.operators.profiling import approx_distinct_values
from sample_catalog.operators.vocabulary import categorical_names, top_values
from sample_catalog.sources.tables import read_records, read_table
from tests.support import table_dir

LINKS = ("subject_id", "biospecimen_id", "ext_biospecimen_id", "assay_material_id")


def brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for key, *ids in rows:
        find(key)
        for i, v in enumerate(ids):
            if v not in (None, ""):
                if (i, v) in first:
                    a, b = find(key), find(first[(i, v)])
                    parent[max(a, b)] = min(a, b)
                else:
                    first[(i, v)] = key
    groups = {}
    for key, *_ in rows:
        groups.setdefault(find(key), []).append(key)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_components_of_built_rows(spark):
    rows = [("M1", "S1", "B1", None, "A1"), ("M2", "S2", "B1", None, "A2"), ("M3", "S2", "B3", "X3", "A3"),
            ("M4", "S4", "B4", "X3", ""), ("M5", None, None, None, None), ("M6", "", "", "", ""),
            ("M7", "S7", "B7", "X7", "A7"), ("M8", "S8", "B8", "X8", "A7"), ("M0", "S8", None, None, None)]
    df = spark.createDataFrame(rows, "molecular_id string, " + ", ".join(f"{c} string" for c in LINKS))
    got = {r["molecular_id"]: (r["component_id"], r["component_size"]) for r in linkage_components(df).collect()}
    assert got == brute_components(rows)


def test_components_of_odd_records(spark):
    folder = table_dir("odd")
    records = read_records(spark, f"{folder}/records.parquet")
    got = {r["molecular_id"]: (r["component_id"], r["component_size"]) for r in linkage_components(records).collect()}
    rows = [tuple(r) for r in records.select("molecular_id", *LINKS).collect()]
    want = brute_components(rows)
    assert len(got) == len(want) and got == want


def test_distinct_estimates_within_bounds(spark):
    folder = table_dir("sf0.01")
    records = read_records(spark, f"{folder}/records.parquet")
    est = {r["field_name"]: r["n_distinct_estimate"] for r in approx_distinct_values(records).collect()}
    con = duckdb.connect()
    for name, value in est.items():
        exact = con.execute(f"SELECT count(DISTINCT NULLIF(\"{name}\", '')) FROM '{folder}/records.parquet'").fetchone()[0]
        if exact < 100:
            assert value == exact, name
        else:
            assert abs(value - exact) <= 0.05 * exact, name


def test_quantiles_are_observed_sizes_near_exact_rank(spark):
    folder = table_dir("odd")
    current = current_objects(spark.read.parquet(f"{folder}/object_listing.parquet"))
    got = {r["stage"]: r for r in size_quantiles(current).collect()}
    sizes = {}
    for r in current.filter(F.col("size").isNotNull()).select("stage", "size").collect():
        sizes.setdefault(r["stage"], []).append(r["size"])
    for stage, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[stage]["n_objects"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[stage][name]
            assert value in values
            exact_rank = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_top_values_within_bounds(spark):
    folder = table_dir("sf0.01")
    records = read_records(spark, f"{folder}/records.parquet")
    definitions = read_table(spark, folder, "definitions")
    got = top_values(records, definitions, 5).collect()
    n = records.count()
    for name in categorical_names(definitions):
        if name not in records.columns:
            continue
        counts = dict(records.select(F.nullif(F.col(name), F.lit("")).alias("v")).filter("v is not null")
                      .groupBy("v").count().collect())
        ranked = sorted(counts.values(), reverse=True)
        c5 = ranked[4] if len(ranked) >= 5 else 0
        mine = {r["Value"]: r["est_count"] for r in got if r["Annotation"] == name}
        assert len(mine) == min(5, len(counts))
        for v, c in mine.items():
            assert counts[v] >= c5 - 0.001 * n and abs(c - counts[v]) <= 0.001 * n
        for v, c in counts.items():
            if c > c5 + 0.001 * n:
                assert v in mine


def test_imputation_recovers_hidden_subject_values(spark):
    folder = table_dir("sf0.01")
    records = read_records(spark, f"{folder}/records.parquet")
    cats = [c for c in categorical_names(read_table(spark, folder, "definitions")) if c in records.columns]
    hidden = ["sex", "diagnosis"]
    masked = records.withColumn("__h", F.abs(F.hash("molecular_id")) % 5 == 0)
    truth = masked.filter("__h").select("molecular_id", *hidden)
    for c in hidden:
        masked = masked.withColumn(c, F.when(F.col("__h"), F.lit(None)).otherwise(F.col(c)))
    suggestions = impute_categorical(masked.drop("__h"), cats)
    for c in hidden:
        known = truth.select("molecular_id", F.nullif(F.col(c), F.lit("")).alias("truth")).filter("truth is not null")
        joined = known.join(suggestions.filter(F.col("Annotation") == c), "molecular_id", "left")
        row = joined.agg(F.count(F.lit(1)).alias("n"), F.count("suggested_value").alias("covered"),
                         F.count_if(F.col("suggested_value") == F.col("truth")).alias("right")).collect()[0]
        assert row["covered"] >= 0.9 * row["n"]
        assert row["right"] >= 0.85 * row["covered"]


def test_cells_to_fill_are_never_sent_to_every_task(spark, capsys):
    # they are many times the size of the records that they come from
    records = read_records(spark, f"{table_dir('sf0.001')}/records.parquet")
    for cross_fields in (False, True):
        impute_categorical(records, ["sex", "diagnosis", "tissue_type"], cross_fields=cross_fields).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan
        assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]
