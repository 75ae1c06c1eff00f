"""Suggestions for misspelt values against a search over all pairs."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sample_catalog.operators.typos import typing_errors, typo_suggestions
from sample_catalog.plans.vocabulary import value_typo_suggestions
from tests.support import table_dir


def errors(a, b):
    """Damerau's distance by dynamic programming, where errors may overlap swapped characters."""
    last, top = {}, len(a) + len(b)
    cost = np.full((len(a) + 2, len(b) + 2), top)
    cost[1:, 1], cost[1, 1:] = range(len(a) + 1), range(len(b) + 1)
    for i, x in enumerate(a, 1):
        match = 0
        for j, y in enumerate(b, 1):
            k, m = last.get(y, 0), match
            if x == y:
                match = j
            cost[i + 1, j + 1] = min(cost[i, j] + (x != y), cost[i + 1, j] + 1, cost[i, j + 1] + 1,
                                     cost[k, m] + (i - k - 1) + 1 + (j - m - 1))
        last[x] = i
    return int(cost[-1, -1])


def test_typing_errors_equal_dynamic_programming(spark):
    random = np.random.default_rng(5)
    pairs = [tuple("".join(random.choice(list("abc"), n)) for n in random.integers(0, 7, 2)) for _ in range(1500)]
    pairs += [("ca", "abc"), ("é漢", "漢é"), ("", "")]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("n", typing_errors(F.col("a"), F.col("b")))
    for r in rows.collect():
        want = errors(r.a, r.b)
        assert r.n == (want if want <= 2 else None), (r.a, r.b)


def by_hand(tables, definitions):
    """The same for all pairs of values."""
    defined = defaultdict(set)
    for r in definitions:
        if r["Type"] == "categorical" and r["Value"] is not None:
            defined[r["Annotation"]].add(r["Value"])
    used = Counter((name, row[name]) for rows in tables for row in rows for name in defined
                   if isinstance(row.get(name), str) and row[name] not in ("", "NA"))
    fold, found = (lambda text: text.strip().casefold()), set()
    for (name, value), n in used.items():
        distance = {d: errors(fold(value), fold(d)) for d in defined[name]}
        least = min(distance.values())
        found |= {(name, value, d, least, n) for d, x in distance.items() if x == least and 1 <= least <= 2}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_a_search_over_all_pairs(spark, scale):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{table_dir(scale)}/{name}.parquet").collect()]
    want = by_hand([read(name) for name in ("records", "submissions", "enrollments")], read("definitions"))
    got = value_typo_suggestions(spark, table_dir(scale)).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_ties_case_and_long_texts(spark):
    # values and definitions made up for the test
    definitions = spark.createDataFrame(
        [("tissue", "categorical", v) for v in ("Blood", "blond", "skin", "Skin", None)] + [("note", "text", "blood")],
        "Annotation string, Type string, Value string")
    table = spark.createDataFrame([(v, v, 1) for v in (" BLOOd", "bloud", "bloud", "sikn", "x" * 100_000, "NA", "", None, "bone")],
                                  "tissue string, note string, other int")
    found = typo_suggestions([table, table.select("note")], definitions)
    assert {tuple(r) for r in found.collect()} == {("tissue", "bloud", "Blood", 1, 2), ("tissue", "sikn", "skin", 1, 1),
                                                   ("tissue", "sikn", "Skin", 1, 1),
                                                   ("tissue", "bloud", "blond", 1, 2), ("tissue", "bone", "blond", 2, 1)}
    assert typo_suggestions([table.limit(0)], definitions).collect() == []
