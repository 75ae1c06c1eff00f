"""Shards by a histogram sort; all texts are made up for the test."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sample_catalog.llm.sharding import find_cuts, shard_by_size

def size():
    return F.octet_length("text") + 16


def check(rows, shards):
    """Shards hold gapless slots; returns their total sizes."""
    slots, sizes = defaultdict(list), np.zeros(shards, np.int64)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_cuts_equal_those_of_a_sort(spark):
    random = np.random.default_rng(1)
    rows = [(int(p), int(s)) for p, s in zip(random.integers(0, 1 << 62, 3000), random.integers(1, 500, 3000))]
    rows += [(5 << 40 | int(p), 40) for p in random.integers(0, 1 << 20, 4000)]  # a third lies close together
    rows.sort()
    before = np.concatenate([[0], np.cumsum([s for _, s in rows])])
    cuts = find_cuts(spark.createDataFrame(rows, "place long, size long"), 16, 0.0)
    for i, cut in enumerate(cuts, 1):
        bytes_before = sum(s for p, s in rows if p < cut)
        assert abs(bytes_before - before[-1] * i / 16) == np.abs(before - before[-1] * i / 16).min()


def test_hot_text_is_split_and_others_stay_together(spark):
    hot = "one text with a third of all rows"
    rows = [(i, hot if i % 3 == 0 else f"text {i % 500}") for i in range(6000)]
    found = shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), size(), 8, tolerance=0.02).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(rows)
    sizes = check(found, 8)
    assert sizes.max() - sizes.min() <= 0.05 * sizes.mean()
    homes = defaultdict(set)
    for r in found:
        homes[r.text].add(r.shard)
    assert len(homes.pop(hot)) > 2
    assert all(len(h) == 1 for h in homes.values())


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(None, None), (2, ""), (3, None), (3, None), (4, "é" * 90_000)]])
def test_odd_tables(spark, rows):
    table = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id long, text string, place string, Slot int")
    found = shard_by_size(table, size(), 5)
    assert found.columns == ["doc_id", "text", "place", "size", "shard", "slot"]
    found = found.collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, rows))
    check(found, 5)
    assert {r.size for r in found if r.text is None} <= {0}
