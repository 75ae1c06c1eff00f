"""The search for similar fingerprints finds what comparing every two sets finds."""

from collections import Counter, defaultdict

import pytest

from sample_catalog.llm.fingerprints import signature_sets, similar_sets
from tests.support import table_dir


def brute_force(sets, least):
    """Similar sets by counting every shared signature of every two sets."""
    holders, shared = defaultdict(list), Counter()
    for number in sorted(sets):
        for signature in sets[number]:
            shared.update((other, number) for other in holders[signature])
            holders[signature].append(number)
    found = {(a, b): n / (len(sets[a]) + len(sets[b]) - n) for (a, b), n in shared.items()}
    return {pair: value for pair, value in found.items() if value >= least}


def search(rows, least):
    found = [(*sorted((r.set_id, r.other_id)), r.likeness) for r in similar_sets(rows, least).collect()]
    assert len({r[:2] for r in found}) == len(found)
    return {(a, b): value for a, b, value in found}


def test_documents_against_brute_force(spark):
    rows = signature_sets(spark.read.parquet(f"{table_dir('sf0.01')}/documents.parquet"))
    want = brute_force({r.set_id: r.signatures for r in rows.collect()}, 0.5)
    assert want and search(rows, 0.5) == pytest.approx(want)


@pytest.mark.parametrize("least", [0.25, 0.5, 0.8])
def test_sets_at_the_edge_of_partitions(spark, least):
    sets = {size: list(range(size)) for size in (1, 2, 3, 4, 5, 8, 10, 16, 20, 25, 32, 64)} | {99: [5], 100: [1, 2, 70]}
    rows = spark.createDataFrame([(n, n, s) for n, s in sets.items()] + [(None, 4, sets[4])],
                                 "doc_id long, set_id long, signatures array<int>")
    assert search(rows, least) == pytest.approx(brute_force(sets, least))


def test_odd_texts(spark):
    # short texts made up for the test
    texts = [(1, None), (2, ""), (None, "the old mill is by the river"), (3, "the old mill is by the river"), (3, "?!")]
    rows = signature_sets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows.count() == 5 and rows.select("set_id").distinct().count() == 3
    assert similar_sets(rows).collect() == []
    assert similar_sets(rows.limit(0)).collect() == []
