"""Operators on documents, against brute force over small rows; all texts and secrets are made up for the test."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sample_catalog.llm import near_duplicates, scoring
from sample_catalog.llm.decontamination import benchmark_matches, best_match, without_benchmark
from sample_catalog.llm.fingerprints import fingerprint, likeness, signatures
from sample_catalog.llm.near_duplicates import duplicate_classes, one_per_class
from sample_catalog.llm.packing import Limits, WordTokenizer, pack_documents
from sample_catalog.llm.quality import good_documents, quality_scores, train_quality_model
from sample_catalog.llm.scoring import ContextTrie, closed, counted, grams, merged, score_texts, tokens
from sample_catalog.llm.secrets import RULES, find_secrets, redact, trigram_query
from pyspark.sql import functions as F

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
STORY = ("the river ran past the old mill and the miller counted his sacks of grain while the evening light fell "
         "on the water and a heron stood in the reeds without moving until the bell of the village rang for supper")
ODD = [(1, STORY), (2, STORY), (3, None), (4, ""), (5, "  \n"), (None, "a text whose id is missing entirely"), (6, "é"),
       (7, STORY.replace("heron", "stork")), (7, STORY.replace("heron", "stork")), (8, "word " * 9000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with nulls, empty, long and repeated texts, and extra columns whose names the operators also use."""
    schema = "doc_id long, text string, node string, row int, score string"
    return spark.createDataFrame([(*r, "n", 1, None) for r in ODD], schema).cache()


def test_edit_distance_equals_dynamic_programming():
    random = np.random.default_rng(0)
    for _ in range(400):
        pattern, text = ("".join(random.choice(list("ab"), n)) for n in random.integers(1, 12, 2))
        row = list(range(len(pattern) + 1))
        best = (row[-1], 0)
        for j, c in enumerate(text):
            new = [0]
            for i, p in enumerate(pattern, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != c)))
            row = new
            best = min(best, (row[-1], j + 1))
        found = best_match(pattern, text, len(pattern) - 1)
        assert found == (best if best[0] < len(pattern) else None)


def test_benchmark_passages(spark, odd):
    item = "a heron stood in the reeds without moving until the bell"
    items = spark.createDataFrame([(1, item), (2, "nothing of the sort was ever written"), (3, None), (4, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(odd, items, 0.1).collect()}
    assert found == {(1, 1, 0), (2, 1, 0), (7, 1, 5)}
    (row,) = benchmark_matches(odd.filter("doc_id = 1"), items).collect()
    assert STORY[row.start:row.end] == item
    kept = without_benchmark(odd, items, 0.1)
    assert kept.columns == odd.columns and kept.count() == 6
    assert benchmark_matches(odd.limit(0), items).count() == 0 and benchmark_matches(odd, items.limit(0)).count() == 0


def test_duplicate_classes(spark, odd):
    rows = [(r.doc_id, r.class_id) for r in duplicate_classes(odd).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (None, None), (6, 6), (7, 7), (7, 7), (8, 8)], key=str)
    kept = one_per_class(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 5, 6, 7, 8, None], key=str)
    assert duplicate_classes(odd.limit(0)).count() == 0


def test_near_copies_share_a_class_like_brute_force(spark):
    random = np.random.default_rng(3)
    rows = []
    for group in range(12):
        words = [f"w{w}" for w in random.integers(0, 5000, 120)]
        for _ in range(6):
            copy = list(words)
            for at in random.integers(0, 120, random.integers(0, 5)):
                copy[at] = "changed"
            rows.append((len(rows), " ".join(copy)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: root(i) for i in range(len(rows))}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 16])
def test_copies_that_only_their_original_joins(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    random = np.random.default_rng(5)
    original = [f"w{w}" for w in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 301):
        copy = list(original)
        for at in random.choice(49, 6, replace=False):
            copy[6 * at + 3] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    alike = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert alike[0] == 300
    found = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and {r.doc_id: r.links for r in found} == dict(enumerate(alike))


def test_context_trie_is_a_distribution():
    symbols, ends, _, _ = tokens(closed(pa.array([STORY, "", "Abc  abd"], pa.large_string())))
    keys, counts = counted(grams(symbols, ends))
    levels = [merged([(keys & ((1 << (8 * k + 8)) - 1), counts)]) for k in range(6)]
    trie = ContextTrie(levels)
    for context in (keys[0] >> 8, keys[-1] >> 8, 0x7A7A7A7A7A):
        assert np.isclose((10 ** trie.log10((int(context) << 8) | np.arange(256))).sum(), 1)


def matching_score(train, text, order=5):
    """log10 probability of a text by partial matching, byte by byte with dictionaries."""
    mark = lambda t: b" ".join(re.findall(rb"[^\x20\x09-\x0D]+", t.encode().lower() if t.isascii() else t.encode())) + b"\xff"
    follow = defaultdict(lambda: defaultdict(int))
    for t in train:
        padded = b"\xff" * order + mark(t)
        for i in range(order, len(padded)):
            for k in range(order + 1):
                follow[padded[i - k:i]][padded[i]] += 1
    padded, total = b"\xff" * order + mark(text), 0.0
    for i in range(order, len(padded)):
        ruled_out: set = set()
        for k in range(order, -1, -1):
            left = {b: n for b, n in follow[padded[i - k:i]].items() if b not in ruled_out} if padded[i - k:i] in follow else {}
            if padded[i] in left:
                total += np.log10(left[padded[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += np.log10(len(left) / (sum(left.values()) + len(left)))
                ruled_out |= set(left)
        else:
            total -= np.log10(max(1, 256 - len(ruled_out)))
    return total


@pytest.mark.parametrize("share", [2_000_000, 50, 1])
def test_no_context_is_too_rare_to_count(spark, monkeypatch, share):
    monkeypatch.setattr(scoring, "GRAM_SHARE", share)
    monkeypatch.setattr(scoring, "GRAMS_PER_TASK", 100)
    train = [STORY, "a single qx here", "", "naïve café"] * 3
    held = ["a single qx there", STORY[40:90], "zebra", "", "naïve"]
    rows = [(i, t) for i, t in enumerate(train)] + [(100 + i, t) for i, t in enumerate(held)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()
    score = {r.doc_id: r.score for r in found}
    for i, text in rows:
        assert np.isclose(score[i], matching_score(train, text)), text


def test_scores(spark, odd):
    held = F.coalesce(F.col("doc_id") == 7, F.lit(False))
    rows = score_texts(odd, held).collect()
    assert len(rows) == len(ODD)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "") + [None]
    train = defaultdict(int)
    for doc_id, text in ODD:
        if doc_id != 7:
            for token in split(text):
                train[token] += 1
    total = sum(train.values())
    for r in rows:
        if r.doc_id in (3, 7, 8):
            text = split(dict(ODD)[r.doc_id])
            assert r.train_tokens == total and r.n_tokens == len(text)
            assert r.n_known == sum(t in train for t in text)
            assert np.isclose(r.base_score, sum(np.log10((train.get(t, 0) + 1) / (total + len(train) + 1)) for t in text))
    assert all(np.isfinite(r.score) and r.score <= 0 for r in rows)
    assert score_texts(odd.limit(0), held).count() == 0


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(1)
    words = STORY.split()
    prose = lambda: "\n".join(" ".join(random.choice(words, 12)) + "." for _ in range(4))
    junk = lambda: "\n".join(" ".join(w + "$$$" for w in random.choice(words, 12)) for _ in range(4))
    rows = [(i, junk() if i % 4 == 0 else prose()) for i in range(160)] + [(None, "x"), (500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality_score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(100, 160))
    kept = good_documents(docs.drop("quality_score"), model, 0.3)
    assert kept.columns == ["doc_id", "text"] and kept.filter("doc_id < 160").count() == 120
    assert good_documents(docs.drop("quality_score"), train_quality_model(docs, labels.limit(0)), 0.3).count() == len(rows)


def test_secrets(spark, odd):
    token = "ab12" * 6  # invented
    texts = [f'é token = "{token}" and AKIA{"Q" * 16}', f"Password: short then API_KEY={token}", "secret: " + "x" * 11,
             f"gh{'p'}_{token * 2}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit(1))
    found = {r.doc_id: r.secrets or [] for r in find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        for order, rule in enumerate(RULES):
            expected = [(m.start(), m.end()) for m in re.finditer(rule.pattern, text or "")
                        if len(m[rule.group]) >= rule.least]
            assert [(s.start, s.end) for s in found[i] if s.order == order] == expected
    masked = find_secrets(docs).select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert {r.doc_id: r.t for r in masked}[0] == 'é [secret]" and [secret]'
    assert find_secrets(odd).count() == len(ODD) and find_secrets(odd.limit(0)).count() == 0


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") == ()
    assert trigram_query("AB(cd|ef)+x?") == (frozenset((frozenset(("abc", "bcd")), frozenset(("abe", "bef")))),) \
        or trigram_query("AB(cd|ef)+x?") == ()
    assert trigram_query("(?:abc)?defg") == (frozenset((frozenset(("abc", "bcd", "cde", "def", "efg")),
                                                        frozenset(("def", "efg")))),)


def test_fingerprints(spark, odd):
    rows = odd.select("doc_id", signatures(F.col("text")).alias("s")).select("doc_id", "s", fingerprint(F.col("s")).alias("f"))
    found = {r.doc_id: r for r in rows.collect()}
    assert found[1].f == found[2].f and found[3].f == found[4].f and len(found[1].f) == 8 * len(found[1].s)
    near = lambda a, b, least=0.0: spark.createDataFrame([(found[a].s, found[b].s)], "a array<int>, b array<int>").select(
        likeness(F.col("a"), F.col("b"), least)).first()[0]
    assert near(1, 2) == 1 and 0.6 < near(1, 7) < 1 and near(1, 6) == 0
    a, b = set(found[1].s), set(found[7].s)
    assert np.isclose(near(1, 7), len(a & b) / len(a | b))


def test_fingerprints_of_texts_without_common_words(spark):
    first, second = ([f"{kind}{i}" for i in range(60)] for kind in ("bolt", "lamp"))
    texts = [first, ["other", *first[1:]], [*first[:2], *second], ["слово", *first]]
    rows = spark.createDataFrame([(" ".join(first), " ".join(t)) for t in texts], "a string, b string")
    near = [r.n for r in rows.select(likeness(signatures(F.col("a")), signatures(F.col("b"))).alias("n")).collect()]
    assert near[0] == 1 and 0.7 < near[1] < 1 and near[2] < 0.2 and 0.7 < near[3] < 1
    long = spark.createDataFrame([("the " * 50_000 + "end",), ("bolt lamp " * 50_000,)], "text string")
    assert all(r.n for r in long.select(F.size(signatures(F.col("text"))).alias("n")).collect())


@needs_tokenizer
def test_word_tokenizer_equals_the_whole_text(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["m² km² cm³ x¹ a½ ¼b 3¾", "ª º µ", "A<|endoftext|>b <|ENDOFTEXT|>", "", " ", "don't STOP!!!  I'LL go\tnow", "É é ΣΑΣ ﬁn", "x\x1cy 12,3.5%", "«hé», “x”…", "<|endoftext|>b", "a,b;c--d_e"]
    found = WordTokenizer(TOKENIZER)(pa.array(texts, pa.large_string()))
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@needs_tokenizer
@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40)])
def test_packing_is_a_partition_of_all_tokens(spark, odd, limits):
    documents = odd.withColumn("question", F.when(F.col("doc_id") == 1, "what happened at the mill"))
    rows = pack_documents(documents.coalesce(1), TOKENIZER, limits, prompt="question").collect()
    sequences, documents_ = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        documents_[r.doc_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces[:-1]]))
        size = sum(p.length for p in pieces)
        assert size <= limits.tokens and len(pieces) <= limits.segments
        assert sum(p.loss_tokens for p in pieces) <= limits.loss_tokens
        assert size == limits.tokens or size & (size - 1) == 0
    for doc_id, pieces in documents_.items():
        copies = 2 if doc_id == 7 else 1
        assert sum(p.length for p in pieces) == copies * pieces[0].doc_tokens
    assert set(documents_) == {i for i, _ in ODD}
    empty = documents_[3]
    assert len(empty) == 1 and empty[0].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    assert pack_documents(odd.limit(0), TOKENIZER).count() == 0
