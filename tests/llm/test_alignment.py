"""Alignment of two tokenizers against whole texts encoded by themselves; all texts are made up for the test."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from sample_catalog.llm.alignment import align_texts, aligned_with_support, link_support, pair_counts
from sample_catalog.llm.batches import written

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")

TEXTS = ["the river ran past the old mill", "the river ran past the old mill", None, "", " ", "  ", "a ", "\n", "a  b\n  c \t d",
         "Straße über die 　Brücke  x  y", "日本語の文章です。 漢字 と", "🙂🙂 naïve café’s won't", "x▁y", "<|endoftext|> <s></s><0x0A>",
         "a\x00b \x1c c\r\n d", "word " * 4000, "aaaa" * 500, "éa ©b à c\u0085 d"]


@pytest.fixture(scope="module")
def paths():
    return os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def by_hand(texts, paths):
    """(n_a, n_b, n_groups, n_links, groups, linked pairs) of each text, encoded whole and aligned token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}
    out = []
    for text in texts:
        ids = [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelt = [[bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in ids[1]]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in spelt):
            out.append((0, 0, 0, 0, "", Counter()))
            continue
        ends = [np.cumsum([len(token) for token in side]).tolist() for side in spelt]
        groups, linked, start = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = [[i for i, e in zip(ids[s], ends[s]) if start < e <= end] for s in (0, 1)]
            groups.append("|".join(",".join(map(str, side)) for side in own))
            linked.update((x, y) for x in own[0] for y in own[1])
            start = end
        out.append((len(ids[0]), len(ids[1]), len(groups), sum(linked.values()), ";".join(groups), linked))
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "g") for i, t in enumerate(texts)], "doc_id long, text string, row int, groups string")


def test_groups_and_links_equal_tokens_of_whole_texts(spark, paths):
    random = np.random.default_rng(3)
    parts = ["the", "mill", " ", "  ", "\n", "é", " ", "　", "'s", "12", "...", "漢", "\t", "ß", "🙂", "©", "_x"]
    texts = TEXTS + ["".join(random.choice(parts, 12)) for _ in range(400)]
    found = {r.doc_id: r for r in align_texts(documents(spark, texts), *paths).collect()}
    for i, want in enumerate(by_hand(texts, paths)):
        r = found[i]
        pairs = Counter({(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times)})
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, pairs) == want, repr(texts[i])


@pytest.mark.parametrize("common", [1_000_000, 3, 0])
def test_support_counts_documents_of_each_link(spark, paths, common):
    aligned = written(align_texts(documents(spark, TEXTS), *paths), "aligned")
    counts = written(pair_counts(aligned), "counts")
    linked = [row[-1] for row in by_hand(TEXTS, paths)]
    holding = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    assert {((r.a, r.b), r.documents, r.best) for r in counts.collect()} == {
        (pair, n, n == most[pair[0]]) for pair, n in holding.items()}
    ids = {r.row: r.doc_id for r in aligned.collect()}
    found = {ids[r.row]: (r.n_best, r.count_sum) for r in link_support(aligned, counts, common).collect()}
    assert found == {i: (sum(n for p, n in pairs.items() if holding[p] == most[p[0]]),
                         sum(n * holding[p] for p, n in pairs.items())) for i, pairs in enumerate(linked) if pairs}


def test_odd_tables(spark, paths):
    rows = [(None, "a text without an id"), (7, "twice"), (7, "twice"), (8, None)]
    found = aligned_with_support(align_texts(spark.createDataFrame(rows, "doc_id long, text string"), *paths)).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0, r.n_best > 0) for r in found) == [
        (0, True, True), (7, True, True), (7, True, True), (8, False, False)]
    assert aligned_with_support(align_texts(documents(spark, []), *paths)).collect() == []
