"""Near-duplicate documents: Jaccard similarity of word n-grams, joined through a MinHash forest.

Every text gets a MinHash signature, cut into the labels of several trees.  The
labels of a tree are the leaves of a prefix trie (Bawa et al., "LSH Forest:
self-tuning indexes for similarity search", WWW 2005).  Texts meet below the
longest prefix at which the whole forest still reaches the target recall for the
similarity asked for.  There every two of them are compared: by their signatures
first, and exactly if these are close.

A large group is cut into blocks, and every two blocks are compared in a cell of
their own.  A cell returns one row per text and not one per pair, so no table
grows with the square of a group's size.  Equal texts are one text throughout,
however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import flat_bytes, text_batches, unused_name, written
from sample_catalog.llm.words import WORD_BYTES, hashes, mix, powers, spans
from sample_catalog.operators.linkage import component_labels
from sample_catalog.session import ship_package

TREES, DEPTH = 16, 8
WORDS = 5
BLOCK = 512  # texts of a group that are compared together
COLUMNS = 4096  # runs of words that are compared at once


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all runs of ``words`` words of each text, end of each text's hashes), letter case aside.

    A shorter text is one run; a text without words is one run of its characters.
    """
    data, cuts = flat_bytes(texts)
    begin, end = spans(WORD_BYTES[data], cuts)
    word = hashes(data, begin, end)
    upto = np.searchsorted(begin, cuts)  # words before each text
    count = np.diff(upto)
    runs = np.maximum(count - words + 1, 1)
    bare = np.flatnonzero(count == 0)
    last = np.cumsum(runs)
    text = np.repeat(np.arange(len(runs)), runs)
    first = upto[:-1][text] + np.arange(len(text)) - (last - runs)[text]
    size = np.minimum(count, words)[text]
    out = np.zeros(len(text), np.uint64)
    step = powers(0xD6E8FEB86659FD93, words)
    padded = np.append(word, np.zeros(words, np.uint64))
    for i in range(words):
        out += np.where(i < size, padded[np.minimum(first + i, len(padded) - 1)] * step[i], np.uint64(0))
    if len(bare):
        out[(last - runs)[bare]] = hashes(data, cuts[:-1][bare], cuts[1:][bare]) + np.uint64(1)
    return mix(out), last


def signature(runs: np.ndarray, last: np.ndarray, size: int = TREES * DEPTH) -> np.ndarray:
    """MinHash signatures, one row of ``size`` 16-bit values per text."""
    first = np.concatenate([[0], last[:-1]])
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64))
    out = np.empty((len(last), size), np.uint16)
    for i in range(size):
        least = np.minimum.reduceat(runs * (seeds[2 * i] | np.uint64(1)) + seeds[2 * i + 1], first)
        out[:, i] = mix(least) & np.uint64(0xFFFF)
    return out


def shortest_prefix(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which pairs of similarity ``threshold`` meet in some tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def compared_text() -> Column:
    """The text as it is compared: in lower case, null as empty."""
    return F.lower(F.coalesce("text", F.lit("")))


def with_text_key(documents: DataFrame) -> DataFrame:
    """``doc_id, node, text``: lower-case text and its 64-bit hash, which stands for all equal texts."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(compared_text()).alias("node"),
                            compared_text().alias("text"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_batches(batches, "text"):
        signs = signature(*shingles(texts))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("node"), pa.array([s.tobytes() for s in signs], pa.binary())],
            names=["doc_id", "node", "signature"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_batches(batches, "text"):
        runs, last = shingles(texts)
        sets = [np.unique(part).view(np.int64) for part in np.split(runs, last[:-1])]
        yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(sets, pa.list_(pa.int64()))],
                                         names=["node", "runs"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``cell``, cut only between cells."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _close_texts(prefix: int, least: float):
    """Texts of each cell with the later ones whose signatures agree in ``least`` values.

    Two texts can meet in several trees; they count in the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cell, node, tree, block, other = (rows.column(name).to_numpy() for name in (
                "cell", "node", "tree", "block", "other"))
            signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, TREES, DEPTH)
            later, back, found = np.arange(1, len(cell)), 1, [np.zeros((2, 0), np.int64)]
            while len(later := later[cell[later] == cell[later - back]]):
                b = later[block[later] == other[later - back]]
                equal = signs[b] == signs[b - back]
                b = b[(equal.sum(axis=(1, 2)) >= least) & (equal[:, :, :prefix].all(axis=2).argmax(axis=1) == tree[b])]
                found.append(np.stack([b - back, b]))
                back += 1
                later = later[later >= back]
            a, b = np.concatenate(found, axis=1)
            texts, order = np.unique(np.append(a, b)), np.argsort(a, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(a, minlength=len(cell))[texts])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell[texts]), pa.array(node[texts]), pa.ListArray.from_arrays(ends, pa.array(node[b[order]]))],
                names=["cell", "node", "close"])
    return run


def shared_runs(runs: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many values every two sets have in common; ``runs`` holds the sets end to end, ``size`` their sizes."""
    order = np.argsort(runs, kind="stable")
    runs, text = runs[order], np.repeat(np.arange(len(size)), size)[order]
    new = np.append(True, runs[1:] != runs[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    text, column = text[common], np.cumsum(new[common]) - 1
    shared = np.zeros((len(size), len(size)))
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(size), column[part][-1] + 1 - start), np.float32)
        holds[text[part], column[part] - start] = 1
        shared += holds @ holds.T
    return shared


def _linked_texts(threshold: float):
    """Texts of each cell that are alike to others: how many, and one text that stands for all they are joined to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cell, node = rows.column("cell").to_numpy(), rows.column("node").to_numpy()
            close, runs = (rows.column(name).combine_chunks() for name in ("close", "runs"))
            close, runs = ((part.values.to_numpy(), part.offsets.to_numpy()) for part in (close, runs))
            root, links = np.arange(len(cell)), np.zeros(len(cell), np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                size = np.diff(runs[1][first:end + 1])
                shared = shared_runs(runs[0][runs[1][first]:runs[1][end]], size)
                a = np.repeat(np.arange(end - first), np.diff(close[1][first:end + 1]))
                b = np.searchsorted(node[first:end], close[0][close[1][first]:close[1][end]])
                alike = shared[a, b] / (size[a] + size[b] - shared[a, b]) >= threshold
                joined = np.eye(end - first, dtype=bool)
                joined[a[alike], b[alike]] = joined[b[alike], a[alike]] = True
                links[first:end] = joined.sum(axis=1) - 1
                least, before = np.arange(end - first), None
                while before is None or (least != before).any():
                    least, before = np.where(joined, least, end - first).min(axis=1), least
                root[first:end] = first + least
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])],
                                             names=["node", "root", "links"])
    return run


def similar_texts(documents: DataFrame, signs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``node, root, links``: texts, by hash, that are at least ``threshold`` alike to ``links`` different ones.

    A text can have several rows, whose links add up.  Chains of ``root`` join the
    same texts as the links do.
    """
    texts = written(signs.groupBy("node").agg(F.first("signature").alias("signature")), "text-signatures")
    prefix = shortest_prefix(threshold, recall)
    labels = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.xxhash64(t, F.substring("signature", t * 2 * DEPTH + 1, F.lit(2 * prefix))).alias("label")))
    leaves = texts.select("node", F.inline(labels))
    groups = (leaves.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
              .select("label", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    block, other = F.col("block"), F.col("other")
    cells = (leaves.join(groups, "label").withColumn("block", F.pmod("node", "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "tree", "block", "other",
                     F.xxhash64("label", F.least(block, other), F.greatest(block, other)).alias("cell")))
    values = TREES * DEPTH
    margin = 4 * (threshold * (1 - threshold) / values) ** 0.5  # four standard deviations of the estimate
    close = written(cells.join(texts, "node").repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _close_texts(prefix, (threshold - margin) * values), "cell long, node long, close array<long>"), "close-texts")
    wanted = written(close.select("node").distinct(), "texts-to-compare")
    sets = (with_text_key(documents).join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
            .mapInArrow(_shingle_sets, "node long, runs array<long>"))
    sets = written(sets, "shingle-sets")
    return (close.join(sets, "node").repartition("cell").sortWithinPartitions("cell", "node")
            .mapInArrow(_linked_texts(threshold), "node long, root long, links long"))


def _components(documents: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``doc_id, node, component, links`` of every row."""
    ship_package(documents.sparkSession)
    signs = written(with_text_key(documents).mapInArrow(_signatures, "doc_id long, node long, signature binary"),
                    "document-signatures")
    links = written(similar_texts(documents, signs, threshold, recall), "text-links")
    labels = component_labels(links.filter("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (signs.select("doc_id", "node").join(labels.join(counts, "node"), "node", "left")
            .select("doc_id", "node", F.coalesce("component", "node").alias("component"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def duplicate_classes(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, links`` of every document.

    Documents are in one class if a chain of texts joins them, each at least
    ``threshold`` alike to the next in its runs of five words.  ``class_id`` is the least
    id of the class.  ``links`` counts the different texts that are at least
    ``threshold`` alike to the document's own.  Each such pair is found with a
    probability of at least ``recall``.

    Equal texts (letter case aside) are always in one class, empty and null texts
    included.  A null id gets the class of its text; a class of null ids alone has a
    null ``class_id``.  Repeated rows are returned as often as they occur.
    """
    rows = _components(documents, threshold, recall)
    least = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return rows.join(least, "component").select("doc_id", "class_id", "links")


def one_per_class(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One document of every class, all columns kept: the one with the least id, rows without an id coming last.

    Every row counts with its own text: if an id is repeated with different texts,
    each of them stays unless another document of its class does.
    """
    rows = _components(documents, threshold, recall)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    row = unused_name(documents, "row_key")
    first = first.select(F.xxhash64("first.doc_id", "first.node").alias(row))
    keyed = documents.withColumn(row, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(compared_text())))
    return keyed.join(first, row, "left_semi").dropDuplicates([row, "doc_id"]).select(*documents.columns)
