"""Document quality from a linear-chain conditional random field over lines.

Each line of a document is good or bad.  A line's features describe its
characters and words, and those of the lines before and after it; the chain
learns how often good and bad lines follow each other.  Forward-backward gives
each line's probability of being bad, the mean of these weighted by length is
the document's, and a logistic curve turns that into the probability of a good
label.  Labels are known for documents only: lines of good documents are good,
and in a bad document those lines are bad that the model, fitted so far, finds
likelier to be bad than not, or at least the worst one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import flat_bytes, text_batches, unused_name
from sample_catalog.llm.words import SPACE_BYTES, hashes, spans
from sample_catalog.session import ship_package

UPPER, LOWER, DIGIT, OTHER, MARK = (np.array([test(b) for b in range(256)]) for test in (
    lambda b: 65 <= b <= 90, lambda b: 97 <= b <= 122, lambda b: 48 <= b <= 57, lambda b: b >= 128,
    lambda b: 33 <= b < 128 and not chr(b).isalnum()))
STOP = np.isin(np.arange(256), [ord(c) for c in ".,;:!?'\"-()"])
OWN = 12  # features of a line itself


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, its length in bytes, lines per text).

    A text has at least one line; the features are shares between 0 and 1.
    """
    data, cuts = flat_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([cuts[:-1], breaks + 1]), kind="stable")
    owner = np.searchsorted(cuts[1:], breaks, side="right")
    counts = 1 + np.bincount(owner, minlength=len(texts))
    ends = np.append(starts[1:], len(data))
    size = ends - starts
    length = np.maximum(size, 1).astype(float)
    lines = len(starts)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (total[ends] - total[starts]) / length

    begin, end = spans(~SPACE_BYTES[data], cuts)
    word = hashes(data, begin, end)
    line = np.searchsorted(starts, begin, side="right") - 1
    words = np.maximum(np.bincount(line, minlength=lines), 1).astype(float)
    per_line = lambda flags: np.bincount(line[flags], minlength=lines) / words
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((word, line))
    known = np.zeros(len(word), bool)
    known[1:] = (word[order][1:] == word[order][:-1]) & (line[order][1:] == line[order][:-1])
    marked = (MARK & ~STOP)[data[end - 1]] if len(end) else np.zeros(0, bool)
    own = np.column_stack([
        np.ones(lines), share(UPPER), share(DIGIT), share(OTHER), share(MARK & STOP), share(MARK & ~STOP),
        per_line(again), np.bincount(line[order][known], minlength=lines) / words, per_line(marked),
        np.minimum(length / words / 20, 1), np.exp(-length / 40), size == 0])
    first = np.zeros(lines, bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[np.append(first[1:], True)] = 0, 0
    return np.hstack([own, before, after]), size + 1.0, counts


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features, of the four transitions, and of the document's curve."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = -8.0
    offset: float = 4.0


def marginals(model: LineModel, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's probability of being bad, and the expected transitions of all chains.

    All chains advance together; those that end drop out.
    """
    score = np.clip(features @ model.weights, -30, 30)
    node = np.column_stack([np.ones(len(score)), np.exp(score)])
    node /= node.sum(axis=1, keepdims=True)
    edge = np.exp(model.transitions)
    order = np.argsort(-counts, kind="stable")
    start, length = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
    forward, backward = np.empty_like(node), np.ones_like(node)
    for t, n in enumerate(alive):
        at = start[:n] + t
        forward[at] = node[at] * (forward[at - 1] @ edge if t else 1)
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = start[:alive[t]] + t
        message = node[at] * backward[at]
        back = message @ edge.T
        both = forward[at - 1][:, :, None] * edge * message[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    belief = forward * backward
    return belief[:, 1] / belief.sum(axis=1), expected


def badness(bad: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, per document."""
    first = np.cumsum(counts) - counts
    return np.add.reduceat(bad * length, first) / np.add.reduceat(length, first)


def fit(features: np.ndarray, length: np.ndarray, counts: np.ndarray, good: np.ndarray,
        relabels: int = 3, steps: int = 120) -> LineModel:
    """Fit the chain by gradient ascent (Adam) on its likelihood, with light shrinkage, then the curve."""
    first = np.cumsum(counts) - counts
    chain = np.repeat(np.arange(len(counts)), counts)
    line_bad = ~np.repeat(good, counts)
    inner = np.ones(len(chain), bool)
    inner[first] = False
    theta = np.zeros(features.shape[1] + 4)
    for _ in range(relabels):
        state = line_bad.astype(int)
        pairs = np.bincount(2 * state[:-1][inner[1:]] + state[1:][inner[1:]], minlength=4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            bad, expected = marginals(LineModel(theta[:-4], theta[-4:].reshape(2, 2)), features, counts)
            slope = np.concatenate([features.T @ (line_bad - bad), pairs - expected.ravel()]) / len(chain)
            slope -= 1e-4 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        bad, _ = marginals(LineModel(theta[:-4], theta[-4:].reshape(2, 2)), features, counts)
        worst = np.maximum.reduceat(bad, first)[chain]
        line_bad = ~np.repeat(good, counts) & ((bad > 0.5) | (bad == worst))
    x, a, b = badness(bad, length, counts), -8.0, 4.0
    for _ in range(50):  # Newton's method, slightly shrunk towards the start so that separable labels converge
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        slope = np.array([((good - p) * x).sum() - 0.01 * (a + 8), (good - p).sum() - 0.01 * (b - 4)])
        w = p * (1 - p)
        curve = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        a, b = np.array([a, b]) + np.linalg.solve(curve, slope)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2), float(a), float(b))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 3000,
                        label: str = "quality") -> LineModel:
    """Fit the model to labelled documents (``doc_id`` in both, ``label`` 1 for good and 0 for bad).

    At most ``sample`` labelled documents are used, those with the least hash of
    their id, so the fit costs the same at any size.  Rows with a null id, text or
    label are not used.  Without any label the model calls every document good.
    """
    ship_package(documents.sparkSession)
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", (F.col(label) == 1).alias("good")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = documents.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, texts in text_batches(batches, "text"):
            features, length, counts = line_features(texts)
            at = np.cumsum(counts) - counts
            own = features[:, :OWN].astype(np.float32)
            yield pa.RecordBatch.from_arrays([
                held.column("doc_id"), held.column("good"),
                pa.array([own[a:a + n].tobytes() for a, n in zip(at, counts)], pa.binary()),
                pa.array([length[a:a + n].tobytes() for a, n in zip(at, counts)], pa.binary())],
                names=["doc_id", "good", "own", "length"])

    found = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "good", "text").mapInArrow(
        run, "doc_id long, good boolean, own binary, length binary").collect()
    if not found:
        return LineModel(np.zeros(3 * OWN), np.zeros((2, 2)), 0.0, 4.0)
    found.sort(key=lambda r: (r.doc_id, r.own))
    features, length, counts = [], [], []
    for r in found:
        own = np.frombuffer(r.own, np.float32).reshape(-1, OWN).astype(float)
        edge = np.zeros((1, OWN))
        features.append(np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]))
        length.append(np.frombuffer(r.length))
        counts.append(len(own))
    return fit(np.vstack(features), np.concatenate(length), np.array(counts), np.array([r.good for r in found]))


def quality_scores(documents: DataFrame, model: LineModel, name: str = "quality_score") -> DataFrame:
    """All columns of ``documents`` and ``name``: the probability of a good label.

    A null text is scored as an empty one, a single empty line.  Repeated rows are
    scored alike.  A column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c != name]
    schema = documents.select(*kept).schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, "text"):
            features, length, counts = line_features(texts)
            bad, _ = marginals(model, features, counts)
            score = 1 / (1 + np.exp(-np.clip(model.slope * badness(bad, length, counts) + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], names=[*kept, name])

    return documents.select(*kept).mapInArrow(run, schema)


def good_documents(documents: DataFrame, model: LineModel, least: float) -> DataFrame:
    """The documents whose quality score is ``least`` or more, with their own columns."""
    score = unused_name(documents, "quality_score")
    return quality_scores(documents, model, score).filter(F.col(score) >= least).select(*documents.columns)
