"""Scoring texts with a language model of bytes: prediction by partial matching.

The model is a trie of byte contexts with the counts of what followed them.  A
byte is predicted from its longest known context.  If it never followed that
context, an escape is paid and the next shorter one predicts it, without the
bytes that the longer one would have predicted (Cleary and Witten 1984; Moffat's
method C for the escape, which grows with the number of different followers).
A text is its tokens parted by single spaces, with an end mark.

Spark counts contexts over all training texts, and none is left out, however rare.  A
context's shorter forms end alike, so contexts that share their last two bytes are
dealt to one task, which gives every gram of the corpus its exact value.  The
values of frequent grams go to all executors; texts are joined to the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import flat_bytes, text_batches, written
from sample_catalog.llm.words import SPACE_BYTES, hashes, spans
from sample_catalog.session import ship_package

ORDER = 5  # bytes of context
GRAM_SHARE = 2_000_000  # grams with at least this part of all occurrences are frequent, so they are no more than that
WORD_SHARE = 2_000_000
GRAMS_PER_TASK = 500_000
MERGED_KEYS = 1_600_000  # counts that a task gathers before it merges them
END = 0xFF  # never occurs in UTF-8
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols of all texts, end of each text's symbols, hashes of all words, words per text).

    Every text must end with white space.  A-Z count as a-z.
    """
    data, cuts = flat_bytes(texts)
    data = LOWER[data]
    inside = ~SPACE_BYTES[data]
    begin, end = spans(inside, cuts)
    count = np.diff(np.searchsorted(begin, cuts))
    last = np.cumsum(count) - 1
    closing = np.where(count > 0, end[np.maximum(last, 0)] if len(end) else 0, cuts[:-1])
    inside[end] = True
    data[end] = 32
    inside[closing], data[closing] = True, END
    symbols = data[inside]
    word = hashes(data, begin, end)
    return symbols, np.flatnonzero(symbols == END) + 1, word, count


def grams(symbols: np.ndarray, ends: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each symbol (lowest byte) with the ``order`` before it, end marks standing before a text's start."""
    starts = np.concatenate([[0], ends[:-1]])
    keys = symbols.astype(np.int64)
    for back in range(1, order + 1):
        before = np.full(len(symbols), END, np.int64)
        before[back:] = symbols[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < len(symbols)]] = END
        keys |= before << (8 * back)
    return keys


@dataclass(frozen=True)
class Level:
    """Contexts of one length: their entries (context and follower) and totals, all sorted."""

    entries: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # occurrences
    kinds: np.ndarray  # different followers
    above: np.ndarray  # occurrences of these followers after the context one shorter


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of each wanted value in sorted ``values``, whether it is there)."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


class ContextTrie:
    """Predicts symbols from counted grams (symbol in the lowest byte, then its context)."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for contexts of 0, 1, ... bytes the sorted grams and their counts."""
        self.levels: list[Level] = []
        for entries, counts in levels:
            contexts, first = np.unique(entries >> 8, return_index=True)
            total = kinds = above = np.zeros(0, np.int64)
            if len(contexts):
                total, kinds = np.add.reduceat(counts, first), np.diff(np.append(first, len(entries)))
                above = np.zeros_like(total)
                if self.levels:
                    at, _ = find(self.levels[-1].entries, entries & ((1 << (8 * len(self.levels))) - 1))
                    above = np.add.reduceat(self.levels[-1].counts[at], first)
            self.levels.append(Level(entries, counts, contexts, total, kinds, above))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's symbol, walking from its longest context to the empty one."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        above, seen = np.zeros(len(keys)), np.zeros(len(keys))
        for length in range(len(self.levels) - 1, -1, -1):
            level = self.levels[length]
            gram = keys[left] & ((1 << (8 * (length + 1))) - 1)
            at, known = find(level.contexts, gram >> 8)
            if not known.any():
                continue
            entry, follows = find(level.entries, gram)
            total, kinds = level.total[at] - above[left], level.kinds[at] - seen[left]
            room = np.maximum(total + kinds, 1)
            weight = np.where(follows, level.counts[entry], kinds) if len(level.entries) else kinds  # kinds: the escape
            step = np.where(known & (weight > 0) & (total + kinds > 0), np.log10(np.maximum(weight, 1) / room), 0)
            out[left] += step
            above[left] = np.where(known, level.above[at], above[left])
            seen[left] = np.where(known, level.kinds[at], seen[left])
            left = left[~(known & follows)]
            if not len(left):
                return out
        symbols = len(self.levels[0].entries)
        out[left] -= np.log10(max(1, 256 - symbols))
        return out


class Lookup:
    """Values of keys, most of which are found in one step."""

    SLOT_BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` must be sorted."""
        self.keys, self.values = keys, values
        self.slots = np.zeros(1 << self.SLOT_BITS, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(value of each key or 0, whether it has one)."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = self.slots[self._slot(keys)]
        known = self.keys[at] == keys
        rest = np.flatnonzero(~known)
        at[rest], known[rest] = find(self.keys, keys[rest])
        return np.where(known, self.values[at], 0.0), known


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    keys, counts = (np.concatenate(side) for side in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return (keys[first], np.add.reduceat(counts, first)) if len(keys) else (keys, counts)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def closed(texts: pa.Array) -> pa.Array:
    """The texts, each ending with a line break."""
    large = pa.large_string()
    return pc.binary_join_element_wise(texts, pa.scalar("\n", large), pa.scalar("", large))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of grams in a partition, merged whenever many have gathered."""
    waiting: dict[str, list] = {"word": [], "gram": []}

    def emit(kind: str) -> Iterator[pa.RecordBatch]:
        keys, counts = merged(waiting[kind])
        for at in range(0, len(keys), 1 << 18):
            part = slice(at, at + (1 << 18))
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(keys[part]), pa.string()), pa.array(keys[part]), pa.array(counts[part])],
                names=["kind", "key", "n"])

    for _, texts in text_batches(batches, "text"):
        symbols, ends, word, _ = tokens(closed(texts))
        for kind, keys in (("word", word.view(np.int64)), ("gram", grams(symbols, ends))):
            waiting[kind].append(counted(keys))
            if sum(len(k) for k, _ in waiting[kind]) > MERGED_KEYS:
                waiting[kind] = [merged(waiting[kind])]
                if len(waiting[kind][0][0]) > MERGED_KEYS // 2:
                    yield from emit(kind)
                    waiting[kind] = []
    for kind in waiting:
        if waiting[kind]:
            yield from emit(kind)


def _arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _gram_values(short):
    """Log probability of every gram in a task, which holds all grams with the same two bytes before the symbol.

    ``short`` has the counts of grams with contexts of no and one byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        keys, counts = _arrays(table, "key", "n")
        known = counts > 0
        levels = [merged([(keys[known] & ((1 << (8 * k + 8)) - 1), counts[known])]) for k in range(2, ORDER + 1)]
        trie = ContextTrie([*short.value, *levels])
        for at in range(0, len(keys), 1 << 18):
            part = slice(at, at + (1 << 18))
            yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(counts[part]), pa.array(trie.log10(keys[part]))],
                                             names=["key", "n", "value"])
    return run


def gram_values(grams_: DataFrame) -> DataFrame:
    """``key, n, value`` (log10 probability) of all counted grams; those that only occur in held-out texts have ``n`` 0."""
    last = F.col("key").bitwiseAND(0xFFFF)
    pairs = grams_.filter("n > 0").groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()  # 65,536 rows at most
    keys, counts = _arrays(pairs, "key", "n")
    short = grams_.sparkSession.sparkContext.broadcast([merged([(keys & 0xFF, counts)]), merged([(keys, counts)])])
    tasks = grams_.count() // GRAMS_PER_TASK + 1
    dealt = grams_.select("key", "n").repartition(tasks, F.shiftright("key", 8).bitwiseAND(0xFFFF))
    return written(dealt.mapInArrow(_gram_values(short), "key long, n long, value double"), "gram-values")


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with models learned from the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (those that
    occur in training texts), ``train_tokens, base_score`` (log10 probability under
    add-one smoothed token counts) and ``score`` (log10 probability under the context
    trie).  Words are told apart by a 64-bit hash.

    Counts of frequent words and values of frequent grams, at most ``WORD_SHARE`` and ``GRAM_SHARE`` of
    them, go to every executor; the others are joined.  A null text is an empty one, an end alone.  Repeated
    rows are scored, and learned from, as often as they occur.  Without training rows every
    byte is equally likely.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text"))
    count = lambda texts: texts.select("text").mapInArrow(_count, "kind string, key long, n long")
    training = rows.filter(~F.col("held_out"))
    unseen = count(rows.filter("held_out")).filter("kind = 'gram'").withColumn("n", F.lit(0).cast("long"))
    counts = written(count(training).unionByName(unseen).groupBy("kind", "key").agg(F.sum("n").alias("n")), "language-counts")
    words, ends = counts.filter("kind = 'word'").select("key", "n"), training.count()
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, kinds = in_words + ends, distinct + (ends > 0)
    room = total + kinds + 1
    frequent = words.filter(F.col("n") >= total / WORD_SHARE).toArrow().sort_by("key")

    values = gram_values(counts.filter("kind = 'gram'"))
    size = values.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = values.filter((F.col("n") > 0) & (F.col("n") >= size / GRAM_SHARE)).select("key", "value").toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((uuid.uuid4().hex, _arrays(usual, "key", "value"), _arrays(frequent, "key", "n"),
                                          float(np.log10((ends + 1) / room))))
    scored = written(rows.mapInArrow(_scorer(model, room, ends > 0), (
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare_words array<long>, rare_grams array<long>")), "language-scores")
    rare_words = (scored.select("row", F.explode("rare_words").alias("key")).join(words, "key", "left")
                  .select("row", F.when(F.col("n").isNotNull(), 1).otherwise(0).alias("known"),
                          F.log10((F.coalesce("n", F.lit(0)) + 1) / room).alias("base"), F.lit(0.0).alias("value")))
    rare_grams = (scored.select("row", F.explode("rare_grams").alias("key")).join(values.select("key", "value"), "key")
                  .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "value"))
    rare = rare_words.unionByName(rare_grams).groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "value")])
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "rare_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "rare_base"), plus("score", "rare_value"))


_MODELS: dict[str, tuple[Lookup, Lookup]] = {}


def _lookups(name: str, usual: list[np.ndarray], frequent: list[np.ndarray], room: int) -> tuple[Lookup, Lookup]:
    """Values of grams and of words, kept for later tasks of the same Python worker."""
    if name not in _MODELS:
        _MODELS.clear()
        _MODELS[name] = Lookup(*usual), Lookup(frequent[0], np.log10((frequent[1] + 1) / room))
    return _MODELS[name]


def _scorer(model, room: int, end_known: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, usual, frequent, end_score = model.value
        grams_, words = _lookups(name, usual, frequent, room)
        row = TaskContext.get().partitionId() << 40
        for held, texts in text_batches(batches, "text"):
            symbols, ends, word, count = tokens(closed(texts))
            keys, word = grams(symbols, ends), word.view(np.int64)
            value, usual_gram = grams_(keys)
            base, usual_word = words(word)
            text = np.repeat(np.arange(len(count)), count)
            n_usual = np.bincount(text[usual_word], minlength=len(count))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(count))), held.column("doc_id"), held.column("held_out"),
                pa.array(count + 1), pa.array(n_usual + int(end_known)),
                pa.array(np.bincount(text, base, minlength=len(count)) + end_score),
                pa.array(np.add.reduceat(value, np.concatenate([[0], ends[:-1]]))),
                _lists(word, usual_word, np.cumsum(count)), _lists(keys, usual_gram, ends)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare_words", "rare_grams"])
            row += len(count)
    return run


def _lists(keys: np.ndarray, left_out: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The keys of each text but for those left out; ``ends`` are where the keys of each text end."""
    before = np.concatenate([[0], np.cumsum(~left_out)])
    return pa.ListArray.from_arrays(pa.array(before[np.concatenate([[0], ends])], pa.int32()), pa.array(keys[~left_out]))
