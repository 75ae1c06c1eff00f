"""Finding benchmark passages in documents, with typing differences.

A passage with at most k edits (insertions, deletions, substitutions) still
holds at least one of any k + 1 pieces of it unchanged.  So every benchmark
item is split into k + 1 pieces, all pieces are searched at once with an
Aho-Corasick automaton, and only the places where a piece occurs are compared
in full, with Myers' bit-parallel edit distance ("A fast bit-vector algorithm
for approximate string matching", 1999).  Letter case and the kind of white
space do not count as differences.

The benchmark is taken in blocks of bounded size, each one pass over the
documents, so neither the driver nor an executor ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import text_batches
from sample_catalog.session import ship_package

SCHEMA = "doc_id long, item_id long, edits long, start long, end long"
BLOCK_ITEMS = 20_000
SPACES = "\t\n\v\f\r\x85\xa0\u2028\u2029"


def comparable(text: str) -> str:
    """``text`` in lower case with plain spaces, character for character."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    for space in SPACES:
        lower = lower.replace(space, " ")
    return lower


def error_budget(length: int, error_rate: float) -> int:
    """Edits allowed in a passage of ``length`` characters."""
    return int(length * error_rate)


def pieces(text: str, count: int) -> list[tuple[int, str]]:
    """``text`` cut into ``count`` pieces of nearly equal length, with their starts."""
    cuts = [len(text) * i // count for i in range(count + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """(edits, end) of the part of ``text`` nearest to ``pattern``, the first such end; None beyond ``budget``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    m = len(pattern)
    ones, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score = ones, 0, m  # bits of rows where the column rises, or falls, by one
    best = (budget + 1, 0)
    for j, c in enumerate(text):
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        rise = down | (ones & ~(diagonal | up))
        fall = up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = (rise << 1) & ones, (fall << 1) & ones  # a match may start anywhere in the text
        up = fall | (ones & ~((eq | down) | rise))
        down = rise & (eq | down)
        if score < best[0]:
            best = (score, j + 1)
    return best if best[0] <= budget else None


class Passages:
    """Searches texts for one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items, found = [], {}
        for item_id, text in items:
            text = comparable(text).strip()
            if not text:
                continue
            budget = error_budget(len(text), error_rate)
            for start, piece in pieces(text, budget + 1):
                found.setdefault(piece, []).append((len(self.items), start))
            self.items.append((item_id, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the best match of every item that ``text`` holds."""
        text = comparable(text)
        places: dict[int, set[int]] = {}
        if self.items:
            for last, (length, hits) in self.automaton.iter(text):
                for item, start in hits:
                    places.setdefault(item, set()).add(last + 1 - length - start)
        return [(self.items[i][0], *match) for i, starts in places.items() if (match := self._verify(i, starts, text))]

    def _verify(self, item: int, starts: set[int], text: str) -> tuple[int, int, int] | None:
        """The best match near the starts that the pieces found imply."""
        _, pattern, budget = self.items[item]
        best, compared = None, -1
        for start in sorted(starts):
            if start >= 0 and text.startswith(pattern, start):
                return 0, start, start + len(pattern)
            if start <= compared:
                continue
            compared = start + budget  # later starts up to here lie in the window compared now
            low = max(0, start - budget)
            match = best_match(pattern, text[low:max(0, start + len(pattern) + 3 * budget)], budget)
            if match and (best is None or match[0] < best[0]):
                edits, end = match[0], low + match[1]
                back = best_match(pattern[::-1], text[max(0, end - len(pattern) - edits):end][::-1], edits)
                best = edits, end - back[1], end
        return best


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                      text: str = "text", key: str = "doc_id") -> DataFrame:
    """Benchmark items that occur in documents with up to ``error_rate`` edits per character.

    One row per document and item: ``doc_id, item_id, edits, start, end`` of the
    best match, in characters of the document.  Documents that hold no item have
    no row, nor have null or empty texts on either side.  Repeated documents and
    repeated items are reported as often as they occur; null keys stay null.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = [docs.mapInArrow(_searcher(held, error_rate), SCHEMA) for held in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def _blocks(benchmark: DataFrame) -> list[Broadcast]:
    """The benchmark's items with a text, as broadcasts of ``BLOCK_ITEMS`` items or so each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks))
    return [spark.sparkContext.broadcast([tuple(r) for r in items.filter((block == b) & F.col("text").isNotNull())
                                          .collect()]) for b in range(blocks)]


def _searcher(held: Broadcast, error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(held.value, error_rate)
        for rows, texts in text_batches(batches, "text"):
            found = [(doc_id, *match) for doc_id, body in zip(rows.column("doc_id").to_pylist(), texts.to_pylist())
                     for match in passages.search(body)]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=[c.split()[0] for c in SCHEMA.split(", ")])
    return run


def without_benchmark(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Every row is judged by its own text, whatever its key; null and empty texts stay.
    """
    ship_package(documents.sparkSession)
    for held in _blocks(benchmark):
        documents = documents.mapInArrow(_clean_rows(held, error_rate), documents.schema)
    return documents


def _clean_rows(held: Broadcast, error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(held.value, error_rate)
        for rows, texts in text_batches(batches, "text"):
            yield rows.filter(pa.array([not passages.search(body) for body in texts.to_pylist()], pa.bool_()))
    return run
