"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes.  Places where a token of each ends cut a text
into groups, the smallest stretches that both write with whole tokens; the tokens of
one group are linked.  How many documents link two ids shows which tokens of one
vocabulary stand for which of the other.

The work is columnar throughout.  Tokens lie in flat Arrow lists beside the index of
the text they come from; their byte ends are cumulative sums that start anew in each text; a
hash join on (text, end) finds the common ends, and sums over those number the groups.
Every batch counts its own pairs with ``Table.group_by`` and Spark adds the counts up.

Texts are first cut before spaces, which no token of either kind crosses, and each
different piece of a batch is tokenised and aligned once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import flat_bytes, text_batches, written
from sample_catalog.llm.packing import BYTE_CHARACTERS
from sample_catalog.session import ship_package

# How byte-level tokenizers split a text before they join bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_BYTES = 3 << 20
# Pairs looked up in memory, about 50 MB in an executor; rarer ones are joined.
COMMON_PAIRS = 1_000_000
SCHEMA = ("row long, {key}, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "pairs array<long>, times array<int>")

SPACES = np.array([b == 32 or 9 <= b <= 13 or 28 <= b <= 31 for b in range(256)])
WIDE_SPACE_ENDS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF])


class ByteTokens:
    """Ids of a byte-level tokenizer file, which names every token's bytes; its special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        byte = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        ranks = {bytes(byte[c] if c in byte else ord(c) for c in token): i
                 for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        encode = self.encoding.encode_ordinary
        return [encode(piece) for piece in pieces]


class PieceTokens:
    """Ids of a sentence-piece file for pieces that start with a space, which the model itself puts before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]
        self.space = [self.model.piece_to_id("▁")]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids if piece != " " else self.space for piece, ids in zip(pieces, found)]


def pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each space that follows no white space, and the number of pieces before each text.

    Every text starts with a space.  White space of several bytes is told by its last
    byte and the lead byte; where other characters share these, two words stay together.
    """
    data, cuts = flat_bytes(texts)
    before = np.concatenate([np.zeros(3, np.uint8), data])
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    white = SPACES[last] | (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    white |= WIDE_SPACE_ENDS[last] & (third >= 0xE1) & (third <= 0xE3)
    start = (data == 32) & ~white
    start[cuts[:-1]] = True
    starts = np.flatnonzero(start)
    return _strings(data, np.append(starts, len(data))), np.searchsorted(starts, cuts)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Text array over the stretches of a byte array that the offsets cut."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _before(counts: np.ndarray) -> np.ndarray:
    """Running total before each entry, and the whole total at the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


class Aligner:
    """Groups and links of pieces under two tokenizers."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.sides = [(side, pa.array(side.bytes, pa.large_binary())) for side in (a, b)]
        self.written = pa.array([f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;"))
                                 for mark in marks for i in range(len(side.bytes))], pa.large_string())

    def tokens(self, pieces: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
        """Per tokenizer (piece, id, byte end in the piece) of every token, and which pieces the tokens spell."""
        texts, spelt, found = pieces.to_pylist(), np.ones(len(pieces), bool), []
        for encode, vocabulary in self.sides:
            encoded = encode(texts)
            flat = np.fromiter(chain.from_iterable(encoded), np.int32)
            lists = pa.LargeListArray.from_arrays(pa.array(_before(np.fromiter(map(len, encoded), np.int64))), flat)
            ids, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
            data, ends = flat_bytes(pc.take(vocabulary, ids))
            first = lists.offsets.to_numpy()
            joined = pa.Array.from_buffers(pa.large_binary(), len(pieces), [
                None, pa.py_buffer(ends[first]), pa.py_buffer(data)])
            spelt &= pc.equal(joined, pieces.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
            found.append((parent, ids.to_numpy(), ends[1:] - ends[first][parent]))
        return [tuple(column[spelt[side[0]]] for column in side) for side in found], spelt

    def __call__(self, pieces: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array, pa.Table]:
        """Counts per piece, its groups as text, and its links (piece, pair, times)."""
        sides, spelt = self.tokens(pieces)
        tables = [pa.table({"text": parent, "end": end, f"row{i}": np.arange(len(end))})
                  for i, (parent, _, end) in enumerate(sides)]
        common = tables[0].join(tables[1], ["text", "end"], join_type="inner", use_threads=False)
        groups, lasts = [], []
        for i, (parent, _, _) in enumerate(sides):
            last = np.zeros(len(parent), bool)
            last[common[f"row{i}"].to_numpy()] = True
            lasts.append(last)
            groups.append(np.cumsum(last) - last)  # common ends before the token
        n = common.num_rows
        sizes = [np.bincount(group, minlength=n) for group in groups]
        home = np.zeros(n, np.int64)
        home[groups[0]] = sides[0][0]
        count = {"spelt": spelt, "n_groups": np.bincount(home, minlength=len(pieces)),
                 "n_links": np.bincount(home, weights=sizes[0] * sizes[1], minlength=len(pieces)).astype(np.int64)}
        for name, (parent, _, _) in zip(("n_a", "n_b"), sides):
            count[name] = np.bincount(parent, minlength=len(pieces))
        return count, self.text(sides, groups, sizes, lasts, len(pieces)), self.links(sides, groups, home)

    def text(self, sides, groups, sizes, lasts, n_pieces: int) -> pa.Array:
        """``a1,a2|b1;`` for each group of a piece, joined."""
        a_before, b_before = _before(sizes[0]), _before(sizes[1])
        place = [np.arange(len(groups[0])) + b_before[groups[0]], np.arange(len(groups[1])) + a_before[groups[1] + 1]]
        token, total = np.zeros(len(groups[0]) + len(groups[1]), np.int64), 0
        for (_, ids, _), at, last, (side, _) in zip(sides, place, lasts, self.sides):
            token[at] = total + ids + last * len(side.bytes)
            total += 2 * len(side.bytes)
        data, ends = flat_bytes(pc.take(self.written, pa.array(token)))
        per_piece = sum(np.bincount(parent, minlength=n_pieces) for parent, _, _ in sides)
        return _strings(data, ends[_before(per_piece)])

    def links(self, sides, groups, home: np.ndarray) -> pa.Table:
        """Linked ids of each piece and how often; equal ids of a group are counted before they are paired."""
        a, b = (pa.table({"group": group, name: ids.astype(np.int64)}).group_by(["group", name], use_threads=False)
                .aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
                for name, group, (_, ids, _) in zip("ab", groups, sides))
        both = a.join(b, "group", join_type="inner", use_threads=False)
        return _summed(pa.table({"text": home[both["group"].to_numpy()],
                                 "pair": both["a"].to_numpy() << 32 | both["b"].to_numpy(),
                                 "times": pc.multiply(both["n_a"], both["n_b"])}))


def _summed(links: pa.Table) -> pa.Table:
    """Times of equal (text, pair) added up, in order of the texts."""
    total = links.group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")])
    total = total.rename_columns(["text", "pair", "times"])
    return total.take(np.argsort(total["text"].to_numpy(), kind="stable"))


def align_batch(aligner: Aligner, texts: pa.Array) -> dict[str, pa.Array]:
    """Columns ``n_a`` to ``times`` for a batch of texts without nulls."""
    some = np.flatnonzero(pc.binary_length(texts).to_numpy() > 0)
    empty, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    pieces, cuts = pieces_of(pc.binary_join_element_wise(empty, texts.take(pa.array(some)), space))
    coded = pieces.dictionary_encode()
    piece, parent = coded.indices.to_numpy(), np.repeat(np.arange(len(some)), np.diff(cuts))
    count, written_groups, links = aligner(coded.dictionary)
    whole = np.bincount(parent[~count["spelt"][piece]], minlength=len(some)) == 0
    out = {}
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        column = np.zeros(len(texts), np.int64)
        column[some] = whole * np.bincount(parent, weights=count[name][piece], minlength=len(some)).astype(np.int64)
        out[name] = pa.array(column)
    data, ends = flat_bytes(written_groups.take(coded.indices))
    joined = pc.ascii_rtrim(_strings(data, ends[cuts]), ";")
    position = np.full(len(texts), -1)
    position[some[whole]] = np.flatnonzero(whole)
    out["groups"] = pc.fill_null(joined.take(pa.array(position, mask=position < 0)), "")
    kept = whole[parent]
    uses = (pa.table({"text": parent[kept], "piece": piece[kept].astype(np.int64)})
            .group_by(["text", "piece"], use_threads=False).aggregate([([], "count_all")])
            .rename_columns(["text", "piece", "uses"]))
    found = uses.join(links.rename_columns(["piece", "pair", "times"]), "piece", join_type="inner", use_threads=False)
    found = _summed(pa.table({"text": some[found["text"].to_numpy()], "pair": found["pair"],
                              "times": pc.multiply(found["times"], found["uses"])}))
    offsets = pa.array(_before(np.bincount(found["text"].to_numpy(), minlength=len(texts))), pa.int32())
    for name, kind, column in (("pairs", pa.int64(), "pair"), ("times", pa.int32(), "times")):
        out[name] = pa.ListArray.from_arrays(offsets, found[column].combine_chunks().cast(kind))
    return out


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two files, kept for later tasks of the same Python worker."""
    if (a_path, b_path) not in _ALIGNERS:
        _ALIGNERS[a_path, b_path] = Aligner(ByteTokens(a_path), PieceTokens(b_path))
    return _ALIGNERS[a_path, b_path]


def align_texts(documents: DataFrame, a_path: str, b_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens, groups and links of every text under a byte-level and a sentence-piece tokenizer.

    One row per document: ``row`` (its own number), the key, ``n_a, n_b`` (tokens),
    ``n_groups, n_links`` (pairs of tokens that share a group), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``pairs`` (the different linked ids, ``a * 2^32 + b``) and
    ``times`` (links of each pair).

    A null or empty text, and one that either tokenizer doesn't spell byte by byte, has no
    tokens: zeros, empty text and empty lists.  Repeated rows are aligned as often as they
    occur; a null key stays null; an empty table gives no rows; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    key_type = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(a_path, b_path), TaskContext.get().partitionId() << 36
        for rows, texts in text_batches(batches, "text", BATCH_BYTES):
            found = align_batch(aligner, texts)
            numbers = pa.array(np.arange(row, row + len(texts)))
            row += len(texts)
            found["groups"] = found["groups"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([numbers, rows.column("key"), *found.values()],
                                             names=["row", key, *found])

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, SCHEMA.format(key=f"`{key}` {key_type}")))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair, a, b, documents, best``.

    ``best`` marks the pairs that no other pair of the same ``a`` exceeds.  ``aligned`` is a
    table from ``align_texts``, which should be written first, as it is read again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch.column("pairs"))})
            counts = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["pair", "documents"]).to_batches()

    counts = (aligned.select("pairs").mapInArrow(run, "pair long, documents long")
              .groupBy("pair").agg(F.sum("documents").alias("documents")))
    counts = written(counts, "token-pairs").withColumn("a", F.shiftright("pair", 32))
    most = written(counts.groupBy("a").agg(F.max("documents").alias("most")), "token-best")  # a row per id at most
    return counts.join(most, "a").select("pair", "a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents",
                                         (F.col("documents") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """How well the corpus supports each document's links: ``row, n_best, count_sum``.

    ``n_best`` counts links between ids that are most often linked, ``count_sum`` adds up
    the documents of every link.  At most ``common`` of the most frequent pairs are
    broadcast; documents are joined to the others, which are rare in each.  Documents without links are left out.
    """
    # pairs by the binary order of their count: one row per power of two reaches the driver
    order = F.floor(F.log2("documents")).cast("int")
    sizes = sorted(counts.groupBy(order.alias("order")).count().collect(), reverse=True)
    room, least = common, 64
    for size in sizes:
        room -= size["count"]
        if room < 0:
            break
        least = size["order"]
    pair = F.inline(F.arrays_zip(F.col("pairs"), F.col("times"))).alias("pair", "times")
    links = aligned.select("row", pair)
    found = links.join(F.broadcast(counts.filter(order >= least).select("pair", "documents", "best")), "pair", "left")
    if room < 0:
        rest = found.filter("documents IS NULL").select("pair", "row", "times")
        found = found.filter("documents IS NOT NULL").unionByName(
            rest.join(counts.filter(order < least).select("pair", "documents", "best"), "pair"))
    return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))


def aligned_with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its lists and row numbers, with ``n_best`` and ``count_sum`` of each document."""
    stored = written(aligned, "aligned-texts")
    support = link_support(stored, written(pair_counts(stored), "token-pairs-best"))
    joined = stored.drop("pairs", "times").join(support, "row", "left").drop("row")
    return joined.fillna(0, ["n_best", "count_sum"])
