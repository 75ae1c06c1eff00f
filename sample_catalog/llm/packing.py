"""Packing documents into training sequences as vector bin packing.

A sequence has three capacities: tokens, segments (pieces of documents) and
loss-bearing tokens.  Each is one dimension of a vector.  An open sequence
takes, again and again, the waiting document whose demand vector has the
greatest dot product with the room left, each dimension weighted by how much
of it the waiting documents ask for (Panigrahy et al., "Heuristics for Vector
Bin Packing").  When no document fits whole, one is cut so that the sequence
is exactly full and the rest waits on.  A sequence that cannot be filled, at
the end of the input or because its segments ran out, is cut back to a power
of two, a length that trainers run without padding.

Documents are packed inside the partition that holds them, so no text moves
between executors and a lost task packs the same rows again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import flat_bytes, text_batches
from sample_catalog.llm.words import hashes, spans
from sample_catalog.session import ship_package

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")
SEQUENCES_PER_PARTITION = 1 << 36


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
BREAK = np.array([b in (10, 32) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Byte-level vocabularies write bytes without a visible character as characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordTokenizer:
    """Token ids of texts, for lower-casing byte-level tokenizers that never join tokens across white space.

    Texts are cut at white space and after letters that punctuation follows, places
    that no token crosses.  The ids of each such word are stored under a 64-bit hash in
    a table of fixed size, in which a new word replaces the one that has its slot, so
    memory is bounded and only new words are encoded.  A text that names a special
    token of the tokenizer is encoded whole, so the name gives that token's id.
    """

    SLOT_BITS, STORED_IDS = 21, 1 << 23
    # one kind of characters, no apostrophe; superscripts and fractions are word characters but no letters
    SIMPLE = re.compile(r"[^\W\d_²³¹¼½¾]+|[!-&(-/:-@\[-`{-~]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # a word in lower case may look like a special token
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.place, self.size = np.zeros((2, 1 << self.SLOT_BITS), np.int32)
        self.ids, self.used = np.zeros(self.STORED_IDS, np.uint32), 0

    def encode(self, word: str) -> list[int]:
        """Ids of one word."""
        if self.SIMPLE.fullmatch(word):
            try:  # up to U+00FF no character is composed or folded further
                lower = word.lower()
                lower.encode("latin-1")
                plain = lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                return [token.id for token in self.tokenizer.model.tokenize(plain)]
            except UnicodeEncodeError:
                pass
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text that names special tokens."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found = self.by_words(texts)
        for name in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, name).to_numpy(zero_copy_only=False)).tolist():
                found[i] = self.encode_whole(texts[i].as_py())
        return found

    def by_words(self, texts: pa.Array) -> list[bytes]:
        """The same for texts that name no special token."""
        data, cuts = flat_bytes(texts)
        data = LOWER[data]
        letters, inside = LETTER[data], ~BREAK[data]
        closing = np.flatnonzero(letters[:-1] & ~letters[1:] & (data[1:] < 128)) + 1
        begin, end = spans(inside, np.concatenate([cuts, closing]))
        word = hashes(data, begin, end) | np.uint64(1)
        slot = (word >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        place, size = self.place[slot], self.size[slot]
        absent = np.flatnonzero(self.keys[slot] != word)
        if len(absent):
            new, first, back = np.unique(word[absent], return_index=True, return_inverse=True)
            source = data.tobytes()
            found = [self.encode(source[a:b].decode()) for a, b in
                     zip(begin[absent[first]].tolist(), end[absent[first]].tolist())]
            lengths = np.array([len(ids) for ids in found])
            total = int(lengths.sum())
            if self.used + total > len(self.ids):
                self.forget()
                if total > len(self.ids):
                    self.ids = np.zeros(total, np.uint32)
                return self.by_words(texts)
            self.ids[self.used:self.used + total] = [i for ids in found for i in ids]
            starts = self.used + np.cumsum(lengths) - lengths
            self.used += total
            slots = (new >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
            self.keys[slots], self.place[slots], self.size[slots] = new, starts, lengths
            place[absent], size[absent] = starts[back], lengths[back]
        upto = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(place - upto[:-1], size) + np.arange(upto[-1])].astype("<u4")
        ends = upto[np.searchsorted(begin, cuts)]
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept for later tasks of the same Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class Packer:
    """Packs documents that arrive one by one, with a bounded number waiting.

    ``add`` and ``finish`` return finished pieces as tuples in the order of ``SCHEMA``.
    """

    def __init__(self, limits: Limits, first_sequence: int, waiting: int = 256):
        self.limits, self.sequence, self.most = limits, first_sequence, waiting
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.docs: list[tuple[int | None, bytes, int]] = []  # id, ids, first token that bears loss
        self.start = np.zeros(0, np.int64)  # of each document: tokens packed so far
        self.left = np.zeros((0, 3))  # of each document: tokens, segments, loss-bearing tokens still to pack

    def add(self, doc_id: int | None, ids: bytes, no_loss: int) -> list[tuple]:
        n = len(ids) // 4
        self.docs.append((doc_id, ids, no_loss))
        self.start = np.append(self.start, 0)
        self.left = np.vstack([self.left, [n, 1, max(0, n - no_loss)]])
        pieces = []
        while len(self.docs) > self.most or self.left[:, 0].sum() > self.most * self.limits.tokens:
            pieces += self._fill()
        return pieces

    def finish(self) -> list[tuple]:
        pieces = []
        while self.docs:
            pieces += self._fill()
        return pieces

    def _fill(self) -> list[tuple]:
        """Fill and close one sequence."""
        room, taken = self.capacity.copy(), []
        while room[0] > 0 and room[1] > 0:
            open_ = self.left[:, 0] > 0
            if not open_.any():
                break
            fits = open_ & (self.left <= room).all(axis=1)
            if fits.any():
                weight = self.left.sum(axis=0) / self.capacity ** 2
                i = int(np.argmax(np.where(fits, self.left @ (weight * room), -1.0)))
                length = int(self.left[i, 0])
            else:
                lengths = np.where(open_, self._longest(room), 0)
                i = int(np.argmax(lengths))
                length = int(lengths[i])
                if length == 0:
                    break
            room -= self._take(i, length)
            taken.append((i, length))
        total = sum(length for _, length in taken)
        surplus = 0 if total == self.limits.tokens else total - (1 << (total.bit_length() - 1))
        while surplus:
            i, length = taken.pop()
            back = min(surplus, length)
            self._take(i, -back)
            surplus -= back
            if length > back:
                taken.append((i, length - back))
        return self._close(taken)

    def _longest(self, room: np.ndarray) -> np.ndarray:
        """Of each document, the most tokens whose loss-bearing part also fits."""
        free = self.left[:, 0] - self.left[:, 2]
        return np.minimum(np.minimum(self.left[:, 0], room[0]),
                          np.where(self.left[:, 2] > room[2], free + room[2], self.left[:, 0]))

    def _take(self, i: int, length: int) -> np.ndarray:
        """Move ``length`` tokens of document ``i`` out of the waiting ones (back if negative)."""
        _, ids, no_loss = self.docs[i]
        before = self.left[i, 2]
        self.start[i] += length
        self.left[i, 0] -= length
        self.left[i, 2] = len(ids) // 4 - max(no_loss, self.start[i]) if len(ids) // 4 > no_loss else 0
        return np.array([length, 1, before - self.left[i, 2]])

    def _close(self, taken: list[tuple[int, int]]) -> list[tuple]:
        rows, offset, again = [], 0, dict.fromkeys((i for i, _ in taken), 0)
        for i, length in taken:
            again[i] += length
        for i, length in taken:
            doc_id, ids, no_loss = self.docs[i]
            start = int(self.start[i]) - again[i]
            again[i] -= length
            crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
            rows.append((doc_id, start, length, crc, len(ids) // 4,
                         length - min(length, max(0, no_loss - start)), self.sequence, offset))
            offset += length
        self.sequence += 1
        keep = np.flatnonzero(self.left[:, 0] > 0)
        if len(keep) < len(self.docs):
            self.docs = [self.docs[k] for k in keep]
            self.start, self.left = self.start[keep], self.left[keep]
        return rows


def pack_documents(documents: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 2,
                   text: str = "text", prompt: str | None = None, key: str = "doc_id") -> DataFrame:
    """Pack tokenised documents into sequences within ``limits``.

    One row per piece: ``doc_id, start`` (tokens of its document before it),
    ``length, ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens, loss_tokens, sequence_id, offset`` (its place in the
    sequence).  A document's ids are those of its prompt, if a ``prompt`` column
    is named, of its text, and ``end_id``; prompt tokens bear no loss.

    A null or empty text is a document of ``end_id`` alone; repeated rows are
    packed as often as they occur; a null key stays null; an empty table gives
    no rows; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    columns = [F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")]
    columns.append((F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        for rows, texts in text_batches(batches, "text"):
            pieces = []
            asked = encode(pc.fill_null(rows.column("prompt"), "").cast(pa.large_string()))
            for doc_id, question, body in zip(rows.column("doc_id").to_pylist(), asked, encode(texts)):
                pieces += packer.add(doc_id, question + body + end, len(question) // 4)
            yield _table(pieces)
        yield _table(packer.finish())

    return documents.select(*columns).mapInArrow(run, SCHEMA)


def _table(pieces: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    columns = zip(*pieces) if pieces else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
