"""Web pages in WARC archives of seekable Zstandard bundles.

Records are grouped into frames of about one megabyte that decompress on their
own.  Each archive ends with a seek table (a skippable frame holding the
compressed and plain size of every frame, as the Zstandard seekable format lays
it out), so any reader can jump to a frame, and ordinary tools still see one
valid stream.  The index maps each record to its archive, frame and offset in
the frame.  A payload that occurs more than once is stored once; the other
records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import text_batches, written
from sample_catalog.session import fresh_path, ship_package
from sample_catalog.sources.snapshots import file_system

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 28
FRAMES_PER_TASK = 16
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX_SCHEMA = "page_id long, archive string, frame long, frame_start long, frame_bytes long, record_offset long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit if it refers to another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes, start: int = 0) -> Iterator[tuple]:
    """The records from ``start`` to the end of a frame, as tuples in the order of ``RECORD_SCHEMA``."""
    number = lambda uri: None if uri is None or uri == "<urn:page:None>" else int(uri[10:-1])
    while start < len(data):
        block = data.index(b"\r\n\r\n", start) + 4
        fields = dict(line.split(": ", 1) for line in data[start:block - 4].decode().split("\r\n")[1:])
        end = block + int(fields["Content-Length"])
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[data.index(b"\r\n\r\n", block) + 4:end] if kind == "response" else None
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        yield (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
               number(fields.get("WARC-Refers-To")), int(fields["X-Payload-Length"]), digest, payload)
        start = end + 4


class BundleWriter:
    """One archive: compresses records into frames and ends with the seek table."""

    def __init__(self, stream, level: int = 3):
        import zstandard

        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.stream, self.position = stream, 0
        self.frames: list[tuple[int, int]] = []
        self.buffer, self.waiting = bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Add a record; returns index entries of the frame that it completes, if any."""
        self.waiting.append((page_id, len(self.buffer)))
        self.buffer += record
        return self.flush() if len(self.buffer) >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Write the open frame; (page, frame, its position, its size, offset in it) of each record."""
        if not self.waiting:
            return []
        frame = self.compress(bytes(self.buffer))
        self.stream.write(frame)
        entries = [(page, len(self.frames), self.position, len(frame), at) for page, at in self.waiting]
        self.frames.append((len(frame), len(self.buffer)))
        self.position += len(frame)
        self.buffer, self.waiting = bytearray(), []
        return entries

    def close(self) -> list[tuple]:
        entries = self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()
        return entries


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """(position, compressed size) of every frame, from the last bytes of an archive."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable archive")
    frames, position = [], 0
    for size, _ in struct.iter_unpack("<II", data[len(data) - 9 - 8 * count:-9]):
        frames.append((position, size))
        position += size
    return frames


def with_originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the greatest page id among pages of equal payload, null on that page itself."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).alias("html"))
    digest = F.sha2("html", 256)
    originals = rows.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("original"))
    revisits = (F.octet_length("html") >= min_revisit_bytes) & (F.col("page_id") < F.col("original"))
    return (rows.withColumn("digest", digest).join(originals, "digest")
            .select("page_id", "url", "html", F.when(revisits, F.col("original")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) into archives in ``folder``.

    Returns the index, kept as a table: one row per record with its archive,
    frame and offset.  The folder may be on any storage that Arrow's file systems
    reach.  Every attempt of a task writes its own files and the index names only
    those of attempts that succeeded.

    A null html is an empty payload.  Pages with a null id are always responses.
    Repeated rows each get a record.  An empty table gives an empty index.
    """
    ship_package(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        task = TaskContext.get()
        writer, archive, number = None, "", 0
        for rows, texts in text_batches(batches, "html"):
            entries = []
            for page_id, url, refers_to, html in zip(*(rows.column(c).to_pylist() for c in
                                                       ("page_id", "url", "refers_to")), texts.to_pylist()):
                if writer is None:
                    archive = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number}.warc.zst"
                    writer, number = BundleWriter(store.open_output_stream(f"{base}/{archive}", compression=None)), number + 1
                entries += writer.add(page_id, record_bytes(page_id, url, html.encode(), refers_to, stamp))
                if writer.position >= ARCHIVE_BYTES:
                    entries += writer.close()
                    writer = None
                    yield _index(archive, entries)
                    entries = []
            yield _index(archive, entries)
        if writer is not None:
            yield _index(archive, writer.close())

    store, base = file_system(folder)
    store.create_dir(base, recursive=True)
    return written(with_originals(pages, min_revisit_bytes).mapInArrow(run, INDEX_SCHEMA), "archive-index")


def _index(archive: str, entries: list[tuple]) -> pa.RecordBatch:
    page, frame, start, size, at = zip(*entries) if entries else [[]] * 5
    whole = pa.int64()
    return pa.RecordBatch.from_arrays(
        [pa.array(page, whole), pa.array([archive] * len(entries), pa.string()), pa.array(frame, whole),
         pa.array(start, whole), pa.array(size, whole), pa.array(at, whole)],
        names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of the frames that ``index`` names.

    One row per record: ``page_id, url, record_type`` (response or revisit),
    ``refers_to, payload_bytes, payload_digest`` (base32 SHA-1; both of the whole
    payload, for revisits too) and ``payload`` (null for revisits, or for all if
    ``payloads`` is off).  A payload that does not match its digest is an error.
    """
    ship_package(index.sparkSession)
    frames = index.groupBy("archive", "frame").agg(F.min("frame_start").alias("start"),
                                                   F.min("frame_bytes").alias("size"))
    # the list of frames is short, but each stands for many records
    frames = frames.repartition(index.select("archive", "frame").distinct().count() // FRAMES_PER_TASK + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        store, base = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['archive']}") as file:
                    data = file.read_at(row["size"], row["start"])
                records = list(parse_records(zstandard.ZstdDecompressor().decompress(data)))
                columns = list(zip(*records))
                if not payloads:
                    columns[-1] = [None] * len(records)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return frames.mapInArrow(run, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to new archives in the shared work folder and return what reading them back gives."""
    folder = fresh_path(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder, min_revisit_bytes), folder, payloads=False)
