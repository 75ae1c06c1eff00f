"""Writers: record snapshots, catalog tables and upload CSV files.

A snapshot is a folder ``<base>/snapshot=<name>`` written once by Spark's
file commit protocol (files appear only when the job commits).  A new
snapshot never replaces the one it was computed from: writing into an
existing snapshot, or into the folder a job reads, is refused.  Names sort by
time, so the latest committed snapshot is the greatest name with a success
marker.  A rerun under the same name returns the committed snapshot; if an
earlier attempt was stopped, it writes its rows beside it, under the name
with a number, and leaves the unfinished folder alone.

Jobs that build a snapshot on the latest one first claim the place after it, in
a small file that only one run can create.  Two runs can therefore never start
from the same snapshot, so neither loses the other's changes.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def snapshot_name(now: dt.datetime | None = None) -> str:
    """A new snapshot name: UTC time to the microsecond plus a random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _plain(path: str) -> str:
    """A path as text to compare: no scheme ``file:``, no trailing slash, ``s3a`` as ``s3``."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return re.sub("^s3[an]://", "s3://", path).rstrip("/")


def file_system(path: str):
    """Arrow file system of a path and the path within it."""
    import pyarrow.fs as pafs

    path = _plain(path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _exists(path: str) -> tuple[bool, bool]:
    """(folder exists, folder holds a success marker)."""
    import pyarrow.fs as pafs

    fs, p = file_system(path)
    folder = fs.get_file_info(p).type == pafs.FileType.Directory
    marker = folder and fs.get_file_info(p.rstrip("/") + "/_SUCCESS").type == pafs.FileType.File
    return folder, marker


def find_snapshot(base: str, name: str) -> tuple[str, bool]:
    """(path, True) of the committed attempt of a snapshot, or (path, False) of the next one to write."""
    first = path = f"{base.rstrip('/')}/snapshot={name}"
    attempt = 0
    while True:
        folder, committed = _exists(path)
        if committed or not folder:
            return path, committed
        attempt += 1
        path = f"{first}.{attempt:04d}"


def write_snapshot(df: DataFrame, base: str, name: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot under ``base`` and return its path.

    With an explicit ``name`` a rerun after success returns the committed snapshot
    unchanged, and a rerun after a stop writes a new attempt.  Refuses to write
    into a folder that ``df`` reads from.
    """
    path, committed = find_snapshot(base, name or snapshot_name())
    if committed:
        return path
    target = _plain(path) + "/"
    inputs = [_plain(p) for p in df.inputFiles()]
    if any(p.startswith(target) or target.startswith(p.rsplit("/", 1)[0] + "/") for p in inputs):
        raise ValueError(f"refusing to write {path}, which the job reads")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _claim_path(base: str, latest: str | None) -> str:
    """The file that names the run which builds on snapshot ``latest``."""
    return f"{base.rstrip('/')}/_next/{latest.rstrip('/').rsplit('/', 1)[-1] if latest else 'first'}"


def _claimed_by(base: str, latest: str | None) -> str | None:
    """Name of the snapshot that has the place after ``latest``, or None."""
    import pyarrow.fs as pafs

    fs, path = file_system(_claim_path(base, latest))
    if fs.get_file_info(path).type != pafs.FileType.File:
        return None
    with fs.open_input_stream(path) as file:
        return file.read().decode()


def claim_next(spark: SparkSession, base: str, name: str) -> str | None:
    """Reserve the place after the latest snapshot under ``base`` for ``name``; returns the latest one's path.

    Raises ``RuntimeError`` if another run holds the place: it is still running, or it
    was stopped and has to be run again under its name first.  A rerun under the
    same name keeps its claim.  A name that is already written is a ``ValueError``.
    """
    if find_snapshot(base, name)[1]:
        raise ValueError(f"snapshot {name!r} of {base} is already written; choose another name")
    latest = latest_snapshot(base)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_claim_path(base, latest))
    try:
        file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        file.write(name.encode())
        file.close()
    except Py4JJavaError:
        holder = _claimed_by(base, latest)
        if holder is None:
            raise
        if holder != name:
            raise RuntimeError(f"run {holder!r} is building on {latest or 'the first records'}; wait for it, or run it "
                               f"again under that name if it was stopped") from None
    return latest


def latest_snapshot(base: str) -> str | None:
    """Path of the latest committed snapshot under ``base``, or None.

    It is the one with the greatest name, or the last of those built on it.
    """
    import pyarrow.fs as pafs

    fs, root = file_system(base)
    if fs.get_file_info(root).type != pafs.FileType.Directory:
        return None
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(root))
                   if i.type == pafs.FileType.Directory and i.base_name.startswith("snapshot="))
    for name in reversed(names):
        path = f"{base.rstrip('/')}/{name}"
        if _exists(path)[1]:
            while follower := _claimed_by(base, path):
                following, committed = find_snapshot(base, follower)
                if not committed:
                    break
                path = following
            return path
    return None


def committed_snapshots(base: str) -> list[str]:
    """Paths of all committed snapshots under ``base``, by name."""
    import pyarrow.fs as pafs

    fs, root = file_system(base)
    if fs.get_file_info(root).type != pafs.FileType.Directory:
        return []
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(root)) if i.base_name.startswith("snapshot="))
    paths = [f"{base.rstrip('/')}/{name}" for name in names]
    return [path for path in paths if _exists(path)[1]]


def write_upload_csv(df: DataFrame, path: str) -> str:
    """Write an upload-ready frame as CSV part files with a header, for import.

    Text is written exactly: no trimming, doubled quotes inside quoted
    fields, empty text as an empty field.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))
    return path
