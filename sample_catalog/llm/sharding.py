"""Shards of nearly equal size, cut by a histogram sort.

Every row gets a place in one order of all rows, in which equal texts lie side by side.
Where to cut that order is found without sorting: each round lays a grid of candidate
boundaries over the stretches that still hold a cut, counts the exact bytes between
them across all partitions, and keeps the boundaries that meet the tolerance.  The others
go into the next round with a finer grid.  Only then do the rows move, once, to their shard.

The places and sizes are a table of two numbers a row, so a round reads little, and a grid has the
same number of cells however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sample_catalog.llm.batches import written

# A place has 63 bits: the upper ones from the text, the lower ones from the whole row.
ROW_BITS = 23
CELL_BITS = 10
TASK_BYTES = 256 << 20


def place_of(documents: DataFrame, text: str) -> Column:
    """Place of a row: equal texts are neighbours, and only rows equal in all columns share a place."""
    low = (1 << ROW_BITS) - 1
    upper = F.shiftrightunsigned(F.xxhash64(F.col(f"`{text}`")), 1).bitwiseAND(~low)
    return upper.bitwiseOR(F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in documents.columns]).bitwiseAND(low))


def find_cuts(places: DataFrame, shards: int, tolerance: float) -> list[int]:
    """First places of all shards but the first, for rows ``place, size``.

    The bytes before a cut differ from an even share by at most ``tolerance`` of a shard, or by half a
    row (or set of fully equal rows) where that is larger.
    """
    total = places.agg(F.sum("size")).collect()[0][0] or 0
    allowed = tolerance * total / shards
    cuts: dict[int, int] = {}
    # stretches of the order that hold wanted cuts: (first place, last place, bytes before) -> cuts
    wanted = {(0, (1 << 63) - 1, 0): list(range(1, shards))}
    while wanted:
        stretches, cell = list(wanted), F.lit(None)
        for i, (first, last, _) in enumerate(stretches):
            step = max(0, (last - first).bit_length() - CELL_BITS)
            inside = F.struct(F.lit(i).alias("stretch"), F.shiftright(F.col("place") - first, step).alias("cell"))
            cell = F.when(F.col("place").between(first, last), inside).otherwise(cell)
        counted = (places.select(cell.alias("at"), "place", "size").filter("at IS NOT NULL").groupBy("at")
                   .agg(F.sum("size").alias("bytes"), F.min("place").alias("first"), F.max("place").alias("last"))
                   .orderBy("at").collect())
        finer: dict[tuple[int, int, int], list[int]] = {}
        for i, stretch in enumerate(stretches):
            cells, before = [row for row in counted if row["at"]["stretch"] == i], stretch[2]
            waiting = list(wanted[stretch])
            for row in cells:
                after = before + row["bytes"]
                while waiting and (waiting[0] * total <= after * shards or row is cells[-1]):
                    cut = waiting.pop(0)
                    short, over = cut * total / shards - before, after - cut * total / shards
                    if min(short, over) <= allowed or row["first"] == row["last"]:
                        cuts[cut] = row["first"] if short <= over else row["last"] + 1
                    else:
                        finer.setdefault((row["first"], row["last"], before), []).append(cut)
                before = after
            cuts.update(dict.fromkeys(waiting, 0))  # no rows at all
        wanted = finer
    return [cuts[i] for i in range(1, shards)]


def _shard(cuts: list[int], low: int, high: int) -> Column:
    """Number of cuts at or before a row's place, by halving."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(F.col("place") < cuts[middle], _shard(cuts, low, middle)).otherwise(_shard(cuts, middle + 1, high))


def shard_by_size(documents: DataFrame, size: Column, shards: int, text: str = "text",
                  tolerance: float = 0.001) -> DataFrame:
    """Every row with its ``size``, ``shard`` (from 0) and ``slot`` (its number in the shard, without gaps).

    Shards have nearly equal total size (see ``find_cuts``); equal texts share a shard unless a cut has to
    part them.  The shards are written to the shared work folder, in files of one shard each, and
    the result reads them.  A null size counts as 0; null texts are equal texts; rows equal in all columns stay
    in one shard; with fewer rows than shards some are empty; columns named like the three new ones are replaced.
    """
    new = ("size", "shard", "slot")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in new]
    placed = documents.select(F.struct(*kept).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                              place_of(documents, text).alias("place"))
    places = written(placed.select("place", "size"), "shard-places")
    cuts = find_cuts(places, shards, tolerance)
    total = places.agg(F.sum("size")).collect()[0][0] or 0
    tasks = total // shards // TASK_BYTES + 1  # of each shard
    shard = _shard(cuts, 0, shards - 1)
    moved = (placed.withColumn("shard", shard)
             .repartitionById(shards * tasks, (F.col("shard") * tasks + F.col("place") % tasks).cast("int")))
    stored = written(moved.drop("place"), "shards").select("*", "_metadata.file_name", "_metadata.row_index")
    files = stored.groupBy("shard", "file_name").agg(F.count("*").alias("rows"), F.min("row_index").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(files.select("shard", "file_name", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
                                  .alias("start")), "shard-files")  # a row per file, so it is small enough to broadcast
    return (stored.join(starts, ["shard", "file_name"])
            .select("row.*", "size", "shard", (F.col("row_index") + F.col("start")).alias("slot")))
