"""Repair of conversations whose turns are lost, empty, repeated or out of turn.

A conversation to train on is empty, or has an optional system turn and then user and assistant turns
by turns.  The cheapest edits that give one are a shortest path: a node is a number of turns read and the
role written last, an edge keeps, deletes or re-roles the next turn or inserts an empty one.

Cost and edits are one integer.  Its high digits are the cost; below them each edit's letter has a digit
of fixed width at its position, and unused digits at the end are zero.  The least integer is
therefore the cheapest path, and among equally cheap ones the first in the alphabet.  Long conversations are
solved in blocks of turns, whose integers start with the order of the paths so far, so their length is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sample_catalog.session import ship_package

WHITE = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
KEEP, RE_ROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; a turn that stays though it is cut off adds the last

PLAN = "cost long, letters string, source array<int>, roles array<string>"
LETTERS = "DIKR"  # digits 1 to 4
DIGIT = 3  # bits
BLOCK = 64  # turns
WIDTH = 3 * BLOCK + 2  # letters of a block: two insertions before each turn and after the last
# Role that may follow each role written last; a system turn may also come first.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def _edit(path: tuple[int, int], letter: str, cost: int) -> tuple[int, int]:
    """A path (integer, letters so far) with one more edit."""
    value, position = path
    digit = LETTERS.index(letter) + 1
    return value + (cost << DIGIT * (WIDTH + 1)) + (digit << DIGIT * (WIDTH - 1 - position)), position + 1


def _relax(paths: dict[str, tuple[int, int]], role: str, path: tuple[int, int]) -> None:
    if role not in paths or path < paths[role]:
        paths[role] = path


def _inserted(paths: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """The paths, and those with one or two turns inserted after them."""
    paths = dict(paths)
    for _ in range(2):
        for last, path in list(paths.items()):
            _relax(paths, FOLLOWING[last], _edit(path, "I", INSERT))
    return paths


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits.

    ``turns`` has a character for each turn: ``s``, ``u``, ``a`` or ``-`` for its role, ``S``, ``U``, ``A`` or ``+``
    if it is cut off, and ``x`` if it has to go.
    """
    best, history = {"": (0, 0)}, []  # by role: cost, and order among the paths so far
    for start in range(0, max(1, len(turns)), BLOCK):
        paths = {role: ((cost << DIGIT | order) << DIGIT * WIDTH, 0) for role, (cost, order) in best.items()}
        for turn in turns[start:start + BLOCK]:
            before, paths = _inserted(paths), {}
            role, extra = turn.lower().replace("+", "-"), CUT_OFF * (turn in "SUA+")
            for last, path in before.items():
                _relax(paths, last, _edit(path, "D", DELETE))
                if turn != "x":
                    following = FOLLOWING[last]
                    _relax(paths, following, _edit(path, "R", RE_ROLE + extra))
                    if role == following or role == "s" and last == "":
                        _relax(paths, role, _edit(path, "K", KEEP + extra))
        if start + BLOCK >= len(turns):
            paths = {role: path for role, path in _inserted(paths).items() if role in ("", "a")}
        origin = {order: role for role, (_, order) in best.items()}
        ranked = sorted(paths, key=lambda role: paths[role][0] & ((1 << DIGIT * (WIDTH + 1)) - 1))
        history.append({role: (origin[value >> DIGIT * WIDTH & 7], _letters(value, count))
                        for role, (value, count) in paths.items()})
        best = {role: (paths[role][0] >> DIGIT * (WIDTH + 1), order) for order, role in enumerate(ranked)}
    role = min(best, key=best.get)
    cost, letters = best[role][0], []
    for block in reversed(history):
        role, part = block[role]
        letters.append(part)
    return cost, "".join(reversed(letters))


def _letters(value: int, count: int) -> str:
    return "".join(LETTERS[(value >> DIGIT * (WIDTH - 1 - i) & 7) - 1] for i in range(count))


def edited_turns(turns: str, letters: str) -> tuple[list[int | None], list[str | None]]:
    """Of each repaired turn: the turn it comes from (None if inserted) and its new role (None if kept)."""
    source, roles, at, last = [], [], 0, ""
    for letter in letters:
        if letter != "D":
            last = "s" if letter == "K" and last == "" and turns[at] in "sS" else FOLLOWING[last]
            source.append(None if letter == "I" else at)
            roles.append(None if letter == "K" else {"u": "user", "a": "assistant"}[last])
        at += letter != "I"
    return source, roles


@lru_cache(4096)
def _plan(turns: str) -> tuple[int, str, list[int | None], list[str | None]]:
    cost, letters = cheapest_edits(turns)
    return cost, letters, *edited_turns(turns, letters)


def _plans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for turns in batches:
        plans = [_plan(t) if len(t) <= 64 else _plan.__wrapped__(t) for t in turns]
        yield pd.DataFrame(plans, columns=["cost", "letters", "source", "roles"])


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults of each conversation and the cheapest repair.

    ``turns`` has the key, ``turn``, ``role`` and ``text``.  One row per conversation: the key; ``gaps`` (numbers missing
    between its first and last turn); turns that are ``blank``, else ``duplicate`` (role and text as an earlier
    one), else ``truncated`` (the text doesn't end a sentence); ``illegal`` (neighbours whose roles may not follow each
    other); ``cost`` and ``audit`` of the edits, a letter each: keep, re-role, delete, insert; ``repaired`` (role, text).

    Turns are read in order of ``turn``, null first, equal numbers by role and text.  A null role is unknown, a
    null text blank, a null key one conversation of its own; a repeated row is a duplicate; an empty table gives no rows; other
    columns are ignored.  A conversation is one training example, so its turns are held in one row.
    """
    ship_package(turns.sparkSession)
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    same = Window.partitionBy("key", "role", "text").orderBy("turn")
    fault = (F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~end.isin(*ENDINGS), "truncated").otherwise("none"))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    rows = (turns.select(F.col(f"`{key}`").alias("key"), F.col("turn").cast("long").alias("turn"), "role", "text")
            .repartition("key").withColumn("copy", F.row_number().over(same))
            .withColumn("fault", fault).withColumn("initial", initial)
            .groupBy("key").agg(F.sort_array(F.collect_list(
                F.struct("turn", "role", "text", "copy", "fault", "initial"))).alias("rows")))
    code = lambda r: (F.when(r["fault"].isin("blank", "duplicate"), "x")
                      .when(r["fault"] == "truncated", F.translate(r["initial"], "sua-", "SUA+")).otherwise(r["initial"]))
    numbers = F.array_compact(F.col("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    legal = F.regexp_count(F.array_join("rows.initial", ""), F.lit("(?=su|ua|au)"))
    count = lambda kind: F.size(F.filter("rows", lambda r: r["fault"] == kind)).cast("long").alias(kind)
    repaired = F.transform(F.arrays_zip("plan.source", "plan.roles"), lambda e: F.struct(
        F.coalesce(e["roles"], F.get("rows", e["source"])["role"]).alias("role"),
        F.coalesce(F.get("rows", e["source"])["text"], F.lit("")).alias("text")))
    return (rows.withColumn("plan", F.pandas_udf(_plans, PLAN)(F.array_join(F.transform("rows", code), "")))
            .select(F.col("key").alias(key), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                    count("blank"), count("duplicate"), count("truncated"),
                    (F.size("rows") - 1 - legal).cast("long").alias("illegal"),
                    "plan.cost", F.col("plan.letters").alias("audit"), repaired.alias("repaired")))
