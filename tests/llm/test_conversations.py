"""Repair of conversations against plain search; all turns are made up for the test."""

import itertools
import re

import numpy as np
import pytest

from sample_catalog.llm.conversations import cheapest_edits, edited_turns, repair_conversations

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def apply(turns, letters):
    """Cost of the edits and the roles they give, or None if they don't fit the turns."""
    at, cost, found = 0, 0, [""]
    for letter in letters:
        cost += COSTS[letter]
        if letter != "I":
            if at == len(turns) or turns[at] == "x" and letter != "D":
                return None
            cost += letter != "D" and turns[at] in "SUA+"
            if letter == "K":
                found = [roles + turns[at].lower() for roles in found]
        if letter in "IR":
            found = [roles + new for roles in found for new in "ua"]
        at += letter != "I"
    good = [roles for roles in found if re.fullmatch("(s?(ua)+)?", roles)]
    return (cost, letters, good[0]) if at == len(turns) and good else None


def test_edits_are_the_cheapest_and_first_of_all_strings():
    for n in range(4):
        every = ["".join(s) for k in range(n, n + 4) for s in itertools.product("DIKR", repeat=k)
                 if k - s.count("I") == n]
        for turns in map("".join, itertools.product("sua-xUA", repeat=n)):
            want = min(filter(None, (apply(turns, letters) for letters in every)))
            cost, letters = cheapest_edits(turns)
            assert (cost, letters) == want[:2]
            source, roles = edited_turns(turns, letters)
            assert "".join(r[0] if r else turns[i].lower() for i, r in zip(source, roles)) == want[2]


def with_strings(turns):
    """The same by comparing (cost, letters) of whole paths."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(2):
            for last, (cost, letters) in list(best.items()):
                new = cost + 2, letters + "I"
                best[following[last]] = min(new, best.get(following[last], new))
        if turn is None:
            return min(path for last, path in best.items() if last in ("", "a"))
        after = {}
        for last, (cost, letters) in best.items():
            extra = turn in "SUA+"
            steps = [(last, cost + 3, "D")]
            if turn != "x":
                steps.append((following[last], cost + 2 + extra, "R"))
                if turn.lower() == following[last] or turn in "sS" and last == "":
                    steps.append((turn.lower(), cost + extra, "K"))
            for role, total, letter in steps:
                after[role] = min((total, letters + letter), after.get(role, (total, letters + letter)))
        best = after


@pytest.mark.parametrize("length", [1, 63, 64, 65, 128, 500])
def test_long_conversations_are_solved_in_blocks(length):
    random = np.random.default_rng(length)
    for kinds in ("ua", "sua-xSUA+", "uuuuax"):
        for _ in range(10):
            turns = "".join(random.choice(list(kinds), length))
            assert cheapest_edits(turns) == with_strings(turns)


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Where is the mill?"), (1, 2, "assistant", "By the river. \n"),
        (2, 0, "user", "Is it open?"), (2, 3, "user", "Is it open?"), (2, 4, "assistant", "It is open until"),
        (3, 1, None, "Who?"), (3, None, "user", None), (3, 2, "assistant", " \t"),
        (None, 1, "assistant", "It was shut."), (4, None, "robot", ""),
    ]
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    found = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],) for r in repair_conversations(table).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [tuple(r[2:]) for r in rows[:3]]),
        2: (2, 0, 1, 1, 1, 4, "KDK", [("user", "Is it open?"), ("assistant", "It is open until")]),
        3: (0, 2, 0, 0, 2, 9, "DDD", []),
        None: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "It was shut.")]),
        4: (0, 1, 0, 0, 0, 3, "D", []),
    }
    assert repair_conversations(table.limit(0)).collect() == []
