"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from emporium.llm.conversations import Repair, conversation_report, repaired_turns, with_silent_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Cost and letters of the best edits of (initial, must_go, truncated), by trying all of them."""
    found = []
    gaps = [("",), ("I:u",), ("I:a",), ("I:u", "I:a"), ("I:a", "I:u")]
    choices = [gaps]
    for initial, must_go, truncated in turns:
        own = [(("D", "", 3),)]
        if not must_go:
            own += [(("K", initial, truncated),), (("R", "u", 2 + truncated),), (("R", "a", 2 + truncated),)]
        choices += [own, gaps]
    for way in product(*choices):
        letters, roles, cost = "", "", 0
        for step in way:
            for part in step:
                if isinstance(part, tuple):
                    letters, roles, cost = letters + part[0], roles + (part[1] if part[0] != "D" else ""), cost + part[2]
                elif part:
                    letters, roles, cost = letters + "I", roles + part[2], cost + 2
        if SOUND.fullmatch(roles):
            found.append((cost, letters))
    return min(found)


def repaired(turns):
    repair, letters, longest = Repair(), "", 0
    for initial, must_go, truncated in turns:
        letters += "".join(e.letter for e in repair.turn(initial, b"", must_go, bool(truncated)))
        longest = max(longest, *(edit.depth - repair.root.depth for _, edit in repair.best.values()))
    cost, rest = repair.end()
    return (cost, letters + "".join(e.letter for e in rest)), longest


def test_equals_the_best_of_all_edits():
    rng = random.Random(5)
    cases = [[(r, g, t)] for r in "sua " for g in (0, 1) for t in (0, 1)]
    cases += [[(rng.choice("suaua "), rng.random() < 0.2, int(rng.random() < 0.3)) for _ in range(n)] for n in [2] * 60 + [3] * 60 + [4] * 2]
    for turns in cases:
        assert repaired(turns)[0] == cheapest(turns), turns


def test_edits_are_decided_early():
    rng = random.Random(6)
    turns = [(rng.choice("uuaas"), rng.random() < 0.1, int(rng.random() < 0.3)) for _ in range(20_000)]
    (cost, letters), longest = repaired(turns)
    assert len(letters) >= len(turns) and cost > 0
    assert longest < 100


def test_report_and_turns(spark):
    # Made-up conversations: one with every fault, a sound one, and one without a number, role or text.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 1, "user", "Hello there"), (1, 4, "user", " \n"),
        (1, 5, "user", "And now?"), (2, 7, "user", "Why?"), (2, 8, "assistant", "Because."), (3, None, None, None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    report = {r.conv_id: r.asDict() for r in with_silent_conversations(conversation_report(turns), spark.range(5)).collect()}
    text = "system:Be kind.\nuser:Hello there\nassistant:And now?"
    assert report[1] == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 9, "audit": "KKDDR",
        "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }
    assert (report[2]["cost"], report[2]["audit"], report[2]["gaps"]) == (0, "KK", 0)
    assert (report[3]["cost"], report[3]["audit"], report[3]["blank"], report[3]["gaps"]) == (3, "D", 1, 0)
    assert report[0] == {**report[4], "conv_id": 0} and report[0]["audit"] == "" and report[0]["cost"] == 0
    found = repaired_turns(turns).where("conv_id = 1").orderBy("place").collect()
    assert "".join(r.edit for r in found) == "KKDDR"
    assert "\n".join(f"{r.role}:{r.text}" for r in found if r.edit != "D") == text


@pytest.mark.parametrize("repeats", [1, 3])
def test_odd_rows(spark, repeats):
    rows = [(None, 0, "user", "x"), (5, 0, "", "é."), (5, 1, "assistant", "y" * 300_000), (6, 0, "user", "a\x00b.")] * repeats
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS again", "2 AS place", "3 AS of")
    report = {r.conv_id: r for r in conversation_report(turns).collect()}
    assert set(report) == {None, 5, 6}
    assert report[5].duplicate == 2 * (repeats - 1) and report[6].cost == 2 + 3 * (repeats - 1)
    assert conversation_report(turns.limit(0)).collect() == [] == repaired_turns(turns.limit(0)).collect()
