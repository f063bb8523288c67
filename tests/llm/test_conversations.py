"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from orderlake.llm import conversations
from orderlake.llm.conversations import Turn, cheapest_edits

LEGAL = re.compile("(s?(ua)+)?")


def best_audit(turns: list[Turn]) -> tuple[int, str]:
    """Try all edits, with up to two inserted turns before each turn and at the end."""
    options = []
    for t in turns:
        if t.fault in ("blank", "duplicate"):
            options.append([(4, "D", "")])
            continue
        extra = 3 if t.fault == "truncated" else 0
        options.append([(extra, "K", t.role[:1] or "?"), (4, "D", ""), (3 + extra, "R", "u"), (3 + extra, "R", "a")])
    inserts = [[(3 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]]
    every = [part for o in options for part in (inserts[0], o)] + inserts
    return min((sum(e[0] for e in way), "".join(e[1] for e in way)) for way in itertools.product(*every)
               if LEGAL.fullmatch("".join(e[2] for e in way)))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(5)
    for k in range(250):
        turns = [Turn(i, rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}",
                      rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for i in range(k % 4)]
        edits = list(cheapest_edits(turns))
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == best_audit(turns), turns
        assert LEGAL.fullmatch("".join(e.role[0] for e in edits if e.role))


def plain_audit(turns: list[Turn]) -> tuple[int, str]:
    """Dynamic programming that carries whole audits along."""
    ways = {"": (0, "")}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                new = (cost + 3, audit + "I")
                ways[follow[state]] = min(ways.get(follow[state], new), new)
        return ways

    for t in turns:
        after: dict = {}
        extra = 3 if t.fault == "truncated" else 0
        forced = t.fault in ("blank", "duplicate")
        for state, (cost, audit) in (ways if forced else with_inserts(dict(ways))).items():
            moves = [] if forced else [(follow[state], 3 + extra, "R")]
            moves += [(state, 4, "D")]
            if not forced and (t.role[:1] == follow[state] or (t.role[:1] == "s" and state == "")):
                moves.append((t.role[:1], extra, "K"))
            for end, more, kind in moves:
                new = (cost + more, audit + kind)
                after[end] = min(after.get(end, new), new)
        ways = after
    ways = with_inserts(ways)
    return min(way for state, way in ways.items() if state in ("", "a"))


@pytest.mark.parametrize("weights", [(1, 1, 1), (9, 1, 0), (1, 0, 0), (5, 5, 0)])
def test_long_conversations(weights):
    rng = random.Random(sum(weights))
    turns = [Turn(i, rng.choices(["user", "assistant", "system"], weights)[0], "t",
                  rng.choice(["", "", "", "", "truncated", "blank"])) for i in range(3000)]
    edits = list(cheapest_edits(turns))
    assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == plain_audit(turns)


def test_edits_come_while_the_conversation_goes_on():
    read = 0

    def endless():
        nonlocal read
        for read in range(10**9):
            yield Turn(read, ("user", "assistant")[read % 2], "t", "blank" if read % 7 == 6 else "")

    edits = cheapest_edits(endless())
    for _ in range(5000):
        next(edits)
    assert read < 5100


# Made-up chats with the faults that the operator mends.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
    (1, 5, "user", "And then"), (1, 6, "assistant", " \n"),
    (2, None, "user", "One."), (2, None, None, "Two."), (2, 7, "assistant", None),
    (1 << 60, 1, "assistant", "Late."), ((1 << 60) + 1, 3, "user", "Very long. " * 50_000),
    (None, 1, "user", "No number."), (None, 2, "assistant", "None.\x00"),
]


def test_report_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*r, "x", "y", "z") for r in CHATS],
                                 "conv_id long, turn long, role string, text string, fault string, copy string, place string")
    report = {r["conv_id"]: r for r in conversations.repair_report(rows).collect()}
    assert set(report) == {r[0] for r in CHATS}
    one = report[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 1, 1, 1, 1)
    assert one["audit"] == "KKKDDD" and one["cost"] == 12
    assert one["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest()
    assert report[2]["audit"] == "RRD"  # of equal number, the turn without role comes first
    assert report[None]["audit"] == "KK" and report[1 << 60]["audit"] == "IK"
    edits: dict = {}
    for r in conversations.repair_conversations(rows).orderBy("place").collect():
        edits.setdefault(r["conv_id"], []).append(r)
    for conv_id, held in edits.items():
        assert "".join(r["edit"] for r in held) == report[conv_id]["audit"]
        text = "\n".join(f"{r['role']}:{r['text']}" for r in held if r["role"])
        assert hashlib.sha256(text.encode()).hexdigest() == report[conv_id]["repaired_sha256"]


def test_no_turns(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(rows).count() == 0 == conversations.repair_conversations(rows).count()
