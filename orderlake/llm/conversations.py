"""Bring conversations into the order system?, user, assistant, user, ... with the cheapest edits.

A turn may be kept, given another role or deleted, and empty turns may be inserted. A Viterbi
search follows the cheapest way to each state the repaired conversation can be in (named by the
role of its last turn). The ways form a tree of back pointers. Once all surviving ways share an
ancestor, the edits up to it are final: they are written and forgotten, so a task holds only the
turns whose edits are still open, never a conversation. Among equally cheap ways the one whose
edits, read as letters, come first in the alphabet wins; the survivors' ranks compare their whole
open part, because no way over some turns is the beginning of another over the same turns.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import map_batches

#: Costs of the edits; a kept or rerolled turn that breaks off costs TRUNCATED in addition.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The turn that comes next after each last role; "" stands for no turn yet.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A way that costs more than the cheapest plus this can't win any more: two inserted turns lead
#: from any state to any other, but for a system turn, which can be deleted instead of kept.
MARGIN = 2 * INSERT + DELETE

WHITE = " \t\n\x0b\x0c\r"
OUT_ROWS = 5_000
EDITS = "conv_id long, place long, edit string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """A turn of a conversation; ``fault`` is blank, duplicate, truncated or empty."""

    turn: int | None
    role: str
    text: str
    fault: str


class Edit(NamedTuple):
    """Keep, Rerole, Delete or Insert (K, R, D, I), its cost and the turn it leaves."""

    kind: str
    cost: int
    role: str | None = None
    text: str | None = None


class Node:
    """One turn's edits on a way: deletions that all ways share, then ``label``."""

    __slots__ = ("parent", "deletions", "label", "children")

    def __init__(self, parent: Node | None, deletions: int = 0, label: str = ""):
        self.parent, self.deletions, self.label = parent, deletions, label
        self.children: list[Node] = []


@lru_cache(maxsize=None)
def steps(initial: str, truncated: bool) -> list[tuple[str, list[tuple[str, int, str]]]]:
    """For each next state the ways there over one turn: (state, cost, edits).

    Turns are inserted before a turn that stays; before a deleted one they would come later in
    the alphabet than after it.
    """
    found: dict[tuple[str, str], tuple[int, str]] = {}
    extra = TRUNCATED if truncated else 0
    for state in NEXT:
        options = [(state, DELETE, "D")]
        last = state
        for inserted in range(3):
            cost, label = inserted * INSERT + extra, "I" * inserted
            if initial == NEXT[last] or (initial == "s" and last == ""):
                options.append((initial, cost, label + "K"))
            options.append((NEXT[last], cost + REROLE, label + "R"))
            last = NEXT[last]
        for after, cost, label in options:
            found[state, after] = min(found.get((state, after), (cost, label)), (cost, label))
    return [(after, [(state, *best) for (state, end), best in found.items() if end == after])
            for after in NEXT]


class Survivors:
    """The cheapest way to each state, as the tips of a tree of back pointers."""

    def __init__(self) -> None:
        self.root = Node(None)
        self.tips = {"": self.root}
        self.costs, self.ranks = {"": 0}, {"": 0}
        self.deletions = 0

    def advance(self, initial: str, truncated: bool) -> Iterator[tuple[int, str]]:
        """Take in a turn and give the edits that are now final, as (deletions, edits)."""
        best = {}
        for after, ways in steps(initial, truncated):
            reached = [(self.costs[state] + cost, self.ranks[state], label, state)
                       for state, cost, label in ways if state in self.tips]
            if reached:
                best[after] = min(reached)
        limit = min(best.values())[0] + MARGIN
        best = {after: way for after, way in best.items() if way[0] <= limit}
        before, self.tips = self.tips, {}
        for after, (_, _, label, state) in best.items():
            node = Node(before[state], self.deletions, label)
            node.parent.children.append(node)
            self.tips[after] = node
        lowest = min(way[0] for way in best.values())
        self.costs = {after: way[0] - lowest for after, way in best.items()}
        order = sorted(best, key=lambda after: best[after][1:3])
        self.ranks = {after: k for k, after in enumerate(order)}
        self.deletions = 0
        for node in before.values():
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.deletions, self.root.label

    def finish(self) -> list[tuple[int, str]]:
        """The edits still open, of the cheapest way that ends well."""
        tails = {"": "", "s": "II", "u": "I", "a": ""}
        state = min(self.tips, key=lambda s: (self.costs[s] + INSERT * len(tails[s]), self.ranks[s]))
        parts, node = [(self.deletions, tails[state])], self.tips[state]
        while node.parent:
            parts.append((node.deletions, node.label))
            node = node.parent
        return parts[::-1]


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits of one conversation, in order, each as soon as it is certain."""
    survivors, held, last = Survivors(), deque(), ""

    def settle(deletions: int, label: str) -> Iterator[Edit]:
        nonlocal last
        for _ in range(deletions):
            yield Edit("D", DELETE)
        for kind in label:
            turn = held.popleft() if kind != "I" else None
            if kind == "D":
                yield Edit("D", DELETE)
                continue
            last = turn.role[0] if kind == "K" else NEXT[last]
            cost = {"K": 0, "R": REROLE, "I": INSERT}[kind]
            if turn and turn.fault == "truncated":
                cost += TRUNCATED
            yield Edit(kind, cost, turn.role if kind == "K" else ROLES[last], turn.text if turn else "")

    for turn in turns:
        if turn.fault in ("blank", "duplicate"):
            survivors.deletions += 1
            continue
        held.append(turn)
        for part in survivors.advance(turn.role[:1], turn.fault == "truncated"):
            yield from settle(*part)
    for part in survivors.finish():
        yield from settle(*part)


class Faults:
    """Counts what is wrong with a conversation while its turns pass by."""

    def __init__(self) -> None:
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.numbers = 0

    def watch(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        before = None
        for turn in turns:
            if turn.fault:
                self.count[turn.fault] += 1
            initial = turn.role[:1]
            if before is not None and before + initial not in ("su", "ua", "au"):
                self.count["illegal"] += 1
            before = initial
            if turn.turn is not None and turn.turn != self.last:
                self.first = turn.turn if self.first is None else self.first
                self.last = turn.turn
                self.numbers += 1
            yield turn

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with their fault, each conversation's in one task and in order.

    A null role or text is an empty one. Turns of equal number are ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, held in groupby(rows, key=itemgetter(0)):
        yield conv_id, (Turn(*row[1:]) for row in held)


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for row in rows:
        held.append(row)
        if len(held) == OUT_ROWS:
            yield batch()
            held = []
    yield batch()


def _columns(schema: str) -> tuple[list[str], list[pa.DataType]]:
    fields = [field.split() for field in schema.split(", ")]
    return [f[0] for f in fields], [pa.int64() if f[1] == "long" else pa.string() for f in fields]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per edit: ``place`` numbers them from 0 within the conversation, ``edit`` is K (keep),
    R (new role), D (delete) or I (insert), and ``role`` and ``text`` are those of the repaired
    turn, null if it is deleted. Blank turns and repetitions of an earlier one always go. Rows
    without conv_id are one conversation; other columns are ignored.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((conv_id, place, e.kind, e.role, e.text) for conv_id, held in _conversations(batches)
                 for place, e in enumerate(cheapest_edits(held)))
        return _batches(edits, *_columns(EDITS))

    return map_batches(in_order(turns), repair, EDITS)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs and a digest of the result.

    Takes the same rows as ``repair_conversations``. ``gaps`` counts the numbers missing between
    the first and the last turn, ``illegal`` the neighbours whose roles may not follow each other,
    ``audit`` has one letter per edit, and the digest covers the lines ``role:text``. A digest reads
    its conversation from beginning to end, so a conversation's turns pass through one task,
    a batch at a time.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, held in _conversations(batches):
                faults, digest, audit, cost, stay = Faults(), hashlib.sha256(), bytearray(), 0, 0
                for edit in cheapest_edits(faults.watch(held)):
                    audit += edit.kind.encode()
                    cost += edit.cost
                    if edit.role is not None:
                        line = f"{edit.role}:{edit.text}"
                        digest.update((f"\n{line}" if stay else line).encode("utf-8", "replace"))
                        stay += 1
                yield (conv_id, faults.gaps(), *faults.count.values(), cost, audit.decode(), digest.hexdigest())
        return _batches(rows(), *_columns(REPORT))

    return map_batches(in_order(turns), report, REPORT)
