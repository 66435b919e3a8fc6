"""Repair conversations with the cheapest edits.

A good conversation has an optional system turn, then user and assistant in
turn.  Each turn is kept, given another role or deleted, and empty turns may be
inserted.  The cheapest edits are a shortest path: its nodes are the turns read so
far and the role written last.  A path's weight is one integer: its cost in the
high digits, and below it the letters of its edits as digits, from the left, with
zeros at the end.  So the smallest integer is the cheapest path and, among equally
cheap ones, the one whose letters come first in the alphabet.

Conversations pass through a task turn by turn.  Edits that all remaining paths
agree on are written at once, so a long conversation isn't held in memory.

Null roles and texts count as one space.  Turns without a number come first; turns
with the same number are taken by role, then by text.  Repeated rows are duplicates
of the first.  Rows without ``conv_id`` form one conversation.  Without rows there
are no conversations.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wellcast.llm.tables import shuffle_partitions

#: The letter of each edit by its digit: delete, insert, keep, give another role.  Digits are octal, and 0 is the end.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

#: Initials of the roles that may follow each role; the last one is that of inserted and changed turns.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\v\f\r"
#: After so many turns, edits that all paths share are written.
SETTLED_EVERY = 32

EDIT_COLUMNS = {
    "conv_id": pa.int64(), "edit": pa.string(), "cost": pa.int64(), "turn": pa.int64(), "old_role": pa.string(), "fault": pa.string(),
    "role": pa.string(), "text": pa.string()}
REPORT_COLUMNS = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
ROWS = 2000


class Repair:
    """The edits of one conversation.  ``paths`` has the best path to each role written last: its weight and number of edits."""

    def __init__(self) -> None:
        self.paths = {"": (0, 0)}
        self.width = 3 * SETTLED_EVERY + 2
        self.waiting: deque[tuple] = deque()
        self.since = 0
        self.last = ""

    def offer(self, paths: dict, to: str, path: tuple[int, int], edit: int, extra: int = 0) -> None:
        weight, length = path
        weight += (COSTS[edit] + extra << 3 * self.width) + (edit << 3 * (self.width - 1 - length))
        if to not in paths or weight < paths[to][0]:
            paths[to] = weight, length + 1

    def insert(self) -> None:
        for role in MAY_FOLLOW:
            if role in self.paths:
                self.offer(self.paths, MAY_FOLLOW[role][-1], self.paths[role], INSERT)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take one more turn; return edits that are certain by now."""
        self.waiting.append((turn, role, text, fault))
        self.insert()
        found: dict[str, tuple[int, int]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for last, path in self.paths.items():
            self.offer(found, last, path, DELETE)
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in MAY_FOLLOW[last]:
                    self.offer(found, role[:1], path, KEEP, extra)
                self.offer(found, MAY_FOLLOW[last][-1], path, REROLE, extra)
        self.paths = found
        self.since += 1
        return self.settle() if self.since == SETTLED_EVERY else iter(())

    def finish(self) -> Iterator[tuple]:
        self.insert()
        best = min((role for role in ENDS if role in self.paths), key=lambda role: self.paths[role][0])
        self.paths = {best: self.paths[best]}
        return self.settle()

    def settle(self) -> Iterator[tuple]:
        """Take the edits that all paths begin with off them; costs are counted from the cheapest path on."""
        costs = {role: weight >> 3 * self.width for role, (weight, _) in self.paths.items()}
        edits = {role: f"{weight & (1 << 3 * self.width) - 1:0{self.width}o}"[:length] for role, (weight, length) in self.paths.items()}
        shared, least = commonprefix(list(edits.values())), min(costs.values())
        rest = {role: own[len(shared):] for role, own in edits.items()}
        self.width = max(map(len, rest.values())) + 3 * SETTLED_EVERY + 2
        self.paths = {role: (costs[role] - least << 3 * self.width | int(own or "0", 8) << 3 * (self.width - len(own)), len(own))
                      for role, own in rest.items()}
        self.since = 0
        return self.written(shared)

    def written(self, edits: str) -> Iterator[tuple]:
        for edit in map(int, edits):
            turn, role, text, fault = (None, None, "", None) if edit == INSERT else self.waiting.popleft()
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit == DELETE:
                yield EDITS[edit], cost, turn, role, fault, None, None
                continue
            new = role if edit == KEEP else ROLES[MAY_FOLLOW[self.last][-1]]
            self.last = new[:1]
            yield EDITS[edit], cost, turn, role, fault, new, text


def in_batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), columns.values(), strict=True)], list(columns))

    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a turn: without visible text, seen before, or not ended by a mark."""
    visible = text.rstrip(SPACES)
    if not visible:
        return "blank"
    return "duplicate" if seen else None if visible[-1] in ".!?" else "truncated"


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair ``conversations`` (``conv_id, turn, role, text``), one row each.

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert).  ``turn, old_role, fault``
    are those of the turn as it was, null for an inserted one; ``role`` and
    ``text`` are the repaired turn, null for a deleted one.  The rows of a
    conversation follow each other in one partition, in the order of its turns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), key=lambda row: row[0]):
                repair = Repair()
                for _, turn, role, text, nth in turns:
                    for edit in repair.add(turn, role, text, fault_of(text, nth > 1)):
                        yield conv_id, *edit
                for edit in repair.finish():
                    yield conv_id, *edit

        return in_batches(edits(), EDIT_COLUMNS)

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth"]
    return (turns.withColumn("nth", F.row_number().over(earlier)).repartition(shuffle_partitions(conversations.sparkSession), "conv_id")
            .sortWithinPartitions(*order).mapInArrow(run, "conv_id long, edit string, cost long, turn long, old_role string, fault string, "
                                                          "role string, text string"))


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``' result, which must keep its order.

    ``gaps`` counts missing turn numbers, ``blank, duplicate, truncated`` the
    faults, ``illegal`` neighbouring turns whose roles can't follow each other.
    ``audit`` has the edits' letters, and ``repaired_sha256`` is the digest of
    the repaired conversation's lines ``role:text``.
    """
    def summary(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        first = last = before = None
        numbers = illegal = total = written = 0
        letters, digest = [], hashlib.sha256()
        for _, edit, cost, turn, old_role, fault, role, text in rows:
            letters.append(edit)
            total += cost
            if edit != "I":
                if turn is not None:
                    numbers += turn != last
                    first, last = turn if first is None else first, turn
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if role is not None:
                digest.update(("\n" * (written > 0) + f"{role}:{text}").encode())
                written += 1
        gaps = last - first + 1 - numbers if first is not None else 0
        return conv_id, gaps, *faults.values(), illegal, total, "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (summary(conv_id, rows) for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]))
        return in_batches(found, REPORT_COLUMNS)

    return edits.select(*EDIT_COLUMNS).mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
