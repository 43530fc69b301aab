"""Repair of conversations whose turns are lost, doubled, empty or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. The cheapest edits that lead there follow from a
walk over the turns with four states, one for each role that the last kept turn
may have. What the rest of a conversation costs from each state is a vector of four
numbers. Less their least one, only a few such vectors occur, so the step over each
possible block of turns is worked out once for each of them; a conversation then
takes one table lookup for each block, from its end to its start. To name the edits
themselves, blocks are expanded backward again and walked through forward.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.llm.columns import text_groups

# States: nothing kept yet, or the role of the last kept turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The state that an inserted or renamed turn leads to.
TURN_DUE = [USER, USER, ASSISTANT, USER]
# The states in which a conversation may end.
SOUND_END = (START, ASSISTANT)
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

# A turn as a symbol: 0 has to go, others hold the role (0: any other) and whether it breaks off.
GO = 0
SYMBOLS = 9
BLOCK = 4
# Turns that are planned at once; longer conversations are planned in parts.
PART = 4096

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACES = " \t\n\v\f\r"


def follows(state: int, role: int) -> bool:
    """Whether a turn of that role may stand after the last kept one."""
    return role == TURN_DUE[state] or (state == START and role == SYSTEM)


def settled(costs: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[TURN_DUE[s]]) for s, c in enumerate(costs)]
    return costs


def symbol(role: int, fault: int) -> int:
    return GO if fault in (BLANK, DUPLICATE) else 1 + 2 * role + (fault == TRUNCATED)


def before_turn(symbol: int, after: tuple[int, ...]) -> list[int]:
    """Costs from each state before a turn, given those after it."""
    costs = [DELETE + c for c in after]
    if symbol != GO:
        role, unfinished = divmod(symbol - 1, 2)
        for s in range(4):
            costs[s] = min(costs[s], unfinished * UNFINISHED + RENAME + after[TURN_DUE[s]])
            if follows(s, role):
                costs[s] = min(costs[s], unfinished * UNFINISHED + after[role])
    return settled(costs)


class BlockTables:
    """Steps over one turn and over each block of ``BLOCK`` turns, for every
    cost vector that can occur. Vectors have numbers; ``end`` is that of a
    conversation's end."""

    def __init__(self):
        end = settled([0 if s in SOUND_END else 1000 for s in range(4)])
        self.vectors, numbers, steps = [tuple(end)], {tuple(end): 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for s in range(SYMBOLS):
                costs = before_turn(s, vector)
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in numbers:
                    numbers[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append((numbers[reduced], least))
            steps.append(row)
        self.end = 0
        self.turn = steps
        table = np.array(steps)
        to, cost = table[:, :, 0], table[:, :, 1]
        for _ in range(BLOCK - 1):  # one more turn in front of the block
            cost = (cost[:, None, :] + table[to][:, :, :, 1].transpose(0, 2, 1)).reshape(len(to), -1)
            to = table[to][:, :, :, 0].transpose(0, 2, 1).reshape(len(to), -1)
        self.block_to, self.block_cost = to.tolist(), cost.tolist()

    def before(self, symbols: bytes, vector: int) -> tuple[list[int], int]:
        """Vector numbers at the start of each block, the first one first and
        ``vector``, the one after all turns, last; and the cost taken off. The first
        block may be shorter than the others."""
        found, cost, at = [vector], 0, len(symbols)
        while at >= BLOCK:
            at -= BLOCK
            code = 0
            for s in symbols[at:at + BLOCK]:
                code = code * SYMBOLS + s
            cost += self.block_cost[vector][code]
            vector = self.block_to[vector][code]
            found.append(vector)
        if at:
            for s in reversed(symbols[:at]):
                vector, least = self.turn[vector][s]
                cost += least
            found.append(vector)
        return found[::-1], cost


class Planner:
    """Edits of least cost; among those, the ones that come first in ASCII order."""

    @cached_property
    def tables(self) -> BlockTables:
        return BlockTables()

    @lru_cache(maxsize=100_000)
    def edits(self, state: int, symbols: bytes, vector: int) -> tuple[list[str], int]:
        """The edits at each turn (D, K or R, after any I), and the state after
        them. ``vector`` holds the costs after the last of these turns."""
        bounds, _ = self.tables.before(symbols, vector)
        first = len(symbols) % BLOCK or BLOCK
        cuts = [0, *range(first, len(symbols) + 1, BLOCK)]
        found = []
        for (a, b), after in zip(pairwise(cuts), bounds[1:], strict=True):
            inner = [after]
            for s in reversed(symbols[a:b]):
                inner.append(self.tables.turn[inner[-1]][s][0])
            inner.reverse()
            for k, s in enumerate(symbols[a:b]):
                edit, state = self._edit(state, s, self.tables.vectors[inner[k + 1]])
                found.append(edit)
        return found, state

    def _edit(self, state: int, symbol: int, after: tuple[int, ...]) -> tuple[str, int]:
        inserted = ""
        here = before_turn(symbol, after)
        while True:
            due, left = TURN_DUE[state], here[state]
            role, unfinished = divmod(symbol - 1, 2)
            if DELETE + after[state] == left:
                return inserted + "D", state
            if INSERT + here[due] == left:
                inserted, state = inserted + "I", due
            elif follows(state, role) and unfinished * UNFINISHED + after[role] == left:
                return inserted + "K", role
            else:
                return inserted + "R", due

    def closing(self, state: int) -> str:
        """Insertions that end the conversation."""
        inserted = ""
        while state not in SOUND_END:
            inserted, state = inserted + "I", TURN_DUE[state]
        return inserted


PLANNER = Planner()
PLAN = "conv long, turn long, tie long, part int, symbols binary, vector int, counts array<long>"


def plan_backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan conversations whose turns come from the last to the first.

    Yields each part of a conversation with the place of its first turn, its
    symbols and the costs after it; the part with the conversation's first turn also
    carries its totals. Only one part of one conversation is held at a time.
    """
    tables = PLANNER.tables
    columns = [[] for _ in range(7)]
    conv, place, latest = object(), None, None
    symbols = bytearray()
    counts, vector, cost, part, roles = [], 0, 0, 0, 0

    def close(last: bool) -> None:
        nonlocal vector, cost, part
        rows = bytes(reversed(symbols))
        bounds, more = tables.before(rows, vector)
        cost += more
        total = None
        if last:
            gaps = latest - counts[0] + 1 - counts[1] if latest is not None else 0
            total = [gaps, *counts[2:], cost + tables.vectors[bounds[0]][START]]
        for column, value in zip(columns, (conv, *place, -part, rows, vector, total), strict=True):
            column.append(value)
        vector = bounds[0]
        part += 1
        symbols.clear()

    def planned() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.list_(pa.int64())]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                           ["conv", "turn", "tie", "part", "symbols", "vector", "counts"])
        for column in columns:
            column.clear()
        return batch

    for batch in batches:
        for row_conv, turn, tie, role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row_conv != conv:
                if symbols:
                    close(last=True)
                # least turn, distinct turns, blank, duplicate, truncated, illegal
                conv, latest, counts, roles = row_conv, turn, [None, 0, 0, 0, 0, 0], None
                vector, cost, part = tables.end, 0, 0
            elif len(symbols) == PART:
                close(last=False)
            if turn is not None and turn != counts[0]:
                counts[0] = turn
                counts[1] += 1
            if fault:
                counts[1 + fault] += 1
            if roles is not None:
                counts[5] += (role, roles) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
            roles, place = role, (turn, tie)
            symbols.append(symbol(role, fault))
        if columns[0]:
            yield planned()
    if symbols:
        close(last=True)
        yield planned()


REPAIRED = ("conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


class Conversation:
    """One conversation while its turns come in, from the first to the last."""

    def __init__(self, conv: int | None):
        self.conv, self.state = conv, START
        self.parts, self.edits = deque(), deque()
        self.counts = [0] * 6
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.kept = 0

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * (self.kept > 0)}{role}:{text}".encode())
        self.kept += 1

    def apply(self, edits: str, role: str = "", text: str = "") -> None:
        self.audit.append(edits)
        for edit in edits:
            if edit == "K":
                self.state = ROLES[role[0]]
                self.write(role, text)
            elif edit != "D":
                self.state = TURN_DUE[self.state]
                self.write(NAMES[self.state], text if edit == "R" else "")

    def turn(self, role: str, text: str) -> None:
        if not self.edits:
            self.edits.extend(PLANNER.edits(self.state, *self.parts.popleft())[0])
        self.apply(self.edits.popleft(), role, text)

    def row(self) -> tuple:
        self.apply(PLANNER.closing(self.state))
        return self.conv, *self.counts, "".join(self.audit), self.digest.hexdigest()


def repair_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply plans to conversations whose turns come from the first to the last,
    each part's plan before its turns."""
    names = [c.split()[0] for c in REPAIRED.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    now, done = None, []
    for batch in text_groups(batches, "text"):
        columns = (batch.column(c).to_pylist() for c in ("conv", "kind", "role", "text", "symbols", "vector", "counts"))
        for conv, kind, role, text, symbols, vector, counts in zip(*columns, strict=True):
            if now is None or conv != now.conv:
                if now is not None:
                    done.append(now.row())
                now = Conversation(conv)
            if kind == 1:
                now.parts.append((symbols, vector))
                now.counts = counts or now.counts
            elif kind == 2:
                now.turn(role, text)
        if done:
            yield packed(done)
            done = []
    if now is not None:
        yield packed([now.row()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    Turns go by ``turn_col``, NULLs first; turns that share a number go by a
    hash of role and text. A turn is blank without a visible character,
    duplicate if an earlier one has its role and text, and truncated if its last
    visible character isn't one of ``.!?``; only the first of these counts. Edits
    keep (0), rename (2) or delete (3) a turn or insert an empty one (2). Blank and
    duplicate turns have to be deleted; truncated ones cost 1 more unless they are.

    Returns for each conversation, also those that only ``conversations`` has:
    its id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours that can't follow each other),
    ``cost``, ``audit`` (initials of the edits, in order) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines). A NULL role or text
    counts as one space, rows without an id form one conversation, and an empty
    table gives an empty result.

    A conversation's hash needs its turns one after another, so one task reads them
    all; it holds one plan of at most 4,096 turns and one slice of texts.
    """
    said = [F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role_col, text_col)]
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        said[0].alias("role"), said[1].alias("text"), F.xxhash64(*said).alias("tie"))
    visible = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == letter, number) for letter, number in ROLES.items()], F.lit(START))
    slim = rows.select(
        "conv", "turn", "tie", role.alias("role"), F.xxhash64("text", "role").alias("also"),
        F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0).alias("fault"))
    # One shuffle by conversation serves the search for duplicates and the plan.
    earlier = F.row_number().over(Window.partitionBy("conv", "tie", "also").orderBy("turn")) > 1
    slim = slim.repartition("conv").withColumn("earlier", earlier).select(
        "conv", "turn", "tie", "role", F.when((F.col("fault") != BLANK) & F.col("earlier"), DUPLICATE)
        .otherwise(F.col("fault")).alias("fault"))
    # Of copies in one turn, the first isn't the duplicate.
    backward = slim.sortWithinPartitions("conv", F.desc_nulls_last("turn"), F.desc("tie"), F.col("fault") != DUPLICATE)
    plans = backward.mapInArrow(plan_backward, PLAN).withColumn("kind", F.lit(1))
    every = plans.unionByName(rows.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv")).distinct()
        every = every.unionByName(ids.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    forward = every.repartition("conv").sortWithinPartitions("conv", "turn", "tie", "kind", "part")
    return forward.mapInArrow(repair_forward, REPAIRED).withColumnRenamed("conv", id_col)
