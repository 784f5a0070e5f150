"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty or alternates user and assistant, user first
and assistant last, after at most one system turn.  Every turn is kept, given
the other role or deleted, and empty turns may be inserted.  Cutting a
conversation after some of its turns, with some role last, gives a place in a
lattice, and every edit leads from one place to another.  The cheapest way
through the lattice is found by Dijkstra's algorithm from both ends: the two
searches meet, all crossings of equal cost are finished, and of those the one
whose edits, as letters, come first is taken.

Turns that are blank or repeat an earlier one must go; one that breaks off in
the middle of a sentence costs extra if it stays.

Defined cases: a NULL role or text counts as one space, so such a turn is
foreign or blank.  Turns stand in the order of their number, NULL first, then
role and text.  Rows without a ``conv_id`` form one conversation.  An empty
table gives no rows.  One task holds the turns of a conversation; long ones are
searched in blocks.
"""

from __future__ import annotations

import heapq
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.documents import map_arrow

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # added for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
# Role initials that may follow each other; "" stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
BLOCK = 200
NO_SPACE = re.compile(r"[^ \t-\r]")

Turn = tuple[str, str]  # role initial and fault


def fault_of(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn: blank, duplicate, truncated or none."""
    if not NO_SPACE.search(text):
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def stay(turn: Turn, role: str) -> tuple[int, str] | None:
    """Cost and letter of letting a turn stand with a role initial, or None."""
    initial, fault = turn
    if fault in ("blank", "duplicate") or (initial != role and role not in ROLES):
        return None
    edit = KEEP if initial == role else REROLE
    return COST[edit] + TRUNCATED * (fault == "truncated"), edit


def search(turns: list[Turn], start: str, ends: tuple[str, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from role ``start`` to one of ``ends``, or None.

    Before the ``last`` block no turn is inserted at the very end, so that every
    way through a block has one form.
    """
    size = len(turns)

    def ahead(at: int, role: str):
        if at < size:
            yield (at + 1, role), COST[DELETE], DELETE
            for other in FOLLOWS[role]:
                if step := stay(turns[at], other):
                    yield (at + 1, other), *step
        if at < size or last:
            for other in FOLLOWS[role]:
                if other in ROLES:
                    yield (at, other), COST[INSERT], INSERT

    def back(at: int, role: str):
        before = [other for other, following in FOLLOWS.items() if role and role in following]
        if at:
            yield (at - 1, role), COST[DELETE], DELETE
            if step := stay(turns[at - 1], role):
                yield from (((at - 1, other), *step) for other in before)
        if role in ROLES and (at < size or last):
            yield from (((at, other), COST[INSERT], INSERT) for other in before)

    # Heap entries: cost, steps over turns that cost nothing in their order, letters, place.
    forward: dict[tuple[int, str], tuple[int, str]] = {}
    reverse: dict[tuple[int, str], tuple[int, str]] = {}
    heads = [(0, 0, "", (0, start))], [(0, 0, "", (size, end)) for end in ends]
    best = (0, "") if not size and start in ends else None
    while heads[0] and heads[1] and (best is None or heads[0][0][0] + heads[1][0][0] <= best[0]):
        side = heads[0][0][0] > heads[1][0][0]
        settled, opposite = (reverse, forward) if side else (forward, reverse)
        cost, _, letters, place = heapq.heappop(heads[side])
        if place in settled:
            continue
        settled[place] = cost, letters
        for other, step, letter in (back if side else ahead)(*place):
            way = letter + letters if side else letters + letter
            if other in opposite:
                further, rest = opposite[other]
                crossing = cost + step + further, rest + way if side else way + rest
                best = crossing if best is None else min(best, crossing)
            if other not in settled:
                heapq.heappush(heads[side], (cost + step, size - other[0] if side else other[0], way, other))
    return best


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equal ones, the first in code-point order."""
    reached = {"": (0, "")}
    for begin in range(0, max(len(turns), 1), BLOCK):
        block, last = turns[begin:begin + BLOCK], begin + BLOCK >= len(turns)
        ways: dict[str, tuple[int, str]] = {}
        for role, (cost, letters) in reached.items():
            for ends in [ENDS] if last else [(end,) for end in FOLLOWS]:
                if found := search(block, role, ends, last):
                    way = cost + found[0], letters + found[1]
                    ways[ends[0]] = min(ways.get(ends[0], way), way)
        reached = ways
    return reached[ENDS[0]]


def repaired(turns: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    """``turns`` after the edits."""
    out, last, rest = [], "", iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[next(r for r in FOLLOWS[last] if r in ROLES)]
        out.append({"role": role, "text": text})
        last = role[0]
    return out


def repair(turns: list[dict[str, object]]) -> tuple:
    numbers = {turn["turn"] for turn in turns} - {None}
    rows = [(" " if turn["role"] is None else turn["role"], " " if turn["text"] is None else turn["text"]) for turn in turns]
    seen: set[tuple[str, str]] = set()
    faults = []
    for row in rows:
        faults.append(fault_of(*row, seen))
        seen.add(row)
    initials = [role[:1] for role, _ in rows]
    cost, letters = cheapest_edits(list(zip(initials, faults)))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, letters, repaired(rows, letters))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Counts what was wrong (``gaps`` in the numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours) and returns the repair: its
    ``cost``, the edits as letters (``audit``) and the ``repaired`` turns.
    """
    def work(batch: pa.RecordBatch) -> list:
        return list(zip(*map(repair, batch.column("turns").to_pylist()))) or [[]] * 8

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))).alias("turns"))
    return map_arrow(whole, ["conv_id"], "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                     "audit string, repaired array<struct<role:string,text:string>>", work)
