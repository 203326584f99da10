"""Repair of conversations whose turns don't follow one another as they should.

A sound conversation is a system turn or none, then exchanges of a user turn
and an assistant turn. Repair is generalised LR parsing with edits: besides
keeping a turn, the parser may delete it, give it another role, or insert an
empty one, each at a price. Its stacks share what they have in common, and of
stacks with equal tops, which accept the same turns from there on, only the
cheapest is kept.

Turns are parsed from the last to the first. Each stack's audit, the initials
of its edits, then grows at the front, so that the least of two audits stays
the least whatever is put before both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: What edits cost, and what a kept turn costs whose text breaks off.
DELETE, REROLE, INSERT, BROKEN_OFF = 3, 2, 2, 1

# The grammar, read backwards:  conversation -> nothing | exchanges | exchanges system
#                               exchanges    -> exchange | exchanges exchange
#                               exchange     -> assistant user
_START, _EXCHANGES, _ASSISTANT, _SYSTEM, _EXCHANGE = range(5)
_SHIFT = {(_START, "a"): _ASSISTANT, (_EXCHANGES, "a"): _ASSISTANT, (_EXCHANGES, "s"): _SYSTEM, (_ASSISTANT, "u"): _EXCHANGE}
#: The state after an exchange is read on top of another.
_GOTO = {_START: _EXCHANGES, _EXCHANGES: _EXCHANGES}
_ACCEPTS = (_START, _EXCHANGES, _SYSTEM)
_LEGAL_PAIRS = frozenset(("su", "ua", "au"))


class Stack(NamedTuple):
    """A parser stack: what led to it and its top, on the stack below."""

    cost: int
    audit: str
    state: int
    below: Stack | None


def _push(tops: dict[int, Stack], on: Stack, initial: str, cost: int, edit: str) -> bool:
    """Read a turn of this role on ``on``; whether that gives a new or cheaper top."""
    state, below = _SHIFT.get((on.state, initial)), on
    if state is None:
        return False
    if state == _EXCHANGE:  # complete: replaces its turns, and the exchanges before it
        below = on.below
        state = _GOTO[below.state]
        if below.state == _EXCHANGES:
            below = below.below
    return _merge(tops, Stack(on.cost + cost, edit + on.audit, state, below))


def _merge(tops: dict[int, Stack], stack: Stack) -> bool:
    known = tops.get(stack.state)
    if known is not None and known[:2] <= stack[:2]:
        return False
    tops[stack.state] = stack
    return True


def _inserted(tops: dict[int, Stack]) -> dict[int, Stack]:
    """The tops with those that inserted turns lead to."""
    waiting = list(tops.values())
    while waiting:
        on = waiting.pop()
        if tops[on.state] is on:
            for initial in "ua":
                if _push(tops, on, initial, INSERT, "I"):
                    waiting = list(tops.values())
    return tops


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least ``(cost, audit)`` that makes a sound conversation.

    ``turns`` has two characters for each: its role's initial, and ``x`` if it
    must go, ``t`` if its text breaks off, or ``.``. The audit has a letter for
    each edit: Keep, Rerole, Delete, Insert.
    """
    tops = _inserted({_START: Stack(0, "", _START, None)})
    for at in range(len(turns) - 2, -1, -2):
        initial, fault = turns[at], turns[at + 1]
        after: dict[int, Stack] = {}
        for on in tops.values():
            _merge(after, on._replace(cost=on.cost + DELETE, audit="D" + on.audit))
            if fault != "x":
                price = BROKEN_OFF * (fault == "t")
                _push(after, on, initial, price, "K")
                for role in "ua":
                    _push(after, on, role, price + REROLE, "R")
        tops = _inserted(after)
    return min(tops[state][:2] for state in _ACCEPTS if state in tops)


def _replay(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The turns that the edits leave. A changed or inserted turn's role follows from the one before."""
    left, rows = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit in "RI":
            role = "assistant" if left and left[-1][0][:1] == "u" else "user"
        if edit != "D":
            left.append((role, text))
    return left


def repaired(places: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """``(gaps, blank, duplicate, truncated, illegal, cost, audit, turns)`` of one conversation in order."""
    numbers = {place for place in places if place is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    seen: set[tuple[str, str]] = set()
    faults = {"b": 0, "d": 0, "t": 0, ".": 0}
    codes = []
    for turn in turns:
        role, text = turn[0], turn[1].strip(WHITE_SPACE)
        fault = "b" if not text else "d" if turn in seen else "t" if text[-1] not in SENTENCE_ENDS else "."
        seen.add(turn)
        faults[fault] += 1
        codes.append("-x" if fault in "bd" else (role[:1] or "-") + fault)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_edits("".join(codes))
    return gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit, _replay(audit, turns)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = f"conv_id long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string, turns array<struct<role: string, text: string>>"


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and its cheapest repair, one row for each ``conv_id``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. A
    conversation is read as a whole, in the order of ``turn``, NULL first, then
    of role and text. ``gaps`` counts missing turn numbers. A turn is ``blank``,
    else a ``duplicate`` of an earlier one, else ``truncated`` if its text
    doesn't end a sentence; ``illegal`` counts neighbours whose roles don't
    follow each other. Blank and duplicate turns must be deleted. ``cost`` and
    ``audit`` describe the repair, see :func:`cheapest_edits`, and ``turns``
    are what it leaves. NULL roles and texts count as empty.

    With ``conversations``, the result has a row for each of its ``conv_id``,
    also for those without turns: zeros and no turns. Rows without ``conv_id``
    belong to no conversation and are left out.
    """
    each = F.struct(F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
    grouped = rows.agg(F.sort_array(F.collect_list(each)).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        grouped = ids.join(grouped, "conv_id", "left")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("turns")
            sizes = [size or 0 for size in lists.value_lengths().to_pylist()]
            place, role, text = (x.to_pylist() for x in lists.flatten().flatten())
            said, start, out = list(zip(role, text, strict=True)), 0, []
            for size in sizes:
                out.append(repaired(place[start : start + size], said[start : start + size]))
                start += size
            *counts, audit, left = zip(*out, strict=True) if out else [()] * 8
            ends = [0]
            for own in left:
                ends.append(ends[-1] + len(own))
            fields = [pa.array([turn[at] for own in left for turn in own], pa.string()) for at in (0, 1)]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["role", "text"]))
            columns = [batch.column("conv_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(audit, pa.string()), kept]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", *_COUNTS, "audit", "turns"])

    return grouped.select("conv_id", "turns").mapInArrow(repair, _RESULT)
