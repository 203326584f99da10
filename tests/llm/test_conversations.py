"""Conversation repair against all possible edits of short made-up conversations."""

from __future__ import annotations

import random
import re
from itertools import product

from recordmatch.llm.conversations import cheapest_edits, repair_conversations

_SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns: str, inserts: int = 3):
    """Every ``(cost, audit, roles)`` with at most ``inserts`` insertions between two turns."""
    gaps = [(2 * n, "I" * n, "".join(roles)) for n in range(inserts + 1) for roles in product("ua", repeat=n)]
    found = set(gaps)
    for initial, fault in zip(turns[::2], turns[1::2], strict=True):
        price = fault == "t"
        own = [(3, "D", "")]
        if fault != "x":
            own += [(price, "K", initial), (price + 2, "R", "u"), (price + 2, "R", "a")]
        found = {(c + d + e, x + y + z, r + s + t) for c, x, r in found for d, y, s in own for e, z, t in gaps}
        best = {}
        for cost, audit, roles in found:  # only the cheapest of equal audits and roles
            best[audit, roles] = min(cost, best.get((audit, roles), cost))
        found = {(cost, *key) for key, cost in best.items() if cost <= 12}
    return found


def test_the_cheapest_of_all_edits_is_found():
    codes = ["s.", "u.", "a.", "ut", "at", "-x", "z."]
    draw = random.Random(1)
    cases = [*product(codes, repeat=1), *product(codes, repeat=2), *(tuple(draw.choices(codes, k=3)) for _ in range(60))]
    for case in ((), *cases):
        turns = "".join(case)
        want = min((cost, audit) for cost, audit, roles in all_edits(turns, 2) if _SOUND.fullmatch(roles))
        assert cheapest_edits(turns) == want, turns


def test_faults_and_repairs(spark):
    """Made-up conversations with one fault each, and odd ones."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 3, "user", "Why?"), (2, 5, "assistant", "It breaks off"), (2, 6, "user", " \t"), (2, 6, "user", "Why?"),
        (3, None, "assistant", "No question was asked."),
        (4, None, None, None), (4, None, "user", None),
        (None, 1, "user", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(n,) for n in (1, 2, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.turns],) for r in repair_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]),
        2: (1, 1, 1, 1, 1, 7, "KKDD", [("user", "Why?"), ("assistant", "It breaks off")]),
        3: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "No question was asked.")]),
        4: (0, 2, 0, 0, 1, 6, "DD", []),
        5: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert {r.conv_id for r in repair_conversations(turns).collect()} == {1, 2, 3, 4}
    assert repair_conversations(turns.limit(0)).collect() == []


def test_a_long_conversation_is_repaired_whole(spark):
    """A made-up conversation of 30,000 turns, every third one missing."""
    turns = spark.range(30_000).where("id % 3 > 0").selectExpr(
        "7 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "'Turn ' || id || '.' AS text"
    )
    row = repair_conversations(turns).first()
    roles = [turn.role for turn in row.turns]
    assert row.gaps == 9_999 and len(row.audit) >= 20_000
    assert roles == ["user", "assistant"] * (len(roles) // 2)
