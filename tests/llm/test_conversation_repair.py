"""Repaired conversations against trying all short edit sequences."""

from __future__ import annotations

import random
import re
from itertools import product

from reportlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _apply(signs, edits, inserted="I"):
    """Cost and roles of edits on a string of signs; None if they do not fit."""
    cost, roles, at = 0, "", 0
    for edit in edits:
        wanted = "a" if roles[-1:] == "u" else "u"
        if edit == inserted:
            cost, roles = cost + 3, roles + wanted
            continue
        if at == len(signs):
            return None
        sign, at = signs[at], at + 1
        if edit == "D":
            cost += 4
        elif sign == "x":
            return None
        else:
            cost += 3 * (edit == "R") + 3 * sign.isupper()
            roles += wanted if edit == "R" else sign.lower()
    return (cost, roles) if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles) else None


def _by_trying(signs):
    ways = (
        (found[0], "".join(edits))
        for length in range(2 * len(signs) + 3)
        for edits in product("DIKR", repeat=length)
        if (found := _apply(signs, edits))
    )
    return min(ways)


def test_edits_equal_the_best_of_all():
    strings = ["".join(s) for n in range(4) for s in product("suaoUx", repeat=n)]
    draw = random.Random(1)
    some = sorted(draw.sample(strings, 90), key=lambda s: s[::-1])
    assert repair.cheapest_edits(some) == [_by_trying(s) for s in some]


def test_faults_and_repaired_turns(spark):
    """Made-up chat turns."""
    rows = [
        (1, 0, "system", "Be brief.", "c"),
        (1, 1, "user", "Why?", "c"),
        (1, 1, "user", "Why?", "c"),
        (1, 4, "assistant", "Because", "c"),
        (2, 0, "assistant", "Hello.", "c"),
        (3, None, "user", None, "c"),
        (3, None, None, "\t", "c"),
        (4, 7, "user", "Done.", "c"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = repair.audit_conversations(turns)
    found = {r["conv_id"]: tuple(r[c] for c in (*repair.COUNTS, "cost", "audit")) for r in audits.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"),
        2: (0, 0, 0, 0, 0, 3, "IK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "KI"),
    }
    turns_left = sorted(repair.repair_turns(turns, audits).collect())
    assert [tuple(r) for r in turns_left] == [
        (1, 0, 0, "system", "Be brief.", "K"),
        (1, 1, 1, "user", "Why?", "K"),
        (1, 2, 4, "assistant", "Because", "K"),
        (2, 0, None, "user", "", "I"),
        (2, 1, 0, "assistant", "Hello.", "K"),
        (4, 0, 7, "user", "Done.", "K"),
        (4, 1, None, "assistant", "", "I"),
    ]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    asked = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    found = repair.repair_report(none, asked).collect()
    assert len(found) == 2 and {r["audit"] for r in found} == {""} and {r["cost"] for r in found} == {0}
    assert repair.repair_report(none).count() == 0


def test_a_long_conversation(spark):
    long = spark.range(30_000).selectExpr(
        "1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text"
    )
    row = repair.repair_report(long).first()
    assert row["audit"] == "K" * 30_000 and row["cost"] == 0
