"""Conversation repair against all possible edits, on made-up symbols and conversations."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from basketry.llm import turn_repair

RIGHT = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, digest int"


def cheapest(symbols: str) -> tuple[int, str]:
    """The least (cost, audit) of every choice of edits and inserted turns."""
    found = []
    for edits in product("DKR", repeat=len(symbols)):
        if any(s == "-" and e != "D" for s, e in zip(symbols, edits)):
            continue
        for inserted in product(range(3), repeat=len(symbols) + 1):
            cost, audit, roles = 0, "", [""]
            for n, edit, symbol in zip(inserted, [*edits, ""], [*symbols, ""]):
                cost += 2 * n + {"D": 3, "R": 2}.get(edit, 0) + (edit in "KR" and symbol.isupper())
                audit += "I" * n + edit
                choices = ["ua"] * n + {"K": [symbol.lower()], "R": ["ua"]}.get(edit, [])
                roles = ["".join((r, *c)) for r in roles for c in product(*choices)]
            if any(map(RIGHT.fullmatch, roles)):
                found.append((cost, audit))
    return min(found)


def test_grammar_finds_the_cheapest_edits():
    plain, grammar = turn_repair.Grammar(), turn_repair.Grammar()
    grammar.add(["ua", "au", "UA", "-u"])
    grammar.add([grammar.rules[0][1] * 2, grammar.rules[0][1] + "u"])
    random.seed(4)
    for size in (0, 1, 1, 2, 2, 3, 3, 3) * 8:
        symbols = "".join(random.choices("suaxSUAX-", k=size))
        assert plain.repair(symbols) == grammar.repair(symbols) == cheapest(symbols)
    for size in (20, 90) * 50:
        symbols = "".join(random.choices("suaUAx-uaua", k=size))
        assert plain.repair(symbols) == grammar.repair(symbols)


def test_repaired_conversations(spark):
    # Invented conversations.
    rows = [
        (1, 3, "assistant", "Yes."), (1, 0, "user", "One?"), (1, 0, "user", "One?"), (1, 5, "user", " \t"),
        (2, None, "user", "Why?"), (2, 1, None, None), (3, 1, "", "Alone."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    plans = turn_repair.plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        "1": (3, 1, 1, 0, 1, 6, "KDKD"), "2": (0, 1, 0, 0, 1, 5, "KDI"), "3": (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = turn_repair.apply_repairs(turns, plans).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in left] == [
        (None, "K", "user", "Hi."), (None, "K", "assistant", "Ho."), ("1", "K", "user", "One?"), ("1", "K", "assistant", "Yes."),
        ("2", "K", "user", "Why?"), ("2", "I", "assistant", ""),
    ]
    assert turn_repair.repair_digests(turns).count() == 4


@pytest.mark.parametrize("repair", [turn_repair.plan_repairs, turn_repair.repair_digests])
def test_no_conversations(spark, repair):
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
