"""Conversation repair against a search over all edit scripts. All turns here are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from matchledger.llm.conversations import repair, repaired_conversations, script

SOUND = re.compile(r"(s?(ua)+)?")


def _plain(codes: str) -> str:
    """The cheapest script of all, then the first in ASCII order; turns may be inserted anywhere."""
    found = []
    for edits in itertools.product("KRD", repeat=len(codes)):
        for gaps in itertools.product(range(3), repeat=len(codes) + 1):
            audit = "".join("I" * g + e for g, e in zip(gaps, [*edits, ""]))
            options, cost, rest = [""], 5 * sum(gaps), iter(codes)
            for e in audit:
                code = "" if e == "I" else next(rest)
                if e == "D":
                    cost += 2
                    continue
                if code == "-" or e == "K" and code.lower() == "x":
                    options = []
                cost += (e == "R") + 5 * code.isupper()
                options = [o + c for o in options for c in (code.lower() if e == "K" else "ua")]
            if any(SOUND.fullmatch(o) for o in options):
                found.append((cost, audit))
    return min(found)[1]


@pytest.mark.parametrize("length", range(5))
def test_cheapest_and_first_script(length):
    every = ["".join(c) for c in itertools.product("suaxSUAX-", repeat=length)]
    for codes in random.Random(length).sample(every, min(len(every), (150, 150, 150, 60, 12)[length])):
        assert script(codes) == _plain(codes), codes


def test_faults_and_sound_turns():
    turns = [(None, "system", "Be kind."), (2, "user", "Hi."), (2, "user", "Hi."), (4, "user", "cut of"), (7, "tool", " \n")]
    found, audit, out = repair(turns)
    assert found == {"gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 8} and audit == "RRDDD"
    assert out == [("user", "Be kind."), ("assistant", "Hi.")]


def test_long_and_odd_conversations(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", 0, "y") for i in range(5000)]
    odd = [(2, None, None, None, "x", 0, "y"), (3, 5, "user", " ", "x", 0, "y"), (None, 1, "user", "Lost.", "x", 0, "y")]
    rows = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string, audit string, cost long, _id string")
    got = {r["conv_id"]: r for r in repaired_conversations(rows.repartition(5)).collect()}
    assert got[1]["audit"] == "K" * 5000 and len(got[1]["repaired"]) == 5000 and got[1]["cost"] == 0
    assert (got[2]["audit"], got[2]["blank"], got[2]["repaired"], got[2]["gaps"]) == ("D", 1, [], 0)
    assert (got[3]["audit"], got[3]["truncated"]) == ("D", 1)
    assert got[None]["audit"] == "D" and len(got) == 4
    assert repaired_conversations(rows.where("false")).count() == 0
