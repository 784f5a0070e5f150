"""Conversation repair against a search of all edits.  The turns are made up for the test, with deliberate faults."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from salesmart.llm import conversation_repair
from salesmart.llm.conversation_repair import cheapest_edits, repair_conversations

FAULTS = ["", "", "", "blank", "duplicate", "truncated"]


def by_trial(turns):
    """The best of all edit sequences with at most two insertions in a row."""
    best = None
    choices = [[("D", "", 3)] + ([] if fault in ("blank", "duplicate") else
                                 [("K", role, fault == "truncated"), ("R", "u", 2 + (fault == "truncated")),
                                  ("R", "a", 2 + (fault == "truncated"))]) for role, fault in turns]
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            letters, roles, cost = "", "", 0
            for at in range(len(turns) + 1):
                letters, roles, cost = letters + "I" * len(added[at]), roles + "".join(added[at]), cost + 2 * len(added[at])
                if at < len(turns):
                    letter, role, price = edits[at]
                    letters, roles, cost = letters + letter, roles + role, cost + price
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, letters), (cost, letters))
    return best


@pytest.mark.parametrize("block", [200, 2, 1])
def test_edits_match_a_search_of_all(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    draw = random.Random(3)
    for size in [0, 1, 1, 1] + [2] * 12 + [3] * 12 + [4] * 3:
        turns = [(draw.choice("uuaas "), draw.choice(FAULTS)) for _ in range(size)]
        assert cheapest_edits(turns) == by_trial(turns), turns


def test_blocks_do_not_change_the_result(monkeypatch):
    draw = random.Random(4)
    turns = [(draw.choice("uuaaas"), draw.choice(FAULTS)) for _ in range(400)]
    found = []
    for block in (7, 100, 1000):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        found.append(cheapest_edits(turns))
    assert found[0] == found[1] == found[2]


def test_faults_are_counted_and_repaired(spark):
    rows = [(1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", " \n"),
            (2, 0, "system", "Be kind."), (2, 1, "user", "cut off"), (2, 2, "user", "More."),
            (3, None, None, None), (None, 5, "user", "Who?")]
    docs = spark.createDataFrame([(*row, "extra") for row in rows],
                                 "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair_conversations(docs).collect()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 0, 1, 6, "KKDD")
    assert [t["text"] for t in got[1]["repaired"]] == ["Hi?", "Yes."]
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 1, 3, "KKR")
    assert [t["role"] for t in got[2]["repaired"]] == ["system", "user", "assistant"]
    assert (got[3]["gaps"], got[3]["blank"], got[3]["audit"], got[3]["repaired"]) == (0, 1, "D", [])
    assert got[None]["audit"] == "KI"
    assert repair_conversations(docs.limit(0)).count() == 0
