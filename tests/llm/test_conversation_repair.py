"""Repairs are the cheapest ones: all edits of short conversations, and a plain table of costs for long ones."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import product

import pytest

from bidlens.llm import conversation_repair
from bidlens.llm.conversation_repair import Repairer, repair_conversations

FAULTS = ["", "", "", "truncated", "blank", "duplicate"]


def repaired(turns):
    repairer = Repairer()
    for letter, fault in turns:
        repairer.add(letter, fault)
    return repairer.repair()


def best_of_all_edits(turns):
    """The least cost and audit over every way to edit the turns, with up to two new turns in each gap."""
    options = []
    for letter, fault in turns:
        extra = 3 * (fault == "truncated")
        left_in = [(0 + extra, "K", letter), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options += [[(3 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")],
                    [(4, "D", ""), *([] if fault in ("blank", "duplicate") else left_in)]]
    options.append([(3 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")])
    return min((sum(c for c, _, _ in edits), "".join(e for _, e, _ in edits)) for edits in product(*options)
               if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in edits)))


def best_by_table(turns):
    """The same from the costs of all suffixes after each role."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(k, last, new=0):
        found = [(0, "")] if k == len(turns) and last in ("", "a") else []
        if new < 2:
            found.append((3, "I", rest(k, follow[last], new + 1)))
        if k < len(turns):
            letter, fault = turns[k]
            extra = 3 * (fault == "truncated")
            found.append((4, "D", rest(k + 1, last)))
            if fault not in ("blank", "duplicate"):
                found.append((3 + extra, "R", rest(k + 1, follow[last])))
                if letter == follow[last] or letter == "s" and last == "":
                    found.append((extra, "K", rest(k + 1, letter)))
        return min((f[0] + f[2][0], f[1] + f[2][1]) if len(f) == 3 else f for f in found) if found else (10**9, "")

    return rest(0, "")


def test_equals_all_edits_of_short_conversations():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suauax "), rng.choice(FAULTS)) for _ in range(rng.randrange(4))]
        assert repaired(turns) == best_of_all_edits(turns), turns


@pytest.mark.parametrize("stretch", [1, 5, 32])
def test_equals_a_table_of_costs_for_long_conversations(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for size in (*range(1, 20), 60, 150):
        for roles in ("ua", "suauax ", "aaau", "s"):
            turns = [(rng.choice(roles), rng.choice(FAULTS)) for _ in range(size)]
            assert repaired(turns) == best_by_table(turns), turns


def test_repairs_of_invented_conversations(spark):
    # turns made up for this test
    rows = [(1, 0, "system", "Be brief.", 7), (1, 1, "user", "Hello.", 7), (1, 2, "assistant", "Hi!", 7),
            (2, None, None, None, 7), (2, 0, "user", "One.", 7), (2, 0, "user", "One.", 7), (2, 3, "user", "cut sho", 7), (2, 4, "assistant", " \t", 7),
            (3, 5, "assistant", "Why?", 7), (4, 1, "user", "A" * 100_000 + "?  ", 7), (4, 2, "other", "Well.", 7), (5, 1, "user", "", 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(4)
    summaries, turns = repair_conversations(table)
    assert sorted(map(tuple, summaries.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 2, 1, 1, 3, 18, "DKDRD"), (3, 0, 0, 0, 0, 0, 3, "IK"), (4, 0, 0, 0, 0, 1, 3, "KR"), (5, 0, 1, 0, 0, 0, 4, "D")]
    texts = {}
    for c, place, edit, role, text in turns.collect():
        texts.setdefault(c, []).append((place, edit, role, text))
    assert texts == {1: [(1, "K", "system", "Be brief."), (2, "K", "user", "Hello."), (3, "K", "assistant", "Hi!")],
                     2: [(1, "K", "user", "One."), (2, "R", "assistant", "cut sho")],
                     3: [(1, "I", "user", ""), (2, "K", "assistant", "Why?")],
                     4: [(1, "K", "user", "A" * 100_000 + "?  "), (2, "R", "assistant", "Well.")]}
    assert [t.count() for t in repair_conversations(table.limit(0))] == [0, 0]
