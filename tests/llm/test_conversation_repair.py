"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from innsure.llm.conversation_repair import ASSISTANT, BROKEN, DUE, SOUND, START, SYSTEM, USER, faults, repair_conversations, repaired

STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def all_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits, tried one by one; of several, the first in the alphabet."""
    found = faults(turns)

    @lru_cache(None)
    def rest(at: int, state: int, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and state in (START, ASSISTANT) else []
        steps = [(5, "I", (at, int(DUE[state]), inserted + 1))] if inserted < 3 else []
        if at < len(turns):
            steps.append((2, "D", (at + 1, state, 0)))
            if found[at] in (SOUND, BROKEN):
                more, own = 5 * (found[at] == BROKEN), STATES.get(turns[at][0][:1])
                steps.append((1 + more, "R", (at + 1, int(DUE[state]), 0)))
                if own == DUE[state] or (own == SYSTEM and state == START):
                    steps.append((more, "K", (at + 1, own, 0)))
        for cost, letter, following in steps:
            after = rest(*following)
            ways.append((cost + after[0], letter + after[1]))
        return min(ways, default=(10**6, ""))

    return rest(0, START, 0)


def test_cheapest_and_first_of_all_edits():
    pick = random.Random(2)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " "], ["a.", "b", "c!", " ", "d?", "e.", "f."]
    turns = [[(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(0, 9))] for _ in range(800)]
    for own, (*_, cost, audit, result) in zip(turns, repaired([(list(range(len(t))), t) for t in turns]), strict=True):
        assert (cost, audit) == all_edits(own)
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in result))


def test_faults_of_turns():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", "\n "), ("user", "\n "), ("user", "so"), ("user", "so \n"), ("user", "　")]
    assert faults(turns) == [0, 2, 0, 1, 1, 3, 3, 3]


def test_odd_rows(spark):
    """NULLs, repeated rows, a conversation without turns, and a column named like a result."""
    rows = [
        (1, 0, "user", "Well?", "x"), (1, 3, "assistant", "Yes.", "x"), (1, 3, "assistant", "Yes.", "x"),
        (2, None, "user", "A.", None), (2, None, None, "B.", None), (None, 1, "user", None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    named = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, named).collect()}
    assert set(found) == {1, 2, 3, None}
    assert found[1][1:8] == (2, 0, 1, 0, 1, 2, "KKD")
    assert [tuple(t) for t in found[1].repaired] == [("user", "Well?"), ("assistant", "Yes.")]
    assert found[2][1:8] == (0, 0, 0, 0, 1, 2, "RR") and found[None][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert found[3][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(turns.limit(0)).count() == 0
