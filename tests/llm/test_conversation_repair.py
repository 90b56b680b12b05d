"""Repairs against a search through all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache

from crease.llm import conversation_repair as repair

# What may follow in a sound conversation: nothing said yet, after the system, the user, the assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _all_edits(initials, found):
    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(initials) and last in ("", "a") else []
        if i < len(initials):
            cost, edits = best(i + 1, last, 0)
            options.append((cost + 3, "D" + edits))
            if found[i] not in ("blank", "duplicate"):
                for role in NEXT[last]:
                    if role == initials[i] or role != "s":
                        cost, edits = best(i + 1, role, 0)
                        edit = "K" if role == initials[i] else "R"
                        options.append((cost + (found[i] == "truncated") + 2 * (edit == "R"), edit + edits))
        if inserted < 3:
            for role in set(NEXT[last]) - {"s"}:
                cost, edits = best(i, role, inserted + 1)
                options.append((cost + 2, "I" + edits))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_equal_a_search_through_all_edits():
    rng = random.Random(5)
    for _ in range(4_000):
        n = rng.randint(0, 9)
        initials = rng.choices(["u", "a", "s", "x", ""], [6, 6, 2, 1, 0.3], k=n)
        found = rng.choices([None, "truncated", "blank", "duplicate"], [6, 2, 1, 1], k=n)
        assert repair.cheapest_edits(initials, found) == _all_edits(tuple(initials), tuple(found)), (initials, found)


def test_long_conversations_are_repaired_whole():
    rng = random.Random(6)
    for size in (300, 2_000):
        initials = [rng.choice("ua") if rng.random() < 0.1 else "ua"[n % 2] for n in range(size)]
        cost, audit = repair.cheapest_edits(initials, [None] * size)
        turns = repair.apply_edits([("user" if i == "u" else "assistant", str(n)) for n, i in enumerate(initials)], audit)
        assert [role for role, _ in turns] == ["user", "assistant"] * (len(turns) // 2)
        assert cost == 2 * audit.count("R") + 2 * audit.count("I") + 3 * audit.count("D") > 0


def test_rows_per_conversation(spark):
    schema = "conv_id long, turn long, role string, text string, cost string, turns string"
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, None, None, None), (2, 3, "assistant", "Yes."),
        (None, 1, "user", "Alone."),
        (4, 0, "user", "long. " * 200_000),
    ]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    found = {r.conv_id: r for r in repair.repair_conversations(frame).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert (found[2].gaps, found[2].blank, found[2].illegal, found[2].cost, found[2].audit) == (0, 1, 1, 5, "DIK")
    assert (found[None].audit, [tuple(t) for t in found[None].repaired]) == ("KI", [("user", "Alone."), ("assistant", "")])
    assert found[4].cost == 2 and len(found[4].repaired[0].text) == 1_200_000
    assert repair.repair_conversations(frame.limit(0)).count() == 0
