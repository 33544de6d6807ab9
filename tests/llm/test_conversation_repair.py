"""Repairs of conversations against a plain search for the cheapest edits."""

import heapq
import random

import pytest

from revlens.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations


def _brute_edits(turns):
    """Uniform-cost search over (cost, letters); turns as single letters, x for one that must go."""
    heap, done = [(0, "", 0, "start")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("start", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if turn != "x":
                cut = turn.isupper()
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", at + 1, role))
                if turn.lower() == role or turn.lower() == "s" and last == "start":
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, turn.lower()))


@pytest.mark.parametrize("longest", [8, 200])
def test_edits_are_the_cheapest_and_first(longest):
    draw = random.Random(longest)
    for _ in range(3_000 // longest):
        letters = draw.choice(["xsuaoSUAO", "uauauaxS", "ua", "ux"])
        turns = "".join(draw.choices(letters, k=draw.randint(0, longest)))
        assert cheapest_edits(turns) == _brute_edits(turns)


def test_conversations_are_repaired(spark):
    # Made-up chat turns: null numbers, roles and texts, repeats, and a conversation across stretches.
    said = [
        ("fine", 0, "system", "Be brief."), ("fine", 1, "user", "Hello?"), ("fine", 2, "assistant", "Hi! \n"),
        ("odd", None, "user", "Who?"), ("odd", 7, None, "Me."), ("odd", 7, "user", None), ("odd", 9, "user", "Who?"),
        ("blank", 1, "user", " \t"), ("blank", 1, "tool", ""),
        ("far", -900, "user", "One."), ("far", 3, "assistant", "Two"), ("far", 5_000, "user", "One."), ("far", 5_001, "assistant", "3!"),
    ]
    turns = spark.createDataFrame([(*s, 1, "x") for s in said], "conv_id string, turn long, role string, text string, cost int, stretch string")
    plans, repaired = repair_conversations(turns.repartition(3))
    assert {tuple(r) for r in plans.collect()} == {
        # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
        ("fine", 0, 0, 0, 0, 0, 0, "KKK"),
        ("odd", 1, 1, 1, 0, 3, 8, "KRDD"),
        ("blank", 0, 2, 0, 0, 1, 6, "DD"),
        ("far", 5_898, 0, 1, 1, 0, 6, "KDDK"),
    }
    result = {}
    for row in repaired.orderBy("conv_id", "stretch").collect():
        result.setdefault(row.conv_id, []).extend((t.role, t.text) for t in row.turns)
    assert result == {
        "fine": [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi! \n")],
        "odd": [("user", "Who?"), ("assistant", "Me.")],
        "blank": [],
        "far": [("user", "One."), ("assistant", "3!")],
    }
    assert {r.conv_id for r in conversation_digests(repaired).collect()} == {"fine", "odd", "far"}
    assert all(table.isEmpty() for table in repair_conversations(turns.limit(0)))
