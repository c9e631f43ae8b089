"""Repairs against a search of all edits. All chat turns here are made up for the test."""

import random
import re

import pytest

from eventlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place long, cost string"


def all_edits(turns, most=9):
    """Cost and audit of the best of all edits whose cost stays within a limit that deleting everything meets."""
    found = repair.faults(turns)
    best = 2 * len(turns), "D" * len(turns)

    def go(at, roles, audit, cost):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        for role in "ua":
            go(at, roles + role, audit + "I", cost + 5)
        if at < len(turns):
            go(at + 1, roles, audit + "D", cost + 2)
            if found[at] not in ("blank", "duplicate"):
                more = 5 if found[at] else 0
                go(at + 1, roles + (turns[at][0][:1] or "?"), audit + "K", cost + more)
                for role in "ua":
                    go(at + 1, roles + role, audit + "R", cost + 1 + more)
    go(0, "", "", 0)
    return best


def conversation(draw, n):
    texts = ["Yes.", "No!", "And then", " \t", "", "Why?", "Well. ", "So it was."]
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), draw.choice(texts) if draw.random() < .6 else f"Line {draw.random()}.")
            for _ in range(n)]


@pytest.mark.parametrize("part", [200, 3, 1])
def test_audits_match_a_search_of_all_edits(monkeypatch, part):
    monkeypatch.setattr(repair, "PART", part)
    draw = random.Random(part)
    for n in [*range(8)] * 25:
        turns = conversation(draw, n)
        options = [repair.edits(role, fault) for (role, _), fault in zip(turns, repair.faults(turns))]
        cost, audit = repair.cheapest(options)
        assert (cost, audit) == all_edits(turns), turns
        roles = "".join(role[0] for role, _ in repair.apply(turns, audit))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_take_linear_time():
    turns = [(("user", "assistant")[i % 2], f"Line {i}.") for i in range(30_000)]
    turns[10_001:10_001] = [("user", "cut off in")]
    cost, audit = repair.cheapest([repair.edits(role, fault) for (role, _), fault in zip(turns, repair.faults(turns))])
    assert (cost, audit) == (2, "K" * 10_001 + "D" + "K" * 19_999)


def test_repaired_rows(spark):
    rows = [(1, 3, "assistant", "Good."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
            (2, None, None, None), (2, 5, "user", "One."), (2, 9, "user", "Two."), (3, None, None, "x"),
            (4, 7, "user", "b."), (4, 7, "assistant", "a.")]
    places = {8: 0, 9: 1}
    data = spark.createDataFrame([(*r, places.get(i, 0), "x") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in repair.repair(data, ("turn", "place")).collect()}
    assert tuple(got[1])[1:8] == (1, 0, 1, 0, 1, 2, "KKDK")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Good.")]
    assert tuple(got[2])[1:8] == (3, 1, 0, 0, 2, 3, "DKR")
    assert tuple(got[3])[1:] == (0, 0, 0, 1, 0, 2, "D", [])
    assert got[4].audit == "KK"
    assert {r.conv_id: r.audit for r in repair.repair(data).collect()}[4] == all_edits([("assistant", "a."), ("user", "b.")])[1]


def test_no_rows(spark):
    assert repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
