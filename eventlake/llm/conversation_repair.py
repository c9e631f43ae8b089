"""The cheapest edits that turn a damaged conversation into well-formed training data.

A conversation is well formed if it is empty, or an optional system turn is followed by pairs of a
user's and an assistant's turn. Rows done and the last role seen are the nodes of a lattice, edits
its edges. Dijkstra's search runs from both ends; once no cheaper path can appear, all crossings of
equal cost are compared by their edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
# What may follow what: nothing yet, a system turn, a user's turn, an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (NOTHING, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Rows searched at a time; the best way to each last role leads from one part to the next.
PART = 200
REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")

INSERTS = [("I", before, after, INSERT) for role in "ua" for before, after in FOLLOWS[role].items()]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].strip(SPACES)
        found.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def edits(role: str, fault: str) -> list[tuple[str, int, int, int]]:
    """Edits of a row as (letter, last role before, last role after, cost)."""
    found = [("D", last, last, DELETE) for last in range(4)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault else 0
        found += [("K", *step, more) for step in FOLLOWS.get(role[:1], {}).items()]
        found += [("R", *step, REROLE + more) for new in "ua" for step in FOLLOWS[new].items()]
    return found


def search(rows: list[list[tuple]], first: int, lasts: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from one last role to any of some others; among equal
    costs, the least letters in ASCII order."""
    n = len(rows)
    ahead, back = {(0, first): (0, "")}, {(n, last): (0, "") for last in lasts}
    # Keeping costs nothing, so rows nearer to the start of a search go first among equal costs.
    heaps = [(0, 0, "", first)], [(0, 0, "", last) for last in lasts]
    best = float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        reverse = heaps[1][0] < heaps[0][0]
        labels, others, heap = (back, ahead, heaps[1]) if reverse else (ahead, back, heaps[0])
        cost, done, audit, last = heappop(heap)
        at = n - done if reverse else done
        if labels[at, last] != (cost, audit):
            continue
        inner = rows[at - 1] if reverse and at else rows[at] if not reverse and at < n else []
        for step, options in ((0, INSERTS), (1, inner)):
            for letter, before, after, price in options:
                if last != (after if reverse else before):
                    continue
                node = (at - step, before) if reverse else (at + step, after)
                label = cost + price, letter + audit if reverse else audit + letter
                if node not in labels or label < labels[node]:
                    labels[node] = label
                    heappush(heap, (label[0], done + step, label[1], node[1]))
                    if node in others:
                        best = min(best, label[0] + others[node][0])
        if (at, last) in others:
            best = min(best, cost + others[at, last][0])
    crossings = [(label[0] + back[node][0], label[1] + back[node][1]) for node, label in ahead.items() if node in back]
    return min(crossings, default=None)


def cheapest(rows: list[list[tuple]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation well formed."""
    ways = {NOTHING: (0, "")}
    for start in range(0, max(len(rows), 1), PART):
        part = rows[start:start + PART]
        goals = [ENDS] if start + PART >= len(rows) else [(last,) for last in range(4)]
        found = {}
        for goal in goals:
            through = [(cost + more[0], audit + more[1]) for first, (cost, audit) in ways.items() if (more := search(part, first, goal))]
            if through:
                found[goal[0]] = min(through)
        ways = found
    return ways[NOTHING]


def apply(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of an audit."""
    rest, last, repaired = iter(turns), NOTHING, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = FOLLOWS[role[0]][last] if letter == "K" else ASSISTANT if last == USER else USER
        repaired.append((role if letter == "K" else ROLES[last], text))
    return repaired


def repair_all(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, turns in zip(batch.column(0), batch.column(1).to_pylist()):
            numbers = {t["turn"] for t in turns} - {None}
            said = [(t["role"], t["text"]) for t in turns]
            found = faults(said)
            cost, audit = cheapest([edits(role, fault) for (role, _), fault in zip(said, found)])
            illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(said))
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            rows.append((conversation.as_py(), gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                         [{"role": role, "text": text} for role, text in apply(said, audit)]))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)


def repair(rows: DataFrame, order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """Repair conversations given as rows (conv_id, turn, role, text).

    Rows come in the ``order`` of some columns, nulls first, then by role and text; other columns are
    ignored, and a null role or text counts as one space. Each row's first fault is counted: ``blank``
    without visible characters, ``duplicate`` if role and text were there before, ``truncated``
    without a final mark. ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other. The ``audit`` lists the cheapest edits: keep, rerole, delete, insert.
    No rows give no rows. A conversation comes back as one row, so it must fit into a task.
    """
    conversation = rows.schema["conv_id"]
    said = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    place = F.struct(*order).alias("place")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(place, *said, F.col("turn").cast("long").alias("turn")))).alias("rows"))
    whole = whole.select("conv_id", F.transform("rows", lambda r: F.struct(r["turn"].alias("turn"), r["role"].alias("role"), r["text"].alias("text"))).alias("rows"))
    result = f"conv_id {conversation.dataType.simpleString()}, {REPAIRED}"
    schema = pa.schema([
        ("conv_id", {"bigint": pa.int64(), "int": pa.int32()}.get(conversation.dataType.simpleString(), pa.string())),
        *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return whole.mapInArrow(lambda batches: repair_all(batches, schema), result)
