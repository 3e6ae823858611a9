"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from airlake.llm import conversation_repair as repair

TURN = "conv_id long, turn long, role string, text string, pos string, audit int"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _search(roles: str, faults: str) -> tuple[int, str]:
    """Cheapest first, then first in ASCII order: the first complete repair taken from the heap."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(roles) and state in (0, 3):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        steps = [(2, "I", 0, r) for r in "ua"]
        if i < len(roles):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state))
            if faults[i] not in "bd":
                worse = faults[i] == "t"
                steps += [(worse, "K", 1, roles[i]), *((2 + worse, "R", 1, r) for r in "ua")]
        for more, letter, used, role in steps:
            if (state, role) in NEXT:
                heapq.heappush(heap, (cost + more, edits + letter, i + used, NEXT[state, role]))


@pytest.mark.parametrize("roles", ["sua-", "ua", "uuuuuus"])
def test_edits_match_search(roles):
    rng = random.Random(roles)
    for _ in range(500):
        n = rng.randint(0, 14)
        turns = "".join(rng.choice(roles) for _ in range(n)), "".join(rng.choice("----bdt") for _ in range(n))
        assert repair.cheapest_edits(*turns) == _search(*turns), turns


def test_a_million_equal_turns_are_one_step():
    cost, edits = repair.cheapest_edits("u" * 1_000_000, "-" * 1_000_000)
    assert cost == 2 * 500_000 and len(edits) == 1_000_000


def _row(found, *columns):
    return tuple(found[c] for c in columns)


def test_summary(spark, monkeypatch):
    monkeypatch.setattr(repair, "SLICE_BITS", 1)
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "assistant", "Yes"),
            (2, None, None, None), (2, 5, "user", " \n"), (3, 0, "assistant", "Well!"),
            *[(4, t, "user", "Same.") for t in (7, 7, 9)]]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURN)
    got = {r.conv_id: r for r in repair.repair_summary(turns).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert _row(got[1], *columns) == (1, 0, 1, 1, 1, 4, "KKDK")
    assert _row(got[2], *columns) == (0, 2, 0, 0, 1, 6, "DD")
    assert _row(got[3], *columns) == (0, 0, 0, 0, 0, 2, "IK")
    assert _row(got[4], *columns) == (1, 0, 2, 0, 2, 8, "KDDI")
    texts = {1: "system:Be brief.\nuser:Hi.\nassistant:Yes", 2: "", 3: "user:\nassistant:Well!",
             4: "user:Same.\nassistant:"}
    assert {c: r.repaired_sha256 for c, r in got.items()} == {
        c: hashlib.sha256(t.encode()).hexdigest() for c, t in texts.items()}


def test_one_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(30_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(" made up.")).alias("text"))
    found = repair.repair_summary(turns).first()
    assert (found.cost, found.audit, found.illegal) == (0, "K" * 30_000, 0)
    assert repair.repair_summary(turns.limit(0)).collect() == []
