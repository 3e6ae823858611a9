"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Every turn is kept, given another role or deleted, and turns can be inserted; blank and repeated
turns must go.  The cheapest edits follow from a dynamic program over four states.  Equal turns in a
row advance it together: their transition is a min-plus matrix whose powers of two are cached.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
taken by number, NULL first, ties by role and text.  A NULL role or text counts as one blank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import materialize

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
ALTERNATING = {"su", "ua", "au"}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SPOKEN = [2, 2, 3, 2]       # the state after the one role that may be inserted or assigned
ROLE_INTO = {2: "user", 3: "assistant"}
TO_END = (0, 2 * INSERT_COST, INSERT_COST, 0)       # what the missing turns at the end cost

SLICE_BITS = 13             # turns of a conversation that are gathered at once, as a power of two
FACTS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string")
TURNS = "conv_id long, place long, role string, text string"


@lru_cache(maxsize=None)
def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edits, cost, next state) for one turn; ``symbol`` holds its role's initial and its fault."""
    role, fault = symbol
    found, before = [], ""
    for _ in range(3):
        spent = INSERT_COST * len(before)
        found.append((before + "D", spent + DELETE_COST, state))
        if fault not in "bd":
            spent += TRUNCATED_COST * (fault == "t")
            if (state, role) in KEPT:
                found.append((before + "K", spent, KEPT[state, role]))
            found.append((before + "R", spent + REROLE_COST, SPOKEN[state]))
        before, state = before + "I", SPOKEN[state]
    return sorted(found)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> list[list[float]]:
    """Least costs from state to state over 2^k equal turns."""
    if k == 0:
        return [[min((cost for _, cost, to in _choices(symbol, start) if to == end),
                     default=float("inf")) for end in range(4)] for start in range(4)]
    half = _power(symbol, k - 1)
    return [[min(half[start][mid] + half[mid][end] for mid in range(4)) for end in range(4)]
            for start in range(4)]


def _ahead(symbol: str, k: int, after: tuple) -> tuple:
    """Least cost to the end from each state before 2^k equal turns, given that after them."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in _power(symbol, k))


@lru_cache(maxsize=1 << 14)
def _unroll(symbol: str, k: int, state: int, after: tuple) -> tuple[str, int]:
    """The first of the cheapest edits of 2^k equal turns in alphabetical order, and the next state."""
    if k == 0:
        best = min(cost + after[to] for _, cost, to in _choices(symbol, state))
        return next((edits, to) for edits, cost, to in _choices(symbol, state)
                    if cost + after[to] == best)
    middle = _ahead(symbol, k - 1, after)
    first, state = _unroll(symbol, k - 1, state, tuple(c - min(middle) for c in middle))
    second, state = _unroll(symbol, k - 1, state, after)
    return first + second, state


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair: K(eep), R(erole), D(elete) and I(nsert), in order.

    ``roles`` has the initial of each turn's role, ``faults`` ``b`` for blank, ``d`` for repeated,
    ``t`` for truncated and ``-`` for none.  Of equally cheap repairs the first in ASCII order counts.
    """
    blocks, start, n = [], 0, len(roles)
    while start < n:
        symbol, end = (roles[start], faults[start]), start + 1
        while end < n and (roles[end], faults[end]) == symbol:
            end += 1
        name = "".join(("-", symbol[1]) if symbol[1] in "bd" else symbol)
        blocks += [(name, k) for k in range((end - start).bit_length()) if end - start >> k & 1]
        start = end
    ahead = [TO_END]
    for block in reversed(blocks):
        ahead.append(_ahead(*block, ahead[-1]))
    cost, state, edits = ahead.pop()[0], 0, []
    for block in blocks:
        after = ahead.pop()
        letters, state = _unroll(*block, state, tuple(c - min(after) for c in after))
        edits.append(letters)
    return int(cost), "".join(edits) + "I" * (TO_END[state] // INSERT_COST)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, slices in zip(batch["conv_id"], batch["slices"]):
            roles = "".join(s["roles"] for s in slices)
            faults = "".join(s["faults"] for s in slices)
            known = [s for s in slices if s["turns"]]
            gaps = 0
            if known:
                turns = sum(s["turns"] for s in known)
                turns -= sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
                gaps = known[-1]["high"] - known[0]["low"] + 1 - turns
            illegal = sum(a + b not in ALTERNATING for a, b in zip(roles, roles[1:]))
            rows.append((conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal,
                         *cheapest_edits(roles, faults)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FACTS.split(", ")])


def in_order(conversations: DataFrame) -> DataFrame:
    """All turns, written in order, numbered by ``pos``; equal turns spread over partitions too."""
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    keys = ["conv_id", "turn", "role", "text"]
    return materialize(turns.repartitionByRange(*keys, F.rand(0)).sortWithinPartitions(*keys)
                       .withColumn("pos", F.monotonically_increasing_id()), "turns")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits (``audit``) of every conversation of :func:`in_order`.

    Texts stay where they are; two letters for each turn are gathered, a slice at a time.  The
    letters of one conversation meet in one task, as does the audit, which is no shorter.
    """
    visible = F.rtrim("text", F.lit(BLANKS))
    facts = turns.select(
        "conv_id", "pos", "turn", F.substring("role", 1, 1).alias("role"),
        F.when(visible == "", "b").when(~F.right(visible, F.lit(1)).isin(*".!?"), "t")
        .otherwise("-").alias("fault"),
        F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role").alias("h2"))
    first = facts.groupBy("conv_id", "h1", "h2").agg(F.min("pos").alias("pos")).select(
        "pos", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    turn = F.struct("pos", F.when(F.col("role").isin(*"sua"), F.col("role")).otherwise("-").alias("role"),
                    fault.alias("fault"), "turn")
    of_slice = facts.join(first, "pos", "left").groupBy(
        "conv_id", F.shiftright("pos", SLICE_BITS).alias("slice")).agg(
        F.array_sort(F.collect_list(turn)).alias("t"), F.min("turn").alias("low"),
        F.max("turn").alias("high"))
    letters = of_slice.select("conv_id", F.struct(
        "slice", F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults"),
        F.size(F.array_compact(F.array_distinct("t.turn"))).alias("turns"), "low", "high").alias("s"))
    return letters.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("s")).alias("slices")).mapInPandas(_judge, FACTS)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each conversation's edits, which come before its turns, turn by turn."""
    conv, edits, at, state, place = None, "", 0, 0, 0
    rows: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal place
        rows.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, SPOKEN[state]
            add(ROLE_INTO[state], "")

    for batch in batches:
        for new, pos, role, text in zip(batch["conv_id"], batch["pos"], batch["role"], batch["text"]):
            if pos < 0:
                insert()
                conv, edits, at, state, place = new, text, 0, 0, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = KEPT[state, role[0]]
                add(role, text)
            elif edit == "R":
                state = SPOKEN[state]
                add(ROLE_INTO[state], text)
        yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])
        rows.clear()
    insert()
    yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered by ``place``.

    Those of one conversation stand together and in order in one partition.  They pass through its
    task as a stream, so that a conversation of any length takes little memory.
    """
    plans = repairs.select("conv_id", F.lit(-1).cast("long").alias("pos"), F.lit("").alias("role"),
                           F.col("audit").alias("text"))
    return (turns.select("conv_id", "pos", "role", "text").unionByName(plans)
            .repartition("conv_id").sortWithinPartitions("conv_id", "pos").mapInPandas(_apply, TURNS))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for new, place, role, text in zip(*(batch[c] for c in ("conv_id", "place", "role", "text"))):
            line = f"{role}:{text}".encode()
            if place == 0:
                done.append((conv, digest))
                conv, digest = new, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pd.DataFrame([(c, d.hexdigest()) for c, d in done if d], columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_summary(conversations: DataFrame) -> DataFrame:
    """Every conversation's faults and cheapest repair, with a digest of its repaired turns.

    The digest is the SHA-256 of ``role:text`` of all turns, joined by newlines.
    """
    turns = in_order(conversations)
    repairs = materialize(plan_repairs(turns), "repairs")
    digests = repaired_turns(turns, repairs).mapInPandas(
        _digest, "conv_id long, repaired_sha256 string")
    return repairs.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
