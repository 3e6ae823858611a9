"""Hard negatives against a sort of all scores, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airlake.llm import hard_negatives

VECTOR = "vec_id long, embedding array<float>, label int, query long, rank string"


def _expected(rows) -> set:
    known = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in known
                        if i != anchor)
        for best, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -s) for s, i, same in scored if not same and -30 * best <= -100 * s <= -90 * best]
            out |= {(anchor, positive, rank, i, -best, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


def _mine(spark, rows) -> list:
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTOR).repartition(3)
    return [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]


@pytest.mark.parametrize("block_bytes", [64_000_000, 1000])
def test_matches_sorted_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [rng.choice((0.25, 0.5)) * c + rng.gauss(0, .2) for c in centres[i % 4]], rng.randint(0, 2))
            for i in range(150)]
    rows += [(200 + i, rows[1][1], i % 3) for i in range(60)]       # one vector many times
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [math.nan] * 20, 1), (303, [math.inf], 1),
           (304, rows[0][1], None), (310, [], 0), (311, [1.0], 1), (320, [0.5] * 20, 2), (320, [0.5] * 20, 2)]
    got = _mine(spark, rows + odd)
    assert len(got) == len(set(got)) and set(got) == _expected(rows + odd) and got


def test_nothing_to_mine(spark):
    assert _mine(spark, []) == []
    assert _mine(spark, [(10, [1.0], 1), (11, [1.0], 2)]) == []


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0 ** 20 + i, 3.0], int(i > 2)) for i in range(8)]
    rows += [(8, [2.0 ** 19, 1.0], 1)]
    assert set(_mine(spark, rows)) == _expected(rows) != set()


def test_bounds_hold():
    rng = hard_negatives.np.random.default_rng(3)
    a, b = rng.normal(1, 5, (30, 64)), rng.normal(-1, 9, (40, 64))
    for segments in (1, 4, 16, 64):
        low, high = hard_negatives.Summary.of(a, segments).bounds(hard_negatives.Summary.of(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
