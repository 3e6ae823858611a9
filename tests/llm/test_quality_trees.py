"""The quality classifier: held-out accuracy, splits against a slow search, odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from airlake.llm import quality_trees as trees
from airlake.llm.queries import quality_scores
from source_tables import data_root

DOC = "doc_id long, text string, good int, statistics int, score string"


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_first_split_has_the_greatest_gain():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (300, 3)).astype(float)
    y = ((x[:, 1] > 2) ^ (rng.random(300) < 0.1)).astype(float)
    forest = trees.grow_forest(x, y, trees=1, depth=1)
    p = (y.sum() + 0.5) / 301
    slope, bend = y - p, p * (1 - p)

    def gain(feature, limit):
        left = x[:, feature] <= limit
        return sum(slope[s].sum() ** 2 / (bend * s.sum() + 1) for s in (left, ~left))
    best = max((gain(f, limit), f, limit) for f in range(3) for limit in range(5))
    assert (forest.features[0, 0], forest.limits[0, 0]) == best[1:]


def test_walk_matches_one_row_at_a_time():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4))
    forest = trees.grow_forest(x, (x[:, 0] * x[:, 1] > 0).astype(float), trees=5, depth=3)
    for row, score in zip(x, forest.score(x)):
        total = forest.start
        for features, limits, leaves in zip(*forest[1:]):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            total += leaves[node - 7]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_odd_texts_and_labels(spark):
    texts = [None, "", " \n\t", "word", "\x00é\U0001f600", "long line " * 100_000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1, 1, "x") for i, t in enumerate(texts)], DOC)
    labels = spark.createDataFrame([(i, q, 0) for i, q in enumerate([1, 0, None, 7, 1, 0, 1, 1])],
                                   "doc_id long, quality int, toxic int")
    for used in (labels, labels.limit(0), labels.where("quality = 1")):
        forest = trees.learn_quality(docs, used)
        got = {r.doc_id: r.score for r in trees.score_quality(docs, forest).collect()}
        assert sorted(got) == list(range(8)) and all(0 < s < 1 for s in got.values())
        assert got[0] == got[1] and got[6] == got[7]
    assert trees.score_quality(docs.limit(0), forest).collect() == []
