"""Document quality from gradient-boosted trees over statistics of the text.

Statistics are cut into a few bins each, so that a tree's splits follow from histograms of gradients.
All trees have the same depth and lie in three flat arrays: a batch of documents walks down a tree
with one array lookup for each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.sources.tables import spread

# Kinds of bytes whose shares are measured; all bytes above 127 belong to letters of other alphabets.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
         b".,;:?'\"()-", b"!", b"|<>{}[]=/\\", b"#$%&*+@^_~`", bytes(range(128, 256))]
_KIND_OF = np.array([[byte in kind for kind in KINDS] for byte in range(256)], float)
STATISTICS = len(KINDS) + 7


def text_statistics(text: str | None) -> np.ndarray:
    """Length, shares of the kinds of bytes, and the shape of words and lines of a whole text."""
    data = (text or "").encode(errors="replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF / max(len(data), 1)
    n, different = len(words), set(words)
    return np.concatenate([shares, [
        np.log1p(len(data)), np.log1p(n), sum(map(len, words)) / max(n, 1), len(different) / max(n, 1),
        max(map(len, different), default=0), n / max(len(lines), 1),
        1 - len(set(lines)) / max(len(lines), 1)]])


class Forest(NamedTuple):
    """Boosted trees of equal depth: split statistics and limits by inner node, scores by leaf."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``statistics``."""
        total, rows = np.full(len(statistics), self.start), np.arange(len(statistics))
        inner = self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(statistics), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (statistics[rows, features[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_forest(statistics: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 4,
                bins: int = 64, rate: float = 0.2, shrink: float = 1.0) -> Forest:
    """Fit the trees to 0/1 labels by Newton steps on the logistic loss.

    Without rows every score is one half; with labels of one kind only, scores stay near that kind.
    """
    n, width = statistics.shape
    share = (good.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    edges = np.quantile(statistics, np.arange(1, bins) / bins, axis=0).T if n else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, statistics.T)], 1)
    cells = binned + np.arange(width) * bins            # one histogram cell for each statistic and bin
    inner, total = 2 ** depth - 1, np.full(n, start)
    features, limits = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees if n else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = good - chance, chance * (1 - chance)
        node = np.zeros(n, int)
        for level in range(depth):
            first, size = 2 ** level - 1, 2 ** level
            place = (cells + (node - first)[:, None] * width * bins).ravel()
            sums = [np.bincount(place, np.repeat(w, width), size * width * bins)
                    .reshape(size, width, bins).cumsum(2) for w in (slope, bend)]
            (left, below), (all_slope, all_bend) = sums, (s[:, :, -1:] for s in sums)
            gain = left ** 2 / (below + shrink) + (all_slope - left) ** 2 / (all_bend - below + shrink)
            gain[:, :, -1] = (all_slope ** 2 / (all_bend + shrink))[:, :, 0] + 1e-9     # no split
            best = gain.reshape(size, -1).argmax(1)
            feature, cut = best // bins, best % bins
            here = slice(first, first + size)
            features[tree, here] = feature
            limits[tree, here] = np.where(cut < bins - 1, edges[feature, np.minimum(cut, bins - 2)], np.inf)
            at = node - first
            node = 2 * node + 1 + (binned[np.arange(n), feature[at]] > cut[at])
        leaf = node - inner
        step = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + shrink)
        leaves[tree] = rate * step
        total += leaves[tree][leaf]
    return Forest(start, features, limits, leaves)


def learn_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 50_000, **settings) -> Forest:
    """Fit a forest to ``labels.quality`` (0 or 1) of at most ``sample_rows`` labelled documents.

    The sample is drawn by a hash of ``doc_id``.  Rows without a label, or with another one, are not
    used.  Only statistics of the sampled texts reach the driver.
    """
    sample = (labels.where("quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["quality"].astype(float), "statistics": [
                text_statistics(t) for t in batch["text"]]})

    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInPandas(measure, "good double, statistics array<double>").toPandas())
    return grow_forest(np.array(rows["statistics"].tolist()).reshape(-1, STATISTICS),
                       rows["good"].to_numpy(float), **settings)


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text.

    A NULL text counts as empty; repeated rows are scored each.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([text_statistics(t) for t in batch["text"]]).reshape(-1, STATISTICS)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": forest.score(found)})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return spread(documents.select("doc_id", "text")).mapInPandas(judge, f"doc_id {doc_id}, score double")
