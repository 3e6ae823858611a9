"""Hard negatives: for an anchor and a positive, other-label vectors that score nearly as high.

Every vector is cut into segments that are known by their mean and deviation.  The product of two
segments lies within the product of their means, plus or minus that of their deviations (each times
the segment's length), which bounds the score of two vectors.  Coarse segments rule rows out first,
finer ones refine what is left, and only the rest is scored exactly.

Anchors are searched in blocks of bounded size that every task holds; all rows stay where they are.

Rows with a NULL label, a NULL vector or any component that is NULL or not finite take no part.
Components that a shorter vector lacks count as zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.sources.tables import spread

SEGMENTS = (4, 16)          # segments of a vector, coarse to fine
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 256
BLOCK_BYTES = 64_000_000    # the most that one block of anchors may take in every task
LONG = np.iinfo(np.int64)


class Summary(NamedTuple):
    """Mean and deviation of each segment, both times the root of the segment's length."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, segments: int) -> Summary:
        parts = vectors.reshape(len(vectors), segments, vectors.shape[1] // segments)
        root = parts.shape[2] ** 0.5
        return cls(parts.mean(2) * root, parts.std(2) * root)

    def bounds(self, other: Summary) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every vector here with every vector of ``other``."""
        middle, reach = self.means @ other.means.T, self.deviations @ other.deviations.T
        slack = 1 + 1e-9 * (np.abs(middle) + reach)
        return middle - reach - slack, middle + reach + slack


def whole_vectors(arrays: pd.Series, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, with zeros up to ``width``."""
    out = np.zeros((len(arrays), width))
    for row, values in zip(out, arrays):
        row[:min(len(values), width)] = values[:width]
    return np.floor(out * scale)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, as Python integers where doubles are too short."""
    reach = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] * ROWS_AT_ONCE
    if reach < 2 ** 53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(a) @ whole(b).T


class Search:
    """The best ``k`` rows for each query: an anchor, the scores allowed, the same or another label."""

    def __init__(self, anchors: dict, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                 same_label: bool):
        self.anchors, self.owner, self.low, self.high = anchors, owner, low, high
        self.k, self.same_label = k, same_label
        self.scores = np.full((len(owner), k), -np.inf, object)
        self.ids = np.full((len(owner), k), LONG.max)
        self.floor = low.copy()             # least score that can still enter a query's best
        self.summaries = [Summary.of(anchors["vectors"], s) for s in SEGMENTS]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        summaries = [Summary.of(vectors, s) for s in SEGMENTS]
        for start in range(0, len(self.anchors["ids"]), ANCHORS_AT_ONCE):
            chunk = slice(start, start + ANCHORS_AT_ONCE)
            first, last = np.searchsorted(self.owner, [start, start + ANCHORS_AT_ONCE])
            if first < last:
                self._add_to(chunk, slice(first, last), ids, labels, vectors, summaries)

    def _add_to(self, chunk: slice, queries: slice, ids, labels, vectors, summaries) -> None:
        owner = self.owner[queries] - chunk.start
        size = len(self.anchors["ids"][chunk])
        least, most = np.full(size, np.inf), np.full(size, -np.inf)
        np.minimum.at(least, owner, self.floor[queries])
        np.maximum.at(most, owner, self.high[queries])
        left = np.arange(len(ids))
        for mine, rows in zip(self.summaries, summaries):
            low, high = Summary(*(m[chunk] for m in mine)).bounds(Summary(*(r[left] for r in rows)))
            left = left[((high >= least[:, None]) & (low <= most[:, None])).any(0)]
        if not len(left):
            return
        scores = products(self.anchors["vectors"][chunk], vectors[left])
        fits = self.anchors["labels"][chunk, None] == labels[left]
        fits = (fits == self.same_label) & (self.anchors["ids"][chunk, None] != ids[left])
        # Rows are in order of their ids, so the place breaks ties.
        ranked = scores * ROWS_AT_ONCE - np.arange(len(left))
        mine = scores[owner]
        ok = fits[owner] & (mine >= self.floor[queries, None]) & (mine <= self.high[queries, None])
        hit = np.flatnonzero(ok.any(1))
        if not len(hit):
            return
        ranked = np.where(ok[hit], -ranked[owner[hit]], np.inf)
        k = min(self.k, len(left))
        best = np.argpartition(ranked, k - 1, axis=1)[:, :k]
        found = np.where(np.take_along_axis(ok[hit], best, 1), np.take_along_axis(mine[hit], best, 1), -np.inf)
        at = hit + queries.start
        both = np.concatenate([self.scores[at], found.astype(object)], 1)
        both_ids = np.concatenate([self.ids[at], np.where(found == -np.inf, LONG.max, ids[left][best])], 1)
        order = np.lexsort((both_ids, -both), axis=1)[:, :self.k]
        self.scores[at] = np.take_along_axis(both, order, 1)
        self.ids[at] = np.take_along_axis(both_ids, order, 1)
        self.floor[at] = np.maximum(self.low[at], self.scores[at, -1].astype(float))

    def results(self) -> pd.DataFrame:
        """``query``, ``vec_id`` and ``score`` of everything found."""
        query, place = np.nonzero(self.scores > -np.inf)
        score = [min(max(int(s), LONG.min), LONG.max) for s in self.scores[query, place]]
        return pd.DataFrame({"query": query, "vec_id": self.ids[query, place], "score": score})


def _best(rows: DataFrame, width: int, scale: int, k: int, *query) -> DataFrame:
    """The best ``k`` of all rows for each query, with their ``rank``; see :class:`Search`."""
    shared = rows.sparkSession.sparkContext.broadcast(query)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, owner, low, high, same_label = shared.value
        found = Search(anchors, owner, low, high, k, same_label)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE]
                found.add(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                          whole_vectors(part["embedding"], width, scale))
        yield found.results()

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInPandas(search, "query long, vec_id long, score long").distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` says which rows are anchors.
    A score is the inner product of the components floor(scale * x).  Positives are the
    ``positives`` best other rows of the anchor's label.  Negatives have another label and a score
    within ``percent`` of the positive's; the ``negatives`` best are returned.  Equal scores are
    ordered by ``vec_id``; a row that is repeated whole counts once.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    chosen = rows.where(anchor).dropDuplicates(["vec_id"])
    n, longest = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = -(-max(longest or 0, 1) // SEGMENTS[-1]) * SEGMENTS[-1]
    blocks = max(1, -(-n * width * 16 // BLOCK_BYTES))
    rows = spread(rows)
    return reduce(DataFrame.unionByName, [
        _mine_block(rows, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), width,
                    positives, negatives, percent, scale) for block in range(blocks)])


def _mine_block(rows: DataFrame, chosen: DataFrame, width: int, positives: int, negatives: int,
                percent: tuple[int, int], scale: int) -> DataFrame:
    block = chosen.toPandas()
    anchors = {"ids": block["vec_id"].to_numpy(np.int64), "labels": block["label"].to_numpy(),
               "vectors": whole_vectors(block["embedding"], width, scale)}
    each, free = np.arange(len(block)), np.full(len(block), np.inf)
    found = _best(rows, width, scale, positives, anchors, each, -free, free, True).toPandas()
    found = found.sort_values(["query", "rank"])
    owner, score = found["query"].to_numpy(np.int64), found["score"].to_numpy(object)
    low, high = (-(-score * percent[0] // 100), score * percent[1] // 100)
    pairs = rows.sparkSession.createDataFrame(pd.DataFrame({
        "query": np.arange(len(found)), "anchor_id": anchors["ids"][owner],
        "positive_id": found["vec_id"].to_numpy(np.int64), "positive_score": score.astype(np.int64)}),
        "query long, anchor_id long, positive_id long, positive_score long")
    best = _best(rows, width, scale, negatives, anchors, owner, low.astype(float), high.astype(float), False)
    return best.join(F.broadcast(pairs), "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
