"""Benchmark passages in training documents, found through an FM-index of each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: A document is contaminated if one in so many of its words lies in a benchmark passage.
ONE_IN = 20
SAMPLE = 8
MAX_BENCHMARK_WORDS = 20_000_000

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """All windows of all benchmark items, as numbers of the benchmark's own words."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        rows, owner = [], []
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                part = ids[at:at + window]
                rows.append(part + [0] * (window - len(part)))
                owner.append(item)
        self.words = np.array(rows, np.int64).reshape(-1, window)
        self.length = np.count_nonzero(self.words, axis=1)
        self.owner = np.array(owner, np.int64)


class WaveletRanks:
    """Counts of any symbol before any place of a sequence, one bit level after another."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.shifts, self.levels = range(bits - 1, -1, -1), []
        for shift in self.shifts:
            ones = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        packed, before, _ = level
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, level in zip(self.shifts, self.levels):
            up = (symbol >> shift & 1).astype(bool)
            a, b = self._ones(level, start), self._ones(level, at)
            start, at = np.where(up, level[2] + a, start - a), np.where(up, level[2] + b, at - b)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for level in self.levels:
            a = self._ones(level, at)
            up = self._ones(level, at + 1) > a
            found = found << 1 | up
            at = np.where(up, level[2] + a, at - a)
        return found


class FMIndex:
    """Full-text index of a sequence of word numbers.

    An end mark, smaller than any word, makes all suffixes differ; words count from 1 inside.
    """

    def __init__(self, text: np.ndarray, sample: int = SAMPLE):
        text = np.append(text.astype(np.int64) + 1, 0)
        n, order, rank = len(text), None, text
        reach = 1
        while True:
            ahead = np.zeros(n, np.int64)
            if order is not None:
                ahead[:n - reach] = rank[reach:] + 1
                reach *= 2
            key = rank * (n + int(text.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            step = np.diff(key[order]) != 0
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(step)])
            if step.all() or reach >= n:
                break
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletRanks(text[order - 1], max(1, int(text.max()).bit_length()))
        self.sample = sample
        self.sampled = order % sample == 0
        self.place = np.where(self.sampled, order, -1)[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [first, last) of the suffixes that begin with each phrase, from its last word back."""
        first = np.zeros(len(phrases), np.int64)
        last = np.full(len(phrases), len(self.sampled))
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            alive = alive[(length[alive] >= back) & (first[alive] < last[alive])]
            word = phrases[alive, length[alive] - back] + 1
            known = word < len(self.before) - 1
            last[alive[~known]] = first[alive[~known]]
            alive, word = alive[known], word[known]
            for bound in (first, last):
                bound[alive] = self.before[word] + self.ranks.rank(word, bound[alive])
        return first, last

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text places of suffix rows: step back word by word to a row whose place is stored."""
        place, steps = np.empty(len(row), np.int64), 0
        open_rows = np.arange(len(row))
        while len(open_rows):
            known = self.sampled[row]
            place[open_rows[known]] = self.place[self.sample_rank[row[known]]] + steps
            open_rows, row, steps = open_rows[~known], row[~known], steps + 1
            word = self.ranks.symbol(row)
            row = self.before[word] + self.ranks.rank(word, row)
        return place


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def search_shard(texts: list[str | None], phrases: Phrases) -> pd.DataFrame:
    """``n_words``, ``n_hit``, ``items`` and ``spans`` for each text of one shard.

    Words that no benchmark item has cannot be part of a passage, nor can runs of known words
    shorter than the shortest phrase; the index holds the rest.
    """
    known = phrases.vocabulary.get
    numbers = [[known(w, 0) for w in words_of(t)] for t in texts]
    n_words = np.array([len(x) for x in numbers], np.int64)
    first_word = np.cumsum(n_words + 1) - n_words - 1
    words = np.zeros(int((n_words + 1).sum()), np.int64)
    for at, ids in zip(first_word, numbers):
        words[at:at + len(ids)] = ids
    start, end = _runs(words > 0)
    long_runs = end - start >= phrases.length.min(initial=WINDOW)
    hit, pairs = np.zeros(len(words) + 1, np.int64), np.zeros((0, 2), np.int64)
    if long_runs.any() and len(phrases.owner):
        start, end = start[long_runs], end[long_runs] + 1
        size = end - start
        origin = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        index = FMIndex(words[origin])
        first, last = index.search(phrases.words, phrases.length)
        count = np.maximum(last - first, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[phrase]
        at = origin[index.locate(row)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + phrases.length[phrase], -1)
        doc = np.searchsorted(first_word, at, "right") - 1
        pairs = np.unique(np.stack([doc, phrases.owner[phrase]], axis=1), axis=0)
    start, end = _runs(np.cumsum(hit) > 0)
    doc = np.searchsorted(first_word, start, "right") - 1
    items: list[list] = [[] for _ in texts]
    spans: list[list] = [[] for _ in texts]
    for d, item in pairs.tolist():
        items[d].append(item)
    for d, a, b in zip(doc.tolist(), start - first_word[doc], end - first_word[doc]):
        spans[d].append({"first_word": int(a), "end_word": int(b)})
    n_hit = np.bincount(doc, end - start, len(texts)).astype(np.int64)
    return pd.DataFrame({"n_words": n_words, "n_hit": n_hit, "items": items, "spans": spans})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of every whole text that lie in a passage of a benchmark item.

    A passage is any ``WINDOW`` consecutive words of an item, or the whole of a shorter one.  Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``items`` (``item_id`` of the items found), ``spans`` (merged
    word ranges to remove) and ``contaminated`` (a hit, and at least one word in ``ONE_IN`` hit).
    NULL texts have no words, and NULL or wordless items no passages.

    Each batch of documents is a shard with an index of its own.  The benchmark travels to every
    task, so it may hold at most ``MAX_BENCHMARK_WORDS`` words; more are refused, not cut.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 2 * MAX_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has {size} characters; pass it in parts")
    rows = benchmark.where("item_id IS NOT NULL").select("item_id", "text").collect()
    phrases = Phrases([(r.item_id, r.text) for r in rows])

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = search_shard(batch["text"].tolist(), phrases)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id long, n_words long, n_hit long, items array<long>, "
              "spans array<struct<first_word: long, end_word: long>>").withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {ONE_IN} * n_hit >= n_words"))
