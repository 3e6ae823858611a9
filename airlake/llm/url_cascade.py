"""URL allow and block lists held in cascades of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_LEVELS = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def candidate_rules(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule that could fit a URL: each parent domain with each beginning of the path.

    Only beginnings as long as some listed rule's path can be a rule, so no others are made.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n))
                      for n in sorted(set(path_lengths))])
    rules = F.flatten(F.transform(domains, lambda d: F.transform(heads, lambda h: F.concat(d, h))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_compact(rules), lambda a, b: F.length(b) - F.length(a)))


class BloomLevel:
    """A Bloom filter as an array of 64-bit words, probed by double hashing."""

    def __init__(self, size: int, probes: int, seed: int):
        self.size, self.probes, self.seed = size, probes, seed
        self.words = np.zeros((size + 63) // 64, np.uint64)

    def hashes(self, key: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), key)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        h = hashes.astype(np.int64).view(np.uint64)
        step = (h >> np.uint64(32)) | np.uint64(1)
        turns = np.arange(self.probes, dtype=np.uint64)[:, None]
        return ((h & np.uint64(0xFFFFFFFF)) + turns * step) % np.uint64(self.size)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = self.positions(hashes)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def fill(self, keys: DataFrame) -> BloomLevel:
        """Set the bits of all keys; each task sends only the words that it touched."""
        def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = np.unique(self.positions(batch["h"].to_numpy()))
                word, start = np.unique(at >> np.uint64(6), return_index=True)
                bits = np.uint64(1) << (at & np.uint64(63))
                merged = np.bitwise_or.reduceat(bits, start) if len(at) else bits
                yield pd.DataFrame({"word": word.astype(np.int64), "bits": merged.view(np.int64)})

        rows = (keys.select(self.hashes(F.col("key")).alias("h"))
                .mapInPandas(words, "word long, bits long")
                .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
        self.words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
        return self


class FilterCascade:
    """Exact membership of a corpus's keys in a list, in little more space than the list.

    The first level holds the listed keys.  The next holds the corpus's keys that the first wrongly
    accepts, the third the listed keys that the second wrongly accepts, and so on until a level
    makes no mistake.  A key's answer is the parity of the first level that rejects it.  The answer
    is exact for every key of the universe that the cascade was built over, and only for those.
    """

    def __init__(self, levels: list[BloomLevel]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, universe_size: int) -> FilterCascade:
        """``listed`` and ``universe`` have a string column ``key`` without NULLs.

        The first level's error rate is set by the ratio of the two sizes, so that it wrongly
        accepts about as many keys as are listed, whatever the size of the corpus: all levels
        together, which travel to every task, take a few bytes for each listed key and doubling of
        the corpus.
        """
        inside, outside = materialize(listed.distinct(), "listed"), universe
        held, levels = inside.count(), []
        error = min(0.5, max(held, 1) / (max(universe_size, 1) * math.sqrt(2)))
        while held:
            if len(levels) == MAX_LEVELS:
                raise RuntimeError("the filter cascade does not end")
            probes = max(1, round(-math.log2(error)))
            level = BloomLevel(max(64, math.ceil(held * probes / math.log(2))), probes,
                               len(levels)).fill(inside)
            wrong = _accepted(outside, level).distinct()
            if not levels:
                wrong = wrong.subtract(inside)
            levels.append(level)
            inside, outside, error = materialize(wrong, "listed"), inside, 0.5
            held = inside.count()
        return cls(levels)

    def hash_columns(self, keys: Column) -> list[Column]:
        return [F.transform(keys, level.hashes) for level in self.levels]

    def has(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Membership of keys given by their hashes for each level."""
        n = len(hashes[0]) if hashes else 0
        answer, open_keys = np.zeros(n, bool), np.arange(n)
        for depth, (level, h) in enumerate(zip(self.levels, hashes)):
            accepted = level.has(h[open_keys])
            answer[open_keys[accepted]] = depth % 2 == 0
            open_keys = open_keys[accepted]
        return answer


def _accepted(keys: DataFrame, level: BloomLevel) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[level.has(batch["h"].to_numpy()), ["key"]]
    return keys.select("key", level.hashes(F.col("key")).alias("h")).mapInPandas(each, "key string")


def _sets(frame: pd.DataFrame, names: list[str]) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, np.int64), *frame[name]]) for name in names]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its
    host and all subdomains, where the URL's path starts with the rule's path.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path as one text, NULL if none fits) and
    ``verdict`` (``otherwise`` if none fits).  A URL that is NULL or has no ``://`` has an empty
    host and path, which no rule fits.  Repeated rules count once; of two verdicts for one rule,
    ``block`` holds.

    No page is joined with the rules: one cascade tells which of a URL's possible rules are listed,
    a second which of the listed rules block.
    """
    rules = rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = [row.n for row in rules.select("n").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fits", candidate_rules(F.col("host"), F.col("path"), lengths))
    size = urls.agg(F.sum(F.size("fits"))).first()[0] or 0
    listed = FilterCascade.build(rules.select("key"), urls.select(F.explode("fits").alias("key")),
                                 size)
    blocked = FilterCascade.build(rules.where("verdict = 'block'").select("key"),
                                  rules.select("key"), rules.count())
    in_list = [f"listed_{i}" for i in range(len(listed.levels))]
    in_block = [f"blocked_{i}" for i in range(len(blocked.levels))]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count = batch["fits"].map(len).to_numpy(np.int64)
            end = np.cumsum(count)
            hit = np.flatnonzero(listed.has(_sets(batch, in_list)))
            row, first = np.unique(np.searchsorted(end, hit, "right"), return_index=True)
            best = hit[first]
            blocks = np.zeros(len(best), bool)
            if in_block:
                blocks = blocked.has([h[best] for h in _sets(batch, in_block)])
            rule = np.full(len(batch), None, object)
            verdict = np.full(len(batch), otherwise, object)
            rule[row] = [batch["fits"].iloc[r][i]
                         for r, i in zip(row, best - (end - count)[row])]
            verdict[row] = np.where(blocks, "block", "allow") if len(row) else []
            yield batch[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    hashed = urls.select(
        "*", *[h.alias(n) for h, n in zip(listed.hash_columns(F.col("fits")), in_list)],
        *[h.alias(n) for h, n in zip(blocked.hash_columns(F.col("fits")), in_block)])
    return hashed.mapInPandas(
        each, "page_id long, host string, path string, rule string, verdict string")
