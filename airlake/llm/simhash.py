"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.components import connected_components
from airlake.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = 5
TREE_SIZE = 20_000
FRONTIER = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of a text's word shingles, as a signed long."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest, n, ones = xxhash.xxh64_digest, 0, np.zeros(64, np.int64)
    while part := b"".join([digest(s, 42) for s in itertools.islice(shingles, 1 << 16)]):
        bits = np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, 64)
        n += len(bits)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(
                [fingerprint(t, shingle_words) for t in batch["text"]], np.int64)})
    return docs.select("doc_id", "text").mapInPandas(each, "doc_id long, fingerprint long")


class ShardTrees:
    """BK-trees over many shards at once, held in arrays.

    The first member of a shard is its root.  The others hang below the child edge labelled with
    their bit distance to the root, and so on down, exactly as if inserted one by one.
    """

    def __init__(self, codes: np.ndarray, shard: np.ndarray):
        n = len(codes)
        self.codes = codes
        self.edge = np.zeros(n, np.int64)
        parent = np.full(n, -1)
        rest, group = np.arange(n), np.unique(shard, return_inverse=True)[1]
        self.root = np.zeros(n, np.int64)
        first = True
        while len(rest):
            _, head, label = np.unique(group, return_index=True, return_inverse=True)
            node = rest[head][label]
            if first:
                self.root[rest], first = node, False
            below = rest != node
            rest, node = rest[below], node[below]
            distance = np.bitwise_count(codes[rest] ^ codes[node]).astype(np.int64)
            group = node * 65 + distance
            parent[rest], self.edge[rest] = node, distance
        self.children = np.argsort(parent, kind="stable")
        self.start = np.searchsorted(parent[self.children], np.arange(n))
        self.count = np.searchsorted(parent[self.children], np.arange(n), "right") - self.start

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) pairs at most ``radius`` bits apart, inside each query's shard."""
        found, node = [], self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.codes[queries] ^ self.codes[node]).astype(np.int64)
            near = (distance <= radius) & (queries != node)
            found.append((queries[near], node[near]))
            fan = self.count[node]
            at = np.repeat(self.start[node] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
            child = self.children[at]
            follow = np.abs(self.edge[child] - np.repeat(distance, fan)) <= radius
            queries, node = np.repeat(queries, fan)[follow], child[follow]
        return tuple(np.concatenate(x) for x in zip(*found))


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes that the links (a, b) connect; a class is named by its smallest index."""
    while len(a):
        x, y = label[a], label[b]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(up := label[label], label):
            label = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _shard_links(frame: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Enough links to connect all members that the shards' trees connect."""
    codes = frame["fingerprint"].to_numpy().view(np.uint64)
    trees = ShardTrees(codes, frame["cell"].to_numpy())
    size = np.bincount(trees.root, minlength=len(codes))[trees.root]
    label = np.arange(len(codes))
    part = np.cumsum(size) // FRONTIER
    for queries in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(part)) + 1):
        label = _join_labels(label, *trees.within(queries, radius))
    member = frame["member"].to_numpy()
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pd.DataFrame({"a": member[linked], "b": member[label[linked]]})


def _whole_cells(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search batch by batch, holding back the last cell until all of it has arrived."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        done = int(np.searchsorted(held["cell"].to_numpy(), held["cell"].iloc[-1])) if len(held) else 0
        if done:
            yield _shard_links(held.iloc[:done], radius)
            held = held.iloc[done:].reset_index(drop=True)
    if held is not None and len(held):
        yield _shard_links(held, radius)


def near_links(codes: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS,
               tree_size: int = TREE_SIZE) -> DataFrame:
    """Links that connect all fingerprints at most ``radius`` bits apart.

    ``codes`` holds distinct ``fingerprint`` values with a ``member`` number each.  Two such
    fingerprints agree on at least ``blocks - radius`` of ``blocks`` bit blocks, so they meet in a
    shard keyed by those blocks.  Each shard becomes BK-trees of at most ``2 * tree_size`` nodes: a
    larger shard is dealt into parts, and every two parts meet in one cell.  More blocks make
    smaller shards, for more rows.
    """
    width = [(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]
    block = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1)
             for lo, hi in width]
    keys = F.array(*[F.xxhash64(F.lit(i), *[block[j] for j in chosen]) for i, chosen in
                     enumerate(itertools.combinations(range(blocks), blocks - radius))])
    rows = codes.select("fingerprint", "member", F.explode(keys).alias("shard"))
    parts = rows.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1").select(
        "shard", F.ceil(F.col("n") / tree_size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    cells = (rows.join(parts, "shard").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell"), "fingerprint", "member"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "member")
            .mapInPandas(lambda batches: _whole_cells(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the smallest ``doc_id`` reachable, the document itself included).  Texts are compared by
    their white-space separated words, A-Z lower-cased; a text of fewer words than a shingle is one
    shingle, and NULL or wordless texts have fingerprint zero and link like any other.  An empty
    table gives an empty result; further columns of ``docs`` are ignored.

    Copies collapse into one fingerprint before the search, so their number does not matter.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash")
    codes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")),
                        "simhash")
    component = connected_components(near_links(codes, radius))
    named = codes.join(component, F.col("member") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
