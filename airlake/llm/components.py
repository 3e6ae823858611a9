"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import materialize


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """(node, other, low): every pair with the smallest number in the node's neighbourhood."""
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(low.select("node", F.least("node", "low").alias("low")), "node")


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that they can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, self-links and NULLs do
    not matter.  Returns ``node``, ``component`` for every linked node but the smallest of its
    component, which goes without saying.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node of the neighbourhood, until nothing moves; the number of rounds grows with the logarithm
    of the longest chain.  Each round is written out, so a lost executor restarts from there.
    """
    pairs = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                     F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while (now := _digest(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        larger = _toward_minimum(both).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        smaller = _toward_minimum(larger)
        pairs = materialize(
            smaller.select("node", F.col("low").alias("other")).unionByName(
                smaller.select(F.col("other").alias("node"), F.col("low").alias("other")))
            .where("node <> other").distinct(), "links")
    return pairs.select("node", F.col("other").alias("component"))
