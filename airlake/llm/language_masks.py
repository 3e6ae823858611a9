"""Language identification by Bloom filters that answer for all languages at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
#: Labelled documents to learn from, for each language.
TRAINING_DOCS = 10_000
#: A gram is listed for a language from this share of the language's grams, so that a language
#: lists at most 1 / LEAST_SHARE of them, and from this part of its share in any other language.
LEAST_SHARE = 1e-5
LEAST_PART = 0.1
PROBES = 4
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """A 64-bit hash for every run of ``GRAM`` characters of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    size = max(0, len(codes) - GRAM + 1)
    hashes = np.zeros(size, np.uint64)
    for i in range(GRAM):
        hashes = (hashes ^ codes[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class LanguageMasks:
    """A Bloom filter for each language, stored slot by slot.

    Each slot holds one bit for every language, in words of 64, so the same probes answer for all of
    them: the common bits of a gram's slots are the languages that list it.
    """

    def __init__(self, listed: dict[str, np.ndarray]):
        self.languages = sorted(listed)
        most = max((len(g) for g in listed.values()), default=1)
        self.size = np.uint64(max(64, math.ceil(most * PROBES / math.log(2))))
        self.slots = np.zeros((len(self.languages) // 64 + 1, int(self.size)), np.uint64)
        self.false_hits = np.zeros(len(self.slots) * 64)
        for i, language in enumerate(self.languages):
            slots, bit = self.slots[i // 64], np.uint64(1 << i % 64)
            for at in self._probes(listed[language]):
                slots[at] |= bit
            self.false_hits[i] = (np.count_nonzero(slots & bit) / int(self.size)) ** PROBES

    def _probes(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for i in range(PROBES):
            yield (hashes + np.uint64(i) * step) % self.size

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that lists most of the text's grams, and that share of them."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        hashes = grams(text)
        hits = np.zeros((len(self.slots), 64), np.int64)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            masks = np.full((len(self.slots), len(part)), ~np.uint64(0))
            for at in self._probes(part):
                masks &= self.slots[:, at]
            for word, mask in zip(hits, masks):
                bits = np.unpackbits(mask.view(np.uint8), bitorder="little").reshape(-1, 64)
                word += bits.sum(axis=0, dtype=np.int64)
        shares = (hits.ravel() / len(hashes) - self.false_hits) / (1 - self.false_hits)
        best = int(np.argmax(shares[:len(self.languages)]))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def train(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageMasks:
    """Learn from ``text`` and ``lang`` of about ``training_docs`` documents a language."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    share = labelled.groupBy("lang").agg(
        F.least(F.lit(1.0), training_docs / F.count("*")).alias("share"))
    million = 1_000_000
    # One row for each language: texts are not shuffled to meet it.
    chosen = labelled.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(million)) < F.col("share") * million)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                found, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": found.view(np.int64), "n": n})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    size = totals.groupBy("lang").agg(F.sum("n").alias("size"))
    shares = totals.join(size, "lang").select("lang", "gram", (F.col("n") / F.col("size")).alias("s"))
    frequent = shares.where(F.col("s") >= LEAST_SHARE)
    listed = frequent.groupBy("gram").agg(
        F.max("s").alias("most"), F.collect_list(F.struct("lang", "s")).alias("in")).select(
        "gram", F.explode(F.filter("in", lambda x: x["s"] >= LEAST_PART * F.col("most"))
                          ["lang"]).alias("lang")).toPandas()
    return LanguageMasks({str(language): part["gram"].to_numpy(np.int64).view(np.uint64)
                          for language, part in listed.groupby("lang")})


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every whole text of ``docs`` after learning from ``labelled``.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1: the share of the text's grams that the
    language lists).  Only the text counts.  NULL texts and texts without a letter are ``und`` with
    score 0, as is everything when there is nothing to learn from.
    """
    model = train(labelled)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            guesses = [model.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [g[0] for g in guesses],
                                "score": [g[1] for g in guesses]})

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id long, lang_pred string, score double")


def label_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang`` as their texts have it, less those in which no language can be told."""
    model = train(labelled)
    at = docs.columns.index("lang")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text)[0] for text in batch["text"].to_pylist()]
            labels = pa.array(found, batch.schema.field(at).type)
            kept = pa.array([language != UNKNOWN for language in found], pa.bool_())
            yield batch.set_column(at, batch.schema.field(at), labels).filter(kept)

    return docs.mapInArrow(each, docs.schema)
