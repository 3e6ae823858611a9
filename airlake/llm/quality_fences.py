"""Quality rules whose limits follow the documents of each language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Measure -> margin between the group's high quantile and the limit.  It keeps a group of uniform
# documents from rejecting a document for one symbol or one repeated line.
SHARES = {"symbols_per_word": 0.02, "duplicate_line_share": 0.1, "repeated_word_share": 0.1,
          "mean_word_length": 1.0}
HIGH = 0.9
#: Documents of a source that weigh as much as all of its language.
LANGUAGE_WEIGHT = 200
#: Relative width of a sketch's bins.
BIN_WIDTH = 0.01

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    inside = bytearray(len(words))
    mark = b"\x01" * window
    for at, words_here in enumerate(windows):
        if seen[words_here] > 1:
            inside[at:at + window] = mark
    return inside.count(1)


def measure(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; all zero for NULL."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), len(text) - sum(map(data.count, (bytes([b]) for b in WHITE_SPACE))),
            sum(map(data.count, (bytes([b]) for b in SYMBOLS))), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([measure(t) for t in batch["text"]], columns=COUNTS,
                                  index=batch.index, dtype="int64")
            yield pd.concat([batch[["doc_id", "lang", "source"]], counts], axis=1)
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "lang", "source", "text").mapInPandas(each, schema)


def _high(bins: DataFrame, *group: str) -> DataFrame:
    """``n`` and the ``HIGH`` quantile of every group's sketch: the upper edge of the bin it lies in."""
    merged = bins.groupBy(*group, "measure", "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group, "measure")
    upto = F.sum("n").over(whole.orderBy("bin"))
    reached = merged.withColumns({"upto": upto, "size": F.sum("n").over(whole)}).where(
        F.col("upto") >= HIGH * F.col("size"))
    edge = F.min(F.coalesce(F.pow(F.lit(1 + BIN_WIDTH), F.col("bin")), F.lit(0.0)))
    return reached.groupBy(*group, "measure").agg(F.max("size").alias("n"), edge.alias("high"))


def adaptive_limits(shares: DataFrame) -> DataFrame:
    """Upper limits of every measure for each language and source (``of_lang``, ``of_source``).

    A limit is a high value of the group plus the measure's margin, so it follows the group also
    where most documents share one value, and can be stricter than the base rule.  The high value is
    the mean of the source's and the language's ``HIGH`` quantiles, weighted by the source's
    documents and ``LANGUAGE_WEIGHT``: it moves smoothly as a source grows.

    Quantiles come from sketches that count values in bins of equal relative width.  Tasks count side
    by side and counts add up, so the same documents always give the same limits.
    """
    def bin_of(share: str) -> Column:
        return F.when(F.col(share) > 0, F.ceil(F.log(share) / F.log(F.lit(1 + BIN_WIDTH))))

    measures = F.array(*[F.struct(F.lit(s).alias("measure"), bin_of(s).alias("bin")) for s in SHARES])
    bins = materialize(shares.select("lang", "source", F.explode(measures).alias("m")).groupBy(
        "lang", "source", "m.measure", "m.bin").agg(F.count("*").alias("n")), "sketches")
    of_lang = _high(bins, "lang").select(
        F.col("lang").alias("any_source"), F.col("measure").alias("of"), F.col("high").alias("all_high"))
    both = _high(bins, "lang", "source").join(
        of_lang, F.col("lang").eqNullSafe(F.col("any_source")) & (F.col("measure") == F.col("of")))
    high = ((F.col("n") * F.col("high") + LANGUAGE_WEIGHT * F.col("all_high"))
            / (F.col("n") + LANGUAGE_WEIGHT))
    return both.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(*[
        F.max(F.when(F.col("measure") == s, high + margin)).alias(f"max_{s}") for s, margin in SHARES.items()])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and keep those within the limits of their language and source.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of the words in repeated windows), the measured shares and
    ``kept``.  A document that fails the base rule is never kept and does not shape the limits.
    NULL and blank texts have no words and fail.  Documents with NULL ``lang`` or ``source`` form
    groups of their own.
    """
    counts = materialize(text_counts(docs), "quality").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    words = F.greatest("n_words", F.lit(1))
    shares = counts.select(
        "*", (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (F.col("word_chars") / words).alias("mean_word_length"))
    limits = adaptive_limits(shares.where("NOT base_failed"))
    same = (F.col("lang").eqNullSafe(F.col("of_lang"))
            & F.col("source").eqNullSafe(F.col("of_source")))
    within = F.lit(True)
    for share in SHARES:
        within &= F.col(share) <= F.col(f"max_{share}")
    return shares.join(limits, same, "left").select(
        "doc_id", *COUNTS, "base_failed", *SHARES,
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
