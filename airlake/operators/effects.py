"""What carrier, airports, aircraft, month and hour each add to the arrival delay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import clock_value, month_label, nan_to_null
from airlake.session import materialize

FACTORS = ["airline", "origin_airport", "destination_airport", "tail_number", "month", "hour"]
# Levels besides those of the largest factor whose equations the driver solves, at most 134 MB.
DIRECT_LEVELS = 4096
LEVELS_AT_ONCE = 256
RESULT = "factor string, level string, flights long, mean_delay double, adjusted_delay double"


def _times(together: DataFrame, x: np.ndarray) -> np.ndarray:
    """Product of ``x`` with the symmetric table ``i``, ``j``, ``n`` of flights that two levels share."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(x))
        for batch in batches:
            i, j, n = (batch[c].to_numpy() for c in ("i", "j", "n"))
            total += np.bincount(i, n * x[j], len(x)) + np.bincount(j, n * x[i], len(x))
        yield pd.DataFrame({"at": np.arange(len(x)), "value": total})

    summed = together.mapInPandas(part, "at long, value double").groupBy("at").agg(F.sum("value"))
    product = np.zeros(len(x))
    for at, value in summed.collect():
        product[at] = value
    return product


def _direct(together: DataFrame, flights: np.ndarray, delays: np.ndarray, n: int, first: int,
            shrinkage: float) -> np.ndarray:
    """Effects from the normal equations, the ``first`` levels being eliminated where they are counted.

    No two of these levels share a flight, so each is a division.  The driver solves for the others
    and the constant, whose equations are sums over the eliminated levels.  ``delays`` sum up to zero
    over all flights.
    """
    # Columns: the other levels, the constant, and the right-hand side.
    width = len(flights) - first + 2

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), LEVELS_AT_ONCE):
                rows = batch.iloc[start:start + LEVELS_AT_ONCE]
                level = rows["i"].to_numpy()
                shared = np.zeros((len(rows), width))
                for k, (j, count) in enumerate(zip(rows["j"], rows["n"])):
                    shared[k, j - first] = count
                kept = level >= first
                total[level[kept] - first] += shared[kept]
                total[:, level[kept] - first] += shared[kept].T
                gone, level = shared[~kept], level[~kept]
                gone[:, -2], gone[:, -1] = flights[level], delays[level]
                total -= gone.T @ (gone / (flights[level, None] + shrinkage))
        yield pd.DataFrame({"at": np.arange(width), "line": [line.tobytes() for line in total]})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(line) for line in lines["line"]], axis=0)
        return pd.DataFrame({"at": lines["at"].iloc[:1], "line": [total.tobytes()]})

    # So few tasks that their sums together are no larger than the table of counts may be.
    by_level = together.repartition(first // width + 1, "i").groupBy("i").agg(
        F.collect_list("j").alias("j"), F.collect_list("n").alias("n"))
    lines = by_level.mapInPandas(part, "at int, line binary").groupBy("at").applyInPandas(
        add, "at int, line binary").collect()
    table = np.zeros((width, width))
    for at, line in lines:
        table[at] = np.frombuffer(line)
    others = flights[first:]
    table[:-2, :-2] += np.diag(others + shrinkage)
    table[:-2, -2] += others
    table[-2, :-2] += others
    table[:-2, -1] += delays[first:]
    # A level that shares no flight with any other counts here, too.
    share = flights[:first] / (flights[:first] + shrinkage)
    table[-2, -2:] = n - share @ flights[:first], -share @ delays[:first]
    solved = np.linalg.solve(table[:-1, :-1], table[:-1, -1])
    effects = np.concatenate([np.zeros(first), solved[:-1]])
    rest = delays - flights * solved[-1] - _times(together, effects)
    effects[:first] = (rest / (flights + shrinkage))[:first]
    return effects


def _solve(together: DataFrame, flights: np.ndarray, delays: np.ndarray, n: int, mean: float, first: int,
           shrinkage: float, within: float) -> np.ndarray:
    """Effects by conjugate gradients on the normal equations, the constant being eliminated.

    They start from the direct solution, which leaves them nothing to do but to check it, unless more
    than ``DIRECT_LEVELS`` levels follow the ``first`` ones.

    No direction of the equations is flatter than ``shrinkage``, so a remainder of ``shrinkage`` times
    ``within`` bounds the error of every effect by ``within``.
    """
    def image_of(x: np.ndarray) -> np.ndarray:
        return scale * x + _times(together, x) - flights * (flights @ x / n)

    scale = flights + shrinkage
    effects, rest = np.zeros(len(flights)), delays - flights * mean
    if len(flights) - first <= DIRECT_LEVELS:
        effects = _direct(together, flights, rest, n, first, shrinkage)
        rest = rest - image_of(effects)
    ahead = rest / scale
    step, power = ahead, rest @ ahead
    while np.linalg.norm(rest) > shrinkage * within:
        image = image_of(step)
        length = power / (step @ image)
        effects, rest = effects + length * step, rest - length * image
        ahead = rest / scale
        power, before = rest @ ahead, power
        step = ahead + power / before * step
    return effects


def delay_effects(flights: DataFrame, shrinkage: float = 10.0, within: float = 1e-4) -> DataFrame:
    """Mean and adjusted arrival delay for each level of every factor.

    A flight's arrival delay is modelled as a constant plus one effect for each factor, fitted by
    least squares with ``shrinkage`` (above 0) times the sum of squared effects added.
    ``adjusted_delay`` is the constant plus the level's effect: the delay to expect if all else were
    usual.  Effects are exact to ``within`` minutes.  Cancelled flights and those without an arrival
    delay take no part.  A NULL or unreadable level adds nothing and has no row.

    The flights are read once, to count how many each two levels share.  The solver works on these
    counts, whose number follows the fleet and the network.  The factor with the most levels is solved
    where its counts are; the driver gets one number a level, and one for each two levels of the others.
    """
    spark = flights.sparkSession
    hour = F.floor(clock_value("scheduled_departure") / 100).cast("int").cast("string")
    levels = {**{c: F.col(c) for c in FACTORS[:4]}, "month": month_label("month"), "hour": hour}
    rows = materialize(flights.where("cancelled = 0").select(
        nan_to_null("arrival_delay").alias("delay"), *[level.alias(c) for c, level in levels.items()]
    ).where("delay IS NOT NULL"), "delay-factors")
    n, mean = rows.agg(F.count("*"), F.avg("delay")).first()
    means = rows.unpivot("delay", FACTORS, "factor", "level").where("level IS NOT NULL").groupBy(
        "factor", "level").agg(F.count("*").alias("flights"), F.sum("delay").alias("total")).collect()
    if not means:
        return spark.createDataFrame([], RESULT)

    index = StringIndexer(inputCols=FACTORS, outputCols=[f"{c}_at" for c in FACTORS],
                          handleInvalid="keep").fit(rows)
    number, places = {}, []
    largest_first = sorted(zip(FACTORS, index.labelsArray), key=lambda factor: -len(factor[1]))
    for c, labels in largest_first:
        # The place after the last label stands for a missing level.
        at = F.col(f"{c}_at").cast("int")
        places.append(F.when(at < len(labels), at + len(number)))
        number.update({(c, level): len(number) + k for k, level in enumerate(labels)})
    # Written once, as otherwise each pair of factors would look its levels up again.
    at = materialize(index.transform(rows).select(*[p.alias(f"p{k}") for k, p in enumerate(places)]),
                     "delay-levels")
    both = [F.struct(F.col(a).alias("i"), F.col(b).alias("j"))
            for k, a in enumerate(at.columns) for b in at.columns[k + 1:]]
    together = materialize(
        at.select(F.inline(F.array(*both))).where("i IS NOT NULL AND j IS NOT NULL")
        .groupBy("i", "j").agg(F.count("*").alias("n")), "shared-flights")

    counts, totals = np.zeros(len(number)), np.zeros(len(number))
    for row in means:
        at = number[row.factor, row.level]
        counts[at], totals[at] = row.flights, row.total
    effects = _solve(together, counts, totals, n, mean, len(largest_first[0][1]), shrinkage, within)
    constant = mean - counts @ effects / n
    return spark.createDataFrame(
        [(r.factor, r.level, r.flights, r.total / r.flights,
          float(constant + effects[number[r.factor, r.level]])) for r in means], RESULT)
