"""Silver punctuality rollups.

``TALLIES`` says once what is added up over flights; ``DAILY``, ``MONTHLY`` and ``BY_AIRPORT`` say
which keys a rollup has and how its columns follow from the sums.  Sums over any finer keys -- a
batch, a day and carrier, a streaming state -- can be added up again, so tables, batches and streams
all use the same two functions, :func:`tally` and :meth:`Rollup.of`.

NULL keys form their own group, NaN counts as NULL, nothing is rounded.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import nan_to_null


# What each flight adds to its group, from ``dep`` and ``arr``, its delays without NaN.
FLOWN = "coalesce(cancelled, 0) <> 1"
TALLIES = {
    "flights": "1",
    "left_late": "if(dep > 0, 1, 0)",
    "cancelled": "if(cancelled = 1, 1, 0)",
    "unknown_cancelled": "if(cancelled IS NULL, 1, 0)",
    "dep_minutes": f"if({FLOWN}, dep, NULL)",
    "dep_known": f"if({FLOWN} AND dep IS NOT NULL, 1, 0)",
    "arr_minutes": f"if({FLOWN}, arr, NULL)",
    "arr_known": f"if({FLOWN} AND arr IS NOT NULL, 1, 0)",
    "any_arr_minutes": "arr",
    "any_arr_known": "if(arr IS NOT NULL, 1, 0)",
    "on_time": "if(arr <= 15, 1, 0)",
    "late_minutes": "greatest(coalesce(dep, 0), 0)",
    "weather_minutes": "coalesce(weather, 0)",
}


def tally(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Every tally summed per ``keys``; sums that a query does not use are pruned from its plan."""
    delays = flights.select(*keys, F.col("cancelled"), nan_to_null("departure_delay").alias("dep"),
                            nan_to_null("arrival_delay").alias("arr"),
                            nan_to_null("weather_delay").alias("weather"))
    return delays.groupBy(*keys).agg(
        *[F.sum(F.expr(each)).alias(name) for name, each in TALLIES.items()])


def add_up(tallies: DataFrame, keys: list[str]) -> DataFrame:
    """Tallies of several batches, or of finer keys, summed per ``keys``."""
    return tallies.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in TALLIES])


class Rollup(NamedTuple):
    """Keys of a rollup and its columns as expressions over the summed tallies."""

    keys: list[str]
    columns: dict[str, str]

    def of(self, tallies: DataFrame) -> DataFrame:
        """The rollup of tallies kept per these keys or any finer ones."""
        return self.finish(add_up(tallies, self.keys))

    def finish(self, sums: DataFrame) -> DataFrame:
        return sums.select(*self.keys, *[F.expr(e).alias(name) for name, e in self.columns.items()])


DAILY = Rollup(["year", "month", "day"], {
    "total_flights": "flights", "total_delayed": "left_late", "total_cancelled": "cancelled",
    "avg_departure_delay": "try_divide(dep_minutes, dep_known)",
    "avg_arrival_delay": "try_divide(arr_minutes, arr_known)"})
MONTHLY = Rollup(["month", "airline"], {
    "total_flights": "flights", "total_delayed": "left_late", "total_cancelled": "cancelled",
    "avg_arrival_delay": "try_divide(any_arr_minutes, any_arr_known)",
    "on_time_pct": "100D * on_time / flights"})
BY_AIRPORT = Rollup(["origin_airport"], {
    "total_departures": "flights", "total_delayed": "left_late", "total_cancelled": "cancelled",
    "avg_departure_delay": "try_divide(dep_minutes, dep_known)",
    "pct_weather_delay": "coalesce(try_divide(100D * weather_minutes, late_minutes), 0D)"})


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def flights_daily(flights: DataFrame) -> DataFrame:
    """Daily rollup: counts and mean delays of flights not cancelled, per calendar day."""
    return DAILY.finish(tally(flights, DAILY.keys))


def flights_monthly(flights: DataFrame) -> DataFrame:
    """Per (month, carrier), years merged: counts, mean arrival delay and on-time share."""
    return MONTHLY.finish(tally(flights, MONTHLY.keys))


def flights_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin: counts, mean departure delay and weather share of positive departure delay."""
    return BY_AIRPORT.finish(tally(flights, BY_AIRPORT.keys))


# DuckDB statements stating the three rollups, as checks of the code above.
_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_DEP = _NN.format(c="departure_delay")
_ARR = _NN.format(c="arrival_delay")
_KEPT = "coalesce(cancelled, 0) <> 1"

FLIGHTS_DAILY_SQL = f"""
SELECT year, month, day, count(*) AS total_flights,
       count(*) FILTER (WHERE {_DEP} > 0) AS total_delayed,
       count(*) FILTER (WHERE cancelled = 1) AS total_cancelled,
       avg(CASE WHEN {_KEPT} THEN {_DEP} END) AS avg_departure_delay,
       avg(CASE WHEN {_KEPT} THEN {_ARR} END) AS avg_arrival_delay
FROM flights GROUP BY year, month, day
"""

FLIGHTS_MONTHLY_SQL = f"""
SELECT month, airline, count(*) AS total_flights,
       count(*) FILTER (WHERE {_DEP} > 0) AS total_delayed,
       count(*) FILTER (WHERE cancelled = 1) AS total_cancelled,
       avg({_ARR}) AS avg_arrival_delay,
       100.0 * count(*) FILTER (WHERE {_ARR} <= 15) / count(*) AS on_time_pct
FROM flights GROUP BY month, airline
"""

FLIGHTS_BY_AIRPORT_SQL = f"""
SELECT origin_airport, count(*) AS total_departures,
       count(*) FILTER (WHERE {_DEP} > 0) AS total_delayed,
       count(*) FILTER (WHERE cancelled = 1) AS total_cancelled,
       avg(CASE WHEN {_KEPT} THEN {_DEP} END) AS avg_departure_delay,
       CASE WHEN sum(greatest(coalesce({_DEP}, 0), 0)) = 0 THEN 0.0
            ELSE 100.0 * sum(coalesce({_NN.format(c="weather_delay")}, 0))
                 / sum(greatest(coalesce({_DEP}, 0), 0)) END AS pct_weather_delay
FROM flights GROUP BY origin_airport
"""
