"""Each aircraft's flights in turn: how late it last landed, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import clock_value, nan_to_null

SLOT = ["tail_number", "year", "month", "day", "scheduled_departure"]


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """One row per flown flight with what its aircraft did before.

    Cancelled flights, and those without a tail number or a readable scheduled departure, are left
    out.  A flight's previous flights are all those of the aircraft at the latest strictly earlier
    scheduled time: records that repeat or contradict each other share a time.  ``inbound_delay`` is
    their largest arrival delay, ``same_day`` says whether they have the flight's date, ``in_place``
    whether one of them went to the airport that the flight leaves from.

    Flights are reduced to one row for each aircraft and minute before they are ordered, so repeated
    records add nothing to the ordering and change no row but their own.
    """
    clock = clock_value("scheduled_departure").try_cast("int")
    legs = flights.where("cancelled = 0 AND tail_number IS NOT NULL").select(
        *SLOT[:4], clock.alias("scheduled_departure"), "origin_airport", "destination_airport",
        nan_to_null("departure_delay").alias("departure_delay"),
        nan_to_null("arrival_delay").alias("arrival_delay")).where("scheduled_departure IS NOT NULL")
    slots = legs.groupBy(*SLOT).agg(F.max("arrival_delay").alias("delay"),
                                    F.collect_set("destination_airport").alias("airports"))
    earlier = F.lag(F.struct("year", "month", "day", "delay", "airports")).over(
        Window.partitionBy("tail_number").orderBy(*SLOT[1:]))
    return legs.join(slots.select(*SLOT, earlier.alias("before")), SLOT, "left").select(
        *SLOT, "origin_airport", "departure_delay", F.col("before.delay").alias("inbound_delay"),
        ((F.col("before.year") == F.col("year")) & (F.col("before.month") == F.col("month"))
         & (F.col("before.day") == F.col("day"))).alias("same_day"),
        F.array_contains("before.airports", F.col("origin_airport")).alias("in_place"))


# DuckDB statement of the same result by comparing every flight with all earlier ones.
AIRCRAFT_ROTATIONS_SQL = """
WITH legs AS (
    SELECT row_number() OVER () AS id, tail_number, year, month, day,
           CAST(scheduled_departure AS INTEGER) AS scheduled_departure, origin_airport,
           destination_airport, CASE WHEN NOT isnan(departure_delay) THEN departure_delay END AS departure_delay,
           CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END AS arrival_delay,
           CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + CAST(scheduled_departure AS INTEGER) AS at
    FROM flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND TRY_CAST(scheduled_departure AS INTEGER) IS NOT NULL),
latest AS (
    SELECT a.id, max(b.at) AS at
    FROM legs a JOIN legs b ON a.tail_number = b.tail_number AND b.at < a.at GROUP BY a.id)
SELECT a.tail_number, a.year, a.month, a.day, a.scheduled_departure, a.origin_airport, a.departure_delay,
       max(b.arrival_delay) AS inbound_delay, l.at // 10000 = a.at // 10000 AS same_day,
       bool_or(b.destination_airport = a.origin_airport) AS in_place
FROM legs a LEFT JOIN latest l ON a.id = l.id
LEFT JOIN legs b ON b.tail_number = a.tail_number AND b.at = l.at
GROUP BY a.id, a.at, l.at, a.tail_number, a.year, a.month, a.day, a.scheduled_departure,
         a.origin_airport, a.departure_delay
"""
