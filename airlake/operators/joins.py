"""Star-schema joins: carrier lookup and the denormalised Gold rows.

Dimensions are broadcast only after their size in bytes has been checked
against a bound.  A dimension above the bound is joined by a shuffle, where
adaptive execution still splits a skewed hub airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import nan_to_null
from airlake.schemas import GOLD_COLUMNS

# Largest table, in bytes of its values written out as text, that is shipped whole to every task.
BROADCAST_BYTE_LIMIT = 100_000_000


def is_bounded(dim: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``dim`` has at most ``max_bytes`` bytes and may be broadcast.

    Measuring is one small job over the (small, or written-once) table.  Past
    the bound callers leave the join to a shuffle.
    """
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def with_carrier(flights: DataFrame, airlines: DataFrame, how: str = "inner",
                 name_col: str = "airline_name", broadcastable: bool | None = None) -> DataFrame:
    """Attach the carrier name (``airlines.airline``) to each flight.

    Codes match exactly.  ``how="inner"`` drops flights whose code is not in
    ``airlines``; a repeated code repeats the flight.
    """
    dim = airlines.select(F.col("iata_code").alias("_carrier_code"),
                          F.col("airline").alias(name_col))
    if broadcastable is None:
        broadcastable = is_bounded(dim)
    if broadcastable:
        dim = F.broadcast(dim)
    joined = flights.join(dim, flights["airline"] == dim["_carrier_code"], how)
    return joined.drop("_carrier_code")


def flights_with_carrier(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights that have a known carrier, with the carrier's name."""
    return with_carrier(flights, airlines).select(
        "year", "month", "day", "airline", "airline_name", "flight_number",
        "origin_airport", "destination_airport", "cancelled", "arrival_delay")


def gold_rows(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
              keep: list[str] | None = None) -> DataFrame:
    """Flights left-joined to airports (as origin and as destination) and airlines.

    Orphan codes keep their flight with NULL names; a duplicated dimension
    code multiplies the flight, as an SQL left join does.  NaN delays become
    NULL.  ``keep`` names extra flight columns to carry through.
    """
    bounded = is_bounded(airports) and is_bounded(airlines)

    def dim(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if bounded else df

    origin = dim(airports.select(F.col("iata_code").alias("_o_code"),
                                 F.col("airport").alias("origin_airport_name"),
                                 F.col("city").alias("origin_city"),
                                 F.col("state").alias("origin_state")))
    dest = dim(airports.select(F.col("iata_code").alias("_d_code"),
                               F.col("airport").alias("destination_airport_name")))
    carrier = dim(airlines.select(F.col("iata_code").alias("_a_code"),
                                  F.col("airline").alias("airline_name")))
    joined = (flights
              .join(origin, flights["origin_airport"] == origin["_o_code"], "left")
              .join(dest, flights["destination_airport"] == dest["_d_code"], "left")
              .join(carrier, flights["airline"] == carrier["_a_code"], "left"))
    measures = {"departure_delay", "arrival_delay", "distance", "air_system_delay",
                "airline_delay", "weather_delay", "late_aircraft_delay", "security_delay"}
    cols = [nan_to_null(c).alias(c) if c in measures else F.col(c) for c in GOLD_COLUMNS]
    return joined.select(*cols, *[F.col(c) for c in (keep or [])])


def _nn(c: str) -> str:
    return f"CASE WHEN isnan(f.{c}) THEN NULL ELSE f.{c} END AS {c}"


# DuckDB statements of the joins, as checks of the code above.
GOLD_SQL = f"""
SELECT f.year, f.month, f.day, f.origin_airport, o.airport AS origin_airport_name,
       o.city AS origin_city, o.state AS origin_state, f.destination_airport,
       d.airport AS destination_airport_name, a.airline AS airline_name,
       {_nn("departure_delay")}, {_nn("arrival_delay")}, f.cancelled, f.cancellation_reason,
       {_nn("distance")}, {_nn("air_system_delay")}, {_nn("airline_delay")},
       {_nn("weather_delay")}, {_nn("late_aircraft_delay")}, {_nn("security_delay")}
FROM flights f
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code
LEFT JOIN airlines a ON f.airline = a.iata_code
"""

FLIGHTS_WITH_CARRIER_SQL = """
SELECT f.year, f.month, f.day, f.airline, a.airline AS airline_name, f.flight_number,
       f.origin_airport, f.destination_airport, f.cancelled, f.arrival_delay
FROM flights f JOIN airlines a ON f.airline = a.iata_code
"""
