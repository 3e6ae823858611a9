"""Row-level preparation: typing, filling, flags and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import nan_to_null


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; two names that fold together are an error."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after folding: {df.columns}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order and types; absent ones become NULL."""
    present = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def silver_input(flights: DataFrame) -> DataFrame:
    """The nine columns the Silver rollups read, typed and filled.

    ``cancelled`` NULL becomes 0 and ``weather_delay`` NULL or NaN becomes 0;
    the two delays keep NULL and lose NaN.
    """
    return flights.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.col("airline").cast("string").alias("airline"),
        F.col("origin_airport").cast("string").alias("origin_airport"),
        F.coalesce(F.col("cancelled").cast("int"), F.lit(0)).alias("cancelled"),
        nan_to_null(F.col("departure_delay").cast("double")).alias("departure_delay"),
        nan_to_null(F.col("arrival_delay").cast("double")).alias("arrival_delay"),
        F.coalesce(nan_to_null(F.col("weather_delay").cast("double")), F.lit(0.0))
        .alias("weather_delay"),
    )


def flight_flags(flights: DataFrame) -> DataFrame:
    """Delayed, cancelled and on-time indicators, and delays hidden for cancelled flights."""
    dep = nan_to_null("departure_delay")
    arr = nan_to_null("arrival_delay")
    cancelled = F.col("cancelled") == 1
    return flights.select(
        "year", "month", "day", "airline", "origin_airport",
        F.when(dep > 0, 1).otherwise(0).alias("delayed"),
        F.when(cancelled, 1).otherwise(0).alias("cancelled_flag"),
        F.when(arr <= 15, 1).otherwise(0).alias("on_time"),
        F.when(~cancelled | F.col("cancelled").isNull(), dep).alias("departure_delay_kept"),
        F.when(~cancelled | F.col("cancelled").isNull(), arr).alias("arrival_delay_kept"),
    )


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    cond = None
    for c in columns:
        field = df.schema[c].dataType
        ok = nan_to_null(c).isNotNull() if isinstance(field, (T.DoubleType, T.FloatType)) \
            else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# DuckDB statements of the row preparations, as checks of the code above.
SILVER_INPUT_SQL = f"""
SELECT year, month, day, airline, origin_airport, coalesce(cancelled, 0) AS cancelled,
       {_nn("departure_delay")} AS departure_delay, {_nn("arrival_delay")} AS arrival_delay,
       coalesce({_nn("weather_delay")}, 0.0) AS weather_delay
FROM flights
"""

FLIGHT_FLAGS_SQL = f"""
SELECT year, month, day, airline, origin_airport,
       CASE WHEN {_nn("departure_delay")} > 0 THEN 1 ELSE 0 END AS delayed,
       CASE WHEN cancelled = 1 THEN 1 ELSE 0 END AS cancelled_flag,
       CASE WHEN {_nn("arrival_delay")} <= 15 THEN 1 ELSE 0 END AS on_time,
       CASE WHEN cancelled = 1 THEN NULL ELSE {_nn("departure_delay")} END AS departure_delay_kept,
       CASE WHEN cancelled = 1 THEN NULL ELSE {_nn("arrival_delay")} END AS arrival_delay_kept
FROM flights
"""
