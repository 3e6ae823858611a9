"""Declared schemas and table rules of the flight star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 flight columns in the order a carrier-performance feed delivers them.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("airline", T.StringType()),
    ("flight_number", T.StringType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.StringType()),
    ("departure_time", T.DoubleType()),
    ("departure_delay", T.DoubleType()),
    ("taxi_out", T.DoubleType()),
    ("wheels_off", T.DoubleType()),
    ("scheduled_time", T.DoubleType()),
    ("elapsed_time", T.DoubleType()),
    ("air_time", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("wheels_on", T.DoubleType()),
    ("taxi_in", T.DoubleType()),
    ("scheduled_arrival", T.StringType()),
    ("arrival_time", T.DoubleType()),
    ("arrival_delay", T.DoubleType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("airline_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

AIRLINE_SCHEMA = T.StructType([
    T.StructField("iata_code", T.StringType(), True),
    T.StructField("airline", T.StringType(), True),
])

AIRPORT_SCHEMA = T.StructType([
    T.StructField("iata_code", T.StringType(), True),
    T.StructField("airport", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

# Landed files: one row per text line of a CSV file.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Bronze flights carry their landed position ahead of the 31 columns.
BRONZE_FLIGHT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True),
     T.StructField("line_no", T.LongType(), True)] + list(FLIGHT_SCHEMA.fields))

# Flight columns a file must name, and that may never be empty, to be loaded.
FLIGHT_KEY_COLUMNS = ["year", "month", "day", "airline", "origin_airport",
                      "destination_airport"]

# Columns the three Silver rollups read, and those of them that may not be NULL.
SILVER_INPUT_COLUMNS = ["year", "month", "day", "airline", "origin_airport",
                        "departure_delay", "arrival_delay", "cancelled", "weather_delay"]
SILVER_NOT_NULL = ["year", "month", "day", "airline", "origin_airport", "cancelled"]

# Columns that must be present in each source table.
REQUIRED_COLUMNS = {
    "flights": FLIGHT_KEY_COLUMNS,
    "airlines": ["iata_code", "airline"],
    "airports": ["iata_code", "airport", "city", "state", "country"],
}

# Columns that may never be NULL in each source table.
NOT_NULL_COLUMNS = {
    "airlines": ["iata_code", "airline"],
    "airports": ["iata_code", "airport"],
    "flights": FLIGHT_KEY_COLUMNS,
}

# Declared text lengths (characters) of the relational copy.
MAX_LENGTHS = {
    "airlines": [("iata_code", 10), ("airline", 100)],
    "airports": [("iata_code", 10), ("airport", 200), ("city", 100), ("state", 50),
                 ("country", 50)],
    "flights": [("airline", 10), ("flight_number", 10), ("tail_number", 10),
                ("origin_airport", 10), ("destination_airport", 10),
                ("scheduled_departure", 10), ("scheduled_arrival", 10),
                ("cancellation_reason", 5)],
}

# Foreign keys of flights: (flight column, dimension table, dimension column).
FOREIGN_KEYS = [
    ("airline", "airlines", "iata_code"),
    ("origin_airport", "airports", "iata_code"),
    ("destination_airport", "airports", "iata_code"),
]

# The relational copy keeps all flight columns but ``diverted``.
RELATIONAL_FLIGHT_COLUMNS = [c for c in FLIGHT_COLUMNS if c != "diverted"]

# Regression target and features, in design-matrix order.
REGRESSION_TARGET = "arrival_delay"
REGRESSION_FEATURES = ["departure_delay", "distance", "air_system_delay", "airline_delay",
                       "weather_delay", "late_aircraft_delay", "security_delay"]
REGRESSION_COLUMNS = [REGRESSION_TARGET] + REGRESSION_FEATURES

# Columns of the wide Gold table, in order.
GOLD_COLUMNS = [
    "year", "month", "day", "origin_airport", "origin_airport_name", "origin_city",
    "origin_state", "destination_airport", "destination_airport_name", "airline_name",
    "departure_delay", "arrival_delay", "cancelled", "cancellation_reason", "distance",
    "air_system_delay", "airline_delay", "weather_delay", "late_aircraft_delay",
    "security_delay",
]
