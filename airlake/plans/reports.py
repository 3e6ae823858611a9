"""Report jobs: each reads the star schema from a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds
``flights.parquet``, ``airlines.parquet`` and ``airports.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import (connections, drift, effects, joins, ordering, prediction, prepare, quality,
                               quantiles, reports, rollups, rotations)
from airlake.sources.tables import (SOURCE_FILE, SOURCE_ROW, read_star, read_table,
                                    with_stored_position)
from airlake.schemas import FLIGHT_COLUMNS


def _flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "flights")


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_routes(_flights(spark, source_dir))


def top_cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, _ = read_star(spark, source_dir)
    return reports.top_cancellation_rates(flights, airlines)


def cancellations_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cancellations_by_reason(_flights(spark, source_dir))


def monthly_departure_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_departure_delay(_flights(spark, source_dir))


def top_weather_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_weather_airports(_flights(spark, source_dir))


def worst_arrival_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, _ = read_star(spark, source_dir)
    return reports.worst_arrival_per_airline(flights, airlines)


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month(rollups.flights_monthly(_flights(spark, source_dir)))


def month_over_month_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_by_airline(
        rollups.flights_monthly(_flights(spark, source_dir)))


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_totals(rollups.flights_monthly(_flights(spark, source_dir)))


def first_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_departures(_flights(spark, source_dir))


def first_departures_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_departures_all(_flights(spark, source_dir))


def flights_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.flights_daily(_flights(spark, source_dir))


def flights_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.flights_monthly(_flights(spark, source_dir))


def flights_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.flights_by_airport(_flights(spark, source_dir))


def silver_input_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.silver_input(prepare.normalize_names(_flights(spark, source_dir)))


def flight_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.flight_flags(_flights(spark, source_dir))


def flights_with_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, _ = read_star(spark, source_dir)
    return joins.flights_with_carrier(flights, airlines)


def delay_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantiles.delay_quartiles(_flights(spark, source_dir))


def null_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    return quality.null_key_check(airlines, airports, flights)


def dimension_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    _, airlines, airports = read_star(spark, source_dir)
    return quality.dimension_key_check(airlines, airports)


def orphan_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    return quality.orphan_key_check(flights, airlines, airports)


def length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    return quality.length_check(airlines, airports, flights)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    return quality.table_counts(airlines, airports, flights)


def quality_report(spark: SparkSession, source_dir: str,
                   fail_on_violation: bool = False) -> DataFrame:
    """Every rule over the three tables in one report.

    With ``fail_on_violation`` the run raises, naming the violated rules,
    when any count is positive; the loads always run it that way.
    """
    flights, airlines, airports = read_star(spark, source_dir)
    if fail_on_violation:
        return quality.checked_quality_report(airlines, airports, flights)
    return quality.quality_report(airlines, airports, flights)


def flight_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight numbered 1..n by its stored position."""
    flights = with_stored_position(_flights(spark, source_dir))
    return ordering.dense_ids(flights, [SOURCE_FILE], SOURCE_ROW).select("id", *FLIGHT_COLUMNS)


def flights_file_head(spark: SparkSession, source_dir: str, n: int = 500_000) -> DataFrame:
    """The first n flight rows as they stand in the table's files."""
    flights = with_stored_position(_flights(spark, source_dir))
    prefix = ordering.stored_prefix(flights, n, [SOURCE_FILE], SOURCE_ROW)
    return prefix.orderBy(SOURCE_FILE, SOURCE_ROW).select(*FLIGHT_COLUMNS)


def flight_sample(spark: SparkSession, source_dir: str, k: int = 5000,
                  seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(k, n) flight rows."""
    flights = with_stored_position(_flights(spark, source_dir))
    sample = ordering.exact_sample(flights, k, seed, [SOURCE_FILE, SOURCE_ROW])
    return sample.select(*FLIGHT_COLUMNS)


def delay_cause_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, _ = read_star(spark, source_dir)
    return reports.delay_cause_shares(flights, airlines)


def route_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.route_punctuality(_flights(spark, source_dir))


def hub_daily_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hub_daily_departures(_flights(spark, source_dir))


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    return rotations.aircraft_rotations(_flights(spark, source_dir))


def arrival_delay_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected arrival delays from October 2015 on, learned from the months before."""
    return prediction.predict_arrival_delay(_flights(spark, source_dir))


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return connections.missed_connections(_flights(spark, source_dir))


def delay_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    return effects.delay_effects(_flights(spark, source_dir))


def feed_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return drift.feed_drift(_flights(spark, source_dir))
