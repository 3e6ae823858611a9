"""Worked answers on a nine-row flight table covering NULLs, ties, orphans and zero denominators.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.forecasting import series
from airlake.functions.distributions import kurtosis_z, skew_z
from airlake.operators import joins, prepare, quality, regression, reports, rollups
from airlake.plans import lake as layers
from airlake.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FLIGHT_SCHEMA

# id, year, month, day, airline, flight_number, origin, destination, scheduled_departure,
# departure_delay, arrival_delay, cancelled, cancellation_reason, weather_delay
ROWS = [
    (1, 2015, 1, 1, "AA", "10", "LAX", "JFK", "0005", -5.0, -10.0, 0, None, None),
    (2, 2015, 1, 1, "AA", "11", "LAX", "JFK", "0600", 20.0, 15.0, 0, None, 5.0),
    (3, 2015, 1, 1, "AA", "12", "LAX", "SFO", "1000", 40.0, 60.0, 0, None, 30.0),
    (4, 2015, 1, 1, "AA", "13", "LAX", "JFK", "0700", 30.0, None, 1, "B", None),
    (5, 2015, 1, 1, "DL", "20", "JFK", "LAX", "0800", 0.0, None, 0, None, None),
    (6, 2015, 1, 2, "DL", "21", "JFK", "LAX", "0900", None, None, 1, "A", None),
    (7, 2015, 2, 1, "AA", "14", "SFO", "LAX", "0600", 10.0, 60.0, 0, None, 50.0),
    (8, 2015, 2, 1, "AA", "15", "SFO", "99999", "0630", None, 7.0, 1, "E", None),
    (9, 2015, 4, 1, "ZZ", "30", "99999", "LAX", "1200", -3.0, 16.0, 0, None, None),
]
NAMES = ["id", "year", "month", "day", "airline", "flight_number", "origin_airport",
         "destination_airport", "scheduled_departure", "departure_delay", "arrival_delay",
         "cancelled", "cancellation_reason", "weather_delay"]


@pytest.fixture(scope="module")
def star(spark):
    base = spark.createDataFrame(ROWS, NAMES)
    cols = [F.col(f.name).cast(f.dataType) if f.name in NAMES else F.lit(None).cast(f.dataType)
            .alias(f.name) for f in FLIGHT_SCHEMA.fields]
    flights = base.select("id", *cols)
    airlines = spark.createDataFrame([("AA", "American"), ("DL", "Delta")], AIRLINE_SCHEMA)
    airports = spark.createDataFrame(
        [("LAX", "Los Angeles", "LA", "CA", "USA", None, None),
         ("JFK", "Kennedy", "NY", "NY", "USA", None, None),
         ("SFO", "San Francisco", "SF", "CA", "USA", None, None)], AIRPORT_SCHEMA)
    return flights, airlines, airports


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _close(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x is not None and abs(x - y) < 0.005, (a, e)
            else:
                assert x == y, (a, e)


def test_daily(star):
    flights, _, _ = star
    got = _rows(rollups.flights_daily(flights), "year", "month", "day")
    _close(got, [(2015, 1, 1, 5, 3, 1, 13.75, 21.67), (2015, 1, 2, 1, 0, 1, None, None),
                 (2015, 2, 1, 2, 1, 1, 10.0, 60.0), (2015, 4, 1, 1, 0, 0, -3.0, 16.0)])


def test_monthly(star):
    flights, _, _ = star
    got = _rows(rollups.flights_monthly(flights), "month", "airline")
    _close(got, [(1, "AA", 4, 3, 1, 21.67, 50.0), (1, "DL", 2, 0, 1, None, 0.0),
                 (2, "AA", 2, 1, 1, 33.5, 50.0), (4, "ZZ", 1, 0, 0, 16.0, 0.0)])


def test_by_airport(star):
    flights, _, _ = star
    got = _rows(rollups.flights_by_airport(flights), "origin_airport")
    _close(got, [("99999", 1, 0, 0, -3.0, 0.0), ("JFK", 2, 0, 1, 0.0, 0.0),
                 ("LAX", 4, 3, 1, 18.33, 38.89), ("SFO", 2, 1, 1, 10.0, 500.0)])


def test_top_routes(star):
    flights, _, _ = star
    got = [tuple(r) for r in reports.top_routes(flights).collect()]
    assert got[:2] == [("LAX", "JFK", "LAX -> JFK", 3), ("JFK", "LAX", "JFK -> LAX", 2)]
    assert [r[:2] for r in got[2:]] == [("99999", "LAX"), ("LAX", "SFO"), ("SFO", "99999"),
                                        ("SFO", "LAX")]


def test_cancellation_rates(star):
    flights, airlines, _ = star
    got = [tuple(r) for r in reports.top_cancellation_rates(flights, airlines).collect()]
    assert got == [("DL", "Delta", 2, 1, 50.0), ("AA", "American", 6, 2, 33.33)]


def test_reasons(star):
    flights, _, _ = star
    got = [tuple(r) for r in reports.cancellations_by_reason(flights).collect()]
    assert got == [("A", "Carrier", 1), ("B", "Weather", 1), ("E", None, 1)]


def test_monthly_departure_delay(star):
    flights, _, _ = star
    got = [tuple(r) for r in reports.monthly_departure_delay(flights).collect()]
    assert got == [(1, 30.0), (2, 10.0)]


def test_weather_airports(star):
    flights, _, _ = star
    got = [tuple(r) for r in reports.top_weather_airports(flights).collect()]
    assert got == [("SFO", 50.0), ("LAX", 35.0)]


def test_worst_arrival(star):
    flights, airlines, _ = star
    got = reports.worst_arrival_per_airline(flights, airlines)
    pairs = sorted((r.airline, r.flight_number) for r in got.collect())
    assert pairs == [("AA", "12"), ("AA", "14"), ("DL", "20"), ("DL", "21")]


def test_month_over_month(star):
    flights, _, _ = star
    got = [tuple(r) for r in reports.month_over_month(rollups.flights_monthly(flights)).collect()]
    assert got == [(1, 6, None, None, None), (2, 2, 6, -4, -66.67), (4, 1, 2, -1, -50.0)]


def test_first_departures(star):
    flights, _, _ = star
    got = reports.first_departures(flights, "LAX", 2015, 1, 1).collect()
    assert [r.flight_number for r in got] == ["10", "11", "12"]
    assert [r.rn for r in got] == [1, 2, 3]


def test_gold_keeps_orphans(star):
    flights, airlines, airports = star
    rows = joins.gold_rows(flights, airlines, airports).collect()
    assert len(rows) == 9
    row8 = [r for r in rows if r.destination_airport == "99999"][0]
    assert row8.destination_airport_name is None
    row9 = [r for r in rows if r.origin_airport == "99999"][0]
    assert row9.airline_name is None and row9.origin_airport_name is None


def test_orphans_reported(star):
    flights, airlines, airports = star
    got = {r.column_name: r.violations
           for r in quality.orphan_key_check(flights, airlines, airports).collect()}
    assert got == {"airline": 1, "origin_airport": 1, "destination_airport": 1}


def test_silver_input_types_and_fills(star):
    flights, _, _ = star
    got = {r.day * 100 + r.month: r for r in prepare.silver_input(flights.where("id IN (6, 7)").withColumns(
        {"cancelled": F.lit(None).cast("int"), "weather_delay": F.lit(float("nan")),
         "departure_delay": F.when(F.col("id") == 6, float("nan")).otherwise(F.col("departure_delay"))})).collect()}
    assert tuple(got[201]) == (2015, 1, 2, "DL", "JFK", 0, None, None, 0.0)
    assert tuple(got[102]) == (2015, 2, 1, "AA", "SFO", 0, 10.0, 60.0, 0.0)


def test_flags_hide_delays_of_cancelled_flights(star):
    flights, _, _ = star
    got = [tuple(prepare.flight_flags(flights.where(f"id = {i}")).first())[5:] for i in (2, 3, 4, 5, 8)]
    assert got == [(1, 0, 1, 20.0, 15.0), (1, 0, 0, 40.0, 60.0), (1, 1, 0, None, None),
                   (0, 0, 0, 0.0, None), (0, 1, 1, None, None)]


def _violations(report) -> dict:
    return {(r.table_name, r.column_name): r.violations for r in report.collect() if r.violations}


def test_key_and_length_rules_count_each_fault(spark, star):
    flights, airlines, airports = star
    bad = airlines.unionByName(spark.createDataFrame(
        [("AA", None), ("AA", "x"), (None, "y"), (None, "é" * 101), ("DL", "é" * 100), ("TOO LONG CODE", "z")],
        AIRLINE_SCHEMA))
    late = flights.withColumn("airline", F.when(F.col("id") > 2, F.col("airline")))
    assert _violations(quality.null_key_check(bad, airports, late)) == {
        ("airlines", "iata_code"): 2, ("airlines", "airline"): 1, ("flights", "airline"): 2}
    # AA and DL stand there twice or more, and there are codes without a value.
    assert _violations(quality.dimension_key_check(bad, airports)) == {("airlines", "iata_code"): 3}
    assert _violations(quality.length_check(bad, airports, late)) == {
        ("airlines", "iata_code"): 1, ("airlines", "airline"): 1}
    counts = quality.table_counts(bad, airports, flights.unionByName(flights)).collect()
    assert {r.table_name: r.rows for r in counts} == {"airlines": 8, "airports": 3, "flights": 18}


@pytest.mark.parametrize("columns", [["year"], ["origin_airport_name", "destination_airport_name", "airline_name"]])
def test_gold_without_names_or_rows_is_refused(spark, tmp_path, columns):
    gold = layers.Lake(str(tmp_path))
    rows = spark.range(1 if columns == ["year"] else 0).select(*[F.lit("x").alias(c) for c in columns])
    rows.write.parquet(gold.path("gold", layers.GOLD_TABLE))
    with pytest.raises(layers.LoadError):
        layers.gold_verify(spark, gold)


def test_range_covers_actual_and_fitted(spark):
    rows = spark.createDataFrame([(5.0, 7.5), (-3.0, 1.0), (6.0, -4.5)], "arrival_delay double, fitted double")
    assert tuple(regression.fitted_value_range(rows).first()) == (-4.5, 7.5)


def test_omnibus_of_a_published_sample():
    # Cholesterol of 62 people in D'Agostino, Belanger and D'Agostino (1990): skewness 1.02, kurtosis 4.58.
    assert skew_z(1.02, 62) == pytest.approx(3.14, abs=0.01)
    assert kurtosis_z(4.58, 62) == pytest.approx(2.21, abs=0.01)


def test_condition_number_of_an_orthogonal_design(spark):
    rows = spark.createDataFrame([(x, x + e, i) for i, (x, e) in enumerate(
        [(10.0, 1.0), (10.0, -1.0), (-10.0, 1.0), (-10.0, -1.5)])], "x double, arrival_delay double, i int")
    fit = regression.ols_fit(rows, ["x"])
    residuals = rows.select("i", (F.col("arrival_delay") - fit.fitted()).alias("residual"))
    found = regression.ols_diagnostics(spark, residuals, fit, ["i"]).first()
    assert found.condition_number == pytest.approx(10.0)


def test_forecasts_are_split_labelled_and_ranked(spark):
    months = [dt.date(2015, m, 1) for m in range(1, 13)]
    values = spark.createDataFrame([("AA", m, float(i)) for i, m in enumerate(months, 1)],
                                   "unique_id string, ds date, y double")
    split = series.temporal_split(values, months[8]).collect()
    assert [r.split for r in sorted(split, key=lambda r: r.ds)] == ["train"] * 9 + ["test"] * 3
    forecasts = series.baseline_forecasts(values, months[8], 4)
    labels = {(r.ds, r.horizon_set) for r in series.label_horizons(forecasts, values).collect()}
    assert labels == {*((m, "holdout") for m in months[9:]), (dt.date(2016, 1, 1), "future")}
    # The last training value is 9 and their mean 5; October to December hold 10, 11 and 12.
    errors = series.holdout_mae(forecasts, values)
    assert {tuple(r) for r in errors.collect()} == {("AA", "naive", 2.0, 3), ("AA", "mean", 6.0, 3)}
    tie = errors.unionByName(spark.createDataFrame([("AA", "drift", 2.0, 3), ("AA", "zero", None, 0)], errors.schema))
    assert [tuple(r) for r in series.best_model(tie).collect()] == [("AA", "drift", 2.0)]
