"""Aircraft rotations, arrival predictions and airport codes: worked rows and laws.

The flights and airports are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.operators import airport_codes, prediction, rotations
from airlake.operators.prepare import conform_schema
from airlake.schemas import AIRPORT_SCHEMA, FLIGHT_SCHEMA
from source_tables import data_root


def _flights(spark, rows: list[dict]):
    names = sorted({name for row in rows for name in row})
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SCHEMA.fields}
    table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                  ", ".join(f"{n} {types[n]}" for n in names))
    return conform_schema(table, FLIGHT_SCHEMA)


def _leg(day, clock, origin, destination, late=None, tail="N1", cancelled=0):
    return dict(year=2015, month=1, day=day, scheduled_departure=clock, origin_airport=origin, airline="AA",
                destination_airport=destination, arrival_delay=late, tail_number=tail, cancelled=cancelled)


def test_rotations_follow_an_aircraft(spark):
    legs = [_leg(1, "0605", "A", "B", 7.0), _leg(1, "900", "B", "C", float("nan")),
            _leg(1, "0900", "B", "D", 30.0), _leg(1, "1200", "C", "A"), _leg(2, "0005", "B", "A"),
            _leg(1, "0700", "B", "X", 99.0, cancelled=1), _leg(1, "soon", "B", "X", 99.0),
            _leg(1, "0700", "B", "X", 99.0, tail=None), _leg(1, "0800", "B", "X", 99.0, tail="N2")]
    found = rotations.aircraft_rotations(_flights(spark, legs)).where("tail_number = 'N1'")
    got = sorted(tuple(r)[3:6] + tuple(r)[7:] for r in found.collect())
    assert got == [(1, 605, "A", None, None, None), (1, 900, "B", 7.0, True, True), (1, 900, "B", 7.0, True, True),
                   (1, 1200, "C", 30.0, True, True), (2, 5, "B", None, False, False)]


def test_repeated_record_repeats_its_row_only(spark):
    rng = random.Random(1)
    legs = [_leg(rng.randint(1, 3), f"{rng.randint(0, 5)}00", rng.choice("ABC"), rng.choice("ABC"),
                 float(rng.randint(0, 9)), rng.choice(["N1", "N2"])) for _ in range(60)]
    once = sorted(map(tuple, rotations.aircraft_rotations(_flights(spark, legs)).collect()), key=str)
    twice = sorted(map(tuple, rotations.aircraft_rotations(_flights(spark, legs * 2)).collect()), key=str)
    assert twice == sorted(once * 2, key=str)


LATER = ["arrival_delay", "arrival_time", "wheels_on", "taxi_in", "air_time", "elapsed_time", "weather_delay",
         "air_system_delay", "airline_delay", "late_aircraft_delay", "security_delay"]


def test_prediction_is_useful_and_looks_at_nothing_later(spark):
    flights = spark.read.parquet(os.path.join(data_root(), "sf0.01", "flights.parquet"))
    key = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
           "departure_delay", "predicted_delay"]
    got = prediction.predict_arrival_delay(flights).collect()
    known = [r for r in got if r.arrival_delay is not None]
    error = np.mean([abs(r.arrival_delay - r.predicted_delay) for r in known])
    assert error < 0.75 * np.mean([abs(r.arrival_delay - r.departure_delay) for r in known])
    changed = flights.withColumns({c: F.when(F.col("month") < 10, F.col(c)).otherwise(F.lit(-7.0)) for c in LATER})
    again = prediction.predict_arrival_delay(changed.withColumn("diverted", F.lit(1))).select(key).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in spark.createDataFrame(
        got, prediction.predict_arrival_delay(flights).schema).select(key).collect())


def test_prediction_with_little_to_learn_from(spark):
    row = dict(year=2015, month=11, day=1, airline="AA", cancelled=0, departure_delay=5.0, taxi_out=10.0)
    rows = [row, {**row, "taxi_out": None}, {**row, "departure_delay": float("nan")}, {**row, "cancelled": 1}]
    assert [r.predicted_delay for r in prediction.predict_arrival_delay(_flights(spark, rows)).collect()] == [5.0]
    past = {**row, "month": 9, "arrival_delay": 9.0}
    got = prediction.predict_arrival_delay(_flights(spark, [row, past])).collect()
    assert got[0].predicted_delay == pytest.approx(9.0)


def _miles(a, b) -> float:
    (p, x), (q, y) = np.radians(a), np.radians(b)
    angle = np.arccos(min(1.0, np.sin(p) * np.sin(q) + np.cos(p) * np.cos(q) * np.cos(x - y)))
    return float(max(31, round(3958.8 * angle)))


@pytest.fixture(scope="module")
def coded(spark):
    """Sixty airports, three without usable coordinates, and flights that name them by number."""
    rng = random.Random(4)
    places = {f"A{i:02}": (rng.uniform(25, 48), rng.uniform(-122, -70)) for i in range(60)}
    rows = [(c, c, "X", "YY", "USA", *(p if c != "A00" else (None, None))) for c, p in places.items()]
    rows += [("A01", "other", "X", "YY", "USA", 30.0, -100.0), ("A02", "half", "X", "YY", "USA", 30.0, None), rows[9]]
    number = {c: str(10_000 + i * 7) for i, c in enumerate(rng.sample(sorted(places), 60))}
    legs = []
    for a in places:
        for b in rng.sample(sorted(places), 6 if a > "A05" else 30):
            if a != b:
                legs.append(dict(origin_airport=number[a], destination_airport=number[b], month=10,
                                 distance=_miles(places[a], places[b])))
    legs += [dict(origin_airport="A07", destination_airport="A08", month=9, distance=400.0),
             dict(origin_airport="99999", destination_airport="99999", month=10)]
    return _flights(spark, legs), spark.createDataFrame(rows, AIRPORT_SCHEMA), number


def test_codes_are_recognised(coded):
    flights, airports, number = coded
    got = {r.numeric_code: r.iata_code for r in airport_codes.match_airport_codes(flights, airports).collect()}
    assert got.pop("99999") is None
    assert got == {n: None if c in ("A00", "A01", "A02") else c for c, n in number.items()}


def test_recoded_flights_differ_in_codes_only(spark, coded):
    flights, _, number = coded
    matches = spark.createDataFrame([(number["A09"], 1, "A09"), (number["A10"], 1, None)],
                                    "numeric_code string, partners long, iata_code string")
    got = airport_codes.with_airport_codes(flights, matches)
    want = flights.replace(number["A09"], "A09", ["origin_airport", "destination_airport"])
    assert got.columns == flights.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws_of_airport_codes(spark, folder):
    source = os.path.join(data_root(), folder)
    flights, airports = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("flights", "airports"))
    matches = airport_codes.match_airport_codes(flights, airports).collect()
    code = {r.numeric_code: r.iata_code for r in matches if r.iata_code}
    assert len(set(code.values())) == len(code)
    place = {r.iata_code: (r.latitude, r.longitude) for r in airport_codes.usable_airports(airports).collect()}
    unusable = airports.select("iata_code").distinct().count() - len(place)
    assert sum(r.partners >= 5 and r.iata_code is None for r in matches) <= unusable
    for a, b, distance in airport_codes.code_distances(flights).collect():
        if a in code and b in code:
            assert abs(_miles(place[code[a]], place[code[b]]) - distance) <= 1


def test_nothing_to_match(spark):
    airports = spark.createDataFrame([], AIRPORT_SCHEMA)
    assert airport_codes.match_airport_codes(_flights(spark, [_leg(1, "1", "A", "B")]), airports).collect() == []
    got = airport_codes.match_airport_codes(_flights(spark, [
        dict(origin_airport="1", destination_airport="2", distance=50.0)]), airports).collect()
    assert sorted(map(tuple, got)) == [("1", 1, None), ("2", 1, None)]
