"""Connections, delay effects, feed drift and landed layouts on rows worked out by hand.

The flights and landed lines are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from airlake.operators import drift, effects
from airlake.operators.prepare import conform_schema
from airlake.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LANDING_SCHEMA
from airlake.sources.landing import landing_layouts


def _flights(spark, rows: list[dict]):
    names = sorted({name for row in rows for name in row}) or ["year"]
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SCHEMA.fields}
    return conform_schema(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                                ", ".join(f"{n} {types[n]}" for n in names)), FLIGHT_SCHEMA)


def _leg(origin, destination, leaves, lands, held=0.0, late=0.0, day=1, **more):
    return dict(year=2015, month=1, day=day, airline="AA", origin_airport=origin, cancelled=0, diverted=0,
                destination_airport=destination, scheduled_departure=leaves, scheduled_arrival=lands,
                departure_delay=held, arrival_delay=late) | more


def test_delay_effects_solve_the_penalised_equations(spark):
    rng = random.Random(3)
    legs = [_leg(rng.choice("ABC"), rng.choice("DEF"), rng.choice(["0605", "605", "0005", "1830"]), "9",
                 late=float(rng.randint(-20, 90)), tail_number=rng.choice([None, "", "N1", "N2", "N3"]),
                 month=rng.choice([1, 7])) for _ in range(80)]
    legs += [_leg("A", "D", "0605", "9", late=500.0, cancelled=1), _leg("Z", "D", "0605", "9", late=None)]
    rows = {(r.factor, r.level): r for r in effects.delay_effects(_flights(spark, legs)).collect()}
    hours = {"0605": "6", "605": "6", "0005": "0", "1830": "18"}
    held = [{("airline", "AA"), ("origin_airport", x["origin_airport"]), ("tail_number", x["tail_number"]),
             ("destination_airport", x["destination_airport"]), ("month", {1: "Ene", 7: "Jul"}[x["month"]]),
             ("hour", hours[x["scheduled_departure"]])} - {("tail_number", None)} for x in legs[:80]]
    levels = sorted(set().union(*held))
    assert sorted(rows) == levels
    design = np.array([[1.0] + [level in h for level in levels] for h in held])
    late = np.array([x["arrival_delay"] for x in legs[:80]])
    penalty = np.diag([0.0] + [10.0] * len(levels))
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ late)
    for k, level in enumerate(levels):
        mine = design[:, k + 1] == 1
        assert rows[level].flights == mine.sum()
        assert np.isclose(rows[level].mean_delay, late[mine].mean())
        assert abs(rows[level].adjusted_delay - solution[0] - solution[k + 1]) < 0.001
    assert effects.delay_effects(_flights(spark, [])).count() == 0


def test_delay_effects_take_few_passes_over_the_counts(spark, monkeypatch):
    rng = random.Random(4)
    legs = [_leg(rng.choice("ABCDE"), rng.choice("FGHIJ"), rng.choice(["0605", "1205", None]), "9",
                 late=float(rng.randint(-20, 90)), tail_number=rng.choice([None, *"abcdefghijklmnop"]),
                 month=rng.choice([1, 7])) for _ in range(300)]
    alone = dict(_leg(None, None, None, "9", late=70.0, tail_number="alone", month=None), airline=None)
    flights = _flights(spark, legs + [alone] * 3)
    passes, times = [], effects._times
    monkeypatch.setattr(effects, "_times", lambda *both: passes.append(1) or times(*both))
    direct = {r[:2]: r.adjusted_delay for r in effects.delay_effects(flights).collect()}
    assert len(passes) <= 3
    monkeypatch.setattr(effects, "DIRECT_LEVELS", 0)
    steps = {r[:2]: r.adjusted_delay for r in effects.delay_effects(flights).collect()}
    assert direct.keys() == steps.keys() and ("tail_number", "alone") in direct
    assert max(abs(direct[k] - steps[k]) for k in direct) < 0.001


def test_drift_counts_values_that_no_earlier_month_had(spark):
    def row(month, clock, delay):
        return dict(year=2015, month=month, scheduled_departure=clock, departure_delay=delay)

    rows = [row(3, "0605", 0.0), row(1, "0605", -0.0), row(1, "605", float("nan")), row(2, "aa", 1.0),
            row(3, "Aa", 1.0), row(3, "Aa", 2.0), row(3, None, None)]
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in drift.feed_drift(_flights(spark, rows)).collect()}
    assert len(found) == 3 * (len(FLIGHT_COLUMNS) - 2)
    assert [found[m, "scheduled_departure"] for m in (1, 2, 3)] == [
        (2, 0, 2, 2, 2), (1, 0, 1, 1, 1), (4, 1, 2, 1, 2)]
    assert [found[m, "departure_delay"] for m in (1, 2, 3)] == [
        (2, 1, 1, 1, 1), (1, 0, 1, 1, 1), (4, 1, 3, 1, 1)]
    assert found[2, "airline"] == (1, 1, 0, 0, 0)


def test_layouts_name_missing_unknown_and_repeated_columns(spark):
    whole = ",".join(FLIGHT_COLUMNS)
    lines = [("b", 1, whole.upper()), ("b", 2, "x"), ("b", 3, "x"), ("a", 1, f" {whole}\t\r"), ("a", 2, "x"),
             ("c", 1, whole.replace("month,", "gate,day,gate,")), ("d", 2, "no header")]
    found = {r.first_file: r for r in landing_layouts(spark.createDataFrame(lines, LANDING_SCHEMA)).collect()}
    assert sorted(found) == ["a", "c"]
    assert tuple(found["a"]) == (whole, 2, 3, "", "", "", "a")
    assert tuple(found["c"])[1:] == (1, 0, "month", "gate", "gate,day", "c")
