"""Lake refresh: several runs equal one, contents load once, failures change nothing.

The landed lines are made up for the test.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from airlake.operators import joins, rollups
from airlake.plans import lake as layers
from airlake.plans.refresh import PUBLISHED, published_tables, quarantined_files, refresh_lake
from airlake.plans.versions import VersionedTables
from airlake.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA, LANDING_SCHEMA

HEADER = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,CANCELLED"
FILES = {
    "a.csv": [HEADER, "2015,1,1,AA,LAX,JFK,10,20.5,0", "2015,1,1,AA,LAX,JFK,10,20.5,0"],
    "b.csv": [HEADER, "2015,1,2,DL,JFK,LAX,-3,NA,0", "2015,1,1,AA,LAX,SFO,,,1"],
    "b_resend.csv": [HEADER, "2015,1,2,DL,JFK,LAX,-3,NA,0", "2015,1,1,AA,LAX,SFO,,,1"],
    "c.csv": [" day , month,year,airline,destination_airport,origin_airport", "1,2,2015,ZZ,LAX,99999"],
    "b_other_order.csv": [HEADER, "2015,1,1,AA,LAX,SFO,,,1", "2015,1,2,DL,JFK,LAX,-3,NA,0"],
    "empty.csv": [HEADER],
    "keyless.csv": ["YEAR,MONTH", "2015,1"],
    "junk.csv": [HEADER, "2015,1,abc,AA,LAX,JFK,1,1,0"],
}
GOOD = ["a.csv", "b.csv", "b_resend.csv", "c.csv", "b_other_order.csv"]


@pytest.fixture(scope="module")
def dimensions(spark):
    return (spark.createDataFrame([("AA", "American"), ("DL", "Delta")], AIRLINE_SCHEMA),
            spark.createDataFrame([(c, c, "X", "YY", "USA", None, None) for c in ("LAX", "JFK", "JFK")],
                                  AIRPORT_SCHEMA))


def _lines(spark, *names):
    return spark.createDataFrame([(n, i, line) for n in names for i, line in enumerate(FILES[n], 1)],
                                 LANDING_SCHEMA)


def _store(spark) -> VersionedTables:
    return VersionedTables(spark, tempfile.mkdtemp(prefix="refresh-"))


def _rows(store, table, *drop):
    return sorted(store.read(table).drop(*drop).collect(), key=str)


def test_tables_follow_from_loaded_files(spark, dimensions):
    store = _store(spark)
    version = refresh_lake(store, _lines(spark, *FILES), *dimensions)
    flights = store.read("bronze/flights")
    assert {r.file_name for r in flights.select("file_name").distinct().collect()} == {
        "a.csv", "b.csv", "b_other_order.csv", "c.csv"}
    counts = {r.table_name: r.rows for r in published_tables(spark, version).collect()}
    assert counts == {"flights": 7, "airlines": 2, "airports": 3, "flights_daily": 3, "flights_monthly": 3,
                      "flights_by_airport": 3, "vuelos_analitica": 11}
    assert _rows(store, "silver/flights_daily") == sorted(rollups.flights_daily(flights).collect(), key=str)
    assert _rows(store, "gold/vuelos_analitica") == sorted(
        joins.gold_rows(flights, *dimensions).collect(), key=str)
    assert {tuple(r) for r in quarantined_files(store).collect()} == {
        ("empty.csv", 0, "no_data"), ("keyless.csv", 1, "missing_column"), ("junk.csv", 1, "not_numeric")}


@pytest.mark.parametrize("runs", [[["c.csv", "junk.csv"], ["b_resend.csv"], ["b.csv", "a.csv", "b_other_order.csv"]],
                                  [["b.csv", "b_other_order.csv"], GOOD, GOOD]])
def test_several_runs_equal_one(spark, dimensions, runs):
    once, often = _store(spark), _store(spark)
    refresh_lake(once, _lines(spark, *GOOD), *dimensions)
    for names in runs:
        refresh_lake(VersionedTables(spark, often.root), _lines(spark, *names), *dimensions)
    for table in PUBLISHED[1:]:
        assert _rows(once, table) == _rows(often, table), table
    assert _rows(once, "bronze/flights", "file_name") == _rows(often, "bronze/flights", "file_name")


def test_new_dimension_reaches_earlier_flights(spark, dimensions):
    store, (airlines, airports) = _store(spark), dimensions
    refresh_lake(store, _lines(spark, "a.csv", "c.csv"), airlines, airports)
    known = airlines.unionByName(spark.createDataFrame([("ZZ", "Zed")], AIRLINE_SCHEMA))
    refresh_lake(store, _lines(spark, "a.csv"), known, airports)
    names = {r.airline_name for r in store.read("gold/vuelos_analitica").collect()}
    assert names == {"American", "Zed"}


def test_failed_run_changes_nothing(spark, dimensions, monkeypatch):
    store = _store(spark)
    before = refresh_lake(store, _lines(spark, "a.csv"), *dimensions)
    with pytest.raises(layers.LoadError, match="no_data"):
        refresh_lake(store, _lines(spark, "empty.csv", "junk.csv"), *dimensions)
    monkeypatch.setattr(joins, "gold_rows", lambda *a: 1 / 0)       # the last table
    with pytest.raises(ZeroDivisionError):
        refresh_lake(store, _lines(spark, "b.csv"), *dimensions)
    assert store.current() == before and store.read("bronze/flights").count() == 2


def test_only_one_of_two_runs_from_the_same_version_publishes(spark):
    store = _store(spark)
    base = store.current()
    first = store.publish(base, {"t": store.write(spark.range(2), "t")})
    with pytest.raises(Exception, match="exist"):
        store.publish(base, {"t": store.write(spark.range(3), "t")})
    store.discard()
    assert store.current() == first and store.read("t").count() == 2
    assert store.current(1) == first and store.current(1).rows("t") == 2


def test_relational_tables_change_together(spark, dimensions, monkeypatch):
    airlines, airports = dimensions[0], dimensions[1].distinct()
    lake = layers.Lake(tempfile.mkdtemp(prefix="relational-"))
    store = _store(spark)
    refresh_lake(store, _lines(spark, "a.csv"), airlines, airports)
    flights = store.read("bronze/flights").drop("file_name", "line_no")
    ids = flights.withColumn("id", F.monotonically_increasing_id() + 1)
    load = [spark, lake, airlines, airports, flights, ids]
    assert all(r.loaded for r in layers.relational_load(*load).collect())
    write = VersionedTables.write
    monkeypatch.setattr(VersionedTables, "write",
                        lambda self, df, table: 1 / 0 if table == "flights" else write(self, df, table))
    load[2] = airlines.limit(1)
    with pytest.raises(ZeroDivisionError):
        layers.relational_load(*load)
    assert lake.read(spark, "relational", "airlines").count() == 2
    assert spark.table("relational.flights").count() == 2


def test_batches_are_added_and_replaced(spark, dimensions):
    lake = layers.Lake(tempfile.mkdtemp(prefix="batches-"))
    store = _store(spark)
    refresh_lake(store, _lines(spark, *GOOD), *dimensions)
    flights = store.read("bronze/flights")
    layers.store_batches(spark, lake, flights.where("month = 1").limit(1))
    layers.store_batches(spark, lake, flights.where("month = 2"))
    layers.store_batches(spark, lake, flights.where("month = 1"))
    assert sorted(layers.merged_batches(spark, lake).collect()) == sorted(
        rollups.flights_by_airport(flights).collect())
