"""Laws the loads and rollups must keep: any batch split, restarts, partial rewrites, refusals."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airlake.operators import quality, rollups
from airlake.plans import lake as layers
from airlake.schemas import FLIGHT_SCHEMA, LANDING_SCHEMA
from airlake.sources.tables import read_star, read_table
from airlake.streaming import ingest
from airlake.streaming.rollups import read_table_stream, start_rollup_stream

from helpers import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return read_star(spark, small_dir)


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def test_airport_rollup_merges_any_split(star):
    flights, _, _ = star
    whole = rollups.flights_by_airport(flights).collect()
    for batch in (F.col("month"), F.xxhash64("flight_number") % 7, F.lit(0)):
        merged = rollups.BY_AIRPORT.of(rollups.tally(flights.withColumn("b", batch), ["b", "origin_airport"]))
        assert_same_rows(merged.collect(), whole)


def test_rollups_do_not_depend_on_partitioning(star):
    flights, _, _ = star
    one = rollups.flights_daily(flights.repartition(1)).collect()
    many = rollups.flights_daily(flights.repartition(7)).collect()
    assert_same_rows(one, many)


def _files(root: str) -> dict[str, float]:
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_partition_rewrite_leaves_other_months(spark, star):
    flights, _, _ = star
    lake = layers.Lake(_fresh("lake"))
    layers.write_daily_partitions(spark, lake, rollups.flights_daily(flights))
    before = _files(lake.path("silver", "flights_daily"))
    batch = rollups.flights_daily(flights.where(F.col("month") == 2))
    layers.write_daily_partitions(spark, lake, batch)
    after = _files(lake.path("silver", "flights_daily"))
    others = {p: t for p, t in before.items() if "month=2" not in p}
    assert others and all(after.get(p) == t for p, t in others.items())
    first = layers.read_daily(spark, lake).collect()
    layers.write_daily_partitions(spark, lake, batch)
    assert_same_rows(layers.read_daily(spark, lake).collect(), first)
    assert_same_rows(first, rollups.flights_daily(flights).collect())


def test_batch_append_restart_gives_one_run(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    lake = layers.Lake(_fresh("lake"))
    layers.bronze_batch_append(spark, lake, lines, stop_after=2)
    restarted = layers.bronze_batch_append(spark, lake, lines).collect()
    clean = layers.bronze_batch_append(spark, layers.Lake(_fresh("lake")), lines).collect()
    assert_same_rows(restarted, clean)
    keys = [(r.file_name, r.line_no) for r in restarted]
    assert len(keys) == len(set(keys))


def _split_into_files(df, key, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet files grouped by ``key``."""
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part{i}")
        (df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)
         .coalesce(1).write.mode("overwrite").parquet(out))
        paths += [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    return paths


@pytest.mark.parametrize("kind,batch", [("daily", rollups.flights_daily),
                                        ("monthly", rollups.flights_monthly),
                                        ("airport", rollups.flights_by_airport)])
def test_rollup_stream_restart_counts_each_row_once(spark, star, kind, batch):
    flights, _, _ = star
    staging = _fresh("staging")
    files = _split_into_files(flights, F.col("flight_number"), staging, 4)
    source = _fresh("source")
    os.makedirs(os.path.join(source, "flights.parquet"))
    work = _fresh("stream")
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(source, "flights.parquet", f"f{i}.parquet"))
    stream = read_table_stream(spark, source, "flights", FLIGHT_SCHEMA, files_per_batch=1)
    start_rollup_stream(stream, kind, ckpt, out).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(source, "flights.parquet", f"f{i}.parquet"))
    stream = read_table_stream(spark, source, "flights", FLIGHT_SCHEMA, files_per_batch=1)
    start_rollup_stream(stream, kind, ckpt, out).awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), batch(flights).collect())


def test_bronze_stream_restart_lands_each_file_once(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    staging = _fresh("staging")
    # By line number, so that the lines of every landed file are spread over the three parts.
    files = _split_into_files(lines, F.col("line_no"), staging, 3)
    source = _fresh("source")
    os.makedirs(os.path.join(source, "landing_lines.parquet"))
    work = _fresh("bronze")
    ckpt, bronze, status, store = (os.path.join(work, n)
                                   for n in ("ckpt", "bronze", "files", "lines"))
    for i, f in enumerate(files[:1]):
        os.link(f, os.path.join(source, "landing_lines.parquet", f"f{i}.parquet"))
    stream = read_table_stream(spark, source, "landing_lines", LANDING_SCHEMA, 1)
    ingest.start_bronze_stream(stream, ckpt, bronze, status, store).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, os.path.join(source, "landing_lines.parquet", f"f{i}.parquet"))
    stream = read_table_stream(spark, source, "landing_lines", LANDING_SCHEMA, 1)
    ingest.start_bronze_stream(stream, ckpt, bronze, status, store).awaitTermination()
    got = ingest.read_bronze(spark, bronze, status)
    want = layers.bronze_batch_append(spark, layers.Lake(_fresh("lake")), lines)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())
    rejected = {r.file_name for r in ingest.read_rejects(spark, status).collect()}
    checked = layers.file_checks(lines).where("status = 'rejected'").collect()
    assert rejected == {r.file_name for r in checked}


@pytest.mark.parametrize("lines,rows,rejects", [
    (["YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT\r", "2015,1,2,AA,JFK,LAX\r"], 1, 0),
    (["YEAR,MONTH"], 0, 1)], ids=["none rejected", "all rejected"])
def test_bronze_ingest_of_one_batch(spark, lines, rows, rejects):
    work = _fresh("bronze")
    bronze, status, store = (os.path.join(work, n) for n in ("bronze", "files", "lines"))
    batch = spark.createDataFrame([("a.csv", i + 1, x) for i, x in enumerate(lines)],
                                  LANDING_SCHEMA)
    ingest.ingest_batch(batch, 0, bronze, status, store)
    got = ingest.read_bronze(spark, bronze, status).collect()
    assert [r.destination_airport for r in got] == ["LAX"] * rows
    assert ingest.read_rejects(spark, status).count() == rejects


def test_a_later_batch_joins_the_stored_tallies(star):
    flights, _, _ = star
    early = rollups.tally(flights.where("month < 12"), ["month", "origin_airport"])
    late = rollups.tally(flights.where("month = 12"), ["month", "origin_airport"])
    assert_same_rows(rollups.BY_AIRPORT.of(early.unionByName(late)).collect(),
                     rollups.flights_by_airport(flights).collect())

def test_bronze_ingest_writes_nothing_when_a_file_is_rejected(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    _, airlines, airports = read_star(spark, small_dir)
    lake = layers.Lake(_fresh("lake"))
    status = layers.bronze_ingest(spark, lake, lines, airlines, airports).collect()
    assert any(r.status == "rejected" for r in status)
    assert not os.path.exists(lake.path("bronze", "flights"))
    good = [r.file_name for r in status if r.status == "loaded"]
    clean = lines.where(F.col("file_name").isin(good))
    lake2 = layers.Lake(_fresh("lake"))
    layers.bronze_ingest(spark, lake2, clean, airlines, airports)
    assert lake2.read(spark, "bronze", "flights").count() == sum(
        r.data_lines for r in status if r.status == "loaded")
    assert spark.table("bronze.flights").count() > 0


def test_quality_failure_names_rules(spark, star):
    flights, airlines, airports = star
    with pytest.raises(quality.QualityError, match="foreign_key"):
        quality.checked_quality_report(airlines, airports, flights)


def test_relational_load_is_all_or_nothing(spark, star):
    flights, airlines, airports = star
    lake = layers.Lake(_fresh("lake"))
    ids = flights.withColumn("id", F.monotonically_increasing_id() + 1)
    result = layers.relational_load(spark, lake, airlines, airports, flights, ids).collect()
    assert all(not r.loaded for r in result)
    assert not os.path.exists(lake.path("relational", "airlines"))
    dims_codes = [r.iata_code for r in airports.collect()]
    dup = {c for c in dims_codes if dims_codes.count(c) > 1}
    clean_airports = airports.where(~F.col("iata_code").isin(*dup)) if dup else airports
    codes_l = [r.iata_code for r in airlines.collect()]
    codes_p = [r.iata_code for r in clean_airports.collect()]
    clean = flights.where(F.col("airline").isin(*codes_l)
                          & F.col("origin_airport").isin(*codes_p)
                          & F.col("destination_airport").isin(*codes_p)
                          & (F.coalesce(F.char_length("flight_number"), F.lit(0)) <= 10)
                          & (F.coalesce(F.char_length("tail_number"), F.lit(0)) <= 10)
                          & (F.coalesce(F.char_length("cancellation_reason"), F.lit(0)) <= 5))
    report = quality.quality_report(airlines, clean_airports, clean)
    if quality.violated_rules(report):
        pytest.skip(f"could not build a clean subset: {quality.violated_rules(report)}")
    ids = clean.withColumn("id", F.monotonically_increasing_id() + 1)
    result = layers.relational_load(spark, lake, airlines, clean_airports, clean, ids).collect()
    assert all(r.loaded for r in result)
    assert lake.read(spark, "relational", "flights").count() == clean.count()
    ids = flights.withColumn("id", F.monotonically_increasing_id() + 1)
    again = layers.relational_load(spark, lake, airlines, airports, flights, ids).collect()
    assert all(not r.loaded for r in again)
    assert lake.read(spark, "relational", "flights").count() == clean.count()


def test_silver_refuses_null_keys(spark, star):
    flights, _, _ = star
    bad = flights.withColumn("airline", F.when(F.col("day") == 1, None).otherwise(F.col("airline")))
    lake = layers.Lake(_fresh("lake"))
    with pytest.raises(layers.LoadError):
        layers.silver_build(spark, lake, bad)
    assert not os.path.exists(lake.path("silver", "flights_monthly"))


def test_whole_table_write_replaces_every_partition(spark, star):
    flights, _, _ = star
    lake = layers.Lake(_fresh("lake"))
    daily = rollups.flights_daily(flights)
    lake.write(spark, daily, "silver", "daily_copy", partition_by=["month"])
    lake.write(spark, daily.where(F.col("month") == 3), "silver", "daily_copy",
               partition_by=["month"])
    months = {r.month for r in lake.read(spark, "silver", "daily_copy").select("month").distinct()
              .collect()}
    assert months == {3}


def test_relational_ddl_declares_keys_and_lengths():
    ddl = dict(layers.relational_ddl())
    assert list(ddl) == ["airlines", "airports", "flights"]
    assert "iata_code VARCHAR(10) PRIMARY KEY" in ddl["airlines"]
    assert "airport VARCHAR(200) NOT NULL" in ddl["airports"]
    flights = ddl["flights"]
    assert "id BIGINT PRIMARY KEY" in flights and "diverted" not in flights
    assert "cancellation_reason VARCHAR(5)" in flights
    assert "FOREIGN KEY (origin_airport) REFERENCES airports (iata_code)" in flights
    assert flights.count("FOREIGN KEY") == 3
