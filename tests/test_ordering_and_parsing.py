"""Surrogate ids, stored-order prefixes, exact samples, CSV line parsing and the landing audit.

Landed lines built here are made up for the test.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airlake.operators import ordering
from airlake.sources import landing
from airlake.sources.tables import SOURCE_FILE, SOURCE_ROW, read_table, with_stored_position

HEADER = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,SCHEDULED_DEPARTURE"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_dense_ids_are_one_to_n(spark, small_dir):
    flights = with_stored_position(read_table(spark, small_dir, "flights"))
    ids = ordering.dense_ids(flights, [SOURCE_FILE], SOURCE_ROW)
    got = sorted(r.id for r in ids.select("id").collect())
    assert got == list(range(1, flights.count() + 1))
    again = {(r[SOURCE_ROW], r.id) for r in ordering.dense_ids(
        flights, [SOURCE_FILE], SOURCE_ROW).select(SOURCE_ROW, "id").collect()}
    assert again == {(r[SOURCE_ROW], r.id) for r in ids.select(SOURCE_ROW, "id").collect()}


def test_stored_prefix_is_file_order(spark, small_dir):
    flights = with_stored_position(read_table(spark, small_dir, "flights"))
    got = ordering.stored_prefix(flights, 100, [SOURCE_FILE], SOURCE_ROW) \
        .orderBy(SOURCE_ROW).select("flight_number", "day").collect()
    table = pq.read_table(os.path.join(small_dir, "flights.parquet")).slice(0, 100)
    assert [(r.flight_number, r.day) for r in got] == list(
        zip(table.column("flight_number").to_pylist(), table.column("day").to_pylist()))


def test_exact_sample(spark, small_dir):
    flights = with_stored_position(read_table(spark, small_dir, "flights"))
    n = flights.count()
    a = ordering.exact_sample(flights, 50, 7, [SOURCE_FILE, SOURCE_ROW])
    keys = [r[SOURCE_ROW] for r in a.collect()]
    assert len(keys) == 50 == len(set(keys))
    b = ordering.exact_sample(flights, 50, 7, [SOURCE_FILE, SOURCE_ROW])
    assert sorted(keys) == sorted(r[SOURCE_ROW] for r in b.collect())
    assert ordering.exact_sample(flights, n + 10, 1, [SOURCE_FILE, SOURCE_ROW]).count() == n
    hits = {}
    for seed in range(40):
        for r in ordering.exact_sample(flights, n // 2, seed, [SOURCE_FILE, SOURCE_ROW]) \
                .select(SOURCE_ROW).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    share = sum(hits.get(i, 0) for i in range(n // 2)) / (40 * (n // 2))
    assert 0.45 < share < 0.55


def test_parse_binds_by_header_and_cleans_fields(spark):
    files = {
        "a.csv": [HEADER, "2015,1,3,AA,LAX,JFK,12,0605", "2015,1.0,4,AA,LAX,JFK,NA,605",
                  "2015,1.5,5,AA,LAX,JFK, 7 ,0700", "2015,2,6,AA,LAX,JFK,1.5e1,abc"],
        "b.csv": [" day , Airline ,year,MONTH,destination_airport,origin_airport",
                  "9,DL,2015,3,SFO,LAX"],
    }
    rows = {(r.file_name, r.line_no): r for r in
            landing.parse_flight_lines(_lines(spark, files)).collect()}
    assert rows[("a.csv", 2)].departure_delay == 12.0
    assert rows[("a.csv", 2)].scheduled_departure == "0605"
    assert rows[("a.csv", 3)].month == 1 and rows[("a.csv", 3)].departure_delay is None
    assert rows[("a.csv", 4)].month is None and rows[("a.csv", 4)].departure_delay == 7.0
    assert rows[("a.csv", 5)].departure_delay == 15.0
    b = rows[("b.csv", 2)]
    assert (b.year, b.month, b.day, b.airline, b.origin_airport, b.destination_airport) == \
        (2015, 3, 9, "DL", "LAX", "SFO")
    assert b.departure_delay is None and b.tail_number is None


def test_file_checks_reasons_in_order(spark):
    files = {
        "empty.csv": [HEADER],
        "nocol.csv": ["YEAR,MONTH,DAY,AIRLINE,DESTINATION_AIRPORT", "2015,1,1,AA,JFK"],
        "nullkey.csv": [HEADER, "2015,1,1,,LAX,JFK,1,0600"],
        "text.csv": [HEADER, "2015,abc,1,AA,LAX,JFK,1,0600"],
        "good.csv": [HEADER, "2015,3.0,1,AA,LAX,JFK,1,0600"],
    }
    got = {r.file_name: (r.status, r.data_lines, r.reason)
           for r in landing.file_checks(_lines(spark, files)).collect()}
    assert got == {"empty.csv": ("rejected", 0, "no_data"),
                   "nocol.csv": ("rejected", 1, "missing_column"),
                   "nullkey.csv": ("rejected", 1, "null_key"),
                   "text.csv": ("rejected", 1, "not_numeric"),
                   "good.csv": ("loaded", 1, None)}


def test_manifest_counts_bytes(spark):
    files = {"x.csv": ["ab", "cdé"], "y.csv": ["h"]}
    got = {r.file_name: (r.lines, r.data_lines, r.bytes, r.has_data)
           for r in landing.landing_manifest(_lines(spark, files)).collect()}
    assert got == {"x.csv": (2, 1, 3 + 5, True), "y.csv": (1, 0, 2, False)}


def test_text_files_get_line_numbers(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "one.csv").write_text("\n".join([HEADER] + [f"2015,1,{d},AA,LAX,JFK,1,0600"
                                                           for d in range(1, 29)]) + "\n")
    lines = landing.lines_from_text_files(spark, str(folder))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == list(range(1, 30))
    assert got[0][1] == HEADER and got[-1][1].startswith("2015,1,28,")
    assert landing.parse_flight_lines(lines).where(F.col("day") == 28).count() == 1


def test_file_manifest_reports_missing_and_empty(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "flights.csv").write_text(HEADER + "\n")
    (folder / "airlines.csv").write_text("")
    got = {r.file_name: (r.bytes, r.exists, r.non_empty) for r in landing.file_manifest(
        spark, str(folder), ["flights.csv", "airlines.csv", "airports.csv"]).collect()}
    assert got == {"flights.csv": (len(HEADER) + 1, True, True),
                   "airlines.csv": (0, True, False),
                   "airports.csv": (None, False, False)}


def test_approximate_quartiles_are_within_rank_error(spark, sf_dir):
    import math

    from airlake.operators.quantiles import delay_quartiles

    flights = read_table(spark, sf_dir, "flights")
    got = {r.airline: r for r in delay_quartiles(flights).collect()}
    values: dict[str, list[float]] = {}
    for r in flights.select("airline", "arrival_delay").collect():
        v = r.arrival_delay
        if v is not None and not math.isnan(v):
            values.setdefault(r.airline, []).append(v)
    assert set(got) == set(values)
    for airline, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[airline].n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[airline], name)
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (airline, name, v)


def test_normalize_names(spark):
    from airlake.operators.prepare import normalize_names

    df = spark.createDataFrame([(1, 2)], "` YEAR ` int, `Month` int")
    assert normalize_names(df).columns == ["year", "month"]
    clash = spark.createDataFrame([(1, 2)], "`a` int, `A ` int")
    try:
        normalize_names(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("colliding names were accepted")


def test_text_file_stream_lands_whole_files(spark, tmp_path):
    from airlake.plans.lake import bronze_rows
    from airlake.streaming import ingest

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, "2015,1,1,AA,LAX,JFK,5,0600",
                                             "2015,1,2,AA,LAX,JFK,7,0700"]) + "\n")
    (folder / "b.csv").write_text("\n".join([HEADER, "2015,1,3,,LAX,JFK,5,0600"]) + "\n")
    work = tmp_path / "work"
    query = ingest.start_bronze_stream(landing.text_lines_stream(spark, str(folder)),
                                       str(work / "ckpt"), str(work / "bronze"),
                                       str(work / "files"), str(work / "lines"), text_files=True)
    query.awaitTermination()
    got = ingest.read_bronze(spark, str(work / "bronze"), str(work / "files"))
    want = bronze_rows(landing.lines_from_text_files(spark, str(folder))
                       .where(F.col("file_name").endswith("a.csv")))
    assert sorted((r.day, r.departure_delay) for r in got.collect()) == \
        sorted((r.day, r.departure_delay) for r in want.collect()) == [(1, 5.0), (2, 7.0)]
    rejects = ingest.read_rejects(spark, str(work / "files")).collect()
    assert [(r.file_name.endswith("b.csv"), r.reason) for r in rejects] == [(True, "null_key")]


def test_prefix_and_ids_across_several_files(spark, small_dir, tmp_path):
    out = str(tmp_path / "flights.parquet")
    read_table(spark, small_dir, "flights").repartition(3).write.parquet(out)
    flights = with_stored_position(spark.read.parquet(out))
    n = 1500
    got = ordering.stored_prefix(flights, n, [SOURCE_FILE], SOURCE_ROW) \
        .orderBy(SOURCE_FILE, SOURCE_ROW).select("flight_number", "tail_number").collect()
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    rows = []
    for f in files:
        t = pq.read_table(os.path.join(out, f))
        rows += list(zip(t.column("flight_number").to_pylist(), t.column("tail_number").to_pylist()))
    assert [(r.flight_number, r.tail_number) for r in got] == rows[:n]
    ids = ordering.dense_ids(flights, [SOURCE_FILE], SOURCE_ROW)
    by_id = [(r.flight_number, r.tail_number) for r in ids.orderBy("id")
             .select("flight_number", "tail_number").collect()]
    assert by_id == rows


def test_prefix_opens_only_its_files(spark, tmp_path):
    path = str(tmp_path / "eight.parquet")
    spark.range(800).repartitionByRange(8, "id").write.parquet(path)
    rows = with_stored_position(spark.read.parquet(path))
    got = ordering.stored_prefix(rows, 10, [SOURCE_FILE], SOURCE_ROW)
    assert sorted(r.id for r in got.collect()) == list(range(10))
    scans = got._jdf.queryExecution().executedPlan().collectLeaves()
    assert scans.apply(0).metrics().apply("numFiles").value() == 1
