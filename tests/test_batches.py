"""Loads and streams take small files together and parse every landed line once."""

from __future__ import annotations

import os

import pytest

from airlake.plans import lake as layers
from airlake.plans import streams
from airlake.schemas import FLIGHT_SCHEMA, LANDING_SCHEMA


def _landed(spark, files: int):
    """Made-up landed files of two lines each."""
    names = FLIGHT_SCHEMA.names
    rows = [(f"f{k}.csv", n, line) for k in range(files)
            for n, line in enumerate([",".join(names), *[",".join("1" for _ in names)] * 2], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").select(*LANDING_SCHEMA.names)


def test_batch_append_parses_all_files_together(spark, tmp_path, monkeypatch):
    parse, calls = layers.parse_flight_lines, []
    monkeypatch.setattr(layers, "parse_flight_lines", lambda *a: calls.append(a) or parse(*a))
    got = layers.bronze_batch_append(spark, layers.Lake(str(tmp_path)), _landed(spark, 4))
    assert sorted((r.file_name, r.line_no, r.year) for r in got.collect()) == [
        (f"f{k}.csv", n, 1) for k in range(4) for n in (2, 3)]
    assert len(calls) == 1


def _batches(tmp_path, monkeypatch, run, spark) -> tuple[list, list[str]]:
    monkeypatch.setattr(streams, "fresh_folder", lambda _, purpose: str(tmp_path / "run"))
    rows = run(spark, str(tmp_path)).collect()
    return rows, [n for n in os.listdir(tmp_path / "run/checkpoint/commits") if n.isdigit()]


def test_bronze_stream_takes_small_files_together(spark, tmp_path, monkeypatch):
    _landed(spark, 4).repartition(3).write.parquet(str(tmp_path / "landing_lines.parquet"))
    rows, batches = _batches(tmp_path, monkeypatch, streams.bronze_stream_ingest, spark)
    assert len(rows) == 8 and batches == ["0"]


@pytest.mark.parametrize("run", [streams.monthly_rollup_stream, streams.airport_rollup_stream,
                                 streams.daily_rollup_stream])
def test_rollup_streams_take_small_files_together(spark, tmp_path, monkeypatch, run):
    values = {"year": 2015, "month": 3, "day": 4, "airline": "AA", "origin_airport": "ABC", "cancelled": 0}
    flights = spark.createDataFrame([tuple(values.get(c) for c in FLIGHT_SCHEMA.names)] * 6, FLIGHT_SCHEMA)
    flights.repartition(3).write.parquet(str(tmp_path / "flights.parquet"))
    rows, batches = _batches(tmp_path, monkeypatch, run, spark)
    assert len(rows) == 1 and 6 in tuple(rows[0]) and batches == ["0"]
