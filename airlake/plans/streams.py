"""Streaming jobs over a folder of tables.

Each function takes ``(spark, source_dir)``, reads a table of the folder as
a file stream, processes everything that has arrived (with a checkpoint in
the session's shared folder) and returns the result table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.schemas import FLIGHT_SCHEMA, LANDING_SCHEMA
from airlake.session import fresh_folder
from airlake.streaming import ingest
from airlake.streaming.rollups import read_table_stream, run_rollup_stream


def _rollup(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    root = fresh_folder(spark, f"{kind}-rollup-stream")
    flights = read_table_stream(spark, source_dir, "flights", FLIGHT_SCHEMA)
    return run_rollup_stream(flights, kind, f"{root}/checkpoint", f"{root}/result")


def daily_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rollup(spark, source_dir, "daily")


def monthly_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rollup(spark, source_dir, "monthly")


def airport_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rollup(spark, source_dir, "airport")


def bronze_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows of every accepted landed file; rejected files are listed with their reason."""
    root = fresh_folder(spark, "bronze-stream")
    lines = read_table_stream(spark, source_dir, "landing_lines", LANDING_SCHEMA)
    query = ingest.start_bronze_stream(lines, f"{root}/checkpoint", f"{root}/bronze",
                                       f"{root}/files", f"{root}/lines")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingest.read_bronze(spark, f"{root}/bronze", f"{root}/files")
