"""Load jobs over a folder of tables: landing audit, Bronze, Silver, Gold, relational copy.

Each function takes ``(spark, source_dir)``.  Jobs that write put a fresh
lake under the session's shared folder (``spark.checkpoint.dir``) and return
what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import airport_codes, ordering
from airlake.plans import lake as layers
from airlake.plans import refresh
from airlake.plans.versions import VersionedTables
from airlake.session import fresh_folder, materialize
from airlake.sources import landing
from airlake.sources.tables import (SOURCE_FILE, SOURCE_ROW, read_star, read_table,
                                    with_stored_position)


def new_lake(spark: SparkSession) -> layers.Lake:
    return layers.Lake(fresh_folder(spark, "lake"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_lines")


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.landing_manifest(_lines(spark, source_dir))


def landing_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.landing_layouts(_lines(spark, source_dir))


def flights_csv_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.parse_flight_lines(_lines(spark, source_dir))


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    _, airlines, airports = read_star(spark, source_dir)
    return layers.bronze_ingest(spark, new_lake(spark), _lines(spark, source_dir),
                                airlines, airports)


def bronze_batch_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.bronze_batch_append(spark, new_lake(spark), _lines(spark, source_dir))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    flights = read_table(spark, source_dir, "flights")
    return layers.silver_build(spark, new_lake(spark), flights)


def daily_partition_rewrite(spark: SparkSession, source_dir: str, month: int = 2) -> DataFrame:
    flights = read_table(spark, source_dir, "flights")
    return layers.daily_partition_rewrite(spark, new_lake(spark), flights, month)


def rollup_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport rollup merged from stored sums, one batch of flights for each month."""
    lake = new_lake(spark)
    layers.store_batches(spark, lake, read_table(spark, source_dir, "flights"))
    return layers.merged_batches(spark, lake)


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    return layers.gold_build(spark, new_lake(spark), flights, airlines, airports)


def gold_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    lake = new_lake(spark)
    layers.gold_build(spark, lake, flights, airlines, airports)
    return layers.gold_verify(spark, lake)


def relational_load(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    positioned = with_stored_position(read_table(spark, source_dir, "flights"))
    with_ids = ordering.dense_ids(positioned, [SOURCE_FILE], SOURCE_ROW)
    return layers.relational_load(spark, new_lake(spark), airlines, airports, flights, with_ids)


def lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish Bronze, Silver and Gold together from the landed files and count their rows."""
    _, airlines, airports = read_star(spark, source_dir)
    store = VersionedTables(spark, fresh_folder(spark, "versioned-lake"))
    version = refresh.refresh_lake(store, _lines(spark, source_dir), airlines, airports)
    return refresh.published_tables(spark, version)


def airport_code_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport behind every numeric code; flights are written to the lake with these airports."""
    flights, _, airports = read_star(spark, source_dir)
    matches = materialize(airport_codes.match_airport_codes(flights, airports), "airport-codes")
    new_lake(spark).write(spark, airport_codes.with_airport_codes(flights, matches), "silver",
                          "flights_recoded")
    return matches
