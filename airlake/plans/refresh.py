"""Refresh of all lake layers from newly landed files, as one consistent version.

A refresh checks every landed file, sets bad ones aside with their reason, loads each content once
however often it is sent, and publishes Bronze, Silver and Gold together.  It costs as much as the
new files do: Bronze and Gold gain a part, and Silver follows from stored sums to which those of the
new flights are added.  Only when a dimension has changed is Gold built anew, from all of Bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.operators import joins, rollups
from airlake.operators.prepare import conform_schema
from airlake.plans.lake import SILVER_KEYS, LoadError, bronze_rows, loadable_lines, silver_tables
from airlake.plans.versions import Version, VersionedTables
from airlake.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA
from airlake.session import materialize
from airlake.sources.landing import file_checks, header_positions

PUBLISHED = ["bronze/flights", "bronze/airlines", "bronze/airports", "silver/flights_daily",
             "silver/flights_monthly", "silver/flights_by_airport", "gold/vuelos_analitica"]
FILES, SUMS = "intake/files", "intake/silver_sums"
CONTENT = ["lines", "digest_a", "digest_b"]


def file_contents(lines: DataFrame) -> DataFrame:
    """Line count and 128-bit digest of every file's numbered lines: equal for equal contents only."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest_a"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("digest_b"))


def sort_files(lines: DataFrame, headers: DataFrame, known: DataFrame | None) -> DataFrame:
    """What becomes of every landed file: ``loaded``, ``copy`` of a loaded one, or ``quarantined``.

    ``known`` holds the files of earlier refreshes.  Of new files with equal content the first by
    name is loaded.  There is one row for each file; a name that arrives again is judged by content.
    """
    files = file_checks(lines, headers).join(file_contents(lines), "file_name")
    first = F.row_number().over(Window.partitionBy("status", *CONTENT).orderBy("file_name"))
    files = files.withColumn("first", first == 1)
    if known is not None:
        before = known.where("status = 'loaded'").select(*CONTENT, F.lit(True).alias("before")).distinct()
        files = files.join(before, CONTENT, "left")
    else:
        files = files.withColumn("before", F.lit(None).cast("boolean"))
    status = (F.when(F.col("status") == "rejected", "quarantined")
              .when(F.col("first") & F.col("before").isNull(), "loaded").otherwise("copy"))
    return files.select("file_name", status.alias("status"), "data_lines", "reason", *CONTENT)


def _fingerprint(*dimensions: DataFrame) -> str:
    """Changes with the rows of the dimensions, not with their order."""
    return str([tuple(d.agg(F.count("*"), F.sum(F.xxhash64(*d.columns).cast("decimal(38,0)"))).first())
                for d in dimensions])


def refresh_lake(store: VersionedTables, lines: DataFrame, airlines: DataFrame,
                 airports: DataFrame) -> Version:
    """Load newly landed files and publish all seven tables, or raise and change nothing.

    ``lines`` has the lines of the landed files, whole: files of earlier refreshes may be among them
    and are recognised by their content, but it is cheaper to leave them out.  Without a single
    acceptable file the refresh fails.  The order in which files arrive over several refreshes makes
    no difference to Silver and Gold.
    """
    base = store.current()
    try:
        return _refresh(store, base, lines, conform_schema(airlines, AIRLINE_SCHEMA),
                        conform_schema(airports, AIRPORT_SCHEMA))
    except Exception:
        store.discard()
        raise


def _refresh(store: VersionedTables, base: Version, lines: DataFrame, airlines: DataFrame,
             airports: DataFrame) -> Version:
    headers = materialize(header_positions(lines), "file-headers")
    known = store.read(FILES, base) if FILES in base.tables else None
    files = materialize(sort_files(lines, headers, known), "landed-files")
    counts = dict(files.groupBy("status").count().collect())
    if not counts.keys() & {"loaded", "copy"}:
        reasons = dict(files.groupBy("reason").count().collect())
        raise LoadError(f"no landed file is acceptable: {reasons}")

    tables = {FILES: store.write(files, FILES, base)}
    dimensions = _fingerprint(airlines, airports)
    changed = base.notes.get("dimensions") != dimensions
    if changed:
        tables["bronze/airlines"] = store.write(airlines, "bronze/airlines")
        tables["bronze/airports"] = store.write(airports, "bronze/airports")
    if "loaded" in counts:
        shared = F.broadcast(headers) if joins.is_bounded(headers) else headers
        tables["bronze/flights"] = store.write(
            bronze_rows(loadable_lines(lines, files), shared), "bronze/flights", base)
        new = store.spark.read.parquet(tables["bronze/flights"]["parts"][-1]["path"])
        sums = rollups.tally(new, SILVER_KEYS)
        if SUMS in base.tables:
            sums = rollups.add_up(store.read(SUMS, base).unionByName(sums), SILVER_KEYS)
        tables[SUMS] = store.write(sums, SUMS)
        merged = store.read(SUMS, Version(tables=tables))
        for name, rollup in silver_tables(merged).items():
            tables[f"silver/{name}"] = store.write(rollup, f"silver/{name}")
        if not changed:
            tables["gold/vuelos_analitica"] = store.write(
                joins.gold_rows(new, airlines, airports), "gold/vuelos_analitica", base)
    if changed:
        flights = store.read("bronze/flights", Version(tables={**base.tables, **tables}))
        tables["gold/vuelos_analitica"] = store.write(
            joins.gold_rows(flights, airlines, airports), "gold/vuelos_analitica")
    return store.publish(base, tables, {"dimensions": dimensions})


def quarantined_files(store: VersionedTables) -> DataFrame:
    """``file_name``, ``data_lines`` and ``reason`` of every file that was set aside."""
    return (store.read(FILES).where("status = 'quarantined'")
            .select("file_name", "data_lines", "reason").distinct())


def published_tables(spark: SparkSession, version: Version) -> DataFrame:
    """``layer``, ``table_name`` and ``rows`` of the seven tables of a version."""
    return spark.createDataFrame([(*name.split("/"), version.rows(name)) for name in PUBLISHED],
                                 "layer string, table_name string, rows bigint")
