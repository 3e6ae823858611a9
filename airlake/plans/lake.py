"""The layered lake: Bronze raw rows, Silver rollups, Gold wide table, relational copy.

Each load checks everything it needs before it writes anything, writes
Parquet under a lake root, and registers the tables in a catalog namespace
per layer (``bronze``, ``silver``, ``gold``, ``relational``).  Writes replace
earlier content, so a rerun gives the same tables.  Long lineages are cut
with tables written to the session's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.operators import joins, quality, rollups
from airlake.operators.prepare import conform_schema
from airlake.plans.versions import VersionedTables
from airlake.schemas import (AIRLINE_SCHEMA, AIRPORT_SCHEMA, BRONZE_FLIGHT_SCHEMA, FOREIGN_KEYS,
                             GOLD_COLUMNS, MAX_LENGTHS, NOT_NULL_COLUMNS,
                             RELATIONAL_FLIGHT_COLUMNS, SILVER_INPUT_COLUMNS, SILVER_NOT_NULL)
from airlake.session import materialize
from airlake.sources.landing import file_checks, header_positions, parse_flight_lines


RELATIONAL = "relational"
LINES_TOGETHER = 1_000_000


class LoadError(RuntimeError):
    """A load refused to write because its input or output failed a check."""


@dataclass(frozen=True)
class Lake:
    """Where a lake's layers live and how their tables are named in the catalog."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def register(self, spark: SparkSession, layer: str, table: str,
                 partitioned: bool = False, path: str | None = None) -> str:
        """Create the layer's namespace if absent and point ``layer.table`` at its files."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} "
                  f"LOCATION '{self.root.rstrip('/')}/{layer}/_catalog'")
        name = f"{layer}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path or self.path(layer, table),
                                  source="parquet")
        if partitioned:
            spark.catalog.recoverPartitions(name)
        return name

    def write(self, spark: SparkSession, df: DataFrame, layer: str, table: str,
              partition_by: list[str] | None = None) -> str:
        """Replace a whole table (all partitions) and register it."""
        writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
                  .option("compression", "snappy"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))
        return self.register(spark, layer, table, partitioned=bool(partition_by))

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A table as it stands; the relational tables are all of the same version."""
        if layer == RELATIONAL:
            return self.relational(spark).read(table)
        return spark.read.parquet(self.path(layer, table))

    def relational(self, spark: SparkSession) -> VersionedTables:
        return VersionedTables(spark, f"{self.root.rstrip('/')}/{RELATIONAL}")


# --- Bronze ---------------------------------------------------------------------------


def bronze_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Bronze flight rows of landed lines: file_name, line_no and the typed 31 columns."""
    return conform_schema(parse_flight_lines(lines, headers), BRONZE_FLIGHT_SCHEMA)


def bronze_ingest(spark: SparkSession, lake: Lake, lines: DataFrame, airlines: DataFrame,
                  airports: DataFrame) -> DataFrame:
    """Validate every landed file, then write Bronze flights and both dimensions.

    Returns the per-file status table.  When any file is rejected nothing is
    written.  The status table is small (one row per file) and is
    written once so the decision and the returned rows are the same data.
    """
    headers = materialize(header_positions(lines), "file-headers")
    status = materialize(file_checks(lines, headers), "file-status")
    rejected = status.where(F.col("status") == "rejected").count()
    empty = [name for name, table in (("airlines", airlines), ("airports", airports))
             if table.isEmpty()]
    if empty:
        raise LoadError(f"nothing was loaded: no rows in {', '.join(empty)}")
    if rejected == 0:
        shared = F.broadcast(headers) if joins.is_bounded(headers) else headers
        lake.write(spark, bronze_rows(lines, shared), "bronze", "flights")
        lake.write(spark, conform_schema(airlines, AIRLINE_SCHEMA), "bronze", "airlines")
        lake.write(spark, conform_schema(airports, AIRPORT_SCHEMA), "bronze", "airports")
    return status


def loadable_lines(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of the files that pass the file checks."""
    ok = status.where(F.col("status") == "loaded").select("file_name")
    if joins.is_bounded(ok):
        ok = F.broadcast(ok)
    return lines.join(ok, "file_name", "left_semi")


def bronze_batch_append(spark: SparkSession, lake: Lake, lines: DataFrame,
                        files_per_batch: int = 1, stop_after: int | None = None) -> DataFrame:
    """Load landed files into Bronze in batches, in file_name order.

    The first batch overwrites the table and later batches append, so a run
    restarted from the first batch never keeps rows of an earlier, stopped
    run.  ``stop_after`` ends the run after that many batches (to exercise a
    stop).  Files failing the checks are skipped.  Returns the table read back.

    All files are checked and parsed together and kept by batch, so that loading
    a batch reads nothing else.
    """
    headers = materialize(header_positions(lines), "file-headers")
    status = file_checks(lines, headers)
    files = status.where(F.col("status") == "loaded").select("file_name")
    # One row per file: an unpartitioned window over the file list is small.
    rank = F.row_number().over(Window.orderBy("file_name")) - 1
    batches = files.select("file_name", F.floor(rank / F.lit(files_per_batch))
                           .cast("bigint").alias("_batch"))
    batches = materialize(batches, "file-batches")
    n_batches = batches.agg(F.max("_batch")).first()[0]
    path = lake.path("bronze", "flights")
    if n_batches is None:
        spark.createDataFrame([], BRONZE_FLIGHT_SCHEMA).write.mode("overwrite").parquet(path)
    else:
        last = n_batches if stop_after is None else min(n_batches, stop_after - 1)
        taken = batches.where(F.col("_batch") <= last)
        shared, taken = (F.broadcast(t) if joins.is_bounded(t) else t for t in (headers, taken))
        # Lines of a batch lie together, those of a very long one in several tasks.
        rows = materialize(
            bronze_rows(lines.join(taken.select("file_name"), "file_name", "left_semi")
                        .repartition("file_name", F.floor(F.col("line_no") / LINES_TOGETHER)), shared)
            .join(taken, "file_name"), "batch-rows", "_batch")
        for b in range(0, last + 1):
            mode = "overwrite" if b == 0 else "append"
            (rows.where(F.col("_batch") == b).select(*BRONZE_FLIGHT_SCHEMA.names)
             .write.mode(mode).option("compression", "snappy").parquet(path))
    lake.register(spark, "bronze", "flights")
    return spark.read.parquet(path)


# --- Silver ---------------------------------------------------------------------------

SILVER_TABLES = ("flights_daily", "flights_monthly", "flights_by_airport")

# One set of sums per day, carrier and origin, from which all three rollups follow.
SILVER_KEYS = ["year", "month", "day", "airline", "origin_airport"]


def silver_tables(tallies: DataFrame) -> dict[str, DataFrame]:
    """The three rollups from tallies kept per ``SILVER_KEYS``."""
    return {"flights_daily": rollups.DAILY.of(tallies),
            "flights_monthly": rollups.MONTHLY.of(tallies),
            "flights_by_airport": rollups.BY_AIRPORT.of(tallies)}


def check_silver_columns(flights: DataFrame) -> None:
    """The columns the rollups read must exist, or :class:`LoadError`."""
    missing = [c for c in SILVER_INPUT_COLUMNS if c not in flights.columns]
    if missing:
        raise LoadError(f"Silver input lacks columns: {missing}")


def check_silver_keys(state: DataFrame) -> None:
    """No key column may hold NULL, read off the (small) state, or :class:`LoadError`.

    The state keeps NULL keys as their own groups and counts NULL
    ``cancelled`` values, so the check needs no extra pass over the flights.
    """
    keys = [c for c in SILVER_NOT_NULL if c != "cancelled"]
    row = state.agg(*[F.sum(F.when(F.col(c).isNull(), F.col("flights")).otherwise(0))
                      .alias(c) for c in keys],
                    F.sum("unknown_cancelled").alias("cancelled")).first()
    nulls = {c: row[c] for c in SILVER_NOT_NULL if row[c]}
    if nulls:
        raise LoadError(f"Silver input has NULL keys: {nulls}")


def write_daily_partitions(spark: SparkSession, lake: Lake, daily: DataFrame,
                           partition_by: tuple[str, ...] = ("month",)) -> None:
    """Write the daily rollup partitioned by ``partition_by``, replacing only the partitions present.

    The default partitions by month alone, so equal
    months of different years share a partition; pass ``("year", "month")``
    for a lake that holds several years.
    """
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(*partition_by)
     .parquet(lake.path("silver", "flights_daily")))
    lake.register(spark, "silver", "flights_daily", partitioned=True)


def read_daily(spark: SparkSession, lake: Lake) -> DataFrame:
    df = lake.read(spark, "silver", "flights_daily")
    return df.select("year", F.col("month").cast("int").alias("month"), "day",
                     "total_flights", "total_delayed", "total_cancelled",
                     "avg_departure_delay", "avg_arrival_delay")


def silver_build(spark: SparkSession, lake: Lake, flights: DataFrame) -> DataFrame:
    """Validate Bronze flights, write the three rollups, check them, report their row counts."""
    check_silver_columns(flights)
    state = materialize(rollups.tally(flights.select(*SILVER_INPUT_COLUMNS), SILVER_KEYS),
                        "silver-tallies")
    check_silver_keys(state)
    tables = silver_tables(state)
    write_daily_partitions(spark, lake, tables["flights_daily"])
    lake.write(spark, tables["flights_monthly"], "silver", "flights_monthly")
    lake.write(spark, tables["flights_by_airport"], "silver", "flights_by_airport")
    results = []
    for name in SILVER_TABLES:
        back = read_daily(spark, lake) if name == "flights_daily" else \
            lake.read(spark, "silver", name)
        expected = tables[name].columns
        if set(expected) - set(back.columns):
            raise LoadError(f"{name} lacks columns {set(expected) - set(back.columns)}")
        n = back.count()
        if n == 0:
            raise LoadError(f"{name} has no rows")
        results.append((name, n))
    return spark.createDataFrame(results, "table_name string, rows bigint")


def daily_partition_rewrite(spark: SparkSession, lake: Lake, flights: DataFrame,
                            month: int = 2) -> DataFrame:
    """Write the daily rollup, then rewrite only ``month`` from a batch of that month."""
    write_daily_partitions(spark, lake, rollups.flights_daily(flights))
    batch = flights.where(F.col("month") == month)
    write_daily_partitions(spark, lake, rollups.flights_daily(batch))
    return read_daily(spark, lake)


BATCHES = "airport_batches"


def store_batches(spark: SparkSession, lake: Lake, flights: DataFrame, batch_col: str = "month") -> None:
    """Keep the airport sums of every batch in ``flights`` as a table of the Silver layer.

    Sums of the same batches are replaced and all others stay, so that a batch can be added or
    corrected at any time, by any process, without reading the flights of the others.
    """
    (rollups.tally(flights, [batch_col, *rollups.BY_AIRPORT.keys])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(lake.path("silver", BATCHES)))
    lake.register(spark, "silver", BATCHES, partitioned=True)


def merged_batches(spark: SparkSession, lake: Lake) -> DataFrame:
    """The airport rollup over all stored batches."""
    return rollups.BY_AIRPORT.of(lake.read(spark, "silver", BATCHES))


# --- Gold -----------------------------------------------------------------------------

GOLD_TABLE = "flight_analytics"
GOLD_NAME_COLUMNS = ("origin_airport_name", "destination_airport_name", "airline_name")


def gold_verify(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read Gold back: its rows, whether the three name columns exist, and ok."""
    back = lake.read(spark, "gold", GOLD_TABLE)
    has_names = all(c in back.columns for c in GOLD_NAME_COLUMNS)
    rows = back.count()
    ok = rows > 0 and has_names
    result = spark.createDataFrame([(rows, has_names, ok)],
                                   "rows bigint, has_name_columns boolean, ok boolean")
    if not ok:
        raise LoadError(f"Gold check failed: rows={rows}, name columns={has_names}")
    return result


def gold_build(spark: SparkSession, lake: Lake, flights: DataFrame, airlines: DataFrame,
               airports: DataFrame) -> DataFrame:
    """Drop and recreate Gold from the star schema, verify it, and return it read back."""
    spark.sql(f"DROP TABLE IF EXISTS gold.{GOLD_TABLE}")
    lake.write(spark, joins.gold_rows(flights, airlines, airports), "gold", GOLD_TABLE)
    gold_verify(spark, lake)
    return lake.read(spark, "gold", GOLD_TABLE).select(*GOLD_COLUMNS)


# --- Relational copy ------------------------------------------------------------------


def relational_load(spark: SparkSession, lake: Lake, airlines: DataFrame, airports: DataFrame,
                    flights: DataFrame, flights_with_ids: DataFrame,
                    jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Load the typed, key-checked relational copy: all checks first, then dimensions, then facts.

    The quality report must be clean; otherwise nothing is written and every
    table reports ``loaded = false``.  Tables are written aside and become the
    lake's ``relational`` layer in one step, so that a load that fails half-way
    changes none of them.  When ``jdbc_url`` is given, they go to a database
    instead: there the tables
    are dropped and recreated from :func:`relational_ddl` (types, lengths,
    NOT NULL, primary and foreign keys) and loaded dimensions first, one
    batched insert stream per partition.  Returns ``(table_name, rows, loaded)``.
    """
    report = quality.quality_report(airlines, airports, flights)
    clean = not quality.violated_rules(report)
    facts = flights_with_ids.select("id", *RELATIONAL_FLIGHT_COLUMNS)
    tables = [("airlines", conform_schema(airlines, AIRLINE_SCHEMA)),
              ("airports", conform_schema(airports, AIRPORT_SCHEMA)),
              ("flights", facts)]
    counts = {name: df.count() for name, df in tables}
    if clean and jdbc_url:
        _jdbc_recreate(spark, jdbc_url, jdbc_properties or {})
        for name, df in tables:
            _jdbc_write(df, jdbc_url, name, jdbc_properties or {})
    elif clean:
        store = lake.relational(spark)
        try:
            version = store.publish(store.current(), {name: store.write(df, name) for name, df in tables})
        except Exception:
            store.discard()
            raise
        for name, _ in tables:
            lake.register(spark, RELATIONAL, name, path=version.tables[name]["parts"][0]["path"])
    rows = [(name, counts[name], clean) for name, _ in tables]
    return spark.createDataFrame(rows, "table_name string, rows bigint, loaded boolean")


def _sql_type(table: str, field) -> str:
    lengths = dict(MAX_LENGTHS.get(table, []))
    if field.name in lengths:
        return f"VARCHAR({lengths[field.name]})"
    return {"string": "VARCHAR(255)", "int": "INTEGER", "bigint": "BIGINT",
            "double": "DOUBLE PRECISION"}[field.dataType.simpleString()]


def relational_ddl() -> list[tuple[str, str]]:
    """``(table, CREATE TABLE statement)`` for the relational copy, dimensions first.

    Column types and lengths, NOT NULL columns, primary keys and the three
    foreign keys of flights follow the declared schemas and quality rules.
    """
    from pyspark.sql import types as T
    flights_schema = T.StructType([T.StructField("id", T.LongType(), False)] + [
        f for f in BRONZE_FLIGHT_SCHEMA.fields if f.name in RELATIONAL_FLIGHT_COLUMNS])
    schemas = {"airlines": AIRLINE_SCHEMA, "airports": AIRPORT_SCHEMA,
               "flights": flights_schema}
    keys = {"airlines": "iata_code", "airports": "iata_code", "flights": "id"}
    out = []
    for table, schema in schemas.items():
        cols = []
        for f in schema.fields:
            spec = f"{f.name} {_sql_type(table, f)}"
            if f.name == keys[table]:
                spec += " PRIMARY KEY"
            elif f.name in NOT_NULL_COLUMNS.get(table, []):
                spec += " NOT NULL"
            cols.append(spec)
        if table == "flights":
            cols += [f"FOREIGN KEY ({col}) REFERENCES {dim} ({key})"
                     for col, dim, key in FOREIGN_KEYS]
        out.append((table, f"CREATE TABLE {table} ({', '.join(cols)})"))
    return out


def _jdbc_recreate(spark: SparkSession, url: str, properties: dict) -> None:
    """Drop (facts first) and recreate (dimensions first) the typed, keyed tables."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = conn.createStatement()
        for table in ("flights", "airports", "airlines"):
            try:
                statement.executeUpdate(f"DROP TABLE {table}")
            except Exception:
                pass
        for _, ddl in relational_ddl():
            statement.executeUpdate(ddl)
    finally:
        conn.close()


def _jdbc_write(df: DataFrame, url: str, table: str, properties: dict) -> None:
    (df.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table)
     .option("batchsize", "10000")
     .options(**properties).save())
