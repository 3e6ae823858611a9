"""Data-quality rules as one report of violation counts.

Every rule yields rows ``(table_name, rule, column_name, violations)``, zero
counts included.  Counting rules over one table share a single aggregate
pass; key checks are grouped aggregates or anti joins, never a collect.
Writers call :func:`require_clean` before they touch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.operators.joins import is_bounded
from airlake.schemas import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL_COLUMNS, REQUIRED_COLUMNS

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("violations", T.LongType(), False),
])


class QualityError(RuntimeError):
    """Raised when a data-quality rule has violations."""


def _stack(table: str, rule: str, counts: DataFrame, columns: list[str]) -> DataFrame:
    """One aggregate row with a count per column -> one report row per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, violations)").select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "column_name",
        F.col("violations").cast("bigint").alias("violations"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rule ``not_null``: rows where each column is NULL (a blank string is not NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _stack(table, "not_null", counts, columns)


def length_counts(df: DataFrame, table: str, limits: list[tuple[str, int]]) -> DataFrame:
    """Rule ``max_length``: values longer than the limit, in characters; NULL passes."""
    counts = df.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits])
    return _stack(table, "max_length", counts, [c for c, _ in limits])


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rule ``primary_key``: distinct non-NULL codes found twice, plus 1 if any code is NULL."""
    per_code = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    summary = per_code.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("dups"),
        F.max(F.when(F.col(key).isNull(), 1).otherwise(0)).alias("has_null"))
    return summary.select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        (F.coalesce(F.col("dups"), F.lit(0)) + F.coalesce(F.col("has_null"), F.lit(0)))
        .cast("bigint").alias("violations"))


def foreign_key_violations(facts: DataFrame, table: str, column: str, dim: DataFrame,
                           dim_key: str) -> DataFrame:
    """Rule ``foreign_key``: fact rows whose non-NULL code equals no dimension code.

    The distinct dimension codes are anti-joined; when they are few they are
    broadcast, otherwise Spark shuffles both sides on the code.
    """
    codes = dim.select(F.col(dim_key).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    if is_bounded(dim):
        codes = F.broadcast(codes)
    keyed = facts.select(F.col(column).alias("_fk")).where(F.col("_fk").isNotNull())
    orphans = keyed.join(codes, keyed["_fk"] == codes["_code"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"), F.col("violations").cast("bigint"))


def null_key_check(airlines: DataFrame, airports: DataFrame, flights: DataFrame) -> DataFrame:
    tables = {"airlines": airlines, "airports": airports, "flights": flights}
    parts = [null_counts(tables[t], t, cols) for t, cols in NOT_NULL_COLUMNS.items()]
    return _union(parts)


def dimension_key_check(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return primary_key_violations(airlines, "airlines", "iata_code").unionByName(
        primary_key_violations(airports, "airports", "iata_code"))


def orphan_key_check(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    dims = {"airlines": airlines, "airports": airports}
    return _union([foreign_key_violations(flights, "flights", col, dims[dim], key)
                   for col, dim, key in FOREIGN_KEYS])


def length_check(airlines: DataFrame, airports: DataFrame, flights: DataFrame) -> DataFrame:
    tables = {"airlines": airlines, "airports": airports, "flights": flights}
    return _union([length_counts(tables[t], t, limits) for t, limits in MAX_LENGTHS.items()])


def _schema_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rules read from the schemas: required columns, numeric and text types."""
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        present = set(tables[table].columns)
        rows += [(table, "required_column", c, 0 if c in present else 1) for c in columns]
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    types = {t: {f.name: f.dataType for f in df.schema.fields} for t, df in tables.items()}
    for c in ("year", "month", "day"):
        ok = isinstance(types["flights"].get(c), numeric)
        rows.append(("flights", "numeric", c, 0 if ok else 1))
    for t in ("airlines", "airports"):
        ok = isinstance(types[t].get("iata_code"), T.StringType)
        rows.append((t, "text", "iata_code", 0 if ok else 1))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def table_counts(airlines: DataFrame, airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Rows in each table, repeats counted."""
    tables = {"airlines": airlines, "airports": airports, "flights": flights}
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), F.col("rows").cast("bigint")) for t, df in tables.items()])


def _one_pass_rules(df: DataFrame, table: str, not_null: list[str],
                    limits: list[tuple[str, int]],
                    lookups: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """non_empty, not_null, max_length and foreign_key counts of one table in one scan.

    Foreign keys are looked up by left-joining the distinct dimension codes,
    broadcast (the caller has checked the dimensions' size), so the fact table
    is read once for all its rules.
    """
    joined, orphan = df, []
    for i, (col, dim, key) in enumerate(lookups):
        codes = F.broadcast(dim.select(F.col(key).alias(f"_fk{i}")).where(
            F.col(f"_fk{i}").isNotNull()).distinct())
        joined = joined.join(codes, joined[col] == codes[f"_fk{i}"], "left")
        orphan.append(F.count_if(F.col(col).isNotNull() & F.col(f"_fk{i}").isNull())
                      .alias(f"fk__{col}"))
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nn__{c}") for c in not_null],
        *[F.count_if(F.char_length(c) > n).alias(f"len__{c}") for c, n in limits],
        *orphan)
    items = ([("non_empty", None, "CASE WHEN rows = 0 THEN 1 ELSE 0 END")]
             + [("not_null", c, f"`nn__{c}`") for c in not_null]
             + [("max_length", c, f"`len__{c}`") for c, _ in limits]
             + [("foreign_key", c, f"`fk__{c}`") for c, _, _ in lookups])
    pairs = ", ".join(f"'{rule}', {('NULL' if c is None else repr(c))}, CAST({expr} AS BIGINT)"
                      for rule, c, expr in items)
    return counts.selectExpr(
        f"stack({len(items)}, {pairs}) AS (rule, column_name, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("column_name").cast("string"),
        "violations")


def quality_report(airlines: DataFrame, airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Every rule over the three tables in one report.

    Each table is scanned once for its counting rules (and the flights scan
    also looks up its foreign keys when the dimensions are small enough to
    broadcast); key uniqueness is a grouped aggregate over each dimension.
    Rules that need a column the table lacks are reported through
    ``required_column`` instead of failing the plan.
    """
    spark = flights.sparkSession
    tables = {"airlines": airlines, "airports": airports, "flights": flights}
    parts = [_schema_rows(spark, tables)]
    dims_small = is_bounded(airlines) and is_bounded(airports)
    separate_fks = []
    for t, df in tables.items():
        cols = [c for c in NOT_NULL_COLUMNS[t] if c in df.columns]
        limits = [(c, n) for c, n in MAX_LENGTHS[t] if c in df.columns]
        lookups = []
        if t == "flights":
            for col, dim, key in FOREIGN_KEYS:
                if col in df.columns and key in tables[dim].columns:
                    (lookups if dims_small else separate_fks).append((col, tables[dim], key))
        parts.append(_one_pass_rules(df, t, cols, limits, lookups))
    for t in ("airlines", "airports"):
        if "iata_code" in tables[t].columns:
            parts.append(primary_key_violations(tables[t], t, "iata_code"))
    for col, dim, key in separate_fks:
        parts.append(foreign_key_violations(flights, "flights", col, dim, key))
    return _union(parts)


def violated_rules(report: DataFrame) -> list[tuple[str, str, str | None, int]]:
    """The report's positive rows (a bounded list: one per rule and column)."""
    bad = report.where(F.col("violations") > 0)
    return [(r.table_name, r.rule, r.column_name, r.violations) for r in bad.collect()]


def require_clean(report: DataFrame) -> None:
    """Raise :class:`QualityError`, naming the violated rules, if any count is positive."""
    bad = violated_rules(report)
    if bad:
        names = ", ".join(f"{t}.{c or '*'}:{r}={n}" for t, r, c, n in bad)
        raise QualityError(f"data-quality rules violated: {names}")


def checked_quality_report(airlines: DataFrame, airports: DataFrame,
                           flights: DataFrame) -> DataFrame:
    """The quality report, after failing the run if it has any violation.

    The report is small (one row per rule and column), so it is materialised
    once, checked, and returned as a local table.
    """
    report = quality_report(airlines, airports, flights)
    rows = report.collect()
    spark = flights.sparkSession
    result = spark.createDataFrame(rows, REPORT_SCHEMA)
    require_clean(result)
    return result


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_union(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


# DuckDB statements stating the rules, as checks of the code above.
NULL_KEY_CHECK_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, cols in NOT_NULL_COLUMNS.items() for c in cols])

DIMENSION_KEY_CHECK_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, 'iata_code' AS column_name, "
    f"CAST((SELECT count(*) FROM (SELECT iata_code FROM {t} WHERE iata_code IS NOT NULL "
    f"GROUP BY iata_code HAVING count(*) > 1)) + "
    f"(SELECT CASE WHEN count(*) FILTER (WHERE iata_code IS NULL) > 0 THEN 1 ELSE 0 END "
    f"FROM {t}) AS BIGINT) AS violations"
    for t in ("airlines", "airports")])

ORPHAN_KEY_CHECK_SQL = _sql_union([
    f"SELECT 'flights' AS table_name, 'foreign_key' AS rule, '{c}' AS column_name, "
    f"count(*) AS violations FROM flights WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"
    for c, d, k in FOREIGN_KEYS])

LENGTH_CHECK_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, 'max_length' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, limits in MAX_LENGTHS.items() for c, n in limits])

TABLE_COUNTS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("airlines", "airports", "flights")])
