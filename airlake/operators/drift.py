"""Changes in the flight feed: missing and never-seen values of every column and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import nan_to_null


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's values as texts that are equal exactly where the values are; NaN is NULL."""
    number = df.schema[name].dataType.typeName() in ("double", "float")
    return (nan_to_null(name) + F.lit(0.0) if number else F.col(name)).cast("string").alias(name)


def feed_drift(flights: DataFrame) -> DataFrame:
    """One row for each month and column, ``year`` and ``month`` aside.

    ``missing`` rows have no value, ``distinct_values`` counts the others' values.  Those that no
    earlier month had are ``unseen_values``, on ``unseen_rows``; in the first month all are.  Texts
    compare exactly, numbers by value.

    Rows are counted by month and value before the shuffle.  What follows is as large as the number
    of different values, so that a value on many rows is no heavier than another.
    """
    columns = [c for c in flights.columns if c not in ("year", "month")]
    values = flights.select("year", "month", *[_as_text(flights, c) for c in columns]).unpivot(
        ["year", "month"], columns, "column_name", "value")
    counted = values.groupBy("column_name", "value", "year", "month").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("column_name", "value").orderBy("year", "month"))
    unseen = F.col("value").isNotNull() & (F.col("place") == 1)
    return counted.withColumn("place", place).groupBy("year", "month", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"), F.count_if(unseen).alias("unseen_values"),
        F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen_rows"))


# DuckDB statement of the same result: each value's first month, looked up for every row.
FEED_DRIFT_SQL = """
WITH cells AS (
    UNPIVOT (SELECT year, month, COLUMNS(* EXCLUDE (year, month))::VARCHAR FROM flights)
    ON COLUMNS(* EXCLUDE (year, month)) INTO NAME column_name VALUE value),
known AS (SELECT * FROM cells WHERE value <> 'nan'),
first_seen AS (SELECT column_name, value, min(year * 12 + month) AS since FROM known GROUP BY ALL),
filled AS (
    SELECT year, month, column_name, count(*) AS n, count(DISTINCT value) AS different,
           count(DISTINCT value) FILTER (since = year * 12 + month) AS new_values,
           count(*) FILTER (since = year * 12 + month) AS new_rows
    FROM known JOIN first_seen USING (column_name, value) GROUP BY ALL),
months AS (SELECT year, month, count(*) AS rows FROM flights GROUP BY ALL),
names AS (SELECT column_name FROM (DESCRIBE flights) WHERE column_name NOT IN ('year', 'month'))
SELECT m.year, m.month, names.column_name, m.rows, m.rows - coalesce(n, 0) AS missing,
       coalesce(different, 0) AS distinct_values, coalesce(new_values, 0) AS unseen_values,
       coalesce(new_rows, 0) AS unseen_rows
FROM months m CROSS JOIN names
LEFT JOIN filled f ON f.year = m.year AND f.month = m.month AND f.column_name = names.column_name
"""
