"""Monthly count series, train/test split, and forecast evaluation, all in Spark.

A series table is long: ``(unique_id, ds, y)`` with ``ds`` the first day of a
month.  Forecast tables are long too: ``(unique_id, model, ds, yhat, ...)``.
Everything here is grouped aggregates and joins on ``(unique_id, ds)``; the
per-series model fitting lives in :mod:`airlake.forecasting.fit`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions import month_start, route_label
from airlake.session import materialize

OVERALL_ID = "vuelos_mensuales"
DEFAULT_CUTOFF = dt.date(2015, 9, 1)
DEFAULT_HORIZON = 9


def _month_grid(counts: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest month present (one small aggregate row)."""
    row = counts.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def series_counts(flights: DataFrame, id_col: Column) -> DataFrame:
    """Flights per (series id, month); rows without a calendar month are left out."""
    ds = month_start("year", "month")
    return (flights.select(id_col.alias("unique_id"), ds.alias("ds"))
            .where(F.col("ds").isNotNull())
            .groupBy("unique_id", "ds").agg(F.count(F.lit(1)).cast("double").alias("y")))


def fill_months(counts: DataFrame, lo: dt.date | None = None,
                hi: dt.date | None = None) -> DataFrame:
    """Every series gets every month from ``lo`` to ``hi`` (default: the data's range), 0 where absent.

    Each series row generates its own months, so no cross join is planned.
    """
    if lo is None or hi is None:
        grid = _month_grid(counts)
        if grid is None:
            return counts.limit(0)
        lo, hi = grid
    ids = counts.select("unique_id").distinct()
    months = ids.select("unique_id", F.explode(F.sequence(
        F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("ds"))
    keyed = counts.withColumnRenamed("unique_id", "_id").withColumnRenamed("ds", "_ds")
    joined = months.join(keyed, months["unique_id"].eqNullSafe(keyed["_id"])
                         & (months["ds"] == keyed["_ds"]), "left")
    return joined.select("unique_id", "ds", F.coalesce(F.col("y"), F.lit(0.0)).alias("y"))


def monthly_series(flights: DataFrame) -> DataFrame:
    """One series per carrier code plus one over all flights, zero-filled over the data's months."""
    per_carrier = materialize(series_counts(flights, F.col("airline")), "monthly-counts")
    overall = per_carrier.groupBy("ds").agg(F.sum("y").alias("y")).select(
        F.lit(OVERALL_ID).alias("unique_id"), "ds", "y")
    return fill_months(per_carrier.unionByName(overall))


def route_series(flights: DataFrame) -> DataFrame:
    """One series per directed route, labelled ``origin -> destination``."""
    return fill_months(series_counts(flights, route_label("origin_airport",
                                                          "destination_airport")))


def temporal_split(series: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Every row once, tagged 'train' when ds <= cutoff, else 'test'."""
    return series.withColumn("split", F.when(F.col("ds") <= F.lit(cutoff), F.lit("train"))
                             .otherwise(F.lit("test")))


def horizon_dates(cutoff: dt.date, horizon: int) -> Column:
    """The ``horizon`` month starts after the cutoff's month."""
    return F.sequence(F.add_months(F.lit(cutoff), 1),
                      F.add_months(F.lit(cutoff), horizon), F.expr("INTERVAL 1 MONTH"))


def baseline_forecasts(series: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                       horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Two baseline forecasts: 'naive' (last training value) and 'mean' (training mean)."""
    train = series.where(F.col("ds") <= F.lit(cutoff))
    stats = train.groupBy("unique_id").agg(F.max_by("y", "ds").alias("naive"),
                                           F.avg("y").alias("mean"))
    models = stats.select("unique_id", F.explode(F.array(
        F.struct(F.lit("naive").alias("model"), F.col("naive").alias("yhat")),
        F.struct(F.lit("mean").alias("model"), F.col("mean").alias("yhat")))).alias("m"))
    return models.select("unique_id", "m.model", F.explode(horizon_dates(cutoff, horizon))
                         .alias("ds"), "m.yhat")


def label_horizons(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """'holdout' where ds <= the series' last observed month, else 'future'."""
    last = series.groupBy(F.col("unique_id").alias("_id")).agg(F.max("ds").alias("_last"))
    joined = forecasts.join(last, forecasts["unique_id"].eqNullSafe(last["_id"]), "left")
    label = F.when(F.col("ds") <= F.col("_last"), F.lit("holdout")).otherwise(F.lit("future"))
    return joined.withColumn("horizon_set", label).drop("_id", "_last")


def holdout_mae(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Mean absolute error per (series, model) over holdout months that have an actual."""
    labelled = label_horizons(forecasts, series).where(F.col("horizon_set") == "holdout")
    actual = series.select(F.col("unique_id").alias("_id"), F.col("ds").alias("_ds"), "y")
    joined = labelled.join(actual, labelled["unique_id"].eqNullSafe(actual["_id"])
                           & (labelled["ds"] == actual["_ds"]), "inner")
    return joined.groupBy("unique_id", "model").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.count(F.lit(1)).alias("n_points"))


def best_model(mae: DataFrame) -> DataFrame:
    """Per series, the model of lowest MAE (ties by model name); NULL MAE ignored."""
    best = (mae.where(F.col("mae").isNotNull())
            .groupBy("unique_id").agg(F.min(F.struct("mae", "model")).alias("b")))
    return best.select("unique_id", F.col("b.model").alias("model"), F.col("b.mae").alias("mae"))


# DuckDB statements of the series and the evaluation, as checks of the code above.
MONTHLY_SERIES_SQL = f"""
WITH c AS (
  SELECT airline AS unique_id, make_date(year, month, 1) AS ds, count(*) AS n
  FROM flights GROUP BY ALL
  UNION ALL
  SELECT '{OVERALL_ID}', make_date(year, month, 1), count(*) FROM flights GROUP BY ALL
), r AS (SELECT min(ds) AS lo, max(ds) AS hi FROM c),
ids AS (SELECT DISTINCT unique_id FROM c),
g AS (SELECT ids.unique_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS ds
      FROM ids, r)
SELECT g.unique_id, g.ds, CAST(coalesce(c.n, 0) AS DOUBLE) AS y
FROM g LEFT JOIN c ON g.unique_id IS NOT DISTINCT FROM c.unique_id AND g.ds = c.ds
"""

TEMPORAL_SPLIT_SQL = f"""
SELECT unique_id, ds, y, CASE WHEN ds <= DATE '{DEFAULT_CUTOFF}' THEN 'train' ELSE 'test' END
  AS split
FROM ({MONTHLY_SERIES_SQL}) s
"""

_BASELINE_SQL = f"""
WITH s AS ({MONTHLY_SERIES_SQL}),
t AS (SELECT unique_id, arg_max(y, ds) AS naive, avg(y) AS mean FROM s
      WHERE ds <= DATE '{DEFAULT_CUTOFF}' GROUP BY unique_id),
h AS (SELECT CAST(unnest(generate_series(DATE '{DEFAULT_CUTOFF}' + INTERVAL 1 MONTH,
                                         DATE '{DEFAULT_CUTOFF}' + INTERVAL {DEFAULT_HORIZON} MONTH,
                                         INTERVAL 1 MONTH)) AS DATE) AS ds),
f AS (SELECT unique_id, 'naive' AS model, h.ds, naive AS yhat FROM t, h
      UNION ALL SELECT unique_id, 'mean', h.ds, mean FROM t, h),
l AS (SELECT unique_id, max(ds) AS last FROM s GROUP BY unique_id),
fh AS (SELECT f.unique_id, f.model, f.ds, f.yhat,
              CASE WHEN f.ds <= l.last THEN 'holdout' ELSE 'future' END AS horizon_set
       FROM f LEFT JOIN l ON f.unique_id IS NOT DISTINCT FROM l.unique_id),
m AS (SELECT fh.unique_id, fh.model, avg(abs(s.y - fh.yhat)) AS mae, count(*) AS n_points
      FROM fh JOIN s ON fh.unique_id IS NOT DISTINCT FROM s.unique_id AND fh.ds = s.ds
      WHERE fh.horizon_set = 'holdout' GROUP BY fh.unique_id, fh.model)
"""

FORECAST_HORIZONS_SQL = _BASELINE_SQL + "SELECT unique_id, model, ds, yhat, horizon_set FROM fh"
FORECAST_MAE_SQL = _BASELINE_SQL + "SELECT unique_id, model, mae, n_points FROM m"
BEST_MODEL_SQL = _BASELINE_SQL + """
SELECT unique_id, arg_min(model, (mae, model)) AS model, min(mae) AS mae
FROM m WHERE mae IS NOT NULL GROUP BY unique_id
"""
