"""Fitting the automatic forecasters over many series in parallel.

Training rows are shuffled by ``unique_id`` and gathered into one row per
series, with at most one value per month.  Tasks fit these rows one by one with
all requested models, so a table of thousands of series is one stage of
independent tasks.  A series whose fit fails yields status rows instead of
failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.forecasting import models as fm
from airlake.forecasting.series import DEFAULT_CUTOFF, DEFAULT_HORIZON, holdout_mae, label_horizons

FORECAST_SCHEMA = ("unique_id string, model string, ds date, yhat double, lo_90 double, "
                   "hi_90 double, spec string")
SERIES_AT_ONCE = 500
ALL_MODELS = ("AutoETS", "AutoARIMA", "AutoTheta")


def _months_after(last: dt.date, h: int) -> list[dt.date]:
    out = []
    y, m = last.year, last.month
    for _ in range(h):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(dt.date(y, m, 1))
    return out


def _fitter(model_names: tuple[str, ...], horizon: int, season_length: int, level: float):
    def fit_one(uid: str, last: dt.date, y: np.ndarray) -> Iterator[tuple]:
        for name in model_names:
            try:
                if len(y) < 2:
                    raise ValueError("fewer than two training points")
                fc = fm.MODELS[name](y, horizon, season_length, level)
                yield from [(uid, name, d, float(v), float(lo), float(hi), fc.spec) for d, v, lo, hi
                            in zip(_months_after(last, horizon), fc.mean, fc.lo, fc.hi)]
            except (ValueError, ArithmeticError, np.linalg.LinAlgError) as err:
                yield uid, name, None, None, None, None, f"failed: {err}"

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_AT_ONCE):
                some = batch.iloc[start:start + SERIES_AT_ONCE]
                yield pd.DataFrame(
                    [row for uid, last, y in zip(some["unique_id"], some["last"], some["y"])
                     for row in fit_one(uid, last, np.asarray(y, dtype=float))],
                    columns=["unique_id", "model", "ds", "yhat", "lo_90", "hi_90", "spec"])
    return fit_all


def fit_forecasts(train: DataFrame, models: tuple[str, ...] = ALL_MODELS,
                  horizon: int = DEFAULT_HORIZON, season_length: int = 12,
                  level: float = 90.0, partitions: int | None = None) -> DataFrame:
    """Forecasts ``horizon`` months past each series' last training month, per model.

    Returns ``(unique_id, model, ds, yhat, lo_90, hi_90, spec)``; ``spec`` is
    the specification the automatic selection chose for that series.

    The training rows are small (one per series and month) while the fits are
    CPU-heavy, so the shuffle is given an explicit partition count -- by
    default twice the cluster's cores -- which adaptive execution does not
    coalesce; the grouped fit reuses that partitioning.
    """
    fit_all = _fitter(tuple(models), horizon, season_length, level)
    n = partitions or 2 * train.sparkSession.sparkContext.defaultParallelism
    return (train.select("unique_id", "ds", "y")
            .repartition(n, "unique_id")
            .groupBy("unique_id").agg(
                F.max("ds").alias("last"),
                F.sort_array(F.collect_list(F.struct("ds", "y"))).getField("y").alias("y"))
            .mapInPandas(fit_all, FORECAST_SCHEMA))


def train_rows(series: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return series.where(F.col("ds") <= F.lit(cutoff))


def forecast_specs(forecasts: DataFrame) -> DataFrame:
    """One row per (series, model): the chosen specification."""
    return forecasts.groupBy("unique_id", "model").agg(F.first("spec").alias("spec"))


def evaluate(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Forecast rows with their horizon label and the (series, model) holdout MAE."""
    points = forecasts.where(F.col("ds").isNotNull())
    mae = holdout_mae(points.select("unique_id", "model", "ds", "yhat"), series)
    labelled = label_horizons(points, series)
    mae_k = mae.withColumnRenamed("unique_id", "_id").withColumnRenamed("model", "_model")
    joined = labelled.join(mae_k, labelled["unique_id"].eqNullSafe(mae_k["_id"])
                           & (labelled["model"] == mae_k["_model"]), "left")
    return joined.drop("_id", "_model", "n_points")


def interval_coverage(forecasts: DataFrame, series_rows: DataFrame) -> DataFrame:
    """Per model: holdout points with an actual, how many fall inside the interval, and the share.

    A calibration check: a 90% interval should hold about 90% of the
    actuals across many series.
    """
    points = forecasts.where(F.col("ds").isNotNull())
    labelled = label_horizons(points, series_rows).where(F.col("horizon_set") == "holdout")
    actual = series_rows.select(F.col("unique_id").alias("_id"), F.col("ds").alias("_ds"), "y")
    joined = labelled.join(actual, labelled["unique_id"].eqNullSafe(actual["_id"])
                           & (labelled["ds"] == actual["_ds"]), "inner")
    inside = (F.col("y") >= F.col("lo_90")) & (F.col("y") <= F.col("hi_90"))
    per = joined.groupBy("model").agg(F.count(F.lit(1)).alias("n_points"),
                                      F.count_if(inside).alias("covered"))
    return per.select("model", "n_points", "covered",
                      (F.col("covered") * F.lit(100.0) / F.col("n_points")).alias("coverage_pct"))
