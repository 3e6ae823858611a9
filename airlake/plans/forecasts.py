"""Forecast jobs over a folder of tables: monthly series, fits and their evaluation.

Each function takes ``(spark, source_dir)``.  Series are built from
``flights``; models train on the months up to the cutoff and forecast nine
months past it.  Fitted forecasts are written once before evaluation so the
per-series fits run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.forecasting import fit, series
from airlake.session import materialize
from airlake.sources.tables import read_table


def _series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_series(read_table(spark, source_dir, "flights"))


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return _series(spark, source_dir)


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.temporal_split(_series(spark, source_dir))


def forecast_horizons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The naive and mean baseline forecasts, labelled holdout or future."""
    s = _series(spark, source_dir)
    return series.label_horizons(series.baseline_forecasts(s), s)


def forecast_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _series(spark, source_dir)
    mae = series.holdout_mae(series.baseline_forecasts(s), s)
    return mae.orderBy(F.asc_nulls_first("unique_id"), F.asc_nulls_last("mae"), "model")


def best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _series(spark, source_dir)
    return series.best_model(series.holdout_mae(series.baseline_forecasts(s), s))


def _fitted(spark: SparkSession, source_dir: str, models: tuple[str, ...]) -> DataFrame:
    s = _series(spark, source_dir)
    return fit.fit_forecasts(fit.train_rows(s), models)


def forecast_ets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fitted(spark, source_dir, ("AutoETS",))


def forecast_arima(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fitted(spark, source_dir, ("AutoARIMA",))


def forecast_theta(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fitted(spark, source_dir, ("AutoTheta",))


def forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model's point forecasts and 90% intervals for every series, in one long table."""
    return _fitted(spark, source_dir, fit.ALL_MODELS).drop("spec")


def forecast_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit.forecast_specs(_fitted(spark, source_dir, fit.ALL_MODELS))


def _evaluated(s: DataFrame) -> DataFrame:
    forecasts = materialize(fit.fit_forecasts(fit.train_rows(s)), "forecasts")
    return fit.evaluate(forecasts, s)


def flight_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier and overall series: forecasts, intervals, holdout MAE and the best model."""
    s = _series(spark, source_dir)
    evaluated = materialize(_evaluated(s), "evaluated-forecasts")
    best = series.best_model(evaluated.select("unique_id", "model", "mae").distinct())
    best_k = best.select(F.col("unique_id").alias("_id"), F.col("model").alias("_best"))
    joined = evaluated.join(best_k, evaluated["unique_id"].eqNullSafe(best_k["_id"]), "left")
    return joined.select("unique_id", "model", "ds", "yhat", "lo_90", "hi_90", "spec",
                         "horizon_set", "mae",
                         F.coalesce(F.col("model") == F.col("_best"), F.lit(False))
                         .alias("is_best"))


def route_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every directed route's monthly series, forecast by the three models, with holdout MAE."""
    s = series.route_series(read_table(spark, source_dir, "flights"))
    return _evaluated(s)


def forecast_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of holdout actuals inside each model's 90% interval, over carrier and overall series."""
    s = _series(spark, source_dir)
    forecasts = materialize(fit.fit_forecasts(fit.train_rows(s)), "forecasts")
    return fit.interval_coverage(forecasts, s)
