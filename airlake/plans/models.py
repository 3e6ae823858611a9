"""Model jobs over a folder of tables: the delay regression and its diagnostics.

Each function takes ``(spark, source_dir)`` and builds the regression rows
from the Gold join of the star schema.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from airlake.operators import joins, ordering, regression
from airlake.session import materialize
from airlake.sources.tables import SOURCE_FILE, SOURCE_ROW, read_star, with_stored_position


# Columns that tell Gold rows apart: the flight's stored position and the
# dimension rows it matched.
_IDENTITY = [SOURCE_FILE, SOURCE_ROW, "origin_airport_name", "origin_city", "origin_state",
             "destination_airport_name", "airline_name"]


def _gold(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    flights, airlines, airports = read_star(spark, source_dir)
    if keep and SOURCE_FILE in keep:
        flights = with_stored_position(flights)
    return joins.gold_rows(flights, airlines, airports,
                           keep=[k for k in (keep or []) if k in (SOURCE_FILE, SOURCE_ROW)])


def _frame(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    return regression.regression_frame(_gold(spark, source_dir, keep), keep)


def _fit(spark: SparkSession, source_dir: str, keep: list[str] | None = None):
    """The regression rows, written once, and the model fitted to them.

    The fit and the residual statistics each pass over the rows; reading a
    written copy of the eight-column frame is cheaper than redoing the scan and
    the three dimension joins every time, and it cuts the lineage.
    """
    frame = materialize(_frame(spark, source_dir, keep), "regression-rows")
    fit = regression.ols_fit(frame)
    return frame, fit


def regression_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return _frame(spark, source_dir)


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return regression.describe_numeric(regression.describe_frame(_gold(spark, source_dir)))


def delay_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-term inference; n, R2 and RMSE are printed with it."""
    _, fit = _fit(spark, source_dir)
    metrics = regression.ols_metrics(spark, fit).first()
    print(f"delay regression: n={metrics['n']} R2={metrics['r2']} RMSE={metrics['rmse']}")
    return regression.ols_inference(spark, fit)


def ols_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fit = _fit(spark, source_dir)
    return regression.ols_metrics(spark, fit)


def ols_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    frame, fit = _fit(spark, source_dir)
    return regression.ols_residuals(frame, fit)


def fitted_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    frame, fit = _fit(spark, source_dir)
    return regression.fitted_value_range(regression.ols_residuals(frame, fit))


def ols_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    order_keep = ["year", "month", "day", "origin_airport", "destination_airport"]
    frame, fit = _fit(spark, source_dir, order_keep)
    residuals = regression.ols_residuals(frame, fit, keep=order_keep)
    return regression.ols_diagnostics(spark, residuals, fit)


def residual_qq(spark: SparkSession, source_dir: str) -> DataFrame:
    frame, fit = _fit(spark, source_dir)
    return regression.residual_qq(regression.ols_residuals(frame, fit), n=fit.n)


def residual_sample(spark: SparkSession, source_dir: str, k: int = 5000,
                    seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(k, n) regression rows."""
    gold = _gold(spark, source_dir, keep=[SOURCE_FILE, SOURCE_ROW])
    frame = materialize(regression.regression_frame(gold, keep=_IDENTITY), "regression-rows")
    fit = regression.ols_fit(frame)
    residuals = regression.ols_residuals(frame, fit, keep=_IDENTITY)
    sample = ordering.exact_sample(residuals, k, seed, _IDENTITY)
    return sample.select("arrival_delay", "fitted", "residual")


def ols_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = regression.regression_frame(_gold(spark, source_dir), keep=["airline_name"])
    return regression.ols_by_group(frame, "airline_name")
