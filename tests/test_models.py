"""Regression against NumPy, distribution helpers, and the forecasters on simulated series.

All series and regression rows here are simulated for the test.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.forecasting import models as fm
from airlake.forecasting import fit, series
from airlake.functions import distributions as dist
from airlake.operators import regression
from airlake.schemas import REGRESSION_COLUMNS, REGRESSION_FEATURES


def _frame(spark, x: np.ndarray, y: np.ndarray):
    rows = [tuple([float(v) for v in [yy, *xx]]) for xx, yy in zip(x, y)]
    return spark.createDataFrame(rows, REGRESSION_COLUMNS)


def _design(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, len(REGRESSION_FEATURES))) * [20, 600, 10, 10, 5, 10, 3] + \
        [10, 1000, 5, 5, 2, 5, 1]


def test_ols_matches_numpy(spark):
    x = _design(400)
    rng = np.random.default_rng(1)
    beta = np.array([2.0, 0.9, 0.001, 0.5, 0.7, 0.3, 0.8, 0.2])
    design = np.column_stack([np.ones(len(x)), x])
    y = design @ beta + rng.normal(scale=3.0, size=len(x))
    fitted = regression.ols_fit(_frame(spark, x, y))
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fitted.coef, want, rtol=1e-8, atol=1e-10)
    resid = y - design @ want
    sse = float(resid @ resid)
    assert math.isclose(fitted.sse, sse, rel_tol=1e-8)
    n, p = design.shape
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sse / (n - p))
    rows = {r.term: r for r in regression.ols_inference(spark, fitted).collect()}
    for i, term in enumerate(regression.TERMS):
        assert math.isclose(rows[term].std_err, se[i], rel_tol=1e-6)
        t = want[i] / se[i]
        assert math.isclose(rows[term].t_value, t, rel_tol=1e-6)
        tq = dist.t_quantile(0.975, n - p)
        assert math.isclose(rows[term].ci_low, want[i] - tq * se[i], rel_tol=1e-6, abs_tol=1e-9)
    m = regression.ols_metrics(spark, fitted).first()
    sst = float(((y - y.mean()) ** 2).sum())
    assert math.isclose(m.r2, 1 - sse / sst, rel_tol=1e-9)
    assert math.isclose(m.rmse, math.sqrt(sse / n), rel_tol=1e-9)
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    assert math.isclose(m.aic, 2 * p - 2 * ll, rel_tol=1e-9)


def test_duplicated_feature_gives_minimum_norm(spark):
    x = _design(200, seed=2)
    x[:, 1] = x[:, 0]
    design = np.column_stack([np.ones(len(x)), x])
    y = design @ np.array([1.0, 0.5, 0.5, 1, 1, 1, 1, 1]) + \
        np.random.default_rng(3).normal(size=len(x))
    fitted = regression.ols_fit(_frame(spark, x, y))
    want = np.linalg.pinv(design) @ y
    assert np.allclose(fitted.coef, want, rtol=1e-6, atol=1e-8)


def test_per_group_fit_matches_separate_fits(spark):
    x = _design(300, seed=4)
    y = np.column_stack([np.ones(len(x)), x]) @ np.arange(1.0, 9.0)
    df = _frame(spark, x, y).withColumn("airline_name", F.when(F.rand(5) < 0.5, "a")
                                        .otherwise(F.lit(None)))
    got = regression.ols_by_group(df, "airline_name").collect()
    coef = {(r.airline_name, r.term): r.coef for r in got}
    for term, want in zip(regression.TERMS, np.arange(1.0, 9.0)):
        assert math.isclose(coef[("a", term)], want, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(coef[(None, term)], want, rel_tol=1e-6, abs_tol=1e-6)


def test_durbin_watson_and_qq(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=500)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(e)], "k long, residual double")
    dw = regression.durbin_watson(df, ["k"], buckets=8)
    assert math.isclose(dw, float(np.sum(np.diff(e) ** 2) / np.sum(e ** 2)), rel_tol=1e-9)
    qq = regression.residual_qq(df, buckets=8).orderBy("i").collect()
    n = len(e)
    assert [r.i for r in qq] == list(range(1, n + 1))
    assert np.allclose([r.residual for r in qq], np.sort(e))
    mn = 0.5 ** (1 / n)
    m = np.r_[1 - mn, (np.arange(2, n) - 0.3175) / (n + 0.365), mn]
    want = [NormalDist().inv_cdf(p) for p in m]
    assert np.allclose([r.theoretical for r in qq], want, atol=1e-9)
    slope, intercept = np.polyfit(want, np.sort(e), 1)
    assert math.isclose(qq[0].slope, slope, rel_tol=1e-6)
    assert math.isclose(qq[0].r, float(np.corrcoef(want, np.sort(e))[0, 1]), rel_tol=1e-9)


def test_distribution_helpers():
    assert math.isclose(dist.t_quantile(0.975, 10), 2.228138851986274, rel_tol=1e-9)
    assert math.isclose(dist.t_two_sided_p(2.228138851986274, 10), 0.05, rel_tol=1e-7)
    assert math.isclose(dist.t_quantile(0.975, 1e6), NormalDist().inv_cdf(0.975), rel_tol=1e-5)
    assert math.isclose(dist.f_upper_tail(3.0, 4, 20), 0.0432010, rel_tol=1e-5)
    assert math.isclose(dist.chi2_upper_tail_2(5.991464547107979), 0.05, rel_tol=1e-9)


def test_normal_quantile_column(spark):
    ps = [1e-12, 1e-6, 0.01, 0.2, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.q for r in df.select(dist.normal_quantile_col(F.col("p")).alias("q")).collect()]
    for p, q in zip(ps, got):
        assert math.isclose(q, NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("name", list(fm.MODELS))
def test_forecasters_recover_simple_series(name):
    f = fm.MODELS[name]
    const = f(np.full(9, 50.0), 9, 12, 90.0)
    assert np.allclose(const.mean, 50.0, atol=1e-6)
    line = f(10 + 2.0 * np.arange(12), 6, 12, 90.0)
    assert np.allclose(line.mean, 10 + 2.0 * np.arange(12, 18), rtol=0.02)
    for fc in (const, line):
        assert np.all(fc.lo <= fc.mean + 1e-9) and np.all(fc.mean <= fc.hi + 1e-9)


def test_seasonal_series_is_followed():
    t = np.arange(48)
    y = 100 + 20 * np.sin(2 * np.pi * t / 12)
    fc = fm.ets_forecast(y, 12, 12, 90.0)
    assert np.allclose(fc.mean, 100 + 20 * np.sin(2 * np.pi * np.arange(48, 60) / 12), atol=2.0)


def test_interval_coverage_near_nominal():
    rng = np.random.default_rng(11)
    hits = total = 0
    for _ in range(150):
        y = 100 + rng.normal(scale=5.0, size=24)
        fc = fm.ets_forecast(y[:20], 4, 12, 90.0)
        hits += int(np.sum((y[20:] >= fc.lo) & (y[20:] <= fc.hi)))
        total += 4
    assert 0.82 <= hits / total <= 0.97


def test_ets_solves_each_trend_once_and_only_if_it_can_be_chosen(monkeypatch):
    solved, solve = [], fm._ets_linear
    monkeypatch.setattr(fm, "_ets_linear", lambda y, trend, *more: solved.append(trend) or solve(y, trend, *more))
    for months, trends in ((9, ["N", "A", "Ad"]), (7, ["N", "A"]), (5, ["N"]), (3, ["N"])):
        solved.clear()
        fm.ets_forecast(np.arange(months) + 10.0, 2)
        assert solved == trends
    fm._ets_basis.cache_clear()
    for start in (10.0, 20.0, 35.0):
        fm.ets_forecast(np.arange(9) + start, 2)
    assert fm._ets_basis.cache_info().misses == 3


def test_fit_job_handles_short_and_shuffled_series(spark):
    rows = [("flat", f"2015-{m:02d}-01", 5.0) for m in (3, 1, 2, 5, 4)] + \
           [("one", "2015-01-01", 3.0)]
    df = spark.createDataFrame(rows, "unique_id string, ds string, y double").select(
        "unique_id", F.to_date("ds").alias("ds"), "y")
    got = fit.fit_forecasts(df, horizon=3).collect()
    flat = [r for r in got if r.unique_id == "flat" and r.model == "AutoETS"]
    assert [str(r.ds) for r in flat] == ["2015-06-01", "2015-07-01", "2015-08-01"]
    assert all(abs(r.yhat - 5.0) < 1e-6 for r in flat)
    failed = [r for r in got if r.unique_id == "one"]
    assert failed and all(r.ds is None and r.spec.startswith("failed") for r in failed)


def test_series_fill_missing_months(spark):
    rows = [(2015, 1, "A"), (2015, 1, "A"), (2015, 3, "A"), (2015, 2, "B")]
    flights = spark.createDataFrame(rows, "year int, month int, airline string")
    got = {(r.unique_id, str(r.ds)): r.y for r in series.monthly_series(flights).collect()}
    assert got[("A", "2015-02-01")] == 0.0 and got[("A", "2015-01-01")] == 2.0
    assert got[("B", "2015-03-01")] == 0.0
    assert got[(series.OVERALL_ID, "2015-01-01")] == 2.0
    assert len(got) == 9


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=3000)
    b = np.round(rng.exponential(size=3000), 1)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = regression.exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0], buckets=5)
    bb = np.array([y for _, y in rows if y is not None])
    for q in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert math.isclose(got[("a", q)], float(np.quantile(a, q)), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(got[("b", q)], float(np.quantile(bb, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_minimum_norm_with_few_rows_and_unlike_scales():
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(4), rng.normal(0, 1, (4, 3)), rng.normal(900, 300, (4, 4))])
    y = rng.normal(0, 20, 4)
    coef, pinv = regression.min_norm_solve(x.T @ x, x.T @ y)
    assert np.allclose(coef, np.linalg.pinv(x) @ y, atol=1e-6)
    assert np.allclose(pinv, np.linalg.pinv(x.T @ x, rcond=1e-12), atol=1e-6)
