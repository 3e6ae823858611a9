"""Least-squares regression of arrival delay on its causes, kept distributed.

Rows never leave the executors.  One aggregate pass reduces the design to
its cross-product matrix X'X, X'y and the target's moments; only that
p x p summary reaches the driver, where the minimum-norm solution and the
inference are computed.  Residual statistics are further aggregates over
the rows.  Per-group fits aggregate one cross-product matrix per group and
solve each group's small system on executors.

Order-dependent statistics (Durbin-Watson, the probability plot) use range
buckets: rows are range-partitioned on the order key, ranked or lagged inside
their bucket, and stitched together with a table that has one row per bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import nan_to_null
from airlake.operators.prepare import drop_incomplete
from airlake.functions.distributions import (chi2_upper_tail_2, f_upper_tail, kurtosis_z,
                                             normal_quantile_col, skew_z, t_quantile,
                                             t_two_sided_p)
from airlake.schemas import REGRESSION_COLUMNS, REGRESSION_FEATURES, REGRESSION_TARGET
from airlake.session import materialize

TERMS = ["const"] + REGRESSION_FEATURES


def regression_frame(gold: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Gold rows not cancelled with the target and all seven features present (NaN is missing)."""
    kept = drop_incomplete(gold.where(F.col("cancelled") == 0), REGRESSION_COLUMNS)
    return kept.select(*REGRESSION_COLUMNS, *(keep or []))


def describe_frame(gold: DataFrame) -> DataFrame:
    """Gold rows not cancelled with an arrival delay, before any other NULL filter."""
    rows = gold.where((F.col("cancelled") == 0) & nan_to_null(REGRESSION_TARGET).isNotNull())
    return rows.select(*[nan_to_null(c).alias(c) for c in REGRESSION_COLUMNS])


SUMMARY_ROWS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(frame: DataFrame, columns: list[str], qs: list[float] = QUARTILES,
                    buckets: int | None = None) -> dict[tuple[str, float], float | None]:
    """Exact quantiles by linear interpolation at position (n - 1) * q of each column.

    Nothing holds a column's values in one place: values are counted per
    distinct value (combined map-side), the counts are range-partitioned on
    (column, value) and given running totals inside each bucket plus the
    totals of the buckets before it, and only the few rows that sit at the
    wanted ranks (two per column and quantile) come back to interpolate.
    """
    spark = frame.sparkSession
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = frame.selectExpr(f"stack({len(columns)}, {pairs}) AS (name, v)")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = long.groupBy("name", "v").agg(F.count(F.lit(1)).alias("c"))
    tagged = materialize(_bucketed(counts, [F.asc("name"), F.asc("v")], buckets),
                         "quantile-values")
    totals = {r["name"]: r["n"] for r in tagged.groupBy("name").agg(
        F.sum("c").alias("n")).collect()}
    w_in = Window.partitionBy("_bucket", "name").orderBy("v").rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.select("_bucket", "name", "v", "c",
                          F.coalesce(F.sum("c").over(w_in), F.lit(0)).alias("_local"))
    per_bucket = tagged.groupBy("_bucket", "name").agg(F.sum("c").alias("_bc"))
    w_b = Window.partitionBy("name").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", "name", F.coalesce(F.sum("_bc").over(w_b), F.lit(0))
                                .alias("_boff"))
    ranked = local.join(F.broadcast(offsets), ["_bucket", "name"]).select(
        "name", "v", "c", (F.col("_boff") + F.col("_local")).alias("before"))
    targets = []
    for name, n in totals.items():
        for q in qs:
            pos = (n - 1) * q
            targets += [(name, int(math.floor(pos))), (name, int(math.ceil(pos)))]
    if not targets:
        return {(c, q): None for c in columns for q in qs}
    wanted = F.broadcast(spark.createDataFrame(sorted(set(targets)), "t_name string, k bigint"))
    hits = ranked.join(wanted, (ranked["name"] == wanted["t_name"])
                       & (wanted["k"] >= ranked["before"])
                       & (wanted["k"] < ranked["before"] + ranked["c"]))
    value_at = {(r["name"], r["k"]): r["v"] for r in hits.select("name", "k", "v").collect()}
    out = {}
    for c in columns:
        n = totals.get(c)
        for q in qs:
            if not n:
                out[(c, q)] = None
                continue
            pos = (n - 1) * q
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            v_lo, v_hi = value_at[(c, lo)], value_at[(c, hi)]
            out[(c, q)] = v_lo + (pos - lo) * (v_hi - v_lo)
    return out


def describe_numeric(frame: DataFrame, columns: list[str] = REGRESSION_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    The moments and extremes are one aggregate pass; the quartiles are exact
    and distributed (:func:`exact_quantiles`), so no task ever gathers a
    column's distinct values.
    """
    frame = materialize(frame.select(*columns), "described-columns")
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [F.count(v).cast("double").alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    moments = frame.agg(*aggs).first()
    quartiles = exact_quantiles(frame, columns)
    labels = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
    rows = []
    for s in SUMMARY_ROWS:
        if s in labels:
            vals = [quartiles[(c, labels[s])] for c in columns]
        else:
            key = {"count": "count", "mean": "mean", "std": "std", "min": "min", "max": "max"}[s]
            vals = [moments[f"{c}__{key}"] for c in columns]
        rows.append((s, *[None if v is None else float(v) for v in vals]))
    schema = "summary string, " + ", ".join(f"{c} double" for c in columns)
    return frame.sparkSession.createDataFrame(rows, schema)


# --- the fit ----------------------------------------------------------------------------


def _cross_products(features: list[str], target: str) -> list[Column]:
    """Sums of x_i * x_j (upper triangle, constant included), x_i * y and y, y^2."""
    cols = [F.lit(1.0)] + [F.col(c) for c in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * F.col(target)).alias(f"xy_{i}"))
    aggs.append(F.sum(F.col(target) * F.col(target)).alias("yy"))
    aggs.append(F.var_pop(target).alias("var_y"))
    return aggs


def _unpack(row, p: int) -> tuple[int, np.ndarray, np.ndarray, float]:
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return int(row["n"]), xtx, xty, float(row["var_y"] or 0.0)


def min_norm_solve(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimum-norm least-squares coefficients and pinv(X'X).

    The system is scaled to a unit diagonal first, so that columns of very
    different size keep their precision, and eigenvalues below a relative
    tolerance count as zero.  What the scaled solution has in the directions
    that the design cannot tell apart is then taken out, which leaves the
    shortest coefficients in the columns' own units.
    """
    d = np.sqrt(np.diag(xtx))
    d[d == 0] = 1.0
    scaled = xtx / np.outer(d, d)
    w, v = np.linalg.eigh(scaled)
    tol = max(w.max(), 0.0) * len(w) * 1e-13
    inv_w = np.array([1.0 / x if x > tol else 0.0 for x in w])
    inverse = (v * inv_w) @ v.T / np.outer(d, d)
    free, _ = np.linalg.qr(v[:, w <= tol] / d[:, None])
    seen = np.eye(len(d)) - free @ free.T
    pinv = seen @ inverse @ seen
    return pinv @ xty, pinv


@dataclass
class OlsFit:
    """A fitted model: coefficients, pinv(X'X) and the summary behind the statistics."""

    terms: list[str]
    coef: np.ndarray
    xtx: np.ndarray
    xtx_pinv: np.ndarray
    n: int
    var_y: float
    sse: float
    skew: float = float("nan")
    excess_kurtosis: float = float("nan")

    @property
    def p(self) -> int:
        return len(self.terms)

    def fitted(self) -> Column:
        acc = F.lit(float(self.coef[0]))
        for name, b in zip(self.terms[1:], self.coef[1:]):
            acc = acc + F.lit(float(b)) * F.col(name)
        return acc


def ols_fit(frame: DataFrame, features: list[str] = REGRESSION_FEATURES,
            target: str = REGRESSION_TARGET) -> OlsFit:
    """Fit by one aggregate pass (X'X, X'y) and a second for the residual sum of squares."""
    p = len(features) + 1
    row = frame.agg(*_cross_products(features, target)).first()
    n, xtx, xty, var_y = _unpack(row, p)
    coef, pinv = min_norm_solve(xtx, xty)
    fit = OlsFit(["const"] + features, coef, xtx, pinv, n, var_y, float("nan"))
    resid = F.col(target) - fit.fitted()
    second = frame.agg(F.sum(resid * resid).alias("sse"), F.skewness(resid).alias("skew"),
                       F.kurtosis(resid).alias("kurt")).first()
    fit.sse = float(second["sse"] or 0.0)
    fit.skew = float(second["skew"]) if second["skew"] is not None else float("nan")
    fit.excess_kurtosis = float(second["kurt"]) if second["kurt"] is not None else float("nan")
    return fit


def ols_inference(spark, fit: OlsFit) -> DataFrame:
    """coef, std_err, t, two-sided p and 95% interval per term (Student's t, n - p df)."""
    df = fit.n - fit.p
    sigma2 = fit.sse / df if df > 0 else float("nan")
    tq = t_quantile(0.975, df) if df > 0 else float("nan")
    rows = []
    for i, term in enumerate(fit.terms):
        b = float(fit.coef[i])
        se = math.sqrt(max(fit.xtx_pinv[i, i], 0.0) * sigma2) if df > 0 else float("nan")
        t = b / se if se and se > 0 else float("nan")
        pv = t_two_sided_p(t, df) if not math.isnan(t) else float("nan")
        rows.append((term, b, _none(se), _none(t), _none(pv), _none(b - tq * se),
                     _none(b + tq * se)))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, "
                                       "t_value double, p_value double, ci_low double, "
                                       "ci_high double")


def _none(x: float):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def ols_metrics(spark, fit: OlsFit) -> DataFrame:
    """n, R2, adjusted R2, RMSE, F and its p-value, log-likelihood, AIC and BIC."""
    n, p, sse = fit.n, fit.p, fit.sse
    sst = fit.var_y * n
    r2 = 1.0 - sse / sst if sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p) if n > p else float("nan")
    rmse = math.sqrt(sse / n) if n > 0 else float("nan")
    if n > p and p > 1 and sse > 0:
        f = ((sst - sse) / (p - 1)) / (sse / (n - p))
        fp = f_upper_tail(f, p - 1, n - p)
    else:
        f = fp = float("nan")
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0) if sse > 0 and n > 0 \
        else float("nan")
    aic = 2 * p - 2 * ll
    bic = p * math.log(n) - 2 * ll if n > 0 else float("nan")
    row = (n, *[_none(x) for x in (r2, adj, rmse, f, fp, ll, aic, bic)])
    return spark.createDataFrame([row], "n bigint, r2 double, adj_r2 double, rmse double, "
                                        "f_value double, f_p_value double, log_lik double, "
                                        "aic double, bic double")


def ols_residuals(frame: DataFrame, fit: OlsFit, keep: list[str] | None = None) -> DataFrame:
    """The frame's eight columns with the fitted value and the residual."""
    fitted = fit.fitted()
    return frame.select(*REGRESSION_COLUMNS, fitted.alias("fitted"),
                        (F.col(REGRESSION_TARGET) - fitted).alias("residual"), *(keep or []))


def fitted_value_range(residuals: DataFrame) -> DataFrame:
    """Smallest and largest of all actual and fitted values."""
    return residuals.agg(
        F.least(F.min(REGRESSION_TARGET), F.min("fitted")).alias("lo"),
        F.greatest(F.max(REGRESSION_TARGET), F.max("fitted")).alias("hi"))


# --- order-dependent diagnostics -------------------------------------------------------


def _bucketed(df: DataFrame, order: list[Column], buckets: int) -> DataFrame:
    """Range-partition on the order key and tag each row with its bucket number.

    Without a number of buckets there are as many as the session's shuffles have
    partitions, less those that adaptive execution merges for being small.
    """
    ranged = (df.repartitionByRange(*order) if buckets is None
              else df.repartitionByRange(buckets, *order))
    return ranged.withColumn("_bucket", F.spark_partition_id())


def durbin_watson(residuals: DataFrame, order_cols: list[str],
                  buckets: int | None = None) -> float:
    """Sum of squared successive residual differences over the sum of squared residuals.

    Rows with an equal order key have equal residuals, so they collapse into
    one group first (weight c): inside a group the differences are zero.
    Successive groups are lagged within range buckets, and one aggregate per
    bucket returns its inner sums with its first and last residual; the seams
    between consecutive buckets are then added from those few rows (one per
    bucket).
    """
    order = [F.asc_nulls_first(c) for c in order_cols]
    groups = residuals.groupBy(*order_cols).agg(F.first("residual").alias("e"),
                                                F.count(F.lit(1)).alias("c"))
    tagged = materialize(_bucketed(groups, order, buckets), "residual-groups")
    w = Window.partitionBy("_bucket").orderBy(*order)
    lagged = tagged.select("_bucket", "e", "c", F.lag("e").over(w).alias("_prev"),
                           F.row_number().over(w).alias("_rn"))
    per_bucket = lagged.groupBy("_bucket").agg(
        F.sum(F.pow(F.col("e") - F.col("_prev"), 2)).alias("d"),
        F.sum(F.col("c") * F.col("e") * F.col("e")).alias("s"),
        F.min_by("e", "_rn").alias("first_e"),
        F.max_by("e", "_rn").alias("last_e")).collect()
    rows = sorted(per_bucket, key=lambda r: r["_bucket"])
    num = sum(r["d"] or 0.0 for r in rows)
    num += sum((b["first_e"] - a["last_e"]) ** 2 for a, b in zip(rows, rows[1:]))
    den = sum(r["s"] or 0.0 for r in rows)
    return num / den if den > 0 else float("nan")


DW_ORDER = ["year", "month", "day", "origin_airport", "destination_airport"] + REGRESSION_COLUMNS


def ols_diagnostics(spark, residuals: DataFrame, fit: OlsFit,
                    order_cols: list[str] = DW_ORDER) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus K^2, Durbin-Watson and condition number.

    The residual moments come from the fit's second pass over the rows.
    """
    n = fit.n
    skew = fit.skew
    kurt = fit.excess_kurtosis + 3.0
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    try:
        k2 = skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2
    except (ValueError, ZeroDivisionError):
        k2 = float("nan")
    dw = durbin_watson(residuals, order_cols)
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    row = tuple(_none(x) for x in (skew, kurt, jb, chi2_upper_tail_2(jb), k2,
                                   chi2_upper_tail_2(k2) if not math.isnan(k2) else k2,
                                   dw, cond))
    return spark.createDataFrame([row], "skew double, kurtosis double, jarque_bera double, "
                                        "jb_p_value double, omnibus double, "
                                        "omnibus_p_value double, durbin_watson double, "
                                        "condition_number double")


# Largest number of positions one generated chunk of the probability plot holds.
_QQ_CHUNK = 1 << 20


def residual_qq(residuals: DataFrame, buckets: int | None = None,
                n: int | None = None) -> DataFrame:
    """Sorted residuals against normal quantiles, with the least-squares line and r.

    Distinct residual values are counted and given running offsets through
    range buckets; each value then expands into its positions in chunks, so
    a value shared by a third of the rows is spread over many tasks.
    """
    spark = residuals.sparkSession
    values = residuals.groupBy("residual").agg(F.count(F.lit(1)).alias("c"))
    tagged = materialize(_bucketed(values, [F.asc("residual")], buckets), "residual-values")
    w_in = Window.partitionBy("_bucket").orderBy("residual").rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.select("_bucket", "residual", "c",
                          F.coalesce(F.sum("c").over(w_in), F.lit(0)).alias("_local"))
    per_bucket = tagged.groupBy("_bucket").agg(F.sum("c").alias("_bc"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = per_bucket.select("_bucket", F.coalesce(F.sum("_bc").over(w_b), F.lit(0))
                                   .alias("_boff"))
    offsets = local.join(F.broadcast(bucket_off), "_bucket").select(
        "residual", "c", (F.col("_boff") + F.col("_local")).alias("off"))
    if n is None:
        n = residuals.count()
    chunks = offsets.select("residual", "c", "off", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("c") - 1) / F.lit(_QQ_CHUNK)).cast("bigint"))).alias("k"))
    spread = chunks.repartition(max(1, spark.sparkContext.defaultParallelism))
    start = F.col("off") + F.col("k") * F.lit(_QQ_CHUNK) + F.lit(1)
    stop = F.least(F.col("off") + F.col("c"), start + F.lit(_QQ_CHUNK - 1))
    positions = spread.select("residual", F.explode(F.sequence(start, stop)).alias("i"))
    m_n = 0.5 ** (1.0 / n) if n > 0 else float("nan")
    m = (F.when(F.col("i") == n, F.lit(m_n))
         .when(F.col("i") == 1, F.lit(1.0 - m_n))
         .otherwise((F.col("i") - F.lit(0.3175)) / F.lit(n + 0.365)))
    plot = materialize(positions.select(F.col("i").cast("bigint").alias("i"), "residual",
                                        normal_quantile_col(m).alias("theoretical")),
                       "probability-plot")
    line = plot.agg(F.regr_slope("residual", "theoretical").alias("slope"),
                    F.regr_intercept("residual", "theoretical").alias("intercept"),
                    F.corr("residual", "theoretical").alias("r")).first()
    return plot.select("i", "residual", "theoretical",
                       F.lit(line["slope"]).cast("double").alias("slope"),
                       F.lit(line["intercept"]).cast("double").alias("intercept"),
                       F.lit(line["r"]).cast("double").alias("r"))


# --- per-group fits ---------------------------------------------------------------------


def ols_by_group(frame: DataFrame, group: str, features: list[str] = REGRESSION_FEATURES,
                 target: str = REGRESSION_TARGET) -> DataFrame:
    """Minimum-norm coefficients of the regression fitted to every group separately.

    Each group's cross products are one row of a grouped aggregate (combined
    map-side, so a large group is summed in every task); the tiny systems are
    then solved on executors, one group per call.
    """
    p = len(features) + 1
    sums = frame.groupBy(group).agg(*_cross_products(features, target))
    terms = ["const"] + features

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n, xtx, xty, _ = _unpack(row, p)
            coef, _ = min_norm_solve(xtx, xty)
            out += [(row[group], term, float(b), n) for term, b in zip(terms, coef)]
        return pd.DataFrame(out, columns=[group, "term", "coef", "n"])

    schema = T.StructType([T.StructField(group, frame.schema[group].dataType, True),
                           T.StructField("term", T.StringType()),
                           T.StructField("coef", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    return sums.groupBy(group).applyInPandas(solve, schema)


# DuckDB statements of the frames, as checks of the code above.  ``{gold}`` stands
# for the Gold join's statement.
REGRESSION_FRAME_SQL_TEMPLATE = (
    "SELECT " + ", ".join(REGRESSION_COLUMNS) + " FROM ({gold}) g WHERE cancelled = 0 AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in REGRESSION_COLUMNS))

_DESCRIBE_STATS = [
    ("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"), ("std", "stddev_samp({c})"),
    ("min", "min({c})"), ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"),
    ("75%", "quantile_cont({c}, 0.75)"), ("max", "max({c})")]

DESCRIBE_NUMERIC_SQL_TEMPLATE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS summary, "
    + ", ".join(f"CAST({expr.format(c=c)} AS DOUBLE) AS {c}" for c in REGRESSION_COLUMNS)
    + " FROM ({gold}) g WHERE cancelled = 0 AND arrival_delay IS NOT NULL"
    for name, expr in _DESCRIBE_STATS)


def with_gold(template: str) -> str:
    from airlake.operators.joins import GOLD_SQL
    return template.replace("{gold}", GOLD_SQL)


REGRESSION_FRAME_SQL = with_gold(REGRESSION_FRAME_SQL_TEMPLATE)
DESCRIBE_NUMERIC_SQL = with_gold(DESCRIBE_NUMERIC_SQL_TEMPLATE)
