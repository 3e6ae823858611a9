"""Distribution functions for model inference.

Scalar helpers (run on the driver over a handful of aggregated numbers) and
one Column expression, the standard normal quantile, which runs inside
Spark's generated code for every row of a probability plot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPS = 1e-15
_TINY = 1e-300


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t > 0 else tail


def t_quantile(q: float, df: float) -> float:
    """Inverse CDF of Student's t, by bisection on the CDF."""
    if df <= 0 or not 0.0 < q < 1.0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper_tail_2(x: float) -> float:
    """P(X >= x) for chi-square with 2 degrees of freedom."""
    return math.exp(-x / 2.0) if x > 0 else 1.0


def skew_z(skew: float, n: int) -> float:
    """D'Agostino's normalising transform of the sample skewness."""
    y = skew * math.sqrt((n + 1.0) * (n + 3.0) / (6.0 * (n - 2.0)))
    beta2 = (3.0 * (n * n + 27.0 * n - 70.0) * (n + 1.0) * (n + 3.0)
             / ((n - 2.0) * (n + 5.0) * (n + 7.0) * (n + 9.0)))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    y = 1.0 if y == 0 else y
    return delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1.0))


def kurtosis_z(kurtosis: float, n: int) -> float:
    """Anscombe and Glynn's normalising transform of the (non-excess) kurtosis."""
    e = 3.0 * (n - 1.0) / (n + 1.0)
    var = 24.0 * n * (n - 2.0) * (n - 3.0) / ((n + 1.0) ** 2 * (n + 3.0) * (n + 5.0))
    x = (kurtosis - e) / math.sqrt(var)
    sqrt_beta1 = (6.0 * (n * n - 5.0 * n + 2.0) / ((n + 7.0) * (n + 9.0))
                  * math.sqrt(6.0 * (n + 3.0) * (n + 5.0) / (n * (n - 2.0) * (n - 3.0))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(abs((1.0 - 2.0 / a) / denom) ** (1.0 / 3.0), denom)
    return (term1 - term2) / math.sqrt(2.0 / (9.0 * a))


# Coefficients of Wichura's algorithm AS 241 (1988) for the normal quantile:
# numerator and denominator polynomials of the central, intermediate and tail
# regions, constant term first.
_AS241_CENTRAL_NUM = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
                      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
                      33430.575583588128105, 2509.0809287301226727]
_AS241_CENTRAL_DEN = [1.0, 42.313330701600911252, 687.1870074920579083,
                      5394.1960214247511077, 21213.794301586595867, 39307.89580009271061,
                      28729.085735721942674, 5226.495278852545925]
_AS241_MID_NUM = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
                  3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
                  0.0227238449892691845833, 7.7454501427834140764e-4]
_AS241_MID_DEN = [1.0, 2.05319162663775882187, 1.6763848301838038494,
                  0.68976733498510000455, 0.14810397642748007459, 0.0151986665636164571966,
                  5.475938084995344946e-4, 1.05075007164441684324e-9]
_AS241_TAIL_NUM = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
                   0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
                   2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_TAIL_DEN = [1.0, 0.59983220655588793769, 0.13692988092273580531,
                   0.0148753612908506148525, 7.868691311456132591e-4,
                   1.8463183175100546818e-5, 1.4215117583164458887e-7,
                   2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    """Horner evaluation of a polynomial given constant term first."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile_col(p: Column) -> Column:
    """Standard normal quantile of a probability column (AS 241), NULL outside (0, 1)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_CENTRAL_NUM, r_central) / _poly(_AS241_CENTRAL_DEN, r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid_r = r - F.lit(1.6)
    tail_r = r - F.lit(5.0)
    outer = F.when(r <= 5.0, _poly(_AS241_MID_NUM, mid_r) / _poly(_AS241_MID_DEN, mid_r)) \
        .otherwise(_poly(_AS241_TAIL_NUM, tail_r) / _poly(_AS241_TAIL_DEN, tail_r))
    signed = F.when(q < 0, -outer).otherwise(outer)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(signed)
    return F.when((p > 0) & (p < 1), value)
