"""Automatic forecasters for one short series, in NumPy.

These run inside Spark tasks, one series per call (see
:mod:`airlake.forecasting.fit`); a series is at most a few hundred points,
so each fit is a small optimisation.  Methods follow the published papers:

* ETS: exponential smoothing state-space models, error {A, M} x trend
  {N, A, Ad} x season {N, A, M}, chosen by AICc (Hyndman, Koehler, Snyder
  and Grose, 2002).
* ARIMA: differencing chosen by the KPSS test, then a stepwise AICc search
  over (p, q) and the constant, fitted by conditional sum of squares
  (Hyndman and Khandakar, 2008).
* Theta: standard, optimised and dynamic variants chosen by AIC on the
  in-sample error (Assimakopoulos and Nikolopoulos, 2000; Fiorucci et al.,
  2016), with
  classical multiplicative deseasonalising when the series is seasonal.

Seasonal candidates need at least two full seasons; a candidate whose AICc
is undefined (too few points for its parameters) is skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import add
from statistics import NormalDist

import numpy as np


@dataclass
class Forecast:
    """Point forecasts, interval bounds at ``level`` and the chosen specification."""

    mean: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    spec: str


def z_value(level: float) -> float:
    return NormalDist().inv_cdf(0.5 + level / 200.0)


def nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 600,
                tol: float = 1e-10) -> np.ndarray:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method.

    ``f`` takes a list: for a handful of parameters that is several times as fast as an array.
    """
    first = [float(v) for v in x0]
    n = len(first)
    pts = [first]
    for i in range(n):
        x = first.copy()
        x[i] += step if x[i] == 0 else step * max(abs(x[i]), 1e-3)
        pts.append(x)
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = sorted(range(n + 1), key=vals.__getitem__)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        worst = pts[-1]
        centroid = [reduce(add, column) / n for column in zip(*pts[:-1])]
        xr = [c + (c - w) for c, w in zip(centroid, worst)]
        fr = f(xr)
        if fr < vals[0]:
            xe = [c + 2.0 * (c - w) for c, w in zip(centroid, worst)]
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = [c + 0.5 * (w - c) for c, w in zip(centroid, worst)]
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, n + 1):
                    pts[i] = [a + 0.5 * (b - a) for a, b in zip(pts[0], pts[i])]
                    vals[i] = f(pts[i])
    return np.array(pts[int(np.argmin(vals))])


def aicc(loglik: float, k: int, n: int) -> float:
    """AICc, or NaN when it is undefined (n - k - 1 <= 0)."""
    if n - k - 1 <= 0 or not math.isfinite(loglik):
        return float("nan")
    return -2.0 * loglik + 2.0 * k + 2.0 * k * (k + 1) / (n - k - 1)


def _gaussian_loglik(sse: float, n: int) -> float:
    sse = max(sse, 1e-12 * max(n, 1))
    return -0.5 * n * (math.log(2 * math.pi * sse / n) + 1.0)


# --- seasonality -----------------------------------------------------------------------


def _acf(y: np.ndarray, lag: int) -> float:
    d = y - y.mean()
    den = float(d @ d)
    return float(d[lag:] @ d[:-lag]) / den if den > 0 and lag < len(y) else 0.0


def is_seasonal(y: np.ndarray, m: int) -> bool:
    """Autocorrelation at lag m beyond its 90% bound (needs two full seasons)."""
    if m < 2 or len(y) < 2 * m:
        return False
    r = [_acf(y, k) for k in range(1, m + 1)]
    bound = 1.645 * math.sqrt((1 + 2 * sum(x * x for x in r[:-1])) / len(y))
    return abs(r[-1]) > bound


def seasonal_indices(y: np.ndarray, m: int) -> np.ndarray:
    """Classical multiplicative decomposition: one index per season position."""
    if m % 2 == 0:
        w = np.r_[0.5, np.ones(m - 1), 0.5] / m
    else:
        w = np.ones(m) / m
    trend = np.convolve(y, w, mode="valid")
    off = (len(w) - 1) // 2
    ratios = [[] for _ in range(m)]
    for i, t in enumerate(trend):
        if t != 0:
            ratios[(i + off) % m].append(y[i + off] / t)
    idx = np.array([np.mean(r) if r else 1.0 for r in ratios])
    return idx / idx.mean()


# --- ETS -------------------------------------------------------------------------------
#
# Additive-component models are linear state-space models: for fixed smoothing
# parameters the one-step errors are an affine function of the initial states.
# So the initial states are solved by least squares, and the smoothing
# parameters are searched over a grid evaluated for all grid points at once.

_ALPHAS = np.array([0.01, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6,
                    0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.99])
_BETA_SHARES = np.array([0.01, 0.1, 0.25, 0.5, 0.75, 1.0])
_GAMMA_SHARES = np.array([0.01, 0.1, 0.3, 0.6, 0.9])
_PHIS = np.array([0.8, 0.85, 0.9, 0.95, 0.98])


def _ets_grid(trend: str, season: str) -> dict[str, np.ndarray]:
    alphas = _ALPHAS
    betas = _BETA_SHARES if trend != "N" else np.array([0.0])
    phis = _PHIS if trend == "Ad" else np.array([1.0])
    gammas = _GAMMA_SHARES if season != "N" else np.array([0.0])
    a, b, p, g = np.meshgrid(alphas, betas, phis, gammas, indexing="ij")
    a = a.ravel()
    return {"alpha": a, "beta": b.ravel() * a, "phi": p.ravel(), "gamma": g.ravel() * (1 - a)}


def _ets_errors(target: np.ndarray, x: np.ndarray, trend: str, season: str,
                grid: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors and final states of runs (rows of ``target``) from the states ``x``."""
    has_b, ns, k = trend != "N", season != "N", x.shape[2]
    alpha, beta, phi, gamma = (grid[c] for c in ("alpha", "beta", "phi", "gamma"))
    errors = np.zeros((*x.shape[:2], target.shape[1]))
    for t in range(target.shape[1]):
        level = x[:, :, 0]
        b = x[:, :, 1] if has_b else 0.0
        s_old = x[:, :, k - 1] if ns else 0.0
        damped = phi * b if has_b else 0.0
        e = target[:, t, None] - (level + damped + s_old)
        errors[:, :, t] = e
        new = np.empty_like(x)
        new[:, :, 0] = level + damped + alpha * e
        if has_b:
            new[:, :, 1] = damped + beta * e
        if ns:
            off = 1 + int(has_b)
            new[:, :, off] = s_old + gamma * e
            new[:, :, off + 1:] = x[:, :, off:k - 1]
        x = new
    return errors, x


@lru_cache(maxsize=16)
def _ets_basis(n: int, trend: str, season: str, m: int):
    """What the initial states do to the errors and final states: the same for all series of ``n`` points."""
    grid = _ets_grid(trend, season)
    k = 1 + int(trend != "N") + (m if season != "N" else 0)
    x = np.zeros((k, len(grid["alpha"]), k))
    for j in range(k):
        x[j, :, j] = 1.0
    errors, final = _ets_errors(np.zeros((k, n)), x, trend, season, grid)
    jac = np.transpose(errors, (1, 2, 0))
    return grid, jac, np.linalg.pinv(np.einsum("gtk,gtl->gkl", jac, jac)), final


def _ets_linear(y: np.ndarray, trend: str, season: str, m: int):
    """The grid and, for each of its points, errors and final states from the best initial states."""
    grid, jac, inverse, moved = _ets_basis(len(y), trend, season, m)
    errors, final = _ets_errors(y[None, :], np.zeros((1, *moved.shape[1:])), trend, season, grid)
    x0 = -np.einsum("gkl,gl->gk", inverse, np.einsum("gtk,gt->gk", jac, errors[0]))
    resid = errors[0] + np.einsum("gtk,gk->gt", jac, x0)
    return grid, resid, final[0] + np.einsum("jgk,gj->gk", moved, x0)


def _ets_parameters(trend: str, season: str, m: int) -> int:
    n_smooth = 1 + int(trend != "N") + int(trend == "Ad") + int(season != "N")
    n_states = 1 + int(trend != "N") + (m - 1 if season != "N" else 0)
    return n_smooth + n_states + 1


def _ets_candidate(y: np.ndarray, error: str, trend: str, season: str, m: int, solved: dict):
    """The best grid point; ``solved`` keeps what the models of both errors have in common."""
    n, k = len(y), _ets_parameters(trend, season, m)
    if (trend, season) not in solved:
        solved[trend, season] = _ets_linear(y, trend, season, m)
    grid, resid, final = solved[trend, season]
    sse = np.einsum("gt,gt->g", resid, resid)
    if error == "M":
        fitted = y[None, :] - resid
        ok = np.all(fitted > 0, axis=1)
        rel = np.where(ok[:, None], resid / np.where(fitted > 0, fitted, 1.0), 0.0)
        rss = np.einsum("gt,gt->g", rel, rel)
        logfit = np.where(ok, np.log(np.where(fitted > 0, fitted, 1.0)).sum(axis=1), 0.0)
        score = np.where(ok, n * np.log(np.maximum(rss, 1e-300)) + 2 * logfit, np.inf)
    else:
        score = n * np.log(np.maximum(sse, 1e-300))
    best = int(np.argmin(score))
    if not np.isfinite(score[best]):
        return None
    if error == "M":
        loglik = _gaussian_loglik(float(rss[best]), n) - float(logfit[best])
        sigma2 = float(rss[best]) / max(n - k + 1, 1)
    else:
        loglik = _gaussian_loglik(float(sse[best]), n)
        sigma2 = float(sse[best]) / max(n - k + 1, 1)
    params = {c: float(grid[c][best]) for c in grid}
    return dict(aicc=aicc(loglik, k, n), state=final[best], sigma2=sigma2, **params)


def ets_forecast(y: np.ndarray, h: int, m: int = 12, level: float = 90.0) -> Forecast:
    """Fit every admissible ETS model, keep the lowest AICc, forecast ``h`` steps.

    Candidates: error A or M, trend N, A or damped, season N or A (seasonal
    ones only with two full seasons; M error only for a positive series).
    """
    y = np.asarray(y, dtype=float)
    positive = bool(np.all(y > 0))
    seasons = ["N"] + (["A"] if len(y) >= 2 * m else [])
    best, solved = None, {}
    for error in ("A", "M"):
        if error == "M" and not positive:
            continue
        for trend in ("N", "A", "Ad"):
            for season in seasons:
                if len(y) - _ets_parameters(trend, season, m) - 1 <= 0:
                    continue  # its AICc is undefined
                fit = _ets_candidate(y, error, trend, season, m, solved)
                if fit is None or math.isnan(fit["aicc"]):
                    continue
                if best is None or fit["aicc"] < best[3]["aicc"]:
                    best = (error, trend, season, fit)
    if best is None:
        best = ("A", "N", "N", _ets_candidate(y, "A", "N", "N", m, solved))
    error, trend, season, fit = best
    alpha, beta, gamma, phi = fit["alpha"], fit["beta"], fit["gamma"], fit["phi"]
    state = fit["state"]
    lvl = state[0]
    b = state[1] if trend != "N" else 0.0
    queue = state[1 + int(trend != "N"):] if season != "N" else None
    mean = np.empty(h)
    var_terms = np.empty(h)
    phi_sum, acc = 0.0, 0.0
    for i in range(1, h + 1):
        phi_sum += phi ** i if trend == "Ad" else (1.0 if trend == "A" else 0.0)
        mean[i - 1] = lvl + phi_sum * b + (queue[m - 1 - (i - 1) % m] if queue is not None else 0.0)
        var_terms[i - 1] = 1.0 + acc
        cj = alpha + beta * phi_sum + (gamma if season != "N" and i % m == 0 else 0.0)
        acc += cj * cj
    var = fit["sigma2"] * var_terms
    if error == "M":
        var = var * mean * mean
    half = z_value(level) * np.sqrt(np.maximum(var, 0.0))
    return Forecast(mean, mean - half, mean + half, f"ETS({error},{trend},{season})")


# --- ARIMA -----------------------------------------------------------------------------


def kpss_stat(y: np.ndarray) -> float:
    """KPSS statistic for level stationarity, Newey-West lags trunc(3 sqrt(n) / 13)."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(3 * math.sqrt(n) / 13)
    lrv = float(e @ e) / n
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    return float(s @ s) / (n * n * lrv) if lrv > 0 else 0.0


def choose_d(y: np.ndarray, max_d: int = 2, critical: float = 0.463) -> int:
    d = 0
    w = y.copy()
    while d < max_d and len(w) > 3 and np.ptp(w) > 0 and kpss_stat(w) > critical:
        w = np.diff(w)
        d += 1
    return d


def _roots_ok(coef) -> bool:
    """1 - c1 z - ... - cp z^p has all roots outside the unit circle.

    Levinson step-down: the polynomial is stable exactly when every partial
    autocorrelation it implies lies strictly inside (-1, 1).
    """
    a = [float(c) for c in coef]
    for k in range(len(a) - 1, -1, -1):
        r = a[k]
        if not abs(r) < 1.0 - 1e-9:
            return False
        if k == 0:
            break
        denom = 1.0 - r * r
        a = [(a[j] + r * a[k - 1 - j]) / denom for j in range(k)]
    return True


def _css(w: np.ndarray, p: int, q: int, const: bool, x) -> tuple[float, np.ndarray]:
    """Conditional sum of squares of an ARMA(p, q) around mean ``c``, and the residuals."""
    c = float(x[0]) if const else 0.0
    ar = [float(v) for v in x[int(const): int(const) + p]]
    ma = [float(v) for v in x[int(const) + p:]]
    d = [v - c for v in w.tolist()]
    out = [0.0] * len(d)
    for t in range(p, len(d)):
        part = 0.0
        for i, a in enumerate(ar, 1):
            part += a * d[t - i]
        acc = d[t] - part
        for j in range(min(q, t)):
            acc -= ma[j] * out[t - 1 - j]
        out[t] = acc
    e = np.array(out)
    return float(e[p:] @ e[p:]), e


def _ar_ols(w: np.ndarray, p: int, const: bool) -> np.ndarray | None:
    """Conditional least squares of a pure AR(p): an ordinary regression on lags."""
    n = len(w)
    cols = [w[p - 1 - i: n - 1 - i] for i in range(p)]
    if const:
        cols = [np.ones(n - p)] + cols
    if not cols:
        return np.zeros(0)
    design = np.column_stack(cols)
    coef, *_ = np.linalg.lstsq(design, w[p:], rcond=None)
    if not const:
        return coef
    ar = coef[1:]
    denom = 1.0 - ar.sum()
    if abs(denom) < 1e-8:
        return None
    return np.r_[coef[0] / denom, ar]


def _arima_fit(w: np.ndarray, p: int, q: int, const: bool):
    n_eff = len(w) - p
    k = p + q + int(const) + 1
    if n_eff - k - 1 <= 0:
        return None
    if q == 0:
        x = _ar_ols(w, p, const)
        if x is None or not _roots_ok(x[int(const):]):
            return None
        sse, e = _css(w, p, q, const, x)
        loglik = _gaussian_loglik(sse, n_eff)
        return dict(aicc=aicc(loglik, k, n_eff), x=x, e=e, sigma2=sse / max(n_eff - k + 1, 1))

    def objective(x):
        ar = x[int(const): int(const) + p]
        ma = x[int(const) + p:]
        if not _roots_ok(ar) or not _roots_ok([-v for v in ma]):
            return 1e300
        sse, _ = _css(w, p, q, const, x)
        return sse if math.isfinite(sse) else 1e300

    x0 = np.r_[[w.mean()] if const else [], np.zeros(p + q)]
    start = _ar_ols(w, p, const) if p else (np.array([w.mean()]) if const else np.zeros(0))
    if start is not None and len(start) == int(const) + p:
        x0 = np.r_[start, np.zeros(q)]
    x = nelder_mead(objective, x0, step=0.1, iters=120, tol=1e-6) if len(x0) else x0
    sse, e = _css(w, p, q, const, x)
    loglik = _gaussian_loglik(sse, n_eff)
    return dict(aicc=aicc(loglik, k, n_eff), x=x, e=e, sigma2=sse / max(n_eff - k + 1, 1))


def arima_forecast(y: np.ndarray, h: int, m: int = 12, level: float = 90.0,
                   max_order: int = 5) -> Forecast:
    """Stepwise AICc search over ARIMA(p, d, q), then forecast with psi-weight intervals."""
    y = np.asarray(y, dtype=float)
    d = choose_d(y)
    w = np.diff(y, n=d) if d else y.copy()
    allow_const = d <= 1
    cache: dict = {}

    def score(p, q, const):
        key = (p, q, const)
        if key not in cache:
            cache[key] = _arima_fit(w, p, q, const) if p <= max_order and q <= max_order \
                and p >= 0 and q >= 0 else None
        fit = cache[key]
        return fit["aicc"] if fit and not math.isnan(fit["aicc"]) else float("inf")

    starts = [(2, 2, allow_const), (0, 0, allow_const), (1, 0, allow_const),
              (0, 1, allow_const)]
    best = min(starts, key=lambda s: score(*s))
    if math.isinf(score(*best)):
        # Too few points for any candidate's AICc: the mean model.
        mu = float(w.mean()) if len(w) else 0.0
        best = (0, 0, True)
        cache[best] = dict(aicc=float("nan"), x=np.array([mu]), e=w - mu,
                           sigma2=float(np.var(w, ddof=1)) if len(w) > 1 else 0.0)
        allow_const = False
    improved = True
    while improved:
        improved = False
        p, q, c = best
        for cand in [(p + 1, q, c), (p - 1, q, c), (p, q + 1, c), (p, q - 1, c),
                     (p + 1, q + 1, c), (p - 1, q - 1, c)] + ([(p, q, not c)] if allow_const else []):
            if score(*cand) < score(*best):
                best, improved = cand, True
    p, q, const = best
    fit = cache[best]
    x = fit["x"]
    c = x[0] if const else 0.0
    ar = x[int(const): int(const) + p]
    ma = x[int(const) + p:]
    hist_w, hist_e = list(w), list(fit["e"])
    for _ in range(h):
        pred = c + sum(ar[i] * (hist_w[-1 - i] - c) for i in range(p)) \
            + sum(ma[j] * hist_e[-1 - j] for j in range(q))
        hist_w.append(pred)
        hist_e.append(0.0)
    fw = np.array(hist_w[len(w):])
    mean = fw
    for level_d in range(d, 0, -1):
        base = np.diff(y, n=level_d - 1)[-1] if level_d - 1 else y[-1]
        mean = base + np.cumsum(mean)
    # psi weights of the full model, differencing included
    phi_full = np.r_[1.0, -ar]
    for _ in range(d):
        phi_full = np.convolve(phi_full, [1.0, -1.0])
    theta_full = np.r_[1.0, ma]
    psi = np.zeros(h)
    for j in range(h):
        val = theta_full[j] if j < len(theta_full) else 0.0
        for i in range(1, min(j, len(phi_full) - 1) + 1):
            val -= phi_full[i] * psi[j - i]
        psi[j] = val
    var = fit["sigma2"] * np.cumsum(psi * psi)
    half = z_value(level) * np.sqrt(np.maximum(var, 0.0))
    drift = " with drift" if const and d == 1 else (" with non-zero mean" if const else "")
    return Forecast(mean, mean - half, mean + half, f"ARIMA({p},{d},{q}){drift}")


# --- Theta -----------------------------------------------------------------------------


def _prefix_lines(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and slope of the least-squares line through y_1..y_t, for every t.

    Index t holds the line of the first t points (t = 0 and 1 fall back to a
    flat line at the first value).
    """
    n = len(y)
    a = np.full(n + 1, float(y[0]) if n else 0.0)
    b = np.zeros(n + 1)
    st = sy = stt = sty = 0.0
    for t in range(1, n + 1):
        st += t
        sy += y[t - 1]
        stt += t * t
        sty += t * y[t - 1]
        if t >= 2:
            den = t * stt - st * st
            b[t] = (t * sty - st * sy) / den
            a[t] = (sy - b[t] * st) / t
    return a, b


_THETA_ALPHAS = np.linspace(0.01, 0.99, 99)


def _theta_terms(z: np.ndarray, alphas: np.ndarray, dynamic: bool,
                 lines: tuple[np.ndarray, np.ndarray]):
    """For every alpha: fitted = u * l0 + ses + c * drift, with c = 1 - 1/theta.

    ``u`` is the weight of the initial level, ``ses`` the level built from the
    data alone and ``drift`` the trend term, each of shape (alphas, n).
    """
    n = len(z)
    a_all, b_all = lines
    g = len(alphas)
    u = np.empty((g, n))
    ses = np.empty((g, n))
    drift = np.empty((g, n))
    decay = np.ones(g)
    level = np.zeros(g)
    for t in range(1, n + 1):
        a, b = (a_all[t - 1], b_all[t - 1]) if dynamic else (a_all[n], b_all[n])
        u[:, t - 1] = decay
        ses[:, t - 1] = level
        drift[:, t - 1] = decay * a + (1 - decay * (1 - alphas)) / alphas * b
        level = alphas * z[t - 1] + (1 - alphas) * level
        decay = decay * (1 - alphas)
    return u, ses, drift


def theta_forecast(y: np.ndarray, h: int, m: int = 12, level: float = 90.0) -> Forecast:
    """Standard, optimised and dynamic Theta; the variant with the lowest AIC wins.

    For a fixed smoothing weight the fitted values are linear in the initial
    level and in c = 1 - 1/theta, so both are solved by least squares over a
    grid of weights (theta is kept in [1, 100]).
    """
    y = np.asarray(y, dtype=float)
    seasonal = is_seasonal(y, m) and bool(np.all(y > 0))
    idx = seasonal_indices(y, m) if seasonal else np.ones(max(m, 1))
    pos = np.arange(len(y)) % m if seasonal else np.zeros(len(y), dtype=int)
    z = y / idx[pos] if seasonal else y
    n = len(z)
    lines = _prefix_lines(z)
    terms = [_theta_terms(z, _THETA_ALPHAS, dynamic, lines) for dynamic in (False, True)]
    best = None
    for name, optimise_theta, dynamic in (("STM", False, False), ("OTM", True, False),
                                          ("DSTM", False, True), ("DOTM", True, True)):
        u, ses, drift = terms[dynamic]
        r = z[None, :] - ses
        if optimise_theta:
            suu, sud, sdd = (u * u).sum(1), (u * drift).sum(1), (drift * drift).sum(1)
            sur, sdr = (u * r).sum(1), (drift * r).sum(1)
            det = suu * sdd - sud * sud
            safe = np.where(np.abs(det) > 1e-12, det, 1.0)
            c = np.where(np.abs(det) > 1e-12, (suu * sdr - sud * sur) / safe, 0.5)
            c = np.clip(c, 0.0, 0.99)
        else:
            c = np.full(len(_THETA_ALPHAS), 0.5)
        l0 = ((u * (r - c[:, None] * drift)).sum(1)) / np.maximum((u * u).sum(1), 1e-300)
        e = r - u * l0[:, None] - c[:, None] * drift
        mse = (e * e).mean(1)
        i = int(np.argmin(mse))
        k = 3 if optimise_theta else 2
        score = n * math.log(max(float(mse[i]), 1e-300)) + 2 * k
        if best is None or score < best[0]:
            best = (score, name, i, float(c[i]), float(l0[i]), dynamic, float(mse[i]), k)
    _, name, i, c, l0, dynamic, mse, k = best
    alpha = float(_THETA_ALPHAS[i])
    theta = 1.0 / (1.0 - c)
    lvl = l0
    for t in range(n):
        lvl = alpha * z[t] + (1 - alpha) * lvl
    a, b = lines[0][n], lines[1][n]
    steps = np.arange(1, h + 1, dtype=float)
    mean = lvl + c * ((1 - alpha) ** n * a + ((steps - 1) + (1 - (1 - alpha) ** (n + 1)) / alpha) * b)
    sigma2 = mse * n / max(n - k, 1)
    # Innovation variance of the smoothed level, plus the estimation variance of
    # the trend slope carried by the drift term.
    drift_weight = c * ((steps - 1) + (1 - (1 - alpha) ** (n + 1)) / alpha)
    t = np.arange(1, n + 1, dtype=float)
    slope_var = sigma2 / max(float(((t - t.mean()) ** 2).sum()), 1e-12)
    var = sigma2 * (1.0 + (steps - 1) * alpha * alpha) + drift_weight ** 2 * slope_var
    half = z_value(level) * np.sqrt(var)
    lo, hi = mean - half, mean + half
    if seasonal:
        future_idx = idx[(np.arange(n, n + h)) % m]
        mean, lo, hi = mean * future_idx, lo * future_idx, hi * future_idx
    spec = f"Theta({name}, theta={theta:.3f}, alpha={alpha:.2f}" + \
        (", seasonal" if seasonal else "") + ")"
    return Forecast(mean, lo, hi, spec)


MODELS = {"AutoETS": ets_forecast, "AutoARIMA": arima_forecast, "AutoTheta": theta_forecast}
