"""Time-series tests and decompositions on daily series: Shapiro-Wilk,
augmented Dickey-Fuller, STL and the Morlet wavelet scalogram."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.stats import norm_ppf

_NORMAL = NormalDist()


def _poly(coeffs: list[float], x):
    out = 0.0
    for c in reversed(coeffs):
        out = out * x + c
    return out


# Royston (1992, 1995) approximations for the Shapiro-Wilk test: polynomial
# coefficients in ascending powers.
SW_AN = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_AN1 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_SMALL_GAMMA = [-2.273, 0.459]
SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_SMALL_SD = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LARGE_SD = [-0.4803, -0.082676, 0.0030302]


def shapiro_p(w: float, n: int) -> float | None:
    """Royston's p-value for a Shapiro-Wilk statistic ``w`` from ``n`` values."""
    if w is None or n < 3 or not math.isfinite(w):
        return None
    w = min(w, 1.0)
    if n == 3:
        return max(0.0, min(1.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
    if w >= 1.0:
        return 1.0
    if n <= 11:
        gamma = _poly(SW_SMALL_GAMMA, n)
        inner = gamma - math.log(1 - w)
        if inner <= 0:
            return 0.0
        m, s = _poly(SW_SMALL_MEAN, n), math.exp(_poly(SW_SMALL_SD, n))
        z = (-math.log(inner) - m) / s
    else:
        ln = math.log(n)
        m, s = _poly(SW_LARGE_MEAN, ln), math.exp(_poly(SW_LARGE_SD, ln))
        z = (math.log(1 - w) - m) / s
    return 1.0 - _NORMAL.cdf(z)


def shapiro_wilk(daily: DataFrame, measure: str = "daily_return") -> DataFrame:
    """Shapiro-Wilk W per symbol, computed with Spark expressions over ranked
    values (normal scores, Royston's end coefficients, one weighted sum);
    only the final p-value runs in Python, on one row per symbol."""
    vals = daily.select("symbol", F.col(measure).alias("x")).filter(F.col("x").isNotNull())
    w = Window.partitionBy("symbol").orderBy("x")
    whole = Window.partitionBy("symbol")
    r = (vals.withColumn("i", F.row_number().over(w))
         .withColumn("n", F.count(F.lit(1)).over(whole))
         .filter(F.col("n") >= 3)
         .withColumn("m", norm_ppf((F.col("i") - 0.375) / (F.col("n") + 0.25)))
         .withColumn("mtm", F.sum(F.col("m") * F.col("m")).over(whole))
         .withColumn("m_last", F.max("m").over(whole))
         .withColumn("m_prev", F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).over(whole)))
    u = 1 / F.sqrt(F.col("n"))
    an = _poly_col(SW_AN, u) + F.col("m_last") / F.sqrt(F.col("mtm"))
    an1 = _poly_col(SW_AN1, u) + F.col("m_prev") / F.sqrt(F.col("mtm"))
    big = F.col("n") > 5
    eps = F.when(big, (F.col("mtm") - 2 * F.col("m_last") ** 2 - 2 * F.col("m_prev") ** 2)
                 / (1 - 2 * an ** 2 - 2 * an1 ** 2)) \
        .otherwise((F.col("mtm") - 2 * F.col("m_last") ** 2) / (1 - 2 * an ** 2))
    i, n = F.col("i"), F.col("n")
    a = (F.when(n == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
         .when(i == n, an).when(i == 1, -an)
         .when(big & (i == n - 1), an1).when(big & (i == 2), -an1)
         .otherwise(F.col("m") / F.sqrt(eps)))
    stats = (r.withColumn("a", a).groupBy("symbol")
             .agg(F.first("n").alias("n"), F.sum(F.col("a") * F.col("x")).alias("_num"),
                  (F.var_pop("x") * F.count(F.lit(1))).alias("_ss")))
    stats = stats.withColumn("w", F.when(F.col("_ss") > 0, F.least(F.col("_num") ** 2 / F.col("_ss"), F.lit(1.0))))

    @F.pandas_udf("double")
    def p_value(wv: pd.Series, nv: pd.Series) -> pd.Series:
        return pd.Series([shapiro_p(None if pd.isna(a_) else float(a_), int(b_)) for a_, b_ in zip(wv, nv)],
                         dtype="float64")

    return stats.select("symbol", F.lit(measure).alias("measure"), "n", F.col("w").alias("w_statistic"),
                        p_value(F.col("w"), F.col("n")).alias("p_value"))


def _poly_col(coeffs, x):
    out = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        out = out * x + F.lit(c)
    return out


# MacKinnon (1994, 2010) response-surface coefficients for the p-value of the
# Dickey-Fuller t statistic with a constant and one series.
ADF_TAU_MAX, ADF_TAU_MIN, ADF_TAU_STAR = 2.74, -18.83, -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical values with a constant: 1%, 5%, 10% (asymptotic plus finite-sample terms).
ADF_CRIT = {"1%": [-3.43035, -6.5393, -16.786, -79.433], "5%": [-2.86154, -2.8903, -4.234, -40.040],
            "10%": [-2.56677, -1.5384, -2.809, 0.0]}


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coeffs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _NORMAL.cdf(_poly(coeffs, stat))


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf(series: np.ndarray, max_lag: int | None = None) -> dict | None:
    """ADF test with a constant; lag by AIC over a common sample, then refit."""
    y = np.asarray(series, dtype="float64")
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12 * (n / 100.0) ** 0.25))
    max_lag = min(max_lag, n // 2 - 2)
    if max_lag < 0 or n < 8:
        return None
    dy = np.diff(y)

    def design(lag: int, start: int):
        rows = np.arange(start, len(dy))
        cols = [np.ones(len(rows)), y[rows]]
        cols += [dy[rows - j] for j in range(1, lag + 1)]
        return np.column_stack(cols), dy[rows]

    best = None
    for lag in range(max_lag + 1):
        X, target = design(lag, max_lag)
        _, ssr = _ols(X, target)
        nobs = len(target)
        if ssr <= 0:
            continue
        llf = -nobs / 2 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return None
    lag = best[1]
    X, target = design(lag, lag)
    beta, ssr = _ols(X, target)
    nobs, k = X.shape
    sigma2 = ssr / (nobs - k)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(beta[1] / se) if se and math.isfinite(se) else float("nan")
    crit = {k_: c[0] + c[1] / nobs + c[2] / nobs ** 2 + c[3] / nobs ** 3 for k_, c in ADF_CRIT.items()}
    return {"adf_stat": stat, "p_value": adf_pvalue(stat) if math.isfinite(stat) else None, "used_lag": lag,
            "nobs": nobs, "crit_1": crit["1%"], "crit_5": crit["5%"], "crit_10": crit["10%"]}


ADF_SCHEMA = ("symbol string, series string, adf_stat double, p_value double, used_lag int, nobs bigint, "
              "crit_1 double, crit_5 double, crit_10 double, stationary_5pct boolean")


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    res = adf(pdf["value"].to_numpy(dtype="float64"))
    if res is None:
        return pd.DataFrame(columns=[c.split()[0] for c in ADF_SCHEMA.split(", ")])
    return pd.DataFrame([{"symbol": pdf["symbol"].iloc[0], "series": pdf["series"].iloc[0], **res,
                          "stationary_5pct": bool(res["p_value"] is not None and res["p_value"] < 0.05)}])


def adf_test(daily: DataFrame) -> DataFrame:
    """ADF on daily close (empty days skipped) and daily return, one group per (symbol, series)."""
    close = daily.select("symbol", "day", F.lit("close_price").alias("series"), F.col("close_price").alias("value"))
    ret = daily.select("symbol", "day", F.lit("daily_return").alias("series"), F.col("daily_return").alias("value"))
    both = close.unionByName(ret).filter(F.col("value").isNotNull())
    return both.groupBy("symbol", "series").applyInPandas(_adf_group, ADF_SCHEMA)


# ------------------------------------------------------------------ STL

def _loess(y: np.ndarray, x: np.ndarray, xq: np.ndarray, span: int) -> np.ndarray:
    """Local linear fit with tricube weights over the ``span`` nearest points."""
    n = len(x)
    q = min(span, n)
    out = np.empty(len(xq))
    for j, x0 in enumerate(xq):
        d = np.abs(x - x0)
        idx = np.argpartition(d, q - 1)[:q]
        h = d[idx].max()
        if span > n:
            h = h + (span - n) / 2.0
        w = np.clip(1 - (d[idx] / h) ** 3, 0, None) ** 3 if h > 0 else np.ones(q)
        xs, ys = x[idx], y[idx]
        sw = w.sum()
        if sw <= 0:
            out[j] = ys.mean()
            continue
        mx = (w * xs).sum() / sw
        my = (w * ys).sum() / sw
        vx = (w * (xs - mx) ** 2).sum()
        slope = (w * (xs - mx) * (ys - my)).sum() / vx if vx > 1e-12 * max(1.0, abs(mx)) else 0.0
        out[j] = my + slope * (x0 - mx)
    return out


def _odd(v: float) -> int:
    k = int(math.ceil(v))
    return k if k % 2 == 1 else k + 1


def stl(y: np.ndarray, period: int, seasonal: int = 7, inner: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-robust STL (Cleveland et al. 1990): cycle-subseries smoothing,
    low-pass filtering and trend smoothing, repeated ``inner`` times (five is
    usual without robustness weights, which need only two)."""
    n = len(y)
    ns = _odd(max(seasonal, 3))
    nl = _odd(period)
    nt = _odd(1.5 * period / (1 - 1.5 / ns))
    t = np.arange(n, dtype="float64")
    trend = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        detr = y - trend
        cycle = np.zeros(n + 2 * period)
        for k in range(period):
            pos = np.arange(k, n, period)
            if len(pos) == 0:
                continue
            sub = detr[pos]
            xi = np.arange(len(pos), dtype="float64")
            xq = np.arange(-1, len(pos) + 1, dtype="float64")
            sm = _loess(sub, xi, xq, ns)
            cycle[k + period * np.arange(len(xq))] = sm
        ma = np.convolve(cycle, np.ones(period) / period, mode="valid")
        ma = np.convolve(ma, np.ones(period) / period, mode="valid")
        ma = np.convolve(ma, np.ones(3) / 3, mode="valid")
        low = _loess(ma, t, t, nl)
        season = cycle[period:period + n] - low
        trend = _loess(y - season, t, t, nt)
    return trend, season, y - trend - season


STL_SCHEMA = "symbol string, day date, close_price double, trend double, seasonal double, resid double"


def _stl_group(period: int, seasonal: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["close_price"].to_numpy(dtype="float64")
        if len(y) < 2 * period:
            return pd.DataFrame(columns=["symbol", "day", "close_price", "trend", "seasonal", "resid"])
        tr, se, re = stl(y, period, seasonal)
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "day": pdf["day"].to_numpy(),
                             "close_price": y, "trend": tr, "seasonal": se, "resid": re})
    return run


def stl_decompose(daily: DataFrame, period: int = 365, seasonal: int = 7) -> DataFrame:
    """STL of non-null daily close per symbol (one calendar-bounded group each);
    symbols with fewer than two periods of closes give no rows."""
    s = daily.select("symbol", "day", "close_price").filter(F.col("close_price").isNotNull())
    return s.groupBy("symbol").applyInPandas(_stl_group(period, seasonal), STL_SCHEMA)


# ------------------------------------------------------------------ wavelets

WAVELET_SCHEMA = "symbol string, scale int, day date, magnitude double"


def morlet_kernel(scale: int, w0: float = 5.0, support: float = 4.0) -> np.ndarray:
    k = np.arange(-int(math.ceil(support * scale)), int(math.ceil(support * scale)) + 1)
    t = k / scale
    return np.exp(-t * t / 2) * np.cos(w0 * t) / math.sqrt(scale)


def _wavelet_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    x = pdf["daily_return"].to_numpy(dtype="float64")
    s = int(pdf["scale"].iloc[0])
    kernel = morlet_kernel(s)
    centre = len(kernel) // 2
    coef = np.convolve(x, kernel[::-1])[centre:centre + len(x)]
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "scale": s, "day": pdf["day"].to_numpy(),
                         "magnitude": np.abs(coef)})


def wavelet_scalogram(daily: DataFrame, max_scale: int = 128) -> DataFrame:
    """Morlet (``exp(-t^2/2) cos(5t)``) transform magnitude of daily returns at
    scales 1 .. min(max_scale, n//2)-1 by direct convolution; the series is
    replicated once per scale so that every (symbol, scale) is its own group."""
    r = daily.select("symbol", "day", "daily_return").filter(F.col("daily_return").isNotNull())
    n = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    top = F.least(F.lit(max_scale), F.floor(F.col("_n") / 2)) - 1
    scales = n.filter(top >= 1).select("symbol", F.explode(F.sequence(F.lit(1), top.cast("int"))).alias("scale"))
    return r.join(scales, "symbol").groupBy("symbol", "scale").applyInPandas(_wavelet_group, WAVELET_SCHEMA)


__all__ = ["shapiro_wilk", "adf_test", "stl_decompose", "wavelet_scalogram"]
