"""Volatility studies: asymmetry after up and down days, GARCH(1,1) fits and
volatility clusters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.stats import SQRT_252


def volatility_asymmetry(daily: DataFrame, factor: float = SQRT_252) -> DataFrame:
    """Mean absolute next return after up days and after down days, annualised."""
    r = daily.select("symbol", "day", (F.col("daily_return") / 100).alias("r")).filter(F.col("r").isNotNull())
    w = Window.partitionBy("symbol").orderBy("day")
    r = r.withColumn("_next", F.abs(F.lead("r").over(w)))
    has_next = F.col("_next").isNotNull()
    up = has_next & (F.col("r") > 0)
    down = has_next & (F.col("r") < 0)
    return (r.groupBy("symbol")
            .agg((F.avg(F.when(up, F.col("_next"))) * factor * 100).alias("after_up"),
                 (F.avg(F.when(down, F.col("_next"))) * factor * 100).alias("after_down"),
                 F.count(F.when(up, 1)).alias("up_days"),
                 F.count(F.when(down, 1)).alias("down_days")))


# ----------------------------------------------------------------- GARCH(1,1)

_LOG_2PI = math.log(2 * math.pi)


def garch_variance(e: np.ndarray, omega: float, alpha: float, beta: float, s1: float) -> np.ndarray:
    """Conditional variance path ``s_t = omega + alpha e_(t-1)^2 + beta s_(t-1)``, ``s_1 = s1``."""
    s = np.empty(len(e))
    prev_s, prev_e2 = s1, 0.0
    e2 = (e * e).tolist()
    for t in range(len(e)):
        cur = s1 if t == 0 else omega + alpha * prev_e2 + beta * prev_s
        s[t] = cur
        prev_s, prev_e2 = cur, e2[t]
    return s


def garch_loglik(r: np.ndarray, mu: float, omega: float, alpha: float, beta: float, s1: float) -> float:
    e = r - mu
    s = garch_variance(e, omega, alpha, beta, s1)
    if np.any(s <= 0) or not np.all(np.isfinite(s)):
        return -np.inf
    return float(-0.5 * np.sum(_LOG_2PI + np.log(s) + e * e / s))


# Keeps alpha + beta strictly below 1, so that the variance has a finite mean.
MAX_PERSISTENCE = 1 - 1e-6


def _logistic(x: float) -> float:
    """``1 / (1 + exp(-x))`` without overflow."""
    return 0.5 * (1.0 + math.tanh(0.5 * x))


def _unpack(theta: np.ndarray, scale: float) -> tuple[float, float, float, float]:
    mu = theta[0] * scale
    omega = math.exp(min(theta[1], 100.0)) * scale * scale
    persistence = MAX_PERSISTENCE * _logistic(theta[2])
    share = _logistic(theta[3])
    return mu, omega, share * persistence, (1 - share) * persistence


def _nelder_mead(f, x0: np.ndarray, step: float = 0.5, iters: int = 600, tol: float = 1e-10) -> np.ndarray:
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centre = np.mean(pts[:-1], axis=0)
        xr = centre + (centre - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centre + 2 * (centre - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centre + 0.5 * (pts[-1] - centre)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    return pts[int(np.argmin(vals))]


def fit_garch(r: np.ndarray) -> dict:
    """Maximum-likelihood GARCH(1,1) with constant mean, by restarted Nelder-Mead
    on an unconstrained parametrisation (omega > 0, 0 <= alpha, beta, alpha+beta < 1)."""
    s1 = float(np.var(r, ddof=1))
    scale = math.sqrt(s1) if s1 > 0 else 1.0

    def neg(theta):
        mu, omega, alpha, beta = _unpack(theta, scale)
        ll = garch_loglik(r, mu, omega, alpha, beta, s1)
        return -ll if np.isfinite(ll) else 1e300

    starts = [np.array([np.mean(r) / scale, math.log(0.1), 2.0, -2.0]),
              np.array([np.mean(r) / scale, math.log(0.02), 3.5, -2.5]),
              np.array([0.0, math.log(0.5), 0.0, 0.0])]
    best = None
    for x0 in starts:
        x = x0
        for _ in range(3):
            x = _nelder_mead(neg, x)
        v = neg(x)
        if best is None or v < best[0]:
            best = (v, x)
    mu, omega, alpha, beta = _unpack(best[1], scale)
    e = r - mu
    s = garch_variance(e, omega, alpha, beta, s1)
    return {"mu": mu, "omega": omega, "alpha": alpha, "beta": beta,
            "loglik": garch_loglik(r, mu, omega, alpha, beta, s1), "variance": s}


GARCH_SCHEMA = ("symbol string, n bigint, mu double, omega double, alpha double, beta double, "
                "loglik double, last_vol double")


def _garch_group(min_n: int, factor: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["daily_return"].to_numpy(dtype="float64") / 100.0
        if len(r) < min_n:
            return pd.DataFrame(columns=GARCH_SCHEMA_COLUMNS)
        fit = fit_garch(r)
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "n": [len(r)], "mu": [fit["mu"]],
                             "omega": [fit["omega"]], "alpha": [fit["alpha"]], "beta": [fit["beta"]],
                             "loglik": [fit["loglik"]],
                             "last_vol": [math.sqrt(fit["variance"][-1]) * factor * 100]})
    return run


GARCH_SCHEMA_COLUMNS = ["symbol", "n", "mu", "omega", "alpha", "beta", "loglik", "last_vol"]


def garch_volatility(daily: DataFrame, min_n: int = 100, factor: float = SQRT_252) -> DataFrame:
    """GARCH(1,1) fit per symbol on daily returns (one calendar-bounded group per symbol)."""
    r = daily.select("symbol", "day", "daily_return").filter(F.col("daily_return").isNotNull())
    return r.groupBy("symbol").applyInPandas(_garch_group(min_n, factor), GARCH_SCHEMA)


CLUSTER_SCHEMA = ("symbol string, day date, conditional_vol double, abs_return double, "
                  "cluster int, regime string")
REGIME_NAMES = ["low", "medium", "high"]


def _kmeans(points: np.ndarray, k: int, seed: int, iters: int = 100) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0)
        total = d2.sum()
        idx = rng.choice(len(points), p=d2 / total) if total > 0 else rng.integers(len(points))
        centres.append(points[idx])
    centres = np.array(centres, dtype="float64")
    labels = np.zeros(len(points), dtype=int)
    for _ in range(iters):
        dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = dist.argmin(axis=1)
        new = np.array([points[labels == j].mean(axis=0) if np.any(labels == j) else centres[j]
                        for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return labels, centres


def _cluster_group(k: int, seed: int, min_n: int, factor: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["daily_return"].to_numpy(dtype="float64") / 100.0
        if len(r) < max(min_n, k):
            return pd.DataFrame(columns=["symbol", "day", "conditional_vol", "abs_return", "cluster", "regime"])
        fit = fit_garch(r)
        vol = np.sqrt(fit["variance"]) * factor * 100
        absr = np.abs(r) * 100
        labels, centres = _kmeans(np.column_stack([vol, absr]), k, seed)
        rank = np.argsort(np.argsort(centres[:, 0]))
        cl = rank[labels]
        names = REGIME_NAMES if k == 3 else [f"regime_{i}" for i in range(k)]
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "day": pdf["day"].to_numpy(),
                             "conditional_vol": vol, "abs_return": absr, "cluster": cl.astype("int32"),
                             "regime": [names[i] for i in cl]})
    return run


def volatility_clusters(daily: DataFrame, k: int = 3, seed: int = 42, min_n: int = 100,
                        factor: float = SQRT_252) -> DataFrame:
    """K-means on (GARCH conditional volatility, absolute return) per symbol;
    clusters are numbered by ascending centre volatility."""
    r = daily.select("symbol", "day", "daily_return").filter(F.col("daily_return").isNotNull())
    return r.groupBy("symbol").applyInPandas(_cluster_group(k, seed, min_n, factor), CLUSTER_SCHEMA)
