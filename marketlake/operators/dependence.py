"""Dependence between daily market variables: correlation matrix, volatility
conditions, conditional regressions, spread bins, lagged correlation, Granger
causality and mutual information."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.stats import SQRT_365, chi2_sf, digamma
from marketlake.operators.indicators import full_std

# Daily variables of the correlation matrix and mutual information study.
MATRIX_VARIABLES = ["close_price", "total_volume", "quote_volume", "trade_count", "price_range",
                    "volatility_pct", "daily_return", "spread", "spread_pct", "volatility_7d"]
# (x, y) pairs for the conditional regressions; the lag studies add (daily_return, total_volume).
REGRESSION_PAIRS = [("total_volume", "volatility_pct"), ("price_range", "trade_count"),
                    ("spread_pct", "total_volume")]
LAG_PAIRS = REGRESSION_PAIRS + [("daily_return", "total_volume")]


def with_daily_variables(daily: DataFrame) -> DataFrame:
    """Add spread, relative spread and 7-row annualised volatility of daily return."""
    spread = F.col("max_price") - F.col("min_price")
    return (daily.withColumn("spread", spread)
            .withColumn("spread_pct", F.when(F.col("close_price") != 0,
                                             spread / F.col("close_price") * 100))
            .withColumn("volatility_7d", full_std(F.col("daily_return"), 7) * SQRT_365))


def correlation_matrix(daily: DataFrame, variables=MATRIX_VARIABLES) -> DataFrame:
    """Pearson matrix over each symbol's complete days, in one grouped aggregate.

    Pairwise covariances and standard deviations are partial aggregates, so
    the shuffle carries one small row per symbol and task.
    """
    v = with_daily_variables(daily)
    complete = v.select("symbol", *[F.col(c).cast("double").alias(c) for c in variables]) \
        .na.drop(subset=list(variables))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.stddev_samp(c).alias(f"_sd_{c}") for c in variables]
    for i, a in enumerate(variables):
        for b in variables[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"_cv_{a}__{b}"))
    g = complete.groupBy("symbol").agg(*aggs)
    cells = []
    for a in variables:
        for b in variables:
            sa, sb = F.col(f"_sd_{a}"), F.col(f"_sd_{b}")
            if a == b:
                val = F.when(sa > 0, F.lit(1.0))
            else:
                cv = F.col(f"_cv_{a}__{b}") if f"_cv_{a}__{b}" in g.columns else F.col(f"_cv_{b}__{a}")
                val = F.when((sa > 0) & (sb > 0), cv / (sa * sb))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), val.alias("corr")))
    return (g.select("symbol", "n", F.explode(F.array(*cells)).alias("_c"))
            .select("symbol", "_c.x", "_c.y", "n", F.col("_c.corr").alias("corr")))


def with_volatility_condition(daily: DataFrame, lo: float = 0.25, hi: float = 0.75) -> DataFrame:
    """Label days high / low / normal by the symbol's quartiles of 7-day volatility."""
    v = with_daily_variables(daily)
    q = (v.groupBy("symbol")
         .agg(F.percentile("volatility_7d", F.array(F.lit(lo), F.lit(hi))).alias("_q")))
    vol = F.col("volatility_7d")
    cond = (F.when(vol > F.col("_q")[1], "high").when(vol < F.col("_q")[0], "low").otherwise("normal"))
    return v.join(q, "symbol", "left").withColumn("condition", cond).drop("_q")


def volatility_condition(daily: DataFrame) -> DataFrame:
    return with_volatility_condition(daily).select("symbol", "day", "volatility_7d", "condition")


def _stack_pairs(df: DataFrame, pairs, keys: list[str]) -> DataFrame:
    items = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                      F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
             for x, y in pairs]
    return (df.select(*keys, F.explode(F.array(*items)).alias("_p"))
            .select(*keys, "_p.x", "_p.y", "_p.xv", "_p.yv"))


def conditional_regression(daily: DataFrame, pairs=REGRESSION_PAIRS) -> DataFrame:
    """Least-squares line of y on x per symbol, volatility condition and pair."""
    c = with_volatility_condition(daily)
    long = _stack_pairs(c, pairs, ["symbol", "condition"]) \
        .filter(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    g = (long.groupBy("symbol", "condition", "x", "y")
         .agg(F.count(F.lit(1)).alias("n"), F.var_pop("xv").alias("_vx"),
              F.covar_pop("xv", "yv").alias("_cxy"), F.avg("xv").alias("_mx"), F.avg("yv").alias("_my"))
         .filter(F.col("n") > 2))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return (g.withColumn("slope", slope)
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .select("symbol", "condition", "x", "y", "n", "slope", "intercept"))


def spread_deciles(daily: DataFrame, q: int = 10) -> DataFrame:
    """Quantile bins of relative spread (ties stay together), with mean spread and volume."""
    v = with_daily_variables(daily).filter(F.col("spread_pct").isNotNull())
    probs = F.array(*[F.lit(k / q) for k in range(1, q)])
    edges = v.groupBy("symbol").agg(F.percentile("spread_pct", probs).alias("_e"))
    binned = v.join(edges, "symbol").withColumn(
        "bin", F.size(F.filter("_e", lambda e: e < F.col("spread_pct"))).cast("int"))
    return (binned.groupBy("symbol", "bin")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("spread_pct").alias("mean_spread_pct"),
                 F.avg("total_volume").alias("mean_volume")))


def cross_correlation(daily: DataFrame, pairs=LAG_PAIRS, max_lag: int = 30, min_n: int = 31) -> DataFrame:
    """corr(x[t+k], y[t]) by row position for k in -max_lag..max_lag.

    One sort per (symbol, pair) yields the shifted x values as an array
    (``lead`` per lag); exploding it gives one row per (day, lag), and a
    grouped aggregate per lag computes the guarded correlation - no self-join.
    """
    v = with_daily_variables(daily)
    long = _stack_pairs(v, pairs, ["symbol", "day"]) \
        .filter(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    w = Window.partitionBy("symbol", "x", "y").orderBy("day")
    lags = list(range(-max_lag, max_lag + 1))
    shifted = F.array(*[F.lead("xv", k).over(w) if k else F.col("xv") for k in lags])
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol", "x", "y"))
    rows = (long.select("symbol", "x", "y", "yv", n.alias("n"), shifted.alias("_xs"))
            .filter(F.col("n") >= min_n)
            .select("symbol", "x", "y", "n", "yv", F.posexplode("_xs").alias("_i", "xk"))
            .filter(F.col("xk").isNotNull())
            .withColumn("lag", (F.col("_i") - max_lag).cast("int")))
    g = (rows.groupBy("symbol", "x", "y", "lag")
         .agg(F.first("n").alias("n"), F.covar_samp("xk", "yv").alias("_c"),
              F.stddev_samp("xk").alias("_sx"), F.stddev_samp("yv").alias("_sy")))
    den = F.col("_sx") * F.col("_sy")
    # n >= min_n > max_lag, so every lag keeps at least one row and appears here.
    return g.select("symbol", "x", "y", "lag", "n", F.when(den > 0, F.col("_c") / den).alias("corr"),
                    (F.lit(1.96) / F.sqrt(F.col("n"))).alias("band"))


def best_lag(ccf: DataFrame) -> DataFrame:
    """Lag of largest absolute correlation per pair (ties to the lowest lag)."""
    ok = ccf.filter(F.col("corr").isNotNull())
    w = Window.partitionBy("symbol", "x", "y").orderBy(F.abs(F.col("corr")).desc(), F.col("lag"))
    return (ok.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("symbol", "x", "y", F.col("lag").alias("best_lag"), "corr",
                    (F.abs(F.col("corr")) > F.col("band")).alias("significant")))


GRANGER_SCHEMA = "symbol string, cause string, effect string, min_p double, best_lag int, significant boolean"


def _ssr(design: np.ndarray, target: np.ndarray) -> float:
    beta, *_ = np.linalg.lstsq(design, target, rcond=None)
    resid = target - design @ beta
    return float(resid @ resid)


def _granger(max_lag: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        cause = pdf["cv"].to_numpy(dtype="float64")
        effect = pdf["ev"].to_numpy(dtype="float64")
        t_rows = len(pdf)
        best = None
        for lag in range(1, max_lag + 1):
            if not t_rows - lag > 2 * lag + 1:
                continue
            y = effect[lag:]
            n = len(y)
            own = np.column_stack([effect[lag - j:t_rows - j] for j in range(1, lag + 1)])
            other = np.column_stack([cause[lag - j:t_rows - j] for j in range(1, lag + 1)])
            ones = np.ones((n, 1))
            ssr_r = _ssr(np.hstack([ones, own]), y)
            ssr_u = _ssr(np.hstack([ones, own, other]), y)
            if ssr_u <= 0:
                p = 0.0 if ssr_r > 0 else 1.0
            else:
                p = chi2_sf(n * (ssr_r - ssr_u) / ssr_u, lag)
            if best is None or p < best[0]:
                best = (p, lag)
        if best is None:
            return pd.DataFrame(columns=["symbol", "cause", "effect", "min_p", "best_lag", "significant"])
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "cause": [pdf["cause"].iloc[0]],
                             "effect": [pdf["effect"].iloc[0]], "min_p": [best[0]],
                             "best_lag": [best[1]], "significant": [best[0] < 0.05]})
    return run


def granger_causality(daily: DataFrame, pairs=LAG_PAIRS, max_lag: int = 7) -> DataFrame:
    """Chi-square Granger test in both directions of each pair, lags 1..max_lag.

    One group per (symbol, cause, effect) holding that pair's daily rows;
    the regressions are small least-squares fits inside the group.
    """
    v = with_daily_variables(daily)
    directed = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs]
    long = (_stack_pairs(v, directed, ["symbol", "day"])
            .filter(F.col("xv").isNotNull() & F.col("yv").isNotNull())
            .select("symbol", "day", F.col("x").alias("cause"), F.col("y").alias("effect"),
                    F.col("xv").alias("cv"), F.col("yv").alias("ev")))
    return long.groupBy("symbol", "cause", "effect").applyInPandas(_granger(max_lag), GRANGER_SCHEMA)


MI_SCHEMA = "symbol string, x string, y string, n bigint, mi double"


# Rows whose neighbours are searched together, and how far around them in order the first guess looks.
NEIGHBOUR_ROWS, FIRST_REACH = 256, 64


def neighbour_distances(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Distance (the larger of both differences) to each point's k-th neighbour; ``x`` ascends.

    The k-th neighbour among points close in order bounds the distance, so
    only points within that bound along ``x`` are compared.
    """
    n, out = len(x), np.empty(len(x))

    def kth(start: int, end: int, low: int, high: int) -> np.ndarray:
        far = np.maximum(np.abs(x[start:end, None] - x[low:high]), np.abs(y[start:end, None] - y[low:high]))
        far[np.arange(end - start), np.arange(start, end) - low] = np.inf
        return np.partition(far, k - 1, axis=1)[:, k - 1]

    for start in range(0, n, NEIGHBOUR_ROWS):
        end = min(start + NEIGHBOUR_ROWS, n)
        bound = kth(start, end, max(0, start - FIRST_REACH - k), min(n, end + FIRST_REACH + k))
        low = np.searchsorted(x, (x[start:end] - bound).min() - 1e-9 * bound.max(), "left")
        high = np.searchsorted(x, (x[start:end] + bound).max() + 1e-9 * bound.max(), "right")
        out[start:end] = kth(start, end, min(low, start), max(high, end))
    return out


def count_closer(values: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """How many other values lie closer to each value than its ``distance``, by binary search in both directions."""
    order = np.argsort(values, kind="stable")
    ascending, own, distance = values[order], np.arange(len(values)), distance[order]
    reach = []
    for step in (-1, 1):
        near, far = own.copy(), np.full(len(own), -1 if step < 0 else len(own))
        while (open_rows := np.abs(far - near) > 1).any():
            middle = np.where(open_rows, (near + far) // 2, near)
            closer = np.abs(ascending[middle] - ascending) < distance
            near, far = np.where(open_rows & closer, middle, near), np.where(open_rows & ~closer, middle, far)
        reach.append(np.abs(near - own))
    out = np.empty(len(values), int)
    out[order] = reach[0] + reach[1]
    return out


def _ksg(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("xv")
        x, y = (pdf[c].to_numpy(dtype="float64") for c in ("xv", "yv"))
        n, mi = len(x), None
        if n > k:
            x, y = ((v - v.mean()) / (v.std() or 1.0) for v in (x, y))
            distance = neighbour_distances(x, y, k)
            near = digamma(count_closer(x, distance) + 1) + digamma(count_closer(y, distance) + 1)
            mi = max(float(digamma(np.array([k]))[0] + digamma(np.array([n]))[0] - near.sum() / n), 0.0)
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "x": [pdf["x"].iloc[0]], "y": [pdf["y"].iloc[0]],
                             "n": [n], "mi": [mi]})
    return run


def mutual_information(daily: DataFrame, variables=MATRIX_VARIABLES, k: int = 3) -> DataFrame:
    """Kraskov nearest-neighbour mutual information for every ordered pair.

    It is the same in both directions, so each unordered pair of variables is
    worked out once, as a group of the symbol's complete days; the diagonal is
    0.  The estimate is deterministic (no jitter).
    """
    v = with_daily_variables(daily)
    complete = v.select("symbol", "day", *[F.col(c).cast("double").alias(c) for c in variables]) \
        .na.drop(subset=list(variables))
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    found = _stack_pairs(complete, pairs, ["symbol", "day"]).groupBy("symbol", "x", "y").applyInPandas(_ksg(k), MI_SCHEMA)
    both = F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    itself = complete.groupBy("symbol").agg(F.count("*").alias("n")).select(
        "symbol", F.explode(F.array(*map(F.lit, variables))).alias("x"), "n")
    return found.withColumn("_p", F.explode(both)).select("symbol", "_p.x", "_p.y", "n", "mi").union(
        itself.select("symbol", "x", F.col("x").alias("y"), "n", F.lit(0.0)))


__all__ = ["correlation_matrix", "volatility_condition", "conditional_regression", "spread_deciles",
           "cross_correlation", "best_lag", "granger_causality", "mutual_information",
           "with_daily_variables"]
