"""Distribution of returns: summary moments, histogram, kernel density, QQ points,
approximate quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.stats import norm_ppf

RETURN_MEASURES = ("daily_return", "log_return")


def long_returns(daily: DataFrame, measures=RETURN_MEASURES) -> DataFrame:
    """``(symbol, measure, day, value)`` for every non-null return measure."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                  for m in measures]))
    return (daily.select("symbol", "day", stacked.alias("_m"))
            .select("symbol", "_m.measure", "day", "_m.value")
            .filter(F.col("value").isNotNull()))


def return_summary(daily: DataFrame) -> DataFrame:
    """Count, mean, sample std, exact quartiles, population skew and excess
    kurtosis, and the Jarque-Bera statistic per symbol and return measure."""
    v = F.col("value")
    s = (long_returns(daily).groupBy("symbol", "measure")
         .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
              F.min(v).alias("min"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
              F.max(v).alias("max"), F.var_pop(v).alias("_m2"),
              F.skewness(v).alias("_skew"), F.kurtosis(v).alias("_kurt")))
    ok = F.col("_m2") > 0
    skew = F.when(ok, F.col("_skew"))
    kurt = F.when(ok, F.col("_kurt"))
    jb = F.col("n") / 6.0 * (skew * skew + kurt * kurt / 4.0)
    return (s.withColumn("skew", skew).withColumn("kurt", kurt).withColumn("jb", jb)
            .withColumn("jb_p", F.exp(-F.col("jb") / 2.0))
            .select("symbol", "measure", "n", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75"), "max", "skew", "kurt", "jb", "jb_p"))


def return_histogram(daily: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max] per symbol and measure; empty bins kept.

    A group whose values are all equal gives one bin holding every value.
    """
    vals = long_returns(daily)
    stats = (vals.groupBy("symbol", "measure")
             .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
             .withColumn("_nb", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1))))
    binned = (vals.join(stats, ["symbol", "measure"])
              .withColumn("bin", F.when(F.col("_w") > 0,
                                        F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")) + 1,
                                                F.col("_nb")))
                          .otherwise(F.lit(1)).cast("int"))
              .groupBy("symbol", "measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("symbol", "measure", "_lo", "_w",
                        F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    return (grid.join(binned, ["symbol", "measure", "bin"], "left")
            .select("symbol", "measure", F.col("bin").cast("int"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def return_density(daily: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on an even grid.

    Each value meets every grid point of its group (values x grid rows,
    aggregated by grid point), so the work spreads over all tasks.
    """
    vals = long_returns(daily)
    stats = (vals.groupBy("symbol", "measure")
             .agg(F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"),
                  F.min("value").alias("_lo"), F.max("value").alias("_hi"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2)))
    points = stats.select("symbol", "measure", "_n", "_h",
                          F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"),
                          "_lo", "_hi")
    points = points.withColumn("x", F.col("_lo") + F.col("j") * (F.col("_hi") - F.col("_lo")) / (grid - 1))
    z = (F.col("x") - F.col("value")) / F.col("_h")
    norm = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    return (points.join(vals.select("symbol", "measure", "value"), ["symbol", "measure"])
            .groupBy("symbol", "measure", "j", "x", "_n", "_h")
            .agg(F.sum(F.exp(-0.5 * z * z)).alias("_k"))
            .select("symbol", "measure", F.col("j").cast("int"), "x", (F.col("_k") / norm).alias("density")))


def qq_points(daily: DataFrame, measure: str = "daily_return", min_n: int = 3) -> DataFrame:
    """Sorted returns against normal quantiles of Filliben's order-statistic medians,
    with the least-squares line and correlation per symbol."""
    vals = daily.select("symbol", F.col(measure).alias("ordered")).filter(F.col("ordered").isNotNull())
    w = Window.partitionBy("symbol").orderBy("ordered")
    whole = Window.partitionBy("symbol")
    ranked = (vals.withColumn("i", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(whole))
              .filter(F.col("_n") >= min_n))
    n, i = F.col("_n"), F.col("i")
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(i == n, last).when(i == 1, 1 - last)
         .otherwise((i - 0.3175) / (n + 0.365)))
    pts = ranked.withColumn("theoretical", norm_ppf(m))
    fit = (pts.groupBy("symbol")
           .agg(F.regr_slope("ordered", "theoretical").alias("slope"),
                F.regr_intercept("ordered", "theoretical").alias("intercept"),
                F.corr("ordered", "theoretical").alias("r")))
    return (pts.join(fit, "symbol")
            .select("symbol", F.col("i").cast("int"), "theoretical", "ordered", "slope", "intercept", "r"))


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_return_quantiles(bars: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000,
                            chunk_rows: int = 50_000) -> DataFrame:
    """Approximate quantiles of bar-to-bar percent returns per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about ``1/accuracy``, so memory per symbol is bounded however long the
    history; the count is exact.  The previous close comes from row chunks
    with a one-row overlap, so no task sorts a whole symbol.
    """
    from marketlake.operators.indicators import with_row_chunks
    chunked = with_row_chunks(bars.select("symbol", "bar_ts", "close_price"), "bar_ts", chunk_rows, 1)
    w = Window.partitionBy("symbol", "_chunk").orderBy("_rn")
    rets = (chunked.withColumn("_prev", F.lag("close_price").over(w))
            .filter(~F.col("_ov"))
            .withColumn("r", F.when(F.col("_prev") != 0,
                                    (F.col("close_price") / F.col("_prev") - 1) * 100))
            .filter(F.col("r").isNotNull()))
    parr = F.array(*[F.lit(float(p)) for p in probs])
    agg = (rets.groupBy("symbol")
           .agg(F.count("r").alias("n"),
                F.percentile_approx("r", parr, accuracy).alias("_v")))
    return (agg.select("symbol", "n", F.posexplode("_v").alias("_i", "value"))
            .withColumn("p", parr[F.col("_i")])
            .select("symbol", "p", "n", "value"))


__all__ = ["return_summary", "return_histogram", "return_density", "qq_points",
           "approx_return_quantiles", "long_returns"]
