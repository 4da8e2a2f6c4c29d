"""Combined studies: several analyses of one daily series in one run.

The daily series is computed once and written to the checkpoint folder;
every part reads that copy.  Results are stacked in one long table
``(symbol, section, label, metric, value)``: ``label`` names the row of the
part (bin, lag, pair, ...) and ``metric`` the measured quantity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dependence as D
from marketlake.operators import indicators as I
from marketlake.operators import returns as R
from marketlake.operators import seasonality as S
from marketlake.operators import timeseries as TS
from marketlake.operators import volatility as V
from marketlake.plans.jobs import daily_series
from marketlake.session import materialize
from marketlake.sources.tables import read_table

STUDY_COLUMNS = ["symbol", "section", "label", "metric", "value"]


def to_long(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
    """Stack ``metrics`` of ``df`` into (symbol, section, label, metric, value) rows."""
    label = F.concat_ws("|", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys]) if keys \
        else F.lit("")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return (df.select("symbol", F.lit(section).alias("section"), label.alias("label"), F.explode(cells).alias("_c"))
            .select(*STUDY_COLUMNS[:3], "_c.metric", "_c.value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(daily_series(spark, data_dir), "study-daily")


def distribution_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary, histogram, density, QQ line, normality tests, rolling
    volatility, regimes and unit-root tests."""
    d = _daily(spark, data_dir)
    vol = d.select("symbol", "day", *[I.annualized_volatility("daily_return", n).alias(f"volatility_{n}")
                                      for n in (7, 30, 90)])
    close = I.close_series(d).select("symbol", "day", "close_price")
    regimes = close.select("symbol", "day", I.sma("close_price", 50).alias("sma_50"),
                           I.sma("close_price", 200).alias("sma_200"))
    regimes = regimes.withColumn("regime", I.market_regime(F.col("sma_50"), F.col("sma_200")))
    spans = I.regime_spans(regimes)
    qq = R.qq_points(d).groupBy("symbol").agg(F.first("slope").alias("slope"),
                                             F.first("intercept").alias("intercept"), F.first("r").alias("r"))
    parts = [
        to_long(R.return_summary(d), "summary", ["measure"],
                ["n", "mean", "std", "min", "q25", "median", "q75", "max", "skew", "kurt", "jb", "jb_p"]),
        to_long(R.return_histogram(d), "histogram", ["measure", "bin"], ["lower", "upper", "count"]),
        to_long(R.return_density(d), "density", ["measure", "j"], ["x", "density"]),
        to_long(qq, "qq_line", [], ["slope", "intercept", "r"]),
        to_long(TS.shapiro_wilk(d), "shapiro_wilk", ["measure"], ["n", "w_statistic", "p_value"]),
        to_long(vol, "rolling_volatility", ["day"], ["volatility_7", "volatility_30", "volatility_90"]),
        to_long(spans, "regime_spans", ["span_no", "regime", "start_day", "end_day"], ["rows"]),
        to_long(TS.adf_test(d), "adf", ["series"], ["adf_stat", "p_value", "used_lag", "nobs"]),
    ]
    return _union(parts)


def seasonality_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposition, spectrum, peaks, month and weekday effects, event windows and wavelet map."""
    d = _daily(spark, data_dir)
    events = read_table(spark, data_dir, "event_dates")
    spec = S.periodogram(d)
    parts = [
        to_long(TS.stl_decompose(d), "stl", ["day"], ["trend", "seasonal", "resid"]),
        to_long(spec, "periodogram", ["k"], ["frequency", "period", "power"]),
        to_long(S.dominant_periods(spec), "dominant_periods", ["rank"], ["k", "period", "power"]),
        to_long(S.monthly_return_matrix(d), "monthly_returns", ["year", "month"], ["mean_return", "days"]),
        to_long(S.month_returns(d), "month_effect", ["month"], ["n", "mean_return", "std_return"]),
        to_long(S.weekday_returns(d), "weekday_effect", ["weekday"], ["n", "mean_return", "std_return"]),
        to_long(S.weekday_volatility(d), "weekday_volatility", ["weekday"], ["volatility"]),
        to_long(S.event_study(d, events), "event_study", ["offset"], ["events", "mean_return", "cumulative"]),
        to_long(TS.wavelet_scalogram(d), "wavelet", ["scale", "day"], ["magnitude"]),
    ]
    return _union(parts)


def dependence_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations, lagged correlations, causality, mutual information,
    conditional regressions, spread bins and rolling correlation."""
    d = _daily(spark, data_dir)
    ccf = D.cross_correlation(d)
    x, y = F.col("total_volume"), F.col("volatility_pct")
    rolling = d.select("symbol", "day", *[I.full_corr(x, y, n).alias(f"corr_{n}") for n in (30, 90, 180)])
    parts = [
        to_long(D.correlation_matrix(d), "correlation", ["x", "y"], ["n", "corr"]),
        to_long(ccf, "cross_correlation", ["x", "y", "lag"], ["n", "corr", "band"]),
        to_long(D.best_lag(ccf).withColumn("significant", F.col("significant").cast("int")), "best_lag",
                ["x", "y"], ["best_lag", "corr", "significant"]),
        to_long(D.granger_causality(d).withColumn("significant", F.col("significant").cast("int")),
                "granger", ["cause", "effect"], ["min_p", "best_lag", "significant"]),
        to_long(D.mutual_information(d), "mutual_information", ["x", "y"], ["n", "mi"]),
        to_long(D.conditional_regression(d), "conditional_regression", ["condition", "x", "y"],
                ["n", "slope", "intercept"]),
        to_long(D.spread_deciles(d), "spread_deciles", ["bin"], ["days", "mean_spread_pct", "mean_volume"]),
        to_long(rolling, "rolling_correlation", ["day"], ["corr_30", "corr_90", "corr_180"]),
    ]
    return _union(parts)


def volatility_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH fit, asymmetry after up and down days, and volatility clusters."""
    d = _daily(spark, data_dir)
    clusters = V.volatility_clusters(d)
    centres = clusters.groupBy("symbol", "cluster", "regime").agg(
        F.count(F.lit(1)).alias("days"), F.avg("conditional_vol").alias("mean_conditional_vol"),
        F.avg("abs_return").alias("mean_abs_return"))
    parts = [
        to_long(V.garch_volatility(d), "garch", [], ["n", "mu", "omega", "alpha", "beta", "loglik", "last_vol"]),
        to_long(V.volatility_asymmetry(d), "asymmetry", [], ["after_up", "after_down", "up_days", "down_days"]),
        to_long(centres, "clusters", ["cluster", "regime"], ["days", "mean_conditional_vol", "mean_abs_return"]),
    ]
    return _union(parts)
