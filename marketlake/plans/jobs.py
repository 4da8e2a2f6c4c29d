"""Query jobs over the stored tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet file
per input table (``trade_ticks.parquet``, ``feed_messages.parquet`` ...).
Jobs are lazy: they return a DataFrame and leave the action to the caller,
except where the job's purpose is to store a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.epoch import MICROS_PER_HOUR, MICROS_PER_MINUTE
from marketlake.operators import bars as B
from marketlake.sources import trades as TR
from marketlake.sources.tables import read_table, table_state


# ---------------------------------------------------------------- shared inputs

def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.ticks(read_table(spark, data_dir, "trade_ticks"))


def minute_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.ohlcv_bars(trade_ticks(spark, data_dir), MICROS_PER_MINUTE)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with every calendar day between a symbol's first and last bar, plus returns."""
    return B.with_daily_returns(B.resample_bars(minute_bar_table(spark, data_dir), "day"))


# ---------------------------------------------------------------- bars

def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from distinct trades."""
    return minute_bar_table(spark, data_dir)


def minute_bars_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars with each trade assigned to the nearest whole minute."""
    return B.ohlcv_bars(trade_ticks(spark, data_dir), MICROS_PER_MINUTE, align="nearest")


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol."""
    return B.ohlcv_bars(trade_ticks(spark, data_dir), MICROS_PER_HOUR)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars, empty days filled, with simple and log returns."""
    return daily_series(spark, data_dir)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars labelled by their closing Sunday, empty weeks filled."""
    return B.resample_bars(minute_bar_table(spark, data_dir), "week")


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month bars labelled by the month's last day, empty months filled."""
    return B.resample_bars(minute_bar_table(spark, data_dir), "month")


def stored_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars stored by month (``bar_month``); they are stored once for the trades as they are now."""
    from marketlake.sources.store import open_table, store_table
    name = f"minute_bars_{table_state(spark, data_dir, 'trade_ticks')}"
    stored = open_table(spark, name)
    if stored is None:
        bars = minute_bar_table(spark, data_dir).withColumn("bar_month", F.trunc("bar_ts", "month"))
        stored = store_table(bars.repartitionByRange("bar_month", "symbol"), name, partition_by=["bar_month"])
    return stored


def bar_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute bars of 2022-Q1 (both ends inclusive) with the study columns, time ordered."""
    return B.bar_range(stored_minute_bars(spark, data_dir), "2022-01-01 00:00:00", "2022-03-31 23:59:59",
                       ["open_price", "max_price", "min_price", "close_price",
                        "total_volume", "trade_count"])


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1440 newest minute closes per symbol, newest first."""
    return B.latest_bars(minute_bar_table(spark, data_dir), 1440)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (1% rank error) of one-minute returns per symbol."""
    from marketlake.operators.returns import approx_return_quantiles as run
    return run(minute_bar_table(spark, data_dir))


# ---------------------------------------------------------------- return distribution

def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, quartiles and Jarque-Bera statistic of daily simple and log returns."""
    from marketlake.operators.returns import return_summary as run
    return run(daily_series(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of daily simple and log returns."""
    from marketlake.operators.returns import return_histogram as run
    return run(daily_series(spark, data_dir))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of daily returns on a 200-point grid."""
    from marketlake.operators.returns import return_density as run
    return run(daily_series(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal QQ points of daily returns with the fitted line."""
    from marketlake.operators.returns import qq_points as run
    return run(daily_series(spark, data_dir))


# ---------------------------------------------------------------- daily indicators

def _close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlake.operators.indicators import close_series
    return close_series(daily_series(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day RSI of daily close with simple averages."""
    from marketlake.operators.indicators import with_rsi
    return with_rsi(_close_series(spark, data_dir)).select("symbol", "day", "close_price", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12/26/9) of daily close."""
    from marketlake.operators.trend import with_macd
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price")
    return with_macd(s).select("symbol", "day", "close_price", "macd", "macd_signal", "macd_hist")


def ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted EMAs of daily close for spans 5 to 200."""
    from marketlake.operators.trend import EMA_SPANS, with_adjusted_emas
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price")
    return with_adjusted_emas(s).select("symbol", "day", *[f"ema_{n}" for n in EMA_SPANS])


def kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaufman adaptive moving average of daily close."""
    from marketlake.operators.trend import with_kama
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price")
    return with_kama(s).select("symbol", "day", "close_price", "er", "kama")


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATR, directional indicators and ADX over 14 days."""
    from marketlake.operators.indicators import with_adx
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price", "max_price", "min_price")
    return with_adx(s).select("symbol", "day", "tr", "atr", "plus_di", "minus_di", "dx", "adx")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume and its ratio to the symbol's maximum."""
    from marketlake.operators.indicators import with_obv
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price", "total_volume")
    return with_obv(s).select("symbol", "day", "obv", "obv_to_max")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume over its trailing 5-, 10- and 20-day means."""
    from marketlake.operators.indicators import volume_ratio as vr
    s = _close_series(spark, data_dir).select("symbol", "day", "total_volume")
    return s.select("symbol", "day", *[vr(n).alias(f"volume_ratio_{n}") for n in (5, 10, 20)])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar flags and cyclical encodings of every daily bar."""
    from marketlake.operators.indicators import calendar_flags, cyclical
    d = F.col("day")
    cols = {**calendar_flags(d), **cyclical(d)}
    return daily_series(spark, data_dir).select("symbol", "day", *[v.alias(k) for k, v in cols.items()])


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 7/30/90-day volatility of daily return, annualised with sqrt(365)."""
    from marketlake.operators.indicators import annualized_volatility as av
    d = daily_series(spark, data_dir)
    return d.select("symbol", "day", *[av("daily_return", n).alias(f"volatility_{n}") for n in (7, 30, 90)])


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish / bearish / neutral by the 50- against the 200-day SMA of close."""
    from marketlake.operators import indicators as I
    s = _close_series(spark, data_dir).select("symbol", "day", "close_price")
    s = s.withColumn("sma_50", I.sma("close_price", 50)).withColumn("sma_200", I.sma("close_price", 200))
    return s.select("symbol", "day", "sma_50", "sma_200",
                    I.market_regime(F.col("sma_50"), F.col("sma_200")).alias("regime"))


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days in one market regime."""
    from marketlake.operators.indicators import regime_spans as spans
    return spans(market_regime(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling correlation of daily volume and intraday volatility over 30/90/180 days."""
    from marketlake.operators.indicators import full_corr
    d = daily_series(spark, data_dir)
    x, y = F.col("total_volume"), F.col("volatility_pct")
    return d.select("symbol", "day", *[full_corr(x, y, n).alias(f"corr_{n}") for n in (30, 90, 180)])


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full daily technical feature table (new version)."""
    from marketlake.operators.trend import daily_indicators as run
    from marketlake.sources.store import store_table
    return store_table(run(daily_series(spark, data_dir)), "daily_indicators")


# ---------------------------------------------------------------- seasonality

def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily return per year and month."""
    from marketlake.operators.seasonality import monthly_return_matrix as run
    return run(daily_series(spark, data_dir))


def weekday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of daily return per weekday."""
    from marketlake.operators.seasonality import weekday_returns as run
    return run(daily_series(spark, data_dir))


def month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of daily return per calendar month."""
    from marketlake.operators.seasonality import month_returns as run
    return run(daily_series(spark, data_dir))


def weekday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised volatility of daily return per weekday."""
    from marketlake.operators.seasonality import weekday_volatility as run
    return run(daily_series(spark, data_dir))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean returns and cumulative path within 30 days of market events."""
    from marketlake.operators.seasonality import event_study as run
    return run(daily_series(spark, data_dir), read_table(spark, data_dir, "event_dates"))


def periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power spectrum of daily returns."""
    from marketlake.operators.seasonality import periodogram as run
    return run(daily_series(spark, data_dir))


def dominant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five strongest spectral peaks of daily returns."""
    from marketlake.operators.seasonality import dominant_periods as run
    return run(periodogram(spark, data_dir))


# ---------------------------------------------------------------- dependence

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of ten daily variables on complete days."""
    from marketlake.operators.dependence import correlation_matrix as run
    return run(daily_series(spark, data_dir))


def volatility_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """High / normal / low volatility label per day."""
    from marketlake.operators.dependence import volatility_condition as run
    return run(daily_series(spark, data_dir))


def conditional_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines between daily variables per volatility condition."""
    from marketlake.operators.dependence import conditional_regression as run
    return run(daily_series(spark, data_dir))


def spread_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten quantile bins of relative spread with mean spread and volume."""
    from marketlake.operators.dependence import spread_deciles as run
    return run(daily_series(spark, data_dir))


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged correlations (-30..30 rows) of four daily variable pairs."""
    from marketlake.operators.dependence import cross_correlation as run
    return run(daily_series(spark, data_dir))


def best_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of strongest cross-correlation per pair."""
    from marketlake.operators.dependence import best_lag as run
    return run(cross_correlation(spark, data_dir))


def granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granger causality, both directions, lags 1 to 7."""
    from marketlake.operators.dependence import granger_causality as run
    return run(daily_series(spark, data_dir))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information between ten daily variables."""
    from marketlake.operators.dependence import mutual_information as run
    return run(daily_series(spark, data_dir))


# ---------------------------------------------------------------- volatility

def volatility_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day move size after up days against after down days."""
    from marketlake.operators.volatility import volatility_asymmetry as run
    return run(daily_series(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) parameters and annualised conditional volatility."""
    from marketlake.operators.volatility import garch_volatility as run
    return run(daily_series(spark, data_dir))


def volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three volatility regimes by k-means on conditional volatility and absolute return."""
    from marketlake.operators.volatility import volatility_clusters as run
    return run(daily_series(spark, data_dir))


# ---------------------------------------------------------------- live feed and live bars

def feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlake.sources.feed import parse_feed_messages as parse
    return parse(read_table(spark, data_dir, "feed_messages"))


def parse_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-feed frames parsed into one row per trade."""
    return feed_trades(spark, data_dir)


def latest_trade_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest live trade per symbol, with the first price seen, in place of the record before."""
    from marketlake.operators.live import latest_trade_per_symbol as run
    from marketlake.sources.store import store_table
    return store_table(run(feed_trades(spark, data_dir)), "latest_trades")


def trigger_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live bars closed by the 60-second capture rule."""
    from marketlake.operators.live import trigger_bars as run
    return run(feed_trades(spark, data_dir))


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 50-bar batches of each live capture."""
    from marketlake.operators.live import count_batches as run
    return run(read_table(spark, data_dir, "live_bars"))


def live_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving features of each complete 50-bar live batch."""
    from marketlake.operators.live import live_batch_features as run
    return run(read_table(spark, data_dir, "live_bars"))


# ---------------------------------------------------------------- trade files

def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per raw trade file."""
    from marketlake.operators.quality import trade_quality_report as run
    return run(read_table(spark, data_dir, "trade_ticks"))


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed trade files the ledger does not record as loaded."""
    from marketlake.operators.quality import discover_new_files as run
    return run(read_table(spark, data_dir, "trade_files"), read_table(spark, data_dir, "load_ledger"))


# ---------------------------------------------------------------- features and forecasting

def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with time features, close lags and technical indicators (not stored)."""
    from marketlake.operators.trend import minute_indicators
    return minute_indicators(minute_bar_table(spark, data_dir))


INDICATOR_TABLE, INDICATOR_VIEW = "trades_with_indicators", "trades_with_indicators_view"


def build_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the minute indicator table (new version) and expose it as a view."""
    from marketlake.sources.store import store_table
    return store_table(indicator_rows(spark, data_dir), INDICATOR_TABLE, views=(INDICATOR_VIEW,))


def append_indicators(bars: DataFrame, name: str = INDICATOR_TABLE, root: str | None = None,
                      views: tuple[str, ...] = (INDICATOR_VIEW,)) -> DataFrame:
    """Add the indicators of new minute ``bars`` to the stored indicator table ``name`` and return the added rows.

    Only bars later than a symbol's last stored one are added, so a repeated
    run adds nothing. Windows and averages run on from the last stored bars,
    which lie beside the table: however long the history is, a run reads and
    computes no more than these and the new bars. After the table has been
    built anew they are taken from it once.
    """
    from marketlake.operators.trend import last_bars, minute_indicators, move_last_bars
    from marketlake.session import materialize
    from marketlake.sources.store import open_table, store_table
    spark = bars.sparkSession
    table = open_table(spark, name, root)
    if table is None:
        raise ValueError(f"indicator table {name} has not been built")
    before = open_table(spark, name, root, beside="last-bars")
    if before is None:
        before = materialize(last_bars(table), "last-bars")
    stored = before.groupBy("symbol").agg(F.max("bar_ts").alias("_stored"))
    fresh = bars.join(stored, "symbol", "left").where("_stored is null or bar_ts > _stored").drop("_stored")
    added = materialize(minute_indicators(fresh, before=before, keep_averages=True), "added-indicators")
    rows = added.select(*table.columns)
    if added.take(1):
        store_table(rows, name, root, views=views, append=True, beside={"last-bars": move_last_bars(before, added)})
    return rows


def build_ml_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store model-ready rows (complete, eleven columns z-scored per symbol) and their scaler."""
    from marketlake.operators.forecast import ml_ready
    from marketlake.sources.store import store_table
    ready, scaler = ml_ready(build_indicator_table(spark, data_dir))
    store_table(scaler, "ml_ready_scaler")
    return store_table(ready, "ml_ready_data", views=("ml_ready_data_view",))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlake.operators.forecast import training_rows as label
    from marketlake.session import materialize
    return materialize(label(indicator_rows(spark, data_dir)), "training-rows")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled next-close rows with the chronological train/test split."""
    from marketlake.operators.forecast import FEATURES
    from marketlake.operators.forecast import training_rows as label
    rows = label(indicator_rows(spark, data_dir))
    return rows.select("symbol", "bar_ts", *FEATURES, "target", "split")


def forecast_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the naive last-close forecast per symbol and split."""
    from marketlake.operators.forecast import baseline_metrics
    from marketlake.operators.forecast import training_rows as label
    return baseline_metrics(label(indicator_rows(spark, data_dir)))


def _models_name(spark: SparkSession, data_dir: str) -> str:
    """Stored name of the forecasters that belong to the trades of ``data_dir`` as they are now."""
    return f"forecaster_models_{table_state(spark, data_dir, 'trade_ticks')}"


def train_and_save_models(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Fit, store and reload the per-symbol forecasters (model and scaler rows)."""
    from marketlake.operators.forecast import train_models
    from marketlake.sources.store import store_table
    return store_table(train_models(rows), _models_name(spark, data_dir))


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasters that ``train_forecaster`` last saved for these trades; nothing is trained here."""
    from marketlake.sources.store import open_table
    models = open_table(spark, _models_name(spark, data_dir))
    if models is None:
        raise ValueError("no forecasters have been saved for these trades; run train_forecaster first")
    return models


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol forecaster scores on both splits beside the last-close baseline."""
    from marketlake.operators.forecast import forecaster_scores
    rows = labelled_rows(spark, data_dir)
    return forecaster_scores(rows, train_and_save_models(spark, data_dir, rows))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of each symbol's forecaster, ranked."""
    from marketlake.operators.forecast import feature_importance as run
    return run(saved_models(spark, data_dir))


def forecaster_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten expanding-window folds per symbol, each with its own scaler and model."""
    from marketlake.operators.forecast import cross_validate
    cv = cross_validate(labelled_rows(spark, data_dir), 10)
    return cv.select("symbol", "fold", "train_rows", "valid_rows", "rmse")


def tune_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded trials per symbol scored by five expanding folds."""
    from marketlake.operators.forecast import tune
    return tune(labelled_rows(spark, data_dir))


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests").dropDuplicates(["request_id"])


def predict_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecast requests with the symbol's stored model; stamp one hour after the request time."""
    from marketlake.functions.timefmt import HUMAN_FORMAT, parse_human_time
    from marketlake.operators.forecast import predict
    models = saved_models(spark, data_dir)
    req = forecast_requests(spark, data_dir)
    scored = predict(req, models, ["request_id", "symbol", "human_time"])
    stamp = parse_human_time(F.col("human_time")) + F.expr("INTERVAL 1 HOUR")
    return scored.select("request_id", "symbol", F.col("prediction").alias("predicted_close"),
                         F.date_format(stamp, HUMAN_FORMAT).alias("datetime"))


# ---------------------------------------------------------------- tests and decompositions

def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and Royston p-value of daily returns."""
    from marketlake.operators.timeseries import shapiro_wilk as run
    return run(daily_series(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test on daily close and daily return."""
    from marketlake.operators.timeseries import adf_test as run
    return run(daily_series(spark, data_dir))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL of daily close with a yearly period."""
    from marketlake.operators.timeseries import stl_decompose as run
    return run(daily_series(spark, data_dir))


def wavelet_scalogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morlet wavelet magnitude map of daily returns."""
    from marketlake.operators.timeseries import wavelet_scalogram as run
    return run(daily_series(spark, data_dir))
