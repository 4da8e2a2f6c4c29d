"""Minute indicator table against direct pandas evaluations; chunking does not change it."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from marketlake.operators.indicators import with_long_std
from marketlake.operators.trend import minute_indicators, with_ema
from marketlake.plans import jobs
from tests.compare import assert_frames_match

KEY = ["symbol", "bar_ts"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    bars = jobs.minute_bar_table(spark, sf)
    return bars.toPandas().sort_values(KEY).reset_index(drop=True), minute_indicators(bars).toPandas(), bars


def _ema(v, span):
    a = 2 / (span + 1)
    out, e = [], None
    for x in v:
        e = x if e is None else a * x + (1 - a) * e
        out.append(e)
    return np.array(out)


def test_against_definitions(tables):
    bars, got, _ = tables

    def ref(g):
        c = g.close_price
        d = c.diff().fillna(0.0)
        gain = d.clip(lower=0).rolling(70, min_periods=70).mean()
        loss = (-d).clip(lower=0).rolling(70, min_periods=70).mean()
        sma = c.rolling(50, min_periods=50).mean()
        sd = c.rolling(50, min_periods=50).std()
        macd = _ema(c, 60) - _ema(c, 130)
        sig = _ema(macd, 45)
        out = pd.DataFrame({"symbol": g.symbol, "bar_ts": g.bar_ts, "hour": g.bar_ts.dt.hour,
                            "day_of_week": (g.bar_ts.dt.dayofweek + 1) % 7, "month": g.bar_ts.dt.month,
                            "sma_50": sma, "bb_upper": sma + 2 * sd, "bb_lower": sma - 2 * sd,
                            "rsi": np.where(gain + loss > 0, 100 * gain / (gain + loss), np.nan),
                            "ema_50": _ema(c, 50), "macd": macd, "macd_signal": sig, "macd_histogram": macd - sig,
                            "volatility_7h": c.rolling(420, min_periods=420).std(),
                            "close_price_lag_3": c.shift(3)})
        return out
    want = pd.concat([ref(g.reset_index(drop=True)) for _, g in bars.groupby("symbol")], ignore_index=True)
    assert_frames_match(got[list(want.columns)], want, KEY, rtol=1e-8, atol=1e-8)


def test_small_chunks_give_the_same_table(tables):
    _, got, bars = tables
    small = minute_indicators(bars, chunk_rows=200).toPandas()
    assert_frames_match(small, got, KEY, rtol=1e-9, atol=1e-9)


def test_long_deviation_of_almost_flat_prices(spark):
    """Made-up prices: wide moves, then moves of one cent, then none."""
    rng = np.random.default_rng(4)
    price = np.concatenate([60_000 + rng.normal(0, 900, 5000).cumsum(), 60_000 + rng.integers(0, 2, 3000) / 100,
                            np.full(900, 60_000.0)])
    bars = pd.DataFrame({"symbol": "A", "close_price": price,
                         "bar_ts": pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(len(price)), "min")})
    got = minute_indicators(spark.createDataFrame(bars)).toPandas().sort_values("bar_ts")
    for name, n in (("volatility_7h", 420), ("volatility_30h", 1800)):
        want = np.std(np.lib.stride_tricks.sliding_window_view(price, n), axis=1, ddof=1)
        assert np.isnan(got[name][:n - 1]).all()
        assert np.allclose(got[name][n - 1:], want, rtol=1e-6, atol=1e-9)
    assert (got.volatility_7h[-480:] == 0).all()


def test_averages_leave_the_rows_in_place(spark):
    """What enters a month is one row; the bars themselves are not shuffled again to receive it."""
    bars = spark.range(5000).selectExpr("'A' as symbol", "timestamp_seconds(id * 3600) as bar_ts", "1.0 + id % 7 as close_price")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_ema(bars, "close_price", 50, "ema", "bar_ts")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_long_deviations_need_one_sort(spark):
    """A task holds its rows sorted once, however many long windows there are."""
    rows = spark.range(3000).selectExpr("'A' as symbol", "id + 1 as _rn", "if(id = 700, null, 1.0 * (id % 11)) as x")
    out = with_long_std(rows, "x", {"short": 70, "long": 900}, "_rn", ("symbol",))
    assert out._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    got = out.toPandas().sort_values("_rn")
    for name, n in (("short", 70), ("long", 900)):
        want = got.x.astype(float).rolling(n, min_periods=n).std()
        assert np.allclose(got[name].astype(float), want, rtol=1e-9, equal_nan=True)


def test_only_the_bars_are_stored_on_the_way(spark):
    """Rows with all their indicators are never written to be read again."""
    bars = spark.range(20_000).selectExpr("'A' as symbol", "timestamp_seconds(id * 3600) as bar_ts", "rand(3) as close_price")
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.rglob("*.parquet"))
    minute_indicators(bars).write.format("noop").mode("overwrite").save()
    written = {f: f.stat().st_size for f in set(root.rglob("*.parquet")) - before if f.is_file()}
    of_bars = sum(size for f, size in written.items() if f.parent.name.startswith("bars-"))
    assert 0 < sum(written.values()) < 1.2 * of_bars


def test_macd_starts_at_zero_and_stays_there_while_prices_do(spark):
    bars = spark.range(3000).selectExpr("'A' as symbol", "timestamp_seconds(id * 3600) as bar_ts",
                                        "if(id < 2000, 0.1, 0.7) as close_price")
    got = minute_indicators(bars, chunk_rows=700).toPandas().sort_values("bar_ts")
    assert (got[["macd", "macd_signal", "macd_histogram"]][:2000] == 0).all().all() and (got.macd[2000:] > 0).all()
