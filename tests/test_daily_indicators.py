"""Daily indicators against direct pandas evaluations of their definitions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from marketlake.plans import jobs
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def daily(spark, sf):
    return jobs.daily_bars(spark, sf).toPandas().sort_values(["symbol", "day"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def series(daily):
    return daily[daily.close_price.notna()].reset_index(drop=True)


def _per_symbol(df, fn):
    return pd.concat([fn(g.reset_index(drop=True)) for _, g in df.groupby("symbol", sort=True)],
                     ignore_index=True)


def _full_mean(s, n):
    return s.rolling(n, min_periods=n).mean()


def test_daily_returns(daily):
    def ref(g):
        prev = g.close_price.shift(1)
        ok = (g.close_price > 0) & (prev > 0)
        return pd.DataFrame({"r": np.where(ok, (g.close_price / prev - 1) * 100, np.nan)})
    want = _per_symbol(daily, ref)["r"].to_numpy()
    got = daily.daily_return.to_numpy(dtype="float64")
    assert np.allclose(got, want, equal_nan=True, rtol=1e-12)


def test_rsi(spark, sf, series):
    def ref(g):
        d = g.close_price.diff().fillna(0.0)
        gain = _full_mean(d.clip(lower=0), 14)
        loss = _full_mean((-d).clip(lower=0), 14)
        rsi = np.where(gain + loss > 0, 100 * gain / (gain + loss), np.nan)
        return pd.DataFrame({"symbol": g.symbol, "day": g.day, "close_price": g.close_price, "rsi": rsi})
    assert_frames_match(jobs.rsi(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"])


def _ema(values, span):
    a = 2 / (span + 1)
    out, e = [], None
    for v in values:
        e = v if e is None else a * v + (1 - a) * e
        out.append(e)
    return np.array(out)


def test_macd(spark, sf, series):
    def ref(g):
        m = _ema(g.close_price, 12) - _ema(g.close_price, 26)
        s = _ema(m, 9)
        return pd.DataFrame({"symbol": g.symbol, "day": g.day, "close_price": g.close_price,
                             "macd": m, "macd_signal": s, "macd_hist": m - s})
    assert_frames_match(jobs.macd(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"], rtol=1e-9)


def test_ema_adjusted(spark, sf, series):
    def ref(g):
        out = {"symbol": g.symbol, "day": g.day}
        for s in (5, 10, 20, 50, 100, 200):
            out[f"ema_{s}"] = g.close_price.ewm(span=s, adjust=True).mean()
        return pd.DataFrame(out)
    assert_frames_match(jobs.ema_adjusted(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"],
                        rtol=1e-9)


def test_kama(spark, sf, series):
    def ref(g):
        c = g.close_price.to_numpy()
        n = len(c)
        er = np.full(n, np.nan)
        k = np.empty(n)
        for t in range(n):
            if t < 10:
                k[t] = c[t]
                continue
            noise = np.abs(np.diff(c[t - 10:t + 1])).sum()
            er[t] = 0.0 if noise == 0 else abs(c[t] - c[t - 10]) / noise
            sc = (er[t] * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            k[t] = k[t - 1] + sc * (c[t] - k[t - 1])
        return pd.DataFrame({"symbol": g.symbol, "day": g.day, "close_price": c, "er": er, "kama": k})
    assert_frames_match(jobs.kama(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"], rtol=1e-9)


def test_adx(spark, sf, series):
    def ref(g):
        h, lo, c = g.max_price, g.min_price, g.close_price
        pc = c.shift(1)
        tr = pd.concat([h - lo, (h - pc).abs(), (lo - pc).abs()], axis=1).max(axis=1)
        tr.iloc[0] = h.iloc[0] - lo.iloc[0]
        atr = _full_mean(tr, 14)
        pdm = (h - h.shift(1)).clip(lower=0)
        mdm = (lo.shift(1) - lo).clip(lower=0)
        pdi = 100 * _full_mean(pdm, 14) / atr.where(atr != 0)
        mdi = 100 * _full_mean(mdm, 14) / atr.where(atr != 0)
        s = pdi + mdi
        dx = 100 * (pdi - mdi).abs() / s.where(s != 0)
        return pd.DataFrame({"symbol": g.symbol, "day": g.day, "tr": tr, "atr": atr, "plus_di": pdi,
                             "minus_di": mdi, "dx": dx, "adx": _full_mean(dx, 14)})
    assert_frames_match(jobs.adx(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"], rtol=1e-9)


def test_obv_and_volume_ratio(spark, sf, series):
    def ref(g):
        step = g.total_volume * np.sign(g.close_price.diff())
        obv = step.fillna(0).cumsum()
        obv.iloc[0] = np.nan
        mx = obv.max()
        out = {"symbol": g.symbol, "day": g.day, "obv": obv,
               "obv_to_max": obv / mx if mx not in (0, np.nan) and not math.isnan(mx) else np.nan}
        return pd.DataFrame(out)
    assert_frames_match(jobs.obv(spark, sf).toPandas(), _per_symbol(series, ref), ["symbol", "day"], rtol=1e-9)

    def ref_vr(g):
        out = {"symbol": g.symbol, "day": g.day}
        for n in (5, 10, 20):
            m = _full_mean(g.total_volume, n)
            out[f"volume_ratio_{n}"] = g.total_volume / m.where(m != 0)
        return pd.DataFrame(out)
    assert_frames_match(jobs.volume_ratio(spark, sf).toPandas(), _per_symbol(series, ref_vr), ["symbol", "day"])


def test_rolling_volatility_and_correlation(spark, sf, daily):
    def ref(g):
        out = {"symbol": g.symbol, "day": g.day}
        for n in (7, 30, 90):
            out[f"volatility_{n}"] = g.daily_return.rolling(n, min_periods=n).std() * math.sqrt(365)
        return pd.DataFrame(out)
    assert_frames_match(jobs.annualized_volatility(spark, sf).toPandas(), _per_symbol(daily, ref),
                        ["symbol", "day"], rtol=1e-6)


def test_daily_indicators_equal_single_queries(spark, sf):
    full = jobs.daily_indicators(spark, sf).toPandas()
    key = ["symbol", "day"]
    for single, cols in [(jobs.rsi, ["rsi"]), (jobs.macd, ["macd", "macd_signal", "macd_hist"]),
                         (jobs.kama, ["kama"]), (jobs.adx, ["adx", "plus_di", "minus_di"])]:
        part = single(spark, sf).toPandas()[key + cols]
        assert_frames_match(full[key + cols], part, key, rtol=1e-9)


def test_flat_and_rising_series(spark):
    import datetime as dt
    from marketlake.operators.indicators import with_rsi
    from marketlake.operators.trend import with_kama
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = [("FLAT", d, 5.0) for d in days] + [("UP", d, float(i + 1)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "symbol string, day date, close_price double")
    got = with_kama(with_rsi(df)).toPandas()
    flat, up = got[got.symbol == "FLAT"], got[got.symbol == "UP"].sort_values("day")
    assert flat.rsi.isna().all() and (flat.kama == 5.0).all()
    assert (up.rsi.dropna() == 100).all() and up.rsi.notna().sum() == 30 - 13
