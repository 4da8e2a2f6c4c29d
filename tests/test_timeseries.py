"""Planted-signal properties of the normality, unit-root, STL, wavelet and cluster jobs."""

import datetime as dt

import numpy as np

from marketlake.operators import timeseries as TS
from marketlake.operators import volatility as V


def _frame(spark, cols: dict, symbol="S"):
    start = dt.date(2019, 1, 1)
    n = len(next(iter(cols.values())))
    names = list(cols)
    rows = [(symbol, start + dt.timedelta(days=i), *[float(cols[c][i]) for c in names]) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, day date, " + ", ".join(f"{c} double" for c in names))


def test_shapiro_wilk_separates_normal_from_skewed(spark):
    rng = np.random.default_rng(0)
    normal = _frame(spark, {"daily_return": rng.normal(size=400)}, "N")
    skewed = _frame(spark, {"daily_return": rng.exponential(size=400)}, "E")
    got = {r.symbol: r for r in TS.shapiro_wilk(normal.unionByName(skewed)).collect()}
    assert got["N"].w_statistic > 0.99 and got["N"].p_value > 0.01
    assert got["E"].w_statistic < 0.95 and got["E"].p_value < 1e-6


def test_adf_tells_random_walk_from_noise(spark):
    rng = np.random.default_rng(1)
    walk = np.cumsum(rng.normal(size=600)) + 100
    noise = rng.normal(size=600)
    df = _frame(spark, {"close_price": walk, "daily_return": noise})
    got = {r.series: r for r in TS.adf_test(df).collect()}
    assert got["close_price"].p_value > 0.05 and not got["close_price"].stationary_5pct
    assert got["daily_return"].p_value < 0.01 and got["daily_return"].stationary_5pct


def test_stl_recovers_planted_components():
    n, period = 3 * 365, 365
    t = np.arange(n)
    season = 5 * np.sin(2 * np.pi * t / period)
    trend = 0.01 * t + 50
    y = trend + season + np.random.default_rng(2).normal(scale=0.1, size=n)
    tr, se, re = TS.stl(y, period)
    assert np.allclose(tr + se + re, y)
    core = slice(period // 2, n - period // 2)
    assert np.corrcoef(se[core], season[core])[0, 1] > 0.95
    assert np.abs(re[core]).mean() < 1.0
    five, more = TS.stl(y, period, inner=5), TS.stl(y, period, inner=10)
    assert np.array_equal(five[0], tr)
    assert np.abs(five[0] - more[0]).max() < 0.05  # five passes have settled


def test_wavelet_peaks_at_matching_scale(spark):
    n = 256
    x = np.sin(2 * np.pi * np.arange(n) / 20)
    got = TS.wavelet_scalogram(_frame(spark, {"daily_return": x})).toPandas()
    assert got.scale.max() == 127
    mean_mag = got.groupby("scale").magnitude.mean()
    best = int(mean_mag.idxmax())
    # cos(5 t / s) resonates with a period-20 wave near s = 5 * 20 / (2 pi)
    assert abs(best - 5 * 20 / (2 * np.pi)) <= 3


def test_clusters_are_ordered_by_volatility(spark):
    rng = np.random.default_rng(3)
    r = np.concatenate([rng.normal(scale=0.5, size=300), rng.normal(scale=4.0, size=100),
                        rng.normal(scale=0.5, size=300)])
    got = V.volatility_clusters(_frame(spark, {"daily_return": r})).toPandas()
    assert set(got.regime) <= {"low", "medium", "high"} and len(got) == len(r)
    means = got.groupby("cluster").conditional_vol.mean()
    assert list(means.index) == sorted(means.index) and means.is_monotonic_increasing


def test_shapiro_wilk_takes_long_series(spark):
    frame = _frame(spark, {"daily_return": np.random.default_rng(5).normal(size=6000)})
    row = TS.shapiro_wilk(frame).first()
    assert row.n == 6000 and row.w_statistic > 0.999


def test_wavelet_keeps_a_spike_on_its_day(spark):
    for n in (255, 256):
        spike = np.zeros(n)
        spike[100] = 1.0
        got = TS.wavelet_scalogram(_frame(spark, {"daily_return": spike})).toPandas()
        peaks = got.loc[got.groupby("scale").magnitude.idxmax()]
        assert len(peaks) == n // 2 - 1
        assert set(peaks.day) == {dt.date(2019, 1, 1) + dt.timedelta(days=100)}


def test_garch_runs_on_every_symbol(spark, data_root):
    from marketlake.plans import jobs

    fits = jobs.garch_volatility(spark, f"{data_root}/sf0.1").select("symbol").distinct().collect()
    assert "CAGZUSD" in {r.symbol for r in fits}


def test_neighbour_search_equals_comparing_all_points():
    from marketlake.operators.dependence import count_closer, neighbour_distances

    rng = np.random.default_rng(8)
    for n in (4, 50, 1500):
        for x, y in ((rng.normal(size=n), rng.normal(size=n)), (rng.integers(0, 9, n) / 7, rng.normal(size=n) ** 3)):
            x = np.sort(x)
            far = np.maximum(np.abs(x[:, None] - x), np.abs(y[:, None] - y))
            np.fill_diagonal(far, np.inf)
            distance = neighbour_distances(x, y, 3)
            assert np.array_equal(distance, np.sort(far, axis=1)[:, 2])
            for values in (x, y):
                closer = (np.abs(values[:, None] - values) < distance[:, None]).sum(axis=1) - (distance > 0)
                assert np.array_equal(count_closer(values, distance), closer)


def test_mutual_information_of_related_variables(spark, data_root):
    import os

    from marketlake.plans import jobs

    got = jobs.mutual_information(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert (got.groupby("symbol").size() == 100).all()
    table = got.set_index(["symbol", "x", "y"]).mi
    assert all(table[s, a, b] == table[s, b, a] or np.isnan(table[s, a, b]) for s, a, b in table.index[:300])
    assert (got.mi[got.x == got.y] == 0).all()
