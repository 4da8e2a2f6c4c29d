"""Edge cases built in the tests: feed frames, live batches, planted signals,
expanding folds, capture rule, GARCH and forecaster persistence."""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlake.operators import dependence as D
from marketlake.operators import forecast as FC
from marketlake.operators import live as LV
from marketlake.operators import seasonality as S
from marketlake.operators import volatility as V


def _live(spark, sizes):
    rows = []
    for cap, n in enumerate(sizes):
        for i in range(n):
            rows.append((cap, "SYM", 1_700_000_000.25 + 60 * i, "x", 1.0, 10.0 + i, 10.0 + i))
    rows.append((0, "SYM", 1_700_000_000.25, "x", 1.0, 10.0, 10.0))   # a repeated bar counts once
    return spark.createDataFrame(rows, "capture_id bigint, symbol string, timestamp double, human_time string, "
                                       "volume_sum double, max_price double, open_price double")


def test_batches_of_fifty(spark):
    b = LV.count_batches(_live(spark, [49, 50, 99, 100])).toPandas()
    assert b.groupby("capture_id").size().to_dict() == {1: 1, 2: 1, 3: 2}
    feats = LV.live_batch_features(_live(spark, [50])).collect()[0]
    opens = np.arange(10.0, 60.0)
    e = opens[0]
    for o in opens[1:]:
        e = 2 / 51 * o + (1 - 2 / 51) * e
    assert math.isclose(feats.ema_50, e, rel_tol=1e-12)
    assert math.isclose(feats.bb_upper, opens.mean() + 2 * opens.std(ddof=1), rel_tol=1e-12)


def test_capture_rule(spark):
    t0 = dt.datetime(2024, 3, 4)
    rows = [("A", t0, 1, 0, 10.0, 1.0), ("A", t0 + dt.timedelta(seconds=30), 2, 0, 12.0, 2.0),
            ("A", t0 + dt.timedelta(seconds=59), 3, 0, 9.0, 1.0), ("A", t0 + dt.timedelta(seconds=60), 4, 0, 8.0, 4.0),
            ("A", t0 + dt.timedelta(seconds=70), 5, 0, 7.0, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, trade_ts timestamp, msg_id bigint, pos int, price double, volume double")
    bars = LV.trigger_bars(df).orderBy("bar_ts").collect()
    # first trade closes a bar alone; the trade 60 s later closes the next, counting itself
    assert [(b.volume_sum, b.max_price, b.open_price) for b in bars] == [(1.0, 10.0, 10.0), (7.0, 12.0, 10.0)]


def _daily_frame(spark, values, name="daily_return", symbol="S"):
    start = dt.date(2020, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, day date, {name} double")


def test_periodogram_finds_planted_period(spark):
    n = 256
    x = np.sin(2 * np.pi * np.arange(n) / 16) + 0.1 * np.sin(2 * np.pi * np.arange(n) / 5.3)
    spec = S.periodogram(_daily_frame(spark, x))
    top = S.dominant_periods(spec).orderBy("rank").collect()
    assert top[0].period == 16.0
    direct = spec.filter(F.col("k") == 16).collect()[0].power
    xs = x - x.mean()
    t = np.arange(n)
    want = 2 * abs(np.sum(xs * np.exp(-2j * np.pi * 16 * t / n))) ** 2 / n
    assert math.isclose(direct, want, rel_tol=1e-9)


def _pair_frame(spark, x, y):
    start = dt.date(2020, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), 10.0, 10.0, 10.0, float(a), 1.0, float(b), 1.0, 1.0, 1)
            for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "symbol string, day date, close_price double, max_price double, "
                                       "min_price double, total_volume double, quote_volume double, "
                                       "volatility_pct double, price_range double, daily_return double, trade_count bigint")


def test_planted_lead_and_causality(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    y = np.concatenate([[0.0, 0.0, 0.0], x[:-3]]) + 0.1 * rng.normal(size=400)
    df = _pair_frame(spark, x, y)   # x = total_volume, y = volatility_pct
    pairs = [("total_volume", "volatility_pct")]
    best = D.best_lag(D.cross_correlation(df, pairs)).collect()[0]
    assert best.best_lag == -3 and best.significant
    g = {(r.cause, r.effect): r for r in D.granger_causality(df, pairs).collect()}
    assert g[("total_volume", "volatility_pct")].significant
    assert g[("total_volume", "volatility_pct")].min_p < 1e-6


def test_expanding_folds(spark):
    rows = spark.range(115).selectExpr("'a' as symbol", "timestamp_seconds(id * 90000) as bar_ts").union(
        spark.range(10).selectExpr("'few'", "timestamp_seconds(id)"))
    segments = FC.with_segments(rows, 10).groupBy("symbol", "segment").agg(
        F.count("*").alias("n"), F.min("bar_ts").alias("first")).orderBy("first").collect()
    assert [(r.symbol, r.segment, r.n) for r in segments] == [("a", i, 10 if i else 15) for i in range(11)]


def test_garch_fit_is_a_maximum():
    rng = np.random.default_rng(7)
    n, omega, alpha, beta = 1500, 1e-5, 0.08, 0.9
    r = np.empty(n)
    s = omega / (1 - alpha - beta)
    for t in range(n):
        r[t] = math.sqrt(s) * rng.normal()
        s = omega + alpha * r[t] ** 2 + beta * s
    fit = V.fit_garch(r)
    assert fit["omega"] > 0 and fit["alpha"] >= 0 and fit["beta"] >= 0 and fit["alpha"] + fit["beta"] < 1
    s1 = float(np.var(r, ddof=1))
    assert math.isclose(fit["loglik"], V.garch_loglik(r, fit["mu"], fit["omega"], fit["alpha"], fit["beta"], s1))
    truth = V.garch_loglik(r, 0.0, omega, alpha, beta, s1)
    assert fit["loglik"] >= truth - 1e-6
    assert 0.8 < fit["alpha"] + fit["beta"] < 1


def test_garch_fit_of_flat_and_wild_series():
    rng = np.random.default_rng(1)
    for r in (np.zeros(300), np.full(300, 0.01), np.where(np.arange(300) == 150, 5.0, 1e-9), rng.standard_cauchy(400)):
        fit = V.fit_garch(r)
        assert fit["alpha"] >= 0 and fit["beta"] >= 0 and fit["alpha"] + fit["beta"] < 1


def test_forecaster_round_trip(spark, scratch_dir):
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(200):
        base = float(100 + np.sin(i / 10) * 5 + rng.normal() * 0.1)
        rows.append(("S", start + dt.timedelta(minutes=i), base + 1, base - 1, base + 0.5, base, base, base,
                     base + 0.2, "train" if i < 160 else "test"))
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, bb_upper double, min_price double, "
                                     "max_price double, ema_50 double, open_price double, close_price double, "
                                     "target double, split string")
    models = FC.train_models(df)
    models.write.parquet(f"{scratch_dir}/models")
    reloaded = spark.read.parquet(f"{scratch_dir}/models")
    keep = ["symbol", "bar_ts"]
    a = FC.predict(df, models, keep).orderBy("bar_ts").toPandas()
    b = FC.predict(df, reloaded, keep).orderBy("bar_ts").toPandas()
    assert np.allclose(a.prediction, b.prediction)
    scores = FC.forecaster_scores(df, reloaded).collect()[0]
    assert scores.n_train == 160 and scores.n_test == 40 and scores.test_r2 > 0.5
    imp = FC.feature_importance(reloaded).toPandas()
    assert math.isclose(imp.importance.sum(), 1.0) and sorted(imp["rank"]) == [1, 2, 3, 4, 5]
    with_null = df.withColumn("ema_50", F.when(F.col("bar_ts") == start, None).otherwise(F.col("ema_50")))
    p = FC.predict(with_null, reloaded, keep).orderBy("bar_ts").toPandas()
    assert pd.isna(p.prediction.iloc[0]) and p.prediction.iloc[1:].notna().all()


def test_qq_points_against_reference(spark, data_root):
    import os
    from statistics import NormalDist

    from marketlake.plans import jobs
    sf = os.path.join(data_root, "sf0.01")
    got = jobs.qq_points(spark, sf).toPandas()
    daily = jobs.daily_bars(spark, sf).toPandas()
    nd = NormalDist()
    for sym, g in daily.dropna(subset=["daily_return"]).groupby("symbol"):
        x = np.sort(g.daily_return.to_numpy())
        n = len(x)
        rows = got[got.symbol == sym].sort_values("i")
        if n < 3:
            assert rows.empty
            continue
        m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        m[-1] = 0.5 ** (1 / n)
        m[0] = 1 - m[-1]
        q = np.array([nd.inv_cdf(p) for p in m])
        assert np.allclose(rows.theoretical, q, rtol=1e-12, atol=1e-12)
        assert np.allclose(rows.ordered, x)
        slope, intercept = np.polyfit(q, x, 1)
        assert math.isclose(rows.slope.iloc[0], slope, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(rows.intercept.iloc[0], intercept, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(rows.r.iloc[0], np.corrcoef(q, x)[0, 1], rel_tol=1e-9)


def test_capture_rule_spreads_one_symbol(spark):
    rng = np.random.default_rng(12)
    times = np.cumsum(rng.choice([0.0, 0.5, 7.0, 59.9, 60.0, 200.0], size=400)) + 1.7e9
    rows = [("S", dt.datetime.fromtimestamp(t, dt.timezone.utc), i, 0, float(rng.integers(1, 99)), 1.0)
            for i, t in enumerate(times)]
    trades = spark.createDataFrame(rows, "symbol string, trade_ts timestamp, msg_id long, pos int, price double, "
                                         "volume double")
    expected, last, volume, high, opened = [], 0.0, 0.0, 0.0, None
    for _, ts, _, _, price, size in rows:
        t = round(ts.timestamp() * 1e6)
        opened = price if opened is None else opened
        volume, high = volume + size, max(high, price)
        if t - last >= 60_000_000:
            expected.append((t, volume, high, opened))
            last, volume, high, opened = t, 0.0, 0.0, price
    got = LV.trigger_bars(trades).select(F.unix_micros("bar_ts"), "volume_sum", "max_price", "open_price").collect()
    assert sorted(tuple(r) for r in got) == expected
    assert LV.with_segments(trades, 60.0).select("segment").distinct().count() > 50


def test_file_names_are_cut_in_time_that_grows_with_the_path(spark):
    from marketlake.sources.trades import base_name
    folder = F.concat(F.repeat(F.lit("a"), 300_000), F.lit("/"))
    paths = spark.range(1).select(base_name(F.concat(folder, F.lit("b.csv"))), base_name(F.lit("c.csv")), base_name(folder))
    began = time.monotonic()
    assert tuple(paths.first()) == ("b.csv", "c.csv", "")
    assert time.monotonic() - began < 10
