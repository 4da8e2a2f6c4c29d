import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.functions.epoch import MICROS_PER_MINUTE
from marketlake.operators import bars as B
from marketlake.plans import jobs
from marketlake.sources import trades as TR
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _ticks(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, id bigint, timestamp bigint, price double, volume double")
    df = df.withColumn("source_file", F.lit("A-trades-2024-01-00.csv"))
    return TR.ticks(df)


def test_epoch_precisions_share_a_bar(spark):
    ms = 1709510442487
    rows = [("A", 1, ms, 1.0, 1.0), ("A", 2, ms * 1000 + 1, 2.0, 1.0),
            ("A", 3, ms * 1_000_000 + 2_999, 3.0, None)]  # 2.999 µs after: floors to +2 µs
    bars = B.ohlcv_bars(_ticks(spark, rows)).collect()
    assert len(bars) == 1
    b = bars[0]
    assert b.trade_count == 3 and b.open_price == 1.0 and b.close_price == 3.0
    assert b.total_volume == 2.0


def test_floor_and_nearest_alignment(spark):
    base = 1_700_000_040_000  # a whole minute in ms
    rows = [("A", 1, base + 29_999, 1.0, 1.0), ("A", 2, base + 30_001, 2.0, 1.0),
            ("A", 3, base + 59_999, 3.0, 1.0)]
    t = _ticks(spark, rows)
    assert B.ohlcv_bars(t).count() == 1
    assert B.ohlcv_bars(t, align="nearest").count() == 2


def test_nearest_halves_go_to_even_minute(spark):
    even = 28_333_334 * 60_000          # minute number 28333334 is even
    rows = [("A", 1, even + 30_000, 1.0, 1.0),            # half way up from an even minute
            ("A", 2, even + 60_000 + 30_000, 2.0, 1.0)]   # half way up from an odd minute
    got = sorted(r.bar_ts for r in B.ohlcv_bars(_ticks(spark, rows), align="nearest").collect())
    assert got[0] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=even)
    assert got[1] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=even + 120_000)


def test_equal_times_tie_break_on_id_and_zero_low(spark):
    t = 1_700_000_040_000
    rows = [("A", 9, t, 5.0, 1.0), ("A", 3, t, 0.0, 1.0), ("A", 7, t, 4.0, 2.0),
            ("A", 3, t, 0.0, 1.0)]  # repeated line counts once
    b = B.ohlcv_bars(_ticks(spark, rows)).collect()[0]
    assert (b.open_price, b.close_price, b.trade_count) == (0.0, 5.0, 3)
    assert b.volatility_pct is None
    assert b.quote_volume == 5.0 + 8.0


def test_merge_equals_single_aggregation(spark, sf):
    t = jobs.trade_ticks(spark, sf)
    left = t.filter(F.pmod(F.col("id"), F.lit(3)) == 0)
    right = t.filter(F.pmod(F.col("id"), F.lit(3)) != 0)
    kb = dict(interval_us=MICROS_PER_MINUTE, keep_bounds=True)
    merged = B.merge_bars(B.ohlcv_bars(left, **kb), B.ohlcv_bars(right, **kb))
    merged2 = B.merge_bars(B.ohlcv_bars(right, **kb), B.ohlcv_bars(left, **kb))
    whole = B.ohlcv_bars(t, **kb)
    key = ["symbol", "bar_ts"]
    assert_frames_match(merged.toPandas(), whole.toPandas(), key)
    assert_frames_match(merged2.toPandas(), whole.toPandas(), key)


def test_resample_fills_gaps_and_labels(spark):
    rows = [("A", dt.datetime(2024, 2, 26, 0, 0), 1.0, 2.0, 0.5, 1.5, 1.0, 1.5, 1, 1.5, 300.0),
            ("A", dt.datetime(2024, 2, 29, 23, 59), 2.0, 2.0, 2.0, 2.0, None, None, 1, 0.0, 0.0),
            ("A", dt.datetime(2024, 3, 3, 23, 59), 3.0, 3.0, 3.0, 3.0, 1.0, 3.0, 1, 0.0, 0.0)]
    bars = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(
        B.BAR_COLUMNS, ["string", "timestamp"] + ["double"] * 6 + ["bigint", "double", "double"])))
    daily = B.with_daily_returns(B.resample_bars(bars, "day")).orderBy("day").toPandas()
    assert len(daily) == 7
    empty = daily[daily.day == dt.date(2024, 2, 27)].iloc[0]
    assert empty.trade_count == 0 and empty.total_volume == 0 and pd.isna(empty.close_price)
    assert pd.isna(daily.iloc[3].total_volume)          # bar with only NULL volumes stays NULL
    weekly = B.resample_bars(bars, "week").orderBy("week_end").toPandas()
    assert list(weekly.week_end) == [dt.date(2024, 3, 3)]
    monthly = B.resample_bars(bars, "month").orderBy("month_end").toPandas()
    assert list(monthly.month_end) == [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
