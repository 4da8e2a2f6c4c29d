"""Indicators appended to the stored table run on as if all bars had been there from the start."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.operators.trend import minute_indicators
from marketlake.plans import jobs
from marketlake.sources.store import open_table, store_table
from tests.compare import assert_frames_match

KEY, LONG, SHORT, LATE = ["symbol", "bar_ts"], 4000, 90, 12


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up minute bars: a long history, a short one and a symbol that only starts near the end."""
    rng, parts = np.random.default_rng(1), []
    for symbol, count in (("LONG", LONG), ("SHORT", SHORT), ("LATE", LATE)):
        minutes = LONG - count + np.sort(rng.choice(count * 3, count, replace=False)) - count * 2
        parts.append(pd.DataFrame({"symbol": symbol, "bar_ts": pd.Timestamp("2024-01-31") + pd.to_timedelta(minutes, "min"),
                                   "close_price": 100 + rng.normal(0, 1, count).cumsum(), "trade_count": 1}))
    return spark.createDataFrame(pd.concat(parts)).repartition(4)


@pytest.mark.parametrize("cuts", [(0,), (0, 1, 2, 45), (60, 61, 62, 63)])
def test_any_split_gives_the_same_rows(spark, bars, scratch_dir, cuts):
    whole = minute_indicators(bars).toPandas()
    times = np.sort(whole.bar_ts[whole.symbol == "LONG"])[-80:]
    bounds = [pd.Timestamp("2020-01-01"), *(pd.Timestamp(times[cut]) for cut in cuts), pd.Timestamp("2030-01-01")]
    name, added = "indicators", []
    store_table(minute_indicators(bars.where(F.col("bar_ts") < bounds[1])), name, scratch_dir)
    history = open_table(spark, name, scratch_dir).toPandas()
    for low, high in zip(bounds[1:], bounds[2:]):
        # Bars that are stored already come again and are left alone.
        again = bars.where((F.col("bar_ts") < high) & (F.col("bar_ts") >= low - pd.Timedelta("1h")))
        added.append(jobs.append_indicators(again, name, scratch_dir, views=()).toPandas())
        assert (added[-1].bar_ts >= low).all()
    stored = open_table(spark, name, scratch_dir).toPandas()
    assert_frames_match(stored, whole, KEY, rtol=1e-9, atol=1e-9)
    assert len(history) + sum(map(len, added)) == len(stored)
    kept = stored.merge(history[KEY], on=KEY)
    assert_frames_match(kept, history, KEY, rtol=0, atol=0)


def test_repeated_run_adds_nothing(spark, bars, scratch_dir):
    with pytest.raises(ValueError):
        jobs.append_indicators(bars, "none", scratch_dir)
    store_table(minute_indicators(bars.where("symbol = 'SHORT'")), "indicators", scratch_dir)
    assert jobs.append_indicators(bars, "indicators", scratch_dir, views=()).count() == LONG + LATE
    assert jobs.append_indicators(bars, "indicators", scratch_dir, views=()).count() == 0
    assert open_table(spark, "indicators", scratch_dir).count() == LONG + SHORT + LATE
