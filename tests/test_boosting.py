"""Trees fitted from sums over cells, against the rows behind them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.operators import boosting
from marketlake.operators import forecast as FC

ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up prices: the target steps up where two features are high, which no line can follow."""
    rng = np.random.default_rng(2)
    level = 500 + rng.normal(0, 1, ROWS).cumsum()
    data = pd.DataFrame({name: level + rng.normal(0, 5, ROWS) for name in FC.FEATURES})
    data["target"] = level + 20 * ((data.min_price > data.min_price.median()) & (data.ema_50 > data.ema_50.median()))
    data["symbol"], data["split"], data["close_price"] = "A", "train", level
    data["bar_ts"] = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(ROWS), "min")
    constant = data.head(40).assign(symbol="FLAT", target=7.0, **dict.fromkeys(FC.FEATURES, 7.0))
    return spark.createDataFrame(pd.concat([data, constant, data.head(5).assign(symbol="FEW")])).repartition(5)


def test_sums_give_the_errors_of_the_rows(spark, rows):
    data = rows.where("symbol = 'A'")
    frame = boosting.sum_cells(data, FC.FEATURES, "target", ["symbol"], "bar_ts").toPandas()
    cells = boosting.Cells(frame)
    assert cells.n.sum() == ROWS
    trained = np.ones(len(frame), bool)
    init, slopes, trees, added = boosting.fit_cells(cells, trained, **FC.DEFAULT_PARAMS)
    from_cells = boosting.squared_error(cells.n, *cells.left_over(slopes), init + added).sum() / ROWS
    mean, scale, model = boosting.scaled_model(cells, trained, FC.DEFAULT_PARAMS)
    table = data.toPandas()
    error = table.target - model.predict((table[FC.FEATURES].to_numpy() - mean) / scale)
    assert from_cells == pytest.approx((error ** 2).mean(), rel=1e-6)
    assert np.allclose(mean, table[FC.FEATURES].mean()) and np.allclose(scale, table[FC.FEATURES].std(ddof=0))
    linear = np.linalg.lstsq(np.c_[table[FC.FEATURES], np.ones(ROWS)], table.target, rcond=None)[1][0] / ROWS
    assert from_cells < 0.6 * linear and len(trees) > 20


def test_trees_grow_on_bins_however_many_slices_and_segments_there_are(spark, rows, monkeypatch):
    cut = rows.where("symbol = 'A'").withColumn("segment", F.minute("bar_ts") % 10)
    frame = boosting.sum_cells(cut, FC.FEATURES, "target", ["symbol", "segment"], "bar_ts").toPandas()
    different, grow, sizes = len(frame.filter(like="_bin").drop_duplicates()), boosting._grow, []
    monkeypatch.setattr(boosting, "_grow", lambda bins, *rest: sizes.append(len(bins)) or grow(bins, *rest))
    added = boosting.fit_cells(boosting.Cells(frame), np.ones(len(frame), bool), **FC.DEFAULT_PARAMS)[3]
    assert set(sizes) == {different} and different < len(frame) == len(added)


def test_models_are_scored_alike_wherever_they_meet_the_rows(spark, rows):
    models = FC.train_models(rows).cache()
    assert {r.symbol for r in models.select("symbol").distinct().collect()} == {"A", "FLAT"}
    data = rows.withColumn("ema_50", F.when(F.minute("bar_ts") != 7, F.col("ema_50")))
    handed, met = (FC.predict(data, models, ["symbol", "bar_ts"], copied).orderBy("symbol", "bar_ts").toPandas()
                   for copied in (FC.COPIED_NODES, 0))
    pd.testing.assert_frame_equal(handed, met)
    assert handed.prediction.isna().sum() == 5 + ROWS // 60 + 1
    assert np.allclose(handed.prediction[handed.symbol == "FLAT"].dropna(), 7)


def test_folds_and_trials_are_fits_of_their_own(spark, rows):
    trials = {0: dict(FC.DEFAULT_PARAMS), 3: {**FC.DEFAULT_PARAMS, "n_trees": 1}}
    got = FC.cross_validate(rows, 3, trials).toPandas().set_index(["symbol", "trial", "fold"]).sort_index()
    assert len(got) == 2 * 2 * 3 + 2 * 3
    assert got.loc[("A", 0)].train_rows.tolist() == [1500, 3000, 4500] and (got.loc[("A", 0)].valid_rows == 1500).all()
    assert got.loc[("A", 0)].rmse.mean() < got.loc[("A", 3)].rmse.mean()
