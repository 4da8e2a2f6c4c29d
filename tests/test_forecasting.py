"""Labelled rows, split and baseline scores at the scale where symbols pass the warm-up."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from marketlake.operators.forecast import FEATURES, baseline_metrics, training_rows
from marketlake.plans import jobs
from marketlake.session import materialize
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    ind = materialize(jobs.indicator_rows(spark, os.path.join(data_root, "sf0.1")), "test-indicators")
    return ind, materialize(training_rows(ind), "test-training-rows")


def _reference(ind_pdf):
    parts = []
    for _, g in ind_pdf.dropna().sort_values(["symbol", "bar_ts"]).groupby("symbol"):
        g = g.copy()
        g["target"] = g.close_price.shift(-1)
        g = g.dropna(subset=["target"])
        n, k = len(g), -(-len(g) // 5)   # exact ceil(0.2 n)
        g["split"] = ["train"] * (n - k) + ["test"] * k
        parts.append(g[["symbol", "bar_ts", "close_price", *FEATURES, "target", "split"]])
    return pd.concat(parts, ignore_index=True)


def test_training_rows_and_baseline(labelled):
    ind, rows = labelled
    want = _reference(ind.toPandas())
    got = rows.toPandas()
    assert len(got) > 0
    assert_frames_match(got, want, ["symbol", "bar_ts"])
    metrics = baseline_metrics(rows).toPandas()
    for (sym, split), g in want.groupby(["symbol", "split"]):
        m = metrics[(metrics.symbol == sym) & (metrics.split == split)].iloc[0]
        err = g.target - g.close_price
        assert m.n == len(g)
        assert math.isclose(m.rmse, math.sqrt(np.mean(err ** 2)), rel_tol=1e-9)
        assert math.isclose(m.mae, np.mean(np.abs(err)), rel_tol=1e-9)
        sst = np.sum((g.target - g.target.mean()) ** 2)
        assert (pd.isna(m.r2) and sst == 0) or math.isclose(m.r2, 1 - np.sum(err ** 2) / sst, rel_tol=1e-9)
