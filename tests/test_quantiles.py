"""Approximate return quantiles stay within their rank-error bound."""

import math
import os

import numpy as np

from marketlake.operators.returns import approx_return_quantiles
from marketlake.plans import jobs


def test_rank_error_bound(spark, data_root):
    bars = jobs.minute_bar_table(spark, os.path.join(data_root, "sf0.01"))
    got = approx_return_quantiles(bars, chunk_rows=100).toPandas()
    pdf = bars.toPandas().sort_values(["symbol", "bar_ts"])
    for sym, g in pdf.groupby("symbol"):
        prev = g.close_price.shift(1)
        r = np.sort(((g.close_price / prev - 1) * 100)[(prev != 0) & prev.notna()].to_numpy())
        rows = got[got.symbol == sym].sort_values("p")
        if len(r) == 0:
            assert rows.empty
            continue
        assert (rows.n == len(r)).all()
        assert rows.value.is_monotonic_increasing
        n = len(r)
        for p, v in zip(rows.p, rows.value):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert r[lo - 1] <= v <= r[hi - 1]
