"""Feature and forecast checks against plain pandas evaluations."""

import os

import numpy as np
import pandas as pd
import pytest

from marketlake.plans import monitoring


def test_next_price(spark):
    minutes = pd.Timestamp("2024-03-04 10:00") + pd.to_timedelta([0, 1, 2, 400, 401], "min")
    bars = pd.DataFrame({"symbol": "A", "bar_ts": minutes, "close_price": [1.0, 2.0, 0.0, 4.0, 5.0]})
    times = {1: "09:00:00", 2: "10:00:00", 3: "10:00:30", 4: "10:01:00", 5: "13:00:00", 6: "16:40:59", 7: "16:41:00"}
    asked = pd.DataFrame({"request_id": times.keys(), "symbol": "A",
                          "received_at": [pd.Timestamp(f"2024-03-04 {t}") for t in times.values()]})
    asked = pd.concat([asked, pd.DataFrame({"request_id": [8], "symbol": ["B"], "received_at": asked.received_at[:1]})])
    got = monitoring.with_next_price(spark.createDataFrame(asked), spark.createDataFrame(bars)).collect()
    assert {r.request_id: r.actual for r in got} == {1: 1.0, 2: 2.0, 3: 2.0, 4: 4.0, 5: 4.0, 6: 5.0, 7: None, 8: None}
