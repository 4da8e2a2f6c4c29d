"""Stored state: repeated loads, current versions, saved models and replayed stream batches."""

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import jobs
from marketlake.sources.store import open_table, store_table
from tests.compare import assert_frames_match

LINES = ["1,10.0,1.0,10.0,1609459200000,True,True", "2,11.0,2.0,22.0,1609459260000,False,True",
         "2,11.0,2.0,22.0,1609459260000,False,True", "3,12.0,1.0,12.0,1612137600000,True,True"]


def trade_file(folder, symbol, month, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{symbol}-trades-2021-{month:02d}-01.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_range_query_reads_its_months_only(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.bar_range_query(spark, data_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bar_month" in plan
    months = {path.split("bar_month=")[1][:7] for path in jobs.stored_minute_bars(spark, data_dir).inputFiles()}
    assert len(months) > 20
    direct = jobs.minute_bar_table(spark, data_dir).where("bar_ts >= '2022-01-01' and bar_ts < '2022-04-01'")
    assert_frames_match(got.toPandas(), direct.select(*got.columns).toPandas(), ["symbol", "bar_ts"])


def test_tables_are_opened_by_name(spark, scratch_dir):
    assert open_table(spark, "numbers", scratch_dir) is None
    for size in (3, 2):
        store_table(spark.range(size), "numbers", scratch_dir)
    assert open_table(spark.newSession(), "numbers", scratch_dir).count() == 2


def test_trades_are_shuffled_once_before_the_bars(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = jobs.trade_ticks(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.fixture(scope="module")
def models(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    return data_dir, jobs.train_forecaster(spark, data_dir).toPandas()


def test_forecaster_comes_close_to_the_last_close(spark, models):
    data_dir, scores = models
    baseline = jobs.forecast_baseline_metrics(spark, data_dir).where(F.col("split") == "test").toPandas()
    both = scores.merge(baseline[["symbol", "r2"]], on="symbol")
    enough = both[both.n_train >= 300]
    assert len(enough) >= 3
    assert (enough.test_r2 >= enough.r2 - 0.03).all(), enough[["symbol", "n_train", "test_r2", "r2"]]


def test_saved_models_are_used_again(spark, models, monkeypatch):
    data_dir, scores = models
    monkeypatch.setattr(jobs, "train_and_save_models", lambda *_: pytest.fail("models were trained again"))
    importance = jobs.feature_importance(spark, data_dir)
    assert {r.symbol for r in importance.collect()} == set(scores.symbol)
    assert jobs.predict_close(spark, data_dir).where("predicted_close is not null").count() > 0
