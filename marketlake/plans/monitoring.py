"""Checks of the forecaster in service: its inputs against those it was trained on, its answers against later prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.forecast import FEATURES
from marketlake.operators.indicators import with_row_numbers
from marketlake.operators.live import BATCH_SIZE, batch_features
from marketlake.plans import jobs, markets

# Features that the live service works out in another way than the training table does.
SERVED_FEATURES = ("bb_upper", "ema_50", "min_price")


def compare_features(table: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Difference in percent between served and trained features, per symbol and feature of an indicator ``table``.

    The service sees a symbol's bars in batches of ``size`` and works from
    their opening prices; compared is the last bar of each complete batch.
    Bars whose trained value is zero are not compared.
    """
    row = F.col("_rn") - 1
    rows = with_row_numbers(table, "bar_ts").select(
        "symbol", "bar_ts", "open_price", "max_price", F.col("total_volume").alias("volume_sum"),
        F.col("symbol").alias("capture_id"), F.col("bar_ts").alias("timestamp"), F.floor(row / size).alias("batch_id"),
        (row % size + 1).alias("_k"), *(F.col(name).alias(f"trained_{name}") for name in SERVED_FEATURES))
    last = rows.where(F.col("_k") == size).select("symbol", "batch_id", *(f"trained_{name}" for name in SERVED_FEATURES))
    both = batch_features(rows, size).join(last, ["symbol", "batch_id"])
    pairs = both.select("symbol", F.explode(F.array(*(F.struct(
        F.lit(name).alias("feature"), F.col(name).alias("served"), F.col(f"trained_{name}").alias("trained"))
        for name in SERVED_FEATURES))).alias("pair")).select("symbol", "pair.*")
    difference = F.when(F.col("trained") != 0, (F.col("served") - F.col("trained")) / F.col("trained") * 100)
    return pairs.withColumn("difference", difference).groupBy("symbol", "feature").agg(
        F.count("difference").alias("batches"), F.avg("difference").alias("mean_difference"),
        F.avg(F.abs("difference")).alias("mean_abs_difference"), F.max(F.abs("difference")).alias("max_abs_difference"))


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the live service's features lie from those of the training table, over all historical bars."""
    return compare_features(markets.indicator_history(spark, data_dir))


def with_next_price(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``actual``, the close of the symbol's first bar after ``received_at``; null if none follows.

    A bar answers the requests since the bar before it. Both sides meet by
    symbol and hour, so a busy symbol is spread over many tasks. Bars without
    a price are passed over.
    """
    order = Window.partitionBy("symbol").orderBy("bar_ts")
    earliest = F.lit(requests.agg(F.min("received_at")).first()[0]).cast("timestamp")
    spans = bars.where("close_price > 0").select(
        "symbol", F.coalesce(F.lag("bar_ts").over(order), F.least(earliest, "bar_ts")).alias("_since"),
        F.col("bar_ts").alias("_until"), F.col("close_price").alias("actual"))
    hours = spans.withColumn("_hour", F.explode(F.sequence(
        F.date_trunc("hour", "_since"), F.date_trunc("hour", "_until"), F.expr("INTERVAL 1 HOUR"))))
    asked = requests.withColumn("_hour", F.date_trunc("hour", "received_at")).alias("asked")
    answered = (F.col("received_at") >= F.col("_since")) & (F.col("received_at") < F.col("_until"))
    same = (F.col("asked.symbol") == F.col("spans.symbol")) & (F.col("asked._hour") == F.col("spans._hour"))
    return asked.join(hours.alias("spans"), same & answered, "left").select(
        *(F.col(f"asked.{name}") for name in requests.columns), "actual")


def live_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the saved forecasters and of the naive forecast, against the prices that followed each request.

    Nothing is trained here: ``jobs.train_forecaster`` has saved the forecasters before.
    """
    predicted = jobs.predict_close(spark, data_dir).select("request_id", "predicted_close")
    requests = jobs.forecast_requests(spark, data_dir).join(predicted, "request_id", "left")
    rows = with_next_price(requests, markets.live_feed_bars(spark, data_dir))
    compared = F.col("actual").isNotNull()
    for name in FEATURES:
        compared &= F.col(name).isNotNull()
    measures = []
    for kind, forecast in (("model", "predicted_close"), ("naive", "open_price")):
        error = F.when(compared, F.col("actual") - F.col(forecast))
        measures += [F.sqrt(F.avg(error * error)).alias(f"{kind}_rmse"),
                     (F.avg(F.abs(error / F.col("actual"))) * 100).alias(f"{kind}_mape")]
    return rows.groupBy("symbol").agg(F.count("*").alias("requests"), F.count_if(compared).alias("compared"), *measures).withColumn(
        "beats_naive", F.col("model_rmse") < F.col("naive_rmse"))
