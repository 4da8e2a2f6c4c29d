"""Live trading views: latest trade per symbol, capture-rule bars, 50-bar
batches of live bars and the serving features computed on each batch."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timefmt import human_time

TRADE_ORDER = ["trade_ts", "msg_id", "pos"]


def latest_trade_per_symbol(trades: DataFrame) -> DataFrame:
    """Last trade per symbol by (trade_ts, msg_id, pos), with the first price and a trade count.

    A grouped ``max_by``/``min_by`` on a struct order key: one partial
    aggregate per task, no sort of the trades.
    """
    key = F.struct(*[F.col(c) for c in TRADE_ORDER])
    t = trades.filter(F.col("trade_ts").isNotNull())
    g = (t.groupBy("symbol")
         .agg(F.max_by(F.struct("venue_symbol", "trade_ts", "price", "volume"), key).alias("_last"),
              F.min_by("price", key).alias("first_price"),
              F.count(F.lit(1)).alias("trades")))
    return g.select("symbol", "_last.venue_symbol", "_last.trade_ts", "_last.price", "_last.volume",
                    "first_price", "trades", human_time(F.col("_last.trade_ts")).alias("human_time"))


TRIGGER_SCHEMA = "symbol string, bar_ts timestamp, human_time string, volume_sum double, max_price double, open_price double"
TRIGGER_COLUMNS = ["symbol", "bar_ts", "human_time", "volume_sum", "max_price", "open_price"]


def _capture_scan(seconds: float):
    """Apply the capture rule over partitions sorted by (symbol, segment, trade order),
    batch by batch, carrying each segment's state across batch boundaries."""
    gap = int(seconds * 1_000_000)

    def run(batches):
        segment, last_flush, vol, high, opn = None, 0, 0.0, 0.0, None
        for pdf in batches:
            if pdf.empty:
                continue
            segments = list(zip(pdf["symbol"], pdf["segment"]))
            micros = pdf["trade_ts"].astype("datetime64[us]").astype("int64").tolist()
            prices = pdf["price"].astype("float64").tolist()
            vols = pdf["volume"].astype("float64").tolist()
            out_sym, out_ts, out_vol, out_max, out_open = [], [], [], [], []
            for key, t, p, v in zip(segments, micros, prices, vols):
                if key != segment:
                    segment, last_flush, vol, high, opn = key, 0, 0.0, 0.0, None
                    if key[1]:  # this trade closed the bar of the segment before
                        last_flush, opn = t, p
                        continue
                if opn is None:
                    opn = p
                vol += v
                high = max(high, p)
                if t - last_flush >= gap:
                    out_sym.append(key[0])
                    out_ts.append(t)
                    out_vol.append(vol)
                    out_max.append(high)
                    out_open.append(opn)
                    last_flush = t
                    vol, high, opn = 0.0, 0.0, p
            if out_ts:
                bar_ts = pd.to_datetime(pd.Series(out_ts, dtype="int64"), unit="us")
                yield pd.DataFrame({"symbol": out_sym, "bar_ts": bar_ts,
                                    "human_time": bar_ts.dt.strftime("%Y-%m-%d %H:%M:%S"),
                                    "volume_sum": out_vol, "max_price": out_max, "open_price": out_open})
    return run


def with_segments(trades: DataFrame, seconds: float) -> DataFrame:
    """Cut each symbol's trades where nothing was traded for ``seconds`` and number the pieces in ``segment``.

    Such a gap always closes a bar, and what follows depends on the closing
    trade alone, so segments can be scanned apart. The closing trade stands in
    both: last in the segment that it ends, first in the one that it starts.
    Gaps are found between stretches of ``seconds``, of which a symbol has few.
    """
    stretch = F.floor(F.unix_micros("trade_ts") / int(seconds * 1_000_000))
    trades = trades.withColumn("_stretch", stretch)
    order = Window.partitionBy("symbol").orderBy("_stretch")
    quiet = F.unix_micros("_first.trade_ts") - F.unix_micros(F.lag("_last").over(order)) >= int(seconds * 1_000_000)
    stretches = trades.groupBy("symbol", "_stretch").agg(
        F.min(F.struct(*TRADE_ORDER)).alias("_first"), F.max("trade_ts").alias("_last")).withColumn(
        "_starts", F.coalesce(quiet, F.lit(False)).cast("int")).withColumn("segment", F.sum("_starts").over(order))
    closing = (F.col("_starts") == 1) & (F.struct(*TRADE_ORDER) == F.col("_first"))
    places = F.when(closing, F.array(F.col("segment") - 1, F.col("segment"))).otherwise(F.array("segment"))
    return trades.join(stretches.drop("_last"), ["symbol", "_stretch"]).withColumn("segment", F.explode(places)).drop(
        "_stretch", "_first", "_starts")


def trigger_bars(trades: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Bars closed by the capture rule, per symbol.

    The rule is sequential (each flush depends on the previous one) up to the
    next gap of ``seconds`` without a trade, so the segments between gaps are
    dealt to all tasks and sorted; the scan then streams through Arrow batches
    keeping only the open bar as state, so no task holds a symbol's trades in
    memory. A symbol that never pauses is one segment.
    """
    parts = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = (with_segments(trades.filter(F.col("trade_ts").isNotNull())
                       .select("symbol", "trade_ts", "msg_id", "pos", "price", "volume"), seconds)
         .repartition(parts, "symbol", "segment")
         .sortWithinPartitions("symbol", "segment", *TRADE_ORDER))
    return t.mapInPandas(_capture_scan(seconds), TRIGGER_SCHEMA)


BATCH_SIZE = 50


def live_bar_rows(live_bars: DataFrame) -> DataFrame:
    """Live bars, one row per (capture_id, timestamp), with ``bar_ts``."""
    return (live_bars.dropDuplicates(["capture_id", "timestamp"])
            .withColumn("bar_ts", F.timestamp_seconds(F.col("timestamp"))))


def with_batches(bars: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number each capture's bars by time and cut them into complete batches of ``size``."""
    w = Window.partitionBy("capture_id").orderBy("timestamp")
    numbered = (bars.withColumn("_r", F.row_number().over(w))
                .withColumn("batch_id", (F.floor((F.col("_r") - 1) / size) + 1).cast("int"))
                .withColumn("_k", F.col("_r") - (F.col("batch_id") - 1) * size))
    full = Window.partitionBy("capture_id", "batch_id")
    return (numbered.withColumn("_n", F.count(F.lit(1)).over(full))
            .filter(F.col("_n") == size).drop("_n", "_r"))


def count_batches(live_bars: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Complete batches per capture with their first and last bar times."""
    b = with_batches(live_bar_rows(live_bars), size)
    return (b.groupBy("capture_id", "batch_id")
            .agg(F.first("symbol").alias("symbol"), F.count(F.lit(1)).cast("int").alias("row_count"),
                 F.min("bar_ts").alias("first_ts"), F.max("bar_ts").alias("last_ts")))


LIVE_FEATURE_COLUMNS = ["capture_id", "batch_id", "symbol", "bar_ts", "open_price", "max_price",
                        "volume_sum", "sma_50", "ema_50", "min_price", "bb_middle", "bb_upper"]


def batch_features(batched: DataFrame, size: int = BATCH_SIZE, span: int = 50) -> DataFrame:
    """Serving features over each batch's open prices, emitted on its last bar.

    The EMA restarts in every batch, so its value at the last bar is a fixed
    weighted sum of the batch's opens: weight ``(1-a)^(size-1)`` on the first
    and ``a (1-a)^(size-k)`` on the k-th - a plain aggregate, no scan.
    """
    alpha = 2.0 / (span + 1.0)
    k = F.col("_k")
    weight = F.when(k == 1, F.pow(F.lit(1 - alpha), size - 1)) \
        .otherwise(alpha * F.pow(F.lit(1 - alpha), size - k))
    g = (batched.groupBy("capture_id", "batch_id")
         .agg(F.first("symbol").alias("symbol"),
              F.max_by(F.struct("bar_ts", "open_price", "max_price", "volume_sum"), "timestamp").alias("_last"),
              F.avg("open_price").alias("sma_50"),
              F.sum(weight * F.col("open_price")).alias("ema_50"),
              F.min("open_price").alias("min_price"),
              F.stddev_samp("open_price").alias("_sd")))
    return g.select("capture_id", "batch_id", "symbol", "_last.bar_ts", "_last.open_price",
                    "_last.max_price", "_last.volume_sum", "sma_50", "ema_50", "min_price",
                    F.col("sma_50").alias("bb_middle"), (F.col("sma_50") + 2 * F.col("_sd")).alias("bb_upper"))


def live_batch_features(live_bars: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    return batch_features(with_batches(live_bar_rows(live_bars), size), size)
