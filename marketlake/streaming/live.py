"""Structured Streaming jobs over the live trade feed and live capture bars.

* :func:`minute_bar_stream` - event-time one-minute OHLCV bars with a
  watermark; each window is emitted once, after the watermark passes it.
* :func:`capture_bar_stream` - the capture rule as a stateful operator:
  trades wait in per-symbol state until the watermark makes their order
  final, then close bars exactly as the batch rule does.
* :func:`latest_trade_stream` - one overwritten latest-trade record per symbol.
* :func:`batch_feature_stream` - 50-bar batches of live bars per capture,
  holding the incomplete remainder in state.

Every job keeps its offsets and state in a checkpoint folder, so a restart
resumes without repeating or losing output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.functions.timefmt import human_time
from marketlake.operators.live import BATCH_SIZE, TRADE_ORDER, TRIGGER_COLUMNS
from marketlake.sources.feed import parse_feed_messages

FEED_SCHEMA = "msg_id bigint, received_at timestamp, payload string"
LIVE_BARS_SCHEMA = ("capture_id bigint, symbol string, timestamp double, human_time string, "
                    "volume_sum double, max_price double, open_price double")


def read_table_stream(spark: SparkSession, folder: str, schema: str, name_glob: str = "*.parquet",
                      max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def feed_trade_stream(frames: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Parsed trades of a frame stream with an event-time watermark ``lateness``
    behind the newest trade; a frame delivered twice counts once (its trades
    are dropped as duplicates of (msg_id, pos) while within the watermark)."""
    trades = parse_feed_messages(frames, dedupe=False).filter(F.col("trade_ts").isNotNull())
    return trades.withWatermark("trade_ts", lateness).dropDuplicatesWithinWatermark(["msg_id", "pos"])


def minute_bar_stream(trades: DataFrame) -> DataFrame:
    """Event-time minute bars of a watermarked trade stream; open/close by (trade_ts, msg_id, pos)."""
    key = F.struct("trade_ts", "msg_id", "pos")
    return (trades
            .groupBy("symbol", F.window("trade_ts", "1 minute").alias("w"))
            .agg(F.min_by("price", key).alias("open_price"), F.max("price").alias("max_price"),
                 F.min("price").alias("min_price"), F.max_by("price", key).alias("close_price"),
                 F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("trade_count"))
            .select("symbol", F.col("w.start").alias("bar_ts"), "open_price", "max_price", "min_price",
                    "close_price", "total_volume", "trade_count"))


# ------------------------------------------------------------------ capture rule

CAPTURE_STATE = T.StructType([
    T.StructField("last_flush", T.LongType()), T.StructField("vol", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("open", T.DoubleType()),
    T.StructField("has_open", T.BooleanType()),
    # trades waiting for the watermark, column by column
    T.StructField("p_t", T.ArrayType(T.LongType())), T.StructField("p_msg", T.ArrayType(T.LongType())),
    T.StructField("p_pos", T.ArrayType(T.LongType())), T.StructField("p_price", T.ArrayType(T.DoubleType())),
    T.StructField("p_vol", T.ArrayType(T.DoubleType())),
])
CAPTURE_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bar_ts", T.TimestampType()),
    T.StructField("human_time", T.StringType()), T.StructField("volume_sum", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()), T.StructField("open_price", T.DoubleType()),
])
_PENDING = ["t_us", "msg_id", "pos", "price", "volume"]


def _capture_step(seconds: float):
    gap = int(seconds * 1_000_000)

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol = key[0]
        if state.exists:
            last_flush, vol, high, opn, has_open, *pend = state.get
            frames = [pd.DataFrame(dict(zip(_PENDING, [list(x or []) for x in pend])))]
        else:
            last_flush, vol, high, opn, has_open = 0, 0.0, 0.0, 0.0, False
            frames = []
        for b in batches:
            if len(b):
                frames.append(pd.DataFrame({
                    "t_us": b["trade_ts"].astype("datetime64[us]").astype("int64"),
                    "msg_id": b["msg_id"].astype("int64"), "pos": b["pos"].astype("int64"),
                    "price": b["price"].astype("float64"), "volume": b["volume"].astype("float64")}))
        buf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=_PENDING)
        buf = buf.sort_values(["t_us", "msg_id", "pos"], kind="stable")
        wm = state.getCurrentWatermarkMs() * 1000
        ready, rest = buf[buf["t_us"] <= wm], buf[buf["t_us"] > wm]
        out_ts, out_vol, out_max, out_open = [], [], [], []
        for t, p, v in zip(ready["t_us"].tolist(), ready["price"].tolist(), ready["volume"].tolist()):
            if not has_open:
                opn, has_open = p, True
            vol += v
            high = max(high, p)
            if t - last_flush >= gap:
                out_ts.append(t)
                out_vol.append(vol)
                out_max.append(high)
                out_open.append(opn)
                last_flush = t
                vol, high, opn, has_open = 0.0, 0.0, p, True
        state.update((int(last_flush), float(vol), float(high), float(opn), bool(has_open),
                      [int(x) for x in rest["t_us"]], [int(x) for x in rest["msg_id"]],
                      [int(x) for x in rest["pos"]], [float(x) for x in rest["price"]],
                      [float(x) for x in rest["volume"]]))
        if len(rest):
            state.setTimeoutTimestamp(int(rest["t_us"].max() // 1000) + 1)
        if out_ts:
            bar_ts = pd.to_datetime(pd.Series(out_ts, dtype="int64"), unit="us")
            yield pd.DataFrame({"symbol": symbol, "bar_ts": bar_ts,
                                "human_time": bar_ts.dt.strftime("%Y-%m-%d %H:%M:%S"),
                                "volume_sum": out_vol, "max_price": out_max, "open_price": out_open})
    return run


def capture_bar_stream(trades: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Bars closed by the capture rule, applied per symbol in trade order.

    Trades wait in state until the stream's event-time watermark passes them, so late frames are still applied in
    order; an event-time timeout wakes idle symbols when the watermark moves.
    """
    t = trades.select("symbol", "trade_ts", "msg_id", "pos", "price", "volume")
    return t.groupBy("symbol").applyInPandasWithState(
        _capture_step(seconds), CAPTURE_OUT, CAPTURE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def latest_trade_stream(trades: DataFrame) -> DataFrame:
    """Latest trade per symbol as a streaming aggregate (update or complete mode)."""
    key = F.struct(*[F.col(c) for c in TRADE_ORDER])
    return (trades.groupBy("symbol")
            .agg(F.max_by(F.struct("venue_symbol", "trade_ts", "price", "volume"), key).alias("_last"),
                 F.min_by("price", key).alias("first_price"), F.count(F.lit(1)).alias("trades"))
            .select("symbol", "_last.venue_symbol", "_last.trade_ts", "_last.price", "_last.volume",
                    "first_price", "trades", human_time(F.col("_last.trade_ts")).alias("human_time")))


# ------------------------------------------------------------------ 50-bar batches

BATCH_STATE = T.StructType([
    T.StructField("batches", T.IntegerType()), T.StructField("last_ts", T.DoubleType()),
    # bars waiting for their batch to fill, column by column
    T.StructField("p_ts", T.ArrayType(T.DoubleType())), T.StructField("p_symbol", T.ArrayType(T.StringType())),
    T.StructField("p_max", T.ArrayType(T.DoubleType())), T.StructField("p_open", T.ArrayType(T.DoubleType())),
    T.StructField("p_vol", T.ArrayType(T.DoubleType())),
])
BATCH_OUT = T.StructType([
    T.StructField("capture_id", T.LongType()), T.StructField("batch_id", T.IntegerType()),
    T.StructField("symbol", T.StringType()), T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open_price", T.DoubleType()), T.StructField("max_price", T.DoubleType()),
    T.StructField("volume_sum", T.DoubleType()), T.StructField("sma_50", T.DoubleType()),
    T.StructField("ema_50", T.DoubleType()), T.StructField("min_price", T.DoubleType()),
    T.StructField("bb_middle", T.DoubleType()), T.StructField("bb_upper", T.DoubleType()),
])


def batch_feature_values(opens: np.ndarray, span: int = 50) -> tuple[float, float, float, float]:
    """SMA, restarted EMA (seeded with the first open), lowest open and sample std of one batch."""
    alpha = 2.0 / (span + 1.0)
    e = opens[0]
    for o in opens[1:]:
        e = alpha * o + (1 - alpha) * e
    return float(opens.mean()), float(e), float(opens.min()), float(opens.std(ddof=1))


def _batch_step(size: int):
    cols = ["timestamp", "symbol", "max_price", "open_price", "volume_sum"]

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        capture_id = int(key[0])
        if state.exists:
            done, last_ts, *pend = state.get
            pending = pd.DataFrame(dict(zip(cols, [list(x or []) for x in pend])))
        else:
            done, last_ts, pending = 0, float("-inf"), pd.DataFrame(columns=cols)
        frames = [b[cols] for b in batches if len(b)]
        new = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=cols)
        new = new[new["timestamp"] > last_ts].drop_duplicates("timestamp").sort_values("timestamp")
        buf = pd.concat([pending, new], ignore_index=True) if len(pending) else new.reset_index(drop=True)
        out = []
        while len(buf) >= size:
            chunk, buf = buf.iloc[:size], buf.iloc[size:]
            done += 1
            sma, ema, lo, sd = batch_feature_values(chunk["open_price"].to_numpy(dtype="float64"))
            last = chunk.iloc[-1]
            out.append((capture_id, done, last["symbol"],
                        pd.Timestamp(int(float(last["timestamp"]) * 1_000_000), unit="us"),
                        float(last["open_price"]), float(last["max_price"]), float(last["volume_sum"]),
                        sma, ema, lo, sma, sma + 2 * sd))
        if len(new):
            last_ts = float(new["timestamp"].max())
        state.update((int(done), float(last_ts), [float(x) for x in buf["timestamp"]],
                      [str(x) for x in buf["symbol"]], [float(x) for x in buf["max_price"]],
                      [float(x) for x in buf["open_price"]], [float(x) for x in buf["volume_sum"]]))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in BATCH_OUT.fields])
    return run


def batch_feature_stream(live_bars: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Serving features per complete batch of ``size`` bars, per capture."""
    bars = live_bars.select("capture_id", "symbol", "timestamp", "max_price", "open_price", "volume_sum")
    return bars.groupBy("capture_id").applyInPandasWithState(
        _batch_step(size), BATCH_OUT, BATCH_STATE, "append", GroupStateTimeout.NoTimeout)


__all__ = ["minute_bar_stream", "capture_bar_stream", "latest_trade_stream", "batch_feature_stream",
           "feed_trade_stream", "read_table_stream", "TRIGGER_COLUMNS"]
