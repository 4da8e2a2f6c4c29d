"""Recursive trend indicators on a series per symbol: MACD, adjusted EMAs, KAMA,
and the composite daily and minute feature tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.operators import indicators as I
from marketlake.session import copied_if_small, materialize
from marketlake.operators.recurrence import (
    Recurrence, adjusted_ema_recurrences, ema_recurrence, first_row_flag, linear_scan,
    month_chunk, year_chunk,
)

# Spans of the bias-adjusted daily EMAs.
EMA_SPANS = (5, 10, 20, 50, 100, 200)


def _chunk_for(order: str) -> Column:
    return month_chunk(order) if order == "bar_ts" else year_chunk(order)


def with_macd(df: DataFrame, col: str = "close_price", fast: int = 12, slow: int = 26,
              signal: int = 9, order: str = "day", names=("macd", "macd_signal", "macd_hist")) -> DataFrame:
    """MACD line, signal line and histogram from seeded recursive EMAs."""
    chunk = _chunk_for(order)
    df = first_row_flag(df, order)
    first = F.col("_first")
    x = F.col(col)
    df = linear_scan(df, [ema_recurrence("_ema_fast", x, fast, first),
                          ema_recurrence("_ema_slow", x, slow, first)], order, chunk)
    df = df.withColumn(names[0], F.col("_ema_fast") - F.col("_ema_slow"))
    df = linear_scan(df, [ema_recurrence(names[1], F.col(names[0]), signal, first)], order, chunk)
    return (df.withColumn(names[2], F.col(names[0]) - F.col(names[1]))
            .drop("_first", "_ema_fast", "_ema_slow"))


def with_adjusted_emas(df: DataFrame, col: str = "close_price", spans=EMA_SPANS,
                       order: str = "day") -> DataFrame:
    """Bias-adjusted EMAs ``ema_<span>`` over all rows so far."""
    df = first_row_flag(df, order)
    recs: list[Recurrence] = []
    for s in spans:
        recs += adjusted_ema_recurrences(f"ema_{s}", F.col(col), s, F.col("_first"))
    df = linear_scan(df, recs, order, _chunk_for(order))
    for s in spans:
        df = df.withColumn(f"ema_{s}", F.col(f"ema_{s}__num") / F.col(f"ema_{s}__den"))
        df = df.drop(f"ema_{s}__num", f"ema_{s}__den")
    return df.drop("_first")


def _kama_inputs(df: DataFrame, col: str, er_period: int, fast: int, slow: int,
                 order: str) -> tuple[DataFrame, Recurrence]:
    w = I.series_window(order)
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)
    x = F.col(col)
    df = (df.withColumn("_t", F.row_number().over(w) - 1)
          .withColumn("_absd", F.abs(x - F.lag(col).over(w)))
          .withColumn("_noise", F.sum("_absd").over(w.rowsBetween(-(er_period - 1), 0)))
          .withColumn("_move", F.abs(x - F.lag(col, er_period).over(w))))
    warm = F.col("_t") < er_period
    df = df.withColumn("er", F.when(warm, F.lit(None).cast("double"))
                       .when(F.col("_noise") == 0, F.lit(0.0))
                       .otherwise(F.col("_move") / F.col("_noise")))
    sc = F.pow(F.coalesce(F.col("er"), F.lit(0.0)) * (fast_sc - slow_sc) + slow_sc, 2)
    rec = Recurrence("kama", F.when(warm, 0.0).otherwise(1 - sc), F.when(warm, x).otherwise(sc * x))
    return df, rec


def with_kama(df: DataFrame, col: str = "close_price", er_period: int = 10, fast: int = 2,
              slow: int = 30, order: str = "day") -> DataFrame:
    """Kaufman adaptive moving average; the efficiency ratio is 0 over a flat stretch."""
    df, rec = _kama_inputs(df, col, er_period, fast, slow, order)
    df = linear_scan(df, [rec], order, _chunk_for(order))
    return df.drop("_t", "_absd", "_noise", "_move")


def with_ema(df: DataFrame, col: str, span: int, out: str, order: str) -> DataFrame:
    df = first_row_flag(df, order)
    return linear_scan(df, [ema_recurrence(out, F.col(col), span, F.col("_first"))],
                       order, _chunk_for(order)).drop("_first")


DAILY_INDICATOR_COLUMNS = [
    "symbol", "day", "close_price", "rsi", "macd", "macd_signal", "macd_hist",
    "ema_5", "ema_10", "ema_20", "ema_50", "ema_100", "ema_200", "kama",
    "volume_ratio_5", "volume_ratio_10", "volume_ratio_20", "obv",
    "day_of_week", "month", "quarter", "day_sin", "day_cos", "month_sin", "month_cos",
    "adx", "plus_di", "minus_di"]


def daily_indicators(daily: DataFrame) -> DataFrame:
    """Momentum, trend, adaptive average, volume, calendar and directional
    indicators on the daily closes (empty days skipped), one row per day.

    All recurrences that depend only on the close (KAMA, the two MACD EMAs
    and the six adjusted EMAs) share one chunked scan; the MACD signal line
    needs a second.
    """
    order = "day"
    s = I.close_series(daily).select("symbol", "day", "close_price", "max_price", "min_price", "total_volume")
    s = I.with_rsi(s)
    s = I.with_adx(s)
    s = I.with_obv(s)
    for n in (5, 10, 20):
        s = s.withColumn(f"volume_ratio_{n}", I.volume_ratio(n))
    s, kama_rec = _kama_inputs(s, "close_price", 10, 2, 30, order)
    s = first_row_flag(s, order)
    # The window stages above feed both passes of the scan: compute them once.
    s = materialize(s, "daily-features")
    first, x = F.col("_first"), F.col("close_price")
    recs = [kama_rec, ema_recurrence("_ema_fast", x, 12, first), ema_recurrence("_ema_slow", x, 26, first)]
    for n in EMA_SPANS:
        recs += adjusted_ema_recurrences(f"ema_{n}", x, n, first)
    s = linear_scan(s, recs, order, _chunk_for(order))
    s = s.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow"))
    s = linear_scan(s, [ema_recurrence("macd_signal", F.col("macd"), 9, first)], order, _chunk_for(order))
    s = s.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    for n in EMA_SPANS:
        s = s.withColumn(f"ema_{n}", F.col(f"ema_{n}__num") / F.col(f"ema_{n}__den"))
    cal = {**I.calendar_flags(F.col("day")), **I.cyclical(F.col("day"))}
    for k in ("day_of_week", "month", "quarter", "day_sin", "day_cos", "month_sin", "month_cos"):
        s = s.withColumn(k, cal[k])
    return s.select(*DAILY_INDICATOR_COLUMNS)


MINUTE_FEATURE_COLUMNS = [
    "hour", "day_of_week", "month",
    "close_price_lag_1", "close_price_lag_2", "close_price_lag_3", "close_price_lag_4",
    "close_price_lag_5", "sma_50", "ema_50", "bb_middle", "bb_upper", "bb_lower", "rsi",
    "macd", "macd_signal", "macd_histogram", "volatility_7h", "volatility_30h"]


# The longest window, and the row that its first difference needs.
LONGEST_WINDOW = 1800 + 1
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 60, 130, 45
AVERAGES = ("ema_50", "ema_fast", "ema_slow", "macd_signal")


def last_bars(table: DataFrame) -> DataFrame:
    """What indicators need to run on after the last bar of each symbol: its last closes and averages.

    ``table`` is an indicator table. It holds only the difference of the fast
    and the slow average; both follow from its last two values, because each
    average keeps a known share of its value before.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("bar_ts"))
    last = table.select("symbol", "bar_ts", "close_price", "ema_50", "macd", "macd_signal").withColumn(
        "_age", F.row_number().over(newest)).where(F.col("_age") <= LONGEST_WINDOW)
    fast, slow = (2.0 / (span + 1.0) for span in (FAST_SPAN, SLOW_SPAN))
    x, earlier = F.col("close_price"), F.lead("macd").over(newest)
    fast_before = (F.col("macd") - (fast - slow) * x - (1.0 - slow) * earlier) / (slow - fast)
    ema_fast = F.coalesce(fast * x + (1.0 - fast) * fast_before, x)
    return last.withColumn("ema_fast", ema_fast).select(
        "symbol", "bar_ts", "close_price", "ema_50", "ema_fast", (F.col("ema_fast") - F.col("macd")).alias("ema_slow"),
        "macd_signal")


def move_last_bars(before: DataFrame, added: DataFrame) -> DataFrame:
    """``last_bars`` after the rows of ``added`` have joined those that ``before`` describes."""
    columns = ["symbol", "bar_ts", "close_price", *AVERAGES]
    newest = Window.partitionBy("symbol").orderBy(F.desc("bar_ts"))
    return before.select(*columns).unionByName(added.select(*columns)).withColumn(
        "_age", F.row_number().over(newest)).where(F.col("_age") <= LONGEST_WINDOW).drop("_age")


def _averages(closes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``AVERAGES`` of ``closes``, one column each, running on from the averages ``before`` them."""
    steps = np.arange(1, len(closes) + 1)

    def average(values: np.ndarray, span: int, start: float) -> np.ndarray:
        # Taken relative to the first value, so that averages of equal values are exactly equal.
        share, first = 2.0 / (span + 1.0), np.nan_to_num(values[0])
        moved = pd.Series(np.append(0.0, values - first)).ewm(alpha=share, adjust=False).mean().to_numpy()[1:]
        return first + moved + (start - first) * (1.0 - share) ** steps

    ema_50, fast, slow = (average(closes, span, start) for span, start in zip((50, FAST_SPAN, SLOW_SPAN), before))
    return np.stack([ema_50, fast, slow, average(fast - slow, SIGNAL_SPAN, before[3])], axis=1)


def _closes(bars: pa.Table) -> np.ndarray:
    return bars["close_price"].cast(pa.float64()).to_numpy()


CHUNK_END = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("_chunk", T.LongType()), T.StructField("_rows", T.LongType()),
    T.StructField("_first", T.DoubleType()), T.StructField("_closes", T.ArrayType(T.DoubleType())),
    T.StructField("_averages", T.ArrayType(T.DoubleType()))])


def _chunk_end(bars: pa.Table) -> pa.Table:
    """What later chunks need of one: its last closes, and its averages as if nothing came before."""
    closes = _closes(bars.sort_by("bar_ts"))
    return pa.table({"symbol": bars["symbol"][:1], "_chunk": bars["_chunk"][:1], "_rows": [len(closes)],
                     "_first": closes[:1], "_closes": [closes[-LONGEST_WINDOW:]],
                     "_averages": [_averages(closes, np.zeros(len(AVERAGES)))[-1]]}, to_arrow_schema(CHUNK_END))


def _chunk_starts(ends: pa.Table) -> pa.Table:
    """The same columns for one symbol, but with the closes and averages that every chunk starts from."""
    closes, averages, starts = np.empty(0), np.full(len(AVERAGES), np.nan), []
    for end in ends.sort_by("_chunk").to_pylist():
        ended = np.array(end["_averages"], dtype="float64")
        if end["_rows"]:
            # A series without a past starts at its first close, and its MACD at zero.
            first = np.nan_to_num(np.array([end["_first"]] * 3 + [0.0], dtype="float64"))
            averages = np.where(np.isnan(averages), first, averages)
            starts.append({**end, "_closes": closes, "_averages": averages})
            ended = ended + _averages(np.zeros(end["_rows"]), averages)[-1]
        averages = ended
        closes = np.append(closes, np.array(end["_closes"], dtype="float64"))[-LONGEST_WINDOW:]
    return pa.Table.from_pylist(starts, to_arrow_schema(CHUNK_END))


def _chunk_indicators(num_lags: int):
    def run(bars: pa.Table, start: pa.Table) -> pa.Table:
        bars = bars.sort_by("bar_ts")
        past, before = (np.array(start[c][0].as_py(), dtype="float64") for c in ("_closes", "_averages"))
        closes = np.append(past, _closes(bars))
        change = np.nan_to_num(np.diff(closes, prepend=closes[0]))
        gain, loss = (I.trailing_mean(np.maximum(part, 0.0), 70) for part in (change, -change))
        both = np.where(gain + loss > 0, gain + loss, np.nan)
        middle, deviation = I.trailing_mean(closes, 50), I.trailing_std(closes, 50)
        columns = {f"close_price_lag_{k}": np.append(np.full(k, np.nan), closes)[:len(closes)] for k in range(1, num_lags + 1)}
        columns |= {"sma_50": middle, "bb_middle": middle, "bb_upper": middle + 2 * deviation,
                    "bb_lower": middle - 2 * deviation, "rsi": 100 * gain / both,
                    "volatility_7h": I.trailing_std(closes, 420), "volatility_30h": I.trailing_std(closes, 1800)}
        columns = {name: values[len(past):] for name, values in columns.items()}
        columns |= dict(zip(AVERAGES, _averages(closes[len(past):], before).T))
        for name, values in columns.items():
            bars = bars.append_column(name, pa.array(values, from_pandas=True))
        return bars
    return run


def _with_chunks(bars: DataFrame, chunk_rows: int) -> DataFrame:
    """Number consecutive months of each symbol (``_chunk``): a new chunk starts with the month after ``chunk_rows`` bars."""
    bars = bars.withColumn("_month", F.trunc("bar_ts", "month"))
    earlier = Window.partitionBy("symbol").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    chunk = F.floor(F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) / chunk_rows)
    months = bars.groupBy("symbol", "_month").agg(F.count("*").alias("_rows")).select("symbol", "_month", chunk.alias("_chunk"))
    return bars.join(copied_if_small(materialize(months, "chunks")), ["symbol", "_month"]).drop("_month")


def minute_indicators(bars: DataFrame, num_lags: int = 5, chunk_rows: int = 50_000, before: DataFrame | None = None,
                      keep_averages: bool = False) -> DataFrame:
    """Time features, close lags and technical indicators on every minute bar.

    RSI uses 70 rows, MACD spans 60/130/45 and the volatilities 420 and 1800
    rows, the minute-bar equivalents of the daily settings.  A long history is
    cut into chunks of whole months with about ``chunk_rows`` bars. A first pass
    over the closes alone finds the closes and averages that each chunk starts
    from; then all bars are shuffled once, and a task works out everything for
    the chunks it holds.

    With ``before`` (see ``last_bars``) all bars are later than those and the
    indicators run on from them instead of starting anew. ``keep_averages``
    adds the two averages that MACD is the difference of.
    """
    columns = bars.columns
    bars = _with_chunks(materialize(bars.where("symbol is not null and bar_ts is not null"), "bars"), chunk_rows)
    ends = bars.select("symbol", "_chunk", "bar_ts", "close_price").groupBy("symbol", "_chunk").applyInArrow(
        _chunk_end, CHUNK_END)
    if before is not None:
        last = F.array_sort(F.collect_list(F.struct("bar_ts", "close_price")))
        ends = ends.unionByName(before.groupBy("symbol").agg(
            F.lit(-1).cast("long").alias("_chunk"), F.lit(0).cast("long").alias("_rows"),
            F.lit(None).cast("double").alias("_first"), last["close_price"].alias("_closes"),
            F.array(*(F.max_by(c, "bar_ts") for c in AVERAGES)).alias("_averages")))
    starts = ends.groupBy("symbol").applyInArrow(_chunk_starts, CHUNK_END)
    added = [f"close_price_lag_{k}" for k in range(1, num_lags + 1)] + [
        "sma_50", "bb_middle", "bb_upper", "bb_lower", "rsi", "volatility_7h", "volatility_30h", *AVERAGES]
    fields = T.StructType([*bars.schema.fields, *(T.StructField(name, T.DoubleType()) for name in added)])
    df = bars.groupBy("symbol", "_chunk").cogroup(starts.groupBy("symbol", "_chunk")).applyInArrow(
        _chunk_indicators(num_lags), fields)
    macd = F.col("ema_fast") - F.col("ema_slow")
    df = df.withColumns({**I.time_features(F.col("bar_ts")), "macd": macd, "macd_histogram": macd - F.col("macd_signal")})
    return df.select(*columns, *MINUTE_FEATURE_COLUMNS, *(("ema_fast", "ema_slow") if keep_averages else ()))


__all__ = ["with_macd", "with_adjusted_emas", "with_kama", "with_ema", "daily_indicators",
           "minute_indicators", "last_bars", "move_last_bars"]
