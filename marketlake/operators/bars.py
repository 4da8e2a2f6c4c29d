"""OHLCV bars: aggregation from trades, upsert, resampling and range reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.epoch import (
    MICROS_PER_MINUTE, floor_micros, key_id, key_micros, micros_to_ts,
    nearest_micros, order_key, ts_to_micros,
)

BAR_COLUMNS = ["symbol", "bar_ts", "open_price", "max_price", "min_price", "close_price",
               "total_volume", "quote_volume", "trade_count", "price_range", "volatility_pct"]
BOUND_COLUMNS = ["first_ts", "first_id", "last_ts", "last_id"]


def volatility_pct(price_range: Column, min_price: Column) -> Column:
    """Range as a percentage of the low; NULL when the low is 0."""
    return F.when(min_price != 0, price_range / min_price * 100)


def _finish(df: DataFrame, keep_bounds: bool) -> DataFrame:
    df = (df.withColumn("price_range", F.col("max_price") - F.col("min_price"))
            .withColumn("volatility_pct", volatility_pct(F.col("price_range"), F.col("min_price"))))
    if keep_bounds:
        df = (df.withColumn("first_ts", micros_to_ts(key_micros(F.col("_first_key"))))
                .withColumn("first_id", key_id(F.col("_first_key")))
                .withColumn("last_ts", micros_to_ts(key_micros(F.col("_last_key"))))
                .withColumn("last_id", key_id(F.col("_last_key"))))
        return df.select(*BAR_COLUMNS, *BOUND_COLUMNS)
    return df.select(*BAR_COLUMNS)


def ohlcv_bars(ticks: DataFrame, interval_us: int = MICROS_PER_MINUTE,
               align: str = "floor", keep_bounds: bool = False) -> DataFrame:
    """Bars of ``interval_us`` per symbol from ``(symbol, id, t_us, price, volume)`` ticks.

    Open and close are the prices of the earliest and latest trade by
    ``(t, id)``; ``align='nearest'`` assigns each trade to the nearest bar
    boundary (halves to even) instead of the bar it falls in.  One grouped
    aggregate: partial aggregation runs before the shuffle on
    ``(symbol, bar)``, so the exchange carries partial bars, not trades.
    """
    t = F.col("t_us")
    bucket = floor_micros(t, interval_us) if align == "floor" else nearest_micros(t, interval_us)
    key = order_key(t, F.col("id"))
    bars = (ticks.withColumn("_bar_us", bucket).withColumn("_key", key)
            .groupBy("symbol", "_bar_us")
            .agg(F.min_by("price", "_key").alias("open_price"),
                 F.max("price").alias("max_price"),
                 F.min("price").alias("min_price"),
                 F.max_by("price", "_key").alias("close_price"),
                 F.sum("volume").alias("total_volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("quote_volume"),
                 F.count(F.lit(1)).alias("trade_count"),
                 F.min("_key").alias("_first_key"),
                 F.max("_key").alias("_last_key"))
            .withColumn("bar_ts", micros_to_ts(F.col("_bar_us"))))
    return _finish(bars, keep_bounds)


def merge_bars(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` bars into ``existing`` bars (both carrying first/last bounds).

    A minute present in both keeps the greater high, lesser low, added sums,
    the open of the earlier first trade and the close of the later last
    trade; range and volatility are recomputed.  Merging is associative and
    idempotent only for disjoint trade sets, so callers pass trades not
    already stored.
    """
    both = existing.select(*BAR_COLUMNS, *BOUND_COLUMNS).unionByName(
        delta.select(*BAR_COLUMNS, *BOUND_COLUMNS))
    fk = order_key(ts_to_micros(F.col("first_ts")), F.col("first_id"))
    lk = order_key(ts_to_micros(F.col("last_ts")), F.col("last_id"))
    merged = (both.withColumn("_fk", fk).withColumn("_lk", lk)
              .groupBy("symbol", "bar_ts")
              .agg(F.min_by("open_price", "_fk").alias("open_price"),
                   F.max("max_price").alias("max_price"),
                   F.min("min_price").alias("min_price"),
                   F.max_by("close_price", "_lk").alias("close_price"),
                   F.sum("total_volume").alias("total_volume"),
                   F.sum("quote_volume").alias("quote_volume"),
                   F.sum("trade_count").alias("trade_count"),
                   F.min("_fk").alias("_first_key"),
                   F.max("_lk").alias("_last_key")))
    return _finish(merged, keep_bounds=True)


PERIOD_COLUMN = {"day": "day", "week": "week_end", "month": "month_end"}
RESAMPLED_COLUMNS = ["open_price", "close_price", "max_price", "min_price", "total_volume",
                     "quote_volume", "trade_count", "price_range", "volatility_pct"]


def _period(freq: str) -> Column:
    day = F.to_date(F.col("bar_ts"))
    if freq == "day":
        return day
    if freq == "week":
        return F.date_add(F.trunc(day, "week"), 6)   # the closing Sunday
    if freq == "month":
        return F.last_day(day)
    raise ValueError(f"unknown frequency {freq!r}")


def resample_bars(bars: DataFrame, freq: str = "day", fill_gaps: bool = True) -> DataFrame:
    """Daily, weekly (labelled by closing Sunday) or monthly (labelled by last day) bars.

    First open, last close, high, low, summed volumes and counts, and the
    mean of the bar ranges and volatilities.  With ``fill_gaps`` every period
    between a symbol's first and last bar appears; empty ones have sums 0 and
    the other measures NULL.
    """
    col = PERIOD_COLUMN[freq]
    agg = (bars.withColumn(col, _period(freq))
           .groupBy("symbol", col)
           .agg(F.min_by("open_price", "bar_ts").alias("open_price"),
                F.max_by("close_price", "bar_ts").alias("close_price"),
                F.max("max_price").alias("max_price"),
                F.min("min_price").alias("min_price"),
                F.sum("total_volume").alias("total_volume"),
                F.sum("quote_volume").alias("quote_volume"),
                F.sum("trade_count").alias("trade_count"),
                F.avg("price_range").alias("price_range"),
                F.avg("volatility_pct").alias("volatility_pct")))
    if not fill_gaps:
        return agg.select("symbol", col, *RESAMPLED_COLUMNS)
    # Each period row also emits the empty periods up to the next one, so the
    # calendar comes from the one sort per symbol the returns need anyway,
    # with no span aggregate or calendar join.
    nxt = F.lead(col).over(Window.partitionBy("symbol").orderBy(col))
    agg = agg.withColumn("_next", nxt)
    last = F.col("_next").isNull()
    if freq == "month":
        start = F.trunc(F.col(col), "month")
        stop = F.when(last, start).otherwise(F.add_months(F.trunc(F.col("_next"), "month"), -1))
        seq = F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))
    else:
        days = 1 if freq == "day" else 7
        stop = F.when(last, F.col(col)).otherwise(F.date_sub(F.col("_next"), days))
        seq = F.sequence(F.col(col), stop, F.expr(f"INTERVAL {days} DAYS"))
    spread = agg.select("*", F.posexplode(seq).alias("_i", "_p"))
    empty = F.col("_i") > 0
    period = F.last_day(F.col("_p")) if freq == "month" else F.col("_p")
    out = [F.col("symbol"), period.alias(col)]
    for c in RESAMPLED_COLUMNS:
        if c in ("total_volume", "quote_volume"):
            out.append(F.when(empty, F.lit(0.0)).otherwise(F.col(c)).alias(c))
        elif c == "trade_count":
            out.append(F.when(empty, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(~empty, F.col(c)).alias(c))
    return spread.select(*out)


def simple_return(cur: Column, prev: Column) -> Column:
    """Percent change; NULL unless both closes are positive."""
    return F.when((cur > 0) & (prev > 0), (cur / prev - 1) * 100)


def log_return(cur: Column, prev: Column) -> Column:
    return F.when((cur > 0) & (prev > 0), F.log(cur / prev))


def with_daily_returns(daily: DataFrame, order_col: str = "day") -> DataFrame:
    """Add ``daily_return`` (percent) and ``log_return`` against the previous row."""
    w = Window.partitionBy("symbol").orderBy(order_col)
    prev = F.lag("close_price").over(w)
    return (daily.withColumn("_prev", prev)
            .withColumn("daily_return", simple_return(F.col("close_price"), F.col("_prev")))
            .withColumn("log_return", log_return(F.col("close_price"), F.col("_prev")))
            .drop("_prev"))


def bar_range(bars: DataFrame, start: str, end: str, columns: list[str] | None = None,
              strict_start: bool = False, limit: int | None = None) -> DataFrame:
    """Bars with ``start <= bar_ts <= end`` (strict lower bound on request), time ordered.

    Of a table stored by month (``bar_month``) only the months in the range are read.
    """
    ts = F.col("bar_ts")
    if "bar_month" in bars.columns:
        first, last = (F.trunc(F.to_timestamp(F.lit(t)), "month") for t in (start, end))
        bars = bars.filter(F.col("bar_month").between(first, last))
        columns = columns or [c for c in bars.columns if c != "bar_month"]
    lower = ts > F.to_timestamp(F.lit(start)) if strict_start else ts >= F.to_timestamp(F.lit(start))
    out = bars.filter(lower & (ts <= F.to_timestamp(F.lit(end))))
    if columns:
        keep = ["symbol", "bar_ts"] + [c for c in columns if c not in ("symbol", "bar_ts")]
        out = out.select(*keep)
    out = out.orderBy("symbol", "bar_ts")
    return out.limit(limit) if limit is not None else out


def latest_bars(bars: DataFrame, n: int = 1440, value_col: str = "close_price") -> DataFrame:
    """The ``n`` newest bars per symbol, rank 1 = newest (top-k per group)."""
    w = Window.partitionBy("symbol").orderBy(F.col("bar_ts").desc())
    return (bars.select("symbol", "bar_ts", value_col)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("symbol", F.col("rank").cast("int"), "bar_ts", value_col))
