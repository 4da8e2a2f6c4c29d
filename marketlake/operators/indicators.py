"""Window-based technical indicators on one series per symbol.

Windows count rows, not elapsed time, and a windowed value is NULL until
the frame holds the full number of non-null inputs.  ``close_series``
gives the usual input: daily bars with a close, empty days skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.stats import SQRT_365, paired

ORDER = "day"


def series_window(order: str = ORDER, part: tuple[str, ...] = ("symbol",)) -> Window:
    return Window.partitionBy(*part).orderBy(order)


def trailing(n: int, order: str = ORDER, part: tuple[str, ...] = ("symbol",)) -> Window:
    return series_window(order, part).rowsBetween(-(n - 1), 0)


def full_avg(col: Column, n: int, order: str = ORDER, part: tuple[str, ...] = ("symbol",)) -> Column:
    """Mean of the last ``n`` rows; NULL unless all ``n`` values are present."""
    w = trailing(n, order, part)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def full_std(col: Column, n: int, order: str = ORDER, part: tuple[str, ...] = ("symbol",)) -> Column:
    """Sample std of the last ``n`` rows; NULL unless all ``n`` values are present."""
    w = trailing(n, order, part)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def trailing_std(x: np.ndarray, n: int) -> np.ndarray:
    """Sample deviation of the last ``n`` values at every place; NaN before there are ``n`` or if one is missing.

    Values are cut into blocks of ``n``, so a window is the end of one block
    and the beginning of the next. Both have running sums, one taken backwards
    and each relative to a value of its own; no large sums are subtracted, so
    small deviations keep their digits.
    """
    blocks = np.full((-(-len(x) // n), n), np.nan)
    blocks.flat[:len(x)] = x
    count = np.arange(1, n + 1)

    def running(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = values - values[:, :1]
        total = np.cumsum(apart, axis=1)
        return values[:, :1] + total / count, np.cumsum(apart ** 2, axis=1) - total ** 2 / count

    mean, spread = running(blocks)
    mean_before, spread_before = (part[:-1, -2::-1] for part in running(blocks[:, ::-1]))
    spread[1:, :-1] += spread_before + (mean[1:, :-1] - mean_before) ** 2 * (count * (n - count) / n)[:-1]
    spread[:1, :-1] = np.nan
    return np.sqrt(np.maximum(spread, 0) / (n - 1)).ravel()[:len(x)]


def trailing_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the last ``n`` values at every place; NaN before there are ``n`` or if one is missing."""
    means = np.full(len(x), np.nan)
    if len(x) >= n:
        means[n - 1:] = np.lib.stride_tricks.sliding_window_view(x, n).mean(axis=1)
    return means


def with_long_std(df: DataFrame, col: str, windows: dict[str, int], order: str, part: tuple[str, ...]) -> DataFrame:
    """Like ``full_std`` for several long windows, at a cost per row that does not depend on their length.

    The rows of a ``part`` are held by one task at a time and should be bounded.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        x = rows[col].cast(pa.float64()).to_numpy()
        for name, n in windows.items():
            rows = rows.append_column(name, pa.array(trailing_std(x, n), from_pandas=True))
        return rows

    fields = [*df.schema.fields, *(T.StructField(name, T.DoubleType()) for name in windows)]
    return df.groupBy(*part).applyInArrow(run, T.StructType(fields))


def full_corr(x: Column, y: Column, n: int, order: str = ORDER) -> Column:
    """Rolling Pearson correlation; NULL unless all ``n`` rows hold both values
    or when either side has zero variance in the window."""
    w = trailing(n, order)
    px, py = paired(x, y)
    den = F.stddev_samp(px).over(w) * F.stddev_samp(py).over(w)
    return F.when((F.count(px).over(w) == n) & (den > 0), F.covar_samp(px, py).over(w) / den)


def close_series(daily: DataFrame) -> DataFrame:
    """Daily bars with a close, in day order (empty days skipped)."""
    return daily.filter(F.col("close_price").isNotNull())


def sma(col: str, n: int, order: str = ORDER) -> Column:
    return full_avg(F.col(col), n, order)


def bollinger(col: str, n: int = 50, k: float = 2.0, order: str = ORDER,
              part: tuple[str, ...] = ("symbol",)) -> tuple[Column, Column, Column]:
    mid = full_avg(F.col(col), n, order, part)
    sd = full_std(F.col(col), n, order, part)
    return mid, mid + k * sd, mid - k * sd


def with_rsi(df: DataFrame, col: str = "close_price", period: int = 14, order: str = ORDER,
             out: str = "rsi", part: tuple[str, ...] = ("symbol",)) -> DataFrame:
    w = series_window(order, part)
    df = df.withColumn("_d", F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0)))
    g = full_avg(F.greatest(F.col("_d"), F.lit(0.0)), period, order, part)
    loss = full_avg(F.greatest(-F.col("_d"), F.lit(0.0)), period, order, part)
    return (df.withColumn("_g", g).withColumn("_l", loss)
            .withColumn(out, F.when(F.col("_g") + F.col("_l") > 0,
                                    100 * F.col("_g") / (F.col("_g") + F.col("_l"))))
            .drop("_d", "_g", "_l"))


def with_adx(df: DataFrame, period: int = 14, order: str = ORDER) -> DataFrame:
    """True range, ATR, directional indicators and ADX, all with simple means.

    +DM and -DM are not mutually exclusive and are NULL on the first row, so
    the DIs start at row ``period+1`` and ADX at row ``2*period``.
    """
    w = series_window(order)
    h, low, c = F.col("max_price"), F.col("min_price"), F.col("close_price")
    ph, pl, pc = F.lag("max_price").over(w), F.lag("min_price").over(w), F.lag("close_price").over(w)
    df = (df.withColumn("_ph", ph).withColumn("_pl", pl).withColumn("_pc", pc)
          .withColumn("tr", F.when(F.col("_pc").isNull(), h - low)
                      .otherwise(F.greatest(h - low, F.abs(h - F.col("_pc")), F.abs(low - F.col("_pc")))))
          # greatest() skips NULL, so the first row's movements are kept NULL explicitly
          .withColumn("_pdm", F.when(F.col("_ph").isNotNull(), F.greatest(h - F.col("_ph"), F.lit(0.0))))
          .withColumn("_mdm", F.when(F.col("_pl").isNotNull(), F.greatest(F.col("_pl") - low, F.lit(0.0)))))
    df = (df.withColumn("atr", full_avg(F.col("tr"), period, order))
          .withColumn("_apdm", full_avg(F.col("_pdm"), period, order))
          .withColumn("_amdm", full_avg(F.col("_mdm"), period, order)))
    atr = F.col("atr")
    df = (df.withColumn("plus_di", F.when(atr != 0, 100 * F.col("_apdm") / atr))
          .withColumn("minus_di", F.when(atr != 0, 100 * F.col("_amdm") / atr)))
    s = F.col("plus_di") + F.col("minus_di")
    df = df.withColumn("dx", F.when(s != 0, 100 * F.abs(F.col("plus_di") - F.col("minus_di")) / s))
    df = df.withColumn("adx", full_avg(F.col("dx"), period, order))
    return df.drop("_ph", "_pl", "_pc", "_pdm", "_mdm", "_apdm", "_amdm")


def with_obv(df: DataFrame, order: str = ORDER) -> DataFrame:
    """On-balance volume from the second row on, and its ratio to the symbol's maximum."""
    w = series_window(order)
    step = F.col("total_volume") * F.signum(F.col("close_price") - F.lag("close_price").over(w))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    df = (df.withColumn("_rn", F.row_number().over(w))
          .withColumn("_step", step)
          .withColumn("obv", F.when(F.col("_rn") > 1,
                                    F.sum(F.coalesce(F.col("_step"), F.lit(0.0))).over(running))))
    mx = F.max("obv").over(Window.partitionBy("symbol"))
    return (df.withColumn("_mx", mx)
            .withColumn("obv_to_max", F.when(F.col("_mx") != 0, F.col("obv") / F.col("_mx")))
            .drop("_rn", "_step", "_mx"))


def volume_ratio(n: int, order: str = ORDER) -> Column:
    mean = full_avg(F.col("total_volume"), n, order)
    return F.when(mean != 0, F.col("total_volume") / mean)


def market_regime(sma_fast: Column, sma_slow: Column) -> Column:
    return (F.when(sma_fast > sma_slow, "bullish").when(sma_fast < sma_slow, "bearish")
            .otherwise("neutral"))


def regime_spans(regimes: DataFrame, order: str = ORDER) -> DataFrame:
    """Maximal runs of consecutive rows with one regime (gaps and islands)."""
    w = series_window(order)
    changed = F.when(F.lag("regime").over(w).isNull() | (F.lag("regime").over(w) != F.col("regime")), 1).otherwise(0)
    runs = (regimes.withColumn("_chg", changed)
            .withColumn("span_no", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("symbol", "span_no")
            .agg(F.first("regime").alias("regime"), F.min(order).alias("start_day"),
                 F.max(order).alias("end_day"), F.count(F.lit(1)).alias("rows"))
            .select("symbol", F.col("span_no").cast("int"), "regime", "start_day", "end_day", "rows"))


def annualized_volatility(col: str, n: int, order: str = ORDER, factor: float = SQRT_365) -> Column:
    return full_std(F.col(col), n, order) * factor


def calendar_flags(day: Column) -> dict[str, Column]:
    """Weekday (Monday = 0), month, quarter and the weekend / month-end / quarter-end flags."""
    dow = F.weekday(day)
    month = F.month(day)
    return {
        "day_of_week": dow.cast("int"),
        "month": month.cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "is_month_end": F.when(F.last_day(day) == day, 1).otherwise(0).cast("int"),
        "is_quarter_end": F.when((F.last_day(day) == day) & (month % 3 == 0), 1).otherwise(0).cast("int"),
    }


def cyclical(day: Column) -> dict[str, Column]:
    """sin/cos of the weekday over 7 and the month over 12."""
    import math
    dow = F.weekday(day)
    month = F.month(day)
    return {
        "day_sin": F.sin(2 * math.pi * dow / 7), "day_cos": F.cos(2 * math.pi * dow / 7),
        "month_sin": F.sin(2 * math.pi * month / 12), "month_cos": F.cos(2 * math.pi * month / 12),
    }


def time_features(ts: Column) -> dict[str, Column]:
    """Hour, weekday with Sunday = 0 and month of a bar time (UTC)."""
    return {"hour": F.hour(ts).cast("int"),
            "day_of_week": (F.dayofweek(ts) - 1).cast("int"),
            "month": F.month(ts).cast("int")}


def with_row_numbers(df: DataFrame, order: str, period: Column | None = None) -> DataFrame:
    """Add ``_rn``: each symbol's row number (from 1) in ``order``.

    Counts per (symbol, period) and their running sum form a table of one row
    per period; rows are numbered within their period and offset by it, so no
    step sorts a whole symbol in one task.
    """
    period = period if period is not None else F.date_trunc("month", F.col(order))
    df = df.withColumn("_period", period)
    counts = df.groupBy("symbol", "_period").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("symbol").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    within = Window.partitionBy("symbol", "_period").orderBy(order)
    numbered = (df.join(offsets, ["symbol", "_period"])
                .withColumn("_rn", F.col("_start") + F.row_number().over(within))
                .drop("_start", "_period"))
    return numbered


def with_row_chunks(df: DataFrame, order: str, chunk_rows: int, overlap: int,
                    period: Column | None = None) -> DataFrame:
    """Number each symbol's rows (``_rn`` from 1) and cut them into chunks of
    ``chunk_rows`` rows, repeating the last ``overlap`` rows of every chunk at
    the head of the next one (flag ``_ov``).

    Row windows of up to ``overlap`` rows evaluated per ``(symbol, _chunk)``
    then equal the per-symbol result on the non-repeated rows, while a
    symbol's history is spread over many tasks.  Row numbers come from
    per-(symbol, period) counts and their running sum (a table of one row per
    period), so no step sorts a whole symbol in one task.
    """
    numbered = with_row_numbers(df, order, period)
    chunk = F.floor((F.col("_rn") - 1) / chunk_rows)
    # a row is needed by every later chunk that starts at most ``overlap`` rows after it
    last_needed = F.floor((F.col("_rn") - 1 + overlap) / chunk_rows)
    copies = F.transform(F.sequence(chunk, last_needed),
                         lambda c: F.struct(c.alias("c"), (c != chunk).alias("ov")))
    return (numbered.select("*", F.explode(copies).alias("_copy"))
            .select(*numbered.columns, F.col("_copy.c").alias("_chunk"), F.col("_copy.ov").alias("_ov")))
