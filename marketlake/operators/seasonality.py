"""Seasonality of daily returns: calendar effects, event windows and spectra."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.stats import SQRT_365


def _returns(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "day", "daily_return").filter(F.col("daily_return").isNotNull())


def monthly_return_matrix(daily: DataFrame) -> DataFrame:
    """Mean daily return per symbol, year and month."""
    return (_returns(daily)
            .groupBy("symbol", F.year("day").cast("int").alias("year"),
                     F.month("day").cast("int").alias("month"))
            .agg(F.avg("daily_return").alias("mean_return"), F.count("daily_return").alias("days")))


def weekday_returns(daily: DataFrame) -> DataFrame:
    """Mean and sample std of daily return per weekday (Monday = 0)."""
    return (_returns(daily).groupBy("symbol", F.weekday("day").cast("int").alias("weekday"))
            .agg(F.count("daily_return").alias("n"), F.avg("daily_return").alias("mean_return"),
                 F.stddev_samp("daily_return").alias("std_return")))


def month_returns(daily: DataFrame) -> DataFrame:
    """Mean and sample std of daily return per calendar month, all years pooled."""
    return (_returns(daily).groupBy("symbol", F.month("day").cast("int").alias("month"))
            .agg(F.count("daily_return").alias("n"), F.avg("daily_return").alias("mean_return"),
                 F.stddev_samp("daily_return").alias("std_return")))


def weekday_volatility(daily: DataFrame, factor: float = SQRT_365) -> DataFrame:
    """Annualised std of daily return per weekday, for weekdays with two or more returns."""
    return (_returns(daily).groupBy("symbol", F.weekday("day").cast("int").alias("weekday"))
            .agg(F.count("daily_return").alias("_n"), F.stddev_samp("daily_return").alias("_s"))
            .filter(F.col("_n") >= 2)
            .select("symbol", "weekday", (F.col("_s") * factor).alias("volatility")))


def event_study(daily: DataFrame, events: DataFrame, window: int = 30) -> DataFrame:
    """Mean return at each day offset around events, with the cumulative path.

    Event days are expanded into their offsets and equi-joined to the daily
    rows; an event is used for a symbol only when its whole window lies in
    the symbol's (gap-filled, hence contiguous) daily history.
    """
    span = 2 * window + 1
    offsets = (events.select("event_date").distinct()
               .select("event_date", F.explode(F.sequence(F.lit(-window), F.lit(window))).alias("offset"))
               .withColumn("day", F.date_add(F.col("event_date"), F.col("offset"))))
    hits = daily.select("symbol", "day", "daily_return").join(offsets, "day")
    per_event = Window.partitionBy("symbol", "event_date")
    used = hits.withColumn("_rows", F.count(F.lit(1)).over(per_event)).filter(F.col("_rows") == span)
    agg = (used.groupBy("symbol", "offset")
           .agg(F.countDistinct("event_date").alias("events"),
                F.avg("daily_return").alias("mean_return")))
    path = Window.partitionBy("symbol").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    factor = 1 + F.coalesce(F.col("mean_return"), F.lit(0.0)) / 100
    return (agg.withColumn("_cum", F.product(factor).over(path) - 1)
            .select("symbol", F.col("offset").cast("int"), "events", "mean_return",
                    F.when(F.col("mean_return").isNotNull(), F.col("_cum")).alias("cumulative")))


PERIODOGRAM_SCHEMA = "symbol string, k int, frequency double, period double, power double"


def _periodogram(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    x = pdf["daily_return"].to_numpy(dtype="float64")
    n = len(x)
    if n < 4:
        return pd.DataFrame(columns=["symbol", "k", "frequency", "period", "power"])
    spec = np.fft.rfft(x - x.mean())
    k = np.arange(1, n // 2 + 1)
    power = 2.0 * np.abs(spec[k]) ** 2 / n
    if n % 2 == 0:
        power[-1] /= 2.0
    return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "k": k.astype("int32"),
                         "frequency": k / n, "period": n / k, "power": power})


def periodogram(daily: DataFrame) -> DataFrame:
    """One-sided power spectrum of mean-removed daily returns per symbol.

    Each symbol's series is one calendar-bounded group (one row per day), so
    the FFT runs per symbol in parallel across tasks.
    """
    return _returns(daily).groupBy("symbol").applyInPandas(_periodogram, PERIODOGRAM_SCHEMA)


def dominant_periods(spectrum: DataFrame, top: int = 5) -> DataFrame:
    """Strongest interior peaks of a spectrum; a flat top counts once at its middle."""
    w = Window.partitionBy("symbol").orderBy("k")
    runs = (spectrum.withColumn("_new", F.when(F.lag("power").over(w).isNull()
                                               | (F.lag("power").over(w) != F.col("power")), 1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    ends = spectrum.groupBy("symbol").agg(F.min("k").alias("_kmin"), F.max("k").alias("_kmax"))
    plateaus = (runs.groupBy("symbol", "_run")
                .agg(F.min("k").alias("_k0"), F.max("k").alias("_k1"), F.first("power").alias("power")))
    rw = Window.partitionBy("symbol").orderBy("_run")
    peaks = (plateaus.withColumn("_prev", F.lag("power").over(rw))
             .withColumn("_next", F.lead("power").over(rw))
             .join(ends, "symbol")
             .filter((F.col("_k0") > F.col("_kmin")) & (F.col("_k1") < F.col("_kmax"))
                     & (F.col("power") > F.col("_prev")) & (F.col("power") > F.col("_next")))
             .withColumn("k", F.floor((F.col("_k0") + F.col("_k1")) / 2).cast("int")))
    rank = Window.partitionBy("symbol").orderBy(F.col("power").desc(), F.col("k"))
    top_peaks = peaks.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= top)
    return (top_peaks.join(spectrum.select("symbol", "k", "period"), ["symbol", "k"])
            .select("symbol", F.col("rank").cast("int"), "k", "period", "power"))
