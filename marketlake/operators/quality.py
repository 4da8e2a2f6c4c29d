"""Trade file validation and object-store discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.epoch import epoch_digits, epoch_to_micros
from marketlake.sources.trades import base_name, file_month

TRADE_PREFIX = "landing/trades/"


def trade_quality_report(trades: DataFrame) -> DataFrame:
    """Per source file: lines, distinct ids, repeats, ids shared with other
    files, zero prices, missing volumes, epoch precision and late trades.

    ``shared_ids`` comes from one pass over distinct (file, symbol, id) with a
    count of files per trade, so no file is compared with every other.
    """
    t = trades.select("source_file", "symbol", "id", "price", "volume", "timestamp")
    month = file_month(F.col("source_file"))
    trade_month = F.date_format(F.timestamp_micros(epoch_to_micros(F.col("timestamp"))), "yyyy-MM")
    per_file = (t.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("price") == 0, 1)).alias("zero_prices"),
                     F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volumes"),
                     F.min(epoch_digits(F.col("timestamp"))).cast("int").alias("min_digits"),
                     F.max(epoch_digits(F.col("timestamp"))).cast("int").alias("max_digits"),
                     F.count(F.when(trade_month != month, 1)).alias("late_trades")))
    ids = t.select("source_file", "symbol", "id").distinct()
    files_per_trade = Window.partitionBy("symbol", "id")
    shared = (ids.withColumn("_files", F.count(F.lit(1)).over(files_per_trade))
              .groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("distinct_ids"),
                   F.count(F.when(F.col("_files") > 1, 1)).alias("shared_ids")))
    return (per_file.join(shared, "source_file")
            .select("source_file", month.alias("file_month"), "lines", "distinct_ids",
                    (F.col("lines") - F.col("distinct_ids")).alias("repeated_lines"),
                    "shared_ids", "zero_prices", "null_volumes", "min_digits", "max_digits",
                    "late_trades"))


def trade_file_candidates(listing: DataFrame, prefix: str = TRADE_PREFIX) -> DataFrame:
    """Trade CSV objects under the landing prefix (markers, temp files, notes and archives excluded)."""
    p = F.col("path")
    return (listing.filter(p.startswith(prefix) & p.endswith(".csv"))
            .withColumn("filename", base_name(p)))


def discover_new_files(listing: DataFrame, ledger: DataFrame, prefix: str = TRADE_PREFIX) -> DataFrame:
    """Listed trade files whose base name the ledger does not record (anti-join)."""
    loaded = ledger.select(base_name(F.col("filename")).alias("filename")).distinct()
    return (trade_file_candidates(listing, prefix).join(loaded, "filename", "left_anti")
            .select("path", "filename", "size_bytes", "modified_at"))
