"""Trade inputs: the stored trade table and headerless monthly trade CSVs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.epoch import epoch_to_micros
from marketlake.session import materialize

# Column layout of an exchange trade CSV (no header), in file order.
TRADE_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("is_best_match", T.BooleanType()),
])
TRADE_CSV_COLUMNS = [f.name for f in TRADE_CSV_SCHEMA.fields]


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path or object key."""
    return F.substring_index(path, "/", -1)


def symbol_from_file(name: Column) -> Column:
    """Symbol of a ``<SYMBOL>-trades-YYYY-MM-<nn>.csv`` file: text before '-trades-'."""
    return F.substring_index(name, "-trades-", 1)


def file_month(name: Column) -> Column:
    """The ``YYYY-MM`` of a trade file name."""
    return F.regexp_extract(name, r"-trades-(\d{4}-\d{2})", 1)


# A table of file ranks up to this many rows (under 100 MB) is copied to all tasks.
COPIED_FILES = 1_000_000


def file_ranks(trades: DataFrame) -> DataFrame:
    """``(source_file, _file_rank)``: a BIGINT that orders the file names.

    The distinct file names are range-sorted across tasks and numbered with
    ``monotonically_increasing_id``, which grows with the sort order. The
    table is stored once, so both joins see the same ranks, and its known size
    decides whether it is copied to the trades, which then stay where they are.
    """
    ranks = materialize(trades.select("source_file").distinct().orderBy("source_file")
                        .withColumn("_file_rank", F.monotonically_increasing_id()), "file-ranks")
    return F.broadcast(ranks) if ranks.count() <= COPIED_FILES else ranks


def first_copy(trades: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (symbol, id) with ``columns`` taken from the copy in the
    smallest file name, plus that ``source_file``.

    Every column is a ``min_by`` on the numeric file rank, so the reduction
    stays a hash aggregate with a map-side partial step (a string ordering
    key would force a sort of every trade).
    """
    ranks = file_ranks(trades)
    ranked = trades.join(ranks, "source_file")
    picked = (ranked.groupBy("symbol", "id")
              .agg(*[F.min_by(c, "_file_rank").alias(c) for c in columns],
                   F.min("_file_rank").alias("_file_rank")))
    return picked.join(ranks, "_file_rank").drop("_file_rank")


def ticks(trades: DataFrame) -> DataFrame:
    """Trades reduced to ``(symbol, id, t_us, price, volume)``, one row per (symbol, id).

    Repeated lines within a file are copies; a trade that also appears in
    another file takes its values from the file with the smallest name, the
    same rule the trades table uses.
    """
    t = trades.select("symbol", "id", "source_file", "price", "volume",
                      epoch_to_micros(F.col("timestamp")).alias("t_us"))
    ranks = file_ranks(t)
    return (t.join(ranks, "source_file").groupBy("symbol", "id")
            .agg(*[F.min_by(c, "_file_rank").alias(c) for c in ("t_us", "price", "volume")]))


def read_trade_csv(spark: SparkSession, paths: list[str] | str,
                   recursive: bool = False) -> DataFrame:
    """Headerless trade CSVs with the fixed schema, plus ``source_file`` and ``symbol``.

    Malformed lines fail the read instead of silently turning into NULLs.
    """
    reader = (spark.read.schema(TRADE_CSV_SCHEMA)
              .option("header", "false").option("mode", "FAILFAST"))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    df = reader.csv(paths)
    name = base_name(F.col("_metadata.file_path"))
    return (df.withColumn("source_file", name)
              .withColumn("symbol", symbol_from_file(F.col("source_file"))))
