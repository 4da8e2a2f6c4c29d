"""Live bar files written by capture processes: header CSVs and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a live bar record, in file order.
LIVE_BAR_SCHEMA = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("human_time", T.StringType()),
    T.StructField("volume_sum", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
])
LIVE_BAR_COLUMNS = [f.name for f in LIVE_BAR_SCHEMA.fields]
# Capture file names: capture-<capture_id>-<SYMBOL>.<ext>
CAPTURE_NAME = r"capture-(\d+)-([^./]+)\.[a-z]+$"


def capture_file_name(capture_id: int, symbol: str, ext: str) -> str:
    return f"capture-{capture_id}-{symbol}.{ext}"


def _capture_fields(df: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return (df.withColumn("capture_id", F.regexp_extract(name, CAPTURE_NAME, 1).cast("bigint"))
              .withColumn("symbol", F.regexp_extract(name, CAPTURE_NAME, 2)))


def read_live_bars(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed bars from live bar header CSVs; every line is kept, values uncorrected."""
    df = spark.read.schema(LIVE_BAR_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(paths)
    df = _capture_fields(df)
    return df.select("capture_id", "symbol", F.timestamp_seconds(F.col("timestamp")).alias("bar_ts"),
                     "human_time", F.col("volume_sum").alias("total_volume"), "max_price", "open_price")


def json_to_csv(spark: SparkSession, json_paths: str | list[str], out_dir: str) -> DataFrame:
    """Convert live bar JSON exports (an array of objects or one object) to header CSVs.

    Writes one CSV per JSON file below ``out_dir/source=<file>``, rows in file
    order, columns in record key order; returns the rows that were written.
    """
    df = spark.read.schema(LIVE_BAR_SCHEMA).option("multiLine", "true").option("mode", "FAILFAST").json(json_paths)
    df = (df.withColumn("source", F.col("_metadata.file_name"))
            .withColumn("_pos", F.monotonically_increasing_id()))
    (df.repartition("source").sortWithinPartitions("source", "_pos")
       .select(*LIVE_BAR_COLUMNS, "source")
       .write.partitionBy("source").option("header", "true").csv(out_dir))
    return df.drop("_pos")


def read_converted_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read back the CSVs written by :func:`json_to_csv`, with the capture id."""
    df = spark.read.schema(T.StructType(LIVE_BAR_SCHEMA.fields + [T.StructField("source", T.StringType())])) \
        .option("header", "true").csv(out_dir)
    return df.select(F.regexp_extract("source", CAPTURE_NAME, 1).cast("bigint").alias("capture_id"),
                     *LIVE_BAR_COLUMNS)
