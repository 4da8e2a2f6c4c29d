"""Readers for the stored input tables.

Each reader selects only the columns a job needs so that Parquet column
pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table.

    All bar, day, week and month boundaries are UTC, so the session time
    zone is pinned to UTC before any job reads its inputs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Short name for a stored table's place and files; it changes when a file is added or replaced."""
    files = (spark.read.format("binaryFile").load(table_path(data_dir, name))
             .select("path", "modificationTime", "length"))
    return files.agg(F.sha2(F.sum(F.xxhash64("*").cast("decimal(38,0)")).cast("string"), 256)).first()[0][:16]
