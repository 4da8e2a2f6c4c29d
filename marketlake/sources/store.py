"""Stored tables: versioned Parquet folders that later sessions open by name."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

WAREHOUSE_CONF = "spark.marketlake.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.marketlake.warehouse`` or ``<checkpoint dir>/warehouse``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/warehouse"


def store_table(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None, views: tuple[str, ...] = (),
                append: bool = False, beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and point the views at it.

    Each write goes to its own version folder, so a reader of the previous
    version is never disturbed and a retried write never mixes files. A row in
    the table's ``versions`` folder, written last, makes the version current
    for ``open_table`` in any session; the views ``name`` and ``views`` switch
    to it in this one. With ``append`` the new version also consists of all
    folders of the one before. Tables in ``beside`` belong to the version and
    become current together with it. A table has one writer at a time.
    """
    spark = df.sparkSession
    base = (root or warehouse_root(spark)).rstrip("/")
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/{name}/{version}")
    for part, rows in (beside or {}).items():
        rows.write.mode("errorifexists").parquet(f"{base}/{name}/{version}-{part}")
    before = _current_version(spark, f"{base}/{name}") if append else None
    folders = [*(before[1] if before else []), version]
    spark.range(1).select(F.lit(version).alias("version"), F.array(*map(F.lit, folders)).alias("folders")).write.mode(
        "append").parquet(f"{base}/{name}/versions")
    stored = _read_folders(spark, f"{base}/{name}", folders)
    for view in (name, *views):
        stored.createOrReplaceTempView(view)
    return stored


def _current_version(spark: SparkSession, base: str) -> tuple[str, list[str]] | None:
    """Name and folders of a table's newest version."""
    try:
        versions = spark.read.schema("version string, folders array<string>").parquet(f"{base}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = versions.agg(F.max_by(F.struct("version", "folders"), "version")).first()[0]
    return newest.version, newest.folders or [newest.version]


def _read_folders(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    # All folders share the columns of the first; its schema spares a look into every file.
    first = spark.read.parquet(f"{base}/{folders[0]}")
    if len(folders) == 1:
        return first
    parts = [first, *(spark.read.schema(first.schema).parquet(f"{base}/{folder}") for folder in folders[1:])]
    return reduce(DataFrame.unionByName, parts)


def open_table(spark: SparkSession, name: str, root: str | None = None, beside: str | None = None) -> DataFrame | None:
    """The current version of table ``name``, or the table stored ``beside`` it; None if there is none."""
    base = f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"
    current = _current_version(spark, base)
    if current is None:
        return None
    if beside is None:
        return _read_folders(spark, base, current[1])
    try:
        return spark.read.parquet(f"{base}/{current[0]}-{beside}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
