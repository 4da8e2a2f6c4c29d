"""Naming, joining and filtering document tables."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables of a few numbers per row are copied to all tasks up to this many rows (about 100 MB in memory).
COPIED_ROWS = 1_000_000
TEXTS_PER_BATCH, BYTES_PER_BATCH = 1000, 16 << 20
_KEPT: dict[str, dict] = {}


def document_key() -> Column:
    """Hash of a document's id and text: tells apart texts that share an id, and is equal for repeated rows."""
    return F.xxhash64("doc_id", document_text())


def document_text() -> Column:
    """The whole text; a null text is empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts_for_python(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs``, to be read by Python functions in batches of bounded rows and bytes.

    Batches are held by Spark and by Python at the same time, so whole texts
    need smaller ones than numbers do. The settings are the session's.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return docs.select(*columns)


def kept_in_worker(owner: str) -> dict:
    """What ``owner`` keeps in this Python worker from one task to the next.

    Spark uses its workers again for other jobs, so whatever another owner
    left is dropped first.
    """
    if owner not in _KEPT:
        _KEPT.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _KEPT[owner] = {}
    return _KEPT[owner]


def copied_if_small(table: DataFrame, rows: int = COPIED_ROWS) -> DataFrame:
    """``table`` marked for copying to all tasks if it has at most ``rows`` rows; larger ones are joined by shuffling."""
    return F.broadcast(table) if table.count() <= rows else table


def without_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the documents named in ``keys`` (``doc_key``); all columns stay as they are."""
    named = copied_if_small(keys.select(F.col("doc_key").alias("named_key")).distinct())
    return docs.join(named, document_key() == F.col("named_key"), "left_anti")


def without_repeated_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` with a single row for each document whose ``doc_key`` stands in ``keys`` more than once."""
    repeated = keys.groupBy("doc_key").count().where("count > 1")
    if not repeated.take(1):
        return docs
    named = copied_if_small(repeated.select(F.col("doc_key").alias("named_key")))
    single = docs.join(named, document_key() == F.col("named_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return without_documents(docs, repeated).unionByName(single)
