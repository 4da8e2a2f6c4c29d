"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import copied_if_small
from marketlake.session import materialize, scratch_path
from marketlake.sources.tables import read_table

SHARD_BYTES = 64 << 20
# Hash bits that one level of the directory can split by; a hash has room for five levels.
LEVEL_BITS, HASH_BITS = 12, 60
# All shards start as this one; the hash bits that a shard covers follow in its name.
ROOT = "s"
# Text that one task writes, as whole shards.
TASK_BYTES = 4 * SHARD_BYTES


def _prefix(cell: Column, bits: int) -> Column:
    """The first ``bits`` of a cell's LEVEL_BITS bits, as text."""
    return F.lpad(F.bin(F.shiftright(cell, LEVEL_BITS - bits)), bits, "0") if bits else F.lit("")


def _cell(level: int) -> Column:
    """The hash bits that a level of the directory looks at; those of ``row_hash`` follow those of ``key_hash``."""
    depth = level * LEVEL_BITS
    shift = HASH_BITS - LEVEL_BITS - depth % HASH_BITS
    return F.shiftrightunsigned("key_hash" if depth < HASH_BITS else "row_hash", shift).bitwiseAND((1 << LEVEL_BITS) - 1)


def _directory_level(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Where the cells of all open buckets go: ``parent``, ``cell`` and ``place``, null if the cell is still too large."""
    # At most 4,096 cells for each open bucket, so its directory is worked out in one short task.
    cells = rows.groupBy("parent", "cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    choices = []
    for bits in range(LEVEL_BITS + 1):
        bucket = Window.partitionBy("parent", F.shiftright("cell", LEVEL_BITS - bits))
        fits = (F.sum("bytes").over(bucket) <= max_bytes) | (F.sum("n").over(bucket) <= 1)
        choices.append(F.when(fits, F.concat("parent", _prefix(F.col("cell"), bits))))
    return materialize(cells.select("parent", "cell", F.coalesce(*choices).alias("place")), "shard-directory")


def assign_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard`` to ``rows``, which have ``bytes`` and the hashes ``key_hash`` and ``row_hash``.

    A shard is the set of rows whose hash bits start with those in its name.
    All rows start in one bucket; a bucket above ``max_bytes`` splits on its
    next bit, the others stay as they are. Rows that share a key part by
    ``row_hash``. Rows find their shard through the directory, so they are not
    shuffled; ``rows`` is read once per level and should be a stored table.
    """
    columns, level = rows.columns, 0
    rows = rows.withColumns({"shard": F.lit(None).cast("string"), "parent": F.lit(ROOT)})
    while True:
        rows = rows.withColumn("cell", _cell(level))
        directory = _directory_level(rows.where("shard is null"), max_bytes)
        rows = rows.join(copied_if_small(directory), ["parent", "cell"], "left").select(
            *columns, F.coalesce("shard", "place").alias("shard"),
            F.when(F.coalesce("shard", "place").isNull(), F.concat("parent", _prefix(F.col("cell"), LEVEL_BITS))).alias("parent"))
        if not directory.where("place is null").take(1):
            return rows.drop("parent")
        level += 1


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, a subfolder with one file per shard, and return them as read from there.

    All columns stay as they are; ``shard`` is added, and replaces a column of
    that name. Every shard holds at most ``max_bytes`` of text in UTF-8, except
    one that consists of a single longer document. Null texts have no bytes.
    Documents keep their shard when others are added, unless it outgrows the
    limit. Repeated rows, and rows without an id, are placed one by one. An
    empty table has no shards.
    """
    def top_bits(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - HASH_BITS)

    # Stored once, because row numbers can differ from one reading of a table to the next.
    columns = [F.col(f"`{name}`") for name in docs.columns if name.lower() != "shard"]
    rows = materialize(docs.select(
        F.struct(*columns).alias("document"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("bytes"),
        top_bits(F.col("doc_id")).alias("key_hash"), top_bits(F.monotonically_increasing_id()).alias("row_hash")),
        "documents-to-shard")
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                (rows.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES)
    assign_shards(rows, max_bytes).select("document.*", "shard").repartition(tasks, "shard").write.partitionBy(
        "shard").parquet(path)
    return spark.read.schema(docs.select(*columns, F.lit("").alias("shard")).schema).parquet(path)


def shard_documents(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the shards of ``docs`` and report what they hold: ``doc_id``, ``bytes``, ``shard``, ``shard_bytes`` and ``file``.

    There is one row for every row of ``docs``; see ``write_shards``.
    """
    written = write_shards(docs, scratch_path(docs.sparkSession, "shards"), max_bytes).select(
        "doc_id", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("bytes"), "shard",
        F.col("_metadata.file_path").alias("file"))
    sizes = written.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return written.join(copied_if_small(sizes), "shard").select("doc_id", "bytes", "shard", "shard_bytes", "file")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of at most 64 MiB of text for all documents."""
    return shard_documents(read_table(spark, data_dir, "documents"))
