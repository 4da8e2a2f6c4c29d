"""Mixing document sources to target weights with a bound on repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import copied_if_small, document_key, document_text, without_repeated_rows
from marketlake.session import materialize
from marketlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)
SEED = 42
# Documents per stretch of a source's shuffled order; a stretch is summed up in one task.
STRETCH_DOCS = 5_000


def source_targets(sizes: DataFrame, weights: DataFrame, total: float | None = None,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share ``total`` words among sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and ``weight``. Sources above their limit are clamped to it and what they
    leave is shared among the others by weight, until no target is above its
    limit. ``total`` defaults to the sum of all sizes; if all limits together
    are smaller, every source ends at its limit. Sources without a positive
    weight get nothing. Returns ``sizes`` with ``target``.
    """
    plan = materialize(sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(
        F.col("named")), "left").select("source", F.col("source_size").cast("double").alias("source_size"),
                                        F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias(
                                            "weight")), "source-weights")
    limit = F.col("source_size") * max_epochs
    if total is None:
        total = plan.agg(F.sum("source_size")).first()[0] or 0.0
    # Sources are clamped once the level (words per unit of weight) passes limit / weight; each pass raises it.
    level, clamped = 0.0, -1
    while True:
        full = (F.col("weight") > 0) & (limit <= F.col("weight") * level)
        count, words, weight = plan.agg(F.count_if(full), F.sum(F.when(full, limit)),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        if count == clamped or not weight:
            break
        level, clamped = (total - (words or 0.0)) / weight, count
    target = F.least(F.col("weight") * level, limit) if weight else F.when(F.col("weight") > 0, limit).otherwise(0.0)
    return plan.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """How often each document is taken so that every source's words come near its target.

    Returns ``doc_id``, ``doc_key`` (hash of id and text), ``size``
    (words between ASCII white space; 0 for null), ``source_size``, ``target``
    and ``copies``. All documents of a source are repeated as often as its
    target holds the source whole; the rest is filled with one more copy of
    documents in an order that ``seed`` shuffles, up to half a document from
    the target. Equal input and seed give equal copies. A null source is a
    source of its own; repeated rows count one by one.
    """
    sized = materialize(docs.select(
        "doc_id", "source", document_key().alias("doc_key"),
        F.regexp_count(document_text(), F.lit(WORD)).cast("long").alias("size")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(totals.drop("docs"), weights, total, max_epochs)
    by_source = targets.join(totals.select(F.col("source").alias("named"), "docs"), F.col("source").eqNullSafe(
        F.col("named"))).select(
        F.xxhash64("source", F.col("source").isNull()).alias("source_key"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("epochs"),
        F.ceil(F.col("docs") / STRETCH_DOCS).alias("stretches"))
    # The shuffled order is cut into stretches, so that a large source is summed up by many tasks.
    place = F.pmod(F.xxhash64("doc_key", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    placed = sized.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())).join(
        by_source, "source_key").withColumn("place", place).withColumn(
        "stretch", F.floor(F.col("place") * F.col("stretches"))).repartition("source_key", "stretch")
    ahead = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("source_key", "stretch").agg(F.sum("size").alias("words")).select(
        "source_key", "stretch", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("words_ahead"))
    within = Window.partitionBy("source_key", "stretch").orderBy("place", "doc_key").rowsBetween(
        Window.unboundedPreceding, -1)
    middle = F.col("words_ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    part = (F.col("epochs") - F.floor("epochs")) * F.col("source_size")
    return placed.join(before, ["source_key", "stretch"]).select(
        "doc_id", "doc_key", "size", "source_size", "target",
        (F.floor("epochs") + (middle < part).cast("long")).alias("copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Weights for the sources of ``docs`` in code point order, null last, repeating ``cycle``."""
    # One row per source, so one short sort.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.element_at(
        F.array(*map(F.lit, cycle)), (order % len(cycle) + 1).cast("int")).alias("weight"))


def take_mix(docs: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS,
             seed: int = SEED) -> DataFrame:
    """The mix itself: ``docs``, with all their columns, each as often as ``mix_sources`` takes it."""
    mix = materialize(mix_sources(docs, weights, total, max_epochs, seed).select("doc_key", "copies"), "mix")
    taken = mix.groupBy("doc_key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0").select(
        F.col("doc_key").alias("named_key"), F.sequence(F.lit(1), "copies").alias("turns"))
    single = without_repeated_rows(docs, mix)
    return single.join(copied_if_small(taken), document_key() == F.col("named_key")).select(
        *(single[name] for name in docs.columns), F.explode("turns").alias("turn_of_copy")).drop("turn_of_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 1, 2, 3 in turn and none is repeated more than three times."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
