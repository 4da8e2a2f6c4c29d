"""Near-duplicate documents by SimHash fingerprints compared in blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tables import (
    document_key, document_text, kept_in_worker, texts_for_python, without_documents, without_repeated_rows,
)
from marketlake.session import materialize
from marketlake.sources.tables import read_table

HASH_SEED = 42
BITS = 64
BLOCKS = 8
# Shingles hashed before their bits are added up; bounds the memory of a very long text.
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint of one UTF-8 text; bit i is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, shingles, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(start + CHUNK, shingles))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``doc_key`` and ``fingerprint`` (a signed long holding 64 bits) of every document.

    A-Z are lower-cased and words split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words, or null,
    has fingerprint zero.
    """
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("fingerprints")
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints, pa.int64())],
                                             names=["doc_id", "doc_key", "fingerprint"])

    texts = texts_for_python(docs, F.col("doc_id").cast("long"), document_key(), document_text().cast("binary"))
    return texts.mapInArrow(hash_texts, "doc_id long, doc_key long, fingerprint long")


def _linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first one it is connected to by steps of at most ``max_bits`` bits."""
    bits, label = members.view(np.uint64), np.arange(len(members))
    while True:
        new = label.copy()
        for start in range(0, len(members), 1024):
            near = np.bitwise_count(bits[start:start + 1024, None] ^ bits[None, :]) <= max_bits
            new[start:start + 1024] = np.where(near, label[None, :], len(members)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return members[label]
        label = new


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    The 64 bits are cut into eight blocks. Two fingerprints that differ in at
    most ``max_bits`` bits agree on at least ``8 - max_bits`` whole blocks, so
    they meet in the join on one choice of that many blocks. Members of a
    choice differ in the remaining ``8 * max_bits`` bits only, which bounds a
    group of distinct fingerprints; within it distances are verified and one
    link per member is returned instead of all pairs.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    width = BITS // BLOCKS
    keys = []
    for choice, kept in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        mask = sum(((1 << width) - 1) << (block * width) for block in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(choice).cast("short").alias("choice"),
                             F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    # Fingerprints are small but each gives many keys, so they are dealt to all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = prints.select("fingerprint").repartition(tasks, "fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*keys)).alias("key"))
    groups = blocks.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for members in frame["members"]:
                members = np.sort(members)
                first = _linked(members, max_bits)
                a.append(members[first != members])
                b.append(first[first != members])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return groups.select("members").mapInPandas(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group all documents by links between fingerprints at most ``max_bits`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest ``doc_id`` that links reach), ``doc_key``
    and ``keep``, which marks that document. Null and empty texts share
    fingerprint zero. Repeated rows stay, a null ``doc_id`` names a component
    only if it has no other, and an empty table gives no rows. Other columns
    are not read.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")).alias("first")
    classes = materialize(prints.groupBy("fingerprint").agg(first), "fingerprint-classes")
    nodes = connected_components(link_fingerprints(classes, max_bits))
    placed = classes.join(nodes, classes.fingerprint == nodes.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("kept")), "component").select(
        "fingerprint", "kept")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("kept.doc_id").alias("component_id"), "doc_key", (F.col("doc_key") == F.col("kept.doc_key")).alias("keep"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, with all columns of ``docs``: the one with the smallest ``doc_id``."""
    groups = materialize(near_duplicates(docs, shingle_words, max_bits).select("doc_key", "keep"), "near-duplicates")
    kept = without_documents(docs, groups.where("not keep"))
    return without_repeated_rows(kept, groups.where("keep"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
