"""Exact search for the highest inner products, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import materialize
from marketlake.sources.tables import read_table

TOP_K, QUERY_STEP = 5, 50
LEVELS = 256
# Vectors in a block, and vector components in the blocks and in the queries that one task compares at a time.
BLOCK_ROWS, PART_COMPONENTS = 512, 1 << 21
NO_SCORE = -(1 << 62)
PACKED = "dims int, part long, ids binary, vectors binary"


def quantized(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: every component as ``floor(256 * x)``.

    Vectors that are null, empty or hold a null or non-finite component are
    left out; repeated rows count once.
    """
    number = F.col("embedding").cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(number, lambda x: F.floor(x * LEVELS)).alias("vector")).distinct()


def pack_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS, part_components: int = PART_COMPONENTS) -> DataFrame:
    """Pack vectors into blocks that each cover a range of ``vec_id``: ``dims``, ``part``, ``ids``, ``vectors``.

    A part numbers the blocks that are searched together. Only vectors of one
    length share a block.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, filled, last, ids, rows = TaskContext.get().partitionId() << 32, 0, 0, [], []

        def block() -> pd.DataFrame:
            return pd.DataFrame({"dims": [last], "part": [part], "ids": [np.array(ids, np.int64).tobytes()],
                                 "vectors": [np.array(rows, np.int64).tobytes()]})

        for frame in frames:
            for vec_id, vector in zip(frame["vec_id"], frame["vector"]):
                if rows and (len(rows) == block_rows or len(vector) != last):
                    yield block()
                    filled += len(rows) * last
                    ids, rows = [], []
                    if filled >= part_components or len(vector) != last:
                        part, filled = part + 1, 0
                last = len(vector)
                ids.append(vec_id)
                rows.append(vector)
        if rows:
            yield block()

    ordered = vectors.withColumn("dims", F.size("vector")).where("vec_id is not null").repartitionByRange(
        "dims", "vec_id").sortWithinPartitions("dims", "vec_id")
    return materialize(ordered.select("vec_id", "vector").mapInPandas(pack, PACKED), "vector-blocks")


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int64).reshape(-1, row.dims)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and ids per query, by score, then smaller id; NO_SCORE fills up.

    A block's bound for a query is the sum over components of the largest
    product that the block's extremes allow. Each query visits its blocks from
    the highest bound down and stops once the bound is below its k-th score.
    """
    scores, ids = np.full((len(queries), k), NO_SCORE), np.zeros((len(queries), k), np.int64)
    highs, lows = (np.stack([edge(vectors, axis=0) for _, vectors in blocks]) for edge in (np.max, np.min))
    bounds = _products(np.maximum(queries, 0), highs) + _products(np.minimum(queries, 0), lows)
    order = np.argsort(-bounds, axis=1, kind="stable")
    for turn in range(len(blocks)):
        visited = order[:, turn]
        alive = np.flatnonzero(np.take_along_axis(bounds, visited[:, None], 1)[:, 0] >= scores[:, -1])
        if not len(alive):
            break
        for block in np.unique(visited[alive]):
            rows = alive[visited[alive] == block]
            block_ids, vectors = blocks[block]
            found = np.where(block_ids == query_ids[rows, None], NO_SCORE, _products(queries[rows], vectors))
            kept = np.hstack([scores[rows], found])
            named = np.hstack([ids[rows], np.broadcast_to(block_ids, found.shape)])
            best = np.lexsort((named, -kept), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(kept, best, 1)
            ids[rows] = np.take_along_axis(named, best, 1)
    return scores, ids


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; floating-point units are used where they are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP_K) -> DataFrame:
    """For every query vector the ``k`` rows with the highest integer inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id and a query's own id is no candidate. Fewer candidates
    give fewer rows. Every part of the blocks is searched for every batch of
    queries, so memory is bounded whatever the number of either. Vectors are
    compared with those of equal length; rows without an id take no part.
    """
    codes = quantized(vectors)
    blocks = pack_blocks(codes)
    batches = pack_blocks(codes.where(is_query), part_components=PART_COMPONENTS // 8).withColumnsRenamed(
        {"part": "batch", "ids": "query_ids", "vectors": "queries"})
    # Every part meets every batch of the same length: queries are copied to parts and blocks to batches.
    asked = batches.join(blocks.select("dims", "part").distinct(), "dims").select(
        F.col("part").alias("to_part"), F.col("batch").alias("from_batch"), "dims", "query_ids", "queries")
    searched = blocks.join(batches.select("dims", "batch").distinct(), "dims")

    def search(block_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(block_rows) or not len(query_rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        packed = [_unpack(row) for row in block_rows.itertuples()]
        queries = [_unpack(row) for row in query_rows.rename(
            columns={"query_ids": "ids", "queries": "vectors"}).itertuples()]
        query_ids, matrix = (np.concatenate(part) for part in zip(*queries))
        scores, ids = search_blocks(matrix, query_ids, packed, k)
        return pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": ids.ravel(),
                             "score": scores.ravel()})[lambda x: x["score"] > NO_SCORE]

    found = searched.groupBy("part", "batch").cogroup(asked.groupBy("to_part", "from_batch")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
