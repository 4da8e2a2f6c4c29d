"""Hard negatives for contrastive training: similar vectors with another label, found exactly.

Every vector has a code of one bit per dimension: the signs after a rotation
that spreads its length over all of them. Beside the code lie the vector's
extent along the code and the length of the rest. Counting common bits gives
the product of a code with a query; the rest adds at most its length times that
of the query's own rest (Cauchy-Schwarz). So every inner product has a sure
interval. The vectors with the best estimates are scored first, then only those
whose interval reaches as high.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import texts_for_python
from marketlake.session import materialize

LEVELS = 256
POSITIVES, NEGATIVES = 5, 3
# Percent of a positive's score between which negatives are hard, but unlikely to be unlabelled positives.
LEAST_PERCENT, MOST_PERCENT = 50, 95
WORD_BITS, QUERY_BITS = 64, 6
# Vector components that a task holds at most, and those that are worth a task of their own.
HELD_COMPONENTS, LEAST_COMPONENTS = 1 << 22, 1 << 16
INTERVALS = 1 << 20  # worked out at a time
# Vectors that are scored first, as a multiple of those wanted.
TRIED = 4
# Widens lengths by more than floating-point numbers can be off.
MARGIN = 1 + 1e-12
ANY = 1 << 62


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Integer vectors after random sign changes and a Hadamard transform, which lengthens them by its size's root."""
    count, dims = vectors.shape
    size = max(WORD_BITS, 1 << (dims - 1).bit_length())
    mixed = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros((count, size))
    out[:, :dims] = vectors * np.where(np.bitwise_count(mixed)[:dims] % 2, -1.0, 1.0)
    half = 1
    while half < size:
        pairs = out.reshape(count, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return out


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words, product of the rotated vector with its code's signs, and length of what the code leaves."""
    turned = rotated(vectors)
    size = turned.shape[1]
    along = np.abs(turned).sum(axis=1)
    rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) * MARGIN - along ** 2 / size, 0))
    return np.packbits(turned >= 0, axis=1, bitorder="little").view(np.uint64), along, rest


def intervals(queries: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lower limits, upper limits and estimates of the inner products of all queries (rows) with all coded vectors."""
    turned = rotated(queries)
    size, low = turned.shape[1], turned.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1) / ((1 << QUERY_BITS) - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    missed = np.abs(turned - low - step * levels).sum(axis=1, keepdims=True)
    counted = np.zeros((len(queries), len(codes)))
    for bit in range(QUERY_BITS):
        plane = np.packbits(levels >> bit & 1, axis=1, bitorder="little").view(np.uint64)
        common = reduce(np.add, (np.bitwise_count(plane[:, word, None] & codes[:, word]).astype(np.int32)
                                 for word in range(codes.shape[1])))
        counted += common << bit
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    product = 2 * (low * ones + step * counted) - (low * size + step * levels.sum(axis=1, keepdims=True, dtype=np.int64))
    length = (turned ** 2).sum(axis=1, keepdims=True) * MARGIN
    across = np.sqrt(np.maximum(length - np.maximum(np.abs(product) - missed, 0) ** 2 / size, 0))
    middle, reach = product * along / size ** 2, (missed * along / size + rest * across) / size + 0.25
    estimate = product * ((rest ** 2 + along ** 2 / size) / np.maximum(along, 1) / size)
    return middle - reach, middle + reach, estimate


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Sound rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) with their codes; equal rows count once.

    Components become ``floor(256 * x)``. Rows without an id, label or vector
    and those with a null or non-finite component are left out.
    """
    number = F.col("embedding").cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(sound & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                         F.transform(number, lambda x: F.floor(x * LEVELS)).alias("vector")).distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(row.values.to_numpy(), np.int64) for row in batch.column(3)]
            found = [one_bit_codes(row[None]) for row in rows] if len({*map(len, rows)}) > 1 else (
                [one_bit_codes(np.stack(rows))] if rows else [])
            codes = [code.tobytes() for part in found for code in part[0]]
            along, rest = (np.concatenate([np.zeros(0), *(part[i] for part in found)]) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(row) for row in rows], pa.int32()),
                 pa.array([row.tobytes() for row in rows], pa.binary()), pa.array(codes, pa.binary()),
                 pa.array(along), pa.array(rest)],
                names=["row_key", "vec_id", "label", "dims", "vector", "code", "along", "rest"])

    return materialize(texts_for_python(whole, F.xxhash64("*"), "vec_id", "label", "vector").mapInArrow(
        encode, "row_key long, vec_id long, label string, dims int, vector binary, code binary, along double, rest double"),
        "coded-vectors")


class HeldVectors:
    """Coded vectors of equal length in a task's memory."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.int64).reshape(len(table), -1)
        # Products of numbers this small are exact in floating point, where they are much faster.
        small = float(np.abs(vectors).max()) ** 2 * vectors.shape[1] < 2 ** 52
        self.vectors = vectors.astype(np.float64) if small else vectors
        self.codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)
        self.ids, self.along, self.rest = (table[name].to_numpy() for name in ("vec_id", "along", "rest"))
        names, self.labels = np.unique(table["label"].to_numpy().astype(str), return_inverse=True)
        self.label_numbers = {name: number for number, name in enumerate(names.tolist())}

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ query.astype(self.vectors.dtype)).astype(np.int64)

    def best(self, asked: pa.RecordBatch, count: int, same_label: bool) -> Iterator[tuple[int, int, int, int]]:
        """The highest scores in each query's range: key of the query, its number, id and score of the vector found."""
        keys, which = np.unique(asked["row_key"].to_numpy(), return_inverse=True)
        first = np.zeros(len(keys), np.int64)
        first[which] = np.arange(len(which))
        queries = np.frombuffer(b"".join(asked["vector"].take(pa.array(first)).to_pylist()), np.int64).reshape(len(keys), -1)
        rows = list(zip(*(asked[name].to_pylist() for name in ("row_key", "number", "vec_id", "label", "low", "high"))))
        order, at = np.argsort(which, kind="stable"), 0
        together = max(1, INTERVALS // len(self.ids))
        for start in range(0, len(keys), together):
            lower, upper, estimates = intervals(queries[start:start + together], self.codes, self.along, self.rest)
            while at < len(order) and which[order[at]] < start + together:
                query = which[order[at]]
                key, number, vec_id, label, low, high = rows[order[at]]
                at += 1
                below, above = lower[query - start], upper[query - start]
                near = np.flatnonzero(((self.labels == self.label_numbers.get(label, -1)) == same_label) & (self.ids != vec_id)
                                      & (above >= low) & (below <= high))
                if len(near) > TRIED * count:
                    guesses = estimates[query - start, near]
                    guesses[guesses > high] = -np.inf
                    tried = self.scores(near[np.argpartition(guesses, -TRIED * count)[-TRIED * count:]], queries[query])
                    tried = np.sort(tried[(tried >= low) & (tried <= high)])
                    if len(tried) >= count:
                        near = near[above[near] >= tried[-count]]
                scores = self.scores(near, queries[query])
                inside = (scores >= low) & (scores <= high)
                ids, scores = self.ids[near[inside]], scores[inside]
                for i in np.lexsort((ids, -scores))[:count]:
                    yield key, number, int(ids[i]), int(scores[i])


def best_in_range(coded: DataFrame, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each query the ``count`` highest scores from ``low`` to ``high`` among rows of the same or of other labels.

    ``queries`` are rows of ``coded`` with ``number``, ``low`` and ``high``.
    Returns ``row_key``, ``number``, ``rank``, ``found_id`` and ``score``; ties
    go to the smaller id and a query's own id is never found. The vectors are
    dealt once to parts of bounded size, by hash, so that labels of any size
    spread; queries visit every part in small batches.
    """
    spark = coded.sparkSession
    components = coded.agg(F.sum(F.col("dims").cast("long"))).first()[0] or 0
    spread = min(int(spark.conf.get("spark.sql.shuffle.partitions")), components // LEAST_COMPONENTS)
    parts = max(1, spread, -(-components // HELD_COMPONENTS))
    held = coded.withColumn("part", F.pmod("row_key", F.lit(parts)).cast("int"))
    visits = queries.drop("code", "along", "rest").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    both = held.unionByName(visits, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions(
        "part", "dims", F.col("number").isNotNull(), "row_key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, vectors = None, [], None
        for batch in batches:
            place = np.stack([batch["part"].to_numpy(), batch["dims"].to_numpy(),
                              batch["number"].is_valid().to_numpy(zero_copy_only=False)], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(place, axis=0) != 0).any(axis=1)) + 1).tolist(), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, dims, asks = place[a]
                if (part, dims) != here:
                    here, waiting, vectors = (part, dims), [], None
                if not asks:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    vectors, waiting = HeldVectors(waiting), []
                if vectors:
                    found = list(vectors.best(batch.slice(a, b - a), count, same_label))
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("row_key", "number", "found_id", "score"), row)) for row in found],
                        schema=pa.schema([("row_key", pa.int64()), ("number", pa.int64()), ("found_id", pa.int64()),
                                          ("score", pa.int64())]))

    found = texts_for_python(both, "part", "dims", "number", "row_key", "vec_id", "label", "vector", "code", "along",
                             "rest", "low", "high").mapInArrow(search, "row_key long, number long, found_id long, score long")
    best = Window.partitionBy("row_key", "number").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Hard negatives of every anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    not read and rows without a sound vector and label take no part. A negative
    has another label and a score from ``least_percent`` to ``most_percent`` of
    the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``: the
    ``negatives`` highest, ties by smaller id, fewer where there are no more.
    Vectors are compared with those of equal length; scores must fit in 64 bits.
    """
    coded = coded_vectors(vectors)
    anchors = coded.where(is_anchor)
    everything = anchors.select("*", F.lit(0).cast("long").alias("number"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))
    best = materialize(best_in_range(coded, everything, positives, same_label=True), "positives").select(
        "row_key", F.col("rank").cast("long").alias("number"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    # A negative positive score leaves no room between the two limits.
    asked = anchors.join(best.where("positive_score >= 0"), "row_key").withColumns({
        "low": F.expr(f"({least_percent} * positive_score + 99) div 100"),
        "high": F.expr(f"{most_percent} * positive_score div 100")}).drop("positive_id", "positive_score")
    found = best_in_range(coded, asked, negatives, same_label=False)
    return found.join(best, ["row_key", "number"]).join(
        anchors.select("row_key", F.col("vec_id").alias("anchor_id")), "row_key").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
