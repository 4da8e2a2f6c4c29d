"""Hard negatives against a full comparison."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlake.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def plain(rows, every):
    rows = {(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in rows
                        if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scores if s[2]][:5]:
            hard = [s for s in scores if not s[2] and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(out)


def check(spark, rows, every=10):
    data = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = negatives.hard_negatives(data.repartition(3), F.col("vec_id") % every == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, every)


def test_matches_full_comparison(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(6)]
    rows = [(i, i % 3 if i % 5 else 0, [x + rng.gauss(0, 0.08) for x in centres[i % 6]]) for i in range(700)]
    rows += [(i, i % 4, rows[i % 9][2]) for i in range(700, 800)]  # ties
    rows += [(800, 1, None), (810, 1, []), (820, 1, [0.1, None]), (830, 1, [float("nan")] * 20), (840, None, rows[0][2]),
             (850, 1, [1.0, 2.0]), (851, 1, [3.0, 0.5]), (852, 2, [2.0, 0.5]), (860, 1, [4.0] * 3), (870, 2, [0.0] * 20),
             (880, 0, [1e6, -1e6] * 10), rows[0], rows[0], (None, 1, rows[3][2]), (10, 2, rows[3][2])]
    check(spark, rows)


def test_many_parts_and_empty_table(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, i % 2, [rng.gauss(0.2, 0.3) for _ in range(70)]) for i in range(120)]
    monkeypatch.setattr(negatives, "HELD_COMPONENTS", 70 * 6)
    check(spark, rows, every=7)
    check(spark, [], every=7)


def test_intervals_hold_every_product():
    rng = np.random.default_rng(3)
    for dims in (1, 5, 64, 100):
        vectors = np.rint(rng.normal(0, 60, (500, dims))).astype(np.int64)
        vectors[:3] = 0
        lower, upper, _ = negatives.intervals(vectors[::10], *negatives.one_bit_codes(vectors))
        products = vectors[::10] @ vectors.T
        assert (lower <= products).all() and (products <= upper).all()


def test_only_close_vectors_are_scored(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.rint(rng.normal(0, 60, (20, 128))[np.arange(4000) % 20] + rng.normal(0, 9, (4000, 128))).astype(np.int64)
    codes, along, rest = negatives.one_bit_codes(vectors)
    rows = pa.RecordBatch.from_pydict({
        "row_key": np.arange(4000), "vec_id": np.arange(4000), "label": ["x"] * 4000, "number": [0] * 4000,
        "vector": [v.tobytes() for v in vectors], "code": [c.tobytes() for c in codes], "along": along, "rest": rest,
        "low": [-negatives.ANY] * 4000, "high": [negatives.ANY] * 4000})
    scored, scores = [], negatives.HeldVectors.scores
    monkeypatch.setattr(negatives.HeldVectors, "scores", lambda *a: scored.append(len(a[1])) or scores(*a))
    found = list(negatives.HeldVectors([rows]).best(rows.slice(0, 40), 5, True))
    assert len(found) == 200 and all(key % 20 == other % 20 for key, _, other, _ in found)
    assert sum(scored) < 0.1 * 40 * 4000  # a twentieth of the vectors lies near each query
