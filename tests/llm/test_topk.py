"""Block search against a full comparison."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm.topk import pack_blocks, quantized, search_blocks, top_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain(rows, every, k=5):
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for query in (i for i in vectors if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items()
                        if i != query and len(v) == len(vectors[query]))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_full_comparison(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(900)]
    rows += [(i, rows[i % 7][1]) for i in range(900, 1000)]  # ties
    rows += [(1000, None), (1010, []), (1020, [0.1, None]), (1030, [float("nan")] * 8), (1040, [float("inf")] * 8),
             (1050, [1.0, 2.0]), (1051, [3.0, 0.5]), (1060, [4.0] * 3), rows[0], rows[3], (None, rows[3][1])]
    data = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert {tuple(r) for r in top_products(data, F.col("vec_id") % 10 == 0).collect()} == plain(rows, 10)
    assert top_products(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_small_blocks_and_parts_cover_every_row(spark):
    data = spark.range(100).selectExpr("id as vec_id", "array(cast(id as float), 1f) as embedding")
    blocks = pack_blocks(quantized(data), block_rows=7, part_components=20).collect()
    ids = np.concatenate([np.frombuffer(row.ids, np.int64) for row in blocks])
    assert sorted(ids) == list(range(100))
    assert len({row.part for row in blocks}) > 5


def test_search_skips_blocks_below_the_bound(monkeypatch):
    from marketlake.llm import topk

    far = [(np.arange(i * 10, i * 10 + 10), np.full((10, 4), 100 - i)) for i in range(50)]
    compared = []
    products = topk._products
    monkeypatch.setattr(topk, "_products", lambda a, b: compared.append(len(b)) or products(a, b))
    scores, ids = search_blocks(np.ones((1, 4), np.int64), np.array([-5]), far, 5)
    assert ids.tolist() == [[0, 1, 2, 3, 4]] and scores.tolist() == [[400] * 5]
    assert len(compared) == 3  # two for the bounds and one block


def test_products_stay_exact_for_large_numbers():
    from marketlake.llm.topk import _products

    big = np.array([[2 ** 30 + 1, 3]])
    assert _products(big, big)[0, 0] == (2 ** 30 + 1) ** 2 + 9
