"""Source targets against plain water-filling, and the words that the mix takes."""

from collections import Counter

import pytest

from marketlake.llm.mixing import cycled_weights, mix_sources, source_targets, take_mix

SCHEMA = "doc_id long, text string, source string, size int"


def plain_targets(sizes, weights, total, epochs):
    open_, target = {s for s in sizes if weights.get(s, 0) > 0}, dict.fromkeys(sizes, 0.0)
    left = total
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= epochs * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes,total", [
    ({"a": 10, "b": 1000, "c": 5, "d": 300, None: 40}, None), ({"a": 10, "b": 20}, 1e6), ({"a": 0, "b": 7}, None),
    ({"a": 100, "b": 101, "c": 99, "x": 50}, 200.0)])
def test_targets_match_plain_water_filling(spark, sizes, total):
    weights = {"a": 3, "b": 1, "c": 2, "d": 1, None: 2}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                         spark.createDataFrame(list(weights.items()), "source string, weight int"), total)
    expected = plain_targets(sizes, weights, sum(sizes.values()) if total is None else total, 3)
    assert {r.source: pytest.approx(r.target) for r in got.collect()} == expected


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (i % 37), ["big", "big", "big", "small", None, "tiny"][i % 6], 0) for i in range(1200)]
    rows += [(2000, None, "empty", 0), (2001, "", "empty", 0), (None, "no id", "big", 0)] + [rows[9]] * 5
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, cycled_weights(docs)).join(docs.select("doc_id", "source").distinct(), "doc_id", "left")
    rows_out = got.collect()
    assert len(rows_out) == len(rows)
    taken, target = Counter(), {}
    for row in rows_out:
        assert 0 <= row.copies <= 3
        if row.doc_id is not None:
            taken[row.source] += row.size * row.copies
            target[row.source] = row.target
    for source, words in target.items():
        assert abs(taken[source] - words) <= 40
    again = mix_sources(docs.repartition(5), cycled_weights(docs))
    assert sorted((r.doc_key, r.copies) for r in rows_out) == sorted((r.doc_key, r.copies) for r in again.collect())


def test_taken_rows_follow_the_mix(spark):
    rows = [(i, "word " * (i % 9), "ab"[i % 3 > 0], i) for i in range(90)] + [(7, "word " * 7, "b", 7)] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = cycled_weights(docs)
    taken = take_mix(docs, weights)
    assert taken.columns == docs.columns
    expected = Counter()
    for row in mix_sources(docs, weights).collect():
        expected[row.doc_id] += row.copies
    assert Counter(r.doc_id for r in taken.collect()) == +expected


def test_weights_follow_code_points(spark):
    docs = spark.createDataFrame([(s,) for s in ("b", "B", None, "é", "a", "z", "b")], "source string")
    assert dict(cycled_weights(docs).collect()) == {"B": 1, "a": 2, "b": 3, "z": 1, "é": 2, None: 3}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs, cycled_weights(docs)).count() == 0
