"""The character model against a plain evaluation, and decisions on held-out texts."""

import math
import random
from collections import Counter

import pytest

from marketlake.llm import quality, tables

SCHEMA = "doc_id long, text string, lang string, perplexity int"


def plain_model(texts):
    padded = ["\n\n\n" + t + "\n" for t in texts]
    counts = {4: Counter(t[i:i + 4] for t in padded for i in range(len(t) - 3))}
    for k in (3, 2, 1):
        counts[k] = Counter(run[1:] for run in counts[k + 1])
    taken = {}
    for k, found in counts.items():
        n = [sum(c == i for c in found.values()) for i in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        taken[k] = ([min(max(i - (i + 1) * share * n[i] / n[i - 1], 0), i) for i in (1, 2, 3)] if all(n)
                    else [0.5, 0.75, 1.0])

    def probability(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        k, lower = len(run), probability(run[1:])
        same = {r: c for r, c in counts[k].items() if r[:-1] == run[:-1]}
        if not same:
            return lower
        off = {r: taken[k][min(c, 3) - 1] for r, c in same.items()}
        return (same.get(run, 0) - off.get(run, 0) + sum(off.values()) * lower) / sum(same.values())

    return probability


def test_probabilities_match_plain_evaluation(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aabbcdé \U0001F600", k=60)) for _ in range(12)]
    other = "abc xyz ab"
    rows = [(t, True) for t in texts] + [(other, False)]
    runs = quality.count_runs(spark.createDataFrame(rows, "text string, trained boolean"))
    got = {r.run: r.log_p for r in quality.log_probabilities(runs).collect()}
    probability = plain_model([t.replace("\U0001F600", "￿") for t in texts])
    for text in (texts[0], other):
        padded = "\n\n\n" + text.replace("\U0001F600", "￿") + "\n"
        codes = [int(c) for part in quality.character_runs(text) for c in part]
        assert len(codes) == len(text) + 1
        for i, code in enumerate(codes):
            assert got[code] == pytest.approx(math.log(probability(padded[i:i + 4])))


def documents(rng, count, start=0):
    syllables = {"x": ["ba", "co", "di", "el", "fu"], None: ["gra", "hen", "is", "jo"]}
    rows = []
    for i in range(start, start + count):
        lang = ("x", None)[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(60)]
        rows.append((i, (" ".join(words) if i % 10 else "## ".join(words).upper()), lang, 0))
    return rows


@pytest.mark.parametrize("copied_rows", [tables.COPIED_ROWS, 0])
def test_held_out_decisions(spark, monkeypatch, copied_rows):
    monkeypatch.setattr(quality, "copied_if_small", lambda table: tables.copied_if_small(table, copied_rows))
    rows = documents(random.Random(9), 1200) + [(5000, None, "x", 0), (5001, "", "x", 0), (5002, "new", "y", 0)]
    rows += [rows[11], (None, rows[11][1], "x", 0), (5003, "q" * 2_500_000, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    trusted = docs.where("doc_id < 600 and doc_id % 10 <> 0")
    got = quality.rate_quality(docs, trusted).collect()
    assert len(got) == len(rows)
    keep = {r.doc_id: r.keep for r in got}
    assert not keep[5000] and not keep[5001] and keep[5002] and not keep[5003]
    unseen = [i for i in range(600, 1200)]
    assert not any(keep[i] for i in unseen if i % 10 == 0)
    assert sum(keep[i] for i in unseen if i % 10) >= 0.95 * 540


def test_single_bad_word_in_a_long_text(spark):
    rows = documents(random.Random(5), 800)
    bad = [(i + 1000, f"{text} vwyzk {text}", lang, 0) for i, text, lang, _ in rows[601:640] if i % 10]
    docs = spark.createDataFrame(rows + bad, SCHEMA)
    got = quality.rate_quality(docs, docs.where("doc_id < 600 and doc_id % 10 <> 0")).where("doc_id >= 1000").collect()
    assert len(got) == len(bad) and not any(r.keep for r in got)


def test_large_models_are_joined_with_equal_results(spark):
    rows = documents(random.Random(7), 58)
    rows += [(100, " ".join(row[1] for row in rows) * 20, "x", 0), (101, "ba" * 300_000 + " co", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id as doc_key", "text")
    model = tables.copied_if_small(quality.log_probabilities(quality.count_runs(docs.selectExpr("text", "true as trained"))))
    copied, joined = ({r.doc_key: r[1:] for r in quality.perplexities(docs, model, rows).collect()}
                      for rows in (tables.COPIED_ROWS, 0))
    assert len(copied) == 60 and all(joined[key] == pytest.approx(found) for key, found in copied.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "abc", "x", 0)], SCHEMA)
    assert quality.rate_quality(docs.limit(0), docs).count() == 0
    assert quality.rate_quality(docs, docs.limit(0)).first().keep
