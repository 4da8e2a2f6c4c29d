"""Benchmark matches against a plain search through every window."""

import hashlib
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm.decontamination import contamination, proximity_matches, words

DOCS, ITEMS = "doc_id long, text string, item_id string, phrase int", "item_id long, text string, doc_key int"


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, window=13):
    out = set()
    for doc_id, text in docs:
        here, hit, found = split(text), set(), set()
        for item_id, item in items:
            there = split(item)
            size = min(window, len(there))
            for i in range(len(there) - size + 1 if there else 0):
                for j in range(len(here) - size + 1):
                    if here[j:j + size] == there[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(item_id)
        ids = sorted(str(i) for i in found if i is not None)
        out.add((doc_id, len(here), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                 bool(hit) and 20 * len(hit) >= len(here)))
    return out


def test_words_are_cut_faster_than_searched(spark):
    texts = [None, "", " ", "a", " A b", "x-Ünï 9\n", "\x00é\U0001F600Z\x7f"]
    got = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string").select("i", words("text"))
    assert {i: found for i, found in got.collect()} == {i: split(text) for i, text in enumerate(texts)}

    long = spark.range(0, 200, 1, 4).select(F.repeat(F.concat(F.lit("Some words, of text "), "id", F.lit("; ")), 2000).alias("text"))
    searched = F.regexp_extract_all(F.lower("text"), F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))

    def seconds(found):
        begin = time.perf_counter()
        long.agg(F.max(F.xxhash64(found))).collect()
        return time.perf_counter() - begin

    assert min(seconds(words("text")) for _ in range(3)) < 0.6 * min(seconds(searched) for _ in range(3))


def test_matches_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "a"] * 8 + [f"w{i}é" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 13, 14, 40])))) for i in range(15)]
    items += [(20, items[0][1].upper()), (21, ""), (22, None), (None, items[1][1]), (3, items[3][1]), (23, "of"),
              (24, "the the the the the the the the the the the the the the the")]
    docs = [(0, None), (1, ""), (2, "the, OF! a"), (3, "the " * 40), (4, "x " * 5000 + (items[2][1] + " ") * 3)]
    for i in range(5, 60):
        text = rng.choices(vocabulary, k=rng.randrange(100))
        item = split(rng.choice(items)[1])
        cut = rng.randrange(len(item) + 1)
        text[20:20] = item[cut:] if i % 2 else item[:cut + 14]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [docs[7], docs[8], (9, "another text of the same id"), (None, items[2][1])]
    got = contamination(spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS),
                        spark.createDataFrame([(*i, 0) for i in items], ITEMS)).drop("doc_key").collect()
    assert len(got) == len(docs)
    assert {tuple(row) for row in got} == plain(docs, items)


def test_repeated_and_long_items(spark):
    item, long_item = (" ".join(f"w{i}" for i in range(count)) for count in (14, 600))
    for docs, items in (([(1, f"{item} " * 5000)], [(1, item)]),
                        ([(2, f"{item} and " * 70 + long_item + " end"), (3, long_item[:2000])], [(1, item), (2, long_item)])):
        got = contamination(spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS),
                            spark.createDataFrame([(*i, 0) for i in items], ITEMS)).drop("doc_key").collect()
        assert {tuple(row) for row in got} == plain(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 0)], DOCS)
    items = spark.createDataFrame([(1, "a b c", 0)], ITEMS)
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).first().n_hit == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two x x three", "", 0), (2, "three one x x x x x x two", "", 0),
                                  (3, "two one three one", "", 0), (4, "one two", "", 0)], DOCS)
    items = spark.createDataFrame([(1, "One three two", 0)], ITEMS)
    found = proximity_matches(docs, items, 4)
    keyed = contamination(docs, items).select("doc_key", "doc_id")
    assert {(r.doc_id, r.position) for r in found.join(keyed, "doc_key").collect()} == {(1, 4), (3, 2)}


def test_proximity_matches_plain_search(spark):
    rng = random.Random(14)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(vocabulary, k=size))) for i, size in enumerate([1, 2, 3, 4, 5, 5])] + [(9, None), (8, "zz w1")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 1200])))) for i in range(12)]
    docs += [(20, None), (21, "w1 " * 3000), docs[1]]
    frames = (spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS), spark.createDataFrame([(*i, 0) for i in items], ITEMS))
    counts = Counter(word for _, text in docs for word in split(text))
    expected = set()
    for _, item in items:
        wanted = split(item)
        rarest = min(wanted, key=lambda word: (counts[word], wanted.index(word)), default=None)
        for doc_id, text in docs:
            here = split(text)
            expected |= {(doc_id, " ".join(wanted), i) for i, word in enumerate(here)
                         if word == rarest and set(wanted) <= set(here[max(i - 6, 0):i + 7])}
    keyed = contamination(*frames).select("doc_key", "doc_id").distinct()
    named = frames[1].select(words("text").alias("words")).selectExpr("xxhash64(words) as phrase", "array_join(words, ' ') as item")
    found = proximity_matches(*frames, 6).join(keyed, "doc_key").join(named.distinct(), "phrase").collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item, r.position) for r in found} == expected
