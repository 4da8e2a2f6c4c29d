"""SimHash groups against a plain evaluation of their definition."""

import random

import xxhash

from marketlake.llm.components import connected_components
from marketlake.llm.simhash import drop_near_duplicates, fingerprints, link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, component long"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=2):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_match_plain_evaluation(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "ONE  TWO"), (5, "É É É É")]
    for i in range(10, 110, 5):
        words = rng.choices(vocabulary, k=200)
        for j in range(5):
            rows.append((i + j, " ".join(words)))
            words[rng.randrange(200)] = "changed"
    data = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = {(i, f"{prints[i]:016x}", c) for i, c in plain_components(prints).items()}
    assert {tuple(r)[:3] for r in near_duplicates(data).collect()} == expected
    assert len({c for _, _, c in expected}) < len(rows)


def test_long_text_and_repeated_rows(spark):
    text = " ".join(str(i) for i in range(70_000))
    data = spark.createDataFrame([(7, text, "", 0)] * 3 + [(None, "a b c d", "", 0)], SCHEMA)
    got = sorted(near_duplicates(data).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in got] == [(7, 7)] * 3 + [(None, None)]
    assert got[0].fingerprint == f"{plain_fingerprint(text):016x}"
    assert near_duplicates(data.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "a", 1), (2, text + " end", "b", 2), (2, text + " end", "c", 3), (9, "other words here", "d", 4),
            (None, text, "e", 5), (None, "no id at all", "f", 6)]
    got = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "fingerprint", "component"]
    assert sorted((r.doc_id or 0, r.text[:2]) for r in got.collect()) == [(0, "no"), (2, "w0"), (9, "ot")]


def test_dense_cloud_of_fingerprints_needs_no_pairs(spark):
    cloud = spark.range(1 << 12).withColumnRenamed("id", "fingerprint")
    links = link_fingerprints(cloud, 1)
    assert connected_components(links).where("component = 0").count() == 1 << 12


def test_fingerprints_ignore_other_columns(spark):
    data = spark.createDataFrame([(1, "a b c", "clash", 9)], SCHEMA)
    assert fingerprints(data).columns == ["doc_id", "doc_key", "fingerprint"]


def test_components_of_a_chain(spark):
    chain = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(200)}
    assert connected_components(chain.limit(0)).count() == 0
