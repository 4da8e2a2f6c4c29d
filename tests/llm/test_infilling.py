"""Rearranged texts against a direct construction, and back."""

import hashlib
import re

from pyspark.sql import functions as F

from marketlake.llm import infilling

TEXTS = [None, "", "one line", "a\nb\nc\n", "a\nb\nc", "\n", "\n\n\n", "é\nü x\n漢字\n😀", "has <P> inside\nx", "<M>",
         "<\nP>\nS>\n<", "long line of words\n" * 70_000, "x" * 2_500_000 + "\ny", "same\ntext", "same\ntext"]


def plain(doc_id, text, cut=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= cut:
        return len(lines), "plain", None, None, text
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows, **shares):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, output string, n int")
    moved = infilling.rearrange(docs, **shares)
    back = infilling.restore(moved.withColumn("restored", F.lit(0))).collect()
    names = {"cut_percent": "cut", "suffix_first_percent": "suffix_first"}
    expected = [(i, *plain(i, text, **{names[k]: v for k, v in shares.items()}), text or "") for i, text in rows]
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, expected))


def test_matches_direct_construction_and_restores(spark):
    check(spark, list(enumerate(TEXTS)) + [(None, "no\nid"), (3, "a\nb\nc\n"), (3, "other\ntext\nhere")])


def test_every_cut_of_many_small_texts(spark):
    rows = [(i, "\n".join("ab€"[:i % 4] * (i % 3) for _ in range(i % 7)) + "\n" * (i % 2)) for i in range(600)]
    check(spark, rows)
    check(spark, rows, cut_percent=40, suffix_first_percent=10)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.restore(infilling.rearrange(docs)).count() == 0
