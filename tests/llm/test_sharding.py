"""Extendible hashing: sizes, prefixes and splits of shards."""

from collections import Counter, defaultdict

from marketlake.llm.sharding import shard_documents, write_shards

SCHEMA = "doc_id long, text string, shard string, bytes int"


def check(rows, limit):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for name, members in shards.items():
        total = sum(row.bytes for row in members)
        assert {row.shard_bytes for row in members} == {total}
        assert total <= limit or len(members) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies inside another
    parents = defaultdict(int)
    for name, members in shards.items():
        for bits in range(len(name)):
            parents[name[:bits]] += sum(row.bytes for row in members)
    assert all(size > limit for size in parents.values())  # only buckets above the limit were split
    return shards


def test_shards_fit_and_split_only_when_needed(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('é', cast(id % 50 as int)) as text", "'x' as shard",
                                        "1 as bytes")
    shards = check(shard_documents(docs, 3000).collect(), 3000)
    assert len(shards) > 40
    assert sum(map(len, shards.values())) == 3000


def test_tiny_limit_long_texts_and_repeated_rows(spark):
    rows = [(1, "a" * 100, "", 0)] * 40 + [(2, "b" * 10_000, "", 0), (None, "c" * 90, "", 0), (None, "c", "", 0),
                                          (3, None, "", 0), (4, "", "", 0)]
    shards = check(shard_documents(spark.createDataFrame(rows, SCHEMA), 250).collect(), 250)
    assert sum(map(len, shards.values())) == len(rows)


def test_growth_keeps_shards_that_still_fit(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', 10) as text")
    few = {r.doc_id: r.shard for r in shard_documents(docs.where("doc_id < 1000"), 1000).collect()}
    many = {r.doc_id: r.shard for r in shard_documents(docs, 1000).collect()}
    assert all(many[i].startswith(shard) for i, shard in few.items())


def test_empty_table_and_single_shard(spark, tmp_path):
    docs = spark.createDataFrame([(1, "abc", "", 0)], SCHEMA)
    assert shard_documents(docs.limit(0)).count() == 0
    assert shard_documents(docs).first().shard == "s"
    assert write_shards(docs.limit(0), f"{tmp_path}/none").columns == ["doc_id", "text", "bytes", "shard"]


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i % 70, f"text {i % 90} é" * (i % 7), "old", i) for i in range(500)] + [(None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    written = write_shards(docs, f"{tmp_path}/shards", 2000)
    got = Counter((r.doc_id, r.text, r.bytes) for r in written.collect())
    assert got == Counter((i, text, size) for i, text, _, size in rows)
    folders = list((tmp_path / "shards").glob("shard=*"))
    assert len(folders) > 5 and all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)
    for folder in folders:
        texts = [r.text or "" for r in spark.read.parquet(str(folder)).collect()]
        assert sum(len(text.encode()) for text in texts) <= 2000
