"""ZIP-packed web archives: directory parsing and exact round trips."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from marketlake.llm import warc


class Bytes:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, size, at):
        return self.data[at:at + size]


def test_directory_of_plain_and_zip64_files(monkeypatch):
    members = {"a/é.txt": b"first", "indexes/x": b"", "b" * 300: b"z" * 70_000}
    for limit in (None, 10):
        if limit:  # any size or offset above ten bytes then needs its 64-bit form
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.comment = b"note PK"
            for name, data in members.items():
                archive.writestr(name, data)
        source = Bytes(buffer.getvalue())
        found = warc.read_directory(source)
        assert {n: source.read_at(m.size, m.start) for n, m in found.items()} == members


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError):
        warc.read_directory(Bytes(b"no archive" * 10))


def test_round_trip(spark, scratch_dir):
    long = "<p>ü\r\n\r\n</p>" * 50
    rows = [(5, "http://a.example/x y\n", long, 1), (2, None, long, 1), (9, "http://[bad", long, 1), (1, "u", None, 1),
            (3, "u", "short", 1), (4, "u", "short", 1), (7, "u", "x" * 3_000_000, 1), (None, "u", long, 1),
            (2, None, long, 1), (8, "u", "é" * 50, 1), (6, "u", "é" * 50, 1), (10, "u", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")
    archives = warc.write_archives(pages.repartition(3), f"file://{scratch_dir}/archives")
    got = warc.read_archive_records(warc.locate_records(archives)).collect()
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min(i for i, _, other, _ in rows if other == html and i is not None)
        refers = first if len(data) >= 100 and page_id is not None and page_id > first else None
        expected.append((page_id, None if refers is not None else data, len(data), hashlib.sha256(data).hexdigest(),
                         "response" if refers is None else "revisit", refers))
    assert sorted(((r.page_id, r.payload and bytes(r.payload) if r.payload != b"" else b"", r.payload_bytes,
                    r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(expected, key=str)


def test_read_in_another_order_and_empty_table(spark, scratch_dir):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 60) as html")
    located = warc.locate_records(warc.write_archives(pages, f"{scratch_dir}/many"))
    assert located.count() == 40
    one = warc.read_archive_records(located.where("page_id = 17")).first()
    assert bytes(one.payload) == b"17" * 60
    assert warc.write_archives(pages.limit(0), f"{scratch_dir}/none").count() == 0


def test_archives_open_with_other_readers(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a.example/", "hello")], "page_id long, url string, html string")
    name = warc.write_archives(pages, f"{scratch_dir}/plain").first().file
    with zipfile.ZipFile(pa.OSFile(name)) as archive:
        assert archive.testzip() is None
        assert set(archive.namelist()) == {warc.RECORDS_MEMBER, warc.INDEX_MEMBER}
