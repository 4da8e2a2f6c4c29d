"""Web archives packed in ZIP files: WARC records that are written, located and read in place.

An archive is a ZIP file whose members are stored without compression:
``archive/data.warc.gz`` holds one gzip member per WARC record and
``indexes/index.cdxj`` names each record's range in it. A reader needs the
ZIP directory, the index and the ranges of the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import texts_for_python
from marketlake.session import materialize, scratch_path
from marketlake.sources.tables import read_table

RECORDS_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
# Payloads below this many bytes are kept in full rather than as revisits.
MIN_REVISIT_BYTES = 100
# Compressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 256 << 20
END_RECORD, DIRECTORY_ENTRY, LOCAL_HEADER = b"PK\x05\x06", b"PK\x01\x02", b"PK\x03\x04"
ZIP64_LOCATOR, ZIP64_END_RECORD = b"PK\x06\x07", b"PK\x06\x06"
MAX_COMMENT = 0xFFFF


class Member(NamedTuple):
    """A ZIP member: where its data starts, its stored size and its compression method (0: stored)."""
    start: int
    size: int
    method: int


def read_directory(source) -> dict[str, Member]:
    """Members of a ZIP file by name, from its central directory; ``source`` has ``size()`` and ``read_at(n, at)``."""
    size = source.size()
    tail_at = max(0, size - 22 - MAX_COMMENT)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(END_RECORD)
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    entries, length, at = struct.unpack_from("<HII", tail, end + 10)
    if entries == 0xFFFF or length == 0xFFFFFFFF or at == 0xFFFFFFFF:
        signature, end_at = struct.unpack("<4s4xQ4x", source.read_at(20, tail_at + end - 20))
        if signature == ZIP64_LOCATOR:
            signature, entries, length, at = struct.unpack("<4s28xQQQ", source.read_at(56, end_at))
            if signature != ZIP64_END_RECORD:
                raise ValueError("damaged ZIP64 end record")
    directory, members, entry = source.read_at(length, at), {}, 0
    for _ in range(entries):
        (signature, method, packed, full, name_size, extra_size, comment_size,
         header_at) = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, entry)
        if signature != DIRECTORY_ENTRY:
            raise ValueError("damaged ZIP directory")
        extra_at = entry + 46 + name_size
        packed, header_at = _wide_sizes(directory[extra_at:extra_at + extra_size], full, packed, header_at)
        header = source.read_at(30, header_at)
        if header[:4] != LOCAL_HEADER:
            raise ValueError("damaged ZIP member header")
        name = directory[entry + 46:extra_at].decode("utf-8", "replace")
        members[name] = Member(header_at + 30 + sum(struct.unpack_from("<HH", header, 26)), packed, method)
        entry = extra_at + extra_size + comment_size
    return members


def _wide_sizes(extra: bytes, full: int, packed: int, header_at: int) -> tuple[int, int]:
    """Stored size and header offset, taken from the ZIP64 field where the 32-bit values are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            _, packed, header_at = (next(wide) if value == 0xFFFFFFFF else value for value in (full, packed, header_at))
            break
        at += 4 + size
    return packed, header_at


def _headers(fields: dict[str, object]) -> bytes:
    return "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page whose payload it repeats."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8",
                                              "Content-Length": len(payload)}) + b"\r\n"
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
              "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>" if revisit else None,
              "WARC-Profile": REVISIT_PROFILE if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + _headers(fields) + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields and HTTP fields (names in lower case) and the payload of one record."""
    def fields(head: bytes) -> dict[str, str]:
        return {key.strip().lower(): value.strip() for key, _, value in
                (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def find_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload repeats that of a page with a smaller id: ``page_id``, ``digest``, ``refers_to``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = materialize(pages.where(F.octet_length(payload) >= min_bytes).select(
        F.col("page_id").cast("long").alias("page_id"), F.sha2(payload, 256).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write one WARC record per page into ZIP-packed archives; returns ``file`` and ``records`` per archive.

    ``folder`` is a new folder that all executors share. A null ``html`` is
    an empty payload. Of pages with equal payloads of ``min_revisit_bytes`` or
    more, the one with the smallest ``page_id`` keeps the payload; rows that
    repeat its id, and rows without an id, keep theirs too. Archives of lost
    or repeated tasks carry names of their own that no returned row lists.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row is not None:
            name = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            system, path = fs.FileSystem.from_uri(name)
            system.create_dir(path.rpartition("/")[0])
            lines, at = [], 0
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < ARCHIVE_BYTES:
                        page_id, url, payload, digest, refers_to = (value.as_py() for value in row)
                        data = gzip.compress(warc_record(page_id, url, payload, digest, refers_to, date), 3, mtime=0)
                        member.write(data)
                        host = ",".join(reversed((urlsplit(re.sub(r"[\[\]]", "", url or "")).hostname or "").split(".")))
                        lines.append(f"{host}) {re.sub(r'[^0-9]', '', date)} " + json.dumps(
                            {"url": url, "digest": f"sha256:{digest}", "page": page_id, "offset": at,
                             "length": len(data)}) + "\n")
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX_MEMBER, "".join(sorted(lines)))
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(lines)]})

    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = texts_for_python(pages, F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            payload.cast("binary").alias("payload"), F.sha2(payload, 256).alias("digest"))
    marked = rows.join(find_revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "digest", "refers_to")
    return materialize(marked.mapInArrow(write, "file string, records long"), "archives")


@lru_cache(maxsize=4)
def _open(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def locate_records(archives: DataFrame) -> DataFrame:
    """Every indexed record of ``archives`` (column ``file``): ``file``, ``page_id``, ``offset`` and ``bytes``.

    Offsets count from the start of the ZIP file. Raises ``ValueError`` for an
    archive whose record or index member is missing or compressed.
    """
    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name in frame["file"]:
                members = read_directory(_open(name))
                data, index = members.get(RECORDS_MEMBER), members.get(INDEX_MEMBER)
                if data is None or index is None or data.method or index.method:
                    raise ValueError(f"{name} has no stored records with an index")
                lines = _open(name).read_at(index.size, index.start).decode().split("\n")[:-1]
                found = [json.loads(line[line.index("{"):]) for line in lines]
                yield pd.DataFrame({"file": name, "page_id": pd.array([x["page"] for x in found], "Int64"),
                                    "offset": [data.start + x["offset"] for x in found],
                                    "bytes": [x["length"] for x in found]}).sort_values("offset")

    spread = archives.select("file").repartition(max(1, archives.count()))
    return spread.mapInPandas(locate, "file string, page_id long, offset long, bytes long")


def read_archive_records(located: DataFrame) -> DataFrame:
    """Read the located ranges: ``page_id``, ``url``, ``payload`` (null for revisits) and its description.

    ``payload_bytes`` and ``payload_digest`` describe the full payload of
    either kind of record; a response's payload is checked against both.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def page(urn: str) -> int | None:
            number = urn.strip("<>").removeprefix(PAGE_URN)
            return int(number) if number else None

        for frame in frames:
            for start in range(0, len(frame), 500):
                rows = []
                for name, offset, size in frame.iloc[start:start + 500].itertuples(index=False):
                    warc, http, payload = parse_record(gzip.decompress(_open(name).read_at(size, offset)))
                    digest, full = warc["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
                    revisit = warc["warc-type"] == "revisit"
                    if not revisit and (len(payload) != full or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record at {offset} in {name}")
                    rows.append((page(warc["warc-record-id"]), warc["warc-target-uri"], None if revisit else payload,
                                 full, digest, warc["warc-type"], page(warc.get("warc-refers-to", ""))))
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest",
                                                  "record_type", "refers_to"]).astype({"page_id": "Int64",
                                                                                       "refers_to": "Int64"})

    return located.select("file", "offset", "bytes").mapInPandas(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")


def web_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages below the shared folder and describe each record as read back from the archives."""
    archives = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "web-archives"))
    return read_archive_records(locate_records(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
