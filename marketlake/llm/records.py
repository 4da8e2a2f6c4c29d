"""Tokenized documents as length-delimited binary record files with offset indexes.

A record file holds frames of ``length`` (unsigned 64-bit), the length's
masked CRC-32C, the payload and the payload's masked CRC-32C, all
little-endian: the layout that TFRecord readers expect. The payload is one
byte for the width of a token id (2 or 4), one byte that is 1 if the document
has an id, the id (signed 64-bit) and the token ids. An index file beside it
holds each frame's offset and the file's size as unsigned 64-bit numbers, so
that records can be read in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import kept_in_worker, texts_for_python
from marketlake.session import materialize, scratch_path
from marketlake.sources.tables import read_table

HEADER = "<BBq"
HEADER_BYTES, FRAME_BYTES = struct.calcsize(HEADER), 16
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# A Python worker remembers the ids of up to twice so many words, and of words up to this length.
CACHED_WORDS, CACHED_LENGTH = 300_000, 40
CRC_BLOCK = 4096


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C states by distance from a block's end and byte, in one row, and where each distance starts in it."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(0x82F63B78), first >> 1)
    rows = [first]
    while len(rows) < CRC_BLOCK:
        rows.append((rows[-1] >> 8) ^ first[rows[-1] & 255])
    return np.concatenate(rows), np.arange(CRC_BLOCK - 1, -1, -1) * 256


def crc32c(data: bytes) -> int:
    """CRC-32C (Castagnoli) of ``data``."""
    (states, distances), state = _crc_tables(), 0xFFFFFFFF
    for start in range(0, len(data), CRC_BLOCK):
        block = bytearray(data[start:start + CRC_BLOCK])
        size = len(block)
        for i in range(min(size, 4)):
            block[i] ^= state >> (8 * i) & 255
        left = state >> (8 * size) if size < 4 else 0
        state = int(np.bitwise_xor.reduce(states.take(distances[-size:] + np.frombuffer(block, np.uint8)))) ^ left
    return state ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """The checksum as stored: rotated by 15 bits plus a constant, so that data holding checksums stays safe."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(crc32c(length))), payload,
                     struct.pack("<I", masked(crc32c(payload)))))


def unframe(record: bytes) -> bytes:
    """The payload of one frame; raises ``ValueError`` if lengths or checksums do not agree."""
    length, length_crc = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if (length != len(payload) or length_crc != masked(crc32c(record[:8]))
            or struct.unpack("<I", record[-4:])[0] != masked(crc32c(payload))):
        raise ValueError("damaged record")
    return payload


class WideSpace(Exception):
    """More white space follows a space, so the text has to be encoded as a whole."""


class WordEncoder(dict):
    """Token ids, as bytes, of text between spaces; encodes each word once.

    Byte-level tokenizers start a new piece at a space before other text and
    where letters end, so such pieces can be encoded apart and joined.
    """

    def __init__(self, model: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.mark = lru_cache(maxsize=10_000)(self.whole)
        self.older: dict[str, bytes] = {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Byte-level vocabularies write bytes that have no visible character as characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in visible]
        self.characters = {byte: 256 + i for i, byte in enumerate(hidden)}

    def ids(self, text: str) -> bytes:
        """Ids of a text that starts with one space at most or is encoded as a whole."""
        letters = text.removeprefix(" ")
        if letters.isalpha():
            piece = (text.replace(" ", chr(self.characters[32])) if text.isascii() else
                     text.encode().decode("latin-1").translate(self.characters))
            return self.packed([token.id for token in self.model.tokenize(piece)])
        if letters[:-1].isalpha() and not letters[-1].isspace():
            return (self.ids(text[:-1]) if not text.startswith(" ") else self[letters[:-1]]) + self.mark(letters[-1])
        return self.whole(text)

    def whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise WideSpace
        found = self.older.get(word)
        if found is None:
            head, line, tail = word.partition("\n")
            if head and tail and not head[-1].isspace() and not tail[0].isspace():
                found = self[head] + self.mark(line) + self.ids(tail)
            else:
                found = self.ids(" " + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:  # words in use move on from the older half
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.whole(text)
        first, *words = text.split(" ")
        try:
            return self.ids(first) + b"".join(map(self.__getitem__, words))
        except WideSpace:
            return self.whole(text)


def _encoder(model: str) -> WordEncoder:
    kept = kept_in_worker("token records")
    if model not in kept:
        kept.clear()
        kept[model] = WordEncoder(model)
    return kept[model]


@lru_cache(maxsize=4)
def _reader(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and write them as record files in ascending ``doc_id`` order.

    Returns one row per file: ``file``, ``records``, ``tokens`` and ``ahead``
    (token ids in all files before it). ``folder`` is a new folder that all executors
    share. A null text is empty, every document ends with ``end_id``, a null
    ``doc_id`` comes first and repeated ids stay side by side. A special
    token's string in a text becomes that token. Files of lost or repeated
    tasks carry names of their own that no returned row lists.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        model = source.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        head = next(batches, None)
        if head is None:
            return
        encoder, part = _encoder(model), TaskContext.get().partitionId()
        end = encoder.packed([end_id])
        name = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}"
        system, path = fs.FileSystem.from_uri(name)
        system.create_dir(path.rpartition("/")[0])
        offsets, tokens, at = [], 0, 0
        with system.open_output_stream(f"{path}.records") as out:
            for batch in chain([head], batches):
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    record = frame(struct.pack(HEADER, encoder.width, doc_id is not None, doc_id or 0) + ids)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids) // encoder.width
        with system.open_output_stream(f"{path}.index") as out:
            out.write(np.array([*offsets, at], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "records": [len(offsets)],
                                          "tokens": [tokens]})

    ordered = texts_for_python(docs, F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInArrow(write, "part long, file string, records long, tokens long"), "record-files")
    # One row per file, so the running sum is short.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "records", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead"))


def record_index(files: DataFrame) -> DataFrame:
    """One row per record of ``files`` (columns ``file`` and ``ahead``): also ``number``, ``offset``, ``bytes``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in frames:
            for name, ahead in zip(table["file"], table["ahead"]):
                system, path = fs.FileSystem.from_uri(f"{name}.index")
                with system.open_input_file(path) as source:
                    offsets = np.frombuffer(source.read(), "<u8").astype(np.int64)
                yield pd.DataFrame({"file": name, "ahead": ahead, "number": np.arange(len(offsets) - 1),
                                    "offset": offsets[:-1], "bytes": np.diff(offsets)})

    spread = files.select("file", "ahead").repartition(max(1, files.count()))
    return spread.mapInPandas(read, "file string, ahead long, number long, offset long, bytes long")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of an index, in its order, after checking their checksums.

    Returns ``doc_id``, ``start`` (token ids before the record in all files)
    and ``ids`` (token ids as little-endian unsigned 32-bit numbers). Shuffle
    the index to read in another order.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in frames:
            for start in range(0, len(table), 1000):
                rows = []
                for name, ahead, number, offset, size in table.iloc[start:start + 1000].itertuples(index=False):
                    payload = unframe(_reader(f"{name}.records").read_at(size, offset))
                    width, has_id, doc_id = struct.unpack_from(HEADER, payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=HEADER_BYTES)
                    before = (offset - number * (FRAME_BYTES + HEADER_BYTES)) // width
                    rows.append((doc_id if has_id else None, ahead + before, ids.astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    return index.select("file", "ahead", "number", "offset", "bytes").mapInPandas(
        read, "doc_id long, start long, ids binary")


def token_spans(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token records and describe each document as read back from the files.

    Returns ``doc_id``, ``start`` (token ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``. An empty table gives no rows.
    """
    files = write_token_records(docs, folder, tokenizer_file)
    return read_records(record_index(files)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_records(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token records below the shared folder and read them back."""
    return token_spans(read_table(spark, data_dir, "documents"), scratch_path(spark, "token-records"),
                       tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
