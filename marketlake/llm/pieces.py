"""SentencePiece encoding and decoding of whole texts, many words at a time.

Byte-pair models join the two neighbouring symbols whose joint piece scores
highest, the leftmost first, until no neighbours form a piece. Here the symbols
of many words lie in one flat array. Each round finds the best pair of every
word, joins all its occurrences at once and closes the gaps; finished words
leave the array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import document_text, texts_for_python
from marketlake.sources.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
# A task remembers the ids of about so many words, and of words up to this length.
KNOWN_WORDS, KNOWN_LENGTH = 200_000, 40
# Characters looked at, words encoded, and ids decoded at a time.
STRETCH, WAITING_WORDS, DECODED_IDS = 1 << 20, 1 << 18, 1 << 18
CODE_POINTS = 0x110000
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """Vocabulary and joins of a byte-pair SentencePiece model with byte fallback.

    Supported are models that leave characters as they are, put one space
    before the text and let pieces hold spaces only at their start; others
    raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        self.names = [reader.id_to_piece(i) for i in range(len(reader))]
        kinds = np.array([2 * reader.is_byte(i) + (reader.is_control(i) or reader.is_unknown(i))
                          for i in range(len(reader))])
        pieces = {self.names[i]: i for i in np.flatnonzero(kinds == 0)}
        probe = "ﬁ  Å "
        if (np.count_nonzero(kinds == 2) != 256 or any(reader.is_unused(i) for i in pieces.values())
                or reader.normalize(probe) != (" " + probe).replace(" ", SPACE)
                or any(SPACE in name.lstrip(SPACE) or "\n" in name and len(name) > 1 for name in pieces)):
            raise ValueError("not a plain byte-pair model with byte fallback")
        self.byte_ids = np.flatnonzero(kinds == 2)
        scores = -np.array([reader.get_score(i) for i in range(len(reader))])
        ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        # Characters without a piece are numbered after the vocabulary, by code point.
        self.characters = np.arange(CODE_POINTS, dtype=np.int32) + len(reader)
        for name, i in pieces.items():
            if len(name) == 1:
                self.characters[ord(name)] = i

        def symbol(part: str) -> int | None:
            return int(self.characters[ord(part)]) if len(part) == 1 else pieces.get(part)

        joins = sorted((self._key(a, b), joined) for name, joined in pieces.items() for cut in range(1, len(name))
                       if (a := symbol(name[:cut])) is not None and (b := symbol(name[cut:])) is not None)
        self.keys, self.joined = (np.array(column, np.int64) for column in zip(*joins))
        self.ranks = ranks[self.joined]
        surfaces = [b"" if kind == 1 else name.replace(SPACE, " ").encode() for name, kind in zip(self.names, kinds)]
        surfaces[reader.unk_id()] = " ⁇ ".encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.surfaces, self.starts = np.frombuffer(b"".join(surfaces), np.uint8), np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def _key(left, right):
        return left * (2 * CODE_POINTS) + right

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; NO_PAIR if they form none."""
        keys = self._key(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), self.joined[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers; spaces are written as such. No word is empty."""
        codes = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        symbols = self.characters[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._pairs(symbols[inside], symbols[inside + 1])[0]
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_words = lowest != NO_PAIR
            if not open_words.all():
                done.append((word[~open_words], symbols[~open_words]))
                word, symbols, ranks, lowest = (x[open_words] for x in (word, symbols, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap in a row, every other one is joined, from the left.
            row_start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(row_start, np.diff(row_start, append=len(at)))) % 2 == 0]
            joined = self._pairs(symbols[at], symbols[at + 1])[1]
            at, joined = self._before_better_pairs(at, joined, word, symbols, lowest)
            symbols[at] = joined
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[at] = True
            touched[at[at > 0] - 1] = True
            touched[at[at > 1] - 2] |= ~stays[at[at > 1] - 1]
            word, symbols, ranks, changed = word[stays], symbols[stays], ranks[stays], np.flatnonzero(touched[stays])
            ranks[changed] = NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._pairs(symbols[changed], symbols[changed + 1])[0]
        if not done:
            return []
        word, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        ids, sizes = self._spelled(symbols[order])
        ends = np.cumsum(np.bincount(word[order], weights=sizes, minlength=len(words)).astype(np.int64)) * 4
        data = ids.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _before_better_pairs(self, at, joined, word, symbols, lowest):
        """The joins that come before any pair which they themselves open and which is no worse than they are."""
        again = np.flatnonzero(word[at[1:]] == word[at[:-1]])
        if not len(again):
            return at, joined
        rank = lowest[at]
        after = np.minimum(at + 2, len(word) - 1)
        right = np.where((at + 2 < len(word)) & (word[after] == word[at]), self._pairs(joined, symbols[after])[0], NO_PAIR)
        before = np.maximum(at - 1, 0)
        left_symbol = np.where(np.diff(at, prepend=-9) == 2, np.roll(joined, 1), symbols[before])
        left = np.where((at > 0) & (word[before] == word[at]), self._pairs(left_symbol, joined)[0], NO_PAIR)
        opens = np.cumsum((right <= rank) | (left <= rank))
        first = np.flatnonzero(np.diff(word[at], prepend=-1))
        opened = np.append(0, opens[:-1])
        allowed = opened == np.repeat(opened[first], np.diff(first, append=len(at)))
        return at[allowed], joined[allowed]

    def _spelled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, and how many each has: characters without a piece are spelled in bytes."""
        sizes, unknown = np.ones(len(symbols), np.int64), symbols >= len(self.names)
        if not unknown.any():
            return symbols, sizes
        spelled = [chr(c).encode("utf-8", "replace") for c in (symbols[unknown] - len(self.names)).tolist()]
        sizes[unknown] = [len(s) for s in spelled]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first; stray bytes become U+FFFD one by one."""
        parts = []
        for start in range(0, len(ids), DECODED_IDS):
            part = ids[start:start + DECODED_IDS]
            sizes = self.sizes[part]
            shift = self.starts[part] - (np.cumsum(sizes) - sizes)
            parts.append(self.surfaces[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        text = b"".join(parts)
        first = next((i for i in ids.tolist() if self.sizes[i]), None) if text.startswith(b" ") else None
        if first is not None and self.names[first].startswith(SPACE):
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            # One mark for every byte that belongs to no character.
            return re.sub("[\udc80-\udcff]", "�", text.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=1)
def read_model(model_file: str) -> PieceModel:
    """The model of a file; it is prepared once and handed to all tasks."""
    with open(model_file, "rb") as source:
        return PieceModel(source.read())


# Spaces belong to the word behind them; no piece goes on past a line break.
_WORDS = re.compile(" *[^ \n]+|\n| +")


def split_words(text: str) -> Iterator[list[str]]:
    """The parts of a text that are encoded on their own, in lists of bounded size."""
    start, size = 0, STRETCH
    while start < len(text):
        found = _WORDS.findall(text, start, start + size)
        if start + size < len(text):
            last = found.pop()  # it may go on
            if not found:
                size *= 2
                continue
            start -= len(last)
        yield found
        start, size = start + size, STRETCH


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``): returns ``doc_id`` and ``ids``.

    No begin or end ids are added. A null or empty text has no ids, repeated
    rows get equal ids, an empty table gives no rows and other columns are not
    read. A word of many thousand characters without a space or line break
    takes a round for every different pair in it.
    """
    pieces = read_model(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}

        def encoded(waiting: list[tuple[int, list[str]]], texts: list[list[bytes]]) -> None:
            new = list({word for _, words in waiting for word in words}.difference(known))
            known.update(zip(new, pieces.encode_words(new)))
            for row, words in waiting:
                texts[row].append(b"".join(map(known.__getitem__, words)))
            for word in new:
                if len(word) > KNOWN_LENGTH:
                    del known[word]
            if len(known) > KNOWN_WORDS:
                known.clear()

        for batch in batches:
            texts, waiting, size = [[] for _ in range(batch.num_rows)], [], 0
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                for words in split_words(" " + text.replace(SPACE, " ") if text else ""):
                    waiting.append((row, words))
                    size += len(words)
                    if size >= WAITING_WORDS:
                        encoded(waiting, texts)
                        waiting, size = [], 0
            encoded(waiting, texts)
            data = [b"".join(parts) for parts in texts]
            bounds = np.cumsum([0, *(len(ids) // 4 for ids in data)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(data), "<i4"))],
                names=["doc_id", "ids"])

    return texts_for_python(docs, F.col("doc_id").cast("long"), document_text()).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``doc_id`` and ``ids``. Null ids give an empty text."""
    pieces = read_model(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return texts_for_python(encoded, "doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and hash of the ids of all documents, and the hash of the texts decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model_file), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
