"""Piece ids and decoded texts against the SentencePiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from marketlake.llm import pieces

TEXTS = [None, "", " ", "   ", "plain words here", " lead and  double   spaces  ", "a\n b \n\nc\t d", "▁a▁ ▁",
         "漢字かな 😀 é́ \x00 ﻿", "<s> </s> <unk> <0x0A> ⁇", "ngngngngng ng inging", "aaaaaaaaa" * 9, "=" * 333,
         "word " * 300_000, "unbroken" * 5_000, "same", "same"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECES_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.read_model(model_file)


def test_documents_match_library(spark, model_file, library):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", ""), (4, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs, model_file)
    got = pieces.decode_pieces(encoded, model_file).collect()
    expected = [(i, ids := library.encode(text or ""), library.decode(ids)) for i, text, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0), model_file), model_file).count() == 0


def test_random_words_match_library(model, library):
    # Made-up words that hold many overlapping and competing pairs.
    rng = random.Random(5)
    names = [name for name in model.names[300:] if name.strip(pieces.SPACE)]
    words = {" " + "".join(rng.choice(names).strip(pieces.SPACE) * rng.randint(1, 4) for _ in range(rng.randint(1, 6)))
             for _ in range(20_000)}
    words |= {" " + "".join(rng.choices("aeinothr" if i % 2 else "ab.,-=)", k=rng.randint(1, 60))) for i in range(20_000)}
    words = sorted(words)
    got = [np.frombuffer(ids, "<i4").tolist() for ids in model.encode_words(words)]
    assert got == library.encode([word[1:] for word in words], num_threads=1)


def test_decoding_any_ids_matches_library(model, library):
    rng = random.Random(6)
    for _ in range(5_000):
        ids = [rng.choice((rng.randrange(259), rng.randrange(len(model.names)))) for _ in range(rng.randint(0, 9))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_words_of_a_long_text_are_not_cut(monkeypatch):
    text = " " + " ".join("ab" * (i % 9) + "\n" * (i % 4 == 0) for i in range(300))
    whole = [word for words in pieces.split_words(text) for word in words]
    monkeypatch.setattr(pieces, "STRETCH", 7)
    assert [word for words in pieces.split_words(text) for word in words] == whole
    assert "".join(whole) == text
