"""Token record files: exact round trips and checksums."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import records

TEXTS = ["", "plain words here", " lead and  double   spaces ", "tab\tand \n newline\n\n end", None, "Ünï ç e  x",
         "it's 12 we'll <|endoftext|> ok", "<|endoftext|>", "a<|endoftext|>\nb", "long " * 30_000, "same", "same", " \n", "a\x1c b \x1c c",
         "one.\nTwo three,\nfour\n five 5a a5 x\u0301 don't d' \u00a0x end?\n"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER_FILE)


def test_crc32c_known_values():
    assert records.crc32c(b"123456789") == 0xE3069283
    assert records.crc32c(b"") == 0
    assert records.crc32c(bytes(32)) == 0x8A9136AA
    data = os.urandom(9001)
    for cut in (1, 2, 3, 4097, 8193, 9001):
        state = 0xFFFFFFFF
        for byte in data[:cut]:
            state ^= byte
            for _ in range(8):
                state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
        assert records.crc32c(data[:cut]) == state ^ 0xFFFFFFFF


def test_damaged_record_is_found():
    record = bytearray(records.frame(b"payload"))
    assert records.unframe(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def test_round_trip_matches_whole_text_encoding(spark, scratch_dir, tokenizer_file):
    rows = [(i * 3 % 17, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = records.token_spans(docs.repartition(3), f"{scratch_dir}/out", tokenizer_file).orderBy("start").collect()
    assert [tuple(row) for row in got] == expected


def test_shuffled_reads_and_empty_table(spark, scratch_dir, tokenizer_file):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text ', id) as text")
    files = records.write_token_records(docs, f"file://{scratch_dir}/shuffled", tokenizer_file)
    index = records.record_index(files)
    assert index.count() == files.agg({"records": "sum"}).first()[0] == 50
    got = records.read_records(index.orderBy("bytes", "offset")).collect()
    assert sorted(row.doc_id for row in got) == list(range(50))
    assert records.token_spans(docs.limit(0), f"{scratch_dir}/none", tokenizer_file).count() == 0
