"""Repeated passages against a plain search in document order."""

import random

from marketlake.llm.passages import drop_repeated_passages, split_sentences

SCHEMA = "doc_id long, text string, run string, position int"


def plain(rows, run=2, words=20):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        sentences = split_sentences(text or "")
        bare, gone = [s.strip() for s in sentences], [False] * len(sentences)
        runs = [next(((i, j) for j in range(i + run, len(bare) + 1) if len(" ".join(bare[i:j]).split()) >= words), None)
                for i in range(len(bare))]
        for i, j in [r for r in runs if r] or [(0, len(bare))] * bool(bare):
            key = tuple(bare[i:j])
            if key in seen:
                gone[i:j] = [True] * (j - i)
            seen.add(key)
        out[doc_id] = ("".join(s for s, g in zip(sentences, gone) if not g), len(gone), sum(gone))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(11)

    def sentence():
        return " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 12))) + rng.choice([". ", "!\n", "?  ", "\n\n"])

    passages = ["".join(sentence() for _ in range(rng.randrange(2, 12))) for _ in range(6)]
    rows = [(None, passages[0]), (1, None), (2, ""), (3, "... \n\n!"), (4, "Yes. " * 900)]
    for i in range(5, 80):
        rows.append((i, sentence() + rng.choice(passages) + "".join(sentence() for _ in range(rng.randrange(4)))
                     + rng.choice(passages) + "no end"))
    rows += [(200, rows[9][1]), rows[12], rows[12]]
    got = drop_repeated_passages(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).collect()
    expected = plain(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in got} == expected
    assert expected[200][0] in ("", "no end")


def test_sentences_make_up_the_text():
    for text in ("a.b c!? d\n\n e", "\n\n..x", " lead.   tail", "no marks", "\r\n.\r\n", " one, two;three " * 90, "many words " * 90,
                 ",,  " * 90, "q" * 900):
        assert "".join(split_sentences(text)) == text


def test_short_texts_and_long_sentences_are_compared(spark):
    rng = random.Random(3)

    def words(count):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(count))

    passage, own = words(200), [words(30) for _ in range(4)]
    rows = [(1, "One short text."), (2, "One short text."), (3, "Yes. No."), (4, "Yes. No. More."),
            (5, f"{own[0]} {passage} {own[1]}"), (6, f"{own[2]} {passage} {own[3]}")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(
        spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).collect()}
    assert [got[i] for i in range(1, 5)] == ["One short text.", "", "Yes. No.", "Yes. No. More."]
    assert got[5] == rows[4][1]
    left = set(got[6].split())
    assert left >= set(own[2].split()[:-1]) and len(left & set(passage.split())) <= 60


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
