"""Repeated passages removed from documents by hashing runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import document_key, document_text, texts_for_python
from marketlake.session import materialize
from marketlake.sources.tables import read_table

# A sentence runs to its closing marks or line break and the white space behind; together they are the whole text.
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*\s*|[.!?\n]+\s*")
# A run has at least so many sentences and words: shorter repeats are common phrases rather than copied passages.
RUN_SENTENCES, RUN_WORDS = 2, 20
# Sentences of more characters are cut behind commas and the like, and parts that are still longer behind every word
# whose hash is a multiple of CUT_WORDS: the same words are cut alike wherever they stand.
LONG_SENTENCE, CUT_WORDS = 150, 8
CLAUSE = re.compile(r"[^,;:]+[,;:]*\s*|[,;:]+\s*")
WORD = re.compile(r"\s*\S+\s*|\s+")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("doc_key"),
                       document_text().alias("text"))


def _cut_by_words(clause: str) -> Iterator[str]:
    start = 0
    for word in WORD.finditer(clause):
        if xxhash.xxh32_intdigest(word[0].strip()) % CUT_WORDS == 0:
            yield clause[start:word.end()]
            start = word.end()
    if start < len(clause):
        yield clause[start:]


def split_sentences(text: str) -> list[str]:
    """The sentences of ``text``, long ones in several parts; together they are the whole text."""
    parts = []
    for sentence in SENTENCE.findall(text):
        if len(sentence) <= LONG_SENTENCE:
            parts.append(sentence)
            continue
        for clause in CLAUSE.findall(sentence):
            parts.extend([clause] if len(clause) <= LONG_SENTENCE else _cut_by_words(clause))
    return parts


def run_ends(sentences: list[str], run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> np.ndarray:
    """Where the runs that start at the first, second and further sentences end.

    A run goes on until it has ``run_sentences`` sentences and ``run_words``
    words. A text that is shorter than that is a run of its own.
    """
    words = np.cumsum([0, *(len(sentence.split()) for sentence in sentences)])
    ends = np.maximum(np.arange(len(sentences)) + run_sentences, np.searchsorted(words, words[:-1] + run_words))
    ends = ends[ends <= len(sentences)]
    return ends if len(ends) or not sentences else np.array([len(sentences)])


def sentence_runs(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> DataFrame:
    """Hash of every run of consecutive sentences: ``doc_id``, ``doc_key``, ``position``, ``run``.

    White space around sentences does not count.
    """
    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, positions = [], [], []
            for text in batch.column(2):
                sentences = [sentence.strip() for sentence in split_sentences(text.as_py())]
                ends = run_ends(sentences, run_sentences, run_words)
                runs += [xxhash.xxh64_intdigest("\n".join(sentences[i:end])) for i, end in enumerate(ends)]
                counts.append(len(ends))
                positions.append(np.arange(len(ends), dtype=np.int32))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array(np.concatenate([np.zeros(0, np.int32), *positions])),
                 pa.array(np.array(runs, np.uint64).view(np.int64))], names=["doc_id", "doc_key", "position", "run"])

    return texts_for_python(_keyed(docs), "*").mapInArrow(hash_runs, "doc_id long, doc_key long, position int, run long")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Every run that also occurs earlier, in order of document and position: ``doc_key``, ``position``."""
    place = F.struct("doc_id", "doc_key", "position")
    first = materialize(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first <> last").select("run", "first.doc_key", "first.position"), "first-runs")
    first = first.withColumnsRenamed({"doc_key": "first_key", "position": "first_position"})
    return runs.join(first, "run").where("doc_key <> first_key or position <> first_position").select(
        "doc_key", "position")


def without_sentences(text: str, starts: list[int], run_sentences: int, run_words: int) -> tuple[str, int, int]:
    """``text`` without the sentences of the runs at ``starts``; how many sentences it had and lost."""
    sentences = split_sentences(text)
    covered, ends = np.zeros(len(sentences), bool), run_ends(sentences, run_sentences, run_words) if starts else []
    for start in starts:
        covered[start:ends[start]] = True
    kept = "".join(sentence for sentence, gone in zip(sentences, covered) if not gone)
    return kept, len(sentences), int(covered.sum())


def drop_repeated_passages(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> DataFrame:
    """Documents without the passages that already stand in an earlier place.

    Returns ``doc_id``, ``text``, ``n_sentences`` and ``n_removed``. A sentence
    goes if it lies in a run of sentences (see ``run_ends``) that occurs in a
    document with a smaller ``doc_id``, or earlier in its own. Parts of long
    sentences count as sentences. A text may end up empty; null texts become
    empty. Rows that repeat id and text count as one document and get equal
    results; a null id counts as the smallest.
    """
    runs = materialize(sentence_runs(docs, run_sentences, run_words), "sentence-runs")
    starts = repeated_runs(runs).groupBy("doc_key").agg(F.collect_set("position").alias("starts"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                kept, count, gone = without_sentences(text.as_py(), starts.as_py() or [], run_sentences, run_words)
                texts.append(kept)
                before.append(count)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()),
                                              pa.array(before, pa.int32()), pa.array(removed, pa.int32())],
                                             names=["doc_id", "text", "n_sentences", "n_removed"])

    marked = _keyed(docs).join(materialize(starts, "repeated-runs"), "doc_key", "left")
    return texts_for_python(marked, "doc_id", "text", "starts").mapInArrow(
        rewrite, "doc_id long, text string, n_sentences int, n_removed int")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of two sentences and twenty words or more that repeat earlier ones."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))
