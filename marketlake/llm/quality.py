"""Text quality by perplexity under a character model of trusted documents, for whole texts and for their worst words.

The model is an interpolated Kneser-Ney model with three discounts over runs
of four characters. A run is held as one long of four 16-bit characters;
characters beyond the 16-bit range count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import (
    COPIED_ROWS, copied_if_small, document_key, document_text, kept_in_worker, texts_for_python, without_documents,
)
from marketlake.session import materialize
from marketlake.sources.tables import read_table

ORDER, CHARACTER_BITS = 4, 16
# Share of trusted documents of a language that pass, measured on one trusted text in five that is not trained on.
KEPT_SHARE, HELD_OUT = 0.99, 5
PIECE = 1 << 18


def character_runs(text: str) -> Iterator[np.ndarray]:
    """Every run of four characters of a text between line breaks, in pieces of bounded size."""
    text = "\n" * (ORDER - 1) + text + "\n"
    for start in range(0, len(text) - ORDER + 1, PIECE):
        codes = np.frombuffer(text[start:start + PIECE + ORDER - 1].encode("utf-32-le", "replace"), "<u4")
        codes = np.minimum(codes, (1 << CHARACTER_BITS) - 1).astype(np.uint64)
        runs = codes[:len(codes) - ORDER + 1]
        for place in range(1, ORDER):
            runs = runs << np.uint64(CHARACTER_BITS) | codes[place:len(codes) - ORDER + 1 + place]
        yield runs.view(np.int64)


def count_runs(docs: DataFrame) -> DataFrame:
    """All character runs of ``docs`` (``text``, ``trained``): ``run`` and ``n``, its count in trained texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("quality")
        pending, size = {False: [], True: []}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for trained, parts in pending.items():
                if parts:
                    runs, counts = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts * trained)], names=["run", "n"])
                    parts.clear()

        for batch in batches:
            for text, trained in zip(batch.column(0), batch.column(1)):
                for runs in character_runs(text.as_py()):
                    pending[trained.as_py()].append(runs)
                    size += len(runs)
                    if size >= 4 * PIECE:
                        yield from counted()
                        size = 0
        yield from counted()

    counted = texts_for_python(docs, "text", "trained").mapInArrow(count, "run long, n long")
    return counted.groupBy("run").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two and more, from how many runs occur one to four times."""
    n = counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, ORDER + 1))).first()
    if not all(n):
        return [0.5, 0.75, 1.0]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.0), i) for i in (1, 2, 3)]


def log_probabilities(runs: DataFrame) -> DataFrame:
    """Natural logarithm of each run's last character's probability after the others: ``run``, ``log_p``.

    ``runs`` has ``run`` and ``n``; runs with a count of zero are only scored.
    Counts of each length are joined to the runs and mixed with those of the
    next shorter length, whose counts are the numbers of different
    characters found before it.
    """
    counts, levels = runs.where("n > 0"), []
    for length in range(ORDER, 0, -1):
        counts = materialize(counts, f"counts-{length}")
        one, two, more = _discounts(counts)
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.shiftrightunsigned("run", CHARACTER_BITS)
        levels.append((length, counts.select(F.col("run").alias("part"), (F.col("n") - taken).alias("left")),
                       counts.groupBy(context.alias("context")).agg(
                           F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("shared"))))
        shorter = F.col("run").bitwiseAND((1 << CHARACTER_BITS * (length - 1)) - 1)
        counts = counts.groupBy(shorter.alias("run")).agg(F.count("*").alias("n"))
    characters = levels[-1][1].count() + 1
    scored = runs.select("run", F.lit(1 / characters).alias("p"))
    for length, parts, contexts in reversed(levels):
        part = F.col("run") if length == ORDER else F.col("run").bitwiseAND((1 << CHARACTER_BITS * length) - 1)
        keyed = scored.withColumn("part", part).withColumn("context", F.shiftrightunsigned("part", CHARACTER_BITS))
        mixed = F.coalesce(F.coalesce("left", F.lit(0.0)) / F.col("total") + F.col("shared") * F.col("p"), F.col("p"))
        scored = keyed.join(parts, "part", "left").join(contexts, "context", "left").select("run", mixed.alias("p"))
    return scored.select("run", F.log("p").alias("log_p"))


def ends_word(runs: np.ndarray) -> np.ndarray:
    """Whether a run's last character is white space, which belongs to the word before it."""
    return (runs & ((1 << CHARACTER_BITS) - 1)) <= ord(" ")


def _word_starts(runs: np.ndarray) -> np.ndarray:
    """Where words begin among the runs of a text."""
    return np.flatnonzero(np.append(True, ends_word(runs)[:-1]))


def perplexities(docs: DataFrame, model: DataFrame, copied_rows: int = COPIED_ROWS) -> DataFrame:
    """Perplexity per character of ``docs`` (``doc_key``, ``text``) under ``model``.

    Returns ``doc_key``, ``perplexity`` (of the whole text) and
    ``word_perplexity`` (of its worst word: a few bad words hardly change the
    average of a long text). Models of at most ``copied_rows`` runs are handed
    to all tasks, larger ones are joined to the runs of the texts.
    """
    texts = texts_for_python(docs, "doc_key", "text")
    if model.count() > copied_rows:
        return _joined_perplexities(texts, model)
    table = model.toArrow()
    order = np.argsort(table["run"].to_numpy())
    known, log_p = table["run"].to_numpy()[order], table["log_p"].to_numpy()[order]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("quality")
        for batch in batches:
            whole, worst = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for row, text in enumerate(batch.column(1)):
                total = count = word_loss = word_size = 0
                for runs in character_runs(text.as_py()):
                    losses, starts = -log_p[np.searchsorted(known, runs)], _word_starts(runs)
                    sums, sizes = np.add.reduceat(losses, starts), np.diff(starts, append=len(runs))
                    if count and ends_word(last_run):
                        worst[row] = max(worst[row], word_loss / word_size)
                    elif count:  # the last word of the piece before goes on
                        sums[0] += word_loss
                        sizes[0] += word_size
                    total, count = total + losses.sum(), count + len(runs)
                    worst[row] = max(worst[row], (sums[:-1] / sizes[:-1]).max(initial=0))
                    word_loss, word_size, last_run = sums[-1], sizes[-1], runs[-1]
                whole[row], worst[row] = total / count, max(worst[row], word_loss / word_size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.exp(whole)), pa.array(np.exp(worst))],
                                             names=["doc_key", "perplexity", "word_perplexity"])

    return texts.mapInArrow(rate, "doc_key long, perplexity double, word_perplexity double").dropDuplicates(["doc_key"])


def _joined_perplexities(texts: DataFrame, model: DataFrame) -> DataFrame:
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                runs = np.concatenate([*character_runs(text.as_py())])
                starts = _word_starts(runs)
                words = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(runs)))
                for start in range(0, len(runs), PIECE):
                    part = runs[start:start + PIECE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), key.as_py())), pa.array(words[start:start + PIECE]), pa.array(part)],
                        names=["doc_key", "word", "run"])

    runs = texts.mapInArrow(runs_of, "doc_key long, word long, run long")
    words = runs.join(model, "run").groupBy("doc_key", "word").agg(
        F.sum("log_p").alias("log_p"), F.count("*").alias("n"))
    return words.groupBy("doc_key").agg(F.exp(-F.sum("log_p") / F.sum("n")).alias("perplexity"),
                                        F.exp(F.max(-F.col("log_p") / F.col("n"))).alias("word_perplexity"))


def rate_quality(docs: DataFrame, trusted: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Rate all documents by a model of the ``trusted`` ones (``doc_id``).

    Returns ``doc_id``, ``doc_key``, ``lang``, ``perplexity``, ``max_perplexity``, ``word_perplexity``,
    ``max_word_perplexity`` and ``keep``. Whole texts and worst words have a limit
    each, and documents above either are not kept. The limits of a language are
    set so that ``kept_share`` of its trusted documents or more stay below both;
    one in five trusted texts is kept out of the model to measure them. Documents in a language without such texts are kept. Null
    and empty texts have no perplexity and are not kept. Repeated rows get
    equal answers, a null language is one of its own.
    """
    texts = docs.select("doc_id", "lang", document_text().alias("text"), document_key().alias("doc_key"))
    ids = materialize(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted")
    is_trusted, apart = F.coalesce("trusted", F.lit(False)), F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    marked = texts.join(copied_if_small(ids.withColumn("trusted", F.lit(True))), "doc_id", "left").withColumns(
        {"trained": is_trusted & ~apart, "held_out": is_trusted & apart})
    runs = materialize(count_runs(marked.where("text <> ''")), "character-runs")
    model = materialize(log_probabilities(runs), "character-model")
    rated = materialize(perplexities(texts.where("text <> ''"), model), "perplexities")
    named = materialize(marked.select("doc_id", "doc_key", "lang", "held_out").join(rated, "doc_key", "left"),
                        "rated-documents")
    measures = ["perplexity", "word_perplexity"]
    # A limit is the value of a held-out text: one between two texts would keep less than the share of small samples.
    share = 1 - (1 - kept_share) / len(measures)
    limits = named.where("held_out and perplexity is not null").groupBy("lang").agg(
        *(F.expr(f"percentile_disc({share}) within group (order by {name})").alias(f"max_{name}")
          for name in measures)).withColumnRenamed("lang", "of_lang")
    keep = F.col("perplexity").isNotNull()
    for name in measures:
        keep &= F.coalesce(F.col(name) <= F.col(f"max_{name}"), F.lit(True))
    return named.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "doc_key", "lang", "perplexity", "max_perplexity", "word_perplexity", "max_word_perplexity",
        keep.alias("keep"))


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs``, with all their columns, without those that ``rate_quality`` does not keep."""
    return without_documents(docs, materialize(rate_quality(docs, trusted).where("not keep"), "rejected"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people have labelled as good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and decision for all documents, with labelled good documents as trusted text."""
    return rate_quality(read_table(spark, data_dir, "documents"),
                        trusted_documents(read_table(spark, data_dir, "labels"))).drop("doc_key")
