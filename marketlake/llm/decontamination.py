"""Benchmark passages inside training documents, found with a positional inverted index.

A document is named by ``doc_key``, a hash of its id and text, so rows that
repeat an id with another text stay apart and repeated rows share one answer.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import document_key, document_text, without_documents
from marketlake.session import materialize
from marketlake.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many lies in a benchmark window.
WORDS_PER_HIT = 20
SLICE_WORDS = 512
# How far an item's words may stand from its rarest one to count as close together.
NEAR_WORDS = 64


def words(text: Column | str) -> Column:
    """Words of a text after lower-casing A-Z: runs of ASCII letters and digits and of all non-ASCII characters.

    The text is cut between its words, several times faster than searching for each of them.
    """
    lower = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                        string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", document_key().alias("doc_key"), document_text().alias("text"))


def postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Token postings ``term``, ``doc_key``, ``position`` of whole texts, of all words or of those in ``terms``."""
    tokens = _keyed(docs).select("doc_key", F.posexplode(words("text")).alias("position", "term"))
    return tokens if terms is None else tokens.join(terms.select("term").distinct(), "term", "left_semi")


def _phrases(benchmark: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct item texts: ``phrase``, its ``words`` and ``terms`` (occurrences in the corpus, position, term)."""
    texts = benchmark.select(words(F.col("text").cast("string")).alias("words")).where("size(words) > 0").distinct()
    texts = texts.select(F.xxhash64("words").alias("phrase"), "words")
    places = texts.select("phrase", F.posexplode("words").alias("position", "term")).join(counts, "term", "left")
    terms = places.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct(
        "position", F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "term"))).alias("terms"))
    return texts.join(terms, "phrase")


def _term_counts(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(words(F.col("text").cast("string"))).alias("term")).groupBy("term").agg(
        F.count("*").alias("occurrences"))


def _rarest(terms: Column) -> Column:
    return F.array_min(F.transform(terms, lambda x: F.struct(x.occurrences, x.position, x.term)))


def exact_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Occurrences of benchmark windows in documents: ``doc_key``, ``phrase``, ``starts`` and ``length``.

    A window is ``window_words`` consecutive words of an item, or the whole
    item if it has fewer. Of every window the two words that are rarest in the
    corpus are looked up in the index; where both stand at their distance, the
    alignment is kept and all windows along it are compared word by word.
    """
    phrases = materialize(_phrases(benchmark, _term_counts(docs)), "phrases")
    length = F.least(F.lit(window_words), F.size("words"))
    windows = phrases.select("phrase", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("terms", i, length))).alias("terms"))
    anchors = windows.select("phrase", "terms", _rarest(F.col("terms")).alias("one")).where("one.occurrences > 0")
    anchors = anchors.select("phrase", "one", _rarest(F.filter(
        "terms", lambda x: x.position != F.col("one.position"))).alias("two")).select(
        "phrase", F.col("one.term").alias("term"), F.col("one.position").alias("at"),
        F.col("two.term").alias("next_term"), F.col("two.position").alias("next_at")).distinct()
    anchors = materialize(anchors, "anchors")
    index = materialize(postings(docs, anchors.select("term").union(anchors.select("next_term"))), "postings")
    first = anchors.join(index, "term").select("phrase", "doc_key", (F.col("position") - F.col("at")).alias("shift"),
                                               "next_term", "next_at")
    after = index.select(F.col("term").alias("next_term"), "doc_key", F.col("position").alias("next_position"))
    both = first.where("next_term is not null").withColumn("next_position", F.col("shift") + F.col("next_at")).join(
        after, ["next_term", "doc_key", "next_position"], "left_semi")
    aligned = materialize(both.select("phrase", "doc_key", "shift").union(
        first.where("next_term is null").select("phrase", "doc_key", "shift")).distinct(), "alignments")

    # Documents are compared slice by slice; a slice also holds the words that complete its last windows.
    texts = _keyed(docs).select("doc_key", "text").join(aligned.select("doc_key").distinct(), "doc_key", "left_semi")
    texts = texts.dropDuplicates(["doc_key"]).select("doc_key", words("text").alias("doc_words")).where("size(doc_words) > 0")
    slices = texts.select("doc_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("doc_words") - 1, F.lit(SLICE_WORDS)),
        lambda i: F.slice("doc_words", i + 1, SLICE_WORDS + window_words - 1))).alias("slice", "doc_words"))
    last = F.greatest(F.lit(0), F.col("shift") + F.size("words") - length)
    touched = F.sequence(*(F.floor(place / SLICE_WORDS).cast("int") for place in (F.greatest("shift", F.lit(0)), last)))
    placed = aligned.join(phrases.select("phrase", "words"), "phrase").where(last >= F.greatest("shift", F.lit(0))).select(
        "doc_key", "phrase", "shift", "words", F.explode(touched).alias("slice"))
    begin = F.col("slice") * SLICE_WORDS
    start = F.greatest(F.col("shift"), begin)
    skipped = start - F.col("shift")
    shared = F.least(F.size("words") - skipped, F.size("doc_words") - (start - begin))
    pairs = slices.join(placed, ["doc_key", "slice"]).where(shared >= length).select(
        "doc_key", "phrase", start.alias("start"), length.alias("length"),
        F.slice("doc_words", start - begin + 1, shared).alias("here"), F.slice("words", skipped + 1, shared).alias("there"))
    starts = F.filter(F.sequence(F.lit(1), F.size("here") - F.col("length") + 1), lambda i: F.slice(
        "here", i, F.col("length")) == F.slice("there", i, F.col("length")))
    return pairs.select(
        "doc_key", "phrase", F.transform(starts, lambda i: i + F.col("start") - 1).alias("starts"),
        "length").where("size(starts) > 0")


def proximity_matches(docs: DataFrame, benchmark: DataFrame, distance: int = NEAR_WORDS) -> DataFrame:
    """Places where all words of an item stand close together, in any order: ``doc_key``, ``phrase``, ``position``.

    ``position`` is an occurrence of the item's rarest word from which every
    other word of the item is at most ``distance`` words away. Occurrences
    without the second rarest word in reach are dropped through the index;
    around the others the words of the document are compared.
    """
    texts = materialize(_keyed(docs).where("text <> ''").select("doc_key", words("text").alias("doc_words")).where(
        "size(doc_words) > 0"), "document-words")
    phrases = materialize(_phrases(benchmark, texts.select(F.explode("doc_words").alias("term")).groupBy("term").agg(
        F.count("*").alias("occurrences"))), "phrases")
    rare = phrases.select("phrase", _rarest(F.col("terms")).alias("one"), "terms").where("one.occurrences > 0").select(
        "phrase", F.col("one.term").alias("term"),
        _rarest(F.filter("terms", lambda x: x.term != F.col("one.term"))).term.alias("next_term"))
    rare = materialize(rare, "rare-terms")
    index = materialize(texts.select("doc_key", F.posexplode("doc_words").alias("position", "term")).join(
        rare.select("term").union(rare.select("next_term")).distinct(), "term", "left_semi"), "postings")
    stretch = F.floor(F.col("position") / distance)
    first = rare.join(index, "term").select("phrase", "doc_key", "position", "next_term")
    after = index.select(F.col("term").alias("next_term"), "doc_key", stretch.alias("stretch"),
                         F.col("position").alias("next_position"))
    near = first.where("next_term is not null").withColumn("stretch", F.explode(F.sequence(stretch - 1, stretch + 1))).join(
        after, ["next_term", "doc_key", "stretch"]).where(F.abs(F.col("next_position") - F.col("position")) <= distance)
    places = near.select("phrase", "doc_key", "position").union(
        first.where("next_term is null").select("phrase", "doc_key", "position")).distinct()
    places = materialize(places.withColumn("slice", F.floor(F.col("position") / SLICE_WORDS)), "near-places")

    # A slice also holds the words in reach of its first and last ones.
    begin = F.greatest(F.col("slice") * SLICE_WORDS - distance, F.lit(0)).cast("int")
    slices = texts.join(places.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"]).select(
        "doc_key", "doc_words", F.explode(F.sequence(
            F.lit(0), F.floor((F.size("doc_words") - 1) / SLICE_WORDS))).alias("slice")).select(
        "doc_key", "slice", F.slice("doc_words", begin + 1, SLICE_WORDS + 2 * distance).alias("here"))
    start = F.greatest(F.col("position") - distance, F.lit(0)).cast("int")
    around = F.slice("here", start - begin + 1, F.col("position") + distance + 1 - start)
    return slices.join(places, ["doc_key", "slice"]).join(phrases.select("phrase", "words"), "phrase").where(
        F.size(F.array_except("words", around)) == 0).select("doc_key", "phrase", "position")


def _covered(spans: Column) -> Column:
    """Positions covered by at least one of the ``[start, end)`` spans, which are sorted."""
    empty = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, empty, lambda state, span: F.struct(
        (state.covered + F.greatest(span.end - F.greatest(span.start, state.reach), F.lit(0))).alias("covered"),
        F.greatest(span.end, state.reach).alias("reach"))).covered


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document consists of benchmark passages.

    Returns ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words inside an occurrence of
    a window), ``n_items`` (items with such windows), ``items_sha256`` (hash of
    their ids, sorted as strings and joined by commas) and ``contaminated``
    (at least one word in twenty is hit). Null and empty texts have no words;
    items without words match nothing, items without an id count as hits but
    are not listed. Repeated rows get equal answers.
    """
    matches = materialize(exact_matches(docs, benchmark, window_words), "matches")
    spans = matches.groupBy("doc_key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.transform(
        "starts", lambda i: F.struct(i.cast("long").alias("start"), (i + F.col("length")).cast("long").alias("end"))
    ))))).alias("spans")).select("doc_key", _covered(F.col("spans")).alias("n_hit"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.xxhash64(
        words(F.col("text").cast("string"))).alias("phrase")).distinct()
    listed = matches.select("doc_key", "phrase").distinct().join(items, "phrase").groupBy("doc_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    found = spans.join(listed, "doc_key")
    none = F.array().cast("array<string>")
    counted = _keyed(docs).select("doc_id", "doc_key", F.size(words("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.join(found, "doc_key", "left").select(
        "doc_id", "doc_key", "n_words", n_hit.alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, with all their columns, without contaminated documents."""
    return without_documents(docs, materialize(contamination(docs, benchmark).where("contaminated"), "contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in all documents, and ``n_near``: items whose words stand close together there."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    near = proximity_matches(docs, benchmark).groupBy("doc_key").agg(F.count_distinct("phrase").alias("n_near"))
    return contamination(docs, benchmark).join(near, "doc_key", "left").na.fill(0, ["n_near"]).drop("doc_key")
