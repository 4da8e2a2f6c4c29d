"""Secrets in texts: fixed patterns, and random-looking strings found by character Markov models."""

from __future__ import annotations

from math import log
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import document_key, document_text
from marketlake.session import materialize
from marketlake.sources.tables import read_table

# What each kind of span looks like, in the order in which spans at one place are listed. Looking back lets a search
# for a long run start at the run's beginning only.
ASSIGNMENT = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6
# Characters that the models know, the weight of their overall frequency, and how much likelier a string must be under
# the random model: ordinary strings are taken to be a thousand times as common.
ALPHABET_SIZE, PRIOR = 67, 10
MIN_LOG_RATIO = log(1000)
# Random strings that the random model learns from: any character of long strings, equally often.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RANDOM_STRINGS, RANDOM_LENGTH, SEED = 20_000, 32, 17
# Words teach what is ordinary if they are shorter than the strings that are judged and stand in several documents,
# which random ones do not. Names and paths are put together from them and from words that are common in program code.
WORD_LENGTHS, WORD_DOCUMENTS = (3, 15), 3
CODE_WORDS = """
    action add address api app application array auth batch block buffer build call case category change check class
    click client close code column command component config connect content context control copy count create current
    data database date debug default delete device document download element email entry error event example execute
    factory fetch field file filter find first folder format frame from function get group handle header html http image
    import index info input insert item json key language length level link list listener load location log login main
    memory message method mode model module name network next node not notify number object on open option order output
    package page parent parse password path payment port process product property protocol provider query queue range
    read receive remote render report request require resource response result return route row run save schema search
    select send server service session set setting size socket source sql start state status step stop storage stream
    string success system table task test text time timeout title type update upload url user value version video view
    web window with
""".split()
NAME_FORMS = ["{low}{Next}{Then}", "{Word}{Next}{Then}", "{low}_{next}_{then}", "{WORD}_{NEXT}_{THEN}", "{low}-{next}-{then}",
              "{low}/{next}/{then}", "/{low}/{Next}-{THEN}", "{Word}-{Next}_{Then}", "{low}{digits}_{next}-{digits}",
              "{WORD}{digits}/{Next}{digits}", "{low}={next}", "{WORD}{Next}"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", document_key().alias("doc_key"), document_text().alias("text"))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """All matches of the patterns in whole texts: ``doc_key``, ``kind`` (its number), ``start``, ``end``, ``value``.

    Offsets count code points, ends are exclusive. ``value`` is the secret
    itself, without the name it is assigned to.
    """
    def located(kind: int) -> Column:
        pattern = PATTERNS[KINDS[kind]]
        gaps, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        # The text after the last match has no match to go with.
        pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")))
        return F.when(F.col("text").rlike(pattern), pairs).otherwise(F.array())

    found = _keyed(docs).select("doc_key", F.concat(*map(located, range(len(KINDS)))).alias("found"))
    matches = found.where("size(found) > 0").dropDuplicates(["doc_key"]).select(
        "doc_key", F.posexplode("found").alias("number", "pair")).select("doc_key", "number", "pair.*")
    size = F.length("match")
    so_far = Window.partitionBy("doc_key", "kind").orderBy("number")
    assigned = F.col("kind") == KINDS.index("assign")
    spans = matches.where("match is not null").select(
        "doc_key", "kind", F.sum(F.col("gap") + size).over(so_far).alias("end"), size.alias("size"),
        F.when(assigned, F.regexp_extract("match", ASSIGNMENT, 2)).otherwise(F.col("match")).alias("value"))
    return spans.where(~assigned | (F.length("value") >= MIN_ASSIGNED)).select(
        "doc_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value")


def _pairs(texts: DataFrame) -> DataFrame:
    """Every two neighbouring characters of ``value``; the first character follows a space."""
    padded = F.concat(F.lit(" "), F.col("value"))
    return texts.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value")), lambda i: F.substring(padded, i, F.lit(2)))))


def train_markov(samples: DataFrame) -> DataFrame:
    """Train both character models on labelled strings (``value``, ``is_secret``) and compare them.

    Returns ``pair`` (a character and its successor) and ``log_ratio``: the
    logarithm of how much likelier the successor is in random strings than in
    ordinary ones. Characters that rarely come first lean on how common the
    successor is in all places, as if it had followed them PRIOR more times.
    Repeated samples count once and every count is lowered by one, so that a
    single mislabelled string does not vouch for itself.
    """
    secret = F.col("is_secret")
    counts = _pairs(samples.where("length(value) > 0").distinct()).groupBy("pair").agg(
        F.greatest(F.count_if(secret) - 1, F.lit(0)).alias("secret"),
        F.greatest(F.count_if(~secret) - 1, F.lit(0)).alias("ordinary"))
    before, after = Window.partitionBy(F.substring("pair", 1, 1)), Window.partitionBy(F.substring("pair", 2, 1))
    everywhere = Window.partitionBy(F.lit(0))  # at most the square of ALPHABET_SIZE rows

    def chance(kind: str) -> Column:
        common = (F.sum(kind).over(after) + 1) / (F.sum(kind).over(everywhere) + ALPHABET_SIZE)
        return (F.col(kind) + PRIOR * common) / (F.sum(kind).over(before) + PRIOR)

    return counts.select("pair", F.log(chance("secret") / chance("ordinary")).alias("log_ratio"))


def composed_names(words: DataFrame) -> DataFrame:
    """Names and paths as programs and web addresses have them (``value``): each of ``words`` in all NAME_FORMS.

    The words that follow and the numbers are drawn by a hash, so reruns agree.
    """
    def drawn(form: str, place: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(SEED), "value", F.lit(form), F.lit(place)), F.lit(1 << 20)).cast("int")

    def part(form: str, name: str) -> Column:
        place = ["low", "word", "next", "then", "digits"].index(name.lower())
        if name == "digits":
            return F.pmod(drawn(form, place), F.lit(2100)).cast("string")
        word = F.lower("value") if place < 2 else F.element_at(
            F.array(*map(F.lit, CODE_WORDS)), F.pmod(drawn(form, place), F.lit(len(CODE_WORDS))) + 1)
        return F.upper(word) if name.isupper() else F.initcap(word) if name[0].isupper() else word

    return words.select(F.explode(F.array(*(F.concat(*(
        part(form, name) if name else F.lit(text) for text, name in _form_parts(form))) for form in NAME_FORMS))).alias("value"))


def _form_parts(form: str) -> list[tuple[str, str]]:
    """A form's pieces in order: fixed text, or the name of a part."""
    pieces = []
    for text, name, _, _ in Formatter().parse(form):
        pieces += [(text, "")] * bool(text) + [("", name)] * bool(name)
    return pieces


def reference_strings(docs: DataFrame) -> DataFrame:
    """Labelled strings to train on (``value``, ``is_secret``): seeded random ones, and ordinary words and names.

    None of them is a string that the models are asked about, so that secrets
    in ``docs`` do not pass for ordinary however many there are. The words
    come from ``docs``, in all their languages, from CODE_WORDS, and from the
    names and descriptions of Spark's settings.
    """
    drawn = F.transform(F.sequence(F.lit(1), F.lit(RANDOM_LENGTH)), lambda place: F.substring(
        F.lit(ALPHABET), (F.pmod(F.xxhash64(F.lit(SEED), "id", place), F.lit(len(ALPHABET))) + 1).cast("int"), F.lit(1)))
    random = docs.sparkSession.range(RANDOM_STRINGS).select(F.array_join(drawn, "").alias("value"))
    words = F.array_distinct(F.split(document_text(), "[^A-Za-z0-9+/_=-]+"))
    common = docs.select(F.explode(words).alias("value")).where(F.length("value").between(*WORD_LENGTHS)).groupBy(
        "value").count().where(F.col("count") >= WORD_DOCUMENTS).select("value")
    settings = docs.sparkSession.sql("SET -v").select(F.explode(F.array_distinct(F.split(
        F.concat_ws(" ", "key", "meaning"), "[^A-Za-z0-9+/_=-]+"))).alias("value")).where(F.length("value") >= WORD_LENGTHS[0])
    known = docs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CODE_WORDS))).alias("value"))
    ordinary = common.unionByName(settings).unionByName(known).distinct()
    names = composed_names(ordinary.where(F.col("value").rlike("^[A-Za-z]+$")))
    return random.withColumn("is_secret", F.lit(True)).unionByName(
        ordinary.unionByName(names).withColumn("is_secret", F.lit(False)))


def log_ratio(value: Column | str, model: DataFrame) -> Column:
    """How much likelier a string is as a random one than as an ordinary one, as a logarithm.

    The model has at most the square of ALPHABET_SIZE rows and becomes part
    of the expression, so strings are scored where they stand. Pairs that the
    model has never seen say nothing.
    """
    width = len(ALPHABET) + 1  # place 0 is what stands before the first character
    ratios = [0.0] * width * width
    for row in model.where(F.length("pair") == 2).collect():
        before, after = (ALPHABET.find(character) + 1 for character in row.pair)
        if after and (before or row.pair[0] == " "):
            ratios[before * width + after] = row.log_ratio
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda character: F.position(character, F.lit(ALPHABET)))
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(places, start, lambda state, place: F.struct(
        place.alias("before"), (state.total + F.when(place > 0, F.element_at(
            table, state.before * width + place + 1)).otherwise(0.0)).alias("total"))).total


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Secret spans of all documents: ``doc_key``, ``kind``, ``start``, ``end``, ``value``.

    Strings of 16 characters or more that no fixed pattern touches are scored
    by the Markov models and kept as ``random`` if they look random and are
    not numbers. Without labelled ``samples``, the models learn from
    ``reference_strings``.
    """
    spans = materialize(pattern_spans(docs), "pattern-spans")
    loose = F.col("kind") == KINDS.index("random")
    order = Window.partitionBy("doc_key").orderBy("start", "kind")
    reached = F.max(F.when(~loose, F.col("end"))).over(order)
    following = F.min(F.when(~loose, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    touched = (F.coalesce(reached, F.lit(0)) > F.col("start")) | (F.coalesce(following, F.col("end")) < F.col("end"))
    spans = materialize(spans.withColumn("touched", touched).where(~loose | ~F.col("touched")).drop("touched"), "spans")
    if samples is None:
        samples = reference_strings(docs)
    model = materialize(train_markov(samples), "markov-model")
    random = F.col("value").rlike("[A-Za-z]") & (log_ratio("value", model) > MIN_LOG_RATIO)
    return spans.where(~loose | random)


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts per pattern and all spans.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (hash of the fixed patterns' spans), ``n_random`` and ``spans``. Spans are
    written as ``kind:start:end``, ordered by start, then kind, and joined by
    commas. Null texts are empty; repeated rows get equal answers.
    """
    spans = find_secrets(docs)
    listed = F.sort_array(F.collect_list(F.struct("start", "kind", "end")))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), x.kind + 1), x.start, x.end)), ",")

    found = spans.groupBy("doc_key").agg(
        *(F.count_if(F.col("kind") == number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)),
        listed.alias("spans"))
    base = F.filter("spans", lambda x: x.kind != KINDS.index("random"))
    found = found.select("doc_key", *(f"n_{kind}" for kind in KINDS), written(base).alias("base"),
                         written(F.col("spans")).alias("spans"))
    return _keyed(docs).select("doc_id", "doc_key").join(found, "doc_key", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS[:-1]),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("n_random", F.lit(0)).alias("n_random"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read_table(spark, data_dir, "documents"))
