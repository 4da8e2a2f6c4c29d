"""Secret spans against plain regular expressions, and the Markov models on held-out strings.

All credentials here are made up for the tests.
"""

import hashlib
import importlib
import os
import random
import re
import string
from pathlib import Path

from marketlake.llm.secrets import MIN_LOG_RATIO, log_ratio, secret_report, train_markov

SCHEMA = "doc_id long, text string, spans string, kind int"
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    counts = tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))
    return counts, ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))


def test_patterns_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["password=", "Token : '", "API_KEY\"= ", "secret:token:abcdefgh", "apikey=short", "passwd = x.y=z-12",
             "AKIA" + "A1" * 8, "AKIA" + "B2" * 7, "AKIAKIA" + "Q" * 20, "0f" * 12, "0f" * 11 + "a", "é\U0001F600", " ", "\n",
             "word ", "g" + "ab12" * 8, "'", "deadbeef" * 5, "secret=token=password=abc", "-"]
    rows = [(0, None), (1, ""), (2, "password='" + "a" * 5 + "'"), (3, "x" * 200_000 + "token=abcdef")]
    rows += [(i, "".join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(4, 300)]
    rows += [rows[20], rows[20], (None, rows[21][1])]
    got = secret_report(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    expected = {i: plain(text or "") for i, text in rows}
    for row in got:
        counts, spans = expected[row.doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == counts
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert ",".join(s for s in row.spans.split(",") if s and not s.startswith("random")) == spans


def strings(rng, kind, count):
    syllables = ["ba", "con", "di", "er", "get", "ing", "lo", "Max", "na", "per", "_", "set", "ti", "user", "value"]
    if kind:
        return ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(count)]
    return ["".join(rng.choices(syllables, k=9)) for _ in range(count)]


def test_models_tell_random_from_ordinary_strings(spark):
    rng = random.Random(4)
    rows = [(value, bool(kind)) for kind in (0, 1) for value in strings(rng, kind, 4000)]
    model = train_markov(spark.createDataFrame(rows, "value string, is_secret boolean"))
    held_out = {value: bool(kind) for kind in (0, 1) for value in strings(rng, kind, 300)}
    asked = spark.createDataFrame([(v,) for v in held_out], "value string")
    scored = asked.select("value", log_ratio("value", model).alias("log_ratio")).collect()
    right = sum((row.log_ratio > MIN_LOG_RATIO) == held_out[row.value] for row in scored)
    assert len(scored) == len(held_out)
    assert right >= 0.97 * len(held_out)


def test_random_string_without_a_pattern_is_added(spark):
    rng = random.Random(8)
    rows = [(i, f"token={secret} and {name} here") for i, (secret, name) in
            enumerate(zip(strings(rng, 1, 3000), strings(rng, 0, 3000)))]
    hidden = strings(rng, 1, 1)[0]
    rows.append((9999, f"see {hidden} or 1234567890123456"))
    got = {r.doc_id: r for r in secret_report(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()}
    assert got[9999].spans == "random:4:28"
    assert sum(r.n_random for r in got.values()) <= 30


def test_many_hidden_strings_do_not_pass_for_ordinary(spark):
    rng = random.Random(12)
    hidden = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(600)]
    names = [name for name in strings(rng, 0, 600) if len(name) >= 16]
    rows = [(i, f"the user may see {value} here") for i, value in enumerate(hidden + names)]
    got = {r.doc_id: r.n_random for r in secret_report(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()}
    assert sum(got[i] for i in range(600)) >= 0.98 * 600
    assert sum(got[i] for i in range(600, len(rows))) <= 0.01 * len(names)


def library_names():
    """Names of 16 characters or more in Python's own modules, and paths of their files."""
    names = set()
    for name in ("ast", "asyncio", "decimal", "email.message", "errno", "http", "http.client", "inspect", "logging", "os",
                 "signal", "socket", "ssl", "stat", "subprocess", "token", "unittest", "urllib.request", "xml.dom.minidom"):
        module = importlib.import_module(name)
        names.update(dir(module))
        for member in vars(module).values():
            names.update(dir(member) if isinstance(member, type) else ())
    root = Path(os.__file__).parent
    names.update(str(path.relative_to(root).with_suffix("")) for path in root.glob("[a-z]*/[a-z]*.py"))
    return sorted(name for name in names if len(name) >= 16 and re.fullmatch("[A-Za-z0-9/_-]+", name))


def test_ordinary_names_are_left_alone(spark):
    rng = random.Random(21)
    names = library_names() + ["getElementsByClassName", "MAX_CONNECTION_RETRY_COUNT", "src/main/resources/application-prod"]
    hidden = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(1000)]
    rows = [(i, f"see {value} here", "", 0) for i, value in enumerate(hidden + names)]
    got = {r.doc_id: r.n_random for r in secret_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(names) > 1000
    assert sum(got[i] for i in range(1000)) >= 950
    flagged = [value for i, value in enumerate(names, 1000) if got[i]]
    assert len(flagged) <= 0.01 * len(names), flagged


def test_empty_table(spark):
    assert secret_report(spark.createDataFrame([], SCHEMA)).count() == 0
