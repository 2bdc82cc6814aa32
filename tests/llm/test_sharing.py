"""Hard negatives, shared lines and source divergence against plain versions, on small rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives, shared_lines, source_divergence

VECTORS = "vec_id long, embedding array<double>, label int, score long, anchor string"
DOCS = "doc_id long, text string, lang string, source string, n long, line string, part int"


def documents(spark, rows):
    """Rows (doc_id, text, lang, source), with more columns named like those inside the operators."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], DOCS)


# --- hard negatives -----------------------------------------------------------

def plain_hard_negatives(rows):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, va, la in rows:
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a or label != la)
        for s, p, _ in [r for r in scored if r[2] == la and r[1] != a][:5]:
            window = [r for r in scored if r[2] != la and -80 * s <= -100 * r[0] <= -100 * s][:5]
            found += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(window)]
    return found


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)   # several blocks of rows
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + 0.3 * rng.standard_normal(8)).tolist(), int(rng.integers(4)), 1, "x") for i in range(700)]
    rows += [(i, rows[100][1], i % 3, 1, "x") for i in range(700, 760)]   # many ties
    rows += [(None, [1.0] * 8, 1, 1, "x"), (900, None, 1, 1, "x"), (1000, [1.0] * 8, None, 1, "x"), (901, [None] * 8, 1, 1, "x"),
             (1100, [float("nan")] * 8, 1, 1, "x"), (902, [float("inf")] * 8, 1, 1, "x"), (1200, [0.0] * 8, 1, 1, "x"),
             (1300, [], 1, 1, "x"), (903, [5.0], 2, 1, "x"), (1400, [3e5] * 8, 2, 1, "x"), (904, [3e5, 1.1], 3, 1, "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(plain_hard_negatives(rows))


def test_scores_are_exact_and_end_at_those_of_a_long():
    big = np.array([[2.0**40, 3.0], [1e200, 0.0], [1.0, 2.0]])
    assert hard_negatives.scores(big, np.array([[2.0**20, 1.0], [-1.0, 2.0**30]])).tolist() == [
        [2**60 + 3, -2**40 + 3 * 2**30], [2**63 - 1, -2**63], [2**20 + 2, 2**31 - 1]]


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    row = (100, [1.0, 0.0], 1, 1, "x")
    table = spark.createDataFrame([row, row, (1, [1.0, 0.0], 1, 1, "x"), (2, [0.9, 0.0], 2, 1, "x")], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert [tuple(r) for r in found] == [(100, 1, 1, 2, 65536, 58880)] * 2
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


# --- shared lines -------------------------------------------------------------

def plain_shared_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    found = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == (-1 if i is None else i)]
        found.append((i, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(5)
    lines = [" ".join(rng.choice(["Über", "river", "STONE", "of", "glass", "né"]) for _ in range(12)) for _ in range(60)]
    rows = []
    for i in range(300):
        some = [rng.choice(["", " \t", "\r"]) + rng.choice([x, x.upper() if x.isascii() else x, x + " ", x]) for x in rng.choices(lines[:40 + i % 20], k=rng.randint(1, 6))]
        rows.append((i, "\n".join([*some, rng.choice(["", "short", f"a line that only document {i} holds, and no other one"])]), "en", "s"))
    rows += [(None, lines[0] + "\n" + lines[1], None, None), (None, lines[2], None, None), (400, None, "en", "s"), (401, "", "en", "s"),
             (402, "\n\n", "en", "s"), (299, lines[0], "en", "s"), (299, lines[0], "en", "s"), (2**60 + 1, "\n".join(lines[:9] * 40), "en", "s"), (2**60, lines[3], "en", "s"),
             (403, "é" * 40, "en", "s"), (404, "x" * 39, "en", "s")]
    return rows


def test_shared_lines_match_a_plain_version(spark, lined):
    for partitions in ("3", "40"):   # lines of one key within a partition, and over several
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            found = shared_lines.without_shared_lines(documents(spark, lined)).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        key = lambda r: tuple((x is not None, x) for x in r)
        assert sorted([(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found], key=key) == sorted(
            plain_shared_lines(lined), key=key)


def test_no_documents_share_no_lines(spark, lined):
    assert shared_lines.without_shared_lines(documents(spark, lined).limit(0)).count() == 0


# --- source divergence --------------------------------------------------------

def plain_divergences(rows, top=200):
    def ranked(values):
        return [(item, v, k + 1) for k, (item, v) in enumerate(sorted(values.items(), key=lambda x: (-x[1], x[0].encode())))]
    docs = [(lang or "", source or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source in rows]
    found = []
    for lang in {d[0] for d in docs}:
        in_docs = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in in_docs.items() if n >= 3]
        counts = defaultdict(Counter)
        for x, source, terms in docs:
            if x == lang:
                counts[source].update(t for t in terms if in_docs[t] >= 3)
                counts[None].update(t for t in terms if in_docs[t] >= 3)
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}

        def f(a, b):
            return (a - b) ** 2 // b
        for s in counts:
            if s is None:
                continue
            pairs = {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in counts if o is not None and o != s}
            found += [(lang, s, "pair", *r) for r in ranked(pairs)]
            own = {t: f(p[s][t], p[None][t]) for t in kept if counts[s][t] and p[s][t] > p[None][t]}
            found += [(lang, s, "term", *r) for r in ranked(own)[:top]]
    return found


def test_divergences_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE", 2000)
    monkeypatch.setattr(source_divergence, "CELLS", 100)
    rng = random.Random(7)
    words = ["".join(rng.choice(["a", "b", "ü", "ß", "K", "語"]) for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 30]))) for _ in range(400)]
    rows = []
    for i in range(250):
        some = words[rng.randrange(200):][:150]
        rows.append((i, "".join(rng.choice(some) + rng.choice([" ", "\x00", "9", "_", "\n"]) for _ in range(rng.randint(0, 60))),
                     rng.choice(["de", "en", None, ""]), rng.choice(["web", "Web", None, "é", "news"])))
    rows += [(1, None, "fr", "a"), (1, "", "fr", "b"), (2, "rare words", "xx", "a"), (3, "x" * 50_000 + " x", "en", "web"), rows[0], rows[0]]
    found = source_divergence.divergences(documents(spark, rows), top=20).collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergences(rows, 20))


def test_no_documents_have_no_divergences(spark):
    assert source_divergence.divergences(documents(spark, [(1, "a", "en", "s")]).limit(0)).count() == 0
