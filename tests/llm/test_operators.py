"""Corpus operators against plain versions of the same rules, on small rows made up here."""

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import archives, chat, embedding_links, licenses, mixing, near_duplicates, packing, quality, tokens, toxicity
from storepulse.llm.common import BATCH_LIMIT

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, n long"
VOCABULARY = [a + b for a in "bcdfghklm" for b in ("a", "en", "ist", "or", "ü")]


def documents(spark, texts, schema=DOCS):
    """Rows with nulls in the other columns, and with columns named like those of results."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 200)) for _ in range(60)]
    near = []
    for t in base[:20]:
        words = t.split()
        words[len(words) // 2] = "changed"
        near += [" ".join(words), t.upper()]
    crowd = base[21].split()
    for i in range(80):   # a large group of copies that all differ
        words = list(crowd)
        words[i % len(words)] = f"w{i}"
        near.append(" ".join(words))
    shared = prose(rng, 60)
    passages = [prose(rng, 60) + " " + shared + " " + prose(rng, 60) for _ in range(90)]
    return [None, "", " \n", "one", "ONE", "one two", "a b c", "A b\tc", *base, *near, *passages]


def groups(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(n)]


@pytest.mark.parametrize("percent,width", [(85, 3), (80, 5)])
def test_near_duplicates_match_all_pairs(spark, texts, percent, width):
    def sets(t):
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    s = [sets(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(s)), 2)
             if s[a] and s[b] and 100 * len(s[a] & s[b]) >= percent * len(s[a] | s[b])]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), percent, width).collect()}
    assert [found[i].n_shingles for i in range(len(s))] == [len(x) for x in s]
    assert [found[i].component_id for i in range(len(s))] == groups(len(s), links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_copies_without_an_id_do_not_stand_for_the_others(spark):
    text = prose(random.Random(1), 50)
    docs = spark.createDataFrame([(i, text, "en", "web") for i in (None, 3, 1, 2)], "doc_id long, text string, lang string, source string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()} == {
        (None, 1, False), (1, 1, True), (2, 1, False), (3, 1, False)}
    same = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, 7))
    assert corpus_pipeline.drop_near_duplicates(spark, same, "").count() == 1
    short = same.withColumn("text", F.lit("too short"))
    assert corpus_pipeline.drop_low_quality(spark, short, "").isEmpty()


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    v = [c + 0.12 * rng.standard_normal(16) for c in centres for _ in range(4)]
    v += [centres[0] + 0.1 * rng.standard_normal(16) for _ in range(600)] + [v[1], v[1], v[1] * 3]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, [None if y is None else float(y) for y in x] if x is not None else None, None if i % 50 == 49 else i % 2) for i, x in enumerate([*odd, *v])]
    found = {r.vec_id: r for r in embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [i for i, _, label in rows if i >= len(odd) and label is not None]
    m = np.array([rows[i][1] for i in good])
    m /= np.linalg.norm(m, axis=1)[:, None]
    hit = np.triu(m @ m.T >= 0.93, 1)
    links = [(good[a], good[b]) for a, b in zip(*np.nonzero(hit)) if rows[good[a]][2] == rows[good[b]][2]]
    n = Counter(x for pair in links for x in pair)
    assert [found[i].n_links for i, *_ in rows] == [n[i] for i, *_ in rows]
    assert [found[i].component_id for i, *_ in rows] == groups(len(rows), links)


def test_tight_clusters_that_reach_each_other_are_one_group(spark):
    rng = np.random.default_rng(2)
    rows = []
    for c in range(3):   # cosine 0.95 between any two centres
        centre = np.full(16, 0.0)
        centre[0], centre[c + 1] = 0.95 ** 0.5, 0.05 ** 0.5
        rows += [(len(rows) + i, (centre + 0.002 * rng.standard_normal(16)).tolist(), 1) for i in range(30)]
    found = embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(89, 0)}


def test_recall_counts_small_groups_apart(spark):
    rows = [(i, 1, np.eye(40)[0 if i < 60 else i // 2 - 29].tobytes(), 1) for i in range(100)]
    points = spark.createDataFrame(rows, "id long, label int, unit binary, copies long")
    hot = [(i, 0, 59) for i in range(60)]
    pairs = [(i, i // 2 * 2, 1) for i in range(60, 100)]
    recall = lambda links: embedding_links._recall(points, spark.createDataFrame(links, "id long, component long, others long"), 0.93)
    assert recall(hot + pairs) == 1
    assert recall(hot + pairs[:20]) == 0.5
    assert recall(hot) == 0


def test_license_phrases_are_all_found(spark):
    texts = [None, "", "CC BY; cc-by cc by", "All rights reserved", "rights reserved all", "General Public\nLicense, all rights  reserved.",
             "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0", "cc é by", "ſ all rights reserved", "x " * 3000 + "cc by"]
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    rows = {r.doc_id: r for r in licenses.scan_licenses_of(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        at = sorted((j, k) for k, p in phrases.items() for j in range(len(w)) if w[j:j + len(p.split())] == p.split())
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({k for _, k in at})))
    assert "apache-2.0" in rows[6].labels and "cc-by-nc-4.0" in rows[7].labels


def test_common_licenses_are_labelled(spark):
    texts = {"mit": "MIT License\n\nCopyright (c) 2020 A\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
             "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met:",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             "mpl-2.0": "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "gpl,lgpl": "GNU Lesser General Public License", "cc0-1.0": "CC0 1.0 Universal", "cc-by,cc-by-sa": "CC BY-SA 4.0"}
    rows = {r.doc_id: r.labels for r in licenses.scan_licenses_of(documents(spark, texts.values())).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts)


def test_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, rng = tokens.tokenizer(path), random.Random(5)
    odd = ["", "a  b", "x\r\n\ty  ", "<|endoftext|> a<|endoftext|>", " \n\n  don't  12345 ", "\x1c a\x85b ᠎", "aaaa" * 300, " " * 900, "é́" * 200]
    counter = tokens.TokenCounter(path, chunk=150, overlap=8)
    whole = tokens.TokenCounter(path)
    for t in [*filter(None, texts), *odd, *("".join(rng.choice([*odd, " word", "\n", "it's", "."]) for _ in range(30)) for _ in range(150))]:
        n = len(plain.encode(t, add_special_tokens=False))
        assert whole.count(t) == n
        assert counter.count(t) == n, t[:80]


def test_chat_round_trip_and_rewriting_templates(spark):
    # Made up: texts that imitate the template's marks.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nno <\\|x"), ("assistant", "<|im_end|> ok <b"), ("assistant", ""), ("a\nb\\n", "|im_end|>")]
    text, spans, rewritten = chat.located(turns, chat.chat_markup)
    assert not rewritten and chat.read_turns(text) == turns
    assert [chat.unescaped(text[a:b]) for _, a, b in spans] == [t for _, t in turns]
    forgetful = lambda t: "".join(f"[{x if i == len(t) - 1 else ''}]" for i, (_, x) in enumerate(t))
    assert chat.located(turns, forgetful)[1:] == ([], True)
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (2, None, None, None), (2, 0, "assistant", "é")]
    got = {r.conv_id: r for r in chat.digests(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert (got[1].loss_chars, got[2].n_turns, got[2].loss_sha256) == (1, 2, hashlib.sha256("é".encode()).hexdigest())


def test_words_are_encoded_together():
    """A text of new words takes one encoding for those of letters and one for the rest, and has the ids of the whole text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, asked = tokens.tokenizer(path), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return encoder.encode_batch_fast(texts, **options)

    words = "ordinary überaus 日本語 qzxv don't a1b2 end. ### ñandú".split()   # made up for the test
    got = dict(tokens._ids_of_words(Watched(), tokens._last_of_words(encoder), words))
    assert asked == [1, 4]
    assert got == {w: np.array(encoder.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words}
    text = " ".join(words)
    assert tokens.word_ids(path)(text) == np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_is_gapless_and_near_the_bound(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(2)
    texts = [None, "", "It's 1st é ΑΣ Σ", "a b", *(prose(rng, rng.randint(1, 150)) for _ in range(300))]
    cut = packing.pieces(documents(spark, texts), path, length=64)
    rows = packing.packed(cut, length=64, per_task=100).collect()
    plain = tokens.tokenizer(path)
    for i, t in enumerate(texts):
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        assert b"".join(x[3] for x in own) == np.array(ids, "<u4").tobytes()
        assert [x[:2] for x in own] == [(k, 64 * k) for k in range(len(own))] and all(x[2] == 64 for x in own[:-1])
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for b in bins.values():
        assert [o for o, _ in sorted(b)] == [0, *np.cumsum([n for _, n in sorted(b)])[:-1]] and sum(n for _, n in b) <= 64
    assert len(bins) <= 1.03 * packing.fewest_bins(np.array([r.length for r in rows]), 64) + 1
    assert packing.fewest_bins(np.array([40, 40, 40]), 64) == 3


def test_segments_are_the_best_ones():
    rng = np.random.default_rng(4)
    for _ in range(200):
        n = rng.integers(1, 25)
        places = np.sort(rng.choice(60, n, replace=False))
        scores = rng.integers(-3, 6, n).astype(float)
        line = np.full(60, -0.5)
        line[places] = scores
        best = max(line[a:b].sum() for a in range(60) for b in range(a + 1, 61))
        found = toxicity.passages(scores, places, 0.5)
        assert (max(s for s, *_ in found) if found else 0) == pytest.approx(max(best, 0))
        assert all(s == pytest.approx(line[a:b + 1].sum()) for s, a, b in found)


def test_toxicity_is_learned(spark):
    # Made up: words that stand for insults.
    rng = random.Random(6)
    texts = [prose(rng, 80) + (" grok blarg snee " + prose(rng, 20) if i % 4 == 0 else "") for i in range(400)]
    rows = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])], "doc_id long, text string, toxic int")
    model = toxicity.fitted(rows)
    docs = documents(spark, [*texts[300:], None, ""])
    got = {r.doc_id: r.score for r in toxicity.toxic_passages(docs, model).collect()}
    assert all((got[i] >= toxicity.CUT) == (i % 4 == 0) for i in range(100)) and max(got[100], got[101]) < toxicity.CUT
    assert toxicity.without_toxic(docs, model).count() == 77
    assert toxicity.toxic_passages(docs, toxicity.fitted(rows.limit(0))).where("score >= 0.3").isEmpty()


def test_held_out_labels_change_no_score(spark):
    # Made up: words that stand for insults.
    rng = random.Random(8)
    docs = documents(spark, [prose(rng, 60) + (" grok blarg snee" if i % 3 == 0 else "") for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    other = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scores = [{r.doc_id: r.score for r in toxicity.toxic_passages(docs, toxicity.fitted(toxicity.training_rows(docs, x))).collect()}
              for x in (labels, other)]
    assert scores[0] == scores[1]
    assert all((s >= toxicity.CUT) == (i % 3 == 0) for i, s in scores[0].items())


def test_law_of_passages_is_found_again():
    rng = np.random.default_rng(4)
    words = rng.integers(20, 3000, 20_000).astype(float)
    best = (np.log(0.002 * words) - np.log(rng.exponential(size=len(words)))) / 0.7   # drawn from the law itself
    rate, often = toxicity.passage_law(words, np.maximum(best, 0))
    assert rate == pytest.approx(0.7, rel=0.05) and often == pytest.approx(0.002, rel=0.05)


def test_ids_beside_a_missing_one_stay_exact(spark):
    docs = spark.createDataFrame([(None, "a"), (2**60 + 1, "b")], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.toxic_passages(docs, toxicity.Model({})).collect()} == {None, 2**60 + 1}


def test_archives_convert_and_keep_every_byte(spark, tmp_path):
    def arc(version, pages):
        more = " 200 - - 0 x.arc" if version == 2 else ""
        out = [f"filedesc://x 0.0.0.0 20260101 text/plain{more} 6\n{version} 0 x\n".encode()]
        for page, body in pages:
            head = f"HTTP/1.1 200 OK\r\nX-Page-Id: {page}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
            out.append(f"http://x/a b 1.2.3.4 20260102030405 text/html{more} {len(head + body)}\n".encode() + head + body + b"\n")
        return b"".join(out)
    one, two = [(5, b"same"), (2, b""), (9, b"\r\n\r\nWARC/1.0\r\n\r\n")], [(3, b"same"), (7, "é\n".encode()), (8, b"\xff\xfe")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, one))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, two)))
    rows = {r.page_id: r for r in archives.converted_pages(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()}
    for page, body in one + two:
        assert rows[page].payload_bytes == len(body)
        assert rows[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 3) if page == 5 else ("response", None))


def test_quality_counts_and_outliers(spark):
    rng = random.Random(8)
    passage = prose(rng, 8)
    odd = [None, "", "a b", f"{passage} x {passage} " + prose(rng, 40), (prose(rng, 9) + "\n") * 2 + "x\n\n \n\n" + prose(rng, 50), "# $ é\x0b<b> " * 7,
           " ".join(["a"] * 30), "  x" * 25]
    texts = [*odd, *(prose(rng, 120) for _ in range(300)), " ".join(w.upper() + "!!" for w in prose(rng, 120).split())]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^ \t-\r]+", t or "")
        seen = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        repeat = {k for j in range(len(w) - 7) if seen[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeat)), i
    assert not rows[len(texts) - 1].kept and all(rows[i].kept for i in range(len(odd), len(texts) - 1))


def test_copies_of_junk_do_not_pass_for_the_bulk(spark):
    # Made up: shouted text that stands for junk, as 40% of the documents.
    rng = random.Random(12)
    junk = " ".join(w.upper() + "!!" for w in prose(rng, 120).split())
    texts = [junk if i % 5 < 2 else prose(rng, 120) for i in range(500)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()} == {i for i in range(500) if i % 5 >= 2}


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    texts = [None, "", *(prose(rng, rng.randint(1, 60)) for _ in range(1500))]
    docs = documents(spark, texts)
    rows = mixing.mixed(docs.drop("size", "n")).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == len(texts) and rows and sorted(rows) == sorted(mixing.mixed(docs).select(*rows[0].__fields__).collect())
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, full, left = {}, set(), 1.5 * sum(size.values())
    while True:
        free = [s for s in order if s not in full]
        want = {s: (left - 2 * sum(size[f] for f in full)) * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if want[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert target[s] == pytest.approx(want.get(s, 2 * size[s])) and abs(taken[s] - target[s]) <= 120


def test_a_long_document_does_not_end_the_fill(spark):
    rows = [(i, "w " * (4000 if i % 50 == 0 else 30 + i % 7), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 2 and all(0 <= r.target - r.taken < 37 for r in got)


def test_empty_tables(spark):
    docs = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for got in (near_duplicates.near_duplicates(docs), licenses.scan_licenses_of(docs), quality.quality_verdicts(docs), mixing.mixed(docs),
                packing.packed(packing.pieces(docs, path)),
                embedding_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert got.isEmpty()


def test_rows_without_an_id_or_with_a_repeated_one_stay_apart(spark):
    big = 2**60 + 1   # a number that floating point cannot hold
    columns = "doc_id long, text string, lang string, source string, target double, cut int, s string, size int, copies int"
    texts = [(None, "cc by all rights reserved"), (big, "general public license"), (7, "cc"), (7, "by cc by"), (7, "by cc by"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, 1.0, 1, "s", 1, 1) for i, t in texts], columns).coalesce(1)
    ids = sorted(i or 0 for i, _ in texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for got in (tokens.counted(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), packing.packed(packing.pieces(docs, path)),
                near_duplicates.near_duplicates(docs), licenses.scan_licenses_of(docs), quality.quality_verdicts(docs), mixing.mixed(docs),
                toxicity.toxic_passages(docs, toxicity.Model({}))):
        assert sorted(r.doc_id or 0 for r in got.select("doc_id").collect()) == ids
    found = sorted((r.doc_id or 0, r.n_words, r.n_base) for r in licenses.scan_licenses_of(docs).collect())
    assert found == [(0, 0, 0), (0, 5, 2), (7, 1, 0), (7, 3, 1), (7, 3, 1), (big, 3, 1)]


def test_equal_pages_and_other_records_are_archived_apart(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX-Page-Id: 4\r\nContent-Length: 4\r\n\r\nsame"
    lines = [b"filedesc://x 0.0.0.0 20260101 text/plain 6\n1 0 x\n", *[b"http://x/ 1.2.3.4 20260102030405 text/html %d\n" % len(page) + page + b"\n"] * 2,
             b"dns:x 1.2.3.4 20260102030405 text/dns 4\nsame\n"]
    (tmp_path / "arc").mkdir()
    for name in ("one.arc", "two.arc"):
        (tmp_path / "arc" / name).write_bytes(b"".join(lines))
    rows = archives.converted_pages(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
    assert sorted((r.record_type, r.page_id, r.refers_to, r.payload_bytes) for r in rows if r.page_id) == [
        ("response", 4, None, 4), *[("revisit", 4, 4, 4)] * 3]
    assert [(r.record_type, r.payload_bytes) for r in rows if not r.page_id] == [("resource", 4)] * 2
    written = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    assert written.count(b"Content-Type: text/dns\r\n") == 2


def test_prose_in_a_small_language_is_kept(spark):
    # Made up: syllables without sense that stand for damaged text.
    rng = random.Random(14)
    broken = [" ".join("".join(rng.choice("xqzvkw") for _ in range(rng.randint(9, 20))) for _ in range(80)) for _ in range(2)]
    small = [(i, t, "de", "web") for i, t in enumerate([*broken, prose(rng, 120)])]
    for many in (0, 300):
        rows = small + [(10 + i, prose(rng, 120), "en", f"s{i % 2}") for i in range(many)]
        found = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
        assert found[2] and all(kept for i, kept in found.items() if i >= 10)


@pytest.mark.parametrize("operator", [
    lambda docs: toxicity.without_toxic(docs, toxicity.Model({})),
    lambda docs: toxicity.toxic_passages(docs, toxicity.Model({})),
    lambda docs: packing.pieces(docs, "vocabulary.json"),
    lambda docs: near_duplicates._signatures(docs, 5),
])
def test_texts_reach_python_workers_a_few_megabytes_at_a_time(spark, operator):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["n"])

    session = spark.newSession()
    docs = session.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    operator(docs)
    found = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(found) > 15_000_000 and max(found) < 5_000_000

    session.conf.set(BATCH_LIMIT, "1m")
    operator(docs)
    assert session.conf.get(BATCH_LIMIT) == "1m"
