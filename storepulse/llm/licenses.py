"""License texts in documents, through a positional index of their rare words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import stored, table

# Wording of each license notice. Where a license has several, the label stands before the colon.
TEMPLATES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0:text": "apache license version 2 0 january 2004",
    "mit": "released under the mit license",
    "mit:text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files the software to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2.0:text": "mozilla public license version 2 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "gpl-3.0:text": "gnu general public license version 3 29 june 2007",
    "gpl-2.0:text": "gnu general public license version 2 june 1991",
    "gpl:notice": "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
                  "the free software foundation",
    "lgpl": "gnu lesser general public license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa": "cc by sa",
    "cc-by-sa:name": "creative commons attribution sharealike",
    "cc-by:name": "creative commons attribution",
    "cc0-1.0": "cc0 1 0 universal",
    "cc0-1.0:short": "cc0 1 0",
}
# Words that must stand in a row for a notice to count, whatever else agrees.
KEY_PHRASES = {
    "cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved",
    "apache-2.0": "apache license", "apache-2.0:text": "apache license version 2 0",
    "mit": "mit license", "mit:text": "permission is hereby granted free of charge",
    "bsd": "redistribution and use in source and binary forms", "isc": "distribute this software for any purpose",
    "mpl-2.0": "mozilla public license v 2 0", "mpl-2.0:text": "mozilla public license version 2 0",
    "gpl-3.0": "general public license version 3", "gpl-3.0:text": "general public license version 3",
    "gpl-2.0:text": "general public license version 2", "gpl:notice": "gnu general public license",
    "lgpl": "lesser general public license", "cc-by-nc-4.0": "cc by nc", "cc-by-sa": "cc by sa",
    "cc-by-sa:name": "creative commons attribution sharealike", "cc-by:name": "creative commons attribution",
    "cc0-1.0": "cc0 1 0 universal", "cc0-1.0:short": "cc0 1 0",
}
BASE = ("cc-by", "gpl", "reserved")
# Words without which none of the notices can be there.
RARE = ("license", "reserved", "cc", "permission", "redistribution", "distribute", "commons", "cc0")
LEAST_MATCH = 0.7    # share of a notice's words in their places
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _postings(spark: SparkSession) -> DataFrame:
    """(label, size, word, place) of every template word."""
    rows = [(label, len(words.split()), w, i) for label, words in TEMPLATES.items() for i, w in enumerate(words.split())]
    return spark.createDataFrame(rows, "label string, size int, word string, place int")


def license_notices(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents (row, doc_id, n_words) and the notices in them (row, label, start, score); ``row`` numbers the documents.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. For each
    template whose key words are all there, the one with the highest inverse document frequency
    is looked up in the index; postings that agree on where the notice starts
    are counted together. A start is a notice when its key phrase stands in a row and
    enough words are in place; it may begin before the document does (a negative start).
    The score is that share. Null and empty texts have no words
    and no notices; rows without a doc_id or with a repeated one are documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in TEMPLATES.values() for w in t.split()})
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = F.array_remove(F.split(text, _SEPARATORS), "")
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                    lambda h: h["word"].isin(vocabulary))
    may = F.arrays_overlap("words", F.array(*map(F.lit, RARE)))
    scanned = stored(docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(may, hits).alias("hits")), "license-words")

    found = scanned.where("hits is not null").select("row", F.explode("hits").alias("h")).select("row", "h.*")
    # Looking up: per template the document's rarest key word, and the starts that it votes for.
    # A key phrase has all its words, so no notice is missed.
    in_docs = found.select("row", "word").distinct()
    frequency = in_docs.groupBy("word").agg(F.count("*").alias("n_docs"))   # at most the templates' vocabulary
    first = {label: _within(TEMPLATES[label], phrase) for label, phrase in KEY_PHRASES.items()}
    keys = spark.createDataFrame([(k, len(set(p.split())), w, first[k] + i) for k, p in KEY_PHRASES.items() for i, w in enumerate(p.split())],
                                 "label string, different int, word string, place int")
    rarest = (in_docs.join(frequency, "word").join(keys.select("label", "different", "word").distinct(), "word")
              .groupBy("row", "label", "different").agg(F.count("*").alias("n"), F.min(F.struct("n_docs", "word")).alias("r"))
              .where("n = different").select("row", "label", F.col("r.word").alias("word")))
    postings = _postings(spark)
    starts = (found.join(rarest, ["row", "word"]).join(keys.select("label", "word", "place"), ["label", "word"])
              .select("row", "label", (F.col("at") - F.col("place")).alias("start")).distinct())
    # Intersecting: the words of the notice that stand in their places from there on.
    places = F.collect_set("place")
    aligned = (starts.join(postings, "label")
               .withColumn("at", F.col("start") + F.col("place")).join(found, ["row", "at", "word"])
               .groupBy("row", "label", "start", "size").agg(places.alias("places")))
    needed = F.create_map(*[F.lit(x) for item in first.items() for x in item])
    score = F.size("places") / F.col("size")
    notices = (aligned.withColumn("first", needed[F.col("label")])
               .withColumn("last", F.col("first") + F.create_map(*[F.lit(x) for label, p in KEY_PHRASES.items()
                                                                   for x in (label, len(p.split()) - 1)])[F.col("label")])
               .where(F.size(F.array_except(F.sequence("first", "last"), "places")) == 0).where(score >= LEAST_MATCH)
               .select("row", "label", "start", score.alias("score")))
    return scanned.select("row", "doc_id", "n_words"), notices


def _within(template: str, phrase: str) -> int:
    """Place of the phrase's first word in the template."""
    t, p = template.split(), phrase.split()
    return next(i for i in range(len(t)) if t[i:i + len(p)] == p)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document of the documents table."""
    return scan_licenses_of(table(spark, root, "documents"))


def scan_licenses_of(docs: DataFrame) -> DataFrame:
    """Per document the places of the BASE notices, the labels of all notices and the best score."""
    documents, notices = license_notices(docs)
    base = F.col("label").isin(*BASE)
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(F.substring_index(c, ":", 1))), ",")
    of = notices.groupBy("row").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"), F.max("score").alias("score"))
    return documents.join(of, "row", "left").drop("row").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
