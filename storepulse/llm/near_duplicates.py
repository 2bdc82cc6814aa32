"""Near-duplicate documents through an inverted join on MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import in_small_batches, stored, table
from storepulse.llm.components import components

COORDINATES = 64   # of a signature
TOGETHER = 4       # coordinates whose values make up one posting key
MATCHES = 40       # equal coordinates that make two documents a candidate pair
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles. Words are separated
    by white space, A-Z is lower-cased; a text of fewer words is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    width = min(width, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ h[i:len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, signatures = [], [], []
            for text in batch.column("text").to_pylist():
                s = shingles(text, width)
                sizes.append(len(s))
                same.append(xxhash.xxh128_hexdigest(s.tobytes()))
                signatures.append([int((s * m).min() >> np.uint64(33)) for m in _MULTIPLIERS] if len(s) else [])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.string()),
                                   pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "same", "sig"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same string, sig array<int>")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets share ``percent`` of their union."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, x, y in zip(batch.a, batch.text_a, batch.text_b):
                if a != last:
                    last, left = a, shingles(x, width)
                right = shingles(y, width)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.loc[keep, ["a", "b"]]

    texts = in_small_batches(docs).select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInPandas(confirm, "a long, b long"))


def _alike(percent: int):
    """Similar enough in size and in signature to be worth a full comparison."""
    same = F.aggregate(F.zip_with("sig_a", "sig_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (same >= MATCHES))


def _posts(sets: DataFrame, *more: str) -> DataFrame:
    """The inverted index: every document under the values of each TOGETHER coordinates."""
    return sets.select("doc_id", *more, F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.slice("sig", i + 1, TOGETHER)) for i in range(0, COORDINATES, TOGETHER)])).alias("key"))


def _side(sets: DataFrame, s: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sig").alias(f"sig_{s}"))


def _to_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with the document of lowest ``rank`` of each of its posting
    lists, where that is in another group: joins large groups of copies with a few links per
    member instead of all pairs."""
    posts = _posts(sets, "group", "rank")
    leaders = posts.groupBy("key").agg(F.min(F.struct("rank", "doc_id", "group")).alias("l"))
    pairs = (posts.join(leaders, "key").where(F.col("group") != F.col("l.group"))
             .select(F.col("l.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    return pairs.join(_side(sets, "b"), "b").join(_side(sets, "a"), "a").where(_alike(percent)).select("a", "b")


def _open_posts(sets: DataFrame) -> DataFrame:
    """The posting lists that hold documents of several groups; the others have nothing to give."""
    posts = _posts(sets, "group")
    lists = posts.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    return posts.join(lists.select("key"), "key")


def _rarest(sets: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Prefixes (doc_id, s, at) of the documents in open posting lists: their shingles ``s`` in
    order of rarity, as far as two documents with ``percent`` in common must meet in them.

    Shingles that no other of these documents has are left out. A document edited too much
    to link with any other therefore has none left and drops out of the search."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "s": [shingles(t, width).view(np.int64) for t in batch.text]})

    left = _open_posts(sets).select("doc_id").distinct()
    found = stored(in_small_batches(docs).select("doc_id", "text").join(left, "doc_id", "left_semi").mapInPandas(cut, "doc_id long, s array<long>")
                   .select("doc_id", F.size("s").alias("n"), F.explode("s").alias("s")), "shingles")
    often = found.groupBy("s").agg(F.count("*").alias("docs"))
    rarity = Window.partitionBy("doc_id").orderBy("docs", "s")
    return (found.join(often, "s").withColumn("at", F.row_number().over(rarity))
            .where((100 * (F.col("at") - 1) <= (100 - percent) * F.col("n")) & (F.col("docs") > 1)).select("doc_id", "s", "at"))


def _between_groups(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs in different groups, from an inverted join on their rarest shingles.

    Of two documents whose first common shingle is at places i and j, no more shingles are
    common than follow there; pairs for which that is too few are skipped in the join."""
    posts = prefixes.join(sets.select("doc_id", "group", "n_shingles"), "doc_id")
    lists = posts.groupBy("s").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    open_posts = stored(posts.join(lists.select("s"), "s"), "postings")
    side = lambda s: open_posts.select("s", F.col("doc_id").alias(s), F.col("group").alias(f"g_{s}"),
                                       F.col("n_shingles").alias(f"m_{s}"), (F.col("n_shingles") - F.col("at") + 1).alias(f"rest_{s}"))
    most = F.least("rest_a", "rest_b")
    pairs = (side("a").join(side("b"), "s").where("a < b and g_a <> g_b")
             .where(100 * most >= percent * (F.col("m_a") + F.col("m_b") - most)).select("a", "b").distinct())
    return pairs.join(_side(sets, "b"), "b").join(_side(sets, "a"), "a").where(_alike(percent)).select("a", "b")


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the group that each document is in by ``links``."""
    of = components(links)
    return (sets.drop("group").join(of, sets.doc_id == of.node, "left")
            .withColumn("group", F.coalesce("component", "doc_id")).drop("node", "component"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable through such
    links, itself included) and kept (whether it is that document). Documents with equal
    sets count as one while searching. Every link is confirmed on the whole sets. Null and
    wordless texts have empty sets and link with nothing; rows that repeat a doc_id come
    back once each; a row without a doc_id is a copy of those that have one, and never stands
    for them; an empty table gives an empty result. Other columns are ignored.
    """
    signed = stored(_signatures(docs, width), "signatures")
    rows = signed.where("n_shingles > 0").groupBy("same").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "sig"))).alias("r")).where("r is not null")
    sets = stored(rows.select("same", "r.*"), "sets")
    texts = docs.dropDuplicates(["doc_id"]) if _repeats(signed) else docs
    confirmed = lambda pairs: stored(_confirmed(pairs, texts, percent, width), "links")
    alone = sets.withColumns({"group": F.col("doc_id"), "rank": F.xxhash64("doc_id")})
    near = confirmed(_to_leaders(alone, percent))
    joined = _grouped(alone, near).drop("rank")
    prefixes = stored(_rarest(joined, texts, percent, width), "prefixes")
    # The least edited copies come first: the rest of a group most likely links to them.
    left = joined.join(prefixes.groupBy("doc_id").agg(F.min("at").alias("rank")), "doc_id")
    near = near.unionByName(confirmed(_to_leaders(left, percent)))
    near = near.unionByName(confirmed(_between_groups(_grouped(left, near), prefixes, percent)))
    named = _grouped(sets, near).select("same", F.col("group").alias("c"))
    return (signed.join(named, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("c")), "doc_id")
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _repeats(signed: DataFrame) -> bool:
    return not signed.groupBy("doc_id").count().where("count > 1").isEmpty()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of the documents table at 85% of three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), percent=85, width=3)
