"""Which sources of a language use other words than the rest, and which words these are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored, table

ONE = 1_000_000_000    # shares are whole numbers of this
SLICE = 16 << 20       # bytes of text that are counted at a time, if no single text is longer
CELLS = 1 << 20        # terms times sources that are compared in one group, about

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])   # by bytes of UTF-8
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by the 64-bit ``words``, the first most significant: numpy sorts 16 bits by radix."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)[order]
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit, kind="stable")]
    return order


def term_counts(texts: list[bytes], groups: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, group, occurrences, documents) of UTF-8 ``texts``, whose ``groups`` ascend.

    Terms of up to 8 bytes are packed into one 64-bit number and those of up to 16 into two, then sorted by radix and counted
    by runs. Longer ones are sorted as bytes, those of each length by themselves. As sorting keeps
    equal terms in the order of the texts, the runs of a term are its groups, and within these its texts."""
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" " * 17, np.uint8)]
    inside = np.concatenate([[False], _LETTER[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, width = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum([0] + [len(t) + 1 for t in texts]), starts, "right") - 1
    group = np.asarray(groups, np.int64)
    at_byte = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))   # the 8 bytes from each place on

    def runs(new: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where runs begin, their group, occurrences and documents; ``new`` marks the first of each term."""
        d = doc[chosen]
        g = group[d]
        first = new | np.concatenate([[True], g[1:] != g[:-1]])
        begin = np.flatnonzero(first)
        documents = np.add.reduceat((first | np.concatenate([[True], d[1:] != d[:-1]])).astype(np.int64), begin)
        return begin, g[begin], np.diff(np.append(begin, len(chosen))), documents

    for n_words in (1, 2):
        chosen = np.flatnonzero((width > 8 * n_words - 8) & (width <= 8 * n_words))
        if len(chosen):
            words = [at_byte[starts[chosen] + 8 * i].astype(np.uint64) for i in range(n_words)]
            unused = (8 * (8 * n_words - width[chosen])).astype(np.uint64)
            words[-1] = words[-1] >> unused << unused
            order = _radix_order(words)
            words = [w[order] for w in words]
            new = np.concatenate([[True], np.any([w[1:] != w[:-1] for w in words], axis=0)])
            begin, *rest = runs(new, chosen[order])
            packed = np.stack([w[begin] for w in words], 1).astype(">u8")
            yield packed.view(f"S{8 * n_words}")[:, 0], *rest
    for n in np.unique(width[width > 16]).tolist():
        chosen = np.flatnonzero(width == n)
        terms = data[starts[chosen][:, None] + np.arange(n)].view(f"S{n}")[:, 0]
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        begin, *rest = runs(np.concatenate([[True], terms[1:] != terms[:-1]]), chosen[order])
        yield terms[begin], *rest


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))), key=lambda r: r[:2])
        slices = np.cumsum([len(text) for _, _, text in rows]) // SLICE
        for s in np.unique(slices):
            some = [r for r, n in zip(rows, slices) if n == s]
            names = sorted({r[:2] for r in some})
            number = {name: i for i, name in enumerate(names)}
            for terms, group, n, documents in term_counts([r[2] for r in some], [number[r[:2]] for r in some]):
                lang, source = (pa.array([name[i] for name in names]).take(pa.array(group)) for i in (0, 1))
                yield pa.record_batch([lang, source, pa.array(terms.tolist(), pa.binary()).cast(pa.string()), pa.array(n), pa.array(documents)],
                                      ["lang", "source", "term", "n", "documents"])


def _share(n: Column | str, total: str) -> Column:
    """The share of ``n`` occurrences, one added, in ``total``, exact and never 0."""
    count = n if isinstance(n, Column) else F.col(n)
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(ONE).cast("decimal(10,0)"), F.col(total).cast("decimal(20,0)")) + 1


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _between_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources over the terms of one block; rows without a term give a source's share of terms it lacks."""
    absent = rows[rows.term.isna()].sort_values("source")
    rows = rows[rows.term.notna()]
    sources, terms = pd.Index(absent.source), pd.factorize(rows.term)
    shares = np.tile(absent.p.to_numpy(np.int64), (len(terms[1]), 1))
    shares[terms[0], sources.get_indexer(rows.source)] = rows.p
    sums = np.array([((shares[:, [i]] - shares) ** 2 // shares).sum(0) for i in range(len(sources))])
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": absent.lang.iloc[0], "source": sources[a], "item": sources[b], "value": sums[a, b]})


def divergences(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how far the words of each source are from others.

    Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII. A language keeps the terms found in at
    least ``least_docs`` of its documents. A term's share in a source, or in the whole language, is one more than its
    occurrences over those of all terms, each taken once more than it occurs. Part ``pair`` has every other source of the
    language, with the chi-square distance of the shares summed over all terms; part ``term`` has the ``top`` terms that a source uses
    more than its language, by their part of that distance. All numbers are exact, in billionths.

    Null texts, languages and sources count as empty. Every row is a document, repeated ones too. An empty table gives an
    empty result. Other columns are ignored. A task holds one text at a time, at some 20 times its size."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    group = ["lang", "source"]
    counts = stored(docs.withColumn("text", F.col("text").cast("binary"))
                    .mapInArrow(_count, "lang string, source string, term string, n long, documents long")
                    .groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("everywhere"))
            .where(F.col("documents") >= least_docs).drop("documents"))
    terms = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    langs = (terms.select("lang", "term", "everywhere").distinct()
             .groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("everywhere") + F.count("*")).alias("lang_total")))
    sizes = terms.groupBy(*group).agg(F.sum("n").alias("size"))
    groups = stored(docs.select(*group).distinct().join(sizes, group, "left").join(langs, "lang", "left").fillna(0, ["size", "terms"])
                    .select(*group, "terms", "lang_total", (F.col("size") + F.col("terms")).alias("total"),
                            F.count("*").over(Window.partitionBy("lang")).alias("sources")), "groups")
    blocks = F.expr(f"1 + terms * sources div {CELLS}")
    shares = terms.join(groups, group).select(
        *group, "term", _share("n", "total").alias("p"), _share("everywhere", "lang_total").alias("q"),
        F.pmod(F.xxhash64("term"), blocks).alias("block"))
    absent = groups.select(*group, F.lit(None).cast("string").alias("term"),
                           F.when(F.col("terms") > 0, _share(F.lit(0), "total")).otherwise(1).alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    pairs = (shares.drop("q").unionByName(absent).groupBy("lang", "block")
             .applyInPandas(_between_sources, "lang string, source string, item string, value long")
             .groupBy(*group, "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    own = (shares.where("p > q").select(*group, F.col("term").alias("item"), _difference("p", "q").alias("value"))
           .withColumn("part", F.lit("term")))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank).unionByName(own.withColumn("rank", rank).where(F.col("rank") <= top))
            .select(*group, "part", "item", "value", "rank"))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of the documents table are in their words."""
    return divergences(table(spark, root, "documents"))
