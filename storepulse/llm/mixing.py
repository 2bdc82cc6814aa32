"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import SPACES, stored, table, uniform

SHARE_PERCENT = 150      # size of the mix, in percent of the size of all documents
WEIGHTS = (3, 1, 2)      # of the sources in order, repeating
MOST_COPIES = 2          # a source's target is at most so many times its size
BUCKETS = 1024           # of ranks, at each step of the search for the cut


def n_words(text: Column) -> Column:
    """Number of words separated by white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(F.translate(text, SPACES, " " * 6), " +"), "")), F.lit(0)).cast("long")


def _targets(sizes: DataFrame) -> DataFrame:
    """Each source's target: shares by weight, where the excess over MOST_COPIES times a
    source's size goes to the others by weight. With sources ordered by size over weight,
    those that are full form a prefix, so that one pass of running sums finds the level."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))))
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * SHARE_PERCENT / 100
              - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.withColumns({"weight": weights, "most": F.col("source_size") * MOST_COPIES})
            .withColumn("full_at", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(
                F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (words the mix takes) of every row of ``docs``, which
    stands whole in ``document``, whatever its columns are called.

    Every document gets the whole copies that its source's target over size holds. The
    remainder is its chance p of one more: documents rank by the odds of a random number
    over the odds of p, and those ranked first are taken until their words fill the
    source's target. Those that no longer fit are passed over, until none is left that fits. Longer documents get a slightly smaller p than short ones (within
    a tenth), which keeps one long document from deciding the fill. The numbers depend on doc_id, text and
    ``seed`` alone, so reruns agree. Null texts have size 0 and are never repeated; a null
    source is a source; rows that repeat a doc_id are drawn alike; empty tables give none.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.struct("*").alias("document"))
    small = stored(sized.select("doc_id", "source", "size"), "sizes")
    sources = stored(_targets(small.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    extra = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    ranked = _ranked(small.join(sources, small.source.eqNullSafe(sources.source)).select(
        small.source, "doc_id", "size", (extra - F.floor(extra)).alias("p")), seed)
    cuts = _cuts(ranked, sources.select("source", (F.col("target") - F.floor(extra) * F.col("source_size")).alias("left")))
    more = _fill(ranked, cuts)
    plan = (sources.join(cuts, sources.source.eqNullSafe(cuts.source), "left")
            .join(more, sources.source.eqNullSafe(more.source), "left")
            .select(sources.source.alias("s"), "source_size", "target", "cut", "more"))
    p = extra - F.floor(extra)
    return (sized.join(plan, sized.source.eqNullSafe(F.col("s")))
            .withColumn("copies", F.when(F.col("size") == 0, F.lit(1)).otherwise(
                F.floor(extra) + F.coalesce(((_rank(p, seed) <= F.col("cut")) | F.coalesce(F.array_contains("more", _rank(p, seed)), F.lit(False)))
                                         .cast("long"), F.lit(0))).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size")).drop("s", "cut", "more"))


def _rank(p: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order."""
    chance = p * (F.lit(1.0) - F.lit(0.1) * F.col("size") / (F.col("size") + 1000))
    u = uniform(F.lit(seed), F.col("doc_id"))
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return F.when(chance > 0, odds / (1 + odds))


def _ranked(rows: DataFrame, seed: int) -> DataFrame:
    return rows.withColumn("rank", _rank(F.col("p"), seed)).where("rank is not null and size > 0").select("source", "size", "rank")


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the rank ``cut`` up to which documents add up to the words wanted, and the
    words ``left`` that the next document is too long for.

    Sizes are summed per bucket of ranks; the bucket in which the sum reaches the target
    is divided again, until buckets are finer than single documents."""
    low = wanted.select(F.col("source").alias("s"), "left", F.lit(0.0).alias("lo"))
    width = 1.0
    for _ in range(4):
        width /= BUCKETS
        sums = (ranked.join(low, ranked.source.eqNullSafe(low.s))
                .where((F.col("rank") > F.col("lo")) & (F.col("rank") <= F.col("lo") + width * BUCKETS))
                .withColumn("bucket", F.least(F.floor((F.col("rank") - F.col("lo")) / width), F.lit(BUCKETS - 1)))
                .groupBy("s", "bucket").agg(F.sum("size").alias("size"), F.first("left").alias("left"), F.first("lo").alias("lo")))
        upto = Window.partitionBy("s").orderBy("bucket")
        full = (sums.withColumn("sum", F.sum("size").over(upto)).where(F.col("sum") <= F.col("left"))
                .groupBy("s").agg(F.max("sum").alias("sum"), (F.max("bucket") + 1).alias("next")))
        low = stored(low.alias("l").join(full.alias("f"), F.col("l.s").eqNullSafe(F.col("f.s")), "left").select(
            "l.s", (F.col("left") - F.coalesce("sum", F.lit(0))).alias("left"),
            (F.col("lo") + F.coalesce("next", F.lit(0)) * width).alias("lo")), "cuts")
    return low.select(F.col("s").alias("source"), F.col("lo").alias("cut"), "left")


def _fill(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per source the ranks behind the cut, as ``more``, whose documents fill the words ``left``.

    Only the number of documents of each size and the first rank among them meet in one
    place. One of each size is taken in order of rank where it fits, then more of them."""
    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        left, taken = group.left.iloc[0], [0] * len(group)
        for most in (1, None):
            for i, (size, n) in enumerate(zip(group["size"], group.n)):
                m = min(n - taken[i], int(left // size), most or n)
                taken[i] += m
                left -= m * size
        return group.assign(taken=taken)[["source", "size", "first", "taken"]].query("taken > 0")

    behind = (ranked.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .where((F.col("rank") > F.col("cut")) & (F.col("size") <= F.col("left")))
              .groupBy("source", "rank", "left").agg(F.sum("size").alias("size")).where("size <= left"))
    source = behind.schema["source"].dataType.simpleString()
    chosen = stored(behind.groupBy("source", "size", "left").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
                    .groupBy("source").applyInPandas(fill, f"source {source}, size long, first double, taken long"), "fill")
    several = chosen.where("taken > 1").select(F.col("source").alias("s"), F.col("size").alias("z"), "taken")
    order = Window.partitionBy("source", "size").orderBy("rank")
    others = (behind.join(several, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .withColumn("place", F.row_number().over(order)).where("place <= taken").select("source", "rank"))
    return stored(chosen.where("taken = 1").select("source", F.col("first").alias("rank")).unionByName(others)
                  .groupBy("source").agg(F.collect_list("rank").alias("more")), "more")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each document of the documents table."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken")
