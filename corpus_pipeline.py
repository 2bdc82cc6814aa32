"""From raw documents to packed training sequences, in five stored stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import mixing, near_duplicates, packing, quality, toxicity
from storepulse.llm.common import stored, table


ROW = "corpus_row"   # number of a row, through which later stages drop it; doc_id may be null or repeated


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ROW, stored where it is new, because the numbers hold for one reading only."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``verdicts``, whose doc_id is a ROW, do not keep."""
    return docs.join(verdicts.where("not kept").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels table, stays under the cut."""
    labels = table(spark, sf_dir, "labels")
    model = toxicity.fitted(toxicity.training_rows(table(spark, sf_dir, "documents"), labels))
    return toxicity.without_toxic(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the basic rules and are no outliers of their language and source."""
    docs = numbered(docs)
    return without(docs, quality.quality_verdicts(docs.withColumn("doc_id", F.col(ROW))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80% of its five-word shingles in common."""
    docs = numbered(docs)
    return without(docs, near_duplicates.near_duplicates(docs.withColumn("doc_id", F.col(ROW)))).drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return (mixing.mixed(docs).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece, with its place in a sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(packing.pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table, each to what the one before stored."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
