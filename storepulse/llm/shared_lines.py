"""Lines that many documents share: kept in one document only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import SPACES, stored, table

WORD = 64   # lines that one number of a bitmap stands for


def _versioned(docs: DataFrame) -> DataFrame:
    """doc_id, text ('' for null) and a hash of the text, which tells rows with the same doc_id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))


def keep_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """(doc_id, version, keep) of the documents that lose lines.

    ``keep`` maps the number of each run of 64 lines that loses one to 64 bits, of which bit i is set where the run's
    line i stays; runs that lose none are left out.

    Lines are compared by a hash of 128 bits, without white space at the ends and with A-Z in lower case.
    The hashes are partitioned by range and sorted by document and position, so that the largest doc_id comes
    first and a line found in very many documents spreads over several partitions. Each partition counts its own documents by
    first occurrences; only these counts are added up per line."""
    key = F.translate(F.btrim("line", F.lit(SPACES)), ascii_uppercase, ascii_lowercase)
    lines = (_versioned(docs).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .where(F.char_length("line") >= least_chars).withColumn("line", key).where(F.char_length("line") >= least_chars)
             .select(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), "doc_id", "version", "place"))
    order = [F.desc_nulls_last("doc_id"), F.col("version"), F.col("place")]
    ordered = stored(lines.repartitionByRange("a", "b", order[0]).sortWithinPartitions("a", "b", *order)
                     .withColumn("part", F.spark_partition_id()), "lines")
    piece = ["part", "a", "b"]
    streamed = Window.partitionBy(*piece).orderBy(*order)
    first = (F.row_number().over(streamed) == 1) | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(streamed))
    pieces = ordered.withColumn("first", first).groupBy(*piece).agg(F.count_if("first").alias("n"), F.max("doc_id").alias("top"))
    shared = pieces.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("top").alias("top")).where(F.col("n") >= least_docs)
    owners = pieces.select(*piece).join(shared.select("a", "b", "top"), ["a", "b"])
    lost = ordered.join(owners, piece).where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("top")))
    bit = F.expr(f"shiftleft(1L, place % {WORD})")
    return (lost.groupBy("doc_id", "version", F.expr(f"place div {WORD}").cast("int").alias("run")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("run", "bits"))).alias("keep")))


def without_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """doc_id, n_lines, n_dropped and the text that stays, for every row of ``docs``.

    A line of at least ``least_chars`` characters, found in at least ``least_docs`` documents, stays only in the document
    with the largest doc_id that holds it, there as often as it occurs. Rows that share a doc_id are one document; a null doc_id
    is one too, below all others. Null and empty texts are one empty line. Other columns are ignored."""
    keep = keep_bitmaps(docs, least_chars, least_docs).withColumnsRenamed({"doc_id": "id", "version": "v"})
    joined = _versioned(docs).join(keep, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")), "left")
    dropped = F.aggregate(F.map_values("keep"), F.lit(0).cast("long"), lambda n, bits: n + WORD - F.bit_count(bits))
    stay = F.expr(f"filter(split(text, '\\n'), (line, i) -> getbit(coalesce(try_element_at(keep, i div {WORD}), -1L), i % {WORD}) = 1)")
    return joined.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                         F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")).alias("text"))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each text of the documents table, as a digest."""
    return without_shared_lines(table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
