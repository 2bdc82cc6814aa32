"""Records of CSV files whose quoted text may hold line breaks, read by many tasks per file.

A line break ends a record only outside quotes, that is where the number of quotes before it is even. Spark splits
files into blocks of lines, so the quotes are counted per block first; their running total per file tells whether a block
begins inside a quoted text. With that, every task joins the lines of its own blocks. Only records that cross a
block's end are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "record string, file string, start long, opens boolean"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, without a file; and pieces of records that cross a block's end, with their block and
    whether the record begins there. The first record of a file is its header and left out."""
    block, quoted = None, False
    lines: list[str] = []      # of the record that is not complete yet
    opens = header = False     # whether that began in this block, and whether it is a header
    for batch in batches:
        found: list[tuple] = []
        value = batch.column("value")
        odd = pc.equal(pc.bit_wise_and(pc.count_substring(value, '"'), 1), 1)
        same = block is not None and pc.all(pc.and_(pc.equal(batch.column("file"), block[0]), pc.equal(batch.column("start"), block[1]))).as_py()
        if same and not quoted and not header and not pc.any(odd).as_py():
            blank = pa.nulls(len(value))
            yield pa.record_batch([pc.replace_substring_regex(value, "\r$", ""), blank.cast(pa.string()), blank.cast(pa.int64()), blank.cast(pa.bool_())],
                                  ["record", "file", "start", "opens"])
            continue
        for line, file, start, begins_quoted, is_odd in zip(value.to_pylist(), *(batch.column(c).to_pylist() for c in ("file", "start", "quoted")), odd.to_pylist()):
            if (file, start) != block:
                if lines:
                    found.append(("\n".join(lines), *block, opens))
                block, quoted, lines = (file, start), begins_quoted, []
                opens, header = not quoted, start == 0
            lines.append(line)
            quoted ^= is_odd
            if not quoted:
                record = "\n".join(lines).removesuffix("\r")
                if not header:
                    found.append((record, None, None, None) if opens else (record, *block, False))
                lines, opens, header = [], True, False
        yield _pieces(found)
    if lines and not header:
        yield _pieces([("\n".join(lines), *block, opens)])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.int64(), pa.bool_())
    return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)], ["record", "file", "start", "opens"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row ``record`` per CSV record of the files at ``path``, each of which has a header of one block at most."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("start")
    blocks = (lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd"))
              .withColumn("quoted", F.coalesce(F.sum("odd").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1))
    crossed = F.col("quoted") | F.coalesce(F.lead("quoted").over(before), F.lit(False))

    def joined(of: DataFrame) -> DataFrame:
        # One row per block of a file; a join that shuffled the lines would lose their order.
        return lines.join(F.broadcast(of), ["file", "start"]).select("value", "file", "start", "quoted").mapInArrow(_join_lines, _PIECES)

    whole = joined(blocks.select("file", "start", "quoted")).where("file is null").select("record")
    pieces = joined(blocks.withColumn("crossed", crossed).where("crossed").select("file", "start", "quoted")).where("file is not null")
    # Of a block's two pieces, the end of an earlier record comes before the beginning of the next.
    order = Window.partitionBy("file").orderBy("start", "opens")
    crossing = (pieces.withColumn("number", F.count_if("opens").over(order)).groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("start", "opens", "record"))).alias("pieces"))
                .select(F.array_join("pieces.record", "\n").alias("record")))
    return whole.unionByName(crossing).where("record <> ''")
