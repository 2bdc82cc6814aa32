"""Legacy ARC archives converted to WARC."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line, after the URL, by the version that the archive declares.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "record_id string, url string, date string, mime string, head binary, payload binary, digest string"


def _opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    at = re.search(rb"\r?\n\r?\n", block)
    return (block[:at.end()], block[at.end():]) if at else (block, b"")


def arc_entries(archive: BinaryIO, name: str = "") -> Iterator[tuple]:
    """The documents of one ARC file as RECORD rows. The first record names the version and so
    the fields of all header lines; each body has its declared length. Identifiers follow
    from the archive's ``name``, the record's place in it and its content, so that a rerun gives
    the same ones and equal records differ."""
    fields, place = ARC_FIELDS[b"1"], 0
    while line := archive.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
        if line.startswith(b"filedesc:"):
            body = archive.read(int(line.split()[-1]))
            fields = ARC_FIELDS[body.split(None, 1)[0]]
            continue
        if len(parts) != len(fields) + 1 or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        entry = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts[1:])))
        block = archive.read(int(entry["length"]))
        if len(block) != int(entry["length"]):
            raise ValueError(f"the archive ends within a record: {line[:200]!r}")
        head, payload = _split(block)
        d = entry["date"].ljust(14, "0")
        key = hashlib.sha1(f"{name}\n{place}\n".encode() + line + block).hexdigest()
        place += 1
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}", parts[0].decode("utf-8", "replace"),
               f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", entry["mime"], head, payload, _sha1(payload))


def warc_entries(archive: BinaryIO, name: str = "") -> Iterator[tuple]:
    """(type, record_id, refers_to, url, digest, head, payload) of every record of a WARC file."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _split(archive.read(int(fields["content-length"])))
        digest = fields["warc-payload-digest"].removeprefix("sha1:") if fields["warc-type"] == "revisit" else _sha1(payload)
        yield (fields["warc-type"], fields["warc-record-id"].strip("<>"), fields.get("warc-refers-to", "").strip("<>") or None,
               fields.get("warc-target-uri"), digest, head, payload)


def _entries(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, content in (c for batch in batches for c in zip(batch.path, batch.content)):
            rows, size = [], 0
            for row in parse(_opened(content), name.rsplit("/", 1)[-1]):
                rows.append(row)
                size += len(row[-1] or b"") + len(row[-2] or b"")
                if size > 8_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the ARC files, plain or gzipped, in a folder; archives of both versions may mix.
    One file is read by one task and must be smaller than 2 GB as it is stored."""
    return _entries(spark, path, arc_entries, RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return _entries(spark, path, warc_entries,
                    "type string, record_id string, refers_to string, url string, digest string, head binary, payload binary")


def write_warc(records: DataFrame, path: str, order: str) -> None:
    """Writes RECORD rows as gzipped WARC files into a new folder.

    Of HTTP records with equal payloads, the one with the least value in the column ``order`` (then
    the least record_id) is the response; the others become revisits of it, without a
    payload. Nulls in ``order`` come last. Records without an HTTP head, such as DNS answers, are
    resources of their own type. An empty table gives a folder without records."""
    http = F.octet_length("head") > 0
    first = (records.where(http).groupBy("digest").agg(F.min(F.struct(F.col(order).isNull(), order, "record_id")).alias("f"), F.count("*").alias("n"))
             .where("n > 1").select("digest", F.col("f.record_id").alias("first")))
    linked = records.join(first, "digest", "left").withColumn(
        "revisit", http & F.coalesce(F.col("first") != F.col("record_id"), F.lit(False)))
    block = F.when(F.col("revisit"), F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(F.col("revisit"), "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<"), "first", F.lit(">"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"))).otherwise(""),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))), field("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    # The separator of the text writer is what ends a WARC record; the strings carry the bytes as they are.
    (linked.withColumn("block", block).select(F.concat(header.cast("binary"), "block").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def converted_pages(spark: SparkSession, arc: str, warc: str) -> DataFrame:
    """Converts the ARC files in folder ``arc`` to ``warc``, and lists what the new archives hold.

    The HTTP heads carry a page's number as X-Page-Id and its length as Content-Length, which
    revisits keep. Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page_id that a revisit stands for)."""
    head = lambda name: F.regexp_extract(F.col("head").cast("string"), rf"(?i)\n{name}: *(-?\d+)", 1).try_cast("long")
    write_warc(read_arc(spark, arc).withColumn("page_id", head("X-Page-Id")), warc, "page_id")
    records = read_warc(spark, warc).select(
        "record_id", "refers_to", "type", "digest", head("X-Page-Id").alias("page_id"),
        F.when(F.col("type") == "revisit", head("Content-Length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"))
    responses = records.where("type = 'response'").select(F.col("record_id").alias("of"), F.col("page_id").alias("target"))
    return records.join(responses, records.refers_to == responses.of, "left").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), F.col("target").alias("refers_to"))
