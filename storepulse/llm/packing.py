"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import in_small_batches, stored, table
from storepulse.llm.tokens import word_ids

LENGTH = 4096
SEPARATOR = 1
PER_TASK = 200_000   # pieces packed together
ROUNDS = 4


def pieces(docs: DataFrame, path: str, length: int = LENGTH, separator: int = SEPARATOR) -> DataFrame:
    """Every document's ids and ``separator``, cut after each ``length`` ids.

    Returns doc_id, piece, start, length and ids (little-endian 4-byte numbers). A null or
    empty text gives the separator alone; repeated rows give repeated pieces, and a row without
    a doc_id gives pieces without one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_ids(path), np.array([separator], "<u4").tobytes()
        for batch in batches:
            row, piece, parts = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                cuts = range(0, len(ids), 4 * length)
                row += [i] * len(cuts)
                piece += range(len(cuts))
                parts += [ids[at:at + 4 * length] for at in cuts]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                                   pa.array([length * k for k in piece], pa.int64()), pa.array([len(p) // 4 for p in parts], pa.int64()),
                                   pa.array(parts, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``sizes`` need, from dual feasible functions: for each
    threshold t, sizes over capacity - t count whole, sizes under t not at all, others by size."""
    if not len(sizes):
        return 0
    s = np.sort(sizes)
    total = np.concatenate([[0], np.cumsum(s)])
    t = np.unique(np.concatenate([[0], s[s <= capacity // 2], capacity + 1 - s[2 * s > capacity + 1]]))
    low, high = np.searchsorted(s, t, "left"), np.searchsorted(s, capacity - t, "right")
    return int(np.ceil((total[high] - total[low] + (len(s) - high) * capacity).max() / capacity))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every size: the largest first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    stacks: dict[int, list[int]] = {}   # bins by the room they have left
    rooms: list[int] = []               # the rooms that occur, sorted
    n = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            room, b = capacity, n
            n += 1
        else:
            room = rooms[at]
            b = stacks[room].pop()
            if not stacks[room]:
                del stacks[room], rooms[at]
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            if room - size not in stacks:
                stacks[room - size] = []
                insort(rooms, room - size)
            stacks[room - size].append(b)
    return bins, offsets


def _packer(length: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; what it does not keep is for others to exchange."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_item", ignore_index=True)
        sizes = group._length.to_numpy()
        bins, offsets = best_fit(sizes, length)
        keep = np.ones(len(group), bool)
        if not last and bins.max() + 1 > fewest_bins(sizes, length):
            keep = np.bincount(bins, sizes)[bins] == length
        sequence = (np.int64(turn) << 58) | (group._part.to_numpy(np.int64) << 32) | bins
        return pd.DataFrame({"_item": group._item, "_length": sizes, "sequence_id": sequence, "offset": offsets, "_keep": keep})

    return pack


def packed(items: DataFrame, length: int = LENGTH, per_task: int = PER_TASK) -> DataFrame:
    """``items`` (any columns, with length between 1 and ``length``) with sequence_id and offset.

    Partitions of random pieces are packed best-fit decreasing. A partition that needs no
    more sequences than its lower bound is certified and stays. The others keep their full
    sequences and give up the rest, which all of them exchange: these pieces are dealt
    anew, to fewer partitions, and packed again. Equal rows are told apart by a number; an empty table gives none.
    """
    items = stored(items.withColumn("_item", F.monotonically_increasing_id()), "pieces")
    rest, done, count = items.select("_item", F.col("length").alias("_length")), None, items.count()
    for turn in range(ROUNDS):
        parts = max(1, -(-count // per_task))
        last = turn == ROUNDS - 1 or parts == 1
        dealt = rest.withColumn("_part", F.pmod(F.xxhash64("_item", F.lit(turn)), F.lit(parts)))
        placed = stored(dealt.groupBy("_part").applyInPandas(
            _packer(length, turn, last), "_item long, _length long, sequence_id long, offset long, _keep boolean"), "placed")
        kept = placed.where("_keep").select("_item", "sequence_id", "offset")
        done = kept if done is None else done.unionByName(kept)
        rest = placed.where("not _keep").select("_item", "_length")
        count = 0 if last else rest.count()
        if not count:
            break
    return items.join(done, "_item").drop("_item")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents table lies in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = pieces(table(spark, root, "documents"), path)
    return packed(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
