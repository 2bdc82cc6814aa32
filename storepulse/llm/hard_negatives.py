"""Hard negatives: rows of other labels that score nearly as high with an anchor as its closest rows of the same label."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored, table

BLOCK = 8192          # anchors, and rows, that are scored with each other at a time, about
CHUNK = 256           # anchors of a block that are scored at once
LEAST, MOST = -2**63, 2**63 - 1


def _numbers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """One row per vector of ``floor(scale * x)``; shorter vectors end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * out), -1e300, 1e300)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, both whole numbers.
    Products that no long can hold are set to the nearest one that it can."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    large_a, large_b = (np.abs(m).sum(1) >= 2**26 for m in (a, b))   # below, doubles are exact
    out = np.empty((len(a), len(b)), np.int64)
    out[np.ix_(~large_a, ~large_b)] = a[~large_a] @ b[~large_b].T
    if large_a.any() or large_b.any():
        whole = np.vectorize(int, otypes=[object])
        for some, others in ((large_a, np.ones(len(b), bool)), (~large_a, large_b)):
            if some.any() and others.any():
                exact = whole(a[some]) @ whole(b[others]).T
                out[np.ix_(some, others)] = np.clip(exact, LEAST, MOST).astype(np.int64)
    return out


def _first(places: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of ``places`` with the highest scores, earlier places first among equals."""
    if len(places) <= n:
        return places
    s = score[places]
    least = np.partition(s, -n)[-n]
    above = places[s > least]
    return np.concatenate([above, places[s == least][:n - len(above)]])


def _scored(anchors: DataFrame, rows: DataFrame, scale: float,
            choose: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(anchor, score, vec_id) of the rows that ``choose`` picks for each anchor in each block of rows.

    Anchors and rows are dealt into blocks of bounded size, and every block of anchors meets every
    block of rows in one group."""
    across, down = (1 + df.count() // BLOCK for df in (anchors, rows))
    number = F.monotonically_increasing_id()
    left = (anchors.withColumn("across", F.pmod(number, F.lit(across)).cast("int"))
            .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    right = (rows.withColumn("down", F.pmod(number, F.lit(down)).cast("int"))
             .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))

    def score(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by("vec_id")
        ids, labels = (b.column(c).to_numpy() for c in ("vec_id", "label"))
        numbers = _numbers(b.column("embedding"), scale)
        found: list[list] = [[], [], []]
        for start in range(0, len(a) if len(b) else 0, CHUNK):
            some = a.slice(start, CHUNK)
            block = scores(_numbers(some.column("embedding"), scale), numbers)
            for anchor, s in zip(some.drop_columns("embedding").to_pylist(), block):
                places = choose(anchor, s, ids, labels)
                found[0] += [anchor["anchor"]] * len(places)
                found[1] += s[places].tolist()
                found[2] += ids[places].tolist()
        return pa.table([pa.array(f, pa.int64()) for f in found], ["anchor", "score", "vec_id"])

    keys = ["across", "down"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, "anchor long, score long, vec_id long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For every anchor and each of its positives, the highest-scoring negatives of its window.

    ``rows`` has vec_id (long), embedding (numbers) and label; ``is_anchor`` tells which rows are
    anchors. The score of two rows is the inner product of their components times ``scale``, rounded
    down. An anchor's positives are its ``positives`` best rows of the same label; a positive's window
    holds the rows of other labels that score at most as high as it and at least ``least_percent`` of that.
    Equal scores go by vec_id.

    One pass finds the positives and one the negatives of each block of rows that can matter. Both then go
    through one shuffle, sorted by anchor, descending score and id, and a task streams them: a positive
    opens a window, and each negative counts in the windows open to it. So a task holds a few windows, never
    an anchor's rows.

    Rows with a null vec_id, label, vector or component, or a component that is not finite, take no part.
    Rows that share a vec_id count each by themselves, but none is the positive of another. A repeated anchor returns its
    rows once per copy. Vectors of different lengths are compared as if zeros followed. Other columns are ignored.
    """
    rows = (rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                   & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    anchors = stored(rows.where("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "embedding"), "anchors")
    rows = rows.drop("is_anchor")

    def closest(anchor: dict, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _first(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["anchor_id"])), score, positives)

    def between(anchor: dict, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(labels != anchor["label"])
        s = score[others]
        windows = [_first(others[(s <= top) & (s >= -(-least_percent * top // 100))], score, negatives)
                   for top in set(anchor["tops"])]
        return np.unique(np.concatenate(windows))

    best = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id"))
    near = stored(_scored(anchors, rows, scale, closest).withColumn("place", best).where(F.col("place") <= positives), "positives")
    tops = near.groupBy("anchor").agg(F.collect_list("score").alias("tops"))
    far = _scored(anchors.join(tops, "anchor"), rows, scale, between)
    mixed = (near.select("anchor", "score", "vec_id", F.lit(0).alias("negative"))
             .unionByName(far.withColumn("negative", F.lit(1)))
             .join(anchors.select("anchor", "anchor_id"), "anchor")
             .repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "vec_id"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []   # of windows: positive, its score, negatives so far
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["anchor"] != current:
                    current, windows = r["anchor"], []
                if not r["negative"]:
                    windows.append([r["vec_id"], r["score"], 0])
                    continue
                for w in windows:
                    if w[2] < negatives and 100 * r["score"] >= least_percent * w[1]:
                        w[2] += 1
                        found.append((r["anchor_id"], w[0], w[2], r["vec_id"], w[1], r["score"]))
            columns = list(zip(*found)) or [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return mixed.mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth row of the embeddings table, where every seventh row has the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
