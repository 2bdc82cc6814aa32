"""Toxic passages: maximum-scoring segments of word log-odds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import in_small_batches, stored, table

LABELLED = 20_000     # labelled documents that the model is fitted on, at most
PRIOR = 0.01          # weight of the Dirichlet prior: this share of all labelled documents, as they are
SURE = 4.0            # standard errors by which a word's log-odds differ from 0
DRIFT = 0.35          # what a word without odds takes from a passage
CHANCE = 0.1          # passages that so many clean texts of a text's length hold, or more, are not significant
CUT = 0.3             # score from which a document counts as toxic
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Log-odds of words; the law of passages in clean text, where n words hold ``often * n * exp(-rate * s)``
    passages of a score above s; and the logistic curve from evidence to score."""

    odds: dict[str, float]
    rate: float = 1.0
    often: float = 1.0
    slope: float = 0.0
    level: float = -5.0

    def tails(self, scores: np.ndarray, words: float) -> np.ndarray:
        """How far passages of a text of so many words lie beyond the significance limit."""
        return self.rate * scores - np.log1p(self.often * words / CHANCE)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.level)))


def passages(scores: np.ndarray, places: np.ndarray, drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first, last place), in linear time.

    ``scores`` are those of the words at ``places`` (ascending); every word between takes
    ``drift``. Segments are disjoint, and none can be extended or cut for a higher score."""
    kept: list[list] = []   # sum before, sum after, first and last place
    total, before = 0.0, -1
    for score, place in zip(scores.tolist(), places.tolist()):
        total -= drift * (place - before - 1)
        before = place
        left, total = total, total + score
        if score <= 0:
            continue
        new = [left, total, place, place]
        while True:
            at = len(kept) - 1
            while at >= 0 and kept[at][0] >= new[0]:
                at -= 1
            if at < 0 or kept[at][1] >= new[1]:
                break
            new = [kept[at][0], new[1], kept[at][2], new[3]]
            del kept[at:]
        kept.append(new)
    return [(after - low, a, b) for low, after, a, b in kept]


def _found(text: str | None, odds: dict[str, float]) -> tuple[int, list[tuple[float, int, int]]]:
    """The number of words and the passages of a text."""
    words = _WORD.findall((text or "").lower())
    hits = [(odds[w], i) for i, w in enumerate(words) if w in odds]
    return len(words), passages(*map(np.array, zip(*hits))) if hits else []


def evidence(text: str | None, model: Model) -> tuple[float, list[tuple[float, int, int]]]:
    """How unlikely the text's passages are in clean text, and the significant ones, each of which counts by the
    logarithm of how much rarer it is than CHANCE."""
    n, found = _found(text, model.odds)
    tails = model.tails(np.array([s for s, _, _ in found]), n)
    return float(tails[tails > 0].sum()), [p for p, t in zip(found, tails) if t > 0]


def passage_law(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """``rate`` and ``often`` of the extreme-value law, most likely for clean texts of so many ``words`` whose best
    passages score ``best`` (0: none). One passage of score 1 in one word is added, so that few texts give a law too."""
    words, best = np.append(words, 1.0), np.append(best, 1.0)
    n, mean = np.count_nonzero(best), best[best > 0].mean()
    low, high = 1e-3, 1e3
    for _ in range(60):   # the derivative of the likelihood falls with the rate
        rate = np.sqrt(low * high)
        weight = words * np.exp(-rate * best)
        low, high = (rate, high) if 1 / rate - mean + (weight @ best) / weight.sum() > 0 else (low, rate)
    return float(rate), float(n / weight.sum())


def fitted(labelled: DataFrame) -> Model:
    """A model from rows (doc_id, text, toxic) of bounded number. Without rows of both kinds, nothing is toxic."""
    sample = stored(labelled.where("toxic is not null").select("text", "toxic"), "labelled")
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(\p{L}+)")))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("bad"),
                                              F.count("*").alias("all")), "words")
    bad, everything = counts.agg(F.sum("bad"), F.sum("all")).first()
    if not bad or bad == everything:
        return Model({})
    good = everything - bad
    prior = F.lit(PRIOR) * F.col("all")
    y1, y0 = F.col("bad") + prior, F.col("all") - F.col("bad") + prior
    extra = PRIOR * everything
    odds = F.log(y1 / (bad + extra - y1)) - F.log(y0 / (good + extra - y0))
    terms = (counts.where("bad > 2").select("word", odds.alias("odds"), (odds / F.sqrt(1 / y1 + 1 / y0)).alias("z"))
             .where(F.col("z") > SURE).toPandas())
    model = Model(dict(zip(terms.word, terms.odds)))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_found(t, model.odds) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([n for n, _ in found], pa.int64()), pa.array([[s for s, _, _ in p] for _, p in found], pa.list_(pa.float64())),
                                   batch.column("toxic").cast(pa.int64())], ["words", "scores", "toxic"])

    seen = in_small_batches(sample).mapInArrow(lengths, "words long, scores array<double>, toxic long").where("words > 0").toPandas()
    toxic, n = (seen.toxic == 1).to_numpy(), seen.words.to_numpy(float)
    model.rate, model.often = passage_law(n[~toxic], np.array([max(s, default=0.0) for s in seen.scores[~toxic]]))
    tails = [model.tails(np.asarray(s, float), words) for s, words in zip(seen.scores, n)]
    model.slope, model.level = _logistic(np.log1p([t[t > 0].sum() for t in tails]), toxic.astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton steps with a small penalty."""
    a, design = np.zeros(2), np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ a))
        a -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (p - y) + 0.1 * a)
    return max(0.0, float(a[0])), float(a[1])


def toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1), evidence and the toxic passages (score, first and last word) of
    every whole text. Null and wordless texts have none and get the lowest score; rows
    stay one to one, whatever their doc_id; other columns are ignored."""
    passage = pa.struct([("score", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(t, model) for t in batch.column("text").to_pylist()]
            x = np.array([e for e, _ in found])
            rows = [[{"score": s, "first": a, "last": b} for s, a, b in p] for _, p in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(x), pa.array(model.score(x)), pa.array(rows, pa.list_(passage))],
                                  ["doc_id", "evidence", "score", "passages"])

    kept = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        score, f"doc_id {kept}, evidence double, score double, passages array<struct<score:double,first:int,last:int>>")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under CUT."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([evidence(t, model)[0] for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(model.score(x) < CUT))

    return in_small_batches(docs).mapInArrow(keep, docs.schema)


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """(doc_id, text, toxic) of labelled documents, at most ``limit`` labels in random order, without the quarter held out
    for checks. The labels are chosen before any text is read, and few enough to be sent to every task."""
    chosen = (labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the documents table, learned from its labels."""
    docs = table(spark, root, "documents")
    model = fitted(training_rows(docs, table(spark, root, "labels")))
    return toxic_passages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "passages")
