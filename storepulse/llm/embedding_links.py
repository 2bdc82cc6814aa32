"""Near-duplicate vectors through a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored, table
from storepulse.llm.components import components

NEIGHBOURS = 8     # list length of a vector
ORDERS = 8         # sort orders that seed the graph; each failed audit doubles them
MOST_ORDERS = 256  # after which the search gives up with an error
BLOCK = 256        # vectors compared at once
AUDITED = 1000     # vectors in large groups, and as many others, whose links the recall audit counts by brute force
RECALL = 0.98
_SAFE = 1e-9       # unit vectors of 8-byte floats are this exact


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``threshold``.

    Takes vec_id, embedding and label; returns per row vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable) and kept (whether it is
    that vector). Vectors that are null, empty, zero or hold null or non-finite parts, and
    those without a label, link with nothing. Equal vectors count as one while searching.

    Seeds: vectors sorted by the signs of random projections are compared in overlapping
    blocks. Descent: every vector's neighbours are compared with each other until hardly
    a new link appears. A vector whose whole list passes the threshold may have more links;
    those to other connected groups are searched for with the own group left out of the
    lists, until no list is full of links. Each connected group is then compared block by block.
    An audit counts the links of some vectors by brute force, in large groups and outside
    them; while too many are missing in either, more sort orders are added. If they do not
    help, the search raises a RuntimeError.
    """
    rows = stored(vectors.select("vec_id", "label", F.pandas_udf(_unit, "binary")("embedding").alias("unit")), "vectors")
    points = stored(rows.where("unit is not null and label is not null").groupBy("label", "unit")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "points")
    graph, orders = None, 0
    while True:
        alone = points.withColumn("group", F.col("id"))
        more = range(orders, max(ORDERS, 2 * orders))
        seeds, orders = _seeds(alone, more), more.stop
        graph = _descend(alone, seeds if graph is None else seeds.unionByName(graph), threshold)
        groups = _connected(points, graph, range(orders), threshold)
        links = stored(_group_links(points, groups, threshold), "links")
        recall = _recall(points, links, threshold)
        if recall >= RECALL:
            break
        if orders >= MOST_ORDERS:
            raise RuntimeError(f"only {recall:.1%} of the links between near vectors were found after {orders} sort orders")
    found = points.join(links, "id", "left").select(
        "label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "id").alias("c"))
    return rows.join(found, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("c", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _connected(points: DataFrame, graph: DataFrame, orders: range, threshold: float) -> DataFrame:
    """(node, component) of the linked vectors, with the links that found no place in ``graph``.

    Two vectors can only miss each other when the lists of both are full of links. Such
    vectors are searched again for neighbours outside their group. Every pass joins each group
    that has such a link with another one, so that few passes are needed."""
    close = F.col("cos") >= threshold - _SAFE
    edges, lists, inner = graph.where(close).select(F.col("src").alias("a"), F.col("dst").alias("b")), graph, points
    while True:
        groups = stored(components(edges), "groups")
        full = lists.where(close).groupBy("src").count().where(F.col("count") >= NEIGHBOURS)
        inner = stored(inner.drop("group").join(full, F.col("id") == F.col("src"), "left_semi")
                       .join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id"), "full")
        if inner.groupBy("label").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").isEmpty():
            return groups
        lists = _descend(inner, _seeds(inner, orders), threshold, graph)
        edges = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
            lists.where(close).select(F.col("src").alias("a"), F.col("dst").alias("b")))


def _unit(vectors: pd.Series) -> pd.Series:
    """The vector scaled to length 1, as 8-byte floats; null if it has no direction."""
    def scaled(v):
        if v is None or not len(v):
            return None
        v = np.asarray(v, np.float64)
        top = np.abs(v).max()
        if not np.isfinite(top) or top == 0:
            return None
        v = v / top
        return (v / np.sqrt(v @ v)).tobytes()
    return vectors.map(scaled)


def _matrix(units) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _by_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Vectors of different lengths are never compared."""
    yield from (g for _, g in batch.groupby(batch.unit.str.len(), sort=False))


def _seeds(points: DataFrame, orders: range) -> DataFrame:
    """Best neighbours (src, dst, cos) in other groups, within blocks of vectors next to each other in sort orders."""
    def project(batches):
        for batch in batches:
            for part in _by_length(batch):
                v = _matrix(part.unit)
                for o in orders:
                    planes = np.random.default_rng(o).standard_normal((v.shape[1], 62))
                    code = (v @ planes > 0) @ (np.int64(1) << np.arange(62, dtype=np.int64))
                    yield part.assign(place=o, code=code)

    def compare(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) > BLOCK:
                yield from best(rest[:BLOCK])
                rest = rest[BLOCK // 2:]
        if rest is not None:
            yield from best(rest)

    def best(block):
        for _, part in block.groupby([block.place, block.label, block.unit.str.len()], sort=False):
            if len(part) > 1:
                yield _closest(part.id.to_numpy(), part.group.to_numpy(), _matrix(part.unit), NEIGHBOURS)

    return (points.select("id", "group", "label", "unit")
            .mapInPandas(project, "id long, group long, label int, unit binary, place int, code long")
            .repartitionByRange("place", "label", "code", "id").sortWithinPartitions("place", "label", "code", "id")
            .mapInPandas(compare, "src long, dst long, cos double"))


def _closest(ids: np.ndarray, groups: np.ndarray, v: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best neighbours of each vector among those of other groups."""
    cos = v @ v.T
    cos[groups[:, None] == groups] = -2
    k = min(k, len(ids) - 1)
    at = np.argpartition(-cos, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(cos, at, 1).ravel()
    return pd.DataFrame({"src": np.repeat(ids, k), "dst": ids[at].ravel(), "cos": best})[best > -2]


def _lists(edges: DataFrame) -> DataFrame:
    """The NEIGHBOURS best edges of every vector."""
    edges = edges.groupBy("src", "dst").agg(F.max("cos").alias("cos"))
    order = Window.partitionBy("src").orderBy(F.desc("cos"), "dst")
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _descend(points: DataFrame, seeds: DataFrame, threshold: float, near: DataFrame | None = None) -> DataFrame:
    """Compares neighbours of neighbours until under a hundredth of the links are new. The
    lists hold vectors of other groups; ``near`` has neighbours to go on from within a group."""
    def meet(batches):
        for batch in batches:
            ids, groups, units, starts = _flat(batch.column("hood"))
            out = []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1 and len({len(u) for u in units[a:b]}) == 1:
                    out.append(_closest(ids[a:b], groups[a:b], _matrix(units[a:b]), 2))
            if out:
                yield pa.RecordBatch.from_pandas(pd.concat(out), preserve_index=False)

    graph = stored(_lists(seeds), "graph")
    linked = graph.where(F.col("cos") >= threshold - _SAFE)
    before = linked.count()
    for _ in range(6):
        back = _lists(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cos"))
        known = graph.unionByName(back)
        hoods = ((known if near is None else known.unionByName(near)).select("src", "dst").distinct()
                 .join(points.select(F.col("id").alias("dst"), "group", "unit"), "dst")
                 .groupBy("src").agg(F.collect_list(F.struct("dst", "group", "unit")).alias("hood")).select("hood"))
        graph = stored(_lists(graph.unionByName(hoods.mapInArrow(meet, "src long, dst long, cos double"))), "graph")
        after = graph.where(F.col("cos") >= threshold - _SAFE).count()
        if after <= 1.01 * before:
            break
        before = after
    return graph


def _flat(hoods: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    flat = hoods.flatten()
    starts = np.concatenate([[0], np.cumsum(hoods.value_lengths().to_numpy(zero_copy_only=False))])
    return flat.field("dst").to_numpy(), flat.field("group").to_numpy(), flat.field("unit").to_pylist(), starts


def _group_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, component, others): linked vectors of the same connected group, copies counted,
    compared in pairs of blocks so that no task holds a whole group."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        x, y = group[group.block == group.lo], group[group.block == group.hi]
        hit = _matrix(x.unit) @ _matrix(y.unit).T >= threshold
        if group.lo.iloc[0] == group.hi.iloc[0]:
            np.fill_diagonal(hit, False)
            return pd.DataFrame({"id": x.id, "n": hit @ y.copies.to_numpy()})
        return pd.concat([pd.DataFrame({"id": x.id, "n": hit @ y.copies.to_numpy()}),
                          pd.DataFrame({"id": y.id, "n": hit.T @ x.copies.to_numpy()})])

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("blocks"))
    dealt = (points.join(groups, points.id == groups.node).join(sizes, "component")
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}))
    counted = (dealt.select("component", "lo", "hi", "block", "id", "copies", "unit")
               .groupBy("component", "lo", "hi").applyInPandas(count, "id long, n long"))
    others = counted.groupBy("id").agg(F.sum("n").alias("others"))
    return others.join(groups, others.id == groups.node).select("id", "component", "others")


def _recall(points: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of a vector's links that were found, on average over audited vectors that have any.

    Vectors in groups too large for a neighbour list are averaged apart from the others, and
    the lower average counts: a large group cannot make up for pairs that were missed."""
    sizes = links.groupBy("component").agg((F.count("*") > NEIGHBOURS + 1).alias("large"))
    placed = (points.join(links.join(sizes, "component").select("id", "large"), "id", "left")
              .select("id", "label", "unit", F.coalesce("large", F.lit(False)).alias("large")))
    asked = pd.concat([placed.where(F.col("large") == large).orderBy(F.xxhash64("id", F.lit("audit"))).limit(AUDITED).toPandas()
                       for large in (True, False)])
    if asked.empty:
        return 1.0
    large = set(asked.id[asked.large])

    def count(batches):
        for batch in batches:
            for part in _by_length(batch):
                for label, q in asked[asked.unit.str.len() == len(part.unit.iloc[0])].groupby("label"):
                    if len(p := part[part.label == label]):
                        hit = _matrix(q.unit) @ _matrix(p.unit).T >= threshold
                        hit &= q.id.to_numpy()[:, None] != p.id.to_numpy()[None, :]
                        yield pd.DataFrame({"id": q.id, "n": hit @ p.copies.to_numpy()})

    true = points.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).where("n > 0")
    shares = true.join(links, "id", "left").select("id", (F.coalesce("others", F.lit(0)) / F.col("n")).alias("share")).toPandas()
    return min(shares.groupby(shares.id.isin(large)).share.mean(), default=1.0)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of the embeddings table at a cosine of 0.93."""
    return near_vectors(table(spark, root, "embeddings"))
