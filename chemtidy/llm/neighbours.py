"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Vectors are dealt into shards by hash. Each shard holds a hierarchical navigable
small-world graph as flat arrays of neighbours; a search walks down from its top
layer. All queries visit all shards, and the shards' best are merged.
Equal vectors are one node, so copies can't crowd a graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

LINKS = 16
WIDTH = 128
# Enough shards to keep small clusters busy, and none larger than a task can hold.
LEAST_SHARDS, SHARD_ROWS = 8, 16_384
QUERY_ROWS = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length whose nearest ones to (query, 0) have the largest inner product with the query."""
    square = (vectors ** 2).sum(1)
    top = square.max()
    return np.hstack([vectors, np.sqrt(np.maximum(top - square, 0))[:, None]]).astype(np.float32) / np.float32(max(top, 1e-300) ** 0.5)


def entry_order(vectors: np.ndarray) -> np.ndarray:
    """Longest vectors first, equally long ones in random order.

    Long vectors have the largest inner products with most queries, so they belong
    in the upper layers and among the oldest links.
    """
    order = np.random.default_rng(7).permutation(len(vectors))
    return order[np.argsort(-(vectors[order] ** 2).sum(1), kind="stable")]


def build(vectors: np.ndarray, links: int = LINKS) -> list[np.ndarray]:
    """The layers of a graph, lowest first: row ``i`` holds the neighbours of node ``i``, padded with ``i``.

    Nodes enter in order and each is linked to its nearest among all earlier ones,
    both ways. A node keeps half of its places for its oldest links, which span the
    graph, and half for its nearest neighbours. Each layer holds the first
    ``1 / links`` of the nodes of the one below.
    """
    unit, layers, n = _unit(vectors), [], len(vectors)
    while True:
        near = np.empty((n, 2 * links), np.int64)
        early = np.repeat(np.arange(n)[:, None], links, 1)
        for start in range(0, n, 1024):
            stop = min(start + 1024, n)
            alike = unit[start:stop] @ unit[:n].T
            own = np.arange(start, stop)
            alike[own - start, own] = -np.inf
            k = min(links, n - 1)
            near[start:stop] = own[:, None]
            if k:
                near[start:stop, :k] = np.argpartition(-alike, k - 1, 1)[:, :k]
            alike[np.arange(n)[None, :] >= own[:, None]] = -np.inf
            k = min(links // 2, n)
            best = np.argpartition(-alike, k - 1, 1)[:, :k]
            early[start:stop, :k] = np.where(np.take_along_axis(alike, best, 1) > -np.inf, best, own[:, None])
        # Links from earlier nodes back to later ones, the oldest first.
        later, target = np.repeat(np.arange(n), links), early.ravel()
        use = later != target
        later, target = later[use], target[use]
        order = np.lexsort((later, target))
        later, target = later[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.repeat(np.arange(n)[:, None], links, 1)
        back[target[place < links], place[place < links]] = later[place < links]
        layers.append(np.hstack([near[:, :links], early[:, :links // 2], back]).astype(np.int32))
        if n <= 4 * links:
            return layers
        n = -(-n // links)


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """For each query up to ``width`` nodes, nearest first; -1 where fewer were found.

    All queries walk at once: each step opens the best four nodes of every beam
    that haven't been opened.
    """
    base, points = vectors.astype(np.float32), queries.astype(np.float32)
    rows = np.arange(len(queries))[:, None]
    nodes = np.zeros((len(queries), 1), np.int64)
    for level in range(len(layers) - 1, -1, -1):
        beam = width if level == 0 else 8
        nodes = nodes[:, :beam]
        seen = np.zeros((len(queries), len(layers[level])), bool)
        seen[rows, nodes] = True
        value = np.einsum("qkd,qd->qk", base[nodes], points)
        fresh = np.ones(nodes.shape, bool)
        while fresh.any():
            k = min(4, nodes.shape[1])
            open_ = np.argpartition(-np.where(fresh, value, -np.inf), k - 1, 1)[:, :k]
            usable = np.take_along_axis(fresh, open_, 1)
            np.put_along_axis(fresh, open_, False, 1)
            found = layers[level][np.take_along_axis(nodes, open_, 1)].reshape(len(queries), -1).astype(np.int64)
            usable = np.repeat(usable, layers[level].shape[1], 1) & ~seen[rows, found]
            order = np.argsort(found, 1, kind="stable")
            found, usable = np.take_along_axis(found, order, 1), np.take_along_axis(usable, order, 1)
            usable[:, 1:] &= found[:, 1:] != found[:, :-1]
            at = np.nonzero(usable)
            seen[at[0], found[at]] = True
            score = np.where(usable, np.einsum("qkd,qd->qk", base[found], points), -np.inf)
            nodes, value, fresh = (np.hstack(x) for x in ((nodes, found), (value, score), (fresh, usable)))
            if nodes.shape[1] > beam:
                best = np.argpartition(-value, beam - 1, 1)[:, :beam]
                nodes, value, fresh = (np.take_along_axis(x, best, 1) for x in (nodes, value, fresh))
        order = np.argsort(-value, 1, kind="stable")
        value, nodes = np.take_along_axis(value, order, 1), np.take_along_axis(nodes, order, 1)
        nodes = np.where(value > -np.inf, nodes, nodes[:, :1])
    return np.where(value > -np.inf, nodes, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without null, zero or non-finite vectors; the smallest of those that share an id."""
    value = F.col("embedding").cast("array<double>")
    fine = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    kept = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")).where(F.coalesce(fine, F.lit(False)))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def indexed(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, the ``k + 1`` smallest ids of each, and its graph."""
    first = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = saved(vectors.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
                  .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(LEAST_SHARDS, -(-nodes.count() // SHARD_ROWS))

    def graph(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data = np.stack(table.column("embedding").to_numpy())
        order = entry_order(data)
        data, ids = data[order], table.column("ids").take(pa.array(order))
        layers = build(data)
        return pa.table({"shard": table.column("shard").slice(0, 1), "vectors": [data.tobytes()], "dimension": pa.array([data.shape[1]], pa.int32()),
                         "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))), "layers": pa.array([[x.tobytes() for x in layers]], pa.list_(pa.binary()))})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(graph, "shard int, vectors binary, dimension int, ids array<array<long>>, layers array<binary>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best found for each query.

    Both tables have ``vec_id`` and ``embedding`` of one dimension. Null, zero and
    non-finite vectors take no part, on either side. A query isn't its own
    neighbour; of rows that repeat a ``vec_id`` one counts; equal scores go by the smaller id; fewer than ``k`` candidates are all
    returned, and an empty table gives none.
    """
    shards = saved(indexed(usable(vectors), k), "vector-graphs")
    numbers = [r["shard"] for r in shards.select("shard").collect()]  # one for each graph
    asked = usable(queries).select(F.explode(F.lit(numbers).cast("array<int>")).alias("shard"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("point"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, layers, ids = np.zeros((0, 0)), [], []
        for batch in batches:
            graphs = np.flatnonzero(batch.column("vectors").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, stop in zip([0, *graphs], [*graphs, len(batch)]):
                if start in graphs:
                    row = {c: batch.column(c)[start] for c in ("vectors", "dimension", "ids", "layers")}
                    data = np.frombuffer(row["vectors"].as_py(), float).reshape(-1, row["dimension"].as_py())
                    layers = [np.frombuffer(x.as_py(), np.int32).reshape(-1, LINKS * 2 + LINKS // 2) for x in row["layers"]]
                    ids = row["ids"].as_py()
                    start += 1
                for first in range(start, stop, QUERY_ROWS):
                    part = batch.slice(first, min(QUERY_ROWS, stop - first))
                    yield answered(part.column("query_id").to_pylist(), np.stack(part.column("point").to_numpy(zero_copy_only=False)), data, layers, ids)

    def answered(asking: list[int], points: np.ndarray, data: np.ndarray, layers: list[np.ndarray], ids: list[list[int]]) -> pa.RecordBatch:
        out: list[tuple[int, int, float]] = []
        for query, point, nodes in zip(asking, points, search(data, layers, points)):
            nodes = nodes[nodes >= 0]
            exact = data[nodes] @ point
            best = np.argsort(-exact, kind="stable")
            cut = exact[best[min(k, len(best) - 1)]]
            held = sorted((-s, v) for s, n in zip(exact.tolist(), nodes.tolist()) if s >= cut for v in ids[n] if v != query)[:k]
            out += [(query, v, -s) for s, v in held]
        return pa.RecordBatch.from_arrays([pa.array([x[j] for x in out], t) for j, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    # Each graph goes to one task and all queries follow it there.
    rows = shards.unionByName(asked, allowMissingColumns=True).repartition(max(1, len(numbers)), "shard").sortWithinPartitions("shard", F.col("query_id").asc_nulls_first())
    found = rows.select("query_id", "point", "vectors", "dimension", "ids", "layers").mapInArrow(look, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
