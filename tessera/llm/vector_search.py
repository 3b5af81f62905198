"""Nearest neighbours by inner product over sharded navigable small-world graphs.

Distinct vectors are dealt into shards of bounded size.  Each shard holds a hierarchical
navigable small-world graph as flat arrays: every node links to near neighbours in
different directions, and a random few nodes form ever sparser upper layers.  A search
descends from the top layer and widens on the lowest.  Every shard answers for every
query, and the answers are merged.  Batches of nodes and queries walk the graph
together, which turns each step into a few array operations.

Vectors get one more component that makes all lengths equal, so that the largest inner
product is also the smallest angle, which graph search needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Distinct vectors per graph, links per node (twice as many on the lowest layer), and
# candidates kept while building and while searching.
SHARD, LINKS, BUILD_WIDTH, SEARCH_WIDTH = 8000, 16, 80, 200
# Queries that search a shard together.
QUERY_BLOCK = 2000
# Candidates whose neighbours are looked up in one step.
_STEP = 4

FOUND = "query_id long, ids array<long>, scores array<double>"


@dataclass
class Graph:
    """Unit vectors, and per layer an array of neighbours for each node, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int

    def search(self, queries: np.ndarray, width: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found on layer ``lowest`` and their scores, best first; -1 where none is."""
        start = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.layers) - 1, lowest, -1):
            start = self._walk(queries, start, layer, 1)[0]
        return self._walk(queries, start, lowest, width)

    def _walk(self, queries: np.ndarray, start: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        links, n = self.layers[layer], len(queries)
        rows = np.arange(n)[:, None]
        nodes = np.full((n, width), -1)
        scores = np.full((n, width), -np.inf, dtype=np.float32)
        nodes[:, :1], scores[:, :1] = start, np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])[:, None]
        done = np.ones((n, width), dtype=bool)
        done[:, 0] = False
        seen = np.zeros((n, len(self.vectors) + 1), dtype=bool)
        seen[rows, start] = seen[:, -1] = True
        active = np.arange(n)
        while len(active):
            at = active[:, None]
            order = np.argsort(np.where(done[active], np.inf, -scores[active]), axis=1)[:, : min(_STEP, width)]
            fresh = ~done[at, order]
            done[at, order] = True
            near = np.where(fresh[:, :, None], links[nodes[at, order]], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)  # a node may be linked from several candidates
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near = np.where(seen[at, near], -1, near)
            seen[at, near] = True
            score = np.full(near.shape, -np.inf, dtype=np.float32)
            q, k = np.nonzero(near >= 0)
            score[q, k] = np.einsum("xd,xd->x", queries[active[q]], self.vectors[near[q, k]])
            nodes_, scores_ = np.hstack([nodes[active], near]), np.hstack([scores[active], score])
            done_ = np.hstack([done[active], near < 0])
            best = np.argpartition(-scores_, width - 1, axis=1)[:, :width]
            here = np.arange(len(active))[:, None]
            nodes[active], scores[active], done[active] = nodes_[here, best], scores_[here, best], done_[here, best]
            active = active[~done[active].all(axis=1)]
        order = np.argsort(-scores, axis=1)
        return nodes[rows, order], scores[rows, order]


def _diverse(vectors: np.ndarray, node: np.ndarray, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (best first), skipping those nearer to a chosen one than to the node."""
    among = vectors[near] @ vectors[near].transpose(0, 2, 1)
    open_ = (near >= 0) & (near != node[:, None])
    first_free = open_.copy()
    chosen = np.zeros_like(open_)
    for k in range(near.shape[1]):
        take = open_[:, k] & (chosen.sum(1) < most)
        chosen[:, k] = take
        open_ &= ~(take[:, None] & (among[:, k] > scores))
    # Places left over go to the best of the skipped.
    rank = np.where(chosen, 0, np.where(first_free, 1, 2)) * near.shape[1] + np.arange(near.shape[1])
    order = np.argsort(rank, axis=1)[:, :most]
    rows = np.arange(len(near))[:, None]
    return np.where(first_free[rows, order], near[rows, order], -1)


def build_graph(vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH, seed: int = 0) -> Graph:
    """Insert all rows of ``vectors`` (equal lengths) in growing batches."""
    n = len(vectors)
    top = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(links)).astype(int)
    top[0] = top.max()
    graph = Graph(vectors, [np.full((n + 1, links * (1 + (layer == 0))), -1) for layer in range(top[0] + 1)], 0)
    at = 1
    while at < n:
        batch = np.arange(at, min(n, at + min(500, at)))
        within = vectors[batch] @ vectors[batch].T
        for layer, table in enumerate(graph.layers):
            own = np.flatnonzero(top[batch] >= layer)
            if not len(own):
                break
            new = batch[own]
            near, scores = graph.search(vectors[new], width, layer)
            # Nodes of one batch can't find each other in the graph yet.
            peers = np.where(own[:, None] == own[None, :], -np.inf, within[np.ix_(own, own)])
            near = np.hstack([near, np.where(np.isfinite(peers), new[None, :], -1)])
            scores = np.hstack([scores, peers])
            best = np.argsort(-scores, axis=1)[:, :width]
            rows = np.arange(len(new))[:, None]
            near, scores = near[rows, best], scores[rows, best]
            size = table.shape[1]
            picked = _diverse(vectors, new, near, scores, size // 2 if layer == 0 else size)
            table[new, : picked.shape[1]] = picked
            # Each chosen neighbour links back, and keeps its best links if it has too many.
            source, target = np.repeat(new, picked.shape[1]), picked.reshape(-1)
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            pool = np.full((len(ends), size + count.max()), -1)
            pool[:, :size] = table[ends]
            pool[np.repeat(np.arange(len(ends)), count), size + np.arange(len(target)) - np.repeat(first, count)] = source
            pool = np.sort(pool, axis=1)[:, ::-1]
            pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
            score = np.where(pool >= 0, np.einsum("ed,epd->ep", vectors[ends], vectors[pool]), -np.inf)
            order = np.argsort(-score, axis=1)[:, : 2 * size]
            rows = np.arange(len(ends))[:, None]
            table[ends] = -1
            kept = _diverse(vectors, ends, pool[rows, order], score[rows, order], size)
            table[ends, : kept.shape[1]] = kept
        at = batch[-1] + 1
    return graph


def equal_lengths(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled into the unit ball and lifted onto its sphere by one more component."""
    lengths = np.linalg.norm(vectors, axis=1)
    scaled = vectors / lengths.max()
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (lengths / lengths.max()) ** 2))]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


INDEX = "shard int, size int, vectors binary, ids binary, id_ends binary, layers array<binary>, entry int"


def _index(shard: pa.Table) -> pa.Table:
    """One row: the graph of a shard's distinct vectors, with the ids that each vector stands for."""
    vectors, ids = _matrix(shard["vector"]), shard["ids"].combine_chunks()
    graph = build_graph(equal_lengths(vectors))
    ends = np.cumsum([len(x) for x in ids])
    row = {
        "shard": pa.array([shard["shard"][0].as_py()], pa.int32()), "size": pa.array([len(vectors)], pa.int32()),
        "vectors": [vectors.tobytes()], "ids": [ids.flatten().to_numpy().astype(np.int64).tobytes()],
        "id_ends": [ends.astype(np.int64).tobytes()], "layers": [[x.astype(np.int32).tobytes() for x in graph.layers]],
        "entry": pa.array([graph.entry], pa.int32()),
    }
    return pa.table(row)


def _answer(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best ids in one shard, scored on the original vectors."""
    out: dict[str, list] = {"query_id": [], "ids": [], "scores": []}
    if len(index) and len(queries):
        row = index.to_pylist()[0]
        vectors = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
        ids, ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_ends"], np.int64)
        layers = [np.frombuffer(x, np.int32).reshape(row["size"] + 1, -1) for x in row["layers"]]
        graph, asked = Graph(equal_lengths(vectors), layers, row["entry"]), _matrix(queries["vector"])
        unit = asked / np.linalg.norm(asked, axis=1)[:, None]
        unit = np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32)
        for at in range(0, len(asked), 250):
            found, _ = graph.search(unit[at : at + 250], SEARCH_WIDTH)
            for query, vector, nodes in zip(queries["query_id"][at : at + 250].to_pylist(), asked[at : at + 250], found):
                nodes = nodes[nodes >= 0]
                scores = (vectors[nodes] * vector).sum(axis=1)
                best = [
                    (-score, i) for score, node in zip(scores.tolist(), nodes)
                    for i in ids[ends[node - 1] if node else 0 : ends[node]].tolist() if i != query
                ]
                best = sorted(best)[:k]
                out["query_id"].append(query)
                out["ids"].append([i for _, i in best])
                out["scores"].append([-s for s, _ in best])
    types = [("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]
    return pa.table({n: pa.array(out[n], t) for n, t in types})


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row, itself excepted.

    ``vectors`` needs id and vector, an array of numbers of one length.  Vectors that are
    null, all zero or hold null or non-finite components take no part.  Equal vectors are
    indexed once, for their smallest ids; ties go to smaller ids.  Rows that repeat an id
    and vector count once.  Returns query_id, rank (from 1), id and score.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    vectors = vectors.where(F.col("id").isNotNull() & usable("vector")).distinct().checkpoint()
    # Of equal vectors no more than k + 1 can be among a query's neighbours.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, math.ceil(distinct.count() / SHARD))
    distinct = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    index = distinct.groupBy("shard").applyInArrow(lambda shard: _index(shard), INDEX).checkpoint()

    queries = vectors.where("asks").select(F.col("id").alias("query_id"), "vector")
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    index = index.withColumn("block", every(blocks))
    found = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    found = found.applyInArrow(lambda shard, asked: _answer(shard, asked, k), FOUND)

    found = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", "x.*")
    order = Window.partitionBy("query_id").orderBy(F.col("scores").desc(), "ids")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("ids").alias("id"), F.col("scores").alias("score"))


def run_nearest(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 20 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
