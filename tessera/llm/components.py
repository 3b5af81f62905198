"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

LINKS = "a long, b long"


def union_find(links: np.ndarray) -> np.ndarray:
    """Reduce links to one per vertex that isn't its group's smallest id: (smallest id, vertex)."""
    ids, flat = np.unique(links, return_inverse=True)
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in flat.reshape(-1, 2).tolist():
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    roots = np.array([root(x) for x in range(len(ids))], dtype=np.int64)
    child = roots != np.arange(len(ids))
    return np.column_stack([ids[roots[child]], ids[child]]) if len(ids) else np.zeros((0, 2), np.int64)


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a task's links, a bounded number at a time."""
    for batch in batches:
        found = union_find(np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]).astype(np.int64))
        yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that ``links`` (a, b) mentions; a component is its smallest id.

    Each task first merges its own links by union-find.  What is left is joined
    over the cluster: every vertex hands its neighbours the smallest id that it
    knows, until all links point at their group's smallest id.  Links of a hub are
    only ever aggregated or joined, never gathered in one group, and each round is
    checkpointed.  Links with a null end are ignored; so are loops, whose vertex is
    then absent.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    links = links.mapInArrow(_join_groups, LINKS).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours move to the smallest id seen, then smaller ones do.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select("m", F.explode(F.array("a", "b")).alias("b")).where("m <> b")
        links = small.select(F.col("m").alias("a"), "b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                links.select("a", "a").distinct()
            )
        before = state
