"""Breadth-first search over an edge DataFrame.

Each level is one frontier join against the edges (laid out by source once,
see :mod:`tessera.operators.edges`), an anti join against the vertices already reached,
and one aggregate that keeps a single path per newly reached vertex: the
smallest vertex sequence, compared element by element.  That choice is exact
for the whole search because the smallest shortest path to a vertex always
extends the smallest shortest path to one of its predecessors.

Every level is written to the checkpoint folder, so lineage stays one level
deep and a lost executor costs at most the current level.  The only driver
work is one emptiness check per level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.edges import place_edges
from tessera.session import checkpoint_root


@dataclass
class SearchResult:
    """Vertices reached, with their distance and (optionally) path from the source."""

    reached: DataFrame
    found: bool


def clean_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed edges without nulls or self-loops."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def breadth_first(
    spark: SparkSession,
    edges: DataFrame,
    source: int,
    target: int | None = None,
    max_hops: int | None = None,
    with_paths: bool = False,
) -> SearchResult:
    """Search from ``source`` until ``target`` is reached, nothing new is
    reached, or ``max_hops`` levels have been expanded.

    ``edges`` must have ``src`` and ``dst`` (see :func:`clean_edges`).
    ``reached`` has ``vertex, hops`` and, with ``with_paths``, ``path``
    (``array<bigint>``).  With a target, only the target's row is returned
    and ``found`` tells whether it was reached.
    """
    checkpoint_root(spark)
    level = spark.createDataFrame([(source,)], "vertex bigint").select(
        "vertex",
        F.lit(0).alias("hops"),
        *([F.array(F.col("vertex")).alias("path")] if with_paths else []),
    )
    if target is not None and source == target:
        return SearchResult(level, True)
    placed = place_edges(edges)
    # Every level is checkpointed once; the visited set is the union of those
    # checkpoints, so its lineage stays shallow without being rewritten per level.
    levels = [level.select("vertex", "hops").checkpoint()]
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        visited = reduce(DataFrame.unionByName, levels)
        step = placed.follow(level).select(
            F.col("dst").alias("vertex"),
            *([F.array_append("path", F.col("dst")).alias("path")] if with_paths else []),
        )
        fresh = step.join(visited, "vertex", "left_anti")
        if with_paths:
            fresh = fresh.groupBy("vertex").agg(F.min("path").alias("path"))
        else:
            fresh = fresh.distinct()
        level = fresh.select(
            "vertex", F.lit(hops).alias("hops"), *(["path"] if with_paths else [])
        ).checkpoint()
        if level.isEmpty():
            break
        if target is not None:
            hit = level.where(F.col("vertex") == target)
            if not hit.isEmpty():
                return SearchResult(hit, True)
        levels.append(level.select("vertex", "hops"))
    if target is not None:
        return SearchResult(level.limit(0), False)
    return SearchResult(reduce(DataFrame.unionByName, levels), True)
