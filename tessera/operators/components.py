"""Which vertices of a directed graph are connected, and which can all reach one another.

Every vertex learns the smallest vertex that reaches it.  In each step a vertex takes over what its
neighbours know, and also what the vertex it already knows about knows itself, so that knowledge
travels along long chains in ever longer leaps.  All offers to a vertex go through one aggregate, which
works within each task first, and edges stay where they are (see :mod:`tessera.operators.edges`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.edges import EDGES_PER_PART, PlacedEdges, place_edges
from tessera.session import checkpoint_root, stored


def _step(state: DataFrame, ways: dict[str, PlacedEdges]) -> DataFrame:
    offers = [state]
    for way, edges in ways.items():
        offers.append(edges.follow(state.select("vertex", way)).select(F.col("dst").alias("vertex"), way))
        further = state.select(F.col("vertex").alias("at"), F.col(way).alias("further")).where("further != at")
        leaps = state.where(F.col(way) != F.col("vertex")).join(further, F.col(way) == F.col("at"))
        offers.append(leaps.select("vertex", F.col("further").alias(way)))
    offered = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), offers)
    return offered.groupBy("vertex").agg(*[F.min(way).alias(way) for way in ways])


def least_reaching(vertices: DataFrame, ways: dict[str, PlacedEdges]) -> DataFrame:
    """``vertex`` and, for each of ``ways``, the smallest vertex from which its edges lead there, itself included.

    Vertices are integers; the edges join only vertices of the table.
    """
    state = vertices.select("vertex", *[F.col("vertex").alias(way) for way in ways])
    before = None
    while True:
        state = stored(_step(state, ways), "reached")
        # What is known only ever gets smaller, so equal sums mean that nothing has changed.
        known = state.agg(*[F.sum(F.col(way).cast("decimal(38,0)")) for way in ways]).first()
        if known == before:
            return state
        before = known


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def connected(vertices: DataFrame, edges: DataFrame, edges_per_part: int = EDGES_PER_PART) -> DataFrame:
    """``vertex, component``: the smallest vertex that a chain of ``edges`` in any direction leads to."""
    return least_reaching(vertices, {"component": place_edges(edges.union(_reversed(edges)).distinct(), edges_per_part)})


def strongly_connected(vertices: DataFrame, edges: DataFrame, edges_per_part: int = EDGES_PER_PART) -> DataFrame:
    """``vertex, component``: the smallest of the vertices that can reach it and that it can reach.

    Where the smallest vertex before a vertex is also the smallest one after it, the two share a component.
    Vertices of one component agree in both, so only edges between vertices that agree are searched again.
    """
    checkpoint_root(vertices.sparkSession)
    found, edges = vertices.select("vertex", F.col("vertex").alias("component")), edges.checkpoint()
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
        ways = {"before": place_edges(edges, edges_per_part), "after": place_edges(_reversed(edges), edges_per_part)}
        state = least_reaching(ends, ways)
        found = found.union(state.where("before = after").select("vertex", "before"))
        open_ = state.where("before != after")
        edges = edges.join(open_.toDF("src", "before", "after"), "src").join(open_.toDF("dst", "before", "after"), ["dst", "before", "after"])
        edges = edges.select("src", "dst").checkpoint()
    return found.groupBy("vertex").agg(F.min("component").alias("component"))
