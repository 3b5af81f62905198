"""PageRank over an edge DataFrame, with a proven bound on every rank's error.

One step maps ranks ``x`` to ``base + damping * M x``.  It shrinks distances by the factor
``damping`` in the sum of absolute values, so after a step of size ``s`` the exact ranks are at most
``s * damping / (1 - damping)`` away.  The search stops once that is below the tolerated share of the
lowest rank there can be, which bounds the relative error of every single rank.

Edges stay where they are (see :mod:`tessera.operators.edges`); what a vertex receives is summed up
within each task before it is sent on, so widely followed vertices are no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.edges import EDGES_PER_PART, place_edges
from tessera.session import checkpoint_root


def page_ranks(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, edges_per_part: int = EDGES_PER_PART
) -> DataFrame:
    """``vertex, rank`` for every row of ``vertices``, each rank within ``tolerance`` of the exact one, relatively.

    ``edges`` are distinct ``src, dst`` pairs between those vertices, without loops.  The rank of
    vertices without outgoing edges is dealt out to all vertices alike.  Ranks add up to 1.
    """
    checkpoint_root(vertices.sparkSession)
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    ranks = vertices.join(degrees, F.col("vertex") == F.col("src"), "left").select("vertex", "degree").checkpoint()
    n, idle = ranks.agg(F.count("*"), F.count_if(F.col("degree").isNull())).first()
    if n == 0:
        return ranks.select("vertex", F.lit(0.0).alias("rank"))
    placed = place_edges(edges, edges_per_part)
    ranks, idle, step = ranks.withColumn("rank", F.lit(1.0 / n)), idle / n, 1.0
    while step * damping / (1 - damping) > tolerance * (1 - damping) / n:
        given = ranks.where("degree > 0").select("vertex", (F.col("rank") / F.col("degree")).alias("given"))
        received = placed.follow(given).groupBy("dst").agg(F.sum("given").alias("received"))
        rank = (1 - damping + damping * idle) / n + damping * F.coalesce("received", F.lit(0.0))
        ranks = ranks.join(received, F.col("vertex") == F.col("dst"), "left").select(
            "vertex", "degree", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")
        ).checkpoint()
        step, idle = ranks.agg(F.sum("change"), F.coalesce(F.sum(F.when(F.col("degree").isNull(), F.col("rank"))), F.lit(0.0))).first()
    return ranks.select("vertex", "rank")
