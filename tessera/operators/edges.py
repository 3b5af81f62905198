"""Edges laid out once for searches that join them again and again.

Edges are partitioned by their source and written to the checkpoint folder, so that each step of
a search moves only its own rows, never the edges.  A source with very many edges has them
spread over several parts; rows that meet it are sent to each of its parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# About as many edges of one source as one part holds.
EDGES_PER_PART = 100_000


@dataclass
class PlacedEdges:
    """``edges`` (src, part, dst) partitioned by (src, part); ``hubs`` (hub, parts) lists sources of several parts."""

    edges: DataFrame
    hubs: DataFrame

    def follow(self, rows: DataFrame, vertex: str = "vertex") -> DataFrame:
        """``rows`` once for every edge that leaves their ``vertex``, with its end in ``dst``."""
        last = F.coalesce("parts", F.lit(1)) - 1
        sent = rows.join(self.hubs, F.col(vertex) == F.col("hub"), "left")
        sent = sent.select(*rows.columns, F.explode(F.sequence(F.lit(0), last)).alias("to_part"))
        here = (F.col(vertex) == F.col("src")) & (F.col("to_part") == F.col("part"))
        return sent.join(self.edges, here).select(*rows.columns, "dst")


def place_edges(edges: DataFrame, edges_per_part: int = EDGES_PER_PART) -> PlacedEdges:
    """Lay out ``edges`` (src, dst; no nulls) for :meth:`PlacedEdges.follow`."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = F.ceil(F.count("*") / edges_per_part).cast("int")
    hubs = edges.groupBy(F.col("src").alias("hub")).agg(parts.alias("parts")).where("parts > 1").checkpoint()
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    placed = edges.join(hubs, F.col("src") == F.col("hub"), "left").select("src", part.alias("part"), "dst")
    # A fixed number of partitions, so that later joins find the layout they ask for.  Only a plan that is
    # fixed before it runs keeps its layout in the checkpoint.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "part").checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return PlacedEdges(placed, hubs)
