"""Queries over the follower graph.

``follows`` rows are ``(user_id, follower_id)``: the follower follows the
user, so the directed edge runs from ``follower_id`` to ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bfs import breadth_first, clean_edges
from tessera.operators.components import connected, strongly_connected
from tessera.operators.pagerank import page_ranks
from tessera.operators.pairs import two_step_counts
from tessera.operators.topk import top_k_per_group
from tessera.session import input_bytes, shuffle_partitions_for
from tessera.sources.delimited import read_delimited
from tessera.sources.tables import read_table


def follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follows")


def follow_edges(rows: DataFrame) -> DataFrame:
    """Distinct ``src -> dst`` edges (follower to followed), no nulls or self-loops."""
    return clean_edges(rows, src="follower_id", dst="user_id")


def accounts(rows: DataFrame) -> DataFrame:
    """Every account that the graph names, as ``vertex``."""
    return rows.select(F.explode(F.array("user_id", "follower_id")).alias("vertex")).where("vertex is not null").distinct()


def shortest_path(
    spark: SparkSession, rows: DataFrame, source: int = 12, target: int = 34, max_hops: int = 51
) -> DataFrame:
    """Fewest follow steps from ``source`` to ``target`` by breadth-first search.

    Among shortest paths the one with the smallest vertex sequence (numeric,
    element by element) is returned as ``hops, path`` with ids joined by
    commas; no row when the target is out of reach within ``max_hops``.
    """
    result = breadth_first(spark, follow_edges(rows), source, target, max_hops, with_paths=True)
    return result.reached.select(
        F.col("hops").cast("int").alias("hops"), F.array_join("path", ",").alias("path")
    )


def run_shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortest_path(spark, follows(spark, tables_dir))


def hop_distances(spark: SparkSession, rows: DataFrame, source: int = 12) -> DataFrame:
    """Least number of follow steps from ``source`` to every vertex it reaches."""
    result = breadth_first(spark, follow_edges(rows), source)
    return result.reached.select("vertex", F.col("hops").cast("int").alias("hops"))


def run_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hop_distances(spark, follows(spark, tables_dir))


def follower_degree(rows: DataFrame) -> DataFrame:
    """Distinct followers and followed accounts per id, from one aggregate.

    Each distinct edge contributes a follower to its target and a followed
    account to its source; summing those unit rows per id needs no join.
    """
    edges = (
        rows.where(F.col("follower_id").isNotNull() & (F.col("follower_id") != F.col("user_id")))
        .select("user_id", "follower_id")
        .distinct()
    )
    units = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("user_id").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("follower_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("u")
    )
    return units.groupBy(F.col("u.id").alias("user_id")).agg(
        F.sum("u.i").cast("bigint").alias("followers"), F.sum("u.o").cast("bigint").alias("following")
    )


FOLLOWER_DEGREE_SQL = """
WITH e AS (SELECT DISTINCT user_id, follower_id FROM follows
           WHERE follower_id IS NOT NULL AND follower_id <> user_id),
u AS (SELECT user_id AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT follower_id, 0, 1 FROM e)
SELECT id AS user_id, CAST(sum(i) AS BIGINT) AS followers, CAST(sum(o) AS BIGINT) AS following
FROM u GROUP BY id
"""


def run_follower_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follower_degree(follows(spark, tables_dir))


def mutual_follows(rows: DataFrame) -> DataFrame:
    """Unordered pairs that follow each other, as ``user1 < user2``.

    Every distinct edge is keyed by its unordered pair; a pair seen in both
    directions has two distinct edges, so one aggregate finds it.
    """
    edges = (
        rows.where(F.col("follower_id").isNotNull() & (F.col("follower_id") != F.col("user_id")))
        .select("user_id", "follower_id")
        .distinct()
    )
    pairs = edges.groupBy(
        F.least("user_id", "follower_id").alias("user1"), F.greatest("user_id", "follower_id").alias("user2")
    ).agg(F.count("*").alias("directions"))
    return pairs.where(F.col("directions") == 2).select("user1", "user2")


MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT user_id, follower_id FROM follows
           WHERE follower_id IS NOT NULL AND follower_id <> user_id)
SELECT a.follower_id AS user1, a.user_id AS user2 FROM e a JOIN e b
  ON a.follower_id = b.user_id AND a.user_id = b.follower_id
WHERE a.follower_id < a.user_id
"""


def run_mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_follows(follows(spark, tables_dir))


HOP_DISTANCES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows WHERE follower_id IS NOT NULL),
r(vertex, hops) AS (
  SELECT 12::BIGINT, 0
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.vertex WHERE r.hops < 60)
SELECT vertex, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY vertex
"""


def follower_pagerank(rows: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Influence of every account named in the graph: its PageRank, all ranks adding up to 1.

    Accounts pass their rank on to those they follow; accounts that follow nobody pass it on to
    everybody.  Repeated follows count once and self-follows not at all.
    """
    return page_ranks(accounts(rows), follow_edges(rows), damping, tolerance).withColumnRenamed("vertex", "account_id")


def run_follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follower_pagerank(follows(spark, tables_dir))


def follow_suggestions(rows: DataFrame, k: int = 10) -> DataFrame:
    """For every account, the ``k`` accounts it doesn't follow yet that most of those it follows do.

    ``n`` counts the followed accounts that follow the suggested one; ties go to the smaller id.
    """
    found = two_step_counts(follow_edges(rows)).where("start != end and not linked")
    best = top_k_per_group(found, ["start"], [F.col("n").desc(), F.col("end").asc()], k)
    return best.select(F.col("start").alias("account_id"), "rank", F.col("end").alias("suggested_id"), "n")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, user_id AS b FROM follows WHERE follower_id IS NOT NULL AND follower_id <> user_id),
c AS (SELECT x.a, y.b AS c, count(*) AS n FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b GROUP BY 1, 2),
r AS (SELECT a, c, n, row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS r
      FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.a = c.a AND e.b = c.c))
SELECT a AS account_id, CAST(r AS INTEGER) AS rank, c AS suggested_id, CAST(n AS BIGINT) AS n FROM r WHERE r <= 10
"""


def run_follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_suggestions(follows(spark, tables_dir))


def follower_components(rows: DataFrame) -> DataFrame:
    """For every account its island and its circle, each named by its smallest account.

    Follows in any direction join the accounts of an island; those of a circle can all reach one
    another along follows in their own direction.  An account alone is its own island or circle.
    """
    everybody, edges = accounts(rows), follow_edges(rows)
    islands = connected(everybody, edges).withColumnsRenamed({"component": "island_id"})
    circles = strongly_connected(everybody, edges).withColumnsRenamed({"component": "circle_id"})
    return islands.join(circles, "vertex").select(F.col("vertex").alias("account_id"), "island_id", "circle_id")


def run_follower_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follower_components(follows(spark, tables_dir))


FOLLOW_TSV_SCHEMA = "user_id bigint, follower_id bigint"


def load_follow_edges_tsv(spark: SparkSession, path: str, table: str, location: str, buckets: int | None = None) -> DataFrame:
    """Read ``user_id<TAB>follower_id`` lines (empty follower = null) and store them
    bucketed and sorted by follower, replacing an earlier table of that name.

    Joins on follower_id read matching buckets without a shuffle.  ``buckets`` defaults
    to one per TARGET_PARTITION_BYTES of input.  Rows are moved to their bucket before
    the write, so a bucket is one file, or a few where one follower (or null) dominates.
    """
    buckets = buckets or shuffle_partitions_for(input_bytes(spark, path))
    edges = read_delimited(spark, path, FOLLOW_TSV_SCHEMA).hint("rebalance", buckets, F.col("follower_id"))
    edges.write.mode("overwrite").bucketBy(buckets, "follower_id").sortBy("follower_id").option(
        "path", location
    ).saveAsTable(table)
    return spark.table(table)
