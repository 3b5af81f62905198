"""Shared-friend statistics over friend lists.

``friend_lists`` rows are ``(user_id, friends array<bigint>, batch_no)``; a
user may have several rows, in one batch or in several.  Pair counts come
from :func:`tessera.operators.pairs.shared_member_counts`, which splits
popular friends into blocks so that no task holds a quadratic pair list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pairs import shared_member_counts
from tessera.operators.topk import top_k
from tessera.sources.tables import read_table


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists")


def memberships(lists: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One ``(keys..., user_id, friend)`` row per listed friend; null or empty lists give none."""
    return lists.select(*keys, "user_id", F.explode("friends").alias("friend"))


def pair_order():
    return [F.col("n").desc(), F.col("user1").asc(), F.col("user2").asc()]


def shared_friend_pairs(lists: DataFrame) -> DataFrame:
    """``user1, user2, n`` over all rows, a user's rows combined, batches ignored."""
    counts = shared_member_counts(memberships(lists), "user_id", "friend")
    return counts.select("n", F.col("owner1").alias("user1"), F.col("owner2").alias("user2"))


def common_friends(lists: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` user pairs sharing the most distinct friends."""
    return top_k(shared_friend_pairs(lists), pair_order(), k)


COMMON_FRIENDS_SQL = """
WITH m AS (SELECT DISTINCT user_id AS u, unnest(friends) AS f FROM friend_lists)
SELECT CAST(count(*) AS BIGINT) AS n, a.u AS user1, b.u AS user2
FROM m a JOIN m b ON a.f = b.f AND a.u < b.u
GROUP BY a.u, b.u ORDER BY n DESC, user1, user2 LIMIT 50
"""


def run_common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_friends(friend_lists(spark, tables_dir))


def common_friends_by_batch(lists: DataFrame) -> DataFrame:
    """Shared-friend counts per user pair inside each batch."""
    counts = shared_member_counts(memberships(lists, ("batch_no",)), "user_id", "friend", keys=["batch_no"])
    return counts.select("batch_no", F.col("owner1").alias("user1"), F.col("owner2").alias("user2"), "n")


COMMON_FRIENDS_BY_BATCH_SQL = """
WITH m AS (SELECT DISTINCT batch_no, user_id AS u, unnest(friends) AS f FROM friend_lists)
SELECT a.batch_no, a.u AS user1, b.u AS user2, CAST(count(*) AS BIGINT) AS n
FROM m a JOIN m b ON a.batch_no = b.batch_no AND a.f = b.f AND a.u < b.u
GROUP BY a.batch_no, a.u, b.u
"""


def run_common_friends_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_friends_by_batch(friend_lists(spark, tables_dir))


def popular_friends(lists: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts listed as a friend by the most distinct users."""
    pairs = memberships(lists).distinct()
    counts = pairs.groupBy(F.col("friend").alias("friend_id")).agg(F.count("*").alias("users"))
    return top_k(counts, [F.col("users").desc(), F.col("friend_id").asc()], k)


POPULAR_FRIENDS_SQL = """
WITH m AS (SELECT DISTINCT user_id AS u, unnest(friends) AS f FROM friend_lists)
SELECT f AS friend_id, CAST(count(*) AS BIGINT) AS users FROM m
GROUP BY f ORDER BY users DESC, friend_id ASC LIMIT 20
"""


def run_popular_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_friends(friend_lists(spark, tables_dir))
