"""Shared-friend counts computed inside each batch of a friend-list stream.

Rows of different batches never pair.  Each batch's pair counts are written
to that batch's own folder (replaced on retry), and the running result is
the sum over all folders, so a batch counts exactly once and nothing is cut
to a top-k before the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.topk import top_k
from tessera.plans.friends import common_friends_by_batch, pair_order
from tessera.streaming.files import drain, file_stream, read_result, write_per_epoch

FRIEND_SCHEMA = "user_id bigint, friends array<bigint>, batch_no int"


def batch_pair_counts(batch: DataFrame, epoch: int) -> DataFrame:
    """Pair counts of one micro-batch (rows pair only within their batch number)."""
    return common_friends_by_batch(batch).withColumn("epoch", F.lit(epoch))


def common_friends_stream(
    spark: SparkSession, source: str, work: str, k: int = 50, files_per_batch: int = 1
) -> DataFrame:
    """Drain the friend-list files in ``source``; top ``k`` pairs by summed per-batch counts."""
    deltas = f"{work}/deltas"
    sink = write_per_epoch(deltas)
    stream = file_stream(spark, source, FRIEND_SCHEMA, files_per_batch=files_per_batch)
    drain(
        spark,
        stream.writeStream.foreachBatch(lambda batch, epoch: sink(batch_pair_counts(batch, epoch), epoch)),
        f"{work}/checkpoint",
    )
    return summed_pairs(spark, deltas, k)


def summed_pairs(spark: SparkSession, deltas: str, k: int = 50) -> DataFrame:
    counts = read_result(spark, deltas, "batch_no int, user1 bigint, user2 bigint, n bigint, epoch int")
    total = counts.groupBy("user1", "user2").agg(F.sum("n").alias("n"))
    return top_k(total.select("n", "user1", "user2"), pair_order(), k)
