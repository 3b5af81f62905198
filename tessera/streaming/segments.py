"""Running audience reach over a stream of visit files, and its publication to topics.

Visit files arrive one per batch.  Malformed lines are dropped from the
counts, not fatal.  State is one aggregation row per segment and never
expires (records carry no event time): the estimated job keeps a fixed-size
HyperLogLog sketch per segment; the exact job keeps the set of distinct
``(segment, uid)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.segments import SEGMENT_RULES, mask_segments, parse_visits, segment_mask
from tessera.sources.topics import read_topics, write_topics
from tessera.streaming.files import drain, file_stream, overwrite_each_batch, read_result, write_per_epoch

VISIT_SCHEMA = "line_id bigint, batch_no int, line string"
# log2 of the sketch size: 2^14 buckets give a relative standard error of about 0.8%.
SKETCH_LG_K = 14
LINES_KEY = "__lines__"
# The sketch jobs keep one state row per segment rule (plus one progress row).
SKETCH_STATE_PARTITIONS = len(SEGMENT_RULES) + 1


def _segment_rows(visits: DataFrame) -> DataFrame:
    parsed = parse_visits(visits)
    valid = parsed.where(F.col("problem").isNull()).withColumn("mask", segment_mask(F.col("agent")))
    return valid.select("batch_no", "uid", F.explode(mask_segments(F.col("mask"))).alias("segment"))


def visit_stream(spark: SparkSession, source: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Visit lines arriving as Parquet rows or as plain text files."""
    if fmt != "text":
        return file_stream(spark, source, VISIT_SCHEMA, fmt, files_per_batch)
    lines = file_stream(spark, source, "value string", "text", files_per_batch)
    return lines.select(F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("int").alias("batch_no"), F.col("value").alias("line"))


def estimated_reach(stream: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Streaming ``segment, users`` with one sketch of visitor ids per segment."""
    sketches = _segment_rows(stream).groupBy("segment").agg(F.hll_sketch_agg("uid", lg_k).alias("sketch"))
    return sketches.select("segment", F.hll_sketch_estimate("sketch").cast("double").alias("users"))


def new_pairs(stream: DataFrame) -> DataFrame:
    """Streaming ``(segment, uid)`` pairs, each emitted once: in the batch where it first appears."""
    return _segment_rows(stream).select("segment", "uid").dropDuplicates(["segment", "uid"])


def segment_reach_stream(
    spark: SparkSession, source: str, work: str, exact: bool = False, files_per_batch: int = 1, fmt: str = "parquet",
    state_partitions: int | None = None,
) -> DataFrame:
    """Drain the visit files in ``source`` and return the final per-segment counts.

    Estimated: one sketch per segment in streaming state, and the whole
    running result replaces the result table after every batch.  Exact: the
    only state is the set of ``(segment, uid)`` pairs seen; each batch writes
    how many new pairs it found per segment to its own epoch folder, and the
    running count is the sum over those folders.  Either way the checkpoint
    under ``work`` makes a rerun resume where the last one stopped.  With
    ``fmt="text"`` the files hold the plain visit lines.  ``state_partitions`` should suit
    the number of visitors that an exact stream will ever see; sketches need few.
    """
    stream = visit_stream(spark, source, files_per_batch, fmt)
    if exact:
        deltas = f"{work}/deltas"
        sink = write_per_epoch(deltas)

        def count_new(batch: DataFrame, epoch: int) -> None:
            sink(batch.groupBy("segment").agg(F.count("*").alias("users")), epoch)

        writer = new_pairs(stream).writeStream.outputMode("append").foreachBatch(count_new)
        drain(spark, writer, f"{work}/checkpoint", state_partitions=state_partitions)
        counted = read_result(spark, deltas, "segment string, users bigint, epoch int")
        return counted.groupBy("segment").agg(F.sum("users").alias("users"))
    out = f"{work}/result"
    drain(
        spark,
        estimated_reach(stream).writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out)),
        f"{work}/checkpoint",
        state_partitions=state_partitions or SKETCH_STATE_PARTITIONS,
    )
    return read_result(spark, out, "segment string, users double")


def reach_with_progress(stream: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per-segment sketches plus one progress row that tells whether the newest
    batch held a valid line.

    The progress row (``key = '__lines__'``) records the greatest batch number
    seen on any line and on a valid line; when they are equal, the batch just
    processed had a valid line.
    """
    parsed = parse_visits(stream)
    valid = F.col("problem").isNull()
    rows = parsed.withColumn("mask", F.when(valid, segment_mask(F.col("agent")))).select(
        "batch_no",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(LINES_KEY).alias("key"), F.lit(None).cast("string").alias("uid"), valid.alias("valid"))),
                F.transform(
                    F.coalesce(mask_segments(F.col("mask")), F.array().cast("array<string>")),
                    lambda s: F.struct(s.alias("key"), F.col("uid").alias("uid"), F.lit(True).alias("valid")),
                ),
            )
        ).alias("r"),
    )
    return rows.groupBy(F.col("r.key").alias("key")).agg(
        F.hll_sketch_agg("r.uid", lg_k).alias("sketch"),
        F.max("batch_no").alias("last_batch"),
        F.max(F.when(F.col("r.valid"), F.col("batch_no"))).alias("last_valid_batch"),
    )


def publish_batch(topics: str, fmt: str = "parquet", **options: str):
    """``foreachBatch`` function publishing running counts after a batch with valid lines.

    One message per segment with a non-zero count; the value is the count as
    a decimal string.  Messages are written to the batch's own partition of
    the topic sink, so a retried batch replaces its messages instead of
    adding to them.  ``options`` go to the topic writer, such as a broker's address.
    """

    def publish(state: DataFrame, _epoch: int) -> None:
        # The state holds one row per segment rule plus the progress row, so it is
        # read whole; reading every partition also lets the state store commit.
        rows = state.select(
            "key", "last_batch", "last_valid_batch", F.hll_sketch_estimate("sketch").alias("count")
        ).collect()
        progress = next((r for r in rows if r.key == LINES_KEY), None)
        if progress is None or progress.last_valid_batch is None or progress.last_valid_batch != progress.last_batch:
            return
        messages = [
            (int(progress.last_batch), r.key, str(r["count"]))
            for r in rows
            if r.key != LINES_KEY and r["count"] and r["count"] > 0
        ]
        if messages:
            spark = state.sparkSession
            write_topics(spark.createDataFrame(messages, "batch_no int, topic string, value string"), topics, fmt, **options)

    return publish


def publish_segment_reach(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the visit files and publish every running count after each batch.

    Returns the published messages as ``batch_no, topic, users``.
    """
    stream = file_stream(spark, source, VISIT_SCHEMA, files_per_batch=files_per_batch)
    topics = f"{work}/topics"
    drain(
        spark,
        reach_with_progress(stream).writeStream.outputMode("complete").foreachBatch(publish_batch(topics)),
        f"{work}/checkpoint",
        state_partitions=SKETCH_STATE_PARTITIONS,
    )
    return read_topics(spark, topics).select(
        "batch_no", "topic", F.col("value").cast("double").alias("users")
    )


def topic_message_counts(spark: SparkSession, topics: str) -> DataFrame:
    """Messages per topic, read from the earliest one."""
    return read_topics(spark, topics).groupBy("topic").agg(F.count("*").alias("messages"))
