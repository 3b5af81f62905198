"""File-stream plumbing shared by the streaming jobs.

A stream is a folder that receives files; each micro-batch takes the next
``files_per_batch`` files in modification-time order.  Jobs are drained with
``trigger(availableNow=True)``: everything present when the query starts is
processed (in as many batches as the rate limit needs) and the query then
stops by itself.  The checkpoint folder holds offsets and operator state, so
starting the same query again with the same checkpoint resumes after the
last committed batch and never counts a file twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


# A file may be this much older than the newest one seen and still be read.  Spark's
# default of a week silently skips files that arrive late with an old time.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """A streaming DataFrame over files arriving in ``path`` (schema declared, never inferred)."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .load(path)
    )


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle partitions for the duration of the block.

    A stateful stream fixes its number of state partitions when it first
    runs (later restarts read it from the checkpoint), so a job whose state
    has a known, small number of keys runs with that many.  The session
    setting changes for the whole block, so other queries sharing the
    session at the same time see it too.
    """
    if not n:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def default_state_partitions(spark: SparkSession) -> int:
    """Partitions for a stream's state and per-batch shuffles.

    The number is fixed when a stream first starts.  On a cluster it is the session's
    shuffle partitions: executors may still be joining, so their number says nothing
    about the load to come.  A local session has all its task slots from the start, and
    more partitions than slots would only add work to every micro-batch.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return min(partitions, sc.defaultParallelism) if sc.master.startswith("local") else partitions


def drain(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a stream over all files present now, batch by batch, and wait for it to stop.

    ``state_partitions`` applies when the query first starts (see
    :func:`default_state_partitions`); a resumed query keeps the number
    recorded in its checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    # ``spark`` must be the session the streaming DataFrame was built on.  The stream copies
    # the session settings on its own thread after start() returns, so the partition setting
    # is held until the drained query has stopped.
    with shuffle_partitions(spark, state_partitions or default_state_partitions(spark)):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_running(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a stream that looks for new files every ``interval`` (such as ``"10 seconds"``) until it is stopped.

    The caller stops the returned query.  The partition setting is held until the
    first batch has begun, when the stream has copied the session's settings.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    with shuffle_partitions(spark, state_partitions or default_state_partitions(spark)):
        query = writer.start()
        query.processAllAvailable()
    return query


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it never had a batch."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_each_batch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that replaces ``path`` with the batch's rows.

    Used with ``complete`` output mode, where every batch carries the whole
    result; a retried batch writes the same rows again.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)

    return write


def write_per_epoch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to its own ``epoch=<id>`` folder.

    A retried epoch overwrites its own folder and nothing else, so the union
    of all folders counts every batch exactly once.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/epoch={epoch}")

    return write
