"""Topic sinks: each row goes to the topic it names.

Offline, a topic store is a Parquet folder partitioned by ``batch_no`` and
``topic``; writing a batch replaces only that batch's partitions (dynamic
partition overwrite), so a retried batch never publishes twice.  With a
message broker, pass ``fmt="kafka"`` and the broker options; Spark's Kafka
writer takes the ``topic`` and ``value`` columns as they are, but it
delivers at least once, so consumers must tolerate a repeated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "value string, batch_no int, topic string"


def write_topics(messages: DataFrame, root: str, fmt: str = "parquet", **options: str) -> None:
    """Publish ``batch_no, topic, value`` rows."""
    if fmt == "kafka":
        messages.select("topic", "value").write.format("kafka").options(**options).save()
        return
    (
        messages.select("value", "batch_no", "topic")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_no", "topic")
        .format(fmt)
        .save(root)
    )


def read_topics(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All messages from the earliest on, as ``value, batch_no, topic``."""
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).load(root)
