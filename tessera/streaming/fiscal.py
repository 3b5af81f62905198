"""Streams over the cash-register feed, in arrival order.

A resent document can arrive again in a later batch, so both jobs keep the
ids already seen in streaming state (deduplication without a watermark:
exact, with state that grows with the number of documents; use the RocksDB
state store provider for large feeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.fiscal import RECEIPT, documents
from tessera.streaming.files import drain, file_stream, overwrite_each_batch, read_result

STORED_COLUMNS = ["document_id", "kkt_reg_id", "inn", "subtype", "ts_ms", "amount", "received_ms"]


def running_receipt_totals(stream: DataFrame) -> DataFrame:
    """Streaming receipts and receipt total per taxpayer, each document counted once."""
    receipts = documents(stream).where((F.col("subtype") == RECEIPT) & F.col("inn").isNotNull())
    once = receipts.select("document_id", "inn", "amount").dropDuplicates(["document_id"])
    return once.groupBy("inn").agg(F.count("*").alias("receipts"), F.sum("amount").alias("total"))


def taxpayer_running_totals_stream(
    spark: SparkSession, source: str, schema: StructType, work: str, files_per_batch: int = 1, state_partitions: int | None = None
) -> DataFrame:
    """Drain the feed files in ``source``; return the final running totals.

    ``state_partitions`` should suit the number of documents that the stream will ever see.
    """
    out = f"{work}/result"
    stream = file_stream(spark, source, schema, files_per_batch=files_per_batch)
    drain(
        spark,
        running_receipt_totals(stream).writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out)),
        f"{work}/checkpoint",
        state_partitions=state_partitions,
    )
    return read_result(spark, out, "inn string, receipts bigint, total bigint")


def deduplicated_documents(stream: DataFrame) -> DataFrame:
    return documents(stream).select(*STORED_COLUMNS).dropDuplicates(["document_id"])


def fiscal_docs_stream_dedup(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each new document once to the Parquet table at ``table``.

    The file sink records committed files in its own log, so a batch that is
    retried after a failure is not appended twice, and documents already
    written are dropped by the deduplication state.  ``state_partitions`` should suit
    the number of documents that the stream will ever see.
    """
    stream = file_stream(spark, source, schema, files_per_batch=files_per_batch)
    once = deduplicated_documents(stream)
    writer = once.writeStream.outputMode("append").format("parquet").option("path", table)
    drain(spark, writer, checkpoint, state_partitions=state_partitions)
    return read_result(spark, table, once.schema)
