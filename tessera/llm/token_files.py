"""Token ids in ORC files, ordered by document.

ORC stores integers in runs and bit-packed blocks, keeps minimum and maximum per stripe
and row group, and can add Bloom filters.  A reader takes stripes in parallel, and a
lookup of a few document ids opens only the row groups that may hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder
from tessera.session import scratch_dir
from tessera.sources.tables import read_table

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.append(ids, np.uint32(end_id)) for ids in encoder(tokenizer).encode(batch.column(1).to_pylist())]
        limits = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        flat = np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)
        for a in range(0, len(found), 500):  # small batches: an array column is limited to 2**31 ids
            b = min(a + 500, len(found))
            part = pa.ListArray.from_arrays(pa.array(limits[a : b + 1] - limits[a], pa.int32()), pa.array(flat[limits[a] : limits[b]]))
            yield pa.record_batch([batch.column(0).slice(a, b - a), part], names=["doc_id", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write (doc_id, ids) to ORC files in ascending doc_id order.

    Each document's ids end with ``end_id``; a null text is empty.  Files hold
    consecutive ranges of doc_id, null first.  Texts are moved before they are
    encoded, so each is encoded once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    docs = docs.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), "doc_id long, ids array<int>")
    docs.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of the files under ``path``; filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        values, limits = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(limits[:-1], limits[1:])]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(np.diff(limits).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["file", "doc_id", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole id stream, read back from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (over little-endian 32-bit ids).  Rows that repeat a doc_id follow one another.
    """
    files = read_token_files(spark, path).select(F.col("_metadata.file_path").alias("file"), "doc_id", "ids")
    rows = files.mapInArrow(_sum_up, "file string, doc_id long, n_tokens long, ids_crc32 long").checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("file").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum("n_tokens").alias("n"))
    by_range = Window.orderBy(F.col("least").asc_nulls_first(), F.col("most").asc_nulls_first(), "file").rowsBetween(*earlier)
    totals = totals.select("file", F.coalesce(F.sum("n").over(by_range), F.lit(0)).alias("first"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens").rowsBetween(*earlier)
    start = F.col("first") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))
    # One row per file, and the writer makes one file per shuffle partition.
    return rows.join(F.broadcast(totals), "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files and list them from there; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer, end_id=2)
    return token_index(spark, path)
