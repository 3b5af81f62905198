"""Shards cut from a Hilbert curve through the documents' metadata.

Each metadata dimension is quantised to a cell number, the cells are walked along a
Hilbert curve, and the documents in curve order are cut into runs of equal length.
Neighbours on the curve are neighbours in every dimension, so a run covers a narrow
range of each, and files written per shard can be skipped by filters on any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_dir
from tessera.sources.tables import read_table


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit coordinates, one row a point.

    Going from the highest bit down, each level of the curve exchanges or inverts the
    lower bits of its coordinates; the Gray code of what results, interleaved, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            high = (x[d] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            out = out << 1 | (x[d] >> level) & 1
    return out


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``position``: their place (from 0) in the order of ``keys``.

    The rows are sorted over the whole cluster, and the row counts of the sorted
    partitions, one row each, give every partition's first position.
    """
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()  # partition << 33 | row
    rows = rows.withColumn("part", F.shiftright("place", 33))
    first = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", first.alias("first"))
    position = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(parts), "part").withColumn("position", position).drop("part", "place", "first")


def write_shards(docs: DataFrame, path: str, dimensions: dict[str, Column], shards: int = 8) -> None:
    """Write whole documents in ``shards`` runs of a Hilbert curve; their row counts differ by one at most.

    ``docs`` needs doc_id and text.  A dimension is any column expression with few
    distinct values; these are numbered in order, nulls last, and shrunk to the curve's
    grid.  Ties on the curve go by text checksum and doc_id; equal rows are placed one
    by one.  Files lie in a folder per shard, in curve order, and hold doc_id, text, the
    dimensions, curve and, in ``fields``, all other columns of ``docs``.
    """
    names = list(dimensions)
    others = [F.struct(*rest).alias("fields")] if (rest := [c for c in docs.columns if c not in ("doc_id", "text")]) else []
    staged = scratch_dir(docs.sparkSession, "shard-rows")
    docs.select(
        "doc_id", "text", *[c.alias(n) for n, c in dimensions.items()], *others,
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
    ).write.option("compression", "zstd").parquet(staged)
    docs = docs.sparkSession.read.parquet(staged)

    bits = 60 // max(1, len(names))
    cells = docs.select(*names).distinct()
    for name in names:
        cells = cells.withColumn(f"{name}_cell", F.dense_rank().over(Window.orderBy(F.col(name).asc_nulls_last())) - 1)
    used = cells.agg(*[F.max(f"{n}_cell") for n in names]).first()
    bits = min(bits, max(1, max((v or 0) for v in used).bit_length()))
    # A dimension with few values is stretched, so that all weigh alike on the curve.
    stretched = [(F.col(f"{n}_cell") * ((1 << bits) - 1) / max(1, v or 0)).cast("long") for n, v in zip(names, used)]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(columns), bits))

    cells = cells.select(*[F.col(n).alias(f"{n}_of") for n in names], curve(*stretched).alias("curve")).checkpoint()
    same = [F.col(n).eqNullSafe(F.col(f"{n}_of")) for n in names]
    docs = docs.join(F.broadcast(cells), same).drop(*[f"{n}_of" for n in names])

    # Keys alone are put in order first; the first key of each shard then tells where a document goes.
    keys = ["curve", "text_crc32", "doc_id", "row"]
    order = in_order(docs.select(*keys), *keys)
    count = max(1, order.count())
    shard = F.expr(f"cast((position * {shards}) div {count} as int)")
    first = F.expr(f"((position * {shards}) div {count} * {count} + {shards - 1}) div {shards}")
    starts = order.where(F.col("position") == first).agg(F.collect_list(F.struct(F.struct(*keys).alias("key"), shard.alias("shard"))).alias("starts"))
    passed = F.filter("starts", lambda start: start["key"] <= F.struct(*keys))
    docs = docs.crossJoin(F.broadcast(starts)).withColumn("shard", F.array_max(F.transform(passed, lambda start: start["shard"])))
    docs = docs.drop("starts").repartitionByRange(*keys).sortWithinPartitions("shard", *keys)
    docs.drop("text_crc32", "row").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], shards: int = 8) -> DataFrame:
    """Write documents with :func:`write_shards` to the shared folder and list them from there.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, the dimensions, curve, shard
    and slot (from 0 in each shard).  A null text is empty.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "shards")
    write_shards(docs, path, dimensions, shards)
    kinds = docs.select("doc_id", "text", *[c.alias(n) for n, c in dimensions.items()]).schema
    rows = spark.read.schema(kinds.add("curve", "long").add("shard", "integer")).parquet(path)
    rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))

    # Files are numbered in curve order.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.partitionBy("shard").orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    text = F.coalesce("text", F.lit(""))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *dimensions, "curve", "shard", (F.col("first") + F.col("at")).alias("slot"),
    )


def run_shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` in eight shards by source, language and length."""
    docs = read_table(spark, tables, "documents")
    length = F.floor(4 * F.log2(F.length(F.coalesce("text", F.lit(""))) + F.lit(1)))
    rows = shard_documents(docs, {"source": F.col("source"), "lang": F.col("lang"), "length": length})
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
