"""Packing of token sequences by the sum-of-squares rule.

A document goes where the sum over all residual gaps of the squared number of open
sequences with that gap becomes smallest.  The rule keeps many different gaps open, so
that later documents find one that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder
from tessera.llm.words import bounded, release_memory
from tessera.session import scratch_dir
from tessera.sources.tables import read_table

# Pieces packed together in one task; a group leaves at most a few sequences half full.
GROUP_PIECES = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PLACES = "array<struct<doc_id:long,piece:int,start:long,length:long,offset:long>>"
SEQUENCES = f"sequence_id long, ids binary, pieces {PLACES}"
# Sequences that are put together at once.
TOGETHER = 500


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their ids, which take two bytes each where all of a piece's fit."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "piece", "start", "length", "ids_crc32")] + [("ids", pa.binary())])
    schema = schema.set(1, pa.field("piece", pa.int32()))
    for batch in bounded(batches):
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
            ids = np.append(ids, np.uint32(end_id))
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                data = part.astype("<u2" if part.max() < 1 << 16 else "<u4").tobytes()
                rows.append((doc_id, piece, start, len(part), zlib.crc32(data), data))
        columns = list(zip(*rows)) if rows else [[]] * 6
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given.

    With ``n[g]`` open sequences of gap ``g``, filling a gap ``g`` down to ``h`` changes
    the sum of squares by ``2 * (n[h] - n[g]) + 2``.  Full and new sequences have no
    gap that counts, which takes out their half of that.
    """
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Gap left by each choice: h = 0 .. capacity - length; the last opens a new sequence.
        change = 2 * (count[: capacity - length + 1] - count[length:]) + 2
        change[0] -= 2 * count[0] + 1
        change[-1] -= 1
        change[:-1][count[length:-1] == 0] = 4 * len(lengths)
        left = int(change.argmin())
        gap = left + length
        if gap == capacity:
            at, made = made, made + 1
        else:
            at = open_with[gap].pop()
            count[gap] -= 1
        if left:
            open_with[left].append(at)
            count[left] += 1
        sequence[i], offset[i] = at, capacity - gap
    return sequence, offset


def _place(group: pa.Table, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of a group."""
    lengths = group["length"].to_numpy()
    keys = [group[n].to_numpy() for n in ("ids_crc32", "piece")] + [group["doc_id"].fill_null(-1).to_numpy(), lengths]
    by_id = np.lexsort(keys)
    # The rule suits a random order; few pieces can do better from the longest down.
    orders = np.random.default_rng(0).permutation(by_id), by_id[::-1]
    tried = [(order, *sum_of_squares(lengths[order], capacity)) for order in orders]
    order, *placed = min(tried, key=lambda x: x[1].max())
    sequence, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    sequence[order], offset[order] = placed
    return sequence, offset


def _join(group: int, batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """The sequences of a group, from its pieces."""
    encoder.cache_clear()  # all texts are encoded by now, and the words it remembers take much room
    release_memory()
    pieces = pa.Table.from_batches(batches)
    sequence, offset = _place(pieces, capacity)
    order = np.lexsort((offset, sequence))
    limits = np.searchsorted(sequence[order], np.arange(sequence.max() + 2))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())])
    for first in range(0, len(limits) - 1, TOGETHER):
        cuts = limits[first : first + TOGETHER + 1]
        at = order[cuts[0] : cuts[-1]]
        part = pieces.take(pa.array(at)).combine_chunks()
        wide = [
            np.frombuffer(data.as_buffer(), "<u2" if len(data.as_buffer()) == 2 * length else "<u4").astype("<u4").tobytes()
            for data, length in zip(part["ids"], part["length"].to_pylist())
        ]
        cuts = cuts - cuts[0]
        ids = [b"".join(wide[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        places = [part[f.name].combine_chunks() for f in list(schema)[:-1]] + [pa.array(offset[at])]
        places = pa.StructArray.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in places], fields=list(schema))
        number = group << 32 | np.arange(first, first + len(ids))
        yield pa.record_batch(
            [pa.array(number), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), places)],
            names=["sequence_id", "ids", "pieces"],
        )


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """All documents (doc_id, text) as sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null text is empty.  Only documents
    longer than a sequence are cut.  Returns sequence_id, ids (as little-endian 32-bit
    integers) and pieces: by offset in the sequence, each piece's doc_id, number in its
    document, start (the document's ids before it), length and offset.  Rows that repeat
    a doc_id are packed one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    # Tokens of two bytes or more on average are assumed; the number of groups needn't be exact.
    pieces = F.ceil((F.coalesce(F.octet_length("text"), F.lit(0)) + 1) / (2 * capacity))
    groups = max(1, round((docs.agg(F.sum(pieces)).first()[0] or 0) / GROUP_PIECES))

    def join(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _join(key[0].as_py(), batches, capacity)
        release_memory()  # the worker may wait for its next task for long

    rows = docs.mapInArrow(partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity), PIECES)
    # The checksum deals out rows that share a doc_id, or have none.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    return rows.groupBy("group").applyInArrow(join, SEQUENCES)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, keep_ids: bool = False
) -> DataFrame:
    """Write the sequences of :func:`pack_sequences` to the shared folder and list their pieces from there.

    Returns per piece doc_id, piece, start, length, ids_crc32 (over little-endian 32-bit
    ids), ids (with ``keep_ids``, as such bytes, else null), sequence_id and offset.
    """
    path = scratch_dir(docs.sparkSession, "sequences")
    pack_sequences(docs, tokenizer, end_id, capacity).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.schema(SEQUENCES).parquet(path).select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    kept = ids if keep_ids else F.lit(None).cast("binary")
    return rows.select("p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), kept.alias("ids"), "sequence_id", "p.offset")


def run_pack_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables, "documents"), path).drop("ids")
