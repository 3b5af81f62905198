"""Near-duplicate documents by SuperMinHash signatures, verified on full shingle sets.

SuperMinHash gives every shingle one pseudo-random permutation of the signature's
slots; the shingle offers its first slot a value in [0, 1), its second one in [1, 2)
and so on, and each slot keeps its least offer.  The ranks of one shingle are so
correlated over the slots, which lowers the variance of the similarity estimate, and
once every slot is filled no later offer can win, so the work stops early.

The signature is cut into bands.  Documents that share a band are candidates:

1. Documents with equal shingle sets form a class; only its smallest id goes on.
2. Every member of a band's bucket is compared with the bucket's smallest id, its
   centre, on full sets.  A large group of near copies costs one comparison a member.
3. Members that did not link to their centre are compared with the other members of
   the same centre, in blocks.  Jaccard distance is a metric, so only members whose
   distances to the centre differ by no more than the link distance can be linked:
   members are dealt into rings by distance, and only neighbouring rings meet.
4. The links found are joined to groups by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components, union_find
from tessera.llm.words import bounded, mix, shingle_sets
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Two documents of similarity s share no band with probability (1 - s**ROWS)**BANDS:
# 2e-5 at 0.85 and 5e-4 at 0.8.
ROWS, BANDS = 6, 25
# Members of one centre that meet in a task.
BLOCK = 1000
# Bits of the fixed-size filter that tells which documents may need their full sets.
FILTER_BITS = 1 << 23
# Shingles whose signatures are made together.
TOGETHER = 100_000

_STRETCH = 0xFF51AFD7ED558CCD

SIGNED = "doc_id long, n_shingles long, set_key string, bands array<long>"
SETS = "doc_id long, shingles binary"


def super_min_hash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """A row of ``slots`` values per set of 64-bit shingle hashes: each value holds its rank, then a random part.

    All sets go through the ranks together; a set leaves once its slots are filled.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    signatures = np.full((len(sets), slots), empty)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for rank in range(slots):
        draw = mix(shingles + np.uint64((2 * rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        offer = (np.uint64(rank) << np.uint64(48)) | (draw * np.uint64(_STRETCH) >> np.uint64(16))
        np.minimum.at(signatures.reshape(-1), owner * slots + slot, offer)
        open_ = (signatures == empty).any(axis=1)[owner]
        if not open_.any():
            break
        if order is None:  # only texts with an open slot need their shingles' permutations
            order = np.tile(np.arange(slots, dtype=np.int16), (int(open_.sum()), 1))
            order[np.arange(len(order)), pick[open_]] = 0
        elif not open_.all():
            order = order[open_]
        shingles, owner, rows = shingles[open_], owner[open_], np.arange(int(open_.sum()))
    return signatures


def _together(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    group, size = [], 0
    for shingles in sets:
        group.append(shingles)
        size += len(shingles)
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


def _sign(batches: Iterator[pa.RecordBatch], width: int, rows: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        sizes, keys, hashes = [], [], []
        for sets in _together(shingle_sets(batch.column(1), width)):
            signatures = super_min_hash(sets, rows * bands).reshape(-1, bands, rows)
            found = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
            for k in range(rows):
                found = mix(found + signatures[:, :, k])
            for shingles, band in zip(sets, found.view(np.int64)):
                sizes.append(len(shingles))
                spread = mix(shingles + np.uint64(11))
                sums = (len(shingles), int(shingles.sum()), int(spread.sum()), int(np.bitwise_xor.reduce(spread)))
                keys.append("%x.%x.%x.%x" % sums if len(shingles) else None)
                hashes.append(band if len(shingles) else None)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(hashes, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _filter_slots(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = np.unique(_filter_slots(batch.column(0).to_numpy()))
        words, at = np.unique(slots >> 5, return_inverse=True)
        bits = np.zeros(len(words), dtype=np.int64)
        np.bitwise_or.at(bits, at, np.int64(1) << (slots & 31))
        yield pa.record_batch([pa.array(words), pa.array(bits)], names=["word", "bits"])


def _sets(batches: Iterator[pa.RecordBatch], width: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        batch = batch.filter(batch.column(0).is_valid())
        slots = _filter_slots(batch.column(0).to_numpy())
        batch = batch.filter(pa.array((marks[slots >> 5] >> (slots & 31)) & 1 == 1))
        sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _linked(common: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + other - common)


def _to_centre(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each member links to its centre, and its ring: its distance in steps of the link distance."""
    step = (100 - percent) / 100 * 1.0001 + 1e-9
    for batch in batches:
        out = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            at = np.searchsorted(b, a)
            at[at == len(b)] = 0
            common = int((b[at] == a).sum())
            out.append((bool(_linked(common, len(a), len(b), percent)), int((1 - common / (len(a) + len(b) - common)) / step)))
        linked, ring = zip(*out) if out else ((), ())
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(ring, pa.int32())],
            names=["centre", "doc_id", "linked", "ring"],
        )


def _within(group: pa.Table, percent: int) -> pa.Table:
    """Links between a block of members without a link to their centre and a block of other members."""
    ids, loose = group["doc_id"].to_numpy(), group["loose"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
    left, right = np.flatnonzero(loose), np.flatnonzero(~loose)
    found = []
    if len(left) and len(right):
        values = np.concatenate([sets[i] for i in left])
        owner = np.repeat(np.arange(len(left)), [len(sets[i]) for i in left])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        sizes = np.array([len(sets[i]) for i in left])
        for j in right:
            low, high = np.searchsorted(values, sets[j], "left"), np.searchsorted(values, sets[j], "right")
            n = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(left))
            for i in np.flatnonzero(_linked(common, sizes, len(sets[j]), percent)):
                if ids[left[i]] != ids[j]:
                    found.append((ids[left[i]], ids[j]))
    links = union_find(np.array(found, dtype=np.int64).reshape(-1, 2))
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _candidate_links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links (a, b) between the classes' smallest ids that join every group of linked classes."""
    spark = docs.sparkSession
    shared = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = shared.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    near = shared.join(buckets, "band").where("doc_id <> centre").select("centre", "doc_id").distinct().checkpoint()

    marks = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    ids = near.select("doc_id").union(near.select("centre")).distinct()
    for row in ids.mapInArrow(_mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        marks[row.word] = row.bits  # at most FILTER_BITS / 32 rows, whatever the input
    sets = docs.mapInArrow(partial(_sets, width=width, marks=marks), SETS).dropDuplicates(["doc_id"]).join(ids, "doc_id", "left_semi")
    sets = sets.checkpoint()

    pairs = near.join(sets, "doc_id").join(sets.toDF("centre", "centre_shingles"), "centre")
    pairs = pairs.select("centre", "doc_id", "shingles", "centre_shingles")
    checked = pairs.mapInArrow(partial(_to_centre, percent=percent), "centre long, doc_id long, linked boolean, ring int")
    checked = checked.checkpoint()

    # Loose members of a ring meet all members of the ring itself and of its neighbours.
    rings = checked.groupBy("centre", "ring").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("loose_members"))
    deals = rings.select("centre", "ring", "loose_members", F.explode(F.expr("array(ring - 1, ring, ring + 1)")).alias("other"))
    deals = deals.where("loose_members > 0").join(
        rings.select("centre", F.col("ring").alias("other"), "members"), ["centre", "other"]
    )
    deals = deals.where("ring <> other or members > 1")
    blocks = lambda n: F.ceil(F.col(n) / F.lit(BLOCK)).cast("int")
    deals = deals.select("centre", "ring", "other", blocks("loose_members").alias("i_blocks"), blocks("members").alias("j_blocks"))
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = checked.where("not linked").join(deals, ["centre", "ring"])
    left = left.select("centre", "ring", "other", block("i_blocks").alias("i"), every("j_blocks").alias("j"), "doc_id", F.lit(True).alias("loose"))
    right = checked.select("centre", F.col("ring").alias("other"), "doc_id").join(deals, ["centre", "other"])
    right = right.select("centre", "ring", "other", every("i_blocks").alias("i"), block("j_blocks").alias("j"), "doc_id", F.lit(False).alias("loose"))
    inner = left.union(right).join(sets, "doc_id").groupBy("centre", "ring", "other", "i", "j")
    inner = inner.applyInArrow(lambda members: _within(members, percent), "a long, b long")
    return checked.where("linked").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).union(inner)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns per row
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (doc_id = component_id).  A text without words has no shingles and no links,
    one with fewer words than ``width`` counts as a single shingle.  Rows that repeat a
    doc_id share its group.  A row without doc_id has no component and is kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    signed = docs.mapInArrow(partial(_sign, width=width, rows=ROWS, bands=BANDS), SIGNED).checkpoint()
    filled = signed.where("doc_id is not null and set_key is not null")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    first = filled.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    groups = components(_candidate_links(docs, first.select("doc_id", "bands"), width, percent))
    named = classes.join(groups, classes.class_id == groups.id, "left")
    named = named.select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    out = signed.join(named, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at 85 % of common three-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)
