"""Merkle manifest of a dataset, with upper proofs gathered by butterfly exchange.

Every document is a leaf, every source a tree over its documents, and the dataset a tree over
its sources; each node is the hash of up to FANOUT nodes below it.  A block of consecutive
leaves is hashed in one task.  Then groups of FANOUT neighbouring blocks swap the roots of the
subtrees they know, round by round: after each round a block knows the root of FANOUT times as
many leaves.  Every block hashes its own ancestors, so none waits for another to send proofs
down, and the number of rounds grows with the logarithm of the number of documents.

Digests are lower-case hexadecimal SHA-256, and a node hashes its children's digests as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

FANOUT = 16
# Tree levels within a block: FANOUT ** LEVELS leaves.
LEVELS = 3


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _place_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their tree and place, and one row per tree: (source, tree, size).

    ``tree`` numbers the sources in order.  Leaves are sorted by range, so that neither a large
    source nor many small ones meet in one task; numbers come from the sizes of the ranges.
    """
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf", "received")]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    runs = rows.groupBy("source", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_source = Window.partitionBy("source")
    before = F.sum("n").over(of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("size", F.sum("n").over(of_source)).checkpoint()
    # A source is numbered where its first run lies: by range, then within the range.
    heads = runs.where("before = 0")
    ranges = heads.groupBy("part").agg(F.count("*").alias("heads"))  # one row per range
    earlier = F.sum("heads").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1
    trees = heads.join(ranges, "part").select("source", number.alias("tree"), "size").checkpoint()
    runs = runs.drop("size").alias("r").join(trees.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    runs = runs.select(F.col("r.part").alias("run_part"), F.col("r.source").alias("run_source"), "tree", "size", (F.col("before") - F.col("first")).alias("shift"))
    here = (F.col("part") == F.col("run_part")) & F.col("source").eqNullSafe(F.col("run_source"))
    rows = rows.join(runs, here).select("source", "tree", "size", (F.col("at") + F.col("shift")).alias("place"), "doc_id", "leaf", "received")
    return rows, trees


def _raise_nodes(nodes: Column) -> Column:
    """The next level: one digest for every FANOUT consecutive nodes."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _exchange(state: DataFrame, members: int) -> DataFrame:
    """Swap subtree roots until every member of every tree knows its tree's root.

    ``state`` has tree, member (from 0), members (of that tree) and node, the root of the
    member's own subtree; ``members`` is the most there are in a tree.  Returns tree, member, node
    (the tree's root) and proof: per round, the member's place and all nodes of its group.

    Before a round every member knows the root of its aligned run of ``width`` members, and
    sends it to one member of each other run in its group, chosen by its place in the run.  A
    last run may be shorter; its members then each serve several of a full run.
    """
    state = state.withColumn("proof", F.expr("cast(array() as array<struct<place:int,nodes:array<string>>>)"))
    width = 1
    while width < members:
        run = F.floor(F.col("member") / width)
        group = F.floor(F.col("member") / (width * FANOUT))
        start = run * width
        full = F.least(F.lit(width), F.col("members") - start)
        last_run = F.least(group * FANOUT + FANOUT - 1, F.floor((F.col("members") - 1) / width))
        offset = F.col("member") - start

        def receivers(r: Column) -> Column:
            # Members of run r whose place in it is this member's, modulo the size of this run.
            there = F.least(F.lit(width), F.col("members") - r * width)
            return F.when(r == run, F.array(F.col("member"))).when(
                offset < there, F.sequence(r * width + offset, r * width + there - 1, full)
            ).otherwise(F.expr("cast(array() as array<bigint>)"))

        to = F.when(F.col("members") > width, F.flatten(F.transform(F.sequence(group * FANOUT, last_run), receivers)))
        sent = state.select(
            "tree", "members", "member", "node", "proof", (run % FANOUT).cast("int").alias("place"),
            F.explode(F.coalesce(to, F.array("member"))).alias("to"),
        )
        own = F.col("to") == F.col("member")
        met = sent.groupBy("tree", F.col("to").alias("member")).agg(
            F.max("members").alias("members"), F.array_sort(F.collect_list(F.struct("place", "node"))).alias("met"),
            F.max(F.when(own, F.col("place"))).alias("place"), F.first(F.when(own, F.col("proof")), ignorenulls=True).alias("proof"),
        )
        nodes, higher = F.col("met.node"), F.col("members") > width
        state = met.select(
            "tree", "member", "members", F.when(higher, F.sha2(F.array_join(nodes, ""), 256)).otherwise(nodes[0]).alias("node"),
            F.when(higher, F.array_append("proof", F.struct("place", nodes.alias("nodes")))).otherwise(F.col("proof")).alias("proof"),
        )
        width *= FANOUT
    return state.drop("members")


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of all rows of ``leaves``: doc_id, source, leaf, and received, a digest to verify later.

    One row per block: source, first (its first leaf's place in the source), height (tree levels
    within the block), documents (doc_id, leaf, received in order), proof (per level above the block, its
    place among the group's nodes), subroot (of the source) and root (of the dataset).  Leaves of a
    source ascend by doc_id, null first, equal ones by digest; sources ascend, null first.  An empty
    table has no blocks.
    """
    checkpoint_root(leaves.sparkSession)
    size = FANOUT**levels
    rows, trees = _place_leaves(leaves.select("source", "doc_id", "leaf", "received"))
    blocks = rows.groupBy("tree", F.floor(F.col("place") / size).alias("member")).agg(
        F.first("source").alias("source"), F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "received"))).alias("documents"),
    )
    blocks = blocks.withColumns({"nodes": F.col("documents.leaf"), "height": F.lit(0)})
    for level in range(levels):  # a level exists where the source has several nodes below it
        more = F.col("size") > FANOUT**level
        raised = F.when(more, _raise_nodes(F.col("nodes"))).otherwise(F.col("nodes"))
        blocks = blocks.withColumns({"nodes": raised, "height": F.col("height") + more.cast("int")})
    blocks = blocks.withColumn("node", F.col("nodes")[0]).withColumn("members", F.ceil(F.col("size") / size)).drop("nodes").checkpoint()
    largest, n_trees = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    within = _exchange(blocks.select("tree", "member", "members", "node"), -(-largest // size)).checkpoint()
    # The sources' roots are exchanged in the same way, one member per source.
    subroots = within.where("member = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("member"), F.lit(n_trees).alias("members"), "node")
    above = _exchange(subroots, n_trees).select(F.col("member").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("above"))
    within = within.join(above, "tree").select("tree", "member", F.col("node").alias("subroot"), "root", F.concat("proof", "above").alias("proof"))
    return blocks.join(within, ["tree", "member"]).select(
        "source", F.col("documents")[0]["place"].alias("first"), "height", "documents", "proof", "subroot", "root"
    )


def _hash(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _verify_block(height: int, documents: list[dict], above: list[dict], subroot: str, root: str) -> Iterator[tuple]:
    levels = [[d["leaf"] for d in documents]]
    for _ in range(height):
        below = levels[-1]
        levels.append([_hash(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    upper = "".join(n for step in above for i, n in enumerate(step["nodes"]) if i != step["place"])
    for i, document in enumerate(documents):
        siblings, node, at = [], document["received"] or "", i
        for nodes in levels[:-1]:
            start = at - at % FANOUT
            left, right = nodes[start:at], nodes[at + 1 : start + FANOUT]
            siblings += left + right
            node = _hash([*left, node, *right])
            at //= FANOUT
        for step in above:
            node = _hash([*step["nodes"][: step["place"]], node, *step["nodes"][step["place"] + 1 :]])
        yield document["doc_id"], document["leaf"], subroot, root, _hash([*siblings, upper]), node, node == root


VERIFIED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in VERIFIED.split(", ")]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    for batch in batches:
        for i in range(batch.num_rows):  # one block at a time
            rows = list(_verify_block(*(c[i].as_py() for c in batch.columns)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def verify_documents(manifest: DataFrame) -> DataFrame:
    """Fold every document's received digest up to the root, with the siblings that the manifest holds.

    Returns one row per document: doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings,
    level by level, left to right), folded_root and verified (whether it equals the root).  A null received digest
    counts as an empty one, which never verifies.
    """
    return manifest.select("height", "documents", "proof", "subroot", "root").mapInArrow(_verify, VERIFIED)
