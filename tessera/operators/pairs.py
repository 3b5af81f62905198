"""Counts of shared members for every pair of owners.

Given membership rows ``(owner, member)`` (user, friend), the count for an
owner pair is the number of distinct members both list.  The work is a self
join on the member, and a member listed by ``d`` owners produces
``d (d - 1) / 2`` pairs, so one popular member would put a quadratic amount
of work into a single task.  Here each member's owners are split into
``B = ceil(d / block_size)`` hash blocks and the join runs per block pair:
the left side of a row is copied to every right block and the right side to
every left block.  Every task then sees at most about ``block_size**2``
candidate pairs, the copying costs ``d * B`` rows (far less than the pairs
themselves), and members with fewer than ``block_size`` owners are joined
without any copying.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024
# Parts that a member's rows are counted in.
SALTS = 256


def shared_member_counts(
    memberships: DataFrame,
    owner: str,
    member: str,
    keys: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """``keys..., owner1, owner2, n`` for owner pairs with ``owner1 < owner2``.

    ``keys`` scope the pairing (for example a batch number): only owners
    with the same key values pair up.  Repeated and null memberships are
    ignored.
    """
    keys = list(keys)
    m = (
        memberships.select(*keys, F.col(owner).alias("o"), F.col(member).alias("m"))
        .where(F.col("o").isNotNull() & F.col("m").isNotNull())
        .distinct()
    )
    # Owners are counted per member and salt, so that a popular member's rows never meet in one task.
    m = m.withColumn("salt", F.pmod(F.xxhash64("o"), F.lit(SALTS)).cast("int"))
    degree = m.groupBy(*keys, "m", "salt").agg(F.count("*").alias("n"))
    degree = degree.withColumn("d", F.sum("n").over(Window.partitionBy(*keys, "m"))).drop("n")
    blocked = m.join(degree, [*keys, "m", "salt"]).withColumn(
        "blocks", F.ceil(F.col("d") / F.lit(block_size)).cast("int")
    ).withColumn("own_block", F.pmod(F.xxhash64("o"), F.col("blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocked.select(
        *keys, "m", F.col("o").alias("owner1"), F.col("own_block").alias("b1"), every_block.alias("b2")
    )
    right = blocked.select(
        *keys, "m", F.col("o").alias("owner2"), every_block.alias("b1"), F.col("own_block").alias("b2")
    )
    pairs = left.join(right, [*keys, "m", "b1", "b2"]).where(F.col("owner1") < F.col("owner2"))
    return pairs.groupBy(*keys, "owner1", "owner2").agg(F.count("*").alias("n"))


def two_step_counts(edges: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``start, end, n, linked``: over how many vertices two edges lead from ``start`` to ``end``, and whether one does, too.

    ``edges`` are distinct ``src, dst`` pairs.  A vertex with ``i`` edges in and ``o`` out joins ``i * o``
    paths, so its incoming and its outgoing edges are split into blocks that meet block by block.  The outgoing
    edges of a block are one list, which is sent to each start and takes far less room than a row for every
    path.  A start's paths are counted in one place, or dealt out by their ends if it has more than
    ``block_size`` edges itself.
    """
    ends = F.array(F.struct(F.col("dst").alias("via"), F.lit(1).alias("i"), F.lit(0).alias("o")), F.struct(F.col("src").alias("via"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    degrees = edges.select(F.inline(ends)).groupBy("via").agg(F.sum("i").alias("i"), F.sum("o").alias("o"))
    blocks = degrees.select("via", *[F.greatest(F.ceil(F.col(c) / block_size), F.lit(1)).cast("int").alias(c) for c in "io"])
    many = blocks.where("i > 1 or o > 1").select(F.col("via").alias("hub"), "i", "o")  # the rest have one block each way

    def blocked(via: str, other: str, own: str, across: str, name: str) -> DataFrame:
        rows = edges.join(many, F.col(via) == F.col("hub"), "left")
        mine = F.pmod(F.xxhash64(other), F.coalesce(own, F.lit(1))).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.coalesce(across, F.lit(1)) - 1))
        return rows.select(F.col(via).alias("via"), F.col(other).alias(name), mine.alias(f"{own}_block"), every.alias(f"{across}_block"))

    keys = ["via", "i_block", "o_block"]
    lists = blocked("src", "dst", "o", "i", "end").groupBy(*keys).agg(F.collect_list("end").alias("ends"))
    paths = blocked("dst", "src", "i", "o", "start").join(lists, keys).select("start", "ends", F.lit(1).alias("n"))
    paths = paths.unionByName(edges.select(F.col("src").alias("start"), F.array("dst").alias("ends"), F.lit(0).alias("n")))

    wide = many.where("o > 1").select("hub", F.col("o").alias("parts"))
    whole = F.array(F.struct(F.lit(0).alias("part"), F.col("ends").alias("ends")))
    dealt = F.transform("ends", lambda end: F.struct(F.pmod(F.xxhash64(end), F.col("parts")).cast("int").alias("part"), F.array(end).alias("ends")))
    paths = paths.join(wide, F.col("start") == F.col("hub"), "left")
    paths = paths.select("start", "n", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(dealt))).repartition("start", "part")
    counts = paths.select("start", "part", "n", F.explode("ends").alias("end")).groupBy("start", "part", "end")
    return counts.agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("linked")).where("n > 0").drop("part")
