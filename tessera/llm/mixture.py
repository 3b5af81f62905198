"""Mixing sources to target weights by Efraimidis-Spirakis sampling, in DataFrame operations only.

Every document draws an exponential key, ``-ln(u) / quality``, from a hash of its id.
The documents of a source in ascending key order are a weighted sample without
replacement, whatever the length at which it is cut.  A source whose target exceeds its
size is taken whole as often as it fits, and the rest of the target comes from the start
of that order: whole epochs precede the fractional one.

Keys fall into a fixed number of buckets.  Totals per bucket tell which bucket a
source's budget ends in, and only that bucket's documents are sorted, so a source that
holds a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Buckets of the sampling order; a source's budget ends in one of them.
BUCKETS = 1 << 16
# Sources whose plan is sent to every task: about 10 MB at most.
MOST_BROADCAST = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words (runs of anything but ASCII white space) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and split
    ``share`` times all words by weight.  No target exceeds ``most`` times its source's
    size; what that cuts off goes to the others by weight.  That is the common level
    ``target / weight`` below the caps, found from running totals over the sources in
    the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sizes = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
    sizes = sizes.withColumn("cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - capped) / F.sum("weight").over(rest)
    sizes = sizes.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sizes.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def sampling_key(quality: Column | float = 1.0) -> Column:
    """A document's exponential key; the likelier it should come early, the smaller."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.ln(unit) / quality


def plan_mix(
    rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How far the mix goes through each source, from rows (doc_id, source, size, key).

    Returns of_source, source_size, target, epochs (whole passes), cut (key and doc_id of
    the document at which the last pass ends) and part (its words that still fit).
    """
    bucket = F.least(F.floor((1 - F.exp(-F.col("key"))) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    targets = targets.select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.coalesce(F.try_mod(budget, "source_size"), F.lit(0)).alias("rest"),
    )
    of_source = F.col("source").eqNullSafe(F.col("of_source"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(running), F.lit(0)))
    ends = ends.join(targets, of_source).where("before < rest").groupBy("of_source", "rest").agg(
        F.max(F.struct("bucket", "before")).alias("last")
    )
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("last.before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    cuts = rows.join(ends, of_source & (F.col("bucket") == F.col("last.bucket"))).withColumn("left", F.col("rest") - ahead)
    cuts = cuts.where("left > 0").groupBy(F.col("source").alias("cut_source")).agg(
        F.max(F.struct("key", "doc_id")).alias("cut"), F.min("left").alias("part")
    )
    plan = targets.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")
    return plan.checkpoint()


def take_mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, size, key and more) with source_size, target and taken, the words that the mix takes.

    A plan of up to MOST_BROADCAST sources is sent to every task, so that texts in
    ``rows`` stay where they are; a longer one is joined by Spark's own choice.
    """
    plan = F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan
    here = F.struct("key", "doc_id")
    last = F.when(here < F.col("cut"), F.col("size")).when(here == F.col("cut"), F.least("part", "size")).otherwise(0)
    taken = F.col("epochs") * F.col("size") + last
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    return rows.withColumn("taken", taken.cast("long")).drop("of_source", "epochs", "cut", "part", "key")


def mix_sources(
    docs: DataFrame, size: Column, quality: Column | float = 1.0, weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """How many words of each document a mix with the sources' target shares takes.

    ``docs`` needs doc_id and source; ``size`` counts a document's words and a higher
    ``quality`` (above 0) makes it likelier to come early.  Returns doc_id, source, size,
    source_size, target and taken.  ``taken`` counts repeats; the document at which a
    source's budget ends is taken in part.  The draw depends on doc_id alone, so a rerun
    agrees.  Null sources form one source; documents without words take 0; rows that
    repeat a doc_id are drawn alike.
    """
    checkpoint_root(docs.sparkSession)
    size = F.greatest(size, F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), sampling_key(quality).alias("key")).checkpoint()
    return take_mix(rows, plan_mix(rows, weights, share, most))


def text_quality(text: str = "text") -> Column:
    """A sampling weight from 0.1 to 1 that falls with the share of symbols in a text."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]\\^~=_", ""))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(F.try_divide(symbols, F.length(text)), F.lit(0)))


def run_mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """A mix of all ``documents`` worth 150 % of their words, preferring plain prose."""
    mixed = mix_sources(read_table(spark, tables, "documents"), word_count(), text_quality())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
