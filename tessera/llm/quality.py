"""Quality rules whose cutoffs carry a guarantee, in DataFrame operations only.

Each rule measures some share of a document (symbols, capitals, repeated words, repeated
lines).  One joint score per stratum is the largest share in units of what good documents
reach; a quarter of the labelled documents sets these units.  The others decide the
score's cutoff: from the laxest down, a cutoff is proven if the exact binomial
probability of seeing so few good documents rejected, were the true rate at its limit, is
small enough.  Testing stops at the first cutoff that isn't, so all cutoffs of a stratum
share one test level.  Strata with too few labels to prove any cutoff are tested as one.
With confidence ``1 - doubt``, no tested stratum then loses more than ``risk`` of its good
documents.  Among proven cutoffs the one that tells bad from good best is used.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.mixture import WORD
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Cutoffs per rule: shares of 1/STEPS, 2/STEPS, ... 1.
STEPS = 200
# Cutoffs of the joint score per unit.
JOINT_STEPS = 20

RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}

# Words inside three-word windows that occur again in the text: windows are sorted by
# hash to find equal neighbours, then each repeated window adds the words that the next
# one doesn't cover.  transform(array(x), v -> ...)[0] names a value that is used twice.
REPEATED_WORDS = """
if(size(words) < 4, 0L, transform(array(transform(sequence(0, size(words) - 3),
    i -> xxhash64(words[i], words[i + 1], words[i + 2]))), windows ->
  if(size(array_distinct(windows)) = size(windows), 0L,
    transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))), s ->
      transform(array(array_sort(transform(
          filter(s, (x, k) -> coalesce(x.h = get(s, k - 1).h, false) or coalesce(x.h = get(s, k + 1).h, false)),
          x -> x.i))), at ->
        aggregate(transform(at, (i, k) -> cast(least(3, coalesce(get(at, k + 1) - i, 3)) as long)), 0L, (a, b) -> a + b)
      )[0])[0]))[0])
"""


def _count_of(characters: str, text: str = "text") -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by counts: words, characters in words, symbols, capitals, lines, repeats."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    lines = F.size("lines").cast("long")
    return docs.select(
        *[c for c in docs.columns if c not in ("text", "words", "lines")],
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _count_of(SPACES)).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        lines.alias("n_lines"),
        (lines - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(REPEATED_WORDS).alias("n_repeat_words"),
    )


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of ``k`` or fewer successes in ``n`` trials of chance ``p``."""
    odds = F.log(F.lit(p / (1 - p)))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    none = n * F.log(F.lit(1 - p))  # logarithms, as single terms underflow
    start = F.struct(none.alias("term"), F.exp(none).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    return F.aggregate(steps, start, add, lambda state: F.least(state["total"], F.lit(1.0)))


def proven_cutoffs(labelled: DataFrame, risk: float, doubt: float, rules: Collection[str] = tuple(RULES)) -> DataFrame:
    """The cutoff (in steps) of each rule that has one, from rows (stratum, good, <rule>_step).

    Risk and doubt are split among the rules, and doubt among the strata.

    Returns stratum, rule, cutoff.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_step").alias("step")) for r in rules]))
    rows = labelled.select("stratum", "good", steps.alias("s")).select("stratum", "good", "s.*")
    counts = rows.groupBy("stratum", "rule", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    rule = Window.partitionBy("stratum", "rule")
    down = rule.orderBy(F.col("step").desc())
    counts = counts.withColumn("strata", F.size(F.collect_set(F.coalesce("stratum", F.lit(""))).over(Window.partitionBy())))
    counts = counts.select(
        "stratum", "rule", "step", "strata",
        F.sum("good").over(down).alias("lost"), F.sum("bad").over(down).alias("caught"),
        F.sum("good").over(rule).alias("n_good"), F.sum("bad").over(rule).alias("n_bad"),
    )
    limit = risk / len(rules)
    chance = F.when(F.col("lost") >= limit * F.col("n_good"), 1.0).otherwise(
        binomial_at_most(F.col("lost"), F.col("n_good"), limit)
    )
    proven = F.min((chance * F.col("strata") * len(rules) <= doubt).cast("int")).over(down) == 1
    gain = F.try_divide("caught", "n_bad") - F.try_divide("lost", "n_good")
    counts = counts.withColumn("proven", proven).withColumn("gain", gain)
    best = F.max_by("step", F.struct("gain", "step"))
    return counts.where("proven and step > 0 and gain > 0").groupBy("stratum", "rule").agg(best.alias("cutoff"))


def filter_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Judge every document by fixed rules and by rules with proven cutoffs.

    ``docs`` needs doc_id, text and the ``stratum`` column, ``labels`` doc_id and quality
    (1 good, 0 bad).  Returns the counts of :func:`text_counts`, base_failed (under 50
    words, or over half of them in repeated three-word windows) and kept.  A null text is
    empty and fails.  A null stratum is one of its own.  Rows without label, or with a
    null one, take no part in choosing cutoffs.
    """
    checkpoint_root(docs.sparkSession)
    rows = text_counts(docs.select("doc_id", F.col(stratum).alias("stratum"), "text"))
    rows = rows.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    rows = rows.withColumns({f"{r}_step": F.coalesce(F.floor(F.expr(e) * STEPS), F.lit(0)) for r, e in RULES.items()})
    rows = rows.checkpoint()

    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    own = F.coalesce(F.concat(F.lit("="), "stratum"), F.lit("none"))
    labelled = rows.where("not base_failed").join(labels, "doc_id").withColumn("own", own)
    labelled = labelled.withColumn("sets_units", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).checkpoint()

    # So many good documents, none of them rejected, prove a cutoff.
    enough = math.log(doubt / max(1, labelled.select("own").distinct().count())) / math.log(1 - risk)
    large = labelled.where("good and not sets_units").groupBy("own").count().where(F.col("count") >= enough)
    large = large.select("own", F.col("own").alias("tested")).checkpoint()
    in_tested = lambda part: part.join(F.broadcast(large), "own", "left").withColumn("tested", F.coalesce("tested", F.lit("rest")))

    labelled = in_tested(labelled)
    reached = [F.percentile(f"{r}_step", F.lit(1 - risk / len(RULES))).alias(f"{r}_unit") for r in RULES]
    units = labelled.where("good and sets_units").groupBy("tested").agg(*reached).checkpoint()
    shares = [F.col(f"{r}_step") / (F.coalesce(f"{r}_unit", F.lit(0)) + 1) for r in RULES]
    scored = lambda part: part.join(F.broadcast(units), "tested", "left").withColumn("joint_step", F.floor(F.greatest(*shares) * JOINT_STEPS))

    tests = scored(labelled.where("not sets_units")).select(F.col("tested").alias("stratum"), "good", "joint_step")
    cutoffs = proven_cutoffs(tests, risk, doubt, ["joint"]).select(F.col("stratum").alias("tested"), "cutoff")
    rows = scored(in_tested(rows.withColumn("own", own))).join(F.broadcast(cutoffs), "tested", "left")
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("joint_step") >= F.col("cutoff"), F.lit(False)))


def run_filter_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts for all ``documents``, with cutoffs per language from ``labels``."""
    rows = filter_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines",
    )
