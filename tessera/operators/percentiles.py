"""Exact percentiles per group, without sorting a group in one task.

Equal values are counted first.  The counts are summed up over value ranges, which tells the range
that holds each percentile; only the values of those ranges are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, group: str, value: str, percents: Sequence[int], width: int) -> DataFrame:
    """``group, n, p<percent>...``: the smallest value that at least that share of a group's rows don't exceed.

    ``value`` is a whole number and never null; a null ``group`` is a group of its own.  ``width`` is the
    length of a value range: a task orders at most that many distinct values.
    """
    value_range = F.floor(F.col("value") / width)
    counts = rows.groupBy(F.col(group).alias("of"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
    of = Window.partitionBy("of")
    ranges = counts.groupBy("of", value_range.alias("range")).agg(F.sum("n").alias("held")).select(
        F.col("of").alias("group"), "range", "held", F.sum("held").over(of).alias("total"), (F.sum("held").over(of.orderBy("range")) - F.col("held")).alias("before")
    )
    ranks = [F.struct(F.lit(p).alias("percent"), F.expr(f"(total * {p} + 99) div 100").alias("at")) for p in percents]
    wanted = ranges.select("*", F.inline(F.array(*ranks))).where("at > before and at <= before + held")
    within = counts.join(wanted, F.col("of").eqNullSafe(F.col("group")) & (value_range == F.col("range")))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("of", "percent").orderBy("value"))
    found = within.withColumn("reached", reached).where("reached >= at").groupBy("of", "total").agg(
        *[F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents]
    )
    return found.withColumnsRenamed({"of": group, "total": "n"})
