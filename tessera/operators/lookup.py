"""Joining rows with a table of their keys, where some keys have very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About as many rows of one key as one part holds.
ROWS_PER_PART = 100_000


def lookup(rows: DataFrame, table: DataFrame, key: str, size: str, spread: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key``; rows whose key it lacks are left out.

    ``size`` is the table's column with the number of rows of each key.  A key with more than
    ``rows_per_part`` of them is split over several parts by the rows' column ``spread``, so none
    is joined in one task.  The table is read twice, so it should be stored.
    """
    parts = F.ceil(F.col(size) / rows_per_part).cast("int")
    frequent = table.select(F.col(key).alias("_key"), parts.alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int")
    rows = rows.join(frequent, F.col(key) == F.col("_key"), "left").withColumn("_part", part).drop("_key", "_parts")
    table = table.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.join(table, [key, "_part"]).drop("_part")
