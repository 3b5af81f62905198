"""Top-k selection.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every task
keeps its own best ``k`` rows and only those reach the final merge, so no
global sort of the input happens.  Per-group top-k uses ``row_number`` under
a ``<= k`` filter, which Spark plans with a ``WindowGroupLimit`` that drops
rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The best ``k`` rows of ``df`` under a total ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The best ``k`` rows of each group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
