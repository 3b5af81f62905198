"""Split rows into accepted ones and rejects with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check (``fails`` true), or null if none fails."""
    reason = F.lit(None).cast("string")
    for name, fails in reversed(list(checks)):
        reason = F.when(F.coalesce(fails, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_rejects(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)``: rejects carry a ``reason`` column, accepted rows do not.

    Together they cover every input row exactly once.
    """
    tagged = df.withColumn(REASON, first_failure(checks))
    return tagged.where(F.col(REASON).isNull()).drop(REASON), tagged.where(F.col(REASON).isNotNull())
