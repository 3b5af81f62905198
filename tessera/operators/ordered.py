"""Neighbour rows and carried-forward values inside ordered groups.

A plain ``lead``/``lag`` window over ``partitionBy(group)`` sends a whole
group to one task, so a taxpayer with a tenth of all documents, or one huge
log file, becomes a single straggler.  These operators split every group into
*chunks* that are consecutive in the group's order, run the window per
``(group, chunk)``, and stitch neighbouring chunks together with a small
per-chunk summary (one row per chunk), so no task ever holds more than one
chunk of raw rows.

The chunk is either a caller-supplied column that never decreases along the
order inside a group (for example ``floor(ts / one_hour)`` or
``floor(line_no / 100000)``), or, by default, the partition a range
repartition on ``(group, order)`` puts the row in.

Order columns sort ascending with nulls first.  They should identify rows
uniquely inside a group; rows that tie must be interchangeable copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_group"
CHUNK = "_chunk"
_EDGE = "_edge"
_LINK = "_link"
# Stands in for a null chunk so that null-ordered rows come first and join keys stay non-null.
_NULL_CHUNK = -(2**62)


def _with_chunks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], chunk: Column | None
) -> DataFrame:
    if chunk is None:
        ordering = [F.col(c).asc_nulls_first() for c in (*group_cols, *order_cols)]
        df = df.repartitionByRange(*ordering)
        chunk = F.spark_partition_id()
    return df.withColumn(GROUP, F.struct(*group_cols)).withColumn(
        CHUNK, F.coalesce(chunk.cast("long"), F.lit(_NULL_CHUNK))
    )


def _in_chunk_window(order_cols: Sequence[str]) -> Window:
    return Window.partitionBy(GROUP, CHUNK).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])


def _attach_links(base: DataFrame, per_chunk: Column, link: Column) -> DataFrame:
    """Join each row with ``link`` evaluated over the per-chunk summary."""
    summary = base.groupBy(GROUP, CHUNK).agg(per_chunk.alias(_EDGE))
    across = Window.partitionBy(GROUP).orderBy(CHUNK)
    links = summary.select(GROUP, CHUNK, link.over(across).alias(_LINK))
    return base.join(links, [GROUP, CHUNK], "left")


def with_neighbour(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    direction: str = "next",
    out: str | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add a struct column holding ``value_cols`` of the next (or previous) row.

    The column is null for the last (or first) row of a group.  The result
    keeps every input column; helper columns are dropped.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    out = out or direction
    base = _with_chunks(df, group_cols, order_cols, chunk)
    row = F.struct(*[F.col(c) for c in value_cols])
    order_key = F.struct(*[F.col(c) for c in order_cols])
    if direction == "next":
        per_chunk, link, inside = F.min_by(row, order_key), F.lead(_EDGE), F.lead(row)
    else:
        per_chunk, link, inside = F.max_by(row, order_key), F.lag(_EDGE), F.lag(row)
    linked = _attach_links(base, per_chunk, link)
    neighbour = F.coalesce(inside.over(_in_chunk_window(order_cols)), F.col(_LINK))
    return linked.withColumn(out, neighbour).drop(GROUP, CHUNK, _LINK)


def with_carried(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out: str | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add the latest non-null ``value_col`` from strictly earlier rows of the group.

    This is a running ``last(value, ignorenulls=True)`` whose state is carried
    across chunks through the per-chunk summary.
    """
    out = out or f"carried_{value_col}"
    base = _with_chunks(df, group_cols, order_cols, chunk)
    value = F.col(value_col)
    order_key = F.struct(*[F.col(c) for c in order_cols])
    per_chunk = F.max_by(value, F.when(value.isNotNull(), order_key))
    earlier_chunks = F.last(_EDGE, ignorenulls=True)
    linked = _attach_links_framed(base, per_chunk, earlier_chunks)
    earlier_rows = _in_chunk_window(order_cols).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.last(value, ignorenulls=True).over(earlier_rows), F.col(_LINK))
    return linked.withColumn(out, carried).drop(GROUP, CHUNK, _LINK)


def _attach_links_framed(base: DataFrame, per_chunk: Column, link: Column) -> DataFrame:
    summary = base.groupBy(GROUP, CHUNK).agg(per_chunk.alias(_EDGE))
    before = Window.partitionBy(GROUP).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    links = summary.select(GROUP, CHUNK, link.over(before).alias(_LINK))
    return base.join(links, [GROUP, CHUNK], "left")
