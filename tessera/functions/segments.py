"""Visit-line parsing and audience segment rules.

A visit line is ``uid<TAB>user agent``.  Segment rules match a word anywhere
in the agent, ignoring case; each segment owns one bit so that a visitor's
segments over many visits combine with a bitwise OR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audience segments: (segment name, word looked for in the user agent, bit).
SEGMENT_RULES = [
    ("seg_firefox", "firefox", 1),
    ("seg_windows", "windows", 2),
    ("seg_iphone", "iphone", 4),
]


def parse_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``uid``, ``agent`` and ``problem`` (null for a valid line).

    Valid lines hold exactly one tab with a non-empty part before it.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    n = F.size(parts)
    problem = (
        F.when(n == 1, F.lit("no_tab"))
        .when(n > 2, F.lit("extra_tab"))
        .when(parts.getItem(0) == "", F.lit("empty_uid"))
    )
    return lines.withColumn("uid", parts.getItem(0)).withColumn("agent", F.get(parts, 1)).withColumn(
        "problem", problem
    )


def segment_mask(agent: Column, rules: Sequence[tuple[str, str, int]] = SEGMENT_RULES) -> Column:
    lowered = F.lower(agent)
    mask = F.lit(0)
    for _, word, bit in rules:
        mask = mask + F.when(lowered.contains(word), F.lit(bit)).otherwise(F.lit(0))
    return mask


def mask_segments(mask: Column, rules: Sequence[tuple[str, str, int]] = SEGMENT_RULES) -> Column:
    """Array of segment names whose bit is set in ``mask``."""
    return F.array_compact(
        F.array(*[F.when((mask.bitwiseAND(F.lit(bit))) != 0, F.lit(name)) for name, _, bit in rules])
    )


def segment_names(rules: Sequence[tuple[str, str, int]] = SEGMENT_RULES) -> list[str]:
    return [name for name, _, _ in rules]
