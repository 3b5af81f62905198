"""Audience segmentation of site visits by user-agent words.

``visit_lines`` rows are ``(line_id, batch_no, line)``.  Distinct counts go
through ``(segment, uid)`` deduplication (shuffled on both columns, so a
crawler with very many lines or a segment holding most visitors does not
land in one task) before the per-segment count, whose shuffle carries only
partial counts.  The estimated variants keep one fixed-size HyperLogLog++
sketch per group instead of the visitor set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.segments import mask_segments, parse_visits, segment_mask
from tessera.functions.user_agents import browser_family, device_family, os_family
from tessera.sources.tables import read_table

# Relative standard error of the sketch-based estimates.
SKETCH_RSD = 0.01


def visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_lines")


def valid_visits(lines: DataFrame) -> DataFrame:
    """Valid lines with ``uid``, ``agent`` and the segment bit ``mask``."""
    parsed = parse_visits(lines).where(F.col("problem").isNull())
    return parsed.withColumn("mask", segment_mask(F.col("agent")))


def visit_segments(lines: DataFrame) -> DataFrame:
    """One row per visit and segment it matches: ``(batch_no, uid, segment)``."""
    return valid_visits(lines).select("batch_no", "uid", F.explode(mask_segments(F.col("mask"))).alias("segment"))


def visitor_segments(lines: DataFrame) -> DataFrame:
    return visit_segments(lines).select("uid", "segment").distinct()


VISITS_SQL_CTE = r"""
p AS (SELECT line_id, batch_no, string_split(line, chr(9)) AS parts FROM visit_lines),
v AS (SELECT batch_no, parts[1] AS uid, lower(parts[2]) AS agent FROM p WHERE len(parts) = 2 AND parts[1] <> ''),
s AS (
  SELECT batch_no, uid, 'seg_firefox' AS segment FROM v WHERE contains(agent, 'firefox')
  UNION ALL SELECT batch_no, uid, 'seg_windows' FROM v WHERE contains(agent, 'windows')
  UNION ALL SELECT batch_no, uid, 'seg_iphone' FROM v WHERE contains(agent, 'iphone'))"""

VISITOR_SEGMENTS_SQL = f"""
WITH {VISITS_SQL_CTE}
SELECT DISTINCT uid, segment FROM s
"""


def run_visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_segments(visit_lines(spark, tables_dir))


def visitor_segment_masks(lines: DataFrame) -> DataFrame:
    """Per visitor, the OR of the segment bits of all valid visits (non-zero only)."""
    masks = valid_visits(lines).groupBy("uid").agg(F.bit_or("mask").cast("int").alias("mask"))
    return masks.where(F.col("mask") != 0)


VISITOR_SEGMENT_MASKS_SQL = f"""
WITH {VISITS_SQL_CTE}
SELECT uid, CAST(bit_or(CASE segment WHEN 'seg_firefox' THEN 1 WHEN 'seg_windows' THEN 2 ELSE 4 END) AS INTEGER) AS mask
FROM s GROUP BY uid
"""


def run_visitor_segment_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_segment_masks(visit_lines(spark, tables_dir))


def segment_reach(lines: DataFrame) -> DataFrame:
    """Exact distinct visitors per segment."""
    return visit_segments(lines).groupBy("segment").agg(F.countDistinct("uid").alias("users"))


SEGMENT_REACH_SQL = f"""
WITH {VISITS_SQL_CTE}
SELECT segment, CAST(count(DISTINCT uid) AS BIGINT) AS users FROM s GROUP BY segment
"""


def run_segment_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_reach(visit_lines(spark, tables_dir))


def segment_reach_approx(lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct visitors per segment from one sketch per segment."""
    return visit_segments(lines).groupBy("segment").agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("users")
    )


def run_segment_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_reach_approx(visit_lines(spark, tables_dir))


def segment_batch_counts(lines: DataFrame) -> DataFrame:
    """Distinct visitors per segment within each batch."""
    return visit_segments(lines).groupBy("batch_no", "segment").agg(F.countDistinct("uid").alias("users"))


SEGMENT_BATCH_COUNTS_SQL = f"""
WITH {VISITS_SQL_CTE}
SELECT batch_no, segment, CAST(count(DISTINCT uid) AS BIGINT) AS users FROM s GROUP BY batch_no, segment
"""


def run_segment_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_batch_counts(visit_lines(spark, tables_dir))


def malformed_visit_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not split into a visitor id and an agent, with the reason."""
    parsed = parse_visits(lines)
    return parsed.where(F.col("problem").isNotNull()).select(
        "line_id", "batch_no", F.col("problem").alias("reason")
    )


MALFORMED_VISIT_LINES_SQL = """
WITH p AS (SELECT line_id, batch_no, string_split(line, chr(9)) AS parts FROM visit_lines)
SELECT line_id, batch_no,
       CASE WHEN len(parts) = 1 THEN 'no_tab' WHEN len(parts) > 2 THEN 'extra_tab' ELSE 'empty_uid' END AS reason
FROM p WHERE len(parts) <> 2 OR parts[1] = ''
"""


def run_malformed_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_visit_lines(visit_lines(spark, tables_dir))


# Segments judged on parsed families: (segment, family column, word it must contain, bit).
FAMILY_SEGMENTS = [
    ("seg_firefox", "browser_family", "firefox", 1),
    ("seg_windows", "os_family", "windows", 2),
    ("seg_iphone", "device_family", "iphone", 4),
]


def visitor_families(lines: DataFrame) -> DataFrame:
    """Valid visits with their browser, OS and device families."""
    agent = F.col("agent")
    return (
        parse_visits(lines)
        .where(F.col("problem").isNull())
        .select(
            "batch_no",
            "uid",
            browser_family(agent).alias("browser_family"),
            os_family(agent).alias("os_family"),
            device_family(agent).alias("device_family"),
        )
    )


def segment_reach_parsed_families(lines: DataFrame) -> DataFrame:
    """Distinct visitors per segment when the segment word must appear in the
    parsed family (browser for Firefox, OS for Windows, device for iPhone)
    rather than anywhere in the raw agent string."""
    families = visitor_families(lines)
    tagged = families.select(
        "uid",
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(F.lower(F.col(column)).contains(word), F.lit(name))
                        for name, column, word, _ in FAMILY_SEGMENTS
                    ]
                )
            )
        ).alias("segment"),
    )
    return tagged.groupBy("segment").agg(F.countDistinct("uid").alias("users"))


def run_segment_reach_parsed_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_reach_parsed_families(visit_lines(spark, tables_dir))
