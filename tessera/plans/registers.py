"""Reports for those who supervise cash registers and data operators, over the raw document feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fiscal import documents, epoch_ms, one_copy
from tessera.operators.percentiles import exact_percentiles
from tessera.plans.fiscal import LATE_THRESHOLD_MS, document_number_gaps, register_shift_totals, register_transition_violations
from tessera.sources.tables import read_table

# Delays of one minute are put in order together.
DELAY_RANGE_MS = 60_000


def delivery_delay_by_operator(docs: DataFrame, range_ms: int = DELAY_RANGE_MS) -> DataFrame:
    """Median and slowest five and one percent of each data operator's delivery delays, in milliseconds.

    A delay runs from issue to arrival and may be negative; documents without either time are left out.
    All three are exact and delays that occur.
    """
    delay = epoch_ms("receive_date") - epoch_ms("content.date_time")
    delays = one_copy(docs.select("document_id", "ofd_id", delay.alias("delay")), ["ofd_id", "delay"]).where("delay is not null")
    found = exact_percentiles(delays, "ofd_id", "delay", [50, 95, 99], range_ms)
    return found.withColumnsRenamed({"n": "documents", "p50": "median_ms", "p95": "p95_ms", "p99": "p99_ms"})


DELIVERY_DELAY_BY_OPERATOR_SQL = """
WITH u AS (SELECT DISTINCT document_id, ofd_id, receive_date['$date'] - content.date_time['$date'] AS d FROM fiscal_docs),
r AS (SELECT ofd_id, d, row_number() OVER (PARTITION BY ofd_id ORDER BY d) AS r, count(*) OVER (PARTITION BY ofd_id) AS n FROM u WHERE d IS NOT NULL)
SELECT ofd_id, count(*) AS documents, min(d) FILTER (WHERE 100 * r >= 50 * n) AS median_ms,
  min(d) FILTER (WHERE 100 * r >= 95 * n) AS p95_ms, min(d) FILTER (WHERE 100 * r >= 99 * n) AS p99_ms
FROM r GROUP BY ofd_id
"""


def run_delivery_delay_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_delay_by_operator(read_table(spark, tables_dir, "fiscal_docs"))


AUDIT_COUNTS = ["documents", "late", "after_close", "unclosed_shifts", "missing_numbers"]


def register_audit(docs: DataFrame) -> DataFrame:
    """Every register with its documents and all its irregularities.

    ``late`` documents arrived over a day after issue, ``after_close`` receipts directly follow a shift's
    close, ``unclosed_shifts`` have no closing document, and ``missing_numbers`` were skipped by the
    drives that the register used; a drive that several registers used counts for each.  Each check
    yields rows of counts, which one sum brings together, so no register is lost or joined to another's.
    """
    flat = documents(docs)
    late = F.count_if(F.col("received_ms") - F.col("ts_ms") > LATE_THRESHOLD_MS)
    gaps = document_number_gaps(docs).groupBy("fs_id").agg(F.sum("missing").alias("missing_numbers"))
    drives = docs.select("kkt_reg_id", "fs_id").distinct()

    checks = [
        one_copy(flat, ["kkt_reg_id", "ts_ms", "received_ms"]).groupBy("kkt_reg_id").agg(F.count("*").alias("documents"), late.alias("late")),
        register_transition_violations(flat).select("kkt_reg_id", F.col("n").alias("after_close")),
        register_shift_totals(flat).where("closed_ms is null").select("kkt_reg_id", F.lit(1).cast("bigint").alias("unclosed_shifts")),
        drives.join(gaps, "fs_id").select("kkt_reg_id", "missing_numbers"),
    ]
    found = checks[0]
    for check in checks[1:]:
        found = found.unionByName(check, allowMissingColumns=True)
    found = found.where("kkt_reg_id is not null").groupBy("kkt_reg_id")
    return found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in AUDIT_COUNTS])


REGISTER_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) *, content.date_time['$date'] AS ts FROM fiscal_docs),
d AS (SELECT kkt_reg_id, count(*) AS documents, count(*) FILTER (WHERE receive_date['$date'] - ts > 86400000) AS late
      FROM u WHERE kkt_reg_id IS NOT NULL GROUP BY 1),
o AS (SELECT kkt_reg_id, subtype, lead(subtype) OVER (PARTITION BY kkt_reg_id ORDER BY ts, document_id) AS following
      FROM u WHERE subtype IN ('receipt', 'openShift', 'closeShift') AND ts IS NOT NULL),
a AS (SELECT kkt_reg_id, count(*) AS after_close FROM o WHERE subtype = 'closeShift' AND following = 'receipt' GROUP BY 1),
s AS (SELECT kkt_reg_id, content.shift_number, max(CASE WHEN subtype = 'closeShift' THEN ts END) AS closed
      FROM u WHERE content.shift_number IS NOT NULL GROUP BY 1, 2),
c AS (SELECT kkt_reg_id, count(*) AS unclosed_shifts FROM s WHERE closed IS NULL GROUP BY 1),
n AS (SELECT fs_id, max(x) - min(x) + 1 - count(DISTINCT x) AS missing
      FROM (SELECT fs_id, CAST(content.fiscal_document_number AS BIGINT) AS x FROM u) WHERE x IS NOT NULL GROUP BY 1),
m AS (SELECT kkt_reg_id, CAST(sum(missing) AS BIGINT) AS missing_numbers FROM (SELECT DISTINCT kkt_reg_id, fs_id FROM u) JOIN n USING (fs_id) GROUP BY 1)
SELECT kkt_reg_id, documents, late, coalesce(after_close, 0) AS after_close, coalesce(unclosed_shifts, 0) AS unclosed_shifts,
  coalesce(missing_numbers, 0) AS missing_numbers
FROM d LEFT JOIN a USING (kkt_reg_id) LEFT JOIN c USING (kkt_reg_id) LEFT JOIN m USING (kkt_reg_id)
"""


def run_register_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_audit(read_table(spark, tables_dir, "fiscal_docs"))
