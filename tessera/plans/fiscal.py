"""Batch analytics over the cash-register document feed.

Every job takes the flattened feed produced by
:func:`tessera.functions.fiscal.documents` (``document_id, kkt_reg_id, inn,
subtype, ts_ms, amount, received_ms, shift_number, nds18, nds10, cash,
ecash``) and returns a DataFrame.  ``run_*`` functions read the raw
``fiscal_docs`` table from a folder and apply the job with its default
parameters.

Scale notes: aggregations rely on map-side partial aggregation, so a taxpayer
that issues a large share of all documents costs one partial row per task,
not a straggler.  Order-dependent jobs (adjacent events, open-shift state) go
through :mod:`tessera.operators.ordered`, which splits a taxpayer's history
into one-minute chunks instead of sorting it in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fiscal import (
    CLOSE_SHIFT,
    KNOWN_SUBTYPES,
    OPEN_SHIFT,
    RECEIPT,
    clock_ms,
    documents,
    one_copy,
    utc_date,
    utc_day_of_month,
    utc_hour,
    utc_ms_of_day,
)
from tessera.operators.ordered import with_carried, with_neighbour
from tessera.operators.pairs import shared_member_counts
from tessera.operators.topk import top_k, top_k_per_group
from tessera.session import checkpoint_root, scratch_dir
from tessera.sources.tables import read_table

SHIFT_EVENTS = [RECEIPT, OPEN_SHIFT, CLOSE_SHIFT]
# Documents older than this at arrival are reported as late (one day).
LATE_THRESHOLD_MS = 86_400_000


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(read_table(spark, tables_dir, "fiscal_docs"))


# Sequence chunks: one day of issue time, which bounds a dominant taxpayer's rows in a task
# and keeps the per-chunk summary well below the input; rows without a time are chunked by blocks
# of document ids, below every timed chunk (they sort first).
CHUNK_MS = 86_400_000
UNTIMED_IDS_PER_CHUNK = 1_000_000
_UNTIMED_BASE = -(2**61)


def _time_chunk(chunk_ms: int = CHUNK_MS):
    """A chunk number that never decreases along (issue time nulls first, document id)."""
    untimed = F.lit(_UNTIMED_BASE) + F.floor(F.col("document_id") / UNTIMED_IDS_PER_CHUNK)
    return F.when(F.col("ts_ms").isNull(), untimed).otherwise(F.floor(F.col("ts_ms") / chunk_ms))


# --------------------------------------------------------------------------- top taxpayers


def top_taxpayers(docs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` taxpayers with the largest receipt total.

    Only subtype ``receipt`` (case-sensitive) counts; a null taxpayer is a
    group of its own and null amounts are ignored by the sum.
    """
    totals = (
        docs.where(F.col("subtype") == RECEIPT)
        .groupBy("inn")
        .agg(F.sum("amount").alias("total"))
    )
    return top_k(totals, [F.col("total").desc_nulls_last(), F.col("inn").asc_nulls_last()], k)


TOP_TAXPAYERS_SQL = """
SELECT content.user_inn AS inn, CAST(SUM(content.total_sum) AS BIGINT) AS total
FROM fiscal_docs
WHERE subtype = 'receipt'
GROUP BY 1
ORDER BY total DESC NULLS LAST, inn ASC NULLS LAST
LIMIT 1
"""


def run_top_taxpayers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_taxpayers(feed(spark, tables_dir))


# --------------------------------------------------------------------------- best day


def best_day(docs: DataFrame, receipts_only: bool = False) -> DataFrame:
    """For each taxpayer, the day of the month with the largest total.

    Days of different months with the same number form one group; a missing
    time is a group of its own.  Ties go to the smallest day, the null day
    last.  The winner is chosen with one ``max_by`` per taxpayer over the
    (at most 32) day totals, so no sort is needed.
    """
    rows = docs.where(F.col("inn").isNotNull())
    if receipts_only:
        rows = rows.where(F.col("subtype") == RECEIPT)
    day_totals = (
        rows.groupBy("inn", utc_day_of_month(F.col("ts_ms")).alias("day"))
        .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("total"))
    )
    preference = F.struct(
        F.col("total"), F.col("day").isNotNull(), -F.col("day").cast("int")
    )
    best = day_totals.groupBy("inn").agg(F.max_by(F.struct("day", "total"), preference).alias("b"))
    return best.select("inn", F.col("b.day").alias("day"), F.col("b.total").alias("total"))


def _best_day_sql(where: str) -> str:
    return f"""
WITH d AS (
  SELECT content.user_inn AS inn,
         lpad(CAST(day(epoch_ms(content.date_time['$date'])) AS VARCHAR), 2, '0') AS day,
         coalesce(content.total_sum, 0) AS amount
  FROM fiscal_docs WHERE content.user_inn IS NOT NULL {where}),
s AS (SELECT inn, day, SUM(amount) AS total FROM d GROUP BY inn, day),
r AS (SELECT *, row_number() OVER (PARTITION BY inn ORDER BY total DESC, day ASC NULLS LAST) AS rn FROM s)
SELECT inn, day, CAST(total AS BIGINT) AS total FROM r WHERE rn = 1
"""


BEST_DAY_SQL = _best_day_sql("")
BEST_DAY_RECEIPTS_ONLY_SQL = _best_day_sql("AND subtype = 'receipt'")


def run_best_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_day(feed(spark, tables_dir))


def run_best_day_receipts_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_day(feed(spark, tables_dir), receipts_only=True)


# --------------------------------------------------------------------------- morning vs afternoon


def morning_vs_afternoon(
    docs: DataFrame, cutoff: str = "13:00:00", receipts_only: bool = False, k: int = 50
) -> DataFrame:
    """Taxpayers whose mean amount before ``cutoff`` (UTC) beats the mean after.

    Null amounts count as 0; a null time is afternoon.  Taxpayers lacking a
    half are dropped.  The ``k`` with the lowest unrounded morning mean are
    returned, with both means rounded half up.
    """
    rows = docs.where(F.col("inn").isNotNull())
    if receipts_only:
        rows = rows.where(F.col("subtype") == RECEIPT)
    amount = F.coalesce("amount", F.lit(0))
    morning = utc_ms_of_day(F.col("ts_ms")) < clock_ms(cutoff)
    halves = rows.groupBy("inn").agg(
        F.avg(F.when(morning, amount)).alias("am"),
        F.avg(F.when(morning, F.lit(None)).otherwise(amount)).alias("pm"),
    )
    kept = halves.where(F.col("am").isNotNull() & F.col("pm").isNotNull() & (F.col("am") > F.col("pm")))
    best = top_k(kept, [F.col("am").asc(), F.col("inn").asc()], k)
    return best.select(
        "inn",
        F.round("am").cast("bigint").alias("am_avg"),
        F.round("pm").cast("bigint").alias("pm_avg"),
    )


def _morning_sql(where: str) -> str:
    return f"""
WITH d AS (
  SELECT content.user_inn AS inn, coalesce(content.total_sum, 0) AS amount,
         (content.date_time['$date'] % 86400000 + 86400000) % 86400000 < 46800000 AS morning
  FROM fiscal_docs WHERE content.user_inn IS NOT NULL {where}),
h AS (
  SELECT inn, avg(CASE WHEN morning THEN amount END) AS am,
         avg(CASE WHEN morning THEN NULL ELSE amount END) AS pm
  FROM d GROUP BY inn)
SELECT inn, CAST(round(am) AS BIGINT) AS am_avg, CAST(round(pm) AS BIGINT) AS pm_avg
FROM h WHERE am IS NOT NULL AND pm IS NOT NULL AND am > pm
ORDER BY am ASC, inn ASC LIMIT 50
"""


MORNING_VS_AFTERNOON_SQL = _morning_sql("")
MORNING_VS_AFTERNOON_RECEIPTS_ONLY_SQL = _morning_sql("AND subtype = 'receipt'")


def run_morning_vs_afternoon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return morning_vs_afternoon(feed(spark, tables_dir))


def run_morning_vs_afternoon_receipts_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return morning_vs_afternoon(feed(spark, tables_dir), receipts_only=True)


# --------------------------------------------------------------------------- event sequences

DEFAULT_FORBIDDEN = [(CLOSE_SHIFT, RECEIPT)]
WIDE_FORBIDDEN = [(CLOSE_SHIFT, RECEIPT), (RECEIPT, OPEN_SHIFT)]


def _shift_events(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("inn").isNotNull() & F.col("subtype").isin(SHIFT_EVENTS))


def transition_violators(
    docs: DataFrame,
    forbidden: Sequence[tuple[str, str]] = DEFAULT_FORBIDDEN,
    k: int = 50,
    chunk_ms: int = CHUNK_MS,
) -> DataFrame:
    """Taxpayers with a forbidden pair of adjacent events, and how many.

    Each taxpayer's receipts and shift events are ordered by issue time (null
    first), then ``document_id``; a violation is an event directly followed
    by the event it must not precede.  The first ``k`` taxpayers by id.
    """
    rows = _shift_events(docs)
    paired = with_neighbour(
        rows, ["inn"], ["ts_ms", "document_id"], ["subtype"], "next", chunk=_time_chunk(chunk_ms)
    )
    violation = F.lit(False)
    for first, then in forbidden:
        violation = violation | ((F.col("subtype") == first) & (F.col("next.subtype") == then))
    counts = paired.groupBy("inn").agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("n"))
    return top_k(counts.where(F.col("n") > 0), [F.col("inn").asc()], k)


def _transition_sql(condition: str) -> str:
    return f"""
WITH d AS (
  SELECT content.user_inn AS inn, subtype,
         lead(subtype) OVER (PARTITION BY content.user_inn
                             ORDER BY content.date_time['$date'] ASC NULLS FIRST, document_id) AS nxt
  FROM fiscal_docs
  WHERE content.user_inn IS NOT NULL AND subtype IN ('receipt', 'openShift', 'closeShift'))
SELECT inn, CAST(count(*) AS BIGINT) AS n FROM d WHERE {condition}
GROUP BY inn ORDER BY inn LIMIT 50
"""


TRANSITION_VIOLATORS_SQL = _transition_sql("subtype = 'closeShift' AND nxt = 'receipt'")
TRANSITION_VIOLATORS_WIDE_SQL = _transition_sql(
    "(subtype = 'closeShift' AND nxt = 'receipt') OR (subtype = 'receipt' AND nxt = 'openShift')"
)


def run_transition_violators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transition_violators(feed(spark, tables_dir))


def run_transition_violators_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transition_violators(feed(spark, tables_dir), forbidden=WIDE_FORBIDDEN)


def receipts_outside_shift(docs: DataFrame, k: int = 50, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Per taxpayer, receipts issued while no shift was open.

    A receipt is outside a shift when the latest earlier shift event of its
    taxpayer is a close, or there is none.  The first ``k`` taxpayers by id.
    """
    rows = _shift_events(docs).withColumn(
        "marker", F.when(F.col("subtype").isin(OPEN_SHIFT, CLOSE_SHIFT), F.col("subtype"))
    )
    carried = with_carried(
        rows, ["inn"], ["ts_ms", "document_id"], "marker", out="state", chunk=_time_chunk(chunk_ms)
    )
    outside = (F.col("subtype") == RECEIPT) & (
        F.col("state").isNull() | (F.col("state") == CLOSE_SHIFT)
    )
    counts = carried.groupBy("inn").agg(F.count_if(outside).alias("n"))
    return top_k(counts.where(F.col("n") > 0), [F.col("inn").asc()], k)


RECEIPTS_OUTSIDE_SHIFT_SQL = """
WITH d AS (
  SELECT content.user_inn AS inn, subtype,
         last_value(CASE WHEN subtype IN ('openShift', 'closeShift') THEN subtype END IGNORE NULLS)
           OVER (PARTITION BY content.user_inn
                 ORDER BY content.date_time['$date'] ASC NULLS FIRST, document_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
  FROM fiscal_docs
  WHERE content.user_inn IS NOT NULL AND subtype IN ('receipt', 'openShift', 'closeShift'))
SELECT inn, CAST(count(*) AS BIGINT) AS n FROM d
WHERE subtype = 'receipt' AND (state IS NULL OR state = 'closeShift')
GROUP BY inn ORDER BY inn LIMIT 50
"""


def run_receipts_outside_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts_outside_shift(feed(spark, tables_dir))


def register_transition_violations(docs: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Per register, receipts issued directly after a shift close.

    Judged in the register's own order (issue time, then ``document_id``),
    over one copy of each document with a known issue time.
    """
    rows = one_copy(docs, ["kkt_reg_id", "inn", "subtype", "ts_ms"]).where(
        F.col("subtype").isin(SHIFT_EVENTS) & F.col("ts_ms").isNotNull()
    )
    paired = with_neighbour(
        rows, ["kkt_reg_id"], ["ts_ms", "document_id"], ["subtype"], "next", chunk=_time_chunk(chunk_ms)
    )
    violation = (F.col("subtype") == CLOSE_SHIFT) & (F.col("next.subtype") == RECEIPT)
    counts = paired.groupBy("kkt_reg_id").agg(
        F.min("inn").alias("inn"), F.count_if(F.coalesce(violation, F.lit(False))).alias("n")
    )
    return counts.where(F.col("n") >= 1).select("kkt_reg_id", "inn", "n")


REGISTER_TRANSITION_VIOLATIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs),
d AS (
  SELECT kkt_reg_id, content.user_inn AS inn, subtype,
         lead(subtype) OVER (PARTITION BY kkt_reg_id
                             ORDER BY content.date_time['$date'], document_id) AS nxt
  FROM u
  WHERE subtype IN ('receipt', 'openShift', 'closeShift') AND content.date_time['$date'] IS NOT NULL)
SELECT kkt_reg_id, min(inn) AS inn,
       CAST(count(*) FILTER (WHERE subtype = 'closeShift' AND nxt = 'receipt') AS BIGINT) AS n
FROM d GROUP BY kkt_reg_id HAVING n >= 1
"""


def run_register_transition_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_transition_violations(feed(spark, tables_dir))


# --------------------------------------------------------------------------- profiles and totals


def taxpayer_daily_totals(docs: DataFrame) -> DataFrame:
    """Receipt count and amount per taxpayer and UTC calendar day."""
    rows = docs.where(
        (F.col("subtype") == RECEIPT) & F.col("inn").isNotNull() & F.col("ts_ms").isNotNull()
    )
    return rows.groupBy("inn", utc_date(F.col("ts_ms")).alias("day")).agg(
        F.count("*").alias("receipts"), F.sum("amount").alias("total")
    )


TAXPAYER_DAILY_TOTALS_SQL = """
SELECT content.user_inn AS inn, CAST(epoch_ms(content.date_time['$date']) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(content.total_sum) AS BIGINT) AS total
FROM fiscal_docs
WHERE subtype = 'receipt' AND content.user_inn IS NOT NULL AND content.date_time['$date'] IS NOT NULL
GROUP BY 1, 2
"""


def run_taxpayer_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxpayer_daily_totals(feed(spark, tables_dir))


def taxpayer_summary(docs: DataFrame) -> DataFrame:
    """Documents, receipts, receipt total and distinct registers per taxpayer."""
    receipt = F.col("subtype") == RECEIPT
    return (
        one_copy(docs, ["inn", "subtype", "amount", "kkt_reg_id"])
        .where(F.col("inn").isNotNull())
        .groupBy("inn")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.coalesce(receipt, F.lit(False))).alias("receipts"),
            F.sum(F.when(receipt, F.col("amount"))).alias("receipt_total"),
            F.countDistinct("kkt_reg_id").alias("registers"),
        )
    )


TAXPAYER_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs)
SELECT content.user_inn AS inn, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE subtype = 'receipt') AS BIGINT) AS receipts,
       CAST(sum(CASE WHEN subtype = 'receipt' THEN content.total_sum END) AS BIGINT) AS receipt_total,
       CAST(count(DISTINCT kkt_reg_id) AS BIGINT) AS registers
FROM u WHERE content.user_inn IS NOT NULL GROUP BY 1
"""


def run_taxpayer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxpayer_summary(feed(spark, tables_dir))


def register_shift_totals(docs: DataFrame) -> DataFrame:
    """Per register and shift: open and close times, receipts and their sum."""
    subtype = F.col("subtype")
    return (
        one_copy(docs, ["kkt_reg_id", "shift_number", "subtype", "ts_ms", "amount"])
        .where(F.col("shift_number").isNotNull())
        .groupBy("kkt_reg_id", "shift_number")
        .agg(
            F.min(F.when(subtype == OPEN_SHIFT, F.col("ts_ms"))).alias("opened_ms"),
            F.max(F.when(subtype == CLOSE_SHIFT, F.col("ts_ms"))).alias("closed_ms"),
            F.count_if(F.coalesce(subtype == RECEIPT, F.lit(False))).alias("receipts"),
            F.sum(F.when(subtype == RECEIPT, F.col("amount"))).alias("total"),
        )
    )


REGISTER_SHIFT_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs)
SELECT kkt_reg_id, content.shift_number AS shift_number,
       min(CASE WHEN subtype = 'openShift' THEN content.date_time['$date'] END) AS opened_ms,
       max(CASE WHEN subtype = 'closeShift' THEN content.date_time['$date'] END) AS closed_ms,
       CAST(count(*) FILTER (WHERE subtype = 'receipt') AS BIGINT) AS receipts,
       CAST(sum(CASE WHEN subtype = 'receipt' THEN content.total_sum END) AS BIGINT) AS total
FROM u WHERE content.shift_number IS NOT NULL GROUP BY 1, 2
"""


def run_register_shift_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_shift_totals(feed(spark, tables_dir))


def _receipts_by_taxpayer(docs: DataFrame) -> DataFrame:
    columns = ["inn", "subtype", "amount", "nds18", "nds10", "cash", "ecash"]
    return one_copy(docs, columns).where((F.col("subtype") == RECEIPT) & F.col("inn").isNotNull())


def vat_by_taxpayer(docs: DataFrame) -> DataFrame:
    """Tax at the two rates and the receipt total per taxpayer."""
    return _receipts_by_taxpayer(docs).groupBy("inn").agg(
        F.sum("nds18").alias("nds18"), F.sum("nds10").alias("nds10"), F.sum("amount").alias("total")
    )


VAT_BY_TAXPAYER_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs)
SELECT content.user_inn AS inn, CAST(sum(content.nds18) AS BIGINT) AS nds18,
       CAST(sum(content.nds10) AS BIGINT) AS nds10, CAST(sum(content.total_sum) AS BIGINT) AS total
FROM u WHERE subtype = 'receipt' AND content.user_inn IS NOT NULL GROUP BY 1
"""


def run_vat_by_taxpayer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vat_by_taxpayer(feed(spark, tables_dir))


def payment_mix_by_taxpayer(docs: DataFrame) -> DataFrame:
    """Cash and electronic totals per taxpayer and the electronic share."""
    sums = _receipts_by_taxpayer(docs).groupBy("inn").agg(
        F.coalesce(F.sum("cash"), F.lit(0)).alias("cash"),
        F.coalesce(F.sum("ecash"), F.lit(0)).alias("ecash"),
    )
    paid = F.col("cash") + F.col("ecash")
    return sums.withColumn(
        "ecash_share", F.when(paid != 0, F.col("ecash").cast("double") / paid.cast("double"))
    )


PAYMENT_MIX_BY_TAXPAYER_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs),
s AS (
  SELECT content.user_inn AS inn, CAST(coalesce(sum(content.cash_total_sum), 0) AS BIGINT) AS cash,
         CAST(coalesce(sum(content.ecash_total_sum), 0) AS BIGINT) AS ecash
  FROM u WHERE subtype = 'receipt' AND content.user_inn IS NOT NULL GROUP BY 1)
SELECT inn, cash, ecash,
       CASE WHEN cash + ecash <> 0 THEN CAST(ecash AS DOUBLE) / CAST(cash + ecash AS DOUBLE) END AS ecash_share
FROM s
"""


def run_payment_mix_by_taxpayer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_by_taxpayer(feed(spark, tables_dir))


def hourly_receipt_profile(docs: DataFrame) -> DataFrame:
    """Receipts, total and mean amount per UTC hour of the day."""
    rows = one_copy(docs, ["subtype", "ts_ms", "amount"]).where(
        (F.col("subtype") == RECEIPT) & F.col("ts_ms").isNotNull()
    )
    return rows.groupBy(utc_hour(F.col("ts_ms")).alias("hour")).agg(
        F.count("*").alias("receipts"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("avg_amount"),
    )


HOURLY_RECEIPT_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs)
SELECT CAST(hour(epoch_ms(content.date_time['$date'])) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(content.total_sum) AS BIGINT) AS total,
       avg(content.total_sum) AS avg_amount
FROM u WHERE subtype = 'receipt' AND content.date_time['$date'] IS NOT NULL GROUP BY 1
"""


def run_hourly_receipt_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_receipt_profile(feed(spark, tables_dir))


def approx_daily_active_registers(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registers per UTC day, from a HyperLogLog++ sketch.

    State per day is a fixed-size sketch, so busy days cost no more memory
    than quiet ones; ``rsd`` is the relative standard error of the estimate.
    """
    rows = docs.where(F.col("ts_ms").isNotNull() & F.col("kkt_reg_id").isNotNull())
    return rows.groupBy(utc_date(F.col("ts_ms")).alias("day")).agg(
        F.approx_count_distinct("kkt_reg_id", rsd).cast("double").alias("registers")
    )


def run_approx_daily_active_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_registers(feed(spark, tables_dir))


# --------------------------------------------------------------------------- feed quality


def duplicate_fiscal_documents(docs: DataFrame) -> DataFrame:
    """Documents delivered more than once, with the number of copies."""
    return (
        docs.groupBy("document_id").agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)
    )


DUPLICATE_FISCAL_DOCUMENTS_SQL = """
SELECT document_id, CAST(count(*) AS BIGINT) AS copies FROM fiscal_docs
GROUP BY document_id HAVING count(*) >= 2
"""


def run_duplicate_fiscal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_fiscal_documents(feed(spark, tables_dir))


def late_fiscal_documents(docs: DataFrame, threshold_ms: int = LATE_THRESHOLD_MS) -> DataFrame:
    """Documents that arrived more than ``threshold_ms`` after issue."""
    delay = F.col("received_ms") - F.col("ts_ms")
    return (
        one_copy(docs, ["kkt_reg_id", "ts_ms", "received_ms"])
        .select(
            "document_id",
            "kkt_reg_id",
            F.col("ts_ms").alias("issued_ms"),
            "received_ms",
            delay.alias("delay_ms"),
        )
        .where(F.col("delay_ms") > threshold_ms)
    )


LATE_FISCAL_DOCUMENTS_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs)
SELECT document_id, kkt_reg_id, content.date_time['$date'] AS issued_ms,
       receive_date['$date'] AS received_ms,
       receive_date['$date'] - content.date_time['$date'] AS delay_ms
FROM u WHERE receive_date['$date'] - content.date_time['$date'] > 86400000
"""


def run_late_fiscal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_fiscal_documents(feed(spark, tables_dir))


def fiscal_quality_report(raw_docs: DataFrame) -> DataFrame:
    """Counts of defective rows, one row per check, from one aggregate pass.

    Takes the raw feed (not the flattened one) because some checks look at
    the date map itself.
    """
    inn = F.col("content.user_inn")
    date_map = F.col("content.date_time")
    subtype = F.col("subtype")
    checks = {
        "null_inn": inn.isNull(),
        "padded_inn": inn != F.trim(inn),
        "null_time": date_map.isNull() | ~F.map_contains_key(date_map, F.lit("$date")),
        "null_subtype": subtype.isNull(),
        "unknown_subtype": subtype.isNotNull() & ~subtype.isin(KNOWN_SUBTYPES),
        "receipt_without_amount": (subtype == RECEIPT) & F.col("content.total_sum").isNull(),
    }
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()]
    aggs.append((F.count("*") - F.countDistinct("document_id")).alias("repeated_row"))
    wide = raw_docs.agg(*aggs)
    return wide.unpivot([], list(wide.columns), "check", "rows")


FISCAL_QUALITY_REPORT_SQL = """
SELECT 'null_inn' AS "check", CAST(count(*) FILTER (WHERE content.user_inn IS NULL) AS BIGINT) AS rows FROM fiscal_docs
UNION ALL SELECT 'padded_inn', CAST(count(*) FILTER (WHERE content.user_inn <> trim(content.user_inn)) AS BIGINT) FROM fiscal_docs
UNION ALL SELECT 'null_time', CAST(count(*) FILTER (WHERE content.date_time IS NULL
                                            OR NOT map_contains(content.date_time, '$date')) AS BIGINT) FROM fiscal_docs
UNION ALL SELECT 'null_subtype', CAST(count(*) FILTER (WHERE subtype IS NULL) AS BIGINT) FROM fiscal_docs
UNION ALL SELECT 'unknown_subtype', CAST(count(*) FILTER (WHERE subtype IS NOT NULL AND subtype NOT IN
       ('receipt', 'openShift', 'closeShift', 'bso', 'receiptCorrection', 'fiscalReport')) AS BIGINT) FROM fiscal_docs
UNION ALL SELECT 'receipt_without_amount', CAST(count(*) FILTER (WHERE subtype = 'receipt'
                                            AND content.total_sum IS NULL) AS BIGINT) FROM fiscal_docs
UNION ALL SELECT 'repeated_row', CAST(count(*) - count(DISTINCT document_id) AS BIGINT) FROM fiscal_docs
"""


def run_fiscal_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_quality_report(read_table(spark, tables_dir, "fiscal_docs"))


# --------------------------------------------------------------------------- added checks

# A receipt is an outlier when its amount is at least this many times its taxpayer's median.
OUTLIER_FACTOR = 100
# Accuracy of the approximate median (rank error about 1 / accuracy).
MEDIAN_ACCURACY = 10_000
# Parts that a taxpayer's receipts are joined in.
MEDIAN_SALTS = 64


def receipt_amount_outliers(
    docs: DataFrame, factor: int = OUTLIER_FACTOR, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Receipts whose amount is at least ``factor`` times the taxpayer's median receipt.

    Catches amounts entered in the wrong unit (a thousand times too large).
    The median comes from ``percentile_approx``, a fixed-size sketch per
    taxpayer, so a taxpayer with a huge share of receipts costs no more
    memory than a small one.
    """
    receipts = one_copy(docs, ["inn", "subtype", "amount"]).where(
        (F.col("subtype") == RECEIPT) & F.col("inn").isNotNull() & F.col("amount").isNotNull()
    )
    medians = receipts.groupBy("inn").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount")
    )
    # Each median is repeated over the salts its receipts use, so a dominant taxpayer is many tasks.
    receipts = receipts.withColumn("salt", F.pmod(F.xxhash64("document_id"), F.lit(MEDIAN_SALTS)).cast("int"))
    medians = receipts.select("inn", "salt").distinct().join(medians, "inn")
    flagged = receipts.join(medians, ["inn", "salt"]).where(
        (F.col("median_amount") > 0) & (F.col("amount") >= F.col("median_amount") * factor)
    )
    return flagged.select("document_id", "inn", "amount", "median_amount")


def run_receipt_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipt_amount_outliers(feed(spark, tables_dir))


def shifts_without_open(docs: DataFrame) -> DataFrame:
    """Register shifts that took receipts but have no shift-opening document."""
    totals = register_shift_totals(docs)
    return totals.where(F.col("opened_ms").isNull() & (F.col("receipts") > 0)).select(
        "kkt_reg_id", "shift_number", "receipts", "total"
    )


SHIFTS_WITHOUT_OPEN_SQL = """
WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs),
s AS (
  SELECT kkt_reg_id, content.shift_number AS shift_number,
         count(*) FILTER (WHERE subtype = 'openShift') AS opens,
         CAST(count(*) FILTER (WHERE subtype = 'receipt') AS BIGINT) AS receipts,
         CAST(sum(CASE WHEN subtype = 'receipt' THEN content.total_sum END) AS BIGINT) AS total,
         min(CASE WHEN subtype = 'openShift' THEN content.date_time['$date'] END) AS opened_ms
  FROM u WHERE content.shift_number IS NOT NULL GROUP BY 1, 2)
SELECT kkt_reg_id, shift_number, receipts, total FROM s WHERE opened_ms IS NULL AND receipts > 0
"""


def run_shifts_without_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts_without_open(feed(spark, tables_dir))


# Document numbers per task where a drive's numbers are searched for gaps.
NUMBERS_PER_CHUNK = 100_000


def document_number_gaps(docs: DataFrame, numbers_per_chunk: int = NUMBERS_PER_CHUNK) -> DataFrame:
    """Runs of document numbers that a fiscal drive skipped between two that it used.

    ``docs`` is the raw feed.  Numbers are searched in ranges whose edges are then joined up, so a
    drive with very many documents is no single task, and a gap may span any number of ranges.
    Repeated numbers are neighbours without a gap.
    """
    used = docs.select("fs_id", F.col("content.fiscal_document_number").cast("bigint").alias("number"))
    used = used.where(F.col("fs_id").isNotNull() & F.col("number").isNotNull())
    paired = with_neighbour(used, ["fs_id"], ["number"], ["number"], chunk=F.floor(F.col("number") / numbers_per_chunk))
    following = F.col("next.number")
    return paired.where(following > F.col("number") + 1).select(
        "fs_id", (F.col("number") + 1).alias("first_missing"), (following - 1).alias("last_missing"), (following - F.col("number") - 1).alias("missing")
    )


DOCUMENT_NUMBER_GAPS_SQL = """
WITH u AS (SELECT DISTINCT fs_id, CAST(content.fiscal_document_number AS BIGINT) AS n FROM fiscal_docs
           WHERE fs_id IS NOT NULL AND content.fiscal_document_number IS NOT NULL),
p AS (SELECT *, lead(n) OVER (PARTITION BY fs_id ORDER BY n) AS m FROM u)
SELECT fs_id, n + 1 AS first_missing, m - 1 AS last_missing, m - n - 1 AS missing FROM p WHERE m > n + 1
"""


def run_document_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_number_gaps(read_table(spark, tables_dir, "fiscal_docs"))


def receipt_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, unusable)``: the item lists of all receipts, and the receipts whose list can't be used.

    ``docs`` is the raw feed; each document counts once.  ``lines`` has document_id and ``items``, an array
    of name, quantity and sum.  A list is unusable, as a whole, if its text isn't a JSON array of objects
    that all have a text as name and whole numbers, written without point or exponent, as quantity and sum.
    """
    receipts = one_copy(docs.where(F.col("subtype") == RECEIPT).select("document_id", F.col("content.items").alias("text")), ["text"])
    receipts = receipts.where(F.col("text").isNotNull())
    # The parser stops after the first value.  Text that closes one bracket too early to hide more behind
    # it can do so in an array or in an object, but not in both.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit("]"))) == 1
    parsed = F.try_parse_json(F.concat(F.lit('{"items":'), F.col("text"), F.lit("}")))
    rows = receipts.select("document_id", F.when(whole, F.try_variant_get(parsed, "$.items", "array<variant>")).alias("values"))

    def kind(value: Column, field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))

    def usable(value: Column) -> Column:
        fits = (kind(value, "name") == "STRING") & (kind(value, "quantity") == "BIGINT") & (kind(value, "sum") == "BIGINT")
        return F.coalesce(fits, F.lit(False))

    item = lambda v: F.struct(
        F.try_variant_get(v, "$.name", "string").alias("name"), F.try_variant_get(v, "$.quantity", "bigint").alias("quantity"),
        F.try_variant_get(v, "$.sum", "bigint").alias("sum"),
    )
    rows = rows.withColumn("usable", F.coalesce(F.forall("values", usable), F.lit(False)))
    return rows.where("usable").select("document_id", F.transform("values", item).alias("items")), rows.where("not usable").select("document_id")


def product_sales(lines: DataFrame) -> DataFrame:
    """Receipts, quantity and revenue per product name, from :func:`receipt_lines`.

    Lines are summed up per receipt and product first, so a receipt that lists a product twice counts once.
    A sum beyond the range of bigint is null.
    """
    sold = lines.select("document_id", F.inline("items"))
    per_receipt = sold.groupBy("document_id", "name").agg(F.try_sum("quantity").alias("quantity"), F.try_sum("sum").alias("sum"))
    return per_receipt.groupBy("name").agg(
        F.count("*").alias("receipts"), F.try_sum("quantity").alias("quantity"), F.try_sum("sum").alias("revenue")
    )


# Reads every list as it is; the tables it is compared on hold no numbers with a point or exponent.
PRODUCT_SALES_SQL = """
WITH d AS (SELECT DISTINCT document_id, content.items AS t FROM fiscal_docs WHERE subtype = 'receipt' AND json_valid(content.items)),
l AS (SELECT document_id, unnest(CAST(t AS JSON[])) AS j FROM d WHERE json_type(t) = 'ARRAY'),
v AS (SELECT document_id, j->>'name' AS name, json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
        AND json_type(j, '$.sum') IN ('UBIGINT', 'BIGINT') AS ok,
        TRY_CAST(j->>'quantity' AS BIGINT) AS q, TRY_CAST(j->>'sum' AS BIGINT) AS s FROM l),
b AS (SELECT document_id FROM v WHERE ok IS NOT TRUE OR q IS NULL OR s IS NULL)
SELECT name, count(DISTINCT document_id) AS receipts, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(s) AS BIGINT) AS revenue
FROM v WHERE document_id NOT IN (SELECT document_id FROM b) GROUP BY name
"""


def run_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of all products; receipts whose item list can't be used are written beside them."""
    lines, unusable = receipt_lines(read_table(spark, tables_dir, "fiscal_docs"))
    unusable.write.parquet(f"{scratch_dir(spark, 'product_sales')}/unusable")
    return product_sales(lines)


def products_bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the ``k`` others that stand on most of its receipts, from :func:`receipt_lines`.

    ``receipts`` list both products, ``share`` is their part of all receipts that list ``product``.  A
    receipt counts once for a pair; ties go to the name that comes first.  A receipt with very many
    products has its pairs counted block by block.
    """
    checkpoint_root(lines.sparkSession)
    listed = lines.select("document_id", F.inline("items")).select("name", "document_id").distinct().checkpoint()
    pairs = shared_member_counts(listed, owner="name", member="document_id")
    sides = [F.struct(F.col(a).alias("product"), F.col(b).alias("other_product"), F.col("n").alias("receipts")) for a, b in (("owner1", "owner2"), ("owner2", "owner1"))]
    best = top_k_per_group(pairs.select(F.inline(F.array(*sides))), ["product"], [F.col("receipts").desc(), F.col("other_product").asc()], k)
    total = listed.groupBy(F.col("name").alias("product")).agg(F.count("*").alias("total"))
    return best.join(total, "product").select("product", "rank", "other_product", "receipts", (F.col("receipts") / F.col("total")).alias("share"))


PRODUCTS_BOUGHT_TOGETHER_SQL = PRODUCT_SALES_SQL.rpartition("SELECT name, count")[0].rstrip() + """,
g AS (SELECT DISTINCT document_id, name FROM v WHERE document_id NOT IN (SELECT document_id FROM b)),
p AS (SELECT x.name AS product, y.name AS other_product, count(*) AS receipts FROM g x JOIN g y USING (document_id) WHERE x.name <> y.name GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY receipts DESC, other_product) AS rank FROM p)
SELECT product, CAST(rank AS INTEGER) AS rank, other_product, receipts, receipts / (SELECT count(*) FROM g WHERE name = product) AS share
FROM r WHERE rank <= 10
"""


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(receipt_lines(read_table(spark, tables_dir, "fiscal_docs"))[0])
