"""Column expressions over the cash-register feed.

Times in the feed are epoch milliseconds wrapped in maps under ``$date``.
All calendar fields are derived by integer arithmetic on UTC epoch time, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key under which the feed stores epoch milliseconds inside its date maps.
DATE_KEY = "$date"
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Document kinds of the feed, spelled as the registers send them.
RECEIPT = "receipt"
OPEN_SHIFT = "openShift"
CLOSE_SHIFT = "closeShift"
KNOWN_SUBTYPES = ["receipt", "openShift", "closeShift", "bso", "receiptCorrection", "fiscalReport"]


def epoch_ms(map_col: str | Column) -> Column:
    """The ``$date`` entry of a date map; null when the map or the key is missing."""
    col = F.col(map_col) if isinstance(map_col, str) else map_col
    return col.getItem(DATE_KEY)


def utc_date(ms: Column) -> Column:
    """Calendar date (UTC) of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_day_of_month(ms: Column) -> Column:
    """Two-digit day of month ('01'-'31', UTC); null for a null time."""
    return F.lpad(F.dayofmonth(utc_date(ms)).cast("string"), 2, "0")


def utc_hour(ms: Column) -> Column:
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_ms_of_day(ms: Column) -> Column:
    return F.pmod(ms, F.lit(MS_PER_DAY))


def clock_ms(hhmmss: str) -> int:
    """Milliseconds after midnight of a 'HH:MM:SS' clock time."""
    h, m, s = (int(p) for p in hhmmss.split(":"))
    return ((h * 60 + m) * 60 + s) * 1000


def documents(docs: DataFrame) -> DataFrame:
    """Flatten the nested feed to the columns the analytic jobs read.

    Only the selected nested fields are read from storage (nested schema
    pruning), so the wide ``content`` struct, item lists and raw data stay on
    disk.
    """
    c = "content."
    return docs.select(
        F.col("document_id"),
        F.col("kkt_reg_id"),
        F.col(c + "user_inn").alias("inn"),
        F.col("subtype"),
        epoch_ms(c + "date_time").alias("ts_ms"),
        F.col(c + "total_sum").alias("amount"),
        epoch_ms("receive_date").alias("received_ms"),
        F.col(c + "shift_number").alias("shift_number"),
        F.col(c + "nds18").alias("nds18"),
        F.col(c + "nds10").alias("nds10"),
        F.col(c + "cash_total_sum").alias("cash"),
        F.col(c + "ecash_total_sum").alias("ecash"),
    )


def one_copy(docs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per document, keeping ``document_id`` and ``columns``.

    Resent documents are identical copies, so deduplicating the selected
    columns together with the id is the same as keeping one copy per id;
    ``distinct`` plans as a hash aggregate on those keys (partial
    deduplication happens before the shuffle).
    """
    return docs.select("document_id", *[c for c in columns if c != "document_id"]).distinct()
