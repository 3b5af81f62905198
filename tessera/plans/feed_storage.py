"""Storage jobs for the cash-register feed: loading JSON lines into tables,
comparing storage formats, and merging deliveries into a keyed snapshot.

Tables are created in a database whose location is passed in (normally a
folder under the shared checkpoint root), so managed copies never land in a
machine-local warehouse.
"""

from __future__ import annotations

import json
import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fiscal import documents
from tessera.operators.snapshot import merge_into_snapshot, read_snapshot
from tessera.plans.fiscal import top_taxpayers
from tessera.session import scratch_dir
from tessera.sources.json_lines import CORRUPT, fiscal_doc_schema, is_malformed, json_table_ddl
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

STORED_COLUMNS = ["document_id", "kkt_reg_id", "inn", "subtype", "ts_ms", "amount", "received_ms"]
FORMATS = ["text", "orc", "parquet"]
# Storage format used for each named copy; the row-oriented text copy is JSON lines,
# since delimited text cannot hold the nested columns.
FORMAT_SOURCES = {"text": "json", "orc": "orc", "parquet": "parquet"}


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    name = name or f"tessera_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stored_documents(docs: DataFrame) -> DataFrame:
    return documents(docs).select(*STORED_COLUMNS)


def load_fiscal_documents(
    spark: SparkSession, json_path: str, database: str, external: str = "fiscal_json", columnar: str = "fiscal_orc"
) -> tuple[DataFrame, int]:
    """Register JSON-lines files as a table, copy them to ORC once, count bad lines.

    The external table is dropped and re-created on every call (it only
    holds a definition).  The managed ORC copy is created only if absent, so
    a rerun reuses it.  Returns the flattened documents read from the ORC copy
    and the number of malformed lines, which yield no row and are counted
    while the copy is written.
    """
    ext = f"{database}.{external}"
    orc = f"{database}.{columnar}"
    spark.sql(f"DROP TABLE IF EXISTS {ext}")
    schema = fiscal_doc_schema()
    spark.sql(json_table_ddl(ext, schema, json_path))
    flagged = spark.table(ext).withColumn("_malformed", is_malformed(F.col(CORRUPT)))
    if spark.catalog.tableExists(orc):
        malformed = flagged.agg(F.count_if("_malformed").alias("n"), F.count("document_id")).first()["n"]
    else:
        seen = Observation()
        rows = flagged.observe(seen, F.count_if("_malformed").alias("malformed")).where(~F.col("_malformed"))
        rows.select(*[F.col(f"`{f.name}`") for f in schema.fields]).write.format("orc").saveAsTable(orc)
        malformed = seen.get["malformed"]
    log.info("fiscal JSON load: %d malformed lines skipped", malformed)
    return stored_documents(spark.table(orc)), int(malformed)


def copy_as(spark: SparkSession, docs: DataFrame, database: str, fmt: str, mode: str = "overwrite") -> str:
    """Copy every column of ``docs`` into ``database.fiscal_<fmt>`` stored as ``fmt``.

    ``mode="ignore"`` keeps an existing copy (create only if absent).
    """
    table = f"{database}.fiscal_{fmt}"
    docs.write.format(FORMAT_SOURCES[fmt]).mode(mode).saveAsTable(table)
    return table


def compare_formats(
    spark: SparkSession, docs: DataFrame, database: str, formats: list[str] = FORMATS
) -> tuple[DataFrame, dict[str, float]]:
    """Store ``docs`` once per format and run the top-taxpayer query on each copy.

    Returns one row per format (``format, inn, total``) and, separately, the
    query time in seconds per format.  Each query result is a single row,
    so the rows are gathered and returned as a small DataFrame.
    """
    rows, timings = [], {}
    for fmt in formats:
        table = copy_as(spark, docs, database, fmt)
        started = time.perf_counter()
        best = top_taxpayers(documents(spark.table(table)), k=1).collect()
        timings[fmt] = time.perf_counter() - started
        rows.extend((fmt, r.inn, r.total) for r in best)
    log.info("top-taxpayer query time per format (s): %s", json.dumps(timings))
    return spark.createDataFrame(rows, "format string, inn string, total bigint"), timings


def run_compare_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "formats")
    database = create_database(spark, f"{work}/warehouse")
    result, timings = compare_formats(spark, read_table(spark, tables_dir, "fiscal_docs"), database)
    spark.createDataFrame([(k, v) for k, v in timings.items()], "format string, seconds double").write.mode(
        "overwrite"
    ).json(f"{work}/timings")
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return result


COMPARE_FORMATS_SQL = """
WITH t AS (
  SELECT content.user_inn AS inn, CAST(SUM(content.total_sum) AS BIGINT) AS total
  FROM fiscal_docs WHERE subtype = 'receipt' GROUP BY 1
  ORDER BY total DESC NULLS LAST, inn ASC NULLS LAST LIMIT 1)
SELECT f.format, t.inn, t.total FROM (VALUES ('text'), ('orc'), ('parquet')) f(format), t
"""


def merge_fiscal_snapshot(
    spark: SparkSession, base: DataFrame, updates: DataFrame, root: str, repeats: int = 2
) -> DataFrame:
    """Write ``base`` as the first snapshot, then merge ``updates`` ``repeats`` times.

    Each merge keeps, per ``document_id``, the delivery with the greatest
    ``received_ms``; repeating a merge changes nothing.  Returns the newest
    snapshot.
    """
    keys, version_cols = ["document_id"], ["received_ms"]
    version = merge_into_snapshot(spark, root, stored_documents(base), keys, version_cols)
    for _ in range(repeats):
        version = merge_into_snapshot(spark, root, stored_documents(updates), keys, version_cols)
    return read_snapshot(spark, root, version)
