"""Validated loading of people rows into a SQL table, its rejects, and JSON export.

Rows arrive as CSV text fields ``(line_id, name, age)``.  A row loads when
``age`` (surrounding ASCII spaces removed) is an optional minus and ASCII
digits with a value from 0 to 127, and ``name`` is present, non-empty and at
most 25 characters.  Validation happens in Spark before anything is written,
so the table only ever receives rows that satisfy its declared types.

The table is a Spark SQL table ``(name VARCHAR(25) NOT NULL, age TINYINT NOT
NULL)``; Spark enforces the length on insert but does not enforce ``NOT
NULL`` on file-based tables, which is why nulls are rejected up front.  To
load into an external database instead, write the same validated rows with
``DataFrameWriter.jdbc(url, table, mode="append")``; Spark then commits per
partition, so such a load is not atomic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import integer_value, is_integer_text
from tessera.operators.quarantine import split_rejects
from tessera.session import scratch_dir
from tessera.sources.delimited import read_positional_csv
from tessera.sources.tables import read_table

MAX_NAME = 25
AGE_RANGE = (0, 127)
PEOPLE_DDL = "name VARCHAR(25) NOT NULL, age TINYINT NOT NULL"


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster")


def read_people_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``Name,Age`` CSV files as text fields with a unique ``line_id`` per line.

    Header lines stay as rows; they fail validation on their age like any
    other unparsable line.
    """
    raw = read_positional_csv(spark, paths, ["name", "age"])
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "name", "age")


def validate_people(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(people, rejects)``: people are ``(line_id, name, age tinyint)``,
    rejects are ``(line_id, reason)`` with the first failing rule."""
    age = integer_value(F.col("age"))
    name = F.col("name")
    accepted, rejects = split_rejects(
        raw.withColumn("_age", age),
        [
            ("age_not_integer", ~is_integer_text(F.col("age"))),
            ("age_out_of_range", F.col("_age").isNull() | (F.col("_age") < AGE_RANGE[0]) | (F.col("_age") > AGE_RANGE[1])),
            ("bad_name", name.isNull() | (name == "") | (F.length(name) > MAX_NAME)),
        ],
    )
    people = accepted.select("line_id", "name", F.col("_age").cast("tinyint").alias("age"))
    return people, rejects.select("line_id", "reason")


def create_people_table(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({PEOPLE_DDL}) USING parquet LOCATION '{location}'")


def load_people(spark: SparkSession, raw: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Append the valid rows to ``table`` and read the table back.

    The table has no key, so loading the same rows twice stores them twice.
    """
    people, rejects = validate_people(raw)
    if quarantine:
        rejects.write.mode("overwrite").parquet(quarantine)
    people.select("name", "age").write.insertInto(table)
    return spark.table(table).select("name", "age")


def _people_table(spark: SparkSession, work: str) -> str:
    """A new table name in a database located under ``work``."""
    database = f"people_db_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work}/warehouse'")
    return f"{database}.people"


def _drop_database_of(spark: SparkSession, table: str) -> None:
    """Drop the run's own database; the people files lie outside it and stay."""
    spark.sql(f"DROP DATABASE {table.split('.')[0]} CASCADE")


def run_validated_roster_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "roster")
    table = _people_table(spark, work)
    create_people_table(spark, table, f"{work}/people")
    loaded = load_people(spark, roster(spark, tables_dir), table, f"{work}/rejects")
    _drop_database_of(spark, table)
    return spark.read.schema(loaded.schema).parquet(f"{work}/people")


_VALID_CTE = r"""
v AS (
  SELECT line_id, name, age, trim(age, ' ') AS t,
         regexp_matches(coalesce(trim(age, ' '), ''), '^-?[0-9]+$') AS is_int
  FROM roster),
w AS (SELECT *, CASE WHEN is_int THEN TRY_CAST(t AS DECIMAL(38,0)) END AS val FROM v),
r AS (
  SELECT line_id, name, val,
         CASE WHEN NOT is_int THEN 'age_not_integer'
              WHEN val IS NULL OR val < 0 OR val > 127 THEN 'age_out_of_range'
              WHEN name IS NULL OR name = '' OR length(name) > 25 THEN 'bad_name' END AS reason
  FROM w)"""

VALIDATED_ROSTER_LOAD_SQL = f"""
WITH {_VALID_CTE}
SELECT name, CAST(val AS TINYINT) AS age FROM r WHERE reason IS NULL
"""

ROSTER_REJECTS_SQL = f"""
WITH {_VALID_CTE}
SELECT line_id, reason FROM r WHERE reason IS NOT NULL
"""


def roster_rejects(raw: DataFrame) -> DataFrame:
    return validate_people(raw)[1]


def run_roster_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_rejects(roster(spark, tables_dir))


def people_json(people: DataFrame) -> DataFrame:
    """Compact JSON objects ``{"name":...,"age":...}`` in that key order."""
    return people.select(F.to_json(F.struct("name", "age")).alias("json"))


def export_people_json(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """Write the objects as JSON lines to ``path`` (replacing old output) and read them back."""
    people_json(people).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def run_export_roster_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "roster_json")
    table = _people_table(spark, work)
    create_people_table(spark, table, f"{work}/people")
    loaded = load_people(spark, roster(spark, tables_dir), table)
    exported = export_people_json(spark, loaded, f"{work}/json")
    _drop_database_of(spark, table)
    return exported


EXPORT_ROSTER_JSON_SQL = f"""
WITH {_VALID_CTE}
SELECT to_json(struct_pack(name := name, age := CAST(val AS TINYINT))) AS json FROM r WHERE reason IS NULL
"""
