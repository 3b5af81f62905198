"""JSON-lines input under a declared nested schema.

Spark's JSON reader in ``PERMISSIVE`` mode keeps going past bad input.  With
a corrupt-record column it marks two kinds of rows: lines that are not JSON
objects at all (malformed; they carry no data) and well-formed objects with a
value of the wrong type, such as an amount written as a quoted string or one
too large for ``bigint`` (those keep every other field, the bad field is
null).  :func:`is_malformed` tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# Declared schema of the cash-register feed, field names as the feed writes them.
FISCAL_DOC_DDL = (
    "document_id bigint, oid map<string,string>, ofd_id string, kkt_reg_id string, fs_id string, "
    "receive_date map<string,bigint>, subtype string, protocol_version string, protocol_subversion int, "
    "content struct<fiscal_drive_number:string, modifiers:string, operator:string, items:string, "
    "kkt_reg_id:string, user_name:string, user_inn:string, taxation_type:string, raw_data:string, "
    "operation_type:int, request_number:int, nds18:bigint, nds10:bigint, cash_total_sum:bigint, "
    "ecash_total_sum:bigint, fiscal_document_number:int, total_sum:bigint, receipt_code:int, "
    "shift_number:int, fiscal_sign:bigint, date_time:map<string,bigint>>"
)


def fiscal_doc_schema() -> StructType:
    return StructType.fromDDL(FISCAL_DOC_DDL)


def with_corrupt_column(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with ``schema`` plus the ``_corrupt_record`` column."""
    return (
        spark.read.schema(with_corrupt_column(schema))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )


def is_malformed(corrupt: Column | None = None) -> Column:
    """True for a line that is not a JSON object (its corrupt text has no keys)."""
    corrupt = corrupt if corrupt is not None else F.col(CORRUPT)
    return corrupt.isNotNull() & F.json_object_keys(corrupt).isNull()


def json_table_ddl(table: str, schema: StructType, location: str) -> str:
    """``CREATE TABLE`` for an external JSON table with a corrupt-record column."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt_column(schema).fields)
    return (
        f"CREATE TABLE {table} ({columns}) USING json "
        f"OPTIONS (mode 'PERMISSIVE', columnNameOfCorruptRecord '{CORRUPT}') LOCATION '{location}'"
    )
