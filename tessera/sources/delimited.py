"""Delimited text: typed tab-separated files, positional CSV, sorted result files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
# Stands for "no null marker": with it a quoted empty field reads as an empty string.  An
# unquoted one is null either way.
NO_NULL_MARKER = "\u0000"


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | StructType,
    sep: str = "\t",
    keep_corrupt: bool = False,
    header: bool = False,
    quoted: bool = False,
) -> DataFrame:
    """Read delimited text under a declared schema (never inferred).

    Quoting is off unless ``quoted`` (then a field may be wrapped in double
    quotes, with inner quotes doubled), so quote characters are ordinary
    text.  An empty field is null unless it is quoted (:func:`read_tab_lines` keeps it as ``""``).
    With ``keep_corrupt`` a line whose fields do not convert to the declared
    types is kept with nulls and its raw text in ``_corrupt_record``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if keep_corrupt:
        schema = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
    )
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "")
    if quoted:
        reader = reader.option("nullValue", NO_NULL_MARKER)
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_tab_lines(spark: SparkSession, paths: str | Sequence[str], schema: str | StructType) -> DataFrame:
    """Tab-separated lines split into the declared fields, empty fields kept as ``""``.

    The CSV reader turns every empty unquoted field into null; this reader
    keeps an empty string (a typed field that is empty or does not convert
    is null).  The last field takes the rest of the line, further tabs
    included.  ``_bad`` is true when a typed field's text does not convert.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)
    parts = F.split(F.col("value"), "\t", len(schema.fields))
    cols, bad = [], F.lit(False)
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, StringType):
            cols.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        bad = bad | (typed.isNull() & raw.isNotNull() & (raw != ""))
        cols.append(typed.alias(field.name))
    return lines.select(*cols, bad.alias("_bad"))


def read_positional_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], line_breaks: bool = False
) -> DataFrame:
    """Read CSV files as all-string columns named by position; no header handling.

    Several paths are read as one input.  Header lines stay as rows and are
    rejected later by the typed checks, exactly like malformed lines.  An
    empty unquoted field is null, as is one missing from a short line; an empty
    quoted one is empty text.  Quotes inside a quoted field are doubled, and
    backslashes are ordinary text.  With ``line_breaks`` quoted fields may hold line
    breaks, and lines end in a line feed; each file is then read by one task, so large
    inputs should be many files.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if line_breaks:  # a named separator keeps the reader from turning carriage returns into line feeds
        reader = reader.option("multiLine", "true").option("lineSep", "\n")
    return (
        reader.option("nullValue", NO_NULL_MARKER)
        .option("escape", '"')
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", quoted: bool = True) -> None:
    """Write rows as delimited text, replacing earlier output at ``path``.

    With ``quoted`` a value holding the separator, a quote or a line break is
    wrapped in double quotes (inner quotes doubled), so the file reads back
    exactly with ``read_delimited(..., quoted=True)``.
    """
    writer = df.write.mode("overwrite").option("sep", sep)
    # Spark trims values on writing unless told not to.
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer = writer.option("quote", '"').option("escape", '"') if quoted else writer.option("quote", "")
    writer.csv(path)


def write_sorted_delimited(
    df: DataFrame, path: str, order: Sequence[Column], sep: str = "\t", quoted: bool = True
) -> None:
    """Write the whole result in ``order`` (range-partitioned global sort)."""
    write_delimited(df.orderBy(*order), path, sep, quoted)
