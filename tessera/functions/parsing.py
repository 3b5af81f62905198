"""Strict text-to-number parsers as column expressions.

Spark's casts accept more than the feeds allow (``nan``, ``Infinity``,
surrounding white space of any kind), so a value converts only when its text
first matches the grammar below; everything else becomes null and can be
quarantined with a reason.  The grammars end in ``\\z``: ``$`` would also match before a
final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional point and fraction (or a point
# and digits), optional exponent.
DECIMAL = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\z"
# Integer: optional minus sign and ASCII digits.
INTEGER = r"^-?[0-9]+\z"


def ascii_trim(text: Column) -> Column:
    """Remove surrounding ASCII spaces (only U+0020)."""
    return F.trim(text)


def parse_decimal(text: Column) -> Column:
    """The number as a double, or null when the trimmed text is not a finite decimal."""
    t = ascii_trim(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL) & ~F.isnan(value) & (F.abs(value) != float("inf")), value)


def is_integer_text(text: Column) -> Column:
    return F.coalesce(ascii_trim(text).rlike(INTEGER), F.lit(False))


def integer_value(text: Column) -> Column:
    """Exact value of integer text (up to 38 digits) as a decimal, else null."""
    return F.when(is_integer_text(text), ascii_trim(text).try_cast("decimal(38,0)"))
