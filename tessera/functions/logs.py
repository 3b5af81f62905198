"""Line classification for server logs (Java regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from line ends: ASCII space, tab, LF, VT, FF, CR.
TRAILING_SPACE = "[ \\t\\n\\x0B\\f\\r]+$"
SURROUNDING_SPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"
# Log entry header: "[YYYY-MM-dd.HH:mm:ss] [thread/SEVERITY]: message"; group 1 is the severity.
HEADER = r"^\[\d{4}-\d{2}-\d{2}\.\d{2}:\d{2}:\d{2}\] \[[^\]/]*/([A-Z]+)\]: "
# Exception line: a class name ending in Exception or Error, optionally ": message".
EXCEPTION_LINE = r"(?s)^[A-Za-z_$][\w$.]*(Exception|Error)(: .*)?$"
# Time, thread and message of a header line.
HEADER_PARTS = HEADER.replace(r"[^\]/]*", r"([^\]/]*)")
FRAME_PREFIX = "\tat"
CAUSE_PREFIX = "Caused"
CAUSED_BY = "Caused by: "
ELIDED_PREFIX = "\t..."


def right_trimmed(line: Column) -> Column:
    return F.regexp_replace(line, TRAILING_SPACE, "")


def is_frame(line: Column) -> Column:
    return line.startswith(FRAME_PREFIX)


def frame_key(line: Column) -> Column:
    """Text from the fifth character up to the first '(' (or the end)."""
    return F.substring_index(F.substr(line, F.lit(5)), "(", 1)


def is_header(line: Column) -> Column:
    return line.rlike(HEADER)


def severity(line: Column) -> Column:
    return F.regexp_extract(line, HEADER, 1)


def header_time(line: Column) -> Column:
    """A header's time, read as UTC; null if there is no such time."""
    return F.try_to_timestamp(F.concat(F.substr(line, F.lit(2), F.lit(19)), F.lit(" UTC")), F.lit("yyyy-MM-dd.HH:mm:ss VV"))


def header_thread(line: Column) -> Column:
    return F.regexp_extract(line, HEADER_PARTS, 1)


def header_message(line: Column) -> Column:
    return right_trimmed(F.regexp_replace(line, HEADER, ""))


def cause_class(line: Column) -> Column:
    """Class named by a 'Caused by: ' line, up to the first ':' and trimmed."""
    after = F.substr(line, F.lit(len(CAUSED_BY) + 1))
    return F.regexp_replace(F.substring_index(after, ":", 1), SURROUNDING_SPACE, "")
