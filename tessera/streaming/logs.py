"""Error rates of server logs, kept current while lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.logs import header_time, is_header, severity
from tessera.streaming.files import file_stream, read_result, start_running, write_per_epoch

LINE_SCHEMA = "log_file string, line string"
RATE_SCHEMA = "log_file string, window_start timestamp, entries bigint, errors bigint"


def error_rates(lines: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Log entries and those of severity ERROR or FATAL per file and time window (UTC).

    ``lines`` may be a table or a stream.  There is no watermark: an entry counts in its window however
    late it arrives, so a stream's state keeps two numbers for every window.
    """
    line = F.col("line")
    headers = lines.where(is_header(line)).select("log_file", header_time(line).alias("logged_at"), severity(line).isin("ERROR", "FATAL").alias("error"))
    windows = headers.where("logged_at is not null").groupBy("log_file", F.window("logged_at", window).alias("window"))
    counts = windows.agg(F.count("*").alias("entries"), F.count_if("error").alias("errors"))
    return counts.select("log_file", F.col("window.start").alias("window_start"), "entries", "errors")


def start_error_rates(spark: SparkSession, source: str, work: str, interval: str = "10 seconds", files_per_batch: int = 100) -> StreamingQuery:
    """Count the lines of Parquet files that arrive in ``source`` until the returned query is stopped.

    Each batch writes the windows that it changed under ``work``.  Started again with the same ``work``,
    the stream goes on where it stopped and counts no file twice.
    """
    rates = error_rates(file_stream(spark, source, LINE_SCHEMA, files_per_batch=files_per_batch))
    writer = rates.writeStream.outputMode("update").foreachBatch(write_per_epoch(f"{work}/rates"))
    return start_running(spark, writer, f"{work}/checkpoint", interval)


def current_error_rates(spark: SparkSession, work: str) -> DataFrame:
    """The latest counts of every window.  Counts only grow, so the latest are the largest."""
    written = read_result(spark, f"{work}/rates", RATE_SCHEMA)
    return written.groupBy("log_file", "window_start").agg(F.max("entries").alias("entries"), F.max("errors").alias("errors"))


LOG_ERROR_RATE_SQL = r"""
WITH h AS (
  SELECT log_file, try_strptime(substr(line, 2, 19), '%Y-%m-%d.%H:%M:%S') AS logged_at,
    regexp_extract(line, '^\[\d{4}-\d{2}-\d{2}\.\d{2}:\d{2}:\d{2}\] \[[^\]/]*/([A-Z]+)\]: ', 1) AS severity
  FROM server_logs)
SELECT log_file, time_bucket(INTERVAL 5 MINUTES, logged_at) AS window_start, count(*) AS entries,
  count(*) FILTER (WHERE severity IN ('ERROR', 'FATAL')) AS errors
FROM h WHERE severity <> '' AND logged_at IS NOT NULL GROUP BY 1, 2
"""
