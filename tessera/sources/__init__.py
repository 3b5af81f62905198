"""Readers and writers: ``tables`` (Parquet tables by name), ``json_lines``
(declared-schema JSON with malformed-line detection), ``delimited``
(tab-separated and positional CSV input, sorted result files), ``lines``
(text files with file and line position) and ``topics`` (per-topic
message sinks)."""
