"""Structured Streaming jobs over folders that receive one file per batch.

``segments`` (running audience reach, topic publishing), ``friends``
(per-batch shared-friend counts) and ``fiscal`` (running receipt totals,
exactly-once document table); ``files`` holds the shared file-stream and
sink plumbing.
"""
