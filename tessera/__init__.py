"""tessera: DataFrame and Structured Streaming jobs for transaction, text, log,
graph, audience and spatial analytics, built from Spark's own operators.

Subpackages:

* ``sources``   -- readers and writers (Parquet tables, JSON lines, delimited
  text, ordered log lines, format copies, SQL tables, topic folders).
* ``functions`` -- column expressions shared by several jobs (epoch-time
  helpers, tokenisers, number parsers, segment rules).
* ``operators`` -- reusable distributed building blocks (neighbour rows in a
  hot group, carry-forward, top-k, shared-member pair counts, breadth-first
  search, keyed upserts, quarantine splits).
* ``plans``     -- the batch jobs, one module per data domain.
* ``streaming`` -- the streaming jobs over files that arrive one batch at a time.
"""

__all__ = ["session"]
