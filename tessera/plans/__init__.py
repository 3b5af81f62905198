"""Batch jobs, one module per data domain.

``fiscal`` and ``feed_storage`` (cash-register feed), ``text`` (articles),
``logs`` (server logs), ``graph`` (follower graph), ``friends`` (friend
lists), ``segments`` (site visits), ``kills`` (game kill logs) and
``roster`` (people rows).  Every module has ``run_<job>(spark, tables_dir)``
helpers that read ``<tables_dir>/<table>.parquet``.
"""
