"""Distributed building blocks shared by the jobs.

``ordered`` (neighbour rows and carried values in hot groups), ``pairs``
(blocked shared-member pair counts), ``bfs`` (breadth-first search),
``snapshot`` (keyed upserts into versioned snapshots), ``quarantine``
(accepted rows and rejects with reasons) and ``topk``.
"""
