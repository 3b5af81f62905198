import conftest
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows, duck_frame

from tessera.operators.edges import place_edges
from tessera.operators.pagerank import page_ranks
from tessera.operators.pairs import shared_member_counts, two_step_counts
from tessera.plans import friends, graph

CASES = [
    ("follower_degree", graph.run_follower_degree, graph.FOLLOWER_DEGREE_SQL),
    ("mutual_follows", graph.run_mutual_follows, graph.MUTUAL_FOLLOWS_SQL),
    ("hop_distances", graph.run_hop_distances, graph.HOP_DISTANCES_SQL),
    ("follow_suggestions", graph.run_follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    ("common_friends", friends.run_common_friends, friends.COMMON_FRIENDS_SQL),
    ("common_friends_by_batch", friends.run_common_friends_by_batch, friends.COMMON_FRIENDS_BY_BATCH_SQL),
    ("popular_friends", friends.run_popular_friends, friends.POPULAR_FRIENDS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, run, sql, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    assert_same_rows(run(spark, tables), duck_frame(tables, sql))


def _edges(spark, pairs):
    # (src, dst) pairs become follows rows: user_id = dst, follower_id = src
    return spark.createDataFrame([(d, s) for s, d in pairs], "user_id bigint, follower_id bigint")


SMALL_GRAPH = [(12, 2), (12, 10), (2, 3), (10, 3), (3, 12), (3, 34), (99, 12), (2, 2), (3, 34)]


def test_shortest_path_takes_the_numerically_smallest_sequence(spark):
    got = [tuple(r) for r in graph.shortest_path(spark, _edges(spark, SMALL_GRAPH)).collect()]
    assert got == [(3, "12,2,3,34")]


def test_shortest_path_edge_cases(spark):
    rows = _edges(spark, SMALL_GRAPH)
    assert graph.shortest_path(spark, rows, target=99).collect() == []
    assert [tuple(r) for r in graph.shortest_path(spark, rows, target=12).collect()] == [(0, "12")]
    direct = _edges(spark, SMALL_GRAPH + [(12, 34)])
    assert [tuple(r) for r in graph.shortest_path(spark, direct).collect()] == [(1, "12,34")]
    assert graph.shortest_path(spark, rows, max_hops=2).collect() == []


def _brute_force_pairs(rows):
    owners = {}
    for o, m in rows:
        if o is not None and m is not None:
            owners.setdefault(m, set()).add(o)
    counts = {}
    for members in owners.values():
        for a in members:
            for b in members:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return sorted((a, b, n) for (a, b), n in counts.items())


@pytest.mark.parametrize("block_size", [1, 2, 3, 1024])
def test_blocked_pairs_equal_brute_force(spark, block_size):
    rows = [(u, f) for u in range(1, 40) for f in range(100, 100 + (u % 7) + 1)]
    rows += [(u, 500) for u in range(1, 40)] + [(3, 500), (None, 500), (5, None)]
    df = spark.createDataFrame(rows, "o bigint, m bigint")
    got = sorted(tuple(r) for r in shared_member_counts(df, "o", "m", block_size=block_size).collect())
    assert got == _brute_force_pairs(rows)


def test_small_friend_lists(spark):
    lists = spark.createDataFrame(
        [
            (2, [100, 101, 101], 0), (10, [100, 101], 0), (9, [100], 0), (7, [], 0),
            (2, [200], 1), (10, [200], 1), (11, [100], 1), (4, None, 1),
        ],
        "user_id bigint, friends array<bigint>, batch_no int",
    )
    everything = sorted(tuple(r) for r in friends.common_friends(lists).collect())
    assert everything == sorted([(3, 2, 10), (1, 2, 9), (1, 9, 10), (1, 2, 11), (1, 9, 11), (1, 10, 11)])
    by_batch = sorted(tuple(r) for r in friends.common_friends_by_batch(lists).collect())
    assert by_batch == [(0, 2, 9, 1), (0, 2, 10, 2), (0, 9, 10, 1), (1, 2, 10, 1)]


def _python_shortest_path(tables, source=12, target=34, max_hops=51):
    rows = duck_frame(tables, "SELECT DISTINCT follower_id AS s, user_id AS d FROM follows WHERE follower_id IS NOT NULL")
    out = {}
    for s, d in zip(rows["s"], rows["d"]):
        if s != d:
            out.setdefault(int(s), set()).add(int(d))
    best = {source: (source,)}
    level = {source}
    hops = 0
    while level and hops < max_hops:
        if target in best:
            break
        hops += 1
        nxt = {}
        for u in level:
            for v in out.get(u, ()):
                if v not in best:
                    cand = best[u] + (v,)
                    if v not in nxt or cand < nxt[v]:
                        nxt[v] = cand
        best.update(nxt)
        level = set(nxt)
    if target not in best:
        return []
    return [(len(best[target]) - 1, ",".join(map(str, best[target])))]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_shortest_path_matches_in_memory_search(spark, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    got = [tuple(r) for r in graph.run_shortest_path(spark, tables).collect()]
    assert got == _python_shortest_path(tables)


def exact_ranks(accounts, edges):
    """Ranks from the linear equations that define them."""
    at = {v: i for i, v in enumerate(sorted(accounts))}
    n = len(at)
    flow = np.zeros((n, n))
    for s, d in set(edges):
        if s != d:
            flow[at[d], at[s]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {v: ranks[i] for v, i in at.items()}


def test_pagerank_equals_the_direct_solution(spark):
    pairs = [(i, 1) for i in range(2, 60)] + [(1, i) for i in range(2, 9)] + [(5, 6), (5, 6), (6, 5), (7, 7), (70, 70)]
    rows = _edges(spark, pairs).union(spark.createDataFrame([(80, None)], "user_id bigint, follower_id bigint"))
    got = {r.account_id: r["rank"] for r in graph.follower_pagerank(rows).collect()}
    want = exact_ranks({v for p in pairs for v in p} | {80}, pairs)
    assert got.keys() == want.keys() and all(abs(got[v] / want[v] - 1) < 1e-3 for v in want)
    assert abs(sum(got.values()) - 1) < 1e-9
    lowest = {got[v] for v in (9, 59, 70, 80)}
    assert len(lowest) == 1 and min(got.values()) in lowest
    split = page_ranks(rows.select(F.col("user_id").alias("vertex")).union(rows.select("follower_id")).where("vertex is not null").distinct(), graph.follow_edges(rows), edges_per_part=3)
    assert all(abs(r["rank"] / want[r.vertex] - 1) < 1e-3 for r in split.collect())
    assert graph.follower_pagerank(rows.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_of_whole_tables(spark, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    rows = [tuple(int(v) if pd.notna(v) else None for v in r) for r in duck_frame(tables, "SELECT follower_id, user_id FROM follows").itertuples(index=False)]
    want = exact_ranks({v for r in rows for v in r if v is not None}, [r for r in rows if None not in r])
    got = {r.account_id: r["rank"] for r in graph.run_follower_pagerank(spark, tables).collect()}
    assert got.keys() == want.keys() and all(abs(got[v] / want[v] - 1) < 1e-3 for v in want)


@pytest.mark.parametrize("block_size", [1, 3, 1024])
def test_two_step_counts_equal_brute_force(spark, block_size):
    pairs = {(a, 0) for a in range(1, 15)} | {(0, c) for c in range(5, 25)} | {(3, 7), (7, 3), (3, 9), (9, 20)}
    want = {}
    for a, b in pairs:
        for x, c in pairs:
            if b == x:
                want[a, c] = want.get((a, c), 0) + 1
    edges = spark.createDataFrame(sorted(pairs), "src bigint, dst bigint")
    assert {(r.start, r.end): r.n for r in two_step_counts(edges, block_size).collect()} == want


def test_everybody_follows_one_account(spark):
    pairs = [(a, 1) for a in range(2, 30)] + [(1, c) for c in range(20, 40)] + [(2, 3), (3, 35)]
    got = [tuple(r)[1:] for r in graph.follow_suggestions(_edges(spark, pairs)).where("account_id = 2").orderBy("rank").collect()]
    assert got == [(1, 35, 2), *((i, 18 + i, 1) for i in range(2, 11))]


def test_paths_travel_as_lists(spark):
    edges = spark.createDataFrame([(a, b) for a in range(40) for b in range(40)], "src bigint, dst bigint")
    counts = two_step_counts(edges)
    assert counts.where("n = 40 and linked").count() == 1600
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    sent = plan.index("RepartitionByExpression")
    assert "explode(ends" in plan[:sent] and "explode(ends" not in plan[sent:]


def test_steps_leave_placed_edges_where_they_are(spark):
    edges = spark.createDataFrame([(1, c) for c in range(50)] + [(c, 1) for c in range(2, 50)], "src bigint, dst bigint")
    placed = place_edges(edges, edges_per_part=7)
    assert [tuple(r) for r in placed.hubs.collect()] == [(1, 8)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = placed.follow(spark.createDataFrame([(1, "x"), (2, "y"), (99, "z")], "vertex bigint, name string"))
        assert sorted((r.name, r.dst) for r in step.collect()) == sorted([("x", c) for c in range(50)] + [("y", 1)])
        plan = step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan.split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and "hashpartitioning(src" not in final
