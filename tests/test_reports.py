"""Reports over registers, products, error groups, accounts and players against SQL and hand-made cases."""

import conftest
import numpy as np
import pytest

from tessera.operators.percentiles import exact_percentiles
from tessera.plans import fiscal, graph, kills, registers
from tessera.streaming import logs as log_stream


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_percentiles_are_values_that_occur(spark, width):
    values = [("a", v) for v in range(-50, 50)] + [(None, 3), (None, 3), (None, -9)] + [("b", 5)]
    got = _rows(exact_percentiles(spark.createDataFrame(values, "k string, v bigint"), "k", "v", [50, 95, 99], width))
    assert got == sorted([("a", 100, -1, 44, 48), (None, 3, 3, 3, 3), ("b", 1, 5, 5, 5)], key=repr)


def test_products_of_one_receipt_count_once(spark):
    lists = [(1, "b a a"), (2, "a b"), (3, "a c"), (4, "a"), (5, "d")]
    rows = [(i, [(name, 1, 1) for name in names.split()]) for i, names in lists]
    lines = spark.createDataFrame(rows, "document_id bigint, items array<struct<name:string,quantity:bigint,sum:bigint>>")
    got = _rows(fiscal.products_bought_together(lines))
    assert got == [("a", 1, "b", 2, 0.5), ("a", 2, "c", 1, 0.25), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 1.0)]
    assert _rows(fiscal.products_bought_together(lines, k=1)) == [got[0], *got[2:]]


def _reach(accounts, edges):
    """Which account reaches which, by squaring the matrix of steps."""
    at = {v: i for i, v in enumerate(accounts)}
    reach = np.eye(len(at), dtype=bool)
    for s, d in edges:
        reach[at[s], at[d]] = True
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            return reach
        reach = further


def _components(rows):
    accounts = sorted({v for row in rows for v in row if v is not None})
    edges = [(f, u) for u, f in rows if f is not None]
    whole = _reach(accounts, edges + [(d, s) for s, d in edges])
    both = _reach(accounts, edges)
    both &= both.T
    return [(v, accounts[whole[i].argmax()], accounts[both[i].argmax()]) for i, v in enumerate(accounts)]


def test_components_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(int(a), int(b)) for a, b in draw.integers(0, 60, (70, 2))]  # many small circles
    rows += [(i + 1, i) for i in range(100, 140)] + [(i, i + 1) for i in range(200, 230)] + [(200, 230)]  # a long chain, a long circle
    rows += [(300, None), (301, 301), (-5, 1), (-5, 1), (2**62, 139)]
    frame = spark.createDataFrame(rows, "user_id bigint, follower_id bigint")
    got = sorted(map(tuple, graph.follower_components(frame).collect()))
    assert got == _components(rows)
    assert graph.follower_components(frame.limit(0)).collect() == []


def _exact_strengths(duels):
    """Newton's method on all players at once."""
    names = sorted({x for duel in duels for x in duel})
    at = {x: i for i, x in enumerate(names)}
    winner, loser = np.array([[at[a], at[b]] for a, b in duels]).T
    level, n = np.zeros(len(names)), len(names)
    for _ in range(100):
        p, own = 1 / (1 + np.exp(level[loser] - level[winner])), 1 / (1 + np.exp(-level))
        excess = np.bincount(winner, p - 1, n) + np.bincount(loser, 1 - p, n) + 2 * own - 1
        slope = np.diag(2 * own * (1 - own))
        for a, b in ((winner, winner), (loser, loser)):
            np.add.at(slope, (a, b), p * (1 - p))
        for a, b in ((winner, loser), (loser, winner)):
            np.add.at(slope, (a, b), -p * (1 - p))
        level -= np.clip(np.linalg.solve(slope, excess), -1, 1)
    return dict(zip(names, np.exp(level)))


def test_skill_ratings_equal_the_exact_solution(spark):
    duels = [("a", "b")] * 30 + [("b", "c")] * 3 + [("c", "a")] * 2 + [("b", "a")] * 9 + [("hub", f"p{i}") for i in range(9)] + [("p1", "hub"), ("a", "hub")]
    exact = _exact_strengths(duels)
    rows = [("gun", *pair) for pair in duels + [("a", ""), (None, "b"), ("a", "a"), ("", "z")]]
    rows += [("killed_by", "killer_name", "victim_name")]
    got = kills.player_skill_ratings(spark.createDataFrame(rows, "killed_by string, killer_name string, victim_name string"))
    found = {r.player: r.strength for r in got.collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[name] / exact[name] - 1) < 1e-3 for name in exact)


def test_error_rates_go_on_after_a_stop(spark, tmp_path):
    # Made-up log lines.
    def arrive(*lines):
        spark.createDataFrame([("a", line) for line in lines], log_stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    entry = lambda time, severity: f"[2024-01-01.{time}] [main/{severity}]: text"
    arrive(entry("10:04:59", "ERROR"), entry("10:05:00", "INFO"), "\tat x", entry("10:65:00", "ERROR"))
    query = log_stream.start_error_rates(spark, f"{tmp_path}/in", str(tmp_path), "1 second")
    try:
        arrive(entry("10:09:59", "FATAL"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    arrive(entry("10:00:00", "WARN"))
    log_stream.start_error_rates(spark, f"{tmp_path}/in", str(tmp_path), "1 second").stop()
    got = [(r.window_start.minute, r.entries, r.errors) for r in log_stream.current_error_rates(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(0, 2, 1), (5, 2, 1)]
