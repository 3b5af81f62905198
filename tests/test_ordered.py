import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.ordered import with_carried, with_neighbour


def _rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rng.random() < 0.05 else rng.randrange(0, 50)
        marker = rng.choice([None, None, "open", "close"])
        rows.append((i, group, ts, marker))
    return rows



def _brute_force(rows):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    nxt, prev, carried = {}, {}, {}
    for members in by_group.values():
        members.sort(key=lambda r: (r[2] is not None, r[2] if r[2] is not None else 0, r[0]))
        last_marker = None
        for pos, r in enumerate(members):
            nxt[r[0]] = members[pos + 1][0] if pos + 1 < len(members) else None
            prev[r[0]] = members[pos - 1][0] if pos else None
            carried[r[0]] = last_marker
            if r[3] is not None:
                last_marker = r[3]
    return nxt, prev, carried


CHUNKINGS = {
    "range": lambda: None,
    "width1": lambda: F.floor(F.col("ts") / 1),
    "width7": lambda: F.floor(F.col("ts") / 7),
    "single": lambda: F.lit(0),
}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunking", list(CHUNKINGS))
def test_neighbours_and_carry_match_brute_force(spark, seed, chunking):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, g string, ts long, marker string")
    nxt, prev, carried = _brute_force(rows)
    order = ["ts", "id"]
    got_next = with_neighbour(df, ["g"], order, ["id"], "next", chunk=CHUNKINGS[chunking]())
    got_prev = with_neighbour(df, ["g"], order, ["id"], "previous", chunk=CHUNKINGS[chunking]())
    got_carry = with_carried(df, ["g"], order, "marker", out="state", chunk=CHUNKINGS[chunking]())
    assert {r.id: (r.next.id if r.next else None) for r in got_next.collect()} == nxt
    assert {r.id: (r.previous.id if r.previous else None) for r in got_prev.collect()} == prev
    assert {r.id: r.state for r in got_carry.collect()} == carried
    assert got_next.columns == df.columns + ["next"]


def test_partition_sizing():
    from tessera.session import TARGET_PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(TARGET_PARTITION_BYTES) == 1
    assert shuffle_partitions_for(TARGET_PARTITION_BYTES + 1) == 2
    assert shuffle_partitions_for(100 * 2**40) == 409600
