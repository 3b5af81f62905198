"""The dataset manifest against trees built in memory, on documents made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import build_manifest, leaf_digest, verify_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and, for each of them, the siblings and places on its way up."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, lower = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for k, members in enumerate(under[i : i + 16]):
                for m in members:
                    paths[m].append((run[:k], run[k + 1 :]))
            above.append(sha("".join(run)))
            lower.append([m for members in under[i : i + 16] for m in members])
        nodes, under = above, lower
    return nodes[0] if nodes else None, paths


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded, verified) of rows (doc_id, source, leaf, received)."""
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    sources = sorted({r[1] for r in rows}, key=first)
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (first(r[0]), r[2], r[3])) for s in sources]
    trees = [tree([r[2] for r in part]) for part in parts]
    root, tops = tree([t[0] for t in trees])
    out = []
    for part, (subroot, paths), top in zip(parts, trees, tops):
        for (doc_id, _, leaf, node), path in zip(part, paths):
            for left, right in path + top:
                node = sha("".join([*left, node, *right]))
            proof = sha("".join("".join(left + right) for left, right in path + top))
            out.append((doc_id, leaf, subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("levels,sizes", [(1, [1, 16, 17, 300, 4200]), (1, [5] * 20 + [257]), (3, [4097, 1]), (2, [1]), (1, [4097])])
def test_equals_trees_in_memory(spark, levels, sizes):
    draw = random.Random(levels)
    rows = []
    for i, n in enumerate(sizes):
        source = None if i == 1 else f"s{i}é"
        ids = draw.sample(range(10**6), n)
        rows += [(d, source, sha(f"{source}{d}"), sha(f"{source}{d}" + "x" * (d % 5 == 0))) for d in ids]
    rows += [rows[0], rows[0], (None, rows[0][1], sha("a"), sha("a")), (None, rows[0][1], sha("b"), sha("a"))]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string")
    table = table.withColumns({"place": F.lit(1), "tree": F.lit("t"), "root": F.lit("r")})  # names the operator uses
    got = [tuple(r) for r in verify_documents(build_manifest(table, levels)).collect()]
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string, received string")
    assert verify_documents(build_manifest(none)).collect() == []


def test_leaves_tell_nulls_and_limits_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "-", ""), (12, "", "x" * 500_000)], "a long, b string, c string")
    got = [r[0] for r in rows.select(leaf_digest([F.col(c) for c in "abc"])).collect()]
    assert got == [sha("1:12:é-"), sha("1:1-2:é"), sha("-1:-0:"), sha("2:120:500000:" + "x" * 500_000)]
