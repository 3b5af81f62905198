"""Log entries, number gaps, product sales, keywords and players: reference SQL and rows worked out by hand.

All log lines, receipts, texts and names here are made up for the tests.
"""

import datetime as dt
import json
import math

import conftest
import pytest

from tessera.plans import fiscal, kills


LINES = [
    "\tat lost.Frame.run(F.java:1)",
    "[2024-02-29.23:59:59] [main pool-1/ERROR]: failed: [x/Y]:  \t",
    "a.FirstException: a: b",
    "\tat a.A.top(A.java:1)",
    "",
    "b.SecondError",
    "Caused by: c.Third : why",
    "\tat a.A.low(A.java:2)",
    "Caused by:  : nothing",
    "[2024-02-30.10:00:00] [/INFO]: ",
    "[2024-01-01.24:00:00] [t/WARN]: x",
    "d.OnlyException",
]


@pytest.mark.parametrize("numbers_per_chunk", [1, 10, 10**6])
def test_gaps_that_span_ranges(spark, numbers_per_chunk):
    used = {"a": [5, 3, 5, 90, 91, 2_000_000_000], "A": [7], "b": [-2, 1, None], None: [1, 9]}
    rows = [(f, (n,)) for f, numbers in used.items() for n in numbers]
    docs = spark.createDataFrame(rows, "fs_id string, content struct<fiscal_document_number:int>")
    got = sorted(tuple(r) for r in fiscal.document_number_gaps(docs, numbers_per_chunk).collect())
    assert got == [("a", 4, 4, 1), ("a", 6, 89, 84), ("a", 92, 1_999_999_999, 1_999_999_908), ("b", -1, 0, 2)]


def test_item_lists_are_taken_whole_or_not_at_all(spark):
    item = {"name": "Tea", "quantity": 2, "sum": 10, "more": [1.5]}
    big = 2**63 - 1
    good = [
        json.dumps([item, item, {**item, "name": "tea "}]), "[]", None, f'  [{{"sum":-3,"quantity":0,"name":""}}]\n', json.dumps([{**item, "name": "Max", "sum": big}]),
    ]
    bad = ["", " ", "null", "{}", json.dumps(item), "[1]", "[null]", "[[]]", "[] []", "[],[]", "[]]", '[],"a":1}', json.dumps([item]) + "x", json.dumps([item])[:-1]]
    bad += [json.dumps([item, {**item, field: value}]) for field, value in [("quantity", 2.0), ("sum", "10"), ("sum", big + 1), ("name", 5), ("name", None), ("sum", True)]]
    bad += [json.dumps([{"name": "Tea", "quantity": 2}]), '[{"name":"Tea","quantity":1e1,"sum":1}]']
    rows = [(i, "receipt", (t,)) for i, t in enumerate(good + bad)] + [(0, "receipt", (good[0],)), (99, "Receipt", (good[0],)), (98, None, (good[0],))]
    lines, unusable = fiscal.receipt_lines(spark.createDataFrame(rows, "document_id bigint, subtype string, content struct<items:string>"))
    assert sorted(r[0] for r in unusable.collect()) == list(range(len(good), len(good + bad)))
    got = sorted(tuple(r) for r in fiscal.product_sales(lines).collect())
    assert got == [("", 1, 0, -3), ("Max", 1, 2, big), ("Tea", 1, 4, 20), ("tea ", 1, 2, 10)]


def test_players_in_both_roles(spark):
    rows = [
        ("gun", "ann", "bob", "m1"), ("gun", "ann", "bob", "m1"), ("fall", "ann", "ann", "m2"), ("gun", "bob", "ann", None),
        (None, "", "cat", "m1"), ("gun", None, None, "m3"), ("killed_by", "killer_name", "victim_name", "match_id"), ("gun", "dan", "", "m9"),
    ]
    got = kills.player_kill_death(spark.createDataFrame(rows, "killed_by string, killer_name string, victim_name string, match_id string"))
    assert sorted(tuple(r) for r in got.collect()) == [("ann", 2, 2, 2, 1.0), ("bob", 1, 2, 1, 0.5), ("cat", 0, 1, 1, 0.0), ("dan", 1, 0, 1, None)]
