"""Small made-up inputs with results worked out by hand, including nulls, copies and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import fiscal, friends, graph, kills, segments

HOUR = 3_600_000
DAY = 24 * HOUR

FEED_SCHEMA = (
    "document_id bigint, kkt_reg_id string, inn string, subtype string, ts_ms bigint, amount bigint, "
    "received_ms bigint, shift_number int, nds18 bigint, nds10 bigint, cash bigint, ecash bigint"
)
FEED = [
    (1, "r1", "A", "openShift", 0, None, 0, 1, None, None, None, None),
    (2, "r1", "A", "receipt", HOUR, 100, HOUR, 1, 18, None, 100, None),
    (2, "r1", "A", "receipt", HOUR, 100, HOUR, 1, 18, None, 100, None),
    (3, "r1", "A", "closeShift", 2 * HOUR, None, 2 * HOUR + DAY, 1, None, None, None, None),
    (4, "r1", "A", "receipt", 2 * HOUR, 50, 2 * HOUR + DAY + 1, None, None, 5, 0, 50),
    (5, "r2", "A", "receipt", 25 * HOUR, None, 25 * HOUR, 1, None, None, None, None),
    (6, "r2", " A", "receipt", None, 7, 0, 2, None, None, None, None),
    (7, "r2", None, "receipt", 25 * HOUR, 9, None, 2, None, None, 9, None),
    (8, "r2", "B", "closeShift", 26 * HOUR, None, 26 * HOUR, 2, None, None, None, None),
    (9, "r2", "B", "closeShift", 27 * HOUR, None, 27 * HOUR, 2, None, None, None, None),
]

FISCAL = {
    "register_transition_violations": [("r1", "A", 1)],
    "taxpayer_daily_totals": [("A", dt.date(1970, 1, 1), 3, 250), ("A", dt.date(1970, 1, 2), 1, None)],
    "taxpayer_summary": [("A", 5, 3, 150, 2), (" A", 1, 1, 7, 1), ("B", 2, 0, None, 1)],
    "register_shift_totals": [
        ("r1", 1, 0, 2 * HOUR, 1, 100), ("r2", 1, None, None, 1, None), ("r2", 2, None, 27 * HOUR, 2, 16),
    ],
    "vat_by_taxpayer": [("A", 18, 5, 150), (" A", None, None, 7)],
    "payment_mix_by_taxpayer": [("A", 100, 50, 50 / 150), (" A", 0, 0, None)],
    "hourly_receipt_profile": [(1, 3, 109, 54.5), (2, 1, 50, 50.0)],
    "duplicate_fiscal_documents": [(2, 2)],
    "late_fiscal_documents": [(4, "r1", 2 * HOUR, 2 * HOUR + DAY + 1, DAY + 1)],
}


def _same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("job", FISCAL)
def test_cash_register_jobs(spark, job):
    _same(getattr(fiscal, job)(spark.createDataFrame(FEED, FEED_SCHEMA)), FISCAL[job])


def test_feed_defects(spark):
    rows = [
        (1, "receipt", ("A", {"$date": 1}, 5)),
        (1, "receipt", ("A", {"$date": 1}, 5)),
        (2, None, (None, None, None)),
        (3, "Receipt", (" A ", {"other": 1}, None)),
        (4, "receipt", ("B", {"$date": None}, None)),
    ]
    schema = "document_id bigint, subtype string, content struct<user_inn string, date_time map<string, bigint>, total_sum bigint>"
    expected = {
        "null_inn": 1, "padded_inn": 1, "null_time": 2, "null_subtype": 1, "unknown_subtype": 1,
        "receipt_without_amount": 1, "repeated_row": 1,
    }
    _same(fiscal.fiscal_quality_report(spark.createDataFrame(rows, schema)), list(expected.items()))


def test_follower_jobs(spark):
    rows = [(1, 2), (1, 2), (2, 1), (3, 1), (3, 3), (4, None)]
    follows = spark.createDataFrame(rows, "user_id bigint, follower_id bigint")
    _same(graph.follower_degree(follows), [(1, 1, 2), (2, 1, 1), (3, 1, 0)])
    _same(graph.mutual_follows(follows), [(1, 2)])
    _same(graph.hop_distances(spark, follows, source=1), [(1, 0), (2, 1), (3, 1)])


def test_popular_friends_break_ties_by_id(spark):
    rows = [(1, 1, [7, 5, 5, 6]), (2, 1, [5]), (1, 2, [5]), (1, 3, None), (1, 4, [])]
    lists = spark.createDataFrame(rows, "batch_no int, user_id bigint, friends array<bigint>")
    assert [tuple(r) for r in friends.popular_friends(lists, k=2).collect()] == [(5, 2), (6, 1)]


def test_visitor_jobs(spark):
    rows = [
        (1, 1, "u1\tFirefox on WINDOWS"), (2, 1, "U1\tiPhone"), (3, 1, "\tFirefox"), (4, 1, "no firefox"),
        (5, 1, "u2\tx\tfirefox"), (6, 2, "u1\tfirefox"), (7, 2, "u1\tfirefox"), (8, 2, "u3\tother"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, batch_no int, line string")
    _same(segments.visitor_segments(lines), [("u1", "seg_firefox"), ("u1", "seg_windows"), ("U1", "seg_iphone")])
    _same(
        segments.segment_batch_counts(lines),
        [(1, "seg_firefox", 1), (1, "seg_windows", 1), (1, "seg_iphone", 1), (2, "seg_firefox", 1)],
    )
    _same(segments.malformed_visit_lines(lines), [(3, 1, "empty_uid"), (4, 1, "no_tab"), (5, 1, "extra_tab")])


def test_weapon_jobs(spark):
    rows = [("b", "m1"), ("B", "m1"), ("b", "m1"), (None, "m1"), ("b", "m2"), (None, "m3")]
    shots = spark.createDataFrame(rows, "weapon string, match_id string")
    _same(kills.weapon_usage(shots), [("b", 3, 2), ("B", 1, 1), (None, 2, 2)])
    _same(kills.match_weapon_lists(shots), [("m1", ["B", "b", "b"]), ("m2", ["b"]), ("m3", [])])


def test_estimates_are_close_to_exact_counts(spark):
    """Many repeated rows of 6000 and 900 names."""
    many = spark.range(40_000).withColumn("key", F.when(F.col("id") % 2 == 0, F.col("id") % 12_000).otherwise(F.col("id") % 1800))
    days = many.select((F.col("id") % 2 * DAY).alias("ts_ms"), F.col("key").cast("string").alias("kkt_reg_id"))
    shots = many.select((F.col("id") % 2).cast("string").alias("weapon"), F.col("key").cast("string").alias("killer_name"))
    by_day = {str(r.day): r.registers for r in fiscal.approx_daily_active_registers(days).collect()}
    by_weapon = {r.weapon: r.killers for r in kills.approx_weapon_killers(shots).collect()}
    assert by_day == {"1970-01-01": pytest.approx(6000, rel=0.03), "1970-01-02": pytest.approx(900, rel=0.03)}
    assert by_weapon == {"0": pytest.approx(6000, rel=0.03), "1": pytest.approx(900, rel=0.03)}
