import datetime as dt

import pytest

from tessera.plans import fiscal

SMALL_FEED = [
    (1, "A", "openShift", "2024-01-05 08:00:00", None),
    (2, "A", "receipt", "2024-01-05 12:59:59", 300),
    (3, "A", "receipt", "2024-01-05 13:00:00", 100),
    (4, "A", "closeShift", "2024-01-05 20:00:00", None),
    (5, "B", "closeShift", "2024-01-06 09:00:00", None),
    (6, "B", "receipt", "2024-01-06 10:00:00", 150),
    (7, "B", "receipt", "2024-01-07 14:00:00", 160),
    (8, "B", "receipt", "2024-02-06 15:00:00", 40),
    (9, "C", "receipt", "2024-01-08 09:00:00", 10),
    (10, "D", "openShift", "2024-01-09 08:00:00", None),
    (11, "D", "receipt", "2024-01-09 09:00:00", 20),
    (12, "D", "openShift", "2024-01-10 08:00:00", None),
    (13, None, "receipt", "2024-01-09 09:00:00", 999),
]


def _ms(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(seq, "r1", inn, st, _ms(ts), amt, _ms(ts), 1, None, None, None, None) for seq, inn, st, ts, amt in SMALL_FEED]
    return spark.createDataFrame(
        rows,
        "document_id bigint, kkt_reg_id string, inn string, subtype string, ts_ms bigint, amount bigint, "
        "received_ms bigint, shift_number int, nds18 bigint, nds10 bigint, cash bigint, ecash bigint",
    )


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_taxpayers_keep_the_null_group(feed):
    assert _rows(fiscal.top_taxpayers(feed, k=2)) == [(None, 999), ("A", 400)]


def test_best_day_merges_months_and_breaks_ties_by_day(feed):
    assert sorted(_rows(fiscal.best_day(feed))) == [("A", "05", 400), ("B", "06", 190), ("C", "08", 10), ("D", "09", 20)]


def test_morning_versus_afternoon(feed):
    assert _rows(fiscal.morning_vs_afternoon(feed)) == [("A", 150, 50)]
    assert _rows(fiscal.morning_vs_afternoon(feed, receipts_only=True)) == [("B", 150, 100), ("A", 300, 100)]


def test_transition_rules(feed):
    assert _rows(fiscal.transition_violators(feed)) == [("B", 1)]
    assert _rows(fiscal.transition_violators(feed, forbidden=fiscal.WIDE_FORBIDDEN)) == [("B", 1), ("D", 1)]


@pytest.mark.parametrize("chunk_ms", [1, 3_600_000, 10**12])
def test_receipts_outside_shift_for_any_chunk_size(feed, chunk_ms):
    assert _rows(fiscal.receipts_outside_shift(feed, chunk_ms=chunk_ms)) == [("B", 3), ("C", 1)]
