"""Inputs at the edges of what the jobs accept: late files, empty folders, line breaks and spaces in values."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.parsing import integer_value, parse_decimal
from tessera.operators.pairs import shared_member_counts
from tessera.plans import fiscal, kills
from tessera.session import scratch_dir
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.streaming import segments as segment_stream

FIREFOX = "Mozilla/5.0 (Windows NT 10.0; rv:120.0) Gecko/20100101 Firefox/120.0"


@pytest.fixture()
def work(spark):
    return scratch_dir(spark, "edges").removeprefix("file:")


@pytest.mark.parametrize("text,number", [("1.5", 1.5), (" 1.5 ", 1.5), ("1.5\n", None), ("1.5\r", None), ("\t1", None)])
def test_decimals_end_where_the_text_ends(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(parse_decimal(F.col("t"))).first()[0] == number


@pytest.mark.parametrize("text,number", [("36", 36), (" 36", 36), ("36\n", None), ("36\r", None)])
def test_integers_end_where_the_text_ends(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(integer_value(F.col("t"))).first()[0] == number


def test_delimited_files_keep_spaces(spark, work):
    rows = {(" a ", 1), ("b\x0b", 2), ("c", 3)}
    write_delimited(spark.createDataFrame(list(rows), "name string, n int"), f"{work}/out")
    assert {tuple(r) for r in read_delimited(spark, f"{work}/out", "name string, n int", quoted=True).collect()} == rows


def _text_files(folder, files):
    os.makedirs(folder)
    for name, age_days, lines in files:
        with open(f"{folder}/{name}", "w") as f:
            f.write("".join(line + "\n" for line in lines))
        then = time.time() - 86_400 * age_days
        os.utime(f"{folder}/{name}", (then, then))


def test_a_late_file_with_an_old_time_is_counted(spark, work):
    _text_files(f"{work}/in", [("new.txt", 0, [f"u1\t{FIREFOX}"])])
    assert max(r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/w", exact=True, fmt="text").collect()) == 1
    with open(f"{work}/in/late.txt", "w") as f:
        f.write(f"u2\t{FIREFOX}\nu3\t{FIREFOX}\n")
    os.utime(f"{work}/in/late.txt", (time.time() - 10 * 86_400,) * 2)
    assert max(r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/w", exact=True, fmt="text").collect()) == 3


@pytest.mark.parametrize("exact", [True, False])
def test_a_stream_without_files_has_an_empty_result(spark, work, exact):
    os.makedirs(f"{work}/in")
    assert segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/w", exact=exact).collect() == []


def test_kill_csv_files_go_straight_into_the_store(spark, work):
    os.makedirs(f"{work}/csv")
    for i in (1, 2):
        with open(f"{work}/csv/{i}.csv", "w") as f:
            f.write(",".join(kills.KILL_LOG_FIELDS) + f"\nbow,p,1,10{i}.5,200,m,m1,0,v,2,0,0\nbow,p,1,nan,200,m,m1,0,v,2,0,0\n")
    raw = kills.read_kill_csv(spark, [f"{work}/csv/1.csv", f"{work}/csv/2.csv"])
    stored = kills.ingest_kill_logs(spark, raw, f"{work}/store", f"{work}/rejects").collect()
    assert sorted(r.x for r in stored) == [101.5, 102.5]
    assert len({r.line_id for r in stored}) == 2
    assert spark.read.parquet(f"{work}/rejects").count() == 4


def test_shared_members_of_a_popular_one_are_counted_in_blocks(spark):
    rows = [(o, 1) for o in range(40)] + [(0, 2), (1, 2), (1, 2), (3, None)]
    pairs = {(r.owner1, r.owner2): r.n for r in shared_member_counts(spark.createDataFrame(rows, "o long, m long"), "o", "m", block_size=7).collect()}
    assert len(pairs) == 40 * 39 // 2 and pairs[0, 1] == 2 and sum(pairs.values()) == len(pairs) + 1


def test_day_chunks_shrink_the_sequence_summary(spark, sf01):
    events = fiscal.feed(spark, sf01).where(F.col("subtype").isin(fiscal.SHIFT_EVENTS))
    chunks = events.select("inn", fiscal._time_chunk().alias("chunk")).distinct().count()
    assert chunks < 0.8 * events.count()
