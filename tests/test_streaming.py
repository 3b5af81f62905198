import uuid

import pytest
from pyspark.sql import functions as F

from tessera.session import scratch_dir
from tessera.streaming import fiscal as fiscal_stream
from tessera.streaming import friends as friends_stream
from tessera.streaming import segments as segment_stream

AGENTS = [
    "Mozilla/5.0 (Windows NT 10.0; rv:120.0) Gecko/20100101 Firefox/120.0",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Safari/604.1",
    "Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36",
]


def append_batches(df, folder, batch_col, batches=None):
    """Write one file per batch value, oldest batch first, so file times follow batch order."""
    values = batches if batches is not None else sorted(r[0] for r in df.select(batch_col).distinct().collect())
    for b in values:
        df.where(F.col(batch_col) == b).coalesce(1).write.mode("append").parquet(folder)


def _visits(spark):
    rows = [(0, "u1", 0), (0, "u1", 0), (0, "u2", 1), (0, "u3", 3), (1, "u1", 2), (1, "u2", 1), (1, "u4", 1)]
    lines = [(i, b, f"{u}\t{AGENTS[a]}") for i, (b, u, a) in enumerate(rows)]
    lines += [(50, 1, "broken line"), (51, 2, "no\ttabs\there"), (52, 3, "u9\tFIREFOX ON WINDOWS")]
    return spark.createDataFrame(lines, "line_id bigint, batch_no int, line string")


@pytest.fixture()
def work(spark):
    return scratch_dir(spark, f"stream-test-{uuid.uuid4().hex[:6]}")


def test_exact_and_estimated_reach_streams(spark, work):
    append_batches(_visits(spark), f"{work}/in", "batch_no")
    exact = {r.segment: r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/e", exact=True).collect()}
    approx = {r.segment: r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/a").collect()}
    assert exact == {"seg_windows": 4, "seg_firefox": 2, "seg_iphone": 1}
    assert approx == {k: float(v) for k, v in exact.items()}


def test_publish_only_after_batches_with_valid_lines(spark, work):
    append_batches(_visits(spark), f"{work}/in", "batch_no")
    published = segment_stream.publish_segment_reach(spark, f"{work}/in", f"{work}/p")
    got = sorted((r.batch_no, r.topic, r.users) for r in published.collect())
    assert got == [
        (0, "seg_firefox", 1.0), (0, "seg_windows", 2.0),
        (1, "seg_firefox", 1.0), (1, "seg_iphone", 1.0), (1, "seg_windows", 3.0),
        (3, "seg_firefox", 2.0), (3, "seg_iphone", 1.0), (3, "seg_windows", 4.0),
    ]
    counts = {r.topic: r.messages for r in segment_stream.topic_message_counts(spark, f"{work}/p/topics").collect()}
    assert counts == {"seg_firefox": 3, "seg_windows": 3, "seg_iphone": 2}


def test_restart_resumes_without_counting_twice(spark, work):
    visits = _visits(spark)
    append_batches(visits, f"{work}/in", "batch_no", batches=[0, 1])
    first = {r.segment: r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/r", exact=True).collect()}
    assert first == {"seg_windows": 3, "seg_firefox": 1, "seg_iphone": 1}
    append_batches(visits, f"{work}/in", "batch_no", batches=[2, 3])
    again = {r.segment: r.users for r in segment_stream.segment_reach_stream(spark, f"{work}/in", f"{work}/r", exact=True).collect()}
    assert again == {"seg_windows": 4, "seg_firefox": 2, "seg_iphone": 1}


def test_common_friends_stream_pairs_only_within_batches(spark, work):
    lists = spark.createDataFrame(
        [(2, [100, 101, 101], 0), (10, [100, 101], 0), (9, [100], 0), (7, [], 0),
         (2, [200], 1), (10, [200], 1), (11, [100], 1), (5, None, 1)],
        "user_id bigint, friends array<bigint>, batch_no int",
    )
    append_batches(lists, f"{work}/in", "batch_no")
    got = [tuple(r) for r in friends_stream.common_friends_stream(spark, f"{work}/in", f"{work}/f").collect()]
    assert got == [(3, 2, 10), (1, 2, 9), (1, 9, 10)]


def _docs(spark, rows):
    schema = (
        "document_id bigint, kkt_reg_id string, subtype string, receive_date map<string,bigint>, "
        "content struct<user_inn:string,total_sum:bigint,date_time:map<string,bigint>,shift_number:int,"
        "nds18:bigint,nds10:bigint,cash_total_sum:bigint,ecash_total_sum:bigint>, batch int"
    )
    data = [
        (d, "r1", st, {"$date": 1000 * d}, (inn, amt, {"$date": 10 * d}, 1, None, None, None, None), b)
        for d, st, inn, amt, b in rows
    ]
    return spark.createDataFrame(data, schema)


def test_fiscal_streams_count_resent_documents_once(spark, work):
    rows = [
        (1, "receipt", "A", 100, 0), (2, "receipt", "A", None, 0), (3, "openShift", "A", None, 0),
        (1, "receipt", "A", 100, 1), (4, "receipt", "B", 5, 1), (5, "receipt", None, 7, 1),
        (4, "receipt", "B", 5, 2), (6, "Receipt", "B", 9, 2),
    ]
    docs = _docs(spark, rows)
    append_batches(docs, f"{work}/in", "batch")
    schema = spark.read.parquet(f"{work}/in").schema
    totals = fiscal_stream.taxpayer_running_totals_stream(spark, f"{work}/in", schema, f"{work}/t")
    assert sorted(tuple(r) for r in totals.collect()) == [("A", 2, 100), ("B", 1, 5)]
    table = fiscal_stream.fiscal_docs_stream_dedup(spark, f"{work}/in", schema, f"{work}/table", f"{work}/ck")
    assert sorted(r.document_id for r in table.collect()) == [1, 2, 3, 4, 5, 6]


def test_fiscal_dedup_resumes_after_a_stop(spark, work):
    rows = [
        (1, "receipt", "A", 100, 0), (2, "receipt", "A", 5, 0),
        (1, "receipt", "A", 100, 1), (3, "closeShift", "A", None, 1),
        (2, "receipt", "A", 5, 2), (4, "receipt", "B", 7, 2),
    ]
    docs = _docs(spark, rows)
    append_batches(docs, f"{work}/in", "batch", batches=[0, 1])
    schema = spark.read.parquet(f"{work}/in").schema
    first = fiscal_stream.fiscal_docs_stream_dedup(spark, f"{work}/in", schema, f"{work}/table", f"{work}/ck")
    assert sorted(r.document_id for r in first.collect()) == [1, 2, 3]
    append_batches(docs, f"{work}/in", "batch", batches=[2])
    again = fiscal_stream.fiscal_docs_stream_dedup(spark, f"{work}/in", schema, f"{work}/table", f"{work}/ck")
    assert sorted(r.document_id for r in again.collect()) == [1, 2, 3, 4]


def test_friend_stream_resumes_without_counting_a_batch_twice(spark, work):
    lists = spark.createDataFrame(
        [(2, [100, 101], 0), (10, [100, 101], 0), (2, [200], 1), (10, [200], 1)],
        "user_id bigint, friends array<bigint>, batch_no int",
    )
    append_batches(lists, f"{work}/in", "batch_no", batches=[0])
    assert [tuple(r) for r in friends_stream.common_friends_stream(spark, f"{work}/in", f"{work}/f").collect()] == [(2, 2, 10)]
    append_batches(lists, f"{work}/in", "batch_no", batches=[1])
    assert [tuple(r) for r in friends_stream.common_friends_stream(spark, f"{work}/in", f"{work}/f").collect()] == [(3, 2, 10)]


def test_republishing_a_batch_replaces_its_messages(spark, work):
    from tessera.sources.topics import read_topics, write_topics

    messages = spark.createDataFrame([(0, "seg_a", "1"), (0, "seg_b", "2")], "batch_no int, topic string, value string")
    write_topics(messages, f"{work}/topics")
    write_topics(messages, f"{work}/topics")
    write_topics(spark.createDataFrame([(1, "seg_a", "3")], "batch_no int, topic string, value string"), f"{work}/topics")
    got = sorted(tuple(r) for r in read_topics(spark, f"{work}/topics").select("batch_no", "topic", "value").collect())
    assert got == [(0, "seg_a", "1"), (0, "seg_b", "2"), (1, "seg_a", "3")]


def test_a_running_stream_takes_in_files_that_arrive_later(spark, tmp_path):
    from tessera.streaming.files import start_running, write_per_epoch

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.txt").write_text("a\nb\n")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    lines = spark.readStream.text(str(tmp_path / "in"))
    writer = lines.writeStream.foreachBatch(write_per_epoch(str(tmp_path / "out")))
    query = start_running(spark, writer, str(tmp_path / "state"), "1 second")
    try:
        assert query.isActive and spark.conf.get("spark.sql.shuffle.partitions") == partitions
        assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["a", "b"]
        (tmp_path / "in" / "2.txt").write_text("c\n")
        query.processAllAvailable()
        assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["a", "b", "c"]
    finally:
        query.stop()
