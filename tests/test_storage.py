import json
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators.snapshot import latest_version, merge_into_snapshot, read_snapshot
from tessera.plans import feed_storage, kills
from tessera.session import scratch_dir
from tessera.sources.delimited import write_delimited


def _write_lines(spark, lines, folder):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(folder)


def _doc(doc_id, inn, amount):
    # made-up feed documents for the test
    return json.dumps(
        {
            "document_id": doc_id,
            "kkt_reg_id": "r1",
            "subtype": "receipt",
            "receive_date": {"$date": 1000},
            "content": {"user_inn": inn, "total_sum": amount, "date_time": {"$date": 10}},
        }
    )


def test_json_load_skips_malformed_lines_and_keeps_type_mismatches(spark):
    work = scratch_dir(spark, "json-test")
    lines = [_doc(1, "A", 5), _doc(2, " B ", 7).replace('"total_sum": 7', '"total_sum": "7"'), "not json", '{"document_id": 3', _doc(4, None, 99999999999999999999)]
    _write_lines(spark, lines, f"{work}/json")
    database = feed_storage.create_database(spark, f"{work}/warehouse", f"feed_{uuid.uuid4().hex[:8]}")
    loaded, malformed = feed_storage.load_fiscal_documents(spark, f"{work}/json", database)
    assert malformed == 2
    assert sorted((r.document_id, r.inn, r.amount) for r in loaded.collect()) == [(1, "A", 5), (2, " B ", None), (4, None, None)]
    _write_lines(spark, [_doc(9, "Z", 1)], f"{work}/json2")
    reloaded, _ = feed_storage.load_fiscal_documents(spark, f"{work}/json2", database)
    assert sorted(r.document_id for r in reloaded.collect()) == [1, 2, 4]


def test_snapshot_merge_keeps_latest_and_is_repeatable(spark):
    root = scratch_dir(spark, "snapshot-test")
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], "k bigint, v string, ver bigint")
    updates = spark.createDataFrame([(1, "a2", 20), (1, "a1", 15), (3, "c", 5), (2, "old", 1)], "k bigint, v string, ver bigint")
    assert merge_into_snapshot(spark, root, base, ["k"], ["ver"]) == 0
    first = merge_into_snapshot(spark, root, updates, ["k"], ["ver"])
    second = merge_into_snapshot(spark, root, updates, ["k"], ["ver"])
    assert latest_version(spark, root) == second == first + 1
    rows = lambda v: sorted(tuple(r) for r in read_snapshot(spark, root, v).collect())
    assert rows(first) == rows(second) == [(1, "a2", 20), (2, "b", 10), (3, "c", 5)]


def test_merge_rewrites_only_the_buckets_it_touches(spark):
    root = scratch_dir(spark, "snapshot-buckets")
    base = spark.range(200).selectExpr("id AS k", "'old' AS v", "1L AS ver")
    merge_into_snapshot(spark, root, base, ["k"], ["ver"], buckets=16)
    before = read_snapshot(spark, root, 0)
    update = spark.createDataFrame([(7, "new", 2), (1000, "more", 2)], "k bigint, v string, ver bigint")
    after = read_snapshot(spark, root, merge_into_snapshot(spark, root, update, ["k"], ["ver"]))
    assert {r.k: r.v for r in after.collect()} == {**{k: "old" for k in range(200)}, 7: "new", 1000: "more"}
    old, new = set(before.inputFiles()), set(after.inputFiles())
    assert 14 <= len(old & new) < len(old) and 1 <= len(new - old) <= 2
    assert before.where("v = 'old'").count() == 200  # the earlier version is still whole


def test_failed_merge_leaves_the_current_version(spark):
    root = scratch_dir(spark, "snapshot-failure")
    row = spark.createDataFrame([(1, "a", 1)], "k bigint, v string, ver bigint")
    merge_into_snapshot(spark, root, row.limit(0), ["k"], ["ver"], buckets=4)
    assert read_snapshot(spark, root, 0).collect() == []
    merge_into_snapshot(spark, root, row, ["k"], ["ver"])
    broken = row.withColumn("v", F.when(F.col("ver") == 1, F.raise_error(F.lit("broken update"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="broken update"):
        merge_into_snapshot(spark, root, broken, ["k"], ["ver"])
    assert latest_version(spark, root) == 1
    assert [tuple(r) for r in read_snapshot(spark, root, 1).collect()] == [(1, "a", 1)]
    assert merge_into_snapshot(spark, root, row.withColumn("ver", F.lit(5).cast("bigint")), ["k"], ["ver"]) == 2


def test_csv_values_read_back_as_they_were(spark):
    # Made-up values that CSV files are easily written or read wrongly with.
    values = [None, "", " ", '"', '""', "\\", 'a\\"b', "a,b", "line\nbreak", "cr\r\nlf", "\r", "tab\t", " edges ", "#x", "é", "\\N", "null", "end\\"]
    n = len(kills.KILL_LOG_FIELDS)
    rows = [(*[values[(i + k) % len(values)] for k in range(n)], i) for i in range(len(values))]
    columns = [*kills.KILL_LOG_FIELDS, "line_id"]
    path = f"{scratch_dir(spark, 'csv-values')}/csv"
    write_delimited(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[:-1]) + ", line_id bigint").repartition(5), path, sep=",")
    got = kills.read_kill_csv(spark, path, numbered=True, line_breaks=True).select(*columns).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[-1]) == rows


def test_format_copies_agree(spark, sf01):
    work = scratch_dir(spark, "formats-test")
    database = feed_storage.create_database(spark, f"{work}/warehouse", f"fmt_{uuid.uuid4().hex[:8]}")
    docs = spark.read.parquet(f"{sf01}/fiscal_docs.parquet")
    result, timings = feed_storage.compare_formats(spark, docs, database)
    rows = result.collect()
    assert [r.format for r in rows] == ["text", "orc", "parquet"] and set(timings) == {"text", "orc", "parquet"}
    assert len({(r.inn, r.total) for r in rows}) == 1
    counts = {fmt: spark.table(f"{database}.fiscal_{fmt}").count() for fmt in ("text", "orc", "parquet")}
    assert len(set(counts.values())) == 1 and counts["orc"] == docs.count()
    assert spark.table(f"{database}.fiscal_orc").select(F.col("content.user_inn")).count() == docs.count()


def test_scan_json_marks_only_non_objects_as_malformed(spark):
    from collections import Counter

    from pyspark.sql.types import StructType

    from tessera.sources.json_lines import CORRUPT, is_malformed, scan_json

    work = scratch_dir(spark, "scan-json-test")
    _write_lines(spark, ['{"a": 1}', '{"a": "x"}', "oops", "[1]", "{}"], f"{work}/in")
    rows = scan_json(spark, f"{work}/in", StructType.fromDDL("a bigint"))
    got = Counter((r.a, r.bad) for r in rows.select("a", is_malformed(F.col(CORRUPT)).alias("bad")).collect())
    assert got == Counter({(None, False): 2, (None, True): 2, (1, False): 1})


def test_sorted_result_files_round_trip_awkward_values(spark):
    from tessera.sources.delimited import read_delimited, write_sorted_delimited

    out = scratch_dir(spark, "tsv-test")
    # made-up values with tabs, quotes and backslashes
    rows = [('a\tb', 3), ('say "hi"', 2), ('back\\slash', 2), ('', 1), ('plain', 1)]
    df = spark.createDataFrame(rows, "name string, n bigint")
    write_sorted_delimited(df, out, [F.col("n").desc(), F.col("name").asc()])
    back = read_delimited(spark, out, "name string, n bigint", quoted=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
