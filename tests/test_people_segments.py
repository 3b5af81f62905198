import conftest
import pytest
from sqlcheck import assert_same_rows, duck_frame

from tessera.plans import roster, segments

CASES = [
    ("validated_roster_load", roster.run_validated_roster_load, roster.VALIDATED_ROSTER_LOAD_SQL),
    ("roster_rejects", roster.run_roster_rejects, roster.ROSTER_REJECTS_SQL),
    ("export_roster_json", roster.run_export_roster_json, roster.EXPORT_ROSTER_JSON_SQL),
    ("visitor_segments", segments.run_visitor_segments, segments.VISITOR_SEGMENTS_SQL),
    ("visitor_segment_masks", segments.run_visitor_segment_masks, segments.VISITOR_SEGMENT_MASKS_SQL),
    ("segment_reach", segments.run_segment_reach, segments.SEGMENT_REACH_SQL),
    ("segment_batch_counts", segments.run_segment_batch_counts, segments.SEGMENT_BATCH_COUNTS_SQL),
    ("malformed_visit_lines", segments.run_malformed_visit_lines, segments.MALFORMED_VISIT_LINES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, run, sql, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    assert_same_rows(run(spark, tables), duck_frame(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sketch_estimates_stay_within_three_percent(spark, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    exact = {r.segment: r.users for r in segments.run_segment_reach(spark, tables).collect()}
    approx = {r.segment: r.users for r in segments.run_segment_reach_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for seg, n in exact.items():
        assert abs(approx[seg] - n) <= 0.03 * n


def test_small_people_rows(spark):
    # made-up people rows for the test
    raw = spark.createDataFrame(
        [(1, "Name", "Age"), (2, "Ada", "36"), (3, "Kim", " 45"), (4, "Lee", "4.5"), (5, "Max", "200"),
         (6, "Sam", None), (7, "X" * 26, "3"), (8, "Bo", "-0"), (9, "Al", "٣"), (10, "", "5")],
        "line_id bigint, name string, age string",
    )
    people, rejects = roster.validate_people(raw)
    assert sorted((r.name, r.age) for r in people.collect()) == [("Ada", 36), ("Bo", 0), ("Kim", 45)]
    assert {r.line_id: r.reason for r in rejects.collect()} == {
        1: "age_not_integer", 4: "age_not_integer", 5: "age_out_of_range", 6: "age_not_integer",
        7: "bad_name", 9: "age_not_integer", 10: "bad_name",
    }


def test_small_visit_batches(spark):
    agents = [
        "Mozilla/5.0 (Windows NT 10.0; rv:120.0) Gecko/20100101 Firefox/120.0",
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/120.0 Safari/537.36",
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Safari/604.1",
        "Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36",
    ]
    rows = [(0, "u1", 0), (0, "u1", 0), (0, "u2", 1), (0, "u3", 3), (1, "u1", 2), (1, "u2", 1), (1, "u4", 1)]
    lines = spark.createDataFrame(
        [(i, b, f"{u}\t{agents[a]}") for i, (b, u, a) in enumerate(rows)] + [(99, 1, "no tab here")],
        "line_id bigint, batch_no int, line string",
    )
    reach = {r.segment: r.users for r in segments.segment_reach(lines).collect()}
    assert reach == {"seg_windows": 3, "seg_firefox": 1, "seg_iphone": 1}
    first = {r.segment: r.users for r in segments.segment_reach(lines.where("batch_no = 0")).collect()}
    assert first == {"seg_windows": 2, "seg_firefox": 1}


def test_parsed_families_follow_the_product_not_the_raw_text(spark):
    from pyspark.sql import functions as F

    from tessera.functions.user_agents import browser_family, device_family, os_family

    agents = {
        "Mozilla/5.0 (iPhone; CPU iPhone OS 11_0 like Mac OS X) FxiOS/93.0 Mobile/15E148 Safari/605.1.15": ("Firefox iOS", "iOS", "iPhone"),
        "Mozilla/5.0 (Windows NT 10.0; rv:103.0) Gecko/20100101 Firefox/103.0": ("Firefox", "Windows", "Other"),
        "Mozilla/5.0 (Linux; Android 12; K) AppleWebKit/537.36 Chrome/113.0 Mobile Safari/537.36": ("Chrome Mobile", "Android", "Other"),
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 Version/17.1 Safari/605.1.15": ("Safari", "Mac OS X", "Other"),
        "quarrybot/2.1 (+crawler; contact ops desk)": ("Other", "Other", "Spider"),
        "MOZILLA/5.0 (WINDOWS NT 10.0) FIREFOX/103.0": ("Other", "Other", "Other"),
    }
    df = spark.createDataFrame([(a,) for a in agents], "agent string")
    got = {
        r.agent: (r.b, r.o, r.d)
        for r in df.select("agent", browser_family(F.col("agent")).alias("b"), os_family(F.col("agent")).alias("o"),
                           device_family(F.col("agent")).alias("d")).collect()
    }
    assert got == agents


def test_parsed_family_reach_counts_firefox_on_ios(spark):
    lines = spark.createDataFrame(
        [(1, 0, "u1\tMozilla/5.0 (iPhone; CPU iPhone OS 11_0 like Mac OS X) FxiOS/93.0 Mobile/15E148 Safari/605.1.15"),
         (2, 0, "u2\tMozilla/5.0 (Windows NT 10.0; rv:103.0) Gecko/20100101 Firefox/103.0"),
         (3, 1, "u2\tbroken")],
        "line_id bigint, batch_no int, line string",
    )
    parsed = {r.segment: r.users for r in segments.segment_reach_parsed_families(lines).collect()}
    raw = {r.segment: r.users for r in segments.segment_reach(lines).collect()}
    assert parsed == {"seg_firefox": 2, "seg_windows": 1, "seg_iphone": 1}
    assert raw == {"seg_firefox": 1, "seg_windows": 1, "seg_iphone": 1}


def test_people_csv_files_load_only_valid_rows(spark, tmp_path):
    # made-up people lines for the test, header included
    path = tmp_path / "people.csv"
    path.write_text("Name,Age\nAda,36\nKim, 45\nLee,4.5\nMax,200\nSam\n")
    raw = roster.read_people_csv(spark, str(path))
    people, rejects = roster.validate_people(raw)
    assert sorted((r.name, r.age) for r in people.collect()) == [("Ada", 36), ("Kim", 45)]
    assert sorted(r.reason for r in rejects.collect()) == ["age_not_integer", "age_not_integer", "age_not_integer", "age_out_of_range"]
    assert raw.select("line_id").distinct().count() == 6
