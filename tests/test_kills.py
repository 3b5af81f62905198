import conftest
import pytest
from sqlcheck import assert_same_rows, duck_frame

from tessera.plans import kills

CASES = [
    ("ingest_kill_logs", kills.run_ingest_kill_logs, kills.INGEST_KILL_LOGS_SQL),
    ("kill_log_rejects", kills.run_kill_log_rejects, kills.KILL_LOG_REJECTS_SQL),
    ("top_weapons_in_box", kills.run_top_weapons_in_box, kills.TOP_WEAPONS_IN_BOX_SQL),
    ("kill_range_scan", kills.run_kill_range_scan, kills.KILL_RANGE_SCAN_SQL),
    ("kill_cells_latest", kills.run_kill_cells_latest, kills.KILL_CELLS_LATEST_SQL),
    ("weapon_usage", kills.run_weapon_usage, kills.WEAPON_USAGE_SQL),
    ("match_weapon_lists", kills.run_match_weapon_lists, kills.MATCH_WEAPON_LISTS_SQL),
    ("kill_density_grid", kills.run_kill_density_grid, kills.KILL_DENSITY_GRID_SQL),
    ("weapon_kill_distances", kills.run_weapon_kill_distances, kills.WEAPON_KILL_DISTANCES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, run, sql, folder):
    tables = f"{conftest.DATA_ROOT}/{folder}"
    assert_same_rows(run(spark, tables), duck_frame(tables, sql))


def _raw(spark, rows):
    fields = ["line_id"] + kills.KILL_LOG_FIELDS
    full = []
    for i, (weapon, x, y, match) in enumerate(rows):
        full.append((i + 1, weapon, "p", "1", x, y, "m", match, "0", "v", "2", "0", "0"))
    return spark.createDataFrame(full, ", ".join(f"{f} {'bigint' if f == 'line_id' else 'string'}" for f in fields))


SMALL_KILLS = [
    ("killed_by", "killer_position_x", "killer_position_y", "match_id"),
    ("bow", "100.0", "200.0", "m1"),
    ("bow", "250.5", "300.0", "m1"),
    ("axe", "250.7", "300.0", "m1"),
    ("axe", "500.0005", "800.0", "m2"),
    ("bow", "500.5", "300.0", "m2"),
    ("bow", "300.0", "800.5", "m2"),
    ("bow", "", "300.0", "m2"),
    ("bow", " 4410.5", "1.2e3", "m3"),
    ("bow", "4,410.5", "1", "m3"),
    ("bow", "nan", "1", "m3"),
    ("bow", "1", "inf", "m3"),
    ("bow", "1", None, None),
]


def test_small_box_ranks_weapons_per_match(spark):
    got = [tuple(r) for r in kills.top_weapons_in_box(kills.accepted_kills(_raw(spark, SMALL_KILLS))).orderBy("match_id", "rank").collect()]
    assert got == [("m1", 1, "bow", 2), ("m1", 2, "axe", 1), ("m2", 1, "axe", 1)]


def test_rejects_and_accepted_cover_every_row(spark):
    accepted, rejects = kills.parse_kills(_raw(spark, SMALL_KILLS))
    reasons = {r.line_id: r.reason for r in rejects.collect()}
    assert reasons == {1: "bad_x", 8: "bad_x", 10: "bad_x", 11: "bad_x", 12: "bad_y", 13: "short_row"}
    ids = {r.line_id for r in accepted.collect()}
    assert ids.isdisjoint(reasons) and len(ids) + len(reasons) == len(SMALL_KILLS)
    assert {(r.x, r.y) for r in accepted.where("line_id = 9").collect()} == {(4410.5, 1200.0)}


def test_range_scan_pushes_filters_to_the_store(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    kills.store_kills(kills.accepted_kills(_raw(spark, SMALL_KILLS)), store)
    scan = kills.kill_range_scan(spark, store)
    assert sorted(r.line_id for r in scan.collect()) == [2, 3, 4, 5]
    scan.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(x,100.0)" in plan and "LessThanOrEqual(y,800.001)" in plan


def test_csv_files_are_read_as_one_input(spark, tmp_path):
    # made-up kill lines for the test; each file starts with its header
    header = ",".join(kills.KILL_LOG_FIELDS)
    paths = []
    for i in range(3):
        path = tmp_path / f"kills_{i}.csv"
        path.write_text(f"{header}\nbow,p,1,{100 + i}.5,200,M,m{i},0,v,2,0,0\n")
        paths.append(str(path))
    raw = kills.read_kill_csv(spark, paths)
    accepted, rejects = kills.parse_kills(raw)
    assert sorted(r.x for r in accepted.collect()) == [100.5, 101.5, 102.5]
    assert [r.reason for r in rejects.collect()] == ["bad_x"] * 3
