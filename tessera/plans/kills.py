"""Game kill logs: validated ingest, a store clustered for rectangle queries,
and analytics over the accepted kills.

Raw rows carry the CSV fields as text (``killed_by, killer_name, ...,
killer_position_x, killer_position_y, map, match_id, ...``) plus a
``line_id``.  A row is accepted when both killer coordinates are finite
decimals and ``match_id`` is present; every other row goes to the rejects
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_decimal
from tessera.operators.quarantine import split_rejects
from tessera.operators.ratings import strengths
from tessera.operators.snapshot import merge_into_snapshot, read_snapshot
from tessera.operators.topk import top_k_per_group
from tessera.session import scratch_dir
from tessera.sources.delimited import read_positional_csv
from tessera.sources.tables import read_table

# Field order of the kill-log CSV files.
KILL_LOG_FIELDS = [
    "killed_by", "killer_name", "killer_placement", "killer_position_x", "killer_position_y", "map",
    "match_id", "time", "victim_name", "victim_placement", "victim_position_x", "victim_position_y",
]
# Default query rectangle and the tolerance the store's key scan allows above it.
BOX = {"x_min": 100.0, "y_min": 200.0, "x_max": 500.0, "y_max": 800.0}
UPPER_TOLERANCE = 0.001
# Position-key cell: kills whose x lies within this of a whole metre share a flag.
CELL_FRACTION = 0.001
KILL_COLUMNS = ["line_id", "x", "y", "match_id", "weapon"]


def kill_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kill_log")


def read_kill_csv(spark: SparkSession, paths: str | list[str], numbered: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read raw kill-log CSV files (headers included) as one all-text input with a unique ``line_id``.

    Lines of ``numbered`` files bring their own id as an extra last field.  ``line_breaks`` allows
    line breaks inside quoted fields.
    """
    if numbered:
        rows = read_positional_csv(spark, paths, [*KILL_LOG_FIELDS, "line_id"], line_breaks)
        return rows.withColumn("line_id", F.col("line_id").try_cast("bigint"))
    return read_positional_csv(spark, paths, KILL_LOG_FIELDS, line_breaks).withColumn("line_id", F.monotonically_increasing_id())


def parse_kills(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)``; accepted rows gain ``x``, ``y`` and ``weapon``."""
    parsed = raw.withColumn("x", parse_decimal(F.col("killer_position_x"))).withColumn(
        "y", parse_decimal(F.col("killer_position_y"))
    ).withColumn("weapon", F.col("killed_by"))
    accepted, rejects = split_rejects(
        parsed,
        [
            ("short_row", F.col("match_id").isNull()),
            ("bad_x", F.col("x").isNull()),
            ("bad_y", F.col("y").isNull()),
        ],
    )
    return accepted, rejects.select("line_id", "reason")


def accepted_kills(raw: DataFrame) -> DataFrame:
    return parse_kills(raw)[0]


def kill_log_rejects(raw: DataFrame) -> DataFrame:
    return parse_kills(raw)[1]


KILL_DECIMAL_SQL = r"regexp_matches(trim({c}, ' '), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')"

_PARSED_CTE = f"""
p AS (
  SELECT *, CASE WHEN {KILL_DECIMAL_SQL.format(c="killer_position_x")} THEN CAST(trim(killer_position_x, ' ') AS DOUBLE) END AS x,
            CASE WHEN {KILL_DECIMAL_SQL.format(c="killer_position_y")} THEN CAST(trim(killer_position_y, ' ') AS DOUBLE) END AS y
  FROM kill_log),
a AS (SELECT * FROM p WHERE match_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)"""

KILL_LOG_REJECTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT line_id, CASE WHEN match_id IS NULL THEN 'short_row' WHEN x IS NULL THEN 'bad_x' ELSE 'bad_y' END AS reason
FROM p WHERE match_id IS NULL OR x IS NULL OR y IS NULL
"""

INGEST_KILL_LOGS_SQL = f"""
WITH {_PARSED_CTE}
SELECT line_id, x, y, match_id, killed_by AS weapon FROM a
"""


def run_kill_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kill_log_rejects(kill_log(spark, tables_dir))


def store_kills(kills: DataFrame, path: str) -> None:
    """Write kills clustered on x then y, replacing the previous store.

    Range partitioning on ``x`` (then ``y`` and ``line_id``, which split frequent positions) and sorting by ``(x, y)`` inside each file
    make the per-file and per-row-group min/max statistics tight, so a
    rectangle query reads only the files and row groups that overlap it.
    """
    kills.select(*KILL_COLUMNS).repartitionByRange("x", "y", "line_id").sortWithinPartitions("x", "y").write.mode(
        "overwrite"
    ).parquet(path)


def ingest_kill_logs(spark: SparkSession, raw: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Parse, quarantine rejects at ``quarantine``, store kills at ``store``; return the store."""
    accepted, rejects = parse_kills(raw)
    rejects.write.mode("overwrite").parquet(quarantine)
    store_kills(accepted, store)
    return spark.read.parquet(store)


def run_ingest_kill_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "kills")
    return ingest_kill_logs(spark, kill_log(spark, tables_dir), f"{work}/store", f"{work}/rejects")


def in_box(
    kills: DataFrame,
    x_min: float = BOX["x_min"],
    y_min: float = BOX["y_min"],
    x_max: float = BOX["x_max"],
    y_max: float = BOX["y_max"],
    upper_tolerance: float = UPPER_TOLERANCE,
) -> DataFrame:
    """Kills with ``x_min <= x <= x_max + tol`` and ``y_min <= y <= y_max + tol``.

    On a stored table both ranges become Parquet filters (visible as
    ``PushedFilters``), so files and row groups outside the box are skipped.
    """
    return kills.where(
        (F.col("x") >= x_min)
        & (F.col("x") <= x_max + upper_tolerance)
        & (F.col("y") >= y_min)
        & (F.col("y") <= y_max + upper_tolerance)
    )


def kill_range_scan(spark: SparkSession, store: str, **box) -> DataFrame:
    return in_box(spark.read.parquet(store), **box).select(*KILL_COLUMNS)


def run_kill_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "kills")
    ingest_kill_logs(spark, kill_log(spark, tables_dir), f"{work}/store", f"{work}/rejects")
    return kill_range_scan(spark, f"{work}/store")


KILL_RANGE_SCAN_SQL = f"""
WITH {_PARSED_CTE}
SELECT line_id, x, y, match_id, killed_by AS weapon FROM a
WHERE x >= 100 AND x <= 500 + 0.001 AND y >= 200 AND y <= 800 + 0.001
"""


def top_weapons_in_box(kills: DataFrame, k: int = 10, **box) -> DataFrame:
    """Per match, the ``k`` weapons with the most kills inside the rectangle.

    Ranked by count descending, then weapon ascending with a null weapon last.
    """
    counts = in_box(kills, **box).groupBy("match_id", "weapon").agg(F.count("*").alias("n"))
    ranked = top_k_per_group(counts, ["match_id"], [F.col("n").desc(), F.col("weapon").asc_nulls_last()], k)
    return ranked.select("match_id", F.col("rank").cast("int").alias("rank"), "weapon", "n")


TOP_WEAPONS_IN_BOX_SQL = f"""
WITH {_PARSED_CTE},
c AS (SELECT match_id, killed_by AS weapon, count(*) AS n FROM a
      WHERE x >= 100 AND x <= 500 + 0.001 AND y >= 200 AND y <= 800 + 0.001 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY n DESC, weapon ASC NULLS LAST) AS rank FROM c)
SELECT match_id, CAST(rank AS INTEGER) AS rank, weapon, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 10
"""


def run_top_weapons_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_weapons_in_box(accepted_kills(kill_log(spark, tables_dir)))


def position_cells(kills: DataFrame) -> DataFrame:
    """The store's position key: whole metres of x and a flag for the fraction."""
    cell = F.floor("x")
    return kills.withColumn("x_cell", cell.cast("bigint")).withColumn(
        "x_flag", F.when(F.col("x") - cell > CELL_FRACTION, F.lit("z")).otherwise(F.lit("a"))
    )


CELL_COLUMNS = ["x_cell", "x_flag", "line_id", "y", "match_id", "weapon"]


def kill_cells_latest(spark: SparkSession, raw: DataFrame, root: str, loads: int = 2) -> DataFrame:
    """Put every kill under its position key, the last put (greatest line id) winning.

    The same input is loaded ``loads`` times; each load is an upsert into the
    stored keyed table, so later loads leave it unchanged.
    """
    cells = position_cells(accepted_kills(raw)).select(*CELL_COLUMNS)
    version = None
    for _ in range(loads):
        version = merge_into_snapshot(spark, root, cells, ["x_cell", "x_flag"], ["line_id"])
    return read_snapshot(spark, root, version)


def run_kill_cells_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kill_cells_latest(spark, kill_log(spark, tables_dir), scratch_dir(spark, "kill_cells"))


KILL_CELLS_LATEST_SQL = f"""
WITH {_PARSED_CTE},
c AS (SELECT CAST(floor(x) AS BIGINT) AS x_cell, CASE WHEN x - floor(x) > 0.001 THEN 'z' ELSE 'a' END AS x_flag,
             line_id, y, match_id, killed_by AS weapon FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY x_cell, x_flag ORDER BY line_id DESC) AS rn FROM c)
SELECT x_cell, x_flag, line_id, y, match_id, weapon FROM r WHERE rn = 1
"""


def weapon_usage(kills: DataFrame) -> DataFrame:
    """Kills and distinct matches per weapon (a null weapon is its own group)."""
    return kills.groupBy("weapon").agg(
        F.count("*").alias("kills"), F.countDistinct("match_id").alias("matches")
    )


WEAPON_USAGE_SQL = f"""
WITH {_PARSED_CTE}
SELECT killed_by AS weapon, CAST(count(*) AS BIGINT) AS kills, CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM a GROUP BY 1
"""


def run_weapon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weapon_usage(accepted_kills(kill_log(spark, tables_dir)))


def match_weapon_lists(kills: DataFrame) -> DataFrame:
    """Per match, the sorted weapons of all its kills, repeats kept, nulls left out.

    Kills are first counted per ``(match, weapon)``, so each match gathers
    only its distinct weapons with their counts; the repeated list is
    expanded from those counts.
    """
    counts = kills.groupBy("match_id", "weapon").agg(F.count("*").alias("n"))
    per_match = counts.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("weapon").isNotNull(), F.struct("weapon", "n")))).alias("w")
    )
    expanded = F.flatten(F.transform("w", lambda s: F.array_repeat(s["weapon"], s["n"].cast("int"))))
    return per_match.select("match_id", F.coalesce(expanded, F.array().cast("array<string>")).alias("weapons"))


MATCH_WEAPON_LISTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT match_id, coalesce(list_sort(list(killed_by) FILTER (WHERE killed_by IS NOT NULL)), []) AS weapons
FROM a GROUP BY 1
"""


def run_match_weapon_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_weapon_lists(accepted_kills(kill_log(spark, tables_dir)))


GRID_METRES = 100
MAP_METRES = 8000


def kill_density_grid(kills: DataFrame, cell: int = GRID_METRES, extent: int = MAP_METRES) -> DataFrame:
    on_map = kills.where((F.col("x") >= 0) & (F.col("x") < extent) & (F.col("y") >= 0) & (F.col("y") < extent))
    return on_map.groupBy(
        F.floor(F.col("x") / cell).cast("int").alias("cell_x"), F.floor(F.col("y") / cell).cast("int").alias("cell_y")
    ).agg(F.count("*").alias("kills"))


KILL_DENSITY_GRID_SQL = f"""
WITH {_PARSED_CTE}
SELECT CAST(floor(x / 100) AS INTEGER) AS cell_x, CAST(floor(y / 100) AS INTEGER) AS cell_y,
       CAST(count(*) AS BIGINT) AS kills
FROM a WHERE x >= 0 AND x < 8000 AND y >= 0 AND y < 8000 GROUP BY 1, 2
"""


def run_kill_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kill_density_grid(accepted_kills(kill_log(spark, tables_dir)))


def approx_weapon_killers(kills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct killers per weapon from a fixed-size HyperLogLog++ sketch."""
    named = kills.where(F.col("killer_name").isNotNull() & (F.col("killer_name") != ""))
    return named.groupBy("weapon").agg(
        F.approx_count_distinct("killer_name", rsd).cast("double").alias("killers")
    )


def run_approx_weapon_killers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_weapon_killers(accepted_kills(kill_log(spark, tables_dir)))



def weapon_kill_distances(raw: DataFrame) -> DataFrame:
    """Kills, mean and longest killer-to-victim distance per weapon.

    Uses accepted kills whose victim position also parses; kills with the
    killer at exactly (0, 0), how environmental deaths are recorded, are
    left out.  Distances are in map metres.
    """
    kills = accepted_kills(raw).withColumn("vx", parse_decimal(F.col("victim_position_x"))).withColumn(
        "vy", parse_decimal(F.col("victim_position_y"))
    )
    placed = kills.where(
        F.col("vx").isNotNull() & F.col("vy").isNotNull() & ~((F.col("x") == 0) & (F.col("y") == 0))
    )
    distance = F.hypot(F.col("x") - F.col("vx"), F.col("y") - F.col("vy"))
    return placed.groupBy("weapon").agg(
        F.count("*").alias("kills"), F.avg(distance).alias("avg_distance"), F.max(distance).alias("max_distance")
    )


def run_weapon_kill_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weapon_kill_distances(kill_log(spark, tables_dir))


WEAPON_KILL_DISTANCES_SQL = f"""
WITH {_PARSED_CTE},
v AS (
  SELECT *, CASE WHEN {KILL_DECIMAL_SQL.format(c="victim_position_x")} THEN CAST(trim(victim_position_x, ' ') AS DOUBLE) END AS vx,
            CASE WHEN {KILL_DECIMAL_SQL.format(c="victim_position_y")} THEN CAST(trim(victim_position_y, ' ') AS DOUBLE) END AS vy
  FROM a),
d AS (SELECT killed_by AS weapon, sqrt((x - vx) * (x - vx) + (y - vy) * (y - vy)) AS dist FROM v
      WHERE vx IS NOT NULL AND vy IS NOT NULL AND NOT (x = 0 AND y = 0))
SELECT weapon, CAST(count(*) AS BIGINT) AS kills, avg(dist) AS avg_distance, max(dist) AS max_distance FROM d GROUP BY 1
"""


def player_kill_death(raw: DataFrame) -> DataFrame:
    """Kills, deaths, matches and kills per death of every player named in the logs.

    Each row goes once to its killer and once to its victim; where both are the same player, it is only
    a death.  Rows are summed up per player and match first, so matches are counted exactly without
    gathering them.  Header rows are left out; bad coordinates don't matter.
    """
    rows = raw.where(F.coalesce(F.col("killed_by") != "killed_by", F.lit(True)))
    own = F.col("killer_name").eqNullSafe(F.col("victim_name"))
    roles = F.array(
        F.struct(F.col("killer_name").alias("player"), F.when(own, 0).otherwise(1).alias("kill"), F.lit(0).alias("death")),
        F.struct(F.col("victim_name").alias("player"), F.lit(0).alias("kill"), F.lit(1).alias("death")),
    )
    named = rows.select("match_id", F.inline(roles)).where("player != ''")
    per_match = named.groupBy("player", "match_id").agg(F.sum("kill").alias("kills"), F.sum("death").alias("deaths"))
    players = per_match.groupBy("player").agg(F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths"), F.count("match_id").alias("matches"))
    return players.withColumn("ratio", F.try_divide("kills", "deaths"))


PLAYER_KILL_DEATH_SQL = """
WITH k AS (SELECT * FROM kill_log WHERE killed_by IS DISTINCT FROM 'killed_by'),
p AS (SELECT killer_name AS player, match_id, killer_name IS DISTINCT FROM victim_name AS kill, false AS death FROM k
      UNION ALL SELECT victim_name, match_id, false, true FROM k)
SELECT player, count(*) FILTER (WHERE kill) AS kills, count(*) FILTER (WHERE death) AS deaths, count(DISTINCT match_id) AS matches,
       count(*) FILTER (WHERE kill) / nullif(count(*) FILTER (WHERE death), 0) AS ratio
FROM p WHERE player <> '' GROUP BY player
"""


def run_player_kill_death(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_kill_death(kill_log(spark, tables_dir))


def player_skill_ratings(raw: DataFrame) -> DataFrame:
    """Strength of every player who killed another or was killed by one, judged by whom they beat.

    A strength of 1 is average; see :mod:`tessera.operators.ratings`.  Header rows and deaths without
    another player are left out; bad coordinates don't matter and repeated events count each time.
    """
    rows = raw.where(F.coalesce(F.col("killed_by") != "killed_by", F.lit(True)))
    duels = rows.select(F.col("killer_name").alias("winner"), F.col("victim_name").alias("loser"))
    return strengths(duels.where("winner != '' and loser != '' and winner != loser"))


def run_player_skill_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_skill_ratings(kill_log(spark, tables_dir))
