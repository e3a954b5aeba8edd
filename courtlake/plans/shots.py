"""Shot chart analytics.

A shot is one (GAME_ID, GAME_EVENT_ID); re-fetched responses and repeated rows collapse to the
newest copy.  Court zones come from the location dimension: one attribute tuple per
(LOC_X, LOC_Y), the smallest one seen, so joining shots to it never multiplies rows.

One shooter can hold a large share of all rows, so per-player work is done with partial
(map-side) aggregation; no window is ever partitioned by player alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, pct, ratio
from courtlake.operators.relational import join_dim, keep_known, latest_per_key, top_k

ZONE_COLUMNS = ("SHOT_DISTANCE", "SHOT_TYPE", "SHOT_ZONE_RANGE", "SHOT_ZONE_AREA", "SHOT_ZONE_BASIC")
# Groupings of a player's shots, with the column that each one takes.
SPLITS = {"zone_basic": "shot_zone_basic", "zone_area": "shot_zone_area", "zone_range": "shot_zone_range",
          "shot_type": "shot_type", "action": "ACTION_TYPE", "period": "PERIOD"}
THREE = "3PT Field Goal"

# Court geometry in LOC units (tenths of a foot, hoop at 0,0): restricted-area radius,
# paint half-width and depth, corner-three x and y limits, arc radius, half-court line.
RESTRICTED_RADIUS = 40
PAINT_HALF_WIDTH = 80
PAINT_DEPTH = 142.5
CORNER_X = 220
CORNER_Y = 92.5
ARC_RADIUS = 237.5
HALF_COURT_Y = 422.5


def dedup_shots(shot_chart: DataFrame) -> DataFrame:
    """One row per (GAME_ID, GAME_EVENT_ID): the copy from the newest fetch."""
    return latest_per_key(shot_chart, ["GAME_ID", "GAME_EVENT_ID"], [F.col("fetched_at").desc()])


def known_shots(shots: DataFrame, known: DataFrame) -> DataFrame:
    """Shots by known players (``known`` has a text player_id)."""
    return keep_known(shots.withColumn("player_id", as_id("PLAYER_ID")),
                      known.select("player_id"), "player_id")


def location_dimension(shot_chart: DataFrame) -> DataFrame:
    """One attribute tuple per court location: the smallest in column order."""
    best = F.min(F.struct(*[F.col(c) for c in ZONE_COLUMNS])).alias("t")
    return shot_chart.groupBy("LOC_X", "LOC_Y").agg(best).select(
        F.col("LOC_X").alias("loc_x"), F.col("LOC_Y").alias("loc_y"),
        F.col("t.SHOT_DISTANCE").alias("shot_distance"), F.col("t.SHOT_TYPE").alias("shot_type"),
        F.col("t.SHOT_ZONE_RANGE").alias("shot_zone_range"),
        F.col("t.SHOT_ZONE_AREA").alias("shot_zone_area"),
        F.col("t.SHOT_ZONE_BASIC").alias("shot_zone_basic"))


def with_zones(shots: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace a shot's own zone labels by the location dimension's (keyed: rows never multiply)."""
    return join_dim(shots.drop(*ZONE_COLUMNS), locations.withColumnRenamed("loc_x", "LOC_X").withColumnRenamed("loc_y", "LOC_Y"),
                    ["LOC_X", "LOC_Y"], "left")


def _made():
    return F.sum(F.when(F.col("SHOT_MADE_FLAG") == 1, 1).otherwise(0)).cast("bigint").alias("made")


def shooting_by_zone(shots: DataFrame, locations: DataFrame, player_id: str | None = None) -> DataFrame:
    """Attempts, makes and percentage per player, zone area and zone range."""
    if player_id is not None:
        shots = shots.filter(F.col("player_id") == str(player_id))
    agg = with_zones(shots, locations).groupBy("player_id", "shot_zone_area", "shot_zone_range").agg(
        F.count(F.lit(1)).alias("attempts"), _made())
    return agg.withColumn("fg_pct", pct("made", "attempts"))


def player_shooting_splits(shots: DataFrame, locations: DataFrame, by: Sequence[str] = tuple(SPLITS),
                           player_id: str | None = None) -> DataFrame:
    """Attempts, makes and percentage per player and value of each grouping in ``by`` (see SPLITS)."""
    if player_id is not None:
        shots = shots.filter(F.col("player_id") == str(player_id))
    values = [F.struct(F.lit(name).alias("split"), F.col(SPLITS[name]).cast("string").alias("value")) for name in by]
    agg = (with_zones(shots, locations).select("player_id", "SHOT_MADE_FLAG", F.inline(F.array(*values)))
           .groupBy("player_id", "split", "value").agg(F.count(F.lit(1)).alias("attempts"), _made()))
    return agg.withColumn("fg_pct", pct("made", "attempts"))


def shot_chart_detail(shots: DataFrame, locations: DataFrame, known: DataFrame,
                      game_id: str | None = None) -> DataFrame:
    """Each shot with shooter name and position, zones and result."""
    if game_id is not None:
        shots = shots.filter(F.col("GAME_ID") == game_id)
    named = join_dim(with_zones(shots, locations), known.select("player_id", "full_name", "position"),
                     "player_id")
    return named.select(
        F.col("GAME_ID").alias("game_id"), as_id("GAME_EVENT_ID").alias("event_id"), "player_id",
        "full_name", "position", F.col("LOC_X").alias("loc_x"), F.col("LOC_Y").alias("loc_y"),
        "shot_zone_basic", "shot_zone_area", "shot_zone_range", "shot_distance",
        F.when(F.col("SHOT_MADE_FLAG") == 1, "made").otherwise("missed").alias("result"))


def shot_density(shots: DataFrame, cell: int = 10) -> DataFrame:
    """Shots per square grid cell per game and player (cells floor toward minus infinity)."""
    if cell <= 0:
        raise ValueError("cell must be a positive integer")
    cx = F.floor(F.col("LOC_X") / F.lit(cell)).cast("int").alias("cell_x")
    cy = F.floor(F.col("LOC_Y") / F.lit(cell)).cast("int").alias("cell_y")
    return shots.groupBy(F.col("GAME_ID").alias("game_id"), "player_id", cx, cy).agg(
        F.count(F.lit(1)).alias("attempts"), _made())


def team_fg_percentages(shots: DataFrame) -> DataFrame:
    """Per team per game shooting from the attempts, ratios of sums."""
    three = F.col("SHOT_TYPE") == THREE
    made = F.col("SHOT_MADE_FLAG") == 1
    agg = shots.groupBy(F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id")).agg(
        F.count(F.lit(1)).alias("fga"),
        F.count_if(made).alias("fgm"),
        F.count_if(three).alias("fg3a"),
        F.count_if(three & made).alias("fg3m"))
    return agg.select(
        "game_id", "team_id", "fga", "fgm", "fg3a", "fg3m",
        pct("fgm", "fga").alias("fg_pct"),
        pct(F.col("fgm") - F.col("fg3m"), F.col("fga") - F.col("fg3a")).alias("fg2_pct"),
        pct("fg3m", "fg3a").alias("fg3_pct"))


def court_region(x, y):
    """Region of the drawn court a location falls in; the first matching rule wins."""
    x, y = F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y
    r2 = x * x + y * y
    return (F.when(y > HALF_COURT_Y, "backcourt")
            .when((F.abs(x) >= CORNER_X) & (y <= CORNER_Y), "corner_three")
            .when(r2 >= ARC_RADIUS * ARC_RADIUS, "arc_three")
            .when(r2 <= RESTRICTED_RADIUS * RESTRICTED_RADIUS, "restricted")
            .when((F.abs(x) <= PAINT_HALF_WIDTH) & (y <= PAINT_DEPTH), "paint")
            .otherwise("mid_range"))


def court_region_tags(shots: DataFrame) -> DataFrame:
    """Every shot tagged with its drawn-court region; feed zone labels are untouched."""
    return shots.select(
        F.col("GAME_ID").alias("game_id"), as_id("GAME_EVENT_ID").alias("event_id"),
        F.col("LOC_X").alias("loc_x"), F.col("LOC_Y").alias("loc_y"),
        court_region("LOC_X", "LOC_Y").alias("region"))


def player_zone_vs_league(all_shots: DataFrame, locations: DataFrame, known: DataFrame,
                          min_attempts: int = 1) -> DataFrame:
    """Each known player's percentage per basic zone against the league's in that zone."""
    zoned = with_zones(all_shots.withColumn("player_id", as_id("PLAYER_ID")), locations) \
        .withColumnRenamed("shot_zone_basic", "zone")
    per_player = zoned.groupBy("player_id", "zone").agg(F.count(F.lit(1)).alias("attempts"), _made())
    league = (per_player.groupBy("zone")
              .agg((F.sum("made") / F.sum("attempts")).cast("double").alias("league_pct")))
    mine = keep_known(per_player.filter(F.col("attempts") >= min_attempts),
                      known.select("player_id"), "player_id")
    out = mine.join(league, "zone", "left")
    player_pct = (F.col("made") / F.col("attempts")).cast("double")
    return out.select("player_id", "zone", "attempts", "made", player_pct.alias("player_pct"),
                      "league_pct", (player_pct - F.col("league_pct")).alias("diff"))


def shot_distance_profile(shots: DataFrame, cap: int = 40) -> DataFrame:
    """Attempts and makes per player by whole-foot distance, heaves of ``cap`` or more grouped."""
    d = F.least(F.col("SHOT_DISTANCE"), F.lit(cap)).cast("int").alias("distance")
    agg = shots.groupBy("player_id", d).agg(F.count(F.lit(1)).alias("attempts"), _made())
    return agg.withColumn("fg_pct", pct("made", "attempts"))


def shot_events(shot_chart: DataFrame, known: DataFrame) -> DataFrame:
    """The shot-attempt fact: one row per (game, event, player) of a known shooter."""
    one = latest_per_key(shot_chart, ["GAME_ID", "GAME_EVENT_ID", "PLAYER_ID"], [F.col("fetched_at").desc()])
    return shot_event_columns(known_shots(one, known))


def shot_event_columns(shots: DataFrame) -> DataFrame:
    return shots.select(
        F.col("GAME_ID").alias("game_id"), as_id("GAME_EVENT_ID").alias("event_id"),
        as_id("PLAYER_ID").alias("player_id"),
        F.col("PERIOD").cast("smallint").alias("current_period"),
        F.col("MINUTES_REMAINING").cast("int").alias("minutes_remaining"),
        F.col("SECONDS_REMAINING").cast("int").alias("seconds_remaining"),
        F.col("LOC_X").cast("int").alias("loc_x"), F.col("LOC_Y").cast("int").alias("loc_y"),
        F.col("SHOT_ATTEMPTED_FLAG").cast("smallint").alias("shot_attempted"),
        F.col("SHOT_MADE_FLAG").cast("smallint").alias("shot_made"))


def location_zone_conflicts(shot_chart: DataFrame) -> DataFrame:
    """Locations whose rows carry more than one attribute tuple."""
    tup = F.struct(*[F.col(c) for c in ZONE_COLUMNS])
    per_tuple = shot_chart.groupBy("LOC_X", "LOC_Y", tup.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_tuple.groupBy("LOC_X", "LOC_Y").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("shots"))
    return agg.filter(F.col("variants") > 1).select(
        F.col("LOC_X").alias("loc_x"), F.col("LOC_Y").alias("loc_y"), "variants", "shots")


def make_streaks(shots: DataFrame) -> DataFrame:
    """Longest make and miss runs per player per game, in event order (gaps and islands).

    The window is per (game, player): bounded by one player's shots in one game.
    """
    s = shots.select(F.col("GAME_ID").alias("game_id"), as_id("PLAYER_ID").alias("player_id"),
                     "GAME_EVENT_ID", (F.col("SHOT_MADE_FLAG") == 1).alias("made"))
    by_all = Window.partitionBy("game_id", "player_id").orderBy("GAME_EVENT_ID")
    by_flag = Window.partitionBy("game_id", "player_id", "made").orderBy("GAME_EVENT_ID")
    runs = s.withColumn("_run", F.row_number().over(by_all) - F.row_number().over(by_flag))
    lengths = runs.groupBy("game_id", "player_id", "made", "_run").agg(F.count(F.lit(1)).alias("n"))
    return lengths.groupBy("game_id", "player_id").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.coalesce(F.max(F.when(F.col("made"), F.col("n"))), F.lit(0)).cast("int").alias("longest_make_streak"),
        F.coalesce(F.max(F.when(~F.col("made"), F.col("n"))), F.lit(0)).cast("int").alias("longest_miss_streak"))


def player_shot_share(shots: DataFrame) -> DataFrame:
    """Each player's share of his team's attempts per game."""
    per = shots.groupBy(F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id"),
                        as_id("PLAYER_ID").alias("player_id")).agg(F.count(F.lit(1)).alias("fga"))
    team = Window.partitionBy("game_id", "team_id")
    return per.withColumn("team_fga", F.sum("fga").over(team).cast("bigint")) \
              .withColumn("share", (F.col("fga") / F.col("team_fga")).cast("double"))


def shot_distance_percentiles(shots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th distance percentiles per basic zone (rank error 1/accuracy)."""
    q = F.percentile_approx("SHOT_DISTANCE", [0.1, 0.5, 0.9], accuracy)
    agg = shots.groupBy(F.col("SHOT_ZONE_BASIC").alias("zone")).agg(
        F.count(F.lit(1)).alias("shots"), q.alias("q"))
    return agg.select("zone", "shots", *[F.col("q")[i].cast("int").alias(n)
                                         for i, n in enumerate(("p10", "p50", "p90"))])


def distinct_shooters(shot_chart: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct shooters per team and for the league ('ALL').

    By default the count is exact: (team, player) pairs are deduplicated map-side first, so the
    shuffle carries only distinct pairs.  ``approx=True`` uses HyperLogLog++ sketches instead,
    for cardinalities where even the distinct pairs are too many.
    """
    pid = F.col("PLAYER_ID")
    if approx:
        per = shot_chart.groupBy(as_id("TEAM_ID").alias("team_id")).agg(
            F.approx_count_distinct(pid, rsd).alias("shooters"))
        league = shot_chart.agg(F.approx_count_distinct(pid, rsd).alias("shooters"))
    else:
        pairs = shot_chart.select(as_id("TEAM_ID").alias("team_id"), pid).distinct()
        per = pairs.groupBy("team_id").agg(F.count(F.lit(1)).alias("shooters"))
        league = pairs.select(pid).distinct().agg(F.count(F.lit(1)).alias("shooters"))
    league = league.select(F.lit("ALL").alias("team_id"), F.col("shooters").cast("bigint"))
    return per.select("team_id", F.col("shooters").cast("bigint")).unionByName(league)


def top_locations(shots: DataFrame, k: int = 20) -> DataFrame:
    """The k court locations with the most attempts (exact counts; ties broken by location)."""
    counts = shots.groupBy(F.col("LOC_X").alias("loc_x"), F.col("LOC_Y").alias("loc_y")) \
                  .agg(F.count(F.lit(1)).alias("attempts"))
    return top_k(counts, [F.col("attempts").desc(), F.col("loc_x"), F.col("loc_y")], k) \
        .select("loc_x", "loc_y", "attempts")


def reconcile_shots_boxscores(shots: DataFrame, box_lines: DataFrame) -> DataFrame:
    """Shot-chart attempts and makes per player game against the final boxscore's field goals."""
    sc = shots.groupBy(F.col("GAME_ID").alias("game_id"), as_id("PLAYER_ID").alias("player_id")).agg(
        F.count(F.lit(1)).alias("shot_fga"),
        F.count_if(F.col("SHOT_MADE_FLAG") == 1).alias("shot_fgm"))
    bx = box_lines.select("game_id", "player_id",
                          F.col("p.statistics.fieldGoalsAttempted").cast("int").alias("box_fga"),
                          F.col("p.statistics.fieldGoalsMade").cast("int").alias("box_fgm"))
    j = sc.join(bx, ["game_id", "player_id"], "full_outer").select(
        "game_id", "player_id",
        F.coalesce("shot_fga", F.lit(0)).cast("bigint").alias("shot_fga"),
        F.coalesce("shot_fgm", F.lit(0)).cast("bigint").alias("shot_fgm"), "box_fga", "box_fgm")
    any_value = ((F.col("shot_fga") != 0) | (F.col("shot_fgm") != 0)
                 | F.col("box_fga").isNotNull() | F.col("box_fgm").isNotNull())
    differs = (~F.col("shot_fga").eqNullSafe(F.col("box_fga").cast("bigint"))
               | ~F.col("shot_fgm").eqNullSafe(F.col("box_fgm").cast("bigint")))
    return j.filter(any_value & differs)


# ---------------------------------------------------------------------------------------
# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

SHOTS_CTE = """
shots AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, GAME_EVENT_ID ORDER BY fetched_at DESC) = 1),
locs AS (
  SELECT LOC_X, LOC_Y, min(struct_pack(SHOT_DISTANCE, SHOT_TYPE, SHOT_ZONE_RANGE, SHOT_ZONE_AREA, SHOT_ZONE_BASIC)) AS t
  FROM shot_chart GROUP BY LOC_X, LOC_Y),
zoned AS (
  SELECT s.*, CAST(s.PLAYER_ID AS VARCHAR) AS pid, l.t.SHOT_DISTANCE AS z_distance,
         l.t.SHOT_TYPE AS z_type, l.t.SHOT_ZONE_RANGE AS z_range, l.t.SHOT_ZONE_AREA AS z_area,
         l.t.SHOT_ZONE_BASIC AS z_basic
  FROM shots s LEFT JOIN locs l USING (LOC_X, LOC_Y))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _pct_sql(m: str, a: str) -> str:
    return (f"CASE WHEN {a} <> 0 THEN (200 * CAST({m} AS BIGINT) + {a}) // (2 * CAST({a} AS BIGINT))"
            " / 100.0 END")


def _known_cte():
    from courtlake.plans.dimensions import KNOWN_PLAYERS_CTE
    return KNOWN_PLAYERS_CTE


SHOOTING_BY_ZONE_SQL = _with(_known_cte(), SHOTS_CTE) + """
SELECT pid AS player_id, z_area AS shot_zone_area, z_range AS shot_zone_range,
       count(*) AS attempts, count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made,
       """ + _pct_sql("count(*) FILTER (WHERE SHOT_MADE_FLAG = 1)", "count(*)") + """ AS fg_pct
FROM zoned WHERE pid IN (SELECT player_id FROM known)
GROUP BY pid, z_area, z_range
"""

PLAYER_SHOOTING_SPLITS_SQL = _with(_known_cte(), SHOTS_CTE) + """,
split_shots AS (
""" + "\n  UNION ALL ".join(
    f"SELECT pid, SHOT_MADE_FLAG, '{name}' AS split, CAST({column} AS VARCHAR) AS value FROM zoned" for name, column in (
        ("zone_basic", "z_basic"), ("zone_area", "z_area"), ("zone_range", "z_range"), ("shot_type", "z_type"),
        ("action", "ACTION_TYPE"), ("period", "PERIOD"))) + """)
SELECT pid AS player_id, split, value, count(*) AS attempts, count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made,
       """ + _pct_sql("count(*) FILTER (WHERE SHOT_MADE_FLAG = 1)", "count(*)") + """ AS fg_pct
FROM split_shots WHERE pid IN (SELECT player_id FROM known)
GROUP BY pid, split, value
"""

SHOT_CHART_DETAIL_SQL = _with(_known_cte(), SHOTS_CTE) + """
SELECT z.GAME_ID AS game_id, CAST(z.GAME_EVENT_ID AS VARCHAR) AS event_id, z.pid AS player_id,
       k.full_name, k.position, z.LOC_X AS loc_x, z.LOC_Y AS loc_y, z.z_basic AS shot_zone_basic,
       z.z_area AS shot_zone_area, z.z_range AS shot_zone_range, z.z_distance AS shot_distance,
       CASE WHEN z.SHOT_MADE_FLAG = 1 THEN 'made' ELSE 'missed' END AS result
FROM zoned z JOIN known k ON k.player_id = z.pid
"""

SHOT_DENSITY_SQL = _with(_known_cte(), SHOTS_CTE) + """
SELECT GAME_ID AS game_id, pid AS player_id, CAST(floor(LOC_X / 10) AS INTEGER) AS cell_x,
       CAST(floor(LOC_Y / 10) AS INTEGER) AS cell_y, count(*) AS attempts,
       count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made
FROM zoned WHERE pid IN (SELECT player_id FROM known)
GROUP BY ALL
"""

TEAM_FG_PERCENTAGES_SQL = _with(SHOTS_CTE) + """
SELECT game_id, team_id, fga, fgm, fg3a, fg3m,
       """ + _pct_sql("fgm", "fga") + """ AS fg_pct,
       """ + _pct_sql("fgm - fg3m", "fga - fg3a") + """ AS fg2_pct,
       """ + _pct_sql("fg3m", "fg3a") + """ AS fg3_pct
FROM (SELECT GAME_ID AS game_id, CAST(TEAM_ID AS VARCHAR) AS team_id, count(*) AS fga,
             count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS fgm,
             count(*) FILTER (WHERE SHOT_TYPE = '3PT Field Goal') AS fg3a,
             count(*) FILTER (WHERE SHOT_TYPE = '3PT Field Goal' AND SHOT_MADE_FLAG = 1) AS fg3m
      FROM shots GROUP BY GAME_ID, TEAM_ID)
"""

COURT_REGION_TAGS_SQL = _with(SHOTS_CTE) + """
SELECT GAME_ID AS game_id, CAST(GAME_EVENT_ID AS VARCHAR) AS event_id, LOC_X AS loc_x, LOC_Y AS loc_y,
       CASE WHEN LOC_Y > 422.5 THEN 'backcourt'
            WHEN abs(LOC_X) >= 220 AND LOC_Y <= 92.5 THEN 'corner_three'
            WHEN LOC_X * LOC_X + LOC_Y * LOC_Y >= 237.5 * 237.5 THEN 'arc_three'
            WHEN LOC_X * LOC_X + LOC_Y * LOC_Y <= 40 * 40 THEN 'restricted'
            WHEN abs(LOC_X) <= 80 AND LOC_Y <= 142.5 THEN 'paint'
            ELSE 'mid_range' END AS region
FROM shots
"""

PLAYER_ZONE_VS_LEAGUE_SQL = _with(_known_cte(), SHOTS_CTE) + """,
pz AS (SELECT pid AS player_id, z_basic AS zone, count(*) AS attempts,
              count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made FROM zoned GROUP BY pid, z_basic),
lg AS (SELECT zone, CAST(sum(made) AS DOUBLE) / sum(attempts) AS league_pct FROM pz GROUP BY zone)
SELECT player_id, zone, attempts, made, CAST(made AS DOUBLE) / attempts AS player_pct, league_pct,
       CAST(made AS DOUBLE) / attempts - league_pct AS diff
FROM pz LEFT JOIN lg USING (zone)
WHERE attempts >= 1 AND player_id IN (SELECT player_id FROM known)
"""

SHOT_DISTANCE_PROFILE_SQL = _with(_known_cte(), SHOTS_CTE) + """
SELECT pid AS player_id, CAST(least(SHOT_DISTANCE, 40) AS INTEGER) AS distance, count(*) AS attempts,
       count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS made,
       """ + _pct_sql("count(*) FILTER (WHERE SHOT_MADE_FLAG = 1)", "count(*)") + """ AS fg_pct
FROM zoned WHERE pid IN (SELECT player_id FROM known)
GROUP BY ALL
"""

LOAD_SHOT_EVENTS_SQL = _with(_known_cte()) + """
SELECT GAME_ID AS game_id, CAST(GAME_EVENT_ID AS VARCHAR) AS event_id, CAST(PLAYER_ID AS VARCHAR) AS player_id,
       CAST(PERIOD AS SMALLINT) AS current_period, MINUTES_REMAINING AS minutes_remaining,
       SECONDS_REMAINING AS seconds_remaining, LOC_X AS loc_x, LOC_Y AS loc_y,
       CAST(SHOT_ATTEMPTED_FLAG AS SMALLINT) AS shot_attempted, CAST(SHOT_MADE_FLAG AS SMALLINT) AS shot_made
FROM shot_chart
WHERE CAST(PLAYER_ID AS VARCHAR) IN (SELECT player_id FROM known)
QUALIFY row_number() OVER (PARTITION BY GAME_ID, GAME_EVENT_ID, PLAYER_ID ORDER BY fetched_at DESC) = 1
"""

LOAD_SHOT_LOCATIONS_SQL = """
SELECT LOC_X AS loc_x, LOC_Y AS loc_y, t.SHOT_DISTANCE AS shot_distance, t.SHOT_TYPE AS shot_type,
       t.SHOT_ZONE_RANGE AS shot_zone_range, t.SHOT_ZONE_AREA AS shot_zone_area,
       t.SHOT_ZONE_BASIC AS shot_zone_basic
FROM (SELECT LOC_X, LOC_Y,
             min(struct_pack(SHOT_DISTANCE, SHOT_TYPE, SHOT_ZONE_RANGE, SHOT_ZONE_AREA, SHOT_ZONE_BASIC)) AS t
      FROM shot_chart GROUP BY LOC_X, LOC_Y)
"""

LOCATION_ZONE_CONFLICTS_SQL = """
SELECT LOC_X AS loc_x, LOC_Y AS loc_y,
       count(DISTINCT (SHOT_DISTANCE, SHOT_TYPE, SHOT_ZONE_RANGE, SHOT_ZONE_AREA, SHOT_ZONE_BASIC)) AS variants,
       count(*) AS shots
FROM shot_chart GROUP BY LOC_X, LOC_Y
HAVING count(DISTINCT (SHOT_DISTANCE, SHOT_TYPE, SHOT_ZONE_RANGE, SHOT_ZONE_AREA, SHOT_ZONE_BASIC)) > 1
"""

MAKE_STREAKS_SQL = _with(SHOTS_CTE) + """,
r AS (SELECT GAME_ID AS game_id, CAST(PLAYER_ID AS VARCHAR) AS player_id, SHOT_MADE_FLAG = 1 AS made,
             row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY GAME_EVENT_ID)
           - row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID, SHOT_MADE_FLAG = 1 ORDER BY GAME_EVENT_ID) AS run
      FROM shots),
n AS (SELECT game_id, player_id, made, run, count(*) AS n FROM r GROUP BY ALL)
SELECT game_id, player_id, CAST(sum(n) AS BIGINT) AS attempts,
       CAST(COALESCE(max(n) FILTER (WHERE made), 0) AS INTEGER) AS longest_make_streak,
       CAST(COALESCE(max(n) FILTER (WHERE NOT made), 0) AS INTEGER) AS longest_miss_streak
FROM n GROUP BY game_id, player_id
"""

PLAYER_SHOT_SHARE_SQL = _with(SHOTS_CTE) + """
SELECT game_id, team_id, player_id, fga, CAST(sum(fga) OVER (PARTITION BY game_id, team_id) AS BIGINT) AS team_fga,
       CAST(fga AS DOUBLE) / sum(fga) OVER (PARTITION BY game_id, team_id) AS share
FROM (SELECT GAME_ID AS game_id, CAST(TEAM_ID AS VARCHAR) AS team_id, CAST(PLAYER_ID AS VARCHAR) AS player_id,
             count(*) AS fga FROM shots GROUP BY ALL)
"""

SHOT_DISTANCE_PERCENTILES_SQL = _with(SHOTS_CTE) + """
SELECT SHOT_ZONE_BASIC AS zone, count(*) AS shots,
       CAST(quantile_disc(SHOT_DISTANCE, 0.1) AS INTEGER) AS p10,
       CAST(quantile_disc(SHOT_DISTANCE, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(SHOT_DISTANCE, 0.9) AS INTEGER) AS p90
FROM shots GROUP BY SHOT_ZONE_BASIC
"""

APPROX_DISTINCT_SHOOTERS_SQL = """
SELECT CAST(TEAM_ID AS VARCHAR) AS team_id, count(DISTINCT PLAYER_ID) AS shooters FROM shot_chart GROUP BY TEAM_ID
UNION ALL
SELECT 'ALL', count(DISTINCT PLAYER_ID) FROM shot_chart
"""

def reconcile_shots_boxscores_sql(final_box_cte: str) -> str:
    return _with(SHOTS_CTE, final_box_cte) + """,
sc AS (SELECT GAME_ID AS game_id, CAST(PLAYER_ID AS VARCHAR) AS player_id, count(*) AS shot_fga,
              count(*) FILTER (WHERE SHOT_MADE_FLAG = 1) AS shot_fgm FROM shots GROUP BY ALL),
bx AS (SELECT game_id, CAST(p.personId AS VARCHAR) AS player_id,
              CAST(p.statistics.fieldGoalsAttempted AS INTEGER) AS box_fga,
              CAST(p.statistics.fieldGoalsMade AS INTEGER) AS box_fgm FROM lines),
j AS (SELECT COALESCE(sc.game_id, bx.game_id) AS game_id, COALESCE(sc.player_id, bx.player_id) AS player_id,
             COALESCE(shot_fga, 0) AS shot_fga, COALESCE(shot_fgm, 0) AS shot_fgm, box_fga, box_fgm
      FROM sc FULL OUTER JOIN bx ON sc.game_id = bx.game_id AND sc.player_id = bx.player_id)
SELECT * FROM j
WHERE (shot_fga <> 0 OR shot_fgm <> 0 OR box_fga IS NOT NULL OR box_fgm IS NOT NULL)
  AND (shot_fga IS DISTINCT FROM box_fga OR shot_fgm IS DISTINCT FROM box_fgm)
"""


def _final_box_cte() -> str:
    from courtlake.plans.boxscores import FINAL_BOX_CTE
    return FINAL_BOX_CTE


RECONCILE_SHOTS_BOXSCORES_SQL = reconcile_shots_boxscores_sql(_final_box_cte())
