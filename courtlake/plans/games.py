"""Games and team game lines from the team game log.

A game's *final* line for a team is its newest row with a result (WL); live rows lack it.
A *league* row belongs to one of the listed teams (by abbreviation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, home_marker, pct, ratio, rebounds, team_points
from courtlake.operators.relational import keep_known, latest_per_key
from courtlake.plans.dimensions import league_abbreviations

SEASON_START = dt.date(2024, 10, 22)
SEASON_END = dt.date(2025, 6, 22)


def final_game_rows(game_log: DataFrame) -> DataFrame:
    """Per (GAME_ID, TEAM_ID) the newest row that carries a result."""
    done = game_log.filter(F.col("WL").isNotNull())
    return latest_per_key(done, ["GAME_ID", "TEAM_ID"], [F.col("fetched_at").desc()])


def league_final_rows(game_log: DataFrame, team_records: DataFrame) -> DataFrame:
    """Final rows of league teams, with game_date parsed."""
    rows = keep_known(final_game_rows(game_log), league_abbreviations(team_records),
                      "TEAM_ABBREVIATION")
    return rows.withColumn("game_date", F.to_date("GAME_DATE"))


def in_dates(df: DataFrame, start=SEASON_START, end=SEASON_END, col: str = "game_date") -> DataFrame:
    """Rows dated from start to end, both inclusive."""
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def season_game_ids(game_log: DataFrame, team_records: DataFrame,
                    start=SEASON_START, end=SEASON_END) -> DataFrame:
    """GAME_ID (as game_id) of league games dated in the season window."""
    rows = in_dates(league_final_rows(game_log, team_records), start, end)
    return rows.select(F.col("GAME_ID").alias("game_id")).distinct()


def game_dates(game_log: DataFrame, team_records: DataFrame) -> DataFrame:
    """game_id -> game_date from final league rows (one date per game)."""
    return (league_final_rows(game_log, team_records)
            .groupBy(F.col("GAME_ID").alias("game_id")).agg(F.min("game_date").alias("game_date")))


def game_sides(rows: DataFrame) -> DataFrame:
    """Per GAME_ID the home team ('vs.' row) and visiting team ('@' row), text ids.

    ``rows`` are final game rows; a side with no marked row is null.
    """
    home = home_marker("MATCHUP")
    return rows.groupBy("GAME_ID").agg(
        F.max(F.when(home, as_id("TEAM_ID"))).alias("home_team_id"),
        F.max(F.when(~home, as_id("TEAM_ID"))).alias("visiting_team_id"),
        F.min("game_date").alias("game_date"),
    )


# Shared SQL: final league rows with game_date, and the season's game ids.
FINAL_ROWS_CTE = """
final_rows AS (
  SELECT *, CAST(GAME_DATE AS DATE) AS g_date FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY fetched_at DESC) AS rn
    FROM game_log WHERE WL IS NOT NULL)
  WHERE rn = 1 AND TEAM_ABBREVIATION IN (SELECT abbreviation FROM team_records)),
season_games AS (
  SELECT DISTINCT GAME_ID AS game_id FROM final_rows
  WHERE g_date BETWEEN DATE '2024-10-22' AND DATE '2025-06-22')
"""


def _paired_games(rows: DataFrame) -> DataFrame:
    """Games with exactly one home ('vs.') row and one visitor ('@') row, as one wide row."""
    home = F.col("MATCHUP").contains("vs.")
    away = F.col("MATCHUP").contains("@")
    return (rows.groupBy("GAME_ID").agg(
                F.sum(F.when(home, 1).otherwise(0)).alias("_h"),
                F.sum(F.when(away, 1).otherwise(0)).alias("_a"),
                F.max_by(F.struct("*"), F.when(home, 1).otherwise(0)).alias("h"),
                F.max_by(F.struct("*"), F.when(away, 1).otherwise(0)).alias("v"))
            .filter((F.col("_h") == 1) & (F.col("_a") == 1))
            .drop("_h", "_a"))


def game_results(rows: DataFrame) -> DataFrame:
    """One row per completed two-sided game: sides, points, winner, margin and overtimes."""
    g = _paired_games(rows)
    hp, vp = F.col("h.PTS").cast("int"), F.col("v.PTS").cast("int")
    return g.select(
        F.col("GAME_ID").alias("game_id"),
        F.col("h.game_date").alias("game_date"),
        as_id("h.TEAM_ID").alias("home_team_id"),
        as_id("v.TEAM_ID").alias("visiting_team_id"),
        hp.alias("home_pts"), vp.alias("visitor_pts"), (hp - vp).alias("margin"),
        F.when(hp > vp, as_id("h.TEAM_ID")).when(vp > hp, as_id("v.TEAM_ID")).alias("winner_team_id"),
        F.expr("(h.MIN - 240) div 25").cast("int").alias("overtimes"),
    )


def team_standings(rows: DataFrame, season_id: str = "22024") -> DataFrame:
    """Per-team record, home and road splits, points and mean plus-minus for one season type."""
    r = rows.filter(F.col("SEASON_ID") == season_id)
    home = F.col("MATCHUP").contains("vs.")
    road = F.col("MATCHUP").contains("@")
    win, loss = F.col("WL") == "W", F.col("WL") == "L"

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = r.groupBy(as_id("TEAM_ID").alias("team_id")).agg(
        F.count(F.lit(1)).alias("games"), n(win).alias("wins"), n(loss).alias("losses"),
        n(home & win).alias("home_wins"), n(home & loss).alias("home_losses"),
        n(road & win).alias("road_wins"), n(road & loss).alias("road_losses"),
        F.sum("PTS").cast("bigint").alias("points_for"),
        F.avg("PLUS_MINUS").cast("double").alias("avg_plus_minus"))
    return agg.select("team_id", "games", "wins", "losses",
                      (F.col("wins") / F.col("games")).cast("double").alias("win_pct"),
                      "home_wins", "home_losses", "road_wins", "road_losses", "points_for",
                      "avg_plus_minus")


def team_stats_computed(rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Per team game: percentages, rebounds and points recomputed from counts."""
    return rows.select(
        F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id"),
        pct("FGM", "FGA").alias("fg_pct"), pct("FG3M", "FG3A").alias("fg3_pct"),
        pct("FTM", "FTA").alias("ft_pct"), rebounds("OREB", "DREB").alias("reb"),
        team_points("FGM", "FG3M", "FTM", legacy).alias("pts"))


def team_efficiency(rows: DataFrame) -> DataFrame:
    """Possessions, offensive and defensive rating and pace per team game."""
    g = _paired_games(rows)

    def poss(side):
        return (F.col(f"{side}.FGA") - F.col(f"{side}.OREB") + F.col(f"{side}.TOV")
                + F.lit(0.44) * F.col(f"{side}.FTA")).cast("double")

    def line(me, other):
        return F.struct(
            as_id(f"{me}.TEAM_ID").alias("team_id"), poss(me).alias("poss"),
            poss(other).alias("opp_poss"), F.col(f"{me}.PTS").alias("pts"),
            F.col(f"{other}.PTS").alias("opp_pts"), F.col(f"{me}.MIN").alias("min"))

    both = g.select(F.col("GAME_ID").alias("game_id"),
                    F.explode(F.array(line("h", "v"), line("v", "h"))).alias("t"))
    return both.select(
        "game_id", "t.team_id", "t.poss", "t.opp_poss",
        (ratio(F.col("t.pts"), "t.poss") * 100).alias("off_rating"),
        (ratio(F.col("t.opp_pts"), "t.opp_poss") * 100).alias("def_rating"),
        (ratio((F.col("t.poss") + F.col("t.opp_poss")) * 48, F.col("t.min") * 2 / 5)).alias("pace"))


def back_to_back_splits(rows: DataFrame) -> DataFrame:
    """Record on the second night of back-to-backs versus with rest, per team."""
    played = rows.select("TEAM_ID", "game_date").distinct()
    prior = played.select("TEAM_ID", F.date_add("game_date", 1).alias("game_date"),
                          F.lit(True).alias("_b2b"))
    tagged = rows.join(prior, ["TEAM_ID", "game_date"], "left")
    rest = F.when(F.col("_b2b"), F.lit("b2b")).otherwise(F.lit("rested"))
    agg = tagged.groupBy(as_id("TEAM_ID").alias("team_id"), rest.alias("rest")).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("WL") == "W", 1).otherwise(0)).cast("bigint").alias("wins"),
        F.avg("PTS").cast("double").alias("avg_pts"))
    return agg.select("team_id", "rest", "games", "wins",
                      (F.col("wins") / F.col("games")).cast("double").alias("win_pct"), "avg_pts")


# Column types of the per-team game lines as loaded.
TEAM_LINE_COLUMNS = (
    ("WL", "wl", "string"), ("MIN", "min", "int"), ("PTS", "pts", "smallint"),
    ("FGM", "fgm", "smallint"), ("FGA", "fga", "smallint"), ("FG_PCT", "fg_pct", "float"),
    ("FG3M", "fg3m", "smallint"), ("FG3A", "fg3a", "smallint"), ("FG3_PCT", "fg3_pct", "float"),
    ("FTM", "ftm", "smallint"), ("FTA", "fta", "smallint"), ("FT_PCT", "ft_pct", "float"),
    ("OREB", "oreb", "smallint"), ("DREB", "dreb", "smallint"), ("REB", "reb", "smallint"),
    ("AST", "ast", "smallint"), ("STL", "stl", "smallint"), ("BLK", "blk", "smallint"),
    ("PF", "pf", "smallint"), ("PLUS_MINUS", "plus_minus", "smallint"),
)


def season_games(rows: DataFrame, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Per-team game lines in the date window with the game's home and visiting team."""
    kept = in_dates(rows, start, end)
    sides = game_sides(kept).drop("game_date")
    return kept.join(sides, "GAME_ID").select(
        F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id"), "game_date",
        "home_team_id", "visiting_team_id",
        *[F.col(src).cast(typ).alias(dst) for src, dst, typ in TEAM_LINE_COLUMNS])


def games_with_sides(rows: DataFrame) -> DataFrame:
    """One row per game id of final rows: game_id, game_date, home_team_id, visiting_team_id."""
    return game_sides(rows).select(F.col("GAME_ID").alias("game_id"), "game_date",
                                   "home_team_id", "visiting_team_id")


def reconcile_team_points(rows: DataFrame, side_points: DataFrame) -> DataFrame:
    """Game-log points against points recomputed from counts and the boxscore side's sum."""
    sp = side_points.select(F.col("game_id").alias("_sp_game"),
                            F.col("side_team_id").alias("_sp_team"), "box_pts")
    j = rows.join(sp, (F.col("GAME_ID") == F.col("_sp_game"))
                  & (F.col("TEAM_ID") == F.col("_sp_team")), "left")
    log_pts = F.col("PTS").cast("int")
    counted = team_points("FGM", "FG3M", "FTM")
    return j.select(
        F.col("GAME_ID").alias("game_id"), as_id("TEAM_ID").alias("team_id"),
        log_pts.alias("log_pts"), counted.alias("counted_pts"), F.col("box_pts"),
        F.coalesce((log_pts == counted) & (log_pts == F.col("box_pts")), F.lit(False)).alias("ok"))


def null_violations(game_log: DataFrame, player_index: DataFrame, derived_games: DataFrame) -> DataFrame:
    """Nulls per declared NOT NULL or key column, zero counts included."""
    def counts(df, table, cols):
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c.lower()) for c in cols])
        return agg.unpivot([], [c.lower() for c in cols], "column_name", "null_rows") \
                  .select(F.lit(table).alias("table_name"), "column_name",
                          F.col("null_rows").cast("bigint"))
    return (counts(game_log, "game_log", ["GAME_ID", "TEAM_ID", "GAME_DATE", "WL"])
            .unionByName(counts(player_index, "player_index", ["PERSON_ID", "TEAM_ID"]))
            .unionByName(counts(derived_games, "games", ["home_team_id", "visiting_team_id"])))


# ---------------------------------------------------------------------------------------
# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

_PAIRED_CTE = "WITH " + FINAL_ROWS_CTE.strip() + """,
paired AS (
  SELECT GAME_ID FROM final_rows GROUP BY GAME_ID
  HAVING sum(CASE WHEN MATCHUP LIKE '%vs.%' THEN 1 ELSE 0 END) = 1
     AND sum(CASE WHEN MATCHUP LIKE '%@%' THEN 1 ELSE 0 END) = 1),
h AS (SELECT * FROM final_rows WHERE MATCHUP LIKE '%vs.%' AND GAME_ID IN (SELECT GAME_ID FROM paired)),
v AS (SELECT * FROM final_rows WHERE MATCHUP LIKE '%@%' AND GAME_ID IN (SELECT GAME_ID FROM paired))
"""

GAME_RESULTS_SQL = _PAIRED_CTE + """
SELECT h.GAME_ID AS game_id, h.g_date AS game_date, CAST(h.TEAM_ID AS VARCHAR) AS home_team_id,
       CAST(v.TEAM_ID AS VARCHAR) AS visiting_team_id, h.PTS AS home_pts, v.PTS AS visitor_pts,
       h.PTS - v.PTS AS margin,
       CASE WHEN h.PTS > v.PTS THEN CAST(h.TEAM_ID AS VARCHAR)
            WHEN v.PTS > h.PTS THEN CAST(v.TEAM_ID AS VARCHAR) END AS winner_team_id,
       CAST((h.MIN - 240) // 25 AS INTEGER) AS overtimes
FROM h JOIN v USING (GAME_ID)
"""

TEAM_STANDINGS_SQL = "WITH " + FINAL_ROWS_CTE.strip() + """
SELECT team_id, games, wins, losses, CAST(wins AS DOUBLE) / games AS win_pct, home_wins, home_losses,
       road_wins, road_losses, points_for, avg_plus_minus
FROM (
  SELECT CAST(TEAM_ID AS VARCHAR) AS team_id, count(*) AS games,
         count(*) FILTER (WHERE WL = 'W') AS wins, count(*) FILTER (WHERE WL = 'L') AS losses,
         count(*) FILTER (WHERE MATCHUP LIKE '%vs.%' AND WL = 'W') AS home_wins,
         count(*) FILTER (WHERE MATCHUP LIKE '%vs.%' AND WL = 'L') AS home_losses,
         count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND WL = 'W') AS road_wins,
         count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND WL = 'L') AS road_losses,
         CAST(sum(PTS) AS BIGINT) AS points_for, avg(PLUS_MINUS) AS avg_plus_minus
  FROM final_rows WHERE SEASON_ID = '22024' GROUP BY TEAM_ID)
"""


def _pct_sql(m: str, a: str) -> str:
    return (f"CASE WHEN {a} <> 0 THEN (200 * CAST({m} AS BIGINT) + {a}) // (2 * CAST({a} AS BIGINT))"
            " / 100.0 END")


TEAM_STATS_COMPUTED_SQL = "WITH " + FINAL_ROWS_CTE.strip() + """
SELECT GAME_ID AS game_id, CAST(TEAM_ID AS VARCHAR) AS team_id,
       """ + _pct_sql("FGM", "FGA") + """ AS fg_pct, """ + _pct_sql("FG3M", "FG3A") + """ AS fg3_pct,
       """ + _pct_sql("FTM", "FTA") + """ AS ft_pct, CAST(OREB + DREB AS INTEGER) AS reb,
       CAST(3 * FG3M + 2 * (FGM - FG3M) + FTM AS INTEGER) AS pts
FROM final_rows
"""

TEAM_EFFICIENCY_SQL = _PAIRED_CTE + """,
t AS (
  SELECT h.GAME_ID AS game_id, CAST(h.TEAM_ID AS VARCHAR) AS team_id,
         h.FGA - h.OREB + h.TOV + 0.44 * h.FTA AS poss, v.FGA - v.OREB + v.TOV + 0.44 * v.FTA AS opp_poss,
         h.PTS AS pts, v.PTS AS opp_pts, h.MIN AS mins FROM h JOIN v USING (GAME_ID)
  UNION ALL
  SELECT v.GAME_ID, CAST(v.TEAM_ID AS VARCHAR), v.FGA - v.OREB + v.TOV + 0.44 * v.FTA,
         h.FGA - h.OREB + h.TOV + 0.44 * h.FTA, v.PTS, h.PTS, v.MIN FROM h JOIN v USING (GAME_ID))
SELECT game_id, team_id, CAST(poss AS DOUBLE) AS poss, CAST(opp_poss AS DOUBLE) AS opp_poss,
       CASE WHEN poss <> 0 THEN 100.0 * pts / poss END AS off_rating,
       CASE WHEN opp_poss <> 0 THEN 100.0 * opp_pts / opp_poss END AS def_rating,
       CASE WHEN 2.0 * mins / 5 <> 0 THEN 48 * (poss + opp_poss) / (2.0 * mins / 5) END AS pace
FROM t
"""

BACK_TO_BACK_SPLITS_SQL = "WITH " + FINAL_ROWS_CTE.strip() + """,
tagged AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM final_rows p WHERE p.TEAM_ID = r.TEAM_ID
                                 AND p.g_date = r.g_date - INTERVAL 1 DAY) THEN 'b2b' ELSE 'rested' END AS rest
  FROM final_rows r)
SELECT CAST(TEAM_ID AS VARCHAR) AS team_id, rest, count(*) AS games,
       count(*) FILTER (WHERE WL = 'W') AS wins,
       CAST(count(*) FILTER (WHERE WL = 'W') AS DOUBLE) / count(*) AS win_pct, avg(PTS) AS avg_pts
FROM tagged GROUP BY TEAM_ID, rest
"""

_KEPT_SIDES_CTE = "WITH " + FINAL_ROWS_CTE.strip() + """,
kept AS (SELECT * FROM final_rows WHERE g_date BETWEEN DATE '2024-10-22' AND DATE '2025-06-22'),
sides AS (
  SELECT GAME_ID,
         max(CASE WHEN MATCHUP LIKE '%vs.%' THEN CAST(TEAM_ID AS VARCHAR) END) AS home_team_id,
         max(CASE WHEN MATCHUP NOT LIKE '%vs.%' AND MATCHUP LIKE '%@%' THEN CAST(TEAM_ID AS VARCHAR) END)
           AS visiting_team_id
  FROM kept GROUP BY GAME_ID)
"""

LOAD_SEASON_GAMES_SQL = _KEPT_SIDES_CTE + """
SELECT k.GAME_ID AS game_id, CAST(k.TEAM_ID AS VARCHAR) AS team_id, k.g_date AS game_date,
       s.home_team_id, s.visiting_team_id, k.WL AS wl, CAST(k.MIN AS INTEGER) AS min,
       CAST(k.PTS AS SMALLINT) AS pts, CAST(k.FGM AS SMALLINT) AS fgm, CAST(k.FGA AS SMALLINT) AS fga,
       CAST(k.FG_PCT AS FLOAT) AS fg_pct, CAST(k.FG3M AS SMALLINT) AS fg3m, CAST(k.FG3A AS SMALLINT) AS fg3a,
       CAST(k.FG3_PCT AS FLOAT) AS fg3_pct, CAST(k.FTM AS SMALLINT) AS ftm, CAST(k.FTA AS SMALLINT) AS fta,
       CAST(k.FT_PCT AS FLOAT) AS ft_pct, CAST(k.OREB AS SMALLINT) AS oreb, CAST(k.DREB AS SMALLINT) AS dreb,
       CAST(k.REB AS SMALLINT) AS reb, CAST(k.AST AS SMALLINT) AS ast, CAST(k.STL AS SMALLINT) AS stl,
       CAST(k.BLK AS SMALLINT) AS blk, CAST(k.PF AS SMALLINT) AS pf,
       CAST(k.PLUS_MINUS AS SMALLINT) AS plus_minus
FROM kept k JOIN sides s USING (GAME_ID)
"""

MIGRATE_STAR_TEAM_STATS_SQL = _KEPT_SIDES_CTE + """
SELECT GAME_ID AS game_id, CAST(TEAM_ID AS VARCHAR) AS team_id, WL AS wl, CAST(MIN AS INTEGER) AS min,
       CAST(FGM AS SMALLINT) AS fgm, CAST(FGA AS SMALLINT) AS fga, CAST(FG3M AS SMALLINT) AS fg3m,
       CAST(FG3A AS SMALLINT) AS fg3a, CAST(FTM AS SMALLINT) AS ftm, CAST(FTA AS SMALLINT) AS fta,
       CAST(OREB AS SMALLINT) AS oreb, CAST(DREB AS SMALLINT) AS dreb, CAST(AST AS SMALLINT) AS ast,
       CAST(STL AS SMALLINT) AS stl, CAST(BLK AS SMALLINT) AS blk, CAST(PF AS SMALLINT) AS pf,
       CAST(PLUS_MINUS AS SMALLINT) AS plus_minus,
       """ + _pct_sql("FGM", "FGA") + """ AS fg_pct, """ + _pct_sql("FG3M", "FG3A") + """ AS fg3_pct,
       """ + _pct_sql("FTM", "FTA") + """ AS ft_pct, CAST(OREB + DREB AS INTEGER) AS reb,
       CAST(3 * FG3M + 2 * (FGM - FG3M) + FTM AS INTEGER) AS pts
FROM kept
"""

NULL_VIOLATION_REPORT_SQL = "WITH " + FINAL_ROWS_CTE.strip() + """,
g AS (
  SELECT GAME_ID,
         max(CASE WHEN MATCHUP LIKE '%vs.%' THEN CAST(TEAM_ID AS VARCHAR) END) AS home_team_id,
         max(CASE WHEN MATCHUP NOT LIKE '%vs.%' AND MATCHUP LIKE '%@%' THEN CAST(TEAM_ID AS VARCHAR) END)
           AS visiting_team_id
  FROM final_rows GROUP BY GAME_ID)
SELECT 'game_log' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE GAME_ID IS NULL) AS null_rows FROM game_log
UNION ALL SELECT 'game_log', 'team_id', count(*) FILTER (WHERE TEAM_ID IS NULL) FROM game_log
UNION ALL SELECT 'game_log', 'game_date', count(*) FILTER (WHERE GAME_DATE IS NULL) FROM game_log
UNION ALL SELECT 'game_log', 'wl', count(*) FILTER (WHERE WL IS NULL) FROM game_log
UNION ALL SELECT 'player_index', 'person_id', count(*) FILTER (WHERE PERSON_ID IS NULL) FROM player_index
UNION ALL SELECT 'player_index', 'team_id', count(*) FILTER (WHERE TEAM_ID IS NULL) FROM player_index
UNION ALL SELECT 'games', 'home_team_id', count(*) FILTER (WHERE home_team_id IS NULL) FROM g
UNION ALL SELECT 'games', 'visiting_team_id', count(*) FILTER (WHERE visiting_team_id IS NULL) FROM g
"""


def team_four_factors(rows: DataFrame) -> DataFrame:
    """The four factors per team game: shooting, turnovers, offensive rebounding, free throws.

    efg_pct = (FGM + 0.5*FG3M) / FGA; tov_rate = TOV / (FGA + 0.44*FTA + TOV);
    orb_rate = OREB / (OREB + opponent DREB); ft_rate = FTM / FGA.  Two-sided games only
    (the rebounding rate needs the opponent's line); a zero denominator gives null.
    """
    g = _paired_games(rows)

    def line(me, other):
        return F.struct(
            as_id(f"{me}.TEAM_ID").alias("team_id"),
            ratio(F.col(f"{me}.FGM") + F.col(f"{me}.FG3M") * 0.5, F.col(f"{me}.FGA")).alias("efg_pct"),
            ratio(F.col(f"{me}.TOV"), F.col(f"{me}.FGA") + F.col(f"{me}.FTA") * 0.44 + F.col(f"{me}.TOV"))
             .alias("tov_rate"),
            ratio(F.col(f"{me}.OREB"), F.col(f"{me}.OREB") + F.col(f"{other}.DREB")).alias("orb_rate"),
            ratio(F.col(f"{me}.FTM"), F.col(f"{me}.FGA")).alias("ft_rate"))

    return g.select(F.col("GAME_ID").alias("game_id"),
                    F.explode(F.array(line("h", "v"), line("v", "h"))).alias("t")).select("game_id", "t.*")


TEAM_FOUR_FACTORS_SQL = _PAIRED_CTE + """,
t AS (
  SELECT h.GAME_ID AS game_id, CAST(h.TEAM_ID AS VARCHAR) AS team_id, h.FGM AS fgm, h.FG3M AS fg3m,
         h.FGA AS fga, h.TOV AS tov, h.FTA AS fta, h.FTM AS ftm, h.OREB AS oreb, v.DREB AS opp_dreb
  FROM h JOIN v USING (GAME_ID)
  UNION ALL
  SELECT v.GAME_ID, CAST(v.TEAM_ID AS VARCHAR), v.FGM, v.FG3M, v.FGA, v.TOV, v.FTA, v.FTM, v.OREB, h.DREB
  FROM h JOIN v USING (GAME_ID))
SELECT game_id, team_id,
       CASE WHEN fga <> 0 THEN (fgm + 0.5 * fg3m) / fga END AS efg_pct,
       CASE WHEN fga + 0.44 * fta + tov <> 0 THEN tov / (fga + 0.44 * fta + tov) END AS tov_rate,
       CASE WHEN oreb + opp_dreb <> 0 THEN CAST(oreb AS DOUBLE) / (oreb + opp_dreb) END AS orb_rate,
       CASE WHEN fga <> 0 THEN CAST(ftm AS DOUBLE) / fga END AS ft_rate
FROM t
"""
