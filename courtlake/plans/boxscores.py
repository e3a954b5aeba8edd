"""Boxscores: final documents, flattened player lines and the analytics built on them.

A game's *final* boxscore is its newest fetch with gameStatus 3.  Finding it touches only two
narrow columns (game_id, fetched_at); the nested documents are then filtered by a join to
those per-game marks, which is broadcast while the number of games is within bounds, so the
documents themselves are never shuffled to pick the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, duration_seconds, flag, pct, player_points, ratio
from courtlake.operators.relational import join_dim, keep_known, top_k
from courtlake.plans import dimensions, games

FINAL_STATUS = 3

# Player statistics mapped by name to warehouse columns (feed field, column, type).
STAT_COLUMNS = (
    ("assists", "assists", "smallint"),
    ("blocks", "blocks", "smallint"),
    ("blocksReceived", "blocks_received", "smallint"),
    ("fieldGoalsMade", "fgm", "smallint"),
    ("fieldGoalsAttempted", "fga", "smallint"),
    ("foulsOffensive", "fouls_offensive", "smallint"),
    ("foulsDrawn", "fouls_drawn", "smallint"),
    ("foulsPersonal", "fouls_personal", "smallint"),
    ("foulsTechnical", "fouls_technical", "smallint"),
    ("freeThrowsMade", "ftm", "smallint"),
    ("freeThrowsAttempted", "fta", "smallint"),
    ("plusMinusPoints", "plus_minus", "smallint"),
    ("pointsFastBreak", "points_fast_break", "smallint"),
    ("pointsInThePaint", "points_in_paint", "smallint"),
    ("pointsSecondChance", "points_second_chance", "smallint"),
    ("points", "pts", "smallint"),
    ("reboundsOffensive", "oreb", "smallint"),
    ("reboundsDefensive", "dreb", "smallint"),
    ("reboundsTotal", "reb", "smallint"),
    ("steals", "stl", "smallint"),
    ("threePointersMade", "fg3m", "smallint"),
    ("threePointersAttempted", "fg3a", "smallint"),
    ("turnovers", "turnovers", "smallint"),
    ("twoPointersMade", "fg2m", "smallint"),
    ("twoPointersAttempted", "fg2a", "smallint"),
    ("fieldGoalsPercentage", "fg_pct", "float"),
    ("freeThrowsPercentage", "ft_pct", "float"),
    ("threePointersPercentage", "fg3_pct", "float"),
    ("twoPointersPercentage", "fg2_pct", "float"),
)
# Columns that only the star layer stores.
STAR_ONLY = ("fg_pct", "ft_pct", "fg3_pct", "fg2_pct", "reb", "pts")


def latest_final_marks(docs: DataFrame) -> DataFrame:
    """(game_id, fetched_at) of each game's newest final fetch."""
    return (docs.filter(F.col("gameStatus") == FINAL_STATUS)
            .groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at")))


def final_boxscores(docs: DataFrame) -> DataFrame:
    """Each game's newest final boxscore document."""
    finals = docs.filter(F.col("gameStatus") == FINAL_STATUS)
    return join_dim(finals, latest_final_marks(docs), ["game_id", "fetched_at"], "left_semi")


def flatten_players(docs: DataFrame) -> DataFrame:
    """One row per listed player: game_id, fetched_at, homeoraway, side_team_id, p (struct).

    Both sides come from one scan; a missing side or roster yields no rows.
    """
    sides = docs.select(
        "game_id", "fetched_at",
        F.explode(F.array(
            F.struct(F.lit("Home").alias("homeoraway"), F.col("homeTeam").alias("team")),
            F.struct(F.lit("Away").alias("homeoraway"), F.col("awayTeam").alias("team")),
        )).alias("s"))
    return sides.select(
        "game_id", "fetched_at", F.col("s.homeoraway").alias("homeoraway"),
        F.col("s.team.teamId").alias("side_team_id"),
        F.explode("s.team.players").alias("p"),
    ).withColumn("player_id", as_id("p.personId"))


def final_player_lines(docs: DataFrame) -> DataFrame:
    """Every listed player of every game's final boxscore (known or not)."""
    return flatten_players(final_boxscores(docs))


def known_final_lines(docs: DataFrame, player_index: DataFrame, team_records: DataFrame,
                      known: DataFrame | None = None) -> DataFrame:
    """Final-boxscore lines of known players, any game (``known`` may be passed in precomputed)."""
    if known is None:
        known = dimensions.known_players(player_index, team_records)
    return keep_known(final_player_lines(docs), known.select("player_id"), "player_id")


def player_game_rows(docs: DataFrame, game_log: DataFrame, player_index: DataFrame,
                     team_records: DataFrame, start=games.SEASON_START,
                     end=games.SEASON_END) -> DataFrame:
    """Known players' final lines for the season's league games."""
    season = games.season_game_ids(game_log, team_records, start, end)
    return keep_known(known_final_lines(docs, player_index, team_records), season, "game_id")


def boxscore_lines(lines: DataFrame) -> DataFrame:
    """Warehouse boxscore columns from flattened lines, statistics mapped by name."""
    return lines.select(
        "game_id", "player_id", "homeoraway",
        flag("p.starter").alias("starter"), flag("p.played").alias("played"),
        F.col("p.statistics.minutes").alias("minutes_played"),
        *[F.col(f"p.statistics.{src}").cast(typ).alias(dst) for src, dst, typ in STAT_COLUMNS],
    )


def injury_lines(lines: DataFrame) -> DataFrame:
    """Availability: every listed player's not-playing reason and description (null when none)."""
    return lines.select(
        "game_id", "player_id",
        F.col("p.notPlayingReason").alias("not_playing_reason"),
        F.col("p.notPlayingDescription").alias("not_playing_description"),
    )


def boxscores_computed(lines: DataFrame) -> DataFrame:
    """Percentages, total rebounds and points recomputed from a player's counts."""
    s = "p.statistics."
    return lines.select(
        "game_id", "player_id",
        pct(s + "fieldGoalsMade", s + "fieldGoalsAttempted").alias("fg_pct"),
        pct(s + "threePointersMade", s + "threePointersAttempted").alias("fg3_pct"),
        pct(s + "freeThrowsMade", s + "freeThrowsAttempted").alias("ft_pct"),
        (F.col(s + "reboundsOffensive") + F.col(s + "reboundsDefensive")).cast("int").alias("reb"),
        player_points(s + "threePointersMade", s + "twoPointersMade", s + "freeThrowsMade").alias("pts"),
    )


def top_scorers(rows: DataFrame, known: DataFrame, k: int = 20) -> DataFrame:
    """Top k players by total points; grouped by id so namesakes stay apart."""
    totals = rows.groupBy("player_id").agg(F.sum("p.statistics.points").cast("bigint").alias("total_points"))
    named = join_dim(totals, known.select("player_id", "full_name"), "player_id")
    ranked = top_k(named, [F.col("total_points").desc(), F.col("player_id").asc()], k)
    return ranked.select("rank", "player_id", "full_name", "total_points")


def top_average_scorers(rows: DataFrame, known: DataFrame, k: int = 20,
                        played_only: bool = True) -> DataFrame:
    """Top k players by points per counted game."""
    if played_only:
        rows = rows.filter(F.col("p.played") == "1")
    per = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        (F.sum("p.statistics.points") / F.count(F.lit(1))).cast("double").alias("avg_points"))
    named = join_dim(per, known.select("player_id", "full_name"), "player_id")
    ranked = top_k(named, [F.col("avg_points").desc(), F.col("player_id").asc()], k)
    return ranked.select("rank", "player_id", "full_name", "games", "avg_points")


def player_fg_percentages(rows: DataFrame) -> DataFrame:
    """Per player per game shooting, plus one season row per player with game_id 'ALL'."""
    s = "p.statistics."
    counts = rows.select(
        "game_id", "player_id",
        *[F.col(s + src).cast("bigint").alias(dst) for src, dst in (
            ("fieldGoalsMade", "fgm"), ("fieldGoalsAttempted", "fga"),
            ("threePointersMade", "fg3m"), ("threePointersAttempted", "fg3a"),
            ("freeThrowsMade", "ftm"), ("freeThrowsAttempted", "fta"))])
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")]
    per_game = counts.groupBy("game_id", "player_id").agg(*sums)
    season = counts.groupBy("player_id").agg(*sums).withColumn("game_id", F.lit("ALL"))
    both = per_game.unionByName(season)
    return both.select(
        "game_id", "player_id", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
        pct("fgm", "fga").alias("fg_pct"), pct("fg3m", "fg3a").alias("fg3_pct"),
        pct("ftm", "fta").alias("ft_pct"))


def game_boxscore(rows: DataFrame, known: DataFrame, sides: DataFrame) -> DataFrame:
    """Readable per-game boxscore lines with name, date and the side's team."""
    s = "p.statistics."
    joined = (join_dim(rows, known.select("player_id", "full_name"), "player_id")
              .join(sides.withColumnRenamed("GAME_ID", "game_id"), "game_id", "left"))
    return joined.select(
        "game_id", "game_date", "player_id", "full_name", "homeoraway",
        F.when(F.col("homeoraway") == "Home", F.col("home_team_id"))
         .when(F.col("homeoraway") == "Away", F.col("visiting_team_id")).alias("team_id"),
        F.col(s + "minutes").alias("minutes"),
        F.col(s + "points").cast("int").alias("pts"),
        F.col(s + "reboundsTotal").cast("int").alias("reb"),
        F.col(s + "assists").cast("int").alias("ast"),
        F.col(s + "steals").cast("int").alias("stl"),
        F.col(s + "blocks").cast("int").alias("blk"),
        F.col(s + "plusMinusPoints").cast("double").alias("plus_minus"),
    )


def player_stat_lines(rows: DataFrame) -> DataFrame:
    """Long format: four statistics per player game, zeros kept."""
    s = "p.statistics."
    wide = rows.select(
        "game_id", "player_id",
        F.col(s + "points").cast("int").alias("points"),
        F.col(s + "assists").cast("int").alias("assists"),
        F.col(s + "reboundsTotal").cast("int").alias("rebounds"),
        F.col(s + "blocks").cast("int").alias("blocks"))
    return wide.unpivot(["game_id", "player_id"], ["points", "assists", "rebounds", "blocks"],
                        "stat", "value")


def season_player_totals(rows: DataFrame) -> DataFrame:
    """Season totals and per-game rates over played games; minutes parsed from the feed text."""
    s = "p.statistics."
    played = rows.filter(F.col("p.played") == "1")
    sums = [("pts", "points"), ("reb", "reboundsTotal"), ("ast", "assists"), ("stl", "steals"),
            ("blk", "blocks"), ("tov", "turnovers"), ("fgm", "fieldGoalsMade"),
            ("fga", "fieldGoalsAttempted"), ("fg3m", "threePointersMade"),
            ("fg3a", "threePointersAttempted"), ("ftm", "freeThrowsMade"),
            ("fta", "freeThrowsAttempted")]
    agg = played.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(duration_seconds(s + "minutes")).cast("bigint").alias("seconds"),
        *[F.sum(s + src).cast("bigint").alias(dst) for dst, src in sums])
    denom = (F.col("fga") + F.lit(0.44) * F.col("fta")) * 2
    return agg.select(
        "player_id", "games", "seconds", *[dst for dst, _ in sums],
        ratio("pts", "games").alias("pts_per_game"),
        F.when(denom != 0, F.col("pts") / denom).alias("ts_pct"))


def player_rolling_scoring(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Points per played game with the mean over the last five played games.

    The window is per player; its group is bounded by the games one player can play.
    """
    played = (rows.filter(F.col("p.played") == "1")
              .select("player_id", "game_id", F.col("p.statistics.points").cast("int").alias("pts"))
              .join(dates, "game_id"))
    order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    return played.select(
        "player_id", "game_id", "game_date", "pts",
        F.row_number().over(order).cast("int").alias("game_number"),
        F.avg("pts").over(order.rowsBetween(-4, 0)).cast("double").alias("rolling_avg_5"))


def absence_summary(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Games missed per player and reason, with the latest such game's description."""
    missed = (rows.filter(F.col("p.played") == "0")
              .join(dates, "game_id", "left")
              .select("player_id", "game_id", "game_date",
                      F.coalesce(F.col("p.notPlayingReason"), F.lit("UNKNOWN")).alias("reason"),
                      F.col("p.notPlayingDescription").alias("description")))
    latest = F.struct(F.col("game_date"), F.col("game_id"))
    return missed.groupBy("player_id", "reason").agg(
        F.count(F.lit(1)).alias("games_missed"),
        F.max_by("description", latest).alias("last_description"))


def _side_rows(docs: DataFrame) -> DataFrame:
    """Final-boxscore lines with the side's team id as text."""
    return final_player_lines(docs).withColumn("team_id", as_id("side_team_id"))


def bench_scoring(docs: DataFrame) -> DataFrame:
    """Starters' and bench points per team per game."""
    lines = _side_rows(docs)
    pts = F.col("p.statistics.points")
    starter = F.col("p.starter") == "1"
    agg = lines.groupBy("game_id", "team_id").agg(
        F.coalesce(F.sum(F.when(starter, pts)), F.lit(0)).cast("bigint").alias("starter_points"),
        F.coalesce(F.sum(F.when(~starter | F.col("p.starter").isNull(), pts)), F.lit(0))
         .cast("bigint").alias("bench_points"))
    total = F.col("starter_points") + F.col("bench_points")
    return agg.withColumn("bench_share", ratio("bench_points", total))


def scoring_sources(docs: DataFrame) -> DataFrame:
    """Points by source per team per game, with the paint share."""
    s = "p.statistics."
    lines = _side_rows(docs)
    agg = lines.groupBy("game_id", "team_id").agg(
        F.sum(s + "points").cast("bigint").alias("pts"),
        F.sum(s + "pointsFastBreak").cast("bigint").alias("fast_break"),
        F.sum(s + "pointsInThePaint").cast("bigint").alias("paint"),
        F.sum(s + "pointsSecondChance").cast("bigint").alias("second_chance"),
        F.sum(s + "freeThrowsMade").cast("bigint").alias("free_throws"),
        (F.sum(s + "threePointersMade") * 3).cast("bigint").alias("threes"))
    return agg.withColumn("paint_share", ratio("paint", "pts"))


def double_doubles(rows: DataFrame) -> DataFrame:
    """Double- and triple-doubles per player, and the best game by categories then points."""
    s = "p.statistics."
    cats = [s + c for c in ("points", "reboundsTotal", "assists", "steals", "blocks")]
    tens = sum((F.when(F.col(c) >= 10, 1).otherwise(0) for c in cats), F.lit(0))
    per = rows.select("player_id", "game_id", tens.alias("tens"),
                      F.col(s + "points").alias("pts"))
    # Most categories, then most points, then the smallest game id: the minimum of this key.
    best = F.struct((-F.col("tens")).alias("a"), (-F.col("pts")).alias("b"), F.col("game_id").alias("c"))
    return per.groupBy("player_id").agg(
        F.sum(F.when(F.col("tens") >= 2, 1).otherwise(0)).cast("bigint").alias("double_doubles"),
        F.sum(F.when(F.col("tens") >= 3, 1).otherwise(0)).cast("bigint").alias("triple_doubles"),
        F.min_by("game_id", best).alias("best_game_id"))


def player_team_spells(docs: DataFrame, dates: DataFrame) -> DataFrame:
    """Runs of consecutive games a player played for one team (gaps-and-islands)."""
    lines = (_side_rows(docs).select("player_id", "team_id", "game_id")
             .join(dates, "game_id"))
    order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    marked = lines.withColumn(
        "_new", F.when(F.lag("team_id").over(order).eqNullSafe(F.col("team_id")), 0).otherwise(1))
    spells = marked.withColumn("_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spells.groupBy("player_id", "_spell").agg(
        F.first("team_id").alias("team_id"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games")).drop("_spell")


# ---------------------------------------------------------------------------------------
# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

FINAL_BOX_CTE = """
final_docs AS (
  SELECT d.* FROM boxscore_docs d
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM boxscore_docs
        WHERE gameStatus = 3 GROUP BY game_id) m USING (game_id, fetched_at)
  WHERE d.gameStatus = 3),
lines AS (
  SELECT game_id, 'Home' AS homeoraway, homeTeam.teamId AS side_team_id, unnest(homeTeam.players) AS p
  FROM final_docs
  UNION ALL
  SELECT game_id, 'Away' AS homeoraway, awayTeam.teamId AS side_team_id, unnest(awayTeam.players) AS p
  FROM final_docs)
"""

PLAYER_GAME_ROWS_CTE = (
    "WITH " + games.FINAL_ROWS_CTE.strip() + ",\n" + dimensions.KNOWN_PLAYERS_CTE.strip() + ",\n"
    + FINAL_BOX_CTE.strip() + """,
rows AS (
  SELECT l.*, CAST(l.p.personId AS VARCHAR) AS player_id FROM lines l
  WHERE l.game_id IN (SELECT game_id FROM season_games)
    AND CAST(l.p.personId AS VARCHAR) IN (SELECT player_id FROM known))
""")

TOP_SCORERS_SQL = PLAYER_GAME_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_points DESC, player_id) AS INTEGER) AS rank,
       player_id, full_name, total_points
FROM (SELECT r.player_id, CAST(sum(r.p.statistics.points) AS BIGINT) AS total_points
      FROM rows r GROUP BY r.player_id) t
JOIN known USING (player_id)
ORDER BY total_points DESC, player_id LIMIT 20
"""

_PCT = "CASE WHEN {a} <> 0 THEN (200 * CAST({m} AS BIGINT) + {a}) // (2 * CAST({a} AS BIGINT)) / 100.0 END"


def pct_sql(m: str, a: str) -> str:
    """SQL twin of functions.stats.pct."""
    return _PCT.format(m=m, a=a)


TOP_AVERAGE_SCORERS_SQL = PLAYER_GAME_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_points DESC, player_id) AS INTEGER) AS rank,
       player_id, full_name, games, avg_points
FROM (SELECT r.player_id, count(*) AS games,
             CAST(sum(r.p.statistics.points) AS DOUBLE) / count(*) AS avg_points
      FROM rows r WHERE r.p.played = '1' GROUP BY r.player_id) t
JOIN known USING (player_id)
ORDER BY avg_points DESC, player_id LIMIT 20
"""

PLAYER_FG_PERCENTAGES_SQL = PLAYER_GAME_ROWS_CTE + """,
c AS (
  SELECT game_id, player_id, p.statistics.fieldGoalsMade AS fgm, p.statistics.fieldGoalsAttempted AS fga,
         p.statistics.threePointersMade AS fg3m, p.statistics.threePointersAttempted AS fg3a,
         p.statistics.freeThrowsMade AS ftm, p.statistics.freeThrowsAttempted AS fta FROM rows),
s AS (
  SELECT game_id, player_id, CAST(sum(fgm) AS BIGINT) AS fgm, CAST(sum(fga) AS BIGINT) AS fga,
         CAST(sum(fg3m) AS BIGINT) AS fg3m, CAST(sum(fg3a) AS BIGINT) AS fg3a,
         CAST(sum(ftm) AS BIGINT) AS ftm, CAST(sum(fta) AS BIGINT) AS fta
  FROM c GROUP BY game_id, player_id
  UNION ALL
  SELECT 'ALL', player_id, CAST(sum(fgm) AS BIGINT), CAST(sum(fga) AS BIGINT),
         CAST(sum(fg3m) AS BIGINT), CAST(sum(fg3a) AS BIGINT),
         CAST(sum(ftm) AS BIGINT), CAST(sum(fta) AS BIGINT)
  FROM c GROUP BY player_id)
SELECT game_id, player_id, fgm, fga, fg3m, fg3a, ftm, fta,
       """ + pct_sql("fgm", "fga") + """ AS fg_pct,
       """ + pct_sql("fg3m", "fg3a") + """ AS fg3_pct,
       """ + pct_sql("ftm", "fta") + """ AS ft_pct
FROM s
"""

_SIDES_CTE = """,
sides AS (
  SELECT GAME_ID AS game_id, min(g_date) AS game_date,
         max(CASE WHEN MATCHUP LIKE '%vs.%' THEN CAST(TEAM_ID AS VARCHAR) END) AS home_team_id,
         max(CASE WHEN MATCHUP NOT LIKE '%vs.%' AND MATCHUP LIKE '%@%' THEN CAST(TEAM_ID AS VARCHAR) END)
           AS visiting_team_id
  FROM final_rows GROUP BY GAME_ID)
"""

GAME_BOXSCORE_SQL = PLAYER_GAME_ROWS_CTE + _SIDES_CTE + """
SELECT r.game_id, s.game_date, r.player_id, k.full_name, r.homeoraway,
       CASE WHEN r.homeoraway = 'Home' THEN s.home_team_id ELSE s.visiting_team_id END AS team_id,
       r.p.statistics.minutes AS minutes, CAST(r.p.statistics.points AS INTEGER) AS pts,
       CAST(r.p.statistics.reboundsTotal AS INTEGER) AS reb, CAST(r.p.statistics.assists AS INTEGER) AS ast,
       CAST(r.p.statistics.steals AS INTEGER) AS stl, CAST(r.p.statistics.blocks AS INTEGER) AS blk,
       CAST(r.p.statistics.plusMinusPoints AS DOUBLE) AS plus_minus
FROM rows r JOIN known k USING (player_id) LEFT JOIN sides s ON s.game_id = r.game_id
"""

PLAYER_STAT_LINES_SQL = PLAYER_GAME_ROWS_CTE + """
SELECT game_id, player_id, 'points' AS stat, CAST(p.statistics.points AS INTEGER) AS value FROM rows
UNION ALL SELECT game_id, player_id, 'assists', CAST(p.statistics.assists AS INTEGER) FROM rows
UNION ALL SELECT game_id, player_id, 'rebounds', CAST(p.statistics.reboundsTotal AS INTEGER) FROM rows
UNION ALL SELECT game_id, player_id, 'blocks', CAST(p.statistics.blocks AS INTEGER) FROM rows
"""

_SECONDS_SQL = ("COALESCE(CAST(NULLIF(regexp_extract(p.statistics.minutes, '^PT(\\d+)M(\\d+)(\\.\\d+)?S$', 1), '') AS BIGINT) * 60"
                " + CAST(NULLIF(regexp_extract(p.statistics.minutes, '^PT(\\d+)M(\\d+)(\\.\\d+)?S$', 2), '') AS BIGINT), 0)")

SEASON_PLAYER_TOTALS_SQL = PLAYER_GAME_ROWS_CTE + """
SELECT player_id, games, seconds, pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta,
       CAST(pts AS DOUBLE) / games AS pts_per_game,
       CASE WHEN 2 * (fga + 0.44 * fta) <> 0 THEN pts / (2 * (fga + 0.44 * fta)) END AS ts_pct
FROM (
  SELECT player_id, count(*) AS games, CAST(sum(""" + _SECONDS_SQL + """) AS BIGINT) AS seconds,
         CAST(sum(p.statistics.points) AS BIGINT) AS pts, CAST(sum(p.statistics.reboundsTotal) AS BIGINT) AS reb,
         CAST(sum(p.statistics.assists) AS BIGINT) AS ast, CAST(sum(p.statistics.steals) AS BIGINT) AS stl,
         CAST(sum(p.statistics.blocks) AS BIGINT) AS blk, CAST(sum(p.statistics.turnovers) AS BIGINT) AS tov,
         CAST(sum(p.statistics.fieldGoalsMade) AS BIGINT) AS fgm,
         CAST(sum(p.statistics.fieldGoalsAttempted) AS BIGINT) AS fga,
         CAST(sum(p.statistics.threePointersMade) AS BIGINT) AS fg3m,
         CAST(sum(p.statistics.threePointersAttempted) AS BIGINT) AS fg3a,
         CAST(sum(p.statistics.freeThrowsMade) AS BIGINT) AS ftm,
         CAST(sum(p.statistics.freeThrowsAttempted) AS BIGINT) AS fta
  FROM rows WHERE p.played = '1' GROUP BY player_id)
"""

PLAYER_ROLLING_SCORING_SQL = PLAYER_GAME_ROWS_CTE + _SIDES_CTE + """
SELECT player_id, game_id, game_date, pts,
       CAST(row_number() OVER w AS INTEGER) AS game_number,
       avg(pts) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg_5
FROM (SELECT r.player_id, r.game_id, s.game_date, CAST(r.p.statistics.points AS INTEGER) AS pts
      FROM rows r JOIN sides s ON s.game_id = r.game_id WHERE r.p.played = '1')
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
"""

ABSENCE_SUMMARY_SQL = PLAYER_GAME_ROWS_CTE + _SIDES_CTE + """
SELECT player_id, reason, count(*) AS games_missed,
       arg_max_null(description, (game_date, game_id)) AS last_description
FROM (SELECT r.player_id, r.game_id, s.game_date,
             COALESCE(r.p.notPlayingReason, 'UNKNOWN') AS reason,
             r.p.notPlayingDescription AS description
      FROM rows r LEFT JOIN sides s ON s.game_id = r.game_id WHERE r.p.played = '0')
GROUP BY player_id, reason
"""

DOUBLE_DOUBLES_SQL = PLAYER_GAME_ROWS_CTE + """,
t AS (
  SELECT player_id, game_id, p.statistics.points AS pts,
         (CASE WHEN p.statistics.points >= 10 THEN 1 ELSE 0 END)
       + (CASE WHEN p.statistics.reboundsTotal >= 10 THEN 1 ELSE 0 END)
       + (CASE WHEN p.statistics.assists >= 10 THEN 1 ELSE 0 END)
       + (CASE WHEN p.statistics.steals >= 10 THEN 1 ELSE 0 END)
       + (CASE WHEN p.statistics.blocks >= 10 THEN 1 ELSE 0 END) AS tens
  FROM rows)
SELECT player_id,
       CAST(sum(CASE WHEN tens >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS double_doubles,
       CAST(sum(CASE WHEN tens >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS triple_doubles,
       arg_min(game_id, (-tens, -pts, game_id)) AS best_game_id
FROM t GROUP BY player_id
"""

_ALL_LINES_CTE = "WITH " + FINAL_BOX_CTE.strip() + """,
side_lines AS (SELECT game_id, CAST(side_team_id AS VARCHAR) AS team_id, p FROM lines)
"""

BENCH_SCORING_SQL = _ALL_LINES_CTE + """
SELECT game_id, team_id, starter_points, bench_points,
       CASE WHEN starter_points + bench_points <> 0
            THEN CAST(bench_points AS DOUBLE) / (starter_points + bench_points) END AS bench_share
FROM (SELECT game_id, team_id,
             CAST(COALESCE(sum(CASE WHEN p.starter = '1' THEN p.statistics.points END), 0) AS BIGINT) AS starter_points,
             CAST(COALESCE(sum(CASE WHEN p.starter IS DISTINCT FROM '1' THEN p.statistics.points END), 0) AS BIGINT)
               AS bench_points
      FROM side_lines GROUP BY game_id, team_id)
"""

SCORING_SOURCES_SQL = _ALL_LINES_CTE + """
SELECT game_id, team_id, pts, fast_break, paint, second_chance, free_throws, threes,
       CASE WHEN pts <> 0 THEN CAST(paint AS DOUBLE) / pts END AS paint_share
FROM (SELECT game_id, team_id, CAST(sum(p.statistics.points) AS BIGINT) AS pts,
             CAST(sum(p.statistics.pointsFastBreak) AS BIGINT) AS fast_break,
             CAST(sum(p.statistics.pointsInThePaint) AS BIGINT) AS paint,
             CAST(sum(p.statistics.pointsSecondChance) AS BIGINT) AS second_chance,
             CAST(sum(p.statistics.freeThrowsMade) AS BIGINT) AS free_throws,
             CAST(sum(3 * p.statistics.threePointersMade) AS BIGINT) AS threes
      FROM side_lines GROUP BY game_id, team_id)
"""

_KNOWN_LINES_CTE = ("WITH " + dimensions.KNOWN_PLAYERS_CTE.strip() + ",\n" + FINAL_BOX_CTE.strip() + """,
klines AS (SELECT l.*, CAST(l.p.personId AS VARCHAR) AS player_id FROM lines l
           WHERE CAST(l.p.personId AS VARCHAR) IN (SELECT player_id FROM known))
""")

BOXSCORES_COMPUTED_SQL = _KNOWN_LINES_CTE + """
SELECT game_id, player_id,
       """ + pct_sql("p.statistics.fieldGoalsMade", "p.statistics.fieldGoalsAttempted") + """ AS fg_pct,
       """ + pct_sql("p.statistics.threePointersMade", "p.statistics.threePointersAttempted") + """ AS fg3_pct,
       """ + pct_sql("p.statistics.freeThrowsMade", "p.statistics.freeThrowsAttempted") + """ AS ft_pct,
       CAST(p.statistics.reboundsOffensive + p.statistics.reboundsDefensive AS INTEGER) AS reb,
       CAST(3 * p.statistics.threePointersMade + 2 * p.statistics.twoPointersMade
            + p.statistics.freeThrowsMade AS INTEGER) AS pts
FROM klines
"""

_STAT_SQL = ",\n       ".join(
    f"CAST(p.statistics.{src} AS {'SMALLINT' if typ == 'smallint' else 'FLOAT'}) AS {dst}"
    for src, dst, typ in STAT_COLUMNS)

LOAD_BOXSCORES_SQL = _KNOWN_LINES_CTE + """
SELECT game_id, player_id, homeoraway, TRY_CAST(p.starter AS SMALLINT) AS starter,
       TRY_CAST(p.played AS SMALLINT) AS played, p.statistics.minutes AS minutes_played,
       """ + _STAT_SQL + """
FROM klines
"""

LOAD_INJURY_REPORT_SQL = _KNOWN_LINES_CTE + """
SELECT game_id, player_id, p.notPlayingReason AS not_playing_reason,
       p.notPlayingDescription AS not_playing_description
FROM klines
"""

PLAYER_TEAM_SPELLS_SQL = ("WITH " + games.FINAL_ROWS_CTE.strip() + ",\n" + FINAL_BOX_CTE.strip() + """,
dates AS (SELECT GAME_ID AS game_id, min(g_date) AS game_date FROM final_rows GROUP BY GAME_ID),
g AS (
  SELECT CAST(l.p.personId AS VARCHAR) AS player_id, CAST(l.side_team_id AS VARCHAR) AS team_id,
         l.game_id, d.game_date
  FROM lines l JOIN dates d ON d.game_id = l.game_id),
m AS (
  SELECT *, CASE WHEN lag(team_id) OVER w IS NOT DISTINCT FROM team_id
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_spell
  FROM g WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)),
s AS (SELECT *, sum(new_spell) OVER (PARTITION BY player_id ORDER BY game_date, game_id
                                      ROWS UNBOUNDED PRECEDING) AS spell FROM m)
SELECT player_id, any_value(team_id) AS team_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games
FROM s GROUP BY player_id, spell
""")


def side_points(docs: DataFrame) -> DataFrame:
    """(game_id, side_team_id, box_pts): points summed over each side of the final boxscore."""
    return (final_player_lines(docs).groupBy("game_id", "side_team_id")
            .agg(F.sum("p.statistics.points").cast("bigint").alias("box_pts")))


RECONCILE_TEAM_POINTS_SQL = "WITH " + games.FINAL_ROWS_CTE.strip() + ",\n" + FINAL_BOX_CTE.strip() + """,
sp AS (SELECT game_id, side_team_id, CAST(sum(p.statistics.points) AS BIGINT) AS box_pts
       FROM lines GROUP BY game_id, side_team_id)
SELECT r.GAME_ID AS game_id, CAST(r.TEAM_ID AS VARCHAR) AS team_id, r.PTS AS log_pts,
       CAST(3 * r.FG3M + 2 * (r.FGM - r.FG3M) + r.FTM AS INTEGER) AS counted_pts, sp.box_pts,
       COALESCE(r.PTS = 3 * r.FG3M + 2 * (r.FGM - r.FG3M) + r.FTM AND r.PTS = sp.box_pts, false) AS ok
FROM final_rows r LEFT JOIN sp ON sp.game_id = r.GAME_ID AND sp.side_team_id = r.TEAM_ID
"""


# Game score weights (Hollinger's published formula), in tenths so the sum is exact:
# points, field goals made and attempted, offensive and defensive rebounds, steals, assists,
# blocks, personal fouls, turnovers; missed free throws weigh -4.
GAME_SCORE_TENTHS = (
    ("points", 10), ("fieldGoalsMade", 4), ("fieldGoalsAttempted", -7),
    ("reboundsOffensive", 7), ("reboundsDefensive", 3), ("steals", 10), ("assists", 7),
    ("blocks", 7), ("foulsPersonal", -4), ("turnovers", -10),
)
MISSED_FREE_THROW_TENTHS = -4


def player_game_scores(rows: DataFrame) -> DataFrame:
    """Game score of every played player game, and its rank among that game's players.

    The score is summed in integer tenths, so it is exact; the rank window holds one game.
    """
    s = "p.statistics."
    tenths = sum((F.col(s + field).cast("bigint") * weight for field, weight in GAME_SCORE_TENTHS), F.lit(0)) \
        + (F.col(s + "freeThrowsAttempted") - F.col(s + "freeThrowsMade")) * MISSED_FREE_THROW_TENTHS
    played = rows.filter(F.col("p.played") == "1").select(
        "game_id", "player_id", F.col(s + "points").cast("int").alias("pts"), tenths.alias("_t"))
    w = Window.partitionBy("game_id").orderBy(F.col("_t").desc(), "player_id")
    return played.select("game_id", "player_id", "pts", (F.col("_t") / 10.0).alias("game_score"),
                         F.row_number().over(w).cast("int").alias("game_rank"))


PLAYER_GAME_SCORES_SQL = PLAYER_GAME_ROWS_CTE + """,
g AS (
  SELECT game_id, player_id, CAST(p.statistics.points AS INTEGER) AS pts,
         CAST(10 * p.statistics.points + 4 * p.statistics.fieldGoalsMade - 7 * p.statistics.fieldGoalsAttempted
              - 4 * (p.statistics.freeThrowsAttempted - p.statistics.freeThrowsMade)
              + 7 * p.statistics.reboundsOffensive + 3 * p.statistics.reboundsDefensive
              + 10 * p.statistics.steals + 7 * p.statistics.assists + 7 * p.statistics.blocks
              - 4 * p.statistics.foulsPersonal - 10 * p.statistics.turnovers AS BIGINT) AS t
  FROM rows WHERE p.played = '1')
SELECT game_id, player_id, pts, t / 10.0 AS game_score,
       CAST(row_number() OVER (PARTITION BY game_id ORDER BY t DESC, player_id) AS INTEGER) AS game_rank
FROM g
"""
