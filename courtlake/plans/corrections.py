"""Doubtful boxscores: what later fetches corrected, and player lines rebuilt from the play-by-play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.plans import boxscores, playbyplay
from courtlake.schemas import COUNT_STATISTICS


def boxscore_corrections(docs: DataFrame) -> DataFrame:
    """Each count that differs from the game's previous final fetch, for players listed in both."""
    finals = docs.filter(F.col("gameStatus") == boxscores.FINAL_STATUS)
    fetches = finals.select("game_id", "fetched_at").distinct().withColumn(
        "previous", F.lag("fetched_at").over(Window.partitionBy("game_id").orderBy("fetched_at")))
    lines = (boxscores.flatten_players(finals).select("game_id", "fetched_at", "player_id", F.col("p.statistics").alias("new"))
             .dropDuplicates(["game_id", "fetched_at", "player_id"]))
    earlier = lines.select("game_id", F.col("fetched_at").alias("previous"), "player_id", F.col("new").alias("old"))
    both = (lines.join(fetches.filter("previous is not null"), ["game_id", "fetched_at"])
            .join(earlier, ["game_id", "previous", "player_id"]))
    values = [F.struct(F.lit(name).alias("stat"), F.col(f"old.{name}").alias("old_value"), F.col(f"new.{name}").alias("new_value"))
              for name in COUNT_STATISTICS]
    return (both.select("game_id", "fetched_at", "player_id", F.inline(F.array(*values)))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def boxscores_from_events(events: DataFrame, final_lines: DataFrame) -> DataFrame:
    """Shooting, rebounds, turnovers, fouls and points per player counted from events, beside the official points.

    Events of a payload that landed twice count once.
    """
    text = F.coalesce("HOMEDESCRIPTION", "VISITORDESCRIPTION", F.lit(""))
    kind = F.col("EVENTMSGTYPE").try_cast("int")
    made, shot, three = kind == 1, kind.isin(1, 2), text.contains("3PT")
    free, missed = kind == 3, text.startswith("MISS")
    counted = {"fgm": made, "fga": shot, "fg3m": made & three, "fg3a": shot & three, "ftm": free & ~missed, "fta": free,
               "reb": kind == 4, "turnovers": kind == 5, "fouls": kind == 6}
    lines = (events.filter(F.col("PLAYER1_ID").isNotNull() & kind.between(1, 6)).dropDuplicates(["game_id", "row_ord"])
             .groupBy("game_id", F.col("PLAYER1_ID").alias("player_id"))
             .agg(*[F.count_if(condition).alias(name) for name, condition in counted.items()])
             .withColumn("pts", F.expr("2 * fgm + fg3m + ftm")))
    official = final_lines.groupBy("game_id", "player_id").agg(F.max("p.statistics.points").alias("official_pts"))
    return lines.join(official, ["game_id", "player_id"], "left")


# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

BOXSCORE_CORRECTIONS_SQL = """
WITH finals AS (SELECT * FROM boxscore_docs WHERE gameStatus = 3),
fetches AS (
  SELECT game_id, fetched_at, lag(fetched_at) OVER (PARTITION BY game_id ORDER BY fetched_at) AS previous
  FROM (SELECT DISTINCT game_id, fetched_at FROM finals)),
listed AS (
  SELECT game_id, fetched_at, unnest(homeTeam.players) AS p FROM finals
  UNION ALL SELECT game_id, fetched_at, unnest(awayTeam.players) FROM finals),
stats AS (
""" + "\n  UNION ".join(
    f"SELECT game_id, fetched_at, CAST(p.personId AS VARCHAR) AS player_id, '{name}' AS stat, p.statistics.{name} AS v FROM listed"
    for name in COUNT_STATISTICS) + """)
SELECT n.game_id, n.fetched_at, n.player_id, n.stat, o.v AS old_value, n.v AS new_value
FROM stats n JOIN fetches f USING (game_id, fetched_at)
JOIN stats o ON o.game_id = n.game_id AND o.fetched_at = f.previous AND o.player_id = n.player_id AND o.stat = n.stat
WHERE n.v IS DISTINCT FROM o.v
"""

BOXSCORES_FROM_EVENTS_SQL = "WITH " + playbyplay.USABLE_EVENTS_CTE.strip() + ",\n" + boxscores.FINAL_BOX_CTE.strip() + """,
official AS (
  SELECT game_id, CAST(p.personId AS VARCHAR) AS player_id, max(p.statistics.points) AS official_pts FROM lines GROUP BY ALL),
acts AS (
  SELECT DISTINCT game_id, row_ord, PLAYER1_ID AS player_id, TRY_CAST(EVENTMSGTYPE AS INTEGER) AS kind,
         COALESCE(HOMEDESCRIPTION, VISITORDESCRIPTION, '') AS text
  FROM ev WHERE PLAYER1_ID IS NOT NULL AND TRY_CAST(EVENTMSGTYPE AS INTEGER) BETWEEN 1 AND 6),
counts AS (
  SELECT game_id, player_id, count(*) FILTER (kind = 1) AS fgm, count(*) FILTER (kind <= 2) AS fga,
         count(*) FILTER (kind = 1 AND text LIKE '%3PT%') AS fg3m, count(*) FILTER (kind <= 2 AND text LIKE '%3PT%') AS fg3a,
         count(*) FILTER (kind = 3 AND text NOT LIKE 'MISS%') AS ftm, count(*) FILTER (kind = 3) AS fta,
         count(*) FILTER (kind = 4) AS reb, count(*) FILTER (kind = 5) AS turnovers, count(*) FILTER (kind = 6) AS fouls
  FROM acts GROUP BY game_id, player_id)
SELECT c.*, 2 * fgm + fg3m + ftm AS pts, official_pts FROM counts c LEFT JOIN official USING (game_id, player_id)
"""
