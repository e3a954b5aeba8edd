"""Players' shooting compared between two seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id
from courtlake.plans.responses import FIELDS

REGULAR_SEASON = "002"


def _attempts(shots: DataFrame, season: str) -> DataFrame:
    """player_id, zone, made and season of each regular-season attempt, as its latest landed row has them."""
    latest = F.max(F.struct("fetched_at", F.col("SHOT_ZONE_BASIC").alias("zone"), F.col("SHOT_MADE_FLAG").alias("made")))
    return (shots.where(F.col("GAME_ID").startswith(REGULAR_SEASON))
            .groupBy("GAME_ID", as_id("GAME_EVENT_ID").alias("event_id"), as_id("PLAYER_ID").alias("player_id"))
            .agg(latest.alias("shot")).select("player_id", "shot.zone", "shot.made", F.lit(season).alias("season")))


def shooting_change(before: DataFrame, now: DataFrame) -> DataFrame:
    """Attempts, accuracy and share of shots per player and court zone in two seasons, and their changes.

    Both inputs are rows shaped like the shot chart feed.  Players without attempts in either season are left out.
    """
    seasons = ("before", "now")
    of = {season: F.col("season") == season for season in seasons}
    zones = (_attempts(before, "before").union(_attempts(now, "now")).groupBy("player_id", "zone")
             .agg(*[F.count_if(of[season]).alias(f"attempts_{season}") for season in seasons],
                  *[F.count_if(of[season] & (F.col("made") == 1)).alias(f"made_{season}") for season in seasons]))
    player = Window.partitionBy("player_id")
    totals = zones.select("*", *[F.sum(f"attempts_{season}").over(player).alias(f"total_{season}") for season in seasons])
    rates = (totals.where("total_before > 0 and total_now > 0")
             .select("player_id", "zone", "attempts_before", "made_before", "attempts_now", "made_now",
                     *[F.try_divide(f"made_{season}", f"attempts_{season}").alias(f"pct_{season}") for season in seasons],
                     *[(F.col(f"attempts_{season}") / F.col(f"total_{season}")).alias(f"share_{season}") for season in seasons]))
    return rates.select("*", *[(F.col(f"{name}_now") - F.col(f"{name}_before")).alias(f"{name}_change") for name in ("pct", "share")])


_VALUES = ", ".join(f"r[list_position(headers, '{name}')] AS {name}" for name in FIELDS)
PLAYER_SHOOTING_CHANGE_SQL = f"""
WITH usable AS (SELECT * FROM shot_responses WHERE http_status = 200 AND headers IS NOT NULL AND data IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at DESC) = 1),
cells AS (SELECT fetched_at, headers, unnest(data) AS r FROM usable),
named AS (SELECT fetched_at, {_VALUES} FROM cells WHERE len(r) = len(headers)),
landed AS (
  SELECT 'before' AS season, GAME_ID, CAST(GAME_EVENT_ID AS VARCHAR) AS event, CAST(PLAYER_ID AS VARCHAR) AS player_id,
         SHOT_ZONE_BASIC AS zone, CAST(SHOT_MADE_FLAG AS INTEGER) AS made, fetched_at FROM named
  UNION ALL
  SELECT 'now', GAME_ID, CAST(GAME_EVENT_ID AS VARCHAR), CAST(PLAYER_ID AS VARCHAR), SHOT_ZONE_BASIC, SHOT_MADE_FLAG, fetched_at FROM shot_chart),
attempts AS (SELECT * FROM landed WHERE GAME_ID LIKE '002%'
             QUALIFY row_number() OVER (PARTITION BY season, GAME_ID, event, player_id ORDER BY fetched_at DESC) = 1),
zones AS (SELECT player_id, zone,
                 count(*) FILTER (WHERE season = 'before') AS attempts_before, count(*) FILTER (WHERE season = 'before' AND made = 1) AS made_before,
                 count(*) FILTER (WHERE season = 'now') AS attempts_now, count(*) FILTER (WHERE season = 'now' AND made = 1) AS made_now
          FROM attempts GROUP BY ALL),
rates AS (SELECT *, made_before / nullif(attempts_before, 0) AS pct_before, made_now / nullif(attempts_now, 0) AS pct_now,
                 attempts_before / sum(attempts_before) OVER player AS share_before, attempts_now / sum(attempts_now) OVER player AS share_now
          FROM zones
          WINDOW player AS (PARTITION BY player_id)
          QUALIFY sum(attempts_before) OVER player > 0 AND sum(attempts_now) OVER player > 0)
SELECT *, pct_now - pct_before AS pct_change, share_now - share_before AS share_change FROM rates
"""
