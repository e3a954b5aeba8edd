"""Team and player dimensions.

The team list is static (one row per league team).  Player facts come from dated index
snapshots; a player's *current* row is his latest snapshot, and a player is *known* when that
row names a league team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id, fill_template, full_name
from courtlake.operators.relational import keep_known, latest_per_key

DEFAULT_SEASON = "2024-25"
# Public logo and headshot URL patterns; both are parameters of the loads.
DEFAULT_LOGO_TEMPLATE = "https://cdn.nba.com/logos/nba/{team_id}/primary/L/logo.svg"
DEFAULT_PICTURE_TEMPLATE = "https://cdn.nba.com/headshots/nba/latest/1040x760/{player_id}.png"


def league_team_ids(team_records: DataFrame) -> DataFrame:
    """TEAM_ID of every league team (bigint)."""
    return team_records.select(F.col("id").alias("TEAM_ID")).distinct()


def league_abbreviations(team_records: DataFrame) -> DataFrame:
    return team_records.select(F.col("abbreviation").alias("TEAM_ABBREVIATION")).distinct()


def latest_snapshots(player_index: DataFrame, season: str | None = None) -> DataFrame:
    """Each player's latest index row (copies of one day count once)."""
    pi = player_index if season is None else player_index.filter(F.col("SEASON") == season)
    return latest_per_key(pi, ["PERSON_ID"], [F.col("snapshot_date").desc()])


def known_players(player_index: DataFrame, team_records: DataFrame) -> DataFrame:
    """Players whose latest snapshot names a league team, with that snapshot's attributes.

    Columns: player_id, team_id (text), full_name, position, and the raw snapshot fields.
    """
    latest = keep_known(latest_snapshots(player_index), league_team_ids(team_records), "TEAM_ID")
    return latest.select(
        as_id("PERSON_ID").alias("player_id"),
        as_id("TEAM_ID").alias("team_id"),
        full_name("PLAYER_FIRST_NAME", "PLAYER_LAST_NAME").alias("full_name"),
        F.col("POSITION").alias("position"),
    )


def team_tables(team_records: DataFrame, logo_template: str = DEFAULT_LOGO_TEMPLATE
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalize the team list into (teams, team_cities, team_states)."""
    tid = as_id("id").alias("team_id")
    teams = team_records.select(
        tid, "full_name", "abbreviation", "nickname", F.col("year_founded").cast("int"),
        fill_template(logo_template, "{team_id}", F.col("id")).alias("team_url_logo"))
    cities = team_records.select(tid, F.col("city").alias("team_city"))
    states = team_records.select(tid, F.col("state").alias("team_state"))
    return teams, cities, states


def star_teams(teams: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Denormalized team dimension; a team lacking a city or state row is absent."""
    return (teams.join(cities, "team_id").join(states, "team_id")
            .select("team_id", "full_name", "abbreviation", "nickname", "team_city",
                    "team_state", "year_founded", "team_url_logo"))


TEAM_DIMENSION_SQL = """
SELECT CAST(id AS VARCHAR) AS team_id, full_name, abbreviation, nickname,
       city AS team_city, state AS team_state, year_founded,
       replace('https://cdn.nba.com/logos/nba/{team_id}/primary/L/logo.svg', '{team_id}',
               CAST(id AS VARCHAR)) AS team_url_logo
FROM team_records
"""


def player_dimension_raw(player_index: DataFrame, team_records: DataFrame,
                         season: str = DEFAULT_SEASON,
                         picture_template: str = DEFAULT_PICTURE_TEMPLATE) -> DataFrame:
    """Current players on a league team, text columns as landed, numbers not yet cast."""
    latest = keep_known(latest_snapshots(player_index, season), league_team_ids(team_records),
                        "TEAM_ID")
    return latest.select(
        as_id("PERSON_ID").alias("player_id"),
        as_id("TEAM_ID").alias("team_id"),
        F.col("PLAYER_LAST_NAME").alias("player_last_name"),
        F.col("PLAYER_FIRST_NAME").alias("player_first_name"),
        F.col("JERSEY_NUMBER").alias("jersey_number"),
        F.col("POSITION").alias("position"),
        F.col("HEIGHT").alias("player_height"),
        F.col("WEIGHT").alias("player_weight"),
        F.col("COLLEGE").alias("college"),
        F.col("COUNTRY").alias("country"),
        F.col("DRAFT_YEAR").alias("draft_year"),
        F.col("DRAFT_ROUND").alias("draft_round"),
        F.col("DRAFT_NUMBER").alias("draft_number"),
        F.col("PTS").alias("pts"),
        F.col("REB").alias("reb"),
        F.col("AST").alias("ast"),
        fill_template(picture_template, "{player_id}", F.col("PERSON_ID")).alias("player_picture_url"),
    )


def player_dimension(player_index: DataFrame, team_records: DataFrame,
                     season: str = DEFAULT_SEASON,
                     picture_template: str = DEFAULT_PICTURE_TEMPLATE) -> DataFrame:
    """The player dimension with its declared types (values that do not fit become null)."""
    raw = player_dimension_raw(player_index, team_records, season, picture_template)
    return raw.select(
        "player_id", "team_id", "player_last_name", "player_first_name", "jersey_number",
        "position", "player_height", "player_weight", "college", "country",
        *[F.col(c).try_cast("smallint").alias(c) for c in ("draft_year", "draft_round", "draft_number")],
        *[F.col(c).try_cast("decimal(5,3)").alias(c) for c in ("pts", "reb", "ast")],
        "player_picture_url",
    )


PLAYER_DIMENSION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY snapshot_date DESC) AS rn
    FROM player_index WHERE SEASON = '2024-25') WHERE rn = 1)
SELECT CAST(PERSON_ID AS VARCHAR) AS player_id, CAST(TEAM_ID AS VARCHAR) AS team_id,
       PLAYER_LAST_NAME AS player_last_name, PLAYER_FIRST_NAME AS player_first_name,
       JERSEY_NUMBER AS jersey_number, POSITION AS position, HEIGHT AS player_height,
       WEIGHT AS player_weight, COLLEGE AS college, COUNTRY AS country,
       TRY_CAST(DRAFT_YEAR AS SMALLINT) AS draft_year, TRY_CAST(DRAFT_ROUND AS SMALLINT) AS draft_round,
       TRY_CAST(DRAFT_NUMBER AS SMALLINT) AS draft_number,
       TRY_CAST(PTS AS DECIMAL(5,3)) AS pts, TRY_CAST(REB AS DECIMAL(5,3)) AS reb,
       TRY_CAST(AST AS DECIMAL(5,3)) AS ast,
       replace('https://cdn.nba.com/headshots/nba/latest/1040x760/{player_id}.png', '{player_id}',
               CAST(PERSON_ID AS VARCHAR)) AS player_picture_url
FROM latest WHERE TEAM_ID IN (SELECT id FROM team_records)
"""

# Shared SQL: each known player's latest snapshot.
KNOWN_PLAYERS_CTE = """
known AS (
  SELECT CAST(PERSON_ID AS VARCHAR) AS player_id, CAST(TEAM_ID AS VARCHAR) AS team_id,
         PLAYER_FIRST_NAME || ' ' || PLAYER_LAST_NAME AS full_name, POSITION AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY snapshot_date DESC) AS rn
        FROM player_index)
  WHERE rn = 1 AND TEAM_ID IN (SELECT id FROM team_records))
"""


def player_history(player_index: DataFrame) -> DataFrame:
    """Slowly changing player dimension: one version per run of equal (team, roster status).

    Runs are found per player with a window over his snapshot days (gaps and islands), so a
    window partition holds one player's snapshots.
    """
    return versions_from_snapshots(player_snapshots(player_index))


def player_snapshots(player_index: DataFrame) -> DataFrame:
    """Team and roster status of each player on each snapshot day."""
    return player_index.dropDuplicates(["PERSON_ID", "snapshot_date"]).select(
        as_id("PERSON_ID").alias("player_id"), as_id("TEAM_ID").alias("team_id"),
        F.col("ROSTER_STATUS").alias("roster_status"), "snapshot_date")


def versions_from_snapshots(snaps: DataFrame) -> DataFrame:
    """Collapse (player_id, team_id, roster_status, snapshot_date) rows into versions."""
    from pyspark.sql import Window
    w = Window.partitionBy("player_id").orderBy("snapshot_date")
    same = (F.lag("team_id").over(w).eqNullSafe(F.col("team_id"))
            & F.lag("roster_status").over(w).eqNullSafe(F.col("roster_status"))
            & F.lag("snapshot_date").over(w).isNotNull())
    starts = snaps.withColumn("_start", ~F.coalesce(same, F.lit(False))).filter("_start")
    return starts.select(
        "player_id", "team_id", F.col("roster_status").cast("int").alias("roster_status"),
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


PLAYER_DIMENSION_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (PERSON_ID, snapshot_date) CAST(PERSON_ID AS VARCHAR) AS player_id,
         CAST(TEAM_ID AS VARCHAR) AS team_id, ROSTER_STATUS AS roster_status, snapshot_date
  FROM player_index),
m AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NOT NULL
                  AND lag(team_id) OVER w IS NOT DISTINCT FROM team_id
                  AND lag(roster_status) OVER w IS NOT DISTINCT FROM roster_status
            THEN 0 ELSE 1 END AS is_start
  FROM s WINDOW w AS (PARTITION BY player_id ORDER BY snapshot_date))
SELECT player_id, team_id, CAST(roster_status AS INTEGER) AS roster_status, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY player_id ORDER BY snapshot_date) IS NULL AS is_current
FROM m WHERE is_start = 1
"""
