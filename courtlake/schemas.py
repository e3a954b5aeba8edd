"""Explicit schemas of the landed feeds.

Every feed is read with these, never with inference, so that game ids keep their leading zeros
and streams can be started on an empty folder.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_STATISTICS = (
    "assists INT, blocks INT, blocksReceived INT, fieldGoalsAttempted INT, fieldGoalsMade INT, "
    "fieldGoalsPercentage DOUBLE, foulsDrawn INT, foulsOffensive INT, foulsPersonal INT, "
    "foulsTechnical INT, freeThrowsAttempted INT, freeThrowsMade INT, freeThrowsPercentage DOUBLE, "
    "minus INT, minutes STRING, minutesCalculated STRING, plus INT, plusMinusPoints DOUBLE, "
    "points INT, pointsFastBreak INT, pointsInThePaint INT, pointsSecondChance INT, "
    "reboundsDefensive INT, reboundsOffensive INT, reboundsTotal INT, steals INT, "
    "threePointersAttempted INT, threePointersMade INT, threePointersPercentage DOUBLE, "
    "turnovers INT, twoPointersAttempted INT, twoPointersMade INT, twoPointersPercentage DOUBLE"
)
#: The statistics that are whole numbers.
COUNT_STATISTICS = [name for name, kind in (item.split() for item in _STATISTICS.split(", ")) if kind == "INT"]
_PLAYER = (
    "personId BIGINT, firstName STRING, familyName STRING, nameI STRING, jerseyNum STRING, "
    "position STRING, starter STRING, played STRING, status STRING, notPlayingReason STRING, "
    f"notPlayingDescription STRING, `order` INT, statistics STRUCT<{_STATISTICS}>"
)
_TEAM_SIDE = f"STRUCT<teamId BIGINT, teamTricode STRING, teamName STRING, players ARRAY<STRUCT<{_PLAYER}>>>"
# The same documents reduced to what statistics jobs use: Parquet then reads only these nested
# columns (names and the long free-text descriptions stay on disk).
_STATS_PLAYER = (
    "personId BIGINT, starter STRING, played STRING, notPlayingReason STRING, "
    f"statistics STRUCT<{_STATISTICS}>"
)
_STATS_SIDE = f"STRUCT<teamId BIGINT, players ARRAY<STRUCT<{_STATS_PLAYER}>>>"
BOXSCORE_STATS_DDL = (f"game_id STRING, fetched_at TIMESTAMP, gameStatus INT, homeTeam {_STATS_SIDE}, "
                      f"awayTeam {_STATS_SIDE}")

FEED_DDL = {
    "team_records": (
        "id BIGINT, full_name STRING, abbreviation STRING, nickname STRING, city STRING, "
        "state STRING, year_founded INT"
    ),
    "player_index": (
        "PERSON_ID BIGINT, PLAYER_LAST_NAME STRING, PLAYER_FIRST_NAME STRING, PLAYER_SLUG STRING, "
        "TEAM_ID BIGINT, TEAM_ABBREVIATION STRING, JERSEY_NUMBER STRING, POSITION STRING, "
        "HEIGHT STRING, WEIGHT STRING, COLLEGE STRING, COUNTRY STRING, DRAFT_YEAR INT, "
        "DRAFT_ROUND INT, DRAFT_NUMBER INT, ROSTER_STATUS INT, PTS DOUBLE, REB DOUBLE, AST DOUBLE, "
        "SEASON STRING, snapshot_date DATE"
    ),
    "game_log": (
        "SEASON_ID STRING, TEAM_ID BIGINT, TEAM_ABBREVIATION STRING, TEAM_NAME STRING, "
        "GAME_ID STRING, GAME_DATE STRING, MATCHUP STRING, WL STRING, MIN INT, PTS INT, FGM INT, "
        "FGA INT, FG_PCT DOUBLE, FG3M INT, FG3A INT, FG3_PCT DOUBLE, FTM INT, FTA INT, "
        "FT_PCT DOUBLE, OREB INT, DREB INT, REB INT, AST INT, STL INT, BLK INT, TOV INT, PF INT, "
        "PLUS_MINUS DOUBLE, fetched_at TIMESTAMP"
    ),
    "boxscore_docs": (
        f"game_id STRING, fetched_at TIMESTAMP, gameStatus INT, homeTeam {_TEAM_SIDE}, "
        f"awayTeam {_TEAM_SIDE}"
    ),
    "pbp_payloads": (
        "game_id STRING, fetched_at TIMESTAMP, http_status INT, resource STRING, "
        "resultSets ARRAY<STRUCT<name STRING, headers ARRAY<STRING>, rowSet ARRAY<ARRAY<STRING>>>>"
    ),
    "shot_chart": (
        "GRID_TYPE STRING, GAME_ID STRING, GAME_EVENT_ID INT, PLAYER_ID BIGINT, PLAYER_NAME STRING, "
        "TEAM_ID BIGINT, TEAM_NAME STRING, PERIOD INT, MINUTES_REMAINING INT, "
        "SECONDS_REMAINING INT, EVENT_TYPE STRING, ACTION_TYPE STRING, SHOT_TYPE STRING, "
        "SHOT_ZONE_BASIC STRING, SHOT_ZONE_AREA STRING, SHOT_ZONE_RANGE STRING, "
        "SHOT_DISTANCE INT, LOC_X INT, LOC_Y INT, SHOT_ATTEMPTED_FLAG INT, SHOT_MADE_FLAG INT, "
        "GAME_DATE STRING, HTM STRING, VTM STRING, fetched_at TIMESTAMP"
    ),
    "lineup_changes": (
        "GAME_ID STRING, EVENTNUM INT, EVENTMSGTYPE INT, PERIOD INT, TEAM_ID BIGINT, SIDE STRING, "
        "PLAYERS_IN ARRAY<BIGINT>, PLAYERS_OUT ARRAY<BIGINT>, fetched_at TIMESTAMP"
    ),
    "shot_responses": (
        "game_id STRING, player_id BIGINT, team_id BIGINT, fetched_at TIMESTAMP, http_status INT, "
        "headers ARRAY<STRING>, data ARRAY<ARRAY<STRING>>"
    ),
}



def feed_schema(name: str) -> StructType:
    """The feed's schema as a StructType (needs an active session to parse)."""
    return StructType.fromDDL(FEED_DDL[name])


def feed_columns(name: str) -> list[str]:
    """The column names of a feed without nested columns."""
    return [column.split()[0] for column in FEED_DDL[name].split(", ")]


# Fields of one play-by-play event, as named in the payload headers.
PBP_FIELDS = (
    "GAME_ID", "EVENTNUM", "EVENTMSGTYPE", "EVENTMSGACTIONTYPE", "PERIOD", "WCTIMESTRING",
    "PCTIMESTRING", "HOMEDESCRIPTION", "NEUTRALDESCRIPTION", "VISITORDESCRIPTION", "SCORE",
    "SCOREMARGIN", "PLAYER1_ID", "PLAYER1_TEAM_ID",
)
