"""The star layer computed straight from the landed feeds, for ad-hoc SQL.

Each star table is a lazy DataFrame registered as a temporary view, so a question written in
SQL is planned by Catalyst across the whole chain (feed scans, dedup, joins) and only the
columns it touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.plans import boxscores, dimensions, games, playbyplay, shots
from courtlake.sources.feeds import Feeds

# A sample question: the season's ten best scorers with their team, from star views alone.
DEFAULT_QUESTION = """
SELECT p.player_id, p.player_first_name || ' ' || p.player_last_name AS full_name,
       t.abbreviation AS team, count(*) AS games, sum(b.pts) AS total_points,
       round(avg(b.pts), 1) AS points_per_game
FROM boxscores b
JOIN players p ON p.player_id = b.player_id
JOIN teams t ON t.team_id = p.team_id
WHERE b.played = 1
GROUP BY p.player_id, p.player_first_name, p.player_last_name, t.abbreviation
ORDER BY total_points DESC, p.player_id
LIMIT 10
"""


def star_tables(f: Feeds) -> dict[str, DataFrame]:
    """Star tables derived from the feeds (the same rows a refresh from empty would write)."""
    from courtlake.warehouse import refresh
    teams, cities, states = dimensions.team_tables(f.team_records)
    final = games.league_final_rows(f.game_log, f.team_records)
    start, end = refresh.new_game_window(None, refresh.DEFAULT_AS_OF)
    loaded, team_lines, _ = refresh.candidate_games(final, start, end)
    known = dimensions.known_players(f.player_index, f.team_records)
    lines = boxscores.known_final_lines(f.boxscore_docs, f.player_index, f.team_records)
    ids = loaded.select("game_id")
    lines = lines.join(ids, "game_id", "left_semi")
    box = boxscores.boxscore_lines(lines)
    timeline = playbyplay.score_timeline(playbyplay.usable_events(f.pbp_payloads))
    chart = f.shot_chart.join(ids.withColumnRenamed("game_id", "GAME_ID"), "GAME_ID", "left_semi")
    return {
        "teams": dimensions.star_teams(teams, cities, states),
        "players": dimensions.player_dimension(f.player_index, f.team_records),
        "games": loaded,
        "team_game_stats": team_lines,
        "boxscores": box,
        "injury_report": boxscores.injury_lines(lines),
        "score_timeline": timeline.join(ids, "game_id", "left_semi"),
        "game_events": shots.shot_events(chart, known),
        "shot_locations": refresh.batch_locations(chart, shots.location_dimension(f.shot_chart)),
        "game_players": box.select("game_id", "player_id").where(~F.col("game_id").isin(list(refresh.DEFAULT_EXCLUDED_GAMES))),
    }


def register_star_views(spark: SparkSession, feed_dir: str, prefix: str = "") -> list[str]:
    """Publish the star tables as temporary views and return their names."""
    names = []
    for name, df in star_tables(Feeds(spark, feed_dir)).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's columns with their type, the table's rows and the column's nulls, from one scan per table."""
    profile = None
    for name, rows in tables.items():
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(column).alias(f"filled_{column}") for column in rows.columns])
        columns = F.array(*[F.struct(F.lit(column.lower()).alias("column_name"), F.lit(kind).alias("data_type"),
                                     (F.col("row_count") - F.col(f"filled_{column}")).alias("null_count")) for column, kind in rows.dtypes])
        listed = counts.select(F.lit(name).alias("table_name"), "row_count", F.inline(columns)).select(
            "table_name", "column_name", "data_type", "row_count", "null_count")
        profile = listed if profile is None else profile.union(listed)
    return profile
