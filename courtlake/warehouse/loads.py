"""Initial load of the normalized layer and its migration to the star layer.

Each load takes the rows a plan computed and writes them to the declared tables (both layers
where the fact lives in both), appending only keys a table does not hold yet, so a load can
be rerun.  ``migrate_to_star`` then builds the star dimensions and team stats from the
normalized tables: teams joined to their city and state rows, games joined to their sides
(games without sides are left out), players copied, and team game stats extended with measures
recomputed from counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.relational import keep_known
from courtlake.plans import dimensions, games
from courtlake.warehouse.store import Warehouse, materialize
from courtlake.warehouse.tables import NORMALIZED, STAR, table

# The five single-attribute location tables of the normalized layer.
LOCATION_ATTRIBUTES = ("shot_distance", "shot_type", "shot_zone_range", "shot_zone_area", "shot_zone_basic")
# The star tables that ``migrate_to_star`` fills.
MIGRATED = ("teams", "games", "players", "team_game_stats")


def load_teams(wh: Warehouse, team_records: DataFrame,
               logo_template: str = dimensions.DEFAULT_LOGO_TEMPLATE) -> None:
    teams, cities, states = dimensions.team_tables(team_records, logo_template)
    wh.append_new(teams, NORMALIZED, "teams")
    wh.append_new(cities, NORMALIZED, "team_cities")
    wh.append_new(states, NORMALIZED, "team_states")


def load_players(wh: Warehouse, raw_players: DataFrame) -> DataFrame:
    """Write conforming players to both layers; violations go to a side table and are returned."""
    from courtlake.plans import quality
    raw = materialize(raw_players)
    good, bad = quality.split_conforming(raw)
    wh.set_aside(bad, "players")
    wh.append_new(good, NORMALIZED, "players")
    wh.append_new(good, STAR, "players")
    return bad


def referenced(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """The ``rows`` for a normalized table whose game and player are loaded, where it declares such references."""
    for columns, parent, keys in table(NORMALIZED, name).references:
        if parent in ("games", "players"):
            known = wh.read(NORMALIZED, parent).select(*[F.col(key).alias(column) for column, key in zip(columns, keys)])
            rows = keep_known(rows, known, list(columns))
    return rows


def load_season_games(wh: Warehouse, season_lines: DataFrame, whole_games: bool = False) -> None:
    """Games (id, date), their sides and team game lines; games lacking a side are set aside.

    With ``whole_games``, their team game lines stay out too.
    """
    lines = materialize(season_lines)
    per_game = lines.select("game_id", "game_date", "home_team_id", "visiting_team_id").distinct()
    complete = F.col("home_team_id").isNotNull() & F.col("visiting_team_id").isNotNull()
    wh.set_aside(per_game.filter(~complete).select(
        "game_id", "game_date",
        F.when(F.col("home_team_id").isNull(), "no_home_side").otherwise("no_visiting_side").alias("reason")), "games")
    wh.append_new(lines.filter(complete) if whole_games else lines, NORMALIZED, "team_game_stats")
    wh.append_new(per_game.filter(complete), NORMALIZED, "home_visiting_team")
    wh.append_new(per_game.filter(complete), NORMALIZED, "games")


def load_both(wh: Warehouse, rows: DataFrame, name: str) -> None:
    """Write one fact to both layers (each keeps the columns it declares)."""
    rows = materialize(rows)
    wh.append_new(rows, NORMALIZED, name)
    wh.append_new(rows, STAR, name)


def load_shot_locations(wh: Warehouse, locations: DataFrame, conflicts: DataFrame) -> None:
    """The star location dimension, the five normalized attribute tables, and a conflict report."""
    locations = materialize(locations)
    conflicts.write.mode("append").parquet(f"{wh.root}/reports/location_zone_conflicts")
    wh.append_new(locations, STAR, "shot_locations")
    for attribute in LOCATION_ATTRIBUTES:
        wh.append_new(locations.select("loc_x", "loc_y", attribute), NORMALIZED, attribute)


def star_games(games_table: DataFrame, home_visiting: DataFrame) -> DataFrame:
    """Star games: normalized games with their sides; games without a sides row are left out."""
    return games_table.join(home_visiting, "game_id").select(
        "game_id", "game_date", "home_team_id", "visiting_team_id")


def star_team_stats_from_counts(team_stats: DataFrame, legacy: bool = False) -> DataFrame:
    """Normalized team game counts plus percentages, rebounds and points recomputed from them."""
    from courtlake.functions.stats import pct, rebounds, team_points
    return team_stats.select(
        "game_id", "team_id", "wl", "min", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
        "ast", "stl", "blk", "pf", "plus_minus",
        pct("fgm", "fga").alias("fg_pct"), pct("fg3m", "fg3a").alias("fg3_pct"), pct("ftm", "fta").alias("ft_pct"),
        rebounds("oreb", "dreb").alias("reb"), team_points("fgm", "fg3m", "ftm", legacy).alias("pts"))


def migrate_to_star(wh: Warehouse, legacy: bool = False) -> DataFrame:
    """Build star teams, games, players and team game stats from the normalized layer.

    Returns the migrated team game stats (with their computed measures as doubles and ints).
    """
    teams = dimensions.star_teams(wh.read(NORMALIZED, "teams"), wh.read(NORMALIZED, "team_cities"),
                                  wh.read(NORMALIZED, "team_states"))
    wh.append_new(teams, STAR, "teams")
    wh.append_new(star_games(wh.read(NORMALIZED, "games"), wh.read(NORMALIZED, "home_visiting_team")),
                  STAR, "games")
    wh.append_new(wh.read(NORMALIZED, "players"), STAR, "players")
    stats = materialize(star_team_stats_from_counts(wh.read(NORMALIZED, "team_game_stats"), legacy))
    wh.append_new(stats, STAR, "team_game_stats")
    return stats
