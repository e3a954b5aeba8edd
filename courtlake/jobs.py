"""Runnable jobs: each reads the landed feeds in ``feed_dir`` and returns a DataFrame.

Every job takes ``(spark, feed_dir)`` plus optional keyword parameters, so it can be run from a
scheduler, a notebook or ``python -m courtlake <job> <feed_dir>``.  Jobs that write files put
them in a fresh folder under the session's checkpoint directory unless given one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.operators.relational import union_all_by_name
from courtlake.plans import (
    boxscores,
    clusters,
    corrections,
    dashboard,
    dimensions,
    games,
    impact,
    lineups,
    merges,
    models,
    names,
    playbyplay,
    quality,
    ratings,
    responses,
    seasons,
    shots,
    similarity,
    star,
)
from courtlake.session import new_run_dir
from courtlake.sources import compaction, files
from courtlake.sources.feeds import Feeds
from courtlake.streaming import feeds as streams
from courtlake.warehouse import loads, refresh
from courtlake.warehouse.store import Warehouse, materialize
from courtlake.warehouse.tables import NORMALIZED, STAR, TABLES


def _player_rows(f: Feeds, full: bool = False) -> DataFrame:
    """Season player game rows; ``full`` keeps every player field (names, descriptions)."""
    docs = f.boxscore_docs if full else f.boxscore_stats
    return boxscores.player_game_rows(docs, f.game_log, f.player_index, f.team_records)


def _known(f: Feeds) -> DataFrame:
    return dimensions.known_players(f.player_index, f.team_records)


def _of_game(rows: DataFrame, game_id: str | None) -> DataFrame:
    """The rows of one game, or all rows without a ``game_id``."""
    return rows if game_id is None else rows.where(F.col("game_id") == game_id)


def top_scorers(spark: SparkSession, feed_dir: str, k: int = 20) -> DataFrame:
    """Season scoring leaders by total points, with full names."""
    f = Feeds(spark, feed_dir)
    return boxscores.top_scorers(_player_rows(f), _known(f), k)


def _sides(f: Feeds) -> DataFrame:
    return games.game_sides(games.league_final_rows(f.game_log, f.team_records))


def _dates(f: Feeds) -> DataFrame:
    return games.game_dates(f.game_log, f.team_records)


def top_average_scorers(spark: SparkSession, feed_dir: str, k: int = 20,
                        played_only: bool = True) -> DataFrame:
    """Season leaders by points per game (games played unless ``played_only`` is false)."""
    f = Feeds(spark, feed_dir)
    return boxscores.top_average_scorers(_player_rows(f), _known(f), k, played_only)


def player_fg_percentages(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Shooting percentages per player per game and over the season, from boxscore counts; with ``game_id``, of that game only."""
    f = Feeds(spark, feed_dir)
    return _of_game(boxscores.player_fg_percentages(_player_rows(f)), game_id)


def game_boxscore(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Readable boxscore lines: name, date and team of each known player's game; with ``game_id``, of that game only."""
    f = Feeds(spark, feed_dir)
    return _of_game(boxscores.game_boxscore(_player_rows(f), _known(f), _sides(f)), game_id)


def player_stat_lines(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Points, assists, rebounds and blocks per player game in long format; with ``game_id``, of that game only."""
    f = Feeds(spark, feed_dir)
    return _of_game(boxscores.player_stat_lines(_player_rows(f)), game_id)


def season_player_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season totals, minutes and per-game rates per player."""
    f = Feeds(spark, feed_dir)
    return boxscores.season_player_totals(_player_rows(f))


def player_rolling_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points per played game with a five-game rolling mean."""
    f = Feeds(spark, feed_dir)
    return boxscores.player_rolling_scoring(_player_rows(f), _dates(f))


def absence_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Games missed per player and reason."""
    f = Feeds(spark, feed_dir)
    return boxscores.absence_summary(_player_rows(f, full=True), _dates(f))


def double_doubles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Double- and triple-double counts per player."""
    f = Feeds(spark, feed_dir)
    return boxscores.double_doubles(_player_rows(f))


def bench_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Starters' and bench points per team per game."""
    return boxscores.bench_scoring(Feeds(spark, feed_dir).boxscore_stats)


def scoring_sources(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points by source per team per game."""
    return boxscores.scoring_sources(Feeds(spark, feed_dir).boxscore_stats)


def _known_lines(f: Feeds, full: bool = False) -> DataFrame:
    docs = f.boxscore_docs if full else f.boxscore_stats
    return boxscores.known_final_lines(docs, f.player_index, f.team_records)


def boxscores_computed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-player game view with percentages, rebounds and points recomputed from counts."""
    f = Feeds(spark, feed_dir)
    out = boxscores.boxscores_computed(_known_lines(f))
    out.createOrReplaceTempView("boxscores_computed")
    return out


def load_boxscores(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Final boxscore lines of known players, mapped by name and written to both layers."""
    wh = _warehouse(spark, warehouse_dir)
    loads.load_both(wh, boxscores.boxscore_lines(_known_lines(Feeds(spark, feed_dir))), "boxscores")
    return wh.read("star", "boxscores")


def load_injury_report(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Availability of every known listed player in each final boxscore, written to both layers."""
    wh = _warehouse(spark, warehouse_dir)
    loads.load_both(wh, boxscores.injury_lines(_known_lines(Feeds(spark, feed_dir), full=True)), "injury_report")
    return wh.read("star", "injury_report")


def player_team_spells(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Date ranges of the team each player actually played for."""
    f = Feeds(spark, feed_dir)
    return boxscores.player_team_spells(f.boxscore_stats, _dates(f))


def _final_rows(f: Feeds) -> DataFrame:
    return games.league_final_rows(f.game_log, f.team_records)


def game_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Completed two-sided games with sides, points, winner, margin and overtimes."""
    return games.game_results(_final_rows(Feeds(spark, feed_dir)))


def team_standings(spark: SparkSession, feed_dir: str, season_id: str = "22024") -> DataFrame:
    """Regular-season standings per league team."""
    return games.team_standings(_final_rows(Feeds(spark, feed_dir)), season_id)


def team_stats_computed(spark: SparkSession, feed_dir: str, legacy: bool = False) -> DataFrame:
    """Per team game measures recomputed from counts, published as a view."""
    out = games.team_stats_computed(_final_rows(Feeds(spark, feed_dir)), legacy)
    out.createOrReplaceTempView("team_stats_computed")
    return out


def team_efficiency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Possessions, ratings and pace per team game."""
    return games.team_efficiency(_final_rows(Feeds(spark, feed_dir)))


def back_to_back_splits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Record on back-to-back second nights versus rested games."""
    return games.back_to_back_splits(_final_rows(Feeds(spark, feed_dir)))


def load_season_games(spark: SparkSession, feed_dir: str, start=games.SEASON_START,
                      end=games.SEASON_END, warehouse_dir: str | None = None) -> DataFrame:
    """Per-team game lines of the season window with home and visiting sides.

    Writes the normalized games, home_visiting_team and team game stats tables; games lacking
    a side are set aside with a reason instead of entering the games table.
    """
    lines = games.season_games(_final_rows(Feeds(spark, feed_dir)), start, end)
    loads.load_season_games(_warehouse(spark, warehouse_dir), lines)
    return lines


def migrate_star_team_stats(spark: SparkSession, feed_dir: str, legacy: bool = False,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Initial normalized load, then migration of teams, games, players and team stats to the star.

    Returns the migrated team game stats: counts plus recomputed percentages, rebounds, points.
    """
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir).create(eager=True)
    loads.load_teams(wh, f.team_records)
    loads.load_players(wh, dimensions.player_dimension_raw(f.player_index, f.team_records))
    loads.load_season_games(wh, games.season_games(_final_rows(f)))
    return loads.migrate_to_star(wh, legacy)


def reconcile_team_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Game-log team points against counts and boxscore sums."""
    f = Feeds(spark, feed_dir)
    return games.reconcile_team_points(_final_rows(f), boxscores.side_points(f.boxscore_stats))


def null_violation_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Null counts in NOT NULL and key columns of the rows each load writes."""
    f = Feeds(spark, feed_dir)
    return games.null_violations(f.game_log, f.player_index,
                                 games.games_with_sides(_final_rows(f)))


def team_srs_ratings(spark: SparkSession, feed_dir: str, season_id: str = "22024") -> DataFrame:
    """Margin-based ratings adjusted for opponent strength, per team."""
    rows = _final_rows(Feeds(spark, feed_dir)).filter(F.col("SEASON_ID") == season_id)
    results = games.game_results(rows).withColumn("season", F.lit(season_id))
    return ratings.team_srs_ratings(results).drop("season")


def _shots(f: Feeds) -> DataFrame:
    return shots.dedup_shots(f.shot_chart)


def _known_shots(f: Feeds) -> DataFrame:
    return shots.known_shots(_shots(f), _known(f))


def _locations(f: Feeds) -> DataFrame:
    return shots.location_dimension(f.shot_chart)


def shooting_by_zone(spark: SparkSession, feed_dir: str, player_id: str | None = None) -> DataFrame:
    """Attempts, makes and percentage per player by zone area and range."""
    f = Feeds(spark, feed_dir)
    return shots.shooting_by_zone(_known_shots(f), _locations(f), player_id)


def shot_chart_detail(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Every shot of known players with name, position, zones and result."""
    f = Feeds(spark, feed_dir)
    return shots.shot_chart_detail(_known_shots(f), _locations(f), _known(f), game_id)


def shot_density(spark: SparkSession, feed_dir: str, cell: int = 10, game_id: str | None = None) -> DataFrame:
    """Shot counts per grid cell per game and player; with ``game_id``, of that game only."""
    return _of_game(shots.shot_density(_known_shots(Feeds(spark, feed_dir)), cell), game_id)


def team_fg_percentages(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Team shooting per game from the shot attempts; with ``game_id``, of that game only."""
    return _of_game(shots.team_fg_percentages(_shots(Feeds(spark, feed_dir))), game_id)


def court_region_tags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every shot tagged with its drawn-court region."""
    return shots.court_region_tags(_shots(Feeds(spark, feed_dir)))


def player_zone_vs_league(spark: SparkSession, feed_dir: str, min_attempts: int = 1) -> DataFrame:
    """Player against league percentage per basic zone."""
    f = Feeds(spark, feed_dir)
    return shots.player_zone_vs_league(_shots(f), _locations(f), _known(f), min_attempts)


def shot_distance_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Attempts and makes per player by shot distance."""
    return shots.shot_distance_profile(_known_shots(Feeds(spark, feed_dir)))


def load_shot_events(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The shot-attempt fact for known shooters, written to both layers."""
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    loads.load_both(wh, shots.shot_events(f.shot_chart, _known(f)), "game_events")
    return wh.read("star", "game_events")


def load_shot_locations(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The court-location dimension from all shot rows: the star table, the five normalized
    attribute tables, and a report of locations with conflicting zone labels."""
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    loads.load_shot_locations(wh, _locations(f), shots.location_zone_conflicts(f.shot_chart))
    return wh.read("star", "shot_locations")


def location_zone_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Locations with more than one zone attribute tuple."""
    return shots.location_zone_conflicts(Feeds(spark, feed_dir).shot_chart)


def make_streaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Longest make and miss runs per player per game."""
    return shots.make_streaks(_shots(Feeds(spark, feed_dir)))


def player_shot_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each player's share of his team's attempts per game."""
    return shots.player_shot_share(_shots(Feeds(spark, feed_dir)))


def shot_distance_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate distance percentiles per basic zone."""
    return shots.shot_distance_percentiles(_shots(Feeds(spark, feed_dir)))


def approx_distinct_shooters(spark: SparkSession, feed_dir: str, approx: bool = False) -> DataFrame:
    """Distinct shooters per team and league-wide."""
    return shots.distinct_shooters(Feeds(spark, feed_dir).shot_chart, approx)


def approx_top_locations(spark: SparkSession, feed_dir: str, k: int = 20) -> DataFrame:
    """The k most-shot court locations."""
    return shots.top_locations(_shots(Feeds(spark, feed_dir)), k)


def reconcile_shots_boxscores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shot-chart field goals against final boxscore lines, differences only."""
    f = Feeds(spark, feed_dir)
    return shots.reconcile_shots_boxscores(_shots(f), boxscores.final_player_lines(f.boxscore_stats))


def shot_make_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Made-shot probability per shot from a model trained on games not held out."""
    return models.shot_make_model(_shots(Feeds(spark, feed_dir)))


EXPORT_COLUMNS = ("GAME_ID", "GAME_EVENT_ID", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "PERIOD",
                  "LOC_X", "LOC_Y", "SHOT_ZONE_BASIC", "SHOT_MADE_FLAG", "fetched_at")


def export_shots_csv(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw shot row to CSV with a header, then read it back with the feed schema."""
    path = out_dir or new_run_dir(spark, "shots-csv")
    files.write_csv(Feeds(spark, feed_dir).shot_chart, path)
    return files.read_csv(spark, path, schemas.FEED_DDL["shot_chart"]).select(*EXPORT_COLUMNS)


def _events(f: Feeds) -> DataFrame:
    return playbyplay.usable_events(f.pbp_payloads)


def _timeline(f: Feeds) -> DataFrame:
    return playbyplay.score_timeline(_events(f))


def decode_pbp_payloads(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every successful play-by-play fetch decoded into named-column event rows; bad fetches and rows go to a side table."""
    payloads = Feeds(spark, feed_dir).pbp_payloads
    _warehouse(spark, warehouse_dir).set_aside(playbyplay.quarantine(payloads), "pbp_payloads")
    return playbyplay.decode_payloads(payloads)


def quarantine_bad_payloads(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Failed or malformed play-by-play fetches and ragged rows, with reasons.

    They are kept in a side table, and the good payloads are loaded.
    """
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    rejected = playbyplay.quarantine(f.pbp_payloads)
    wh.set_aside(rejected, "pbp_payloads")
    loads.load_both(wh, _timeline(f), "score_timeline")
    return rejected


def boxscores_from_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player lines rebuilt from the play-by-play, for games whose boxscore is missing or doubtful."""
    f = Feeds(spark, feed_dir)
    return corrections.boxscores_from_events(_events(f), boxscores.final_player_lines(f.boxscore_stats))


def boxscore_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player statistics that changed between final fetches of a game's boxscore."""
    return corrections.boxscore_corrections(Feeds(spark, feed_dir).boxscore_stats)


def player_shooting_splits(spark: SparkSession, feed_dir: str, by: Sequence[str] = tuple(shots.SPLITS),
                           player_id: str | None = None) -> DataFrame:
    """Each player's shooting by zone, area, range, shot type, action and period, or some of these."""
    f = Feeds(spark, feed_dir)
    return shots.player_shooting_splits(_known_shots(f), _locations(f), by, player_id)


def load_score_timeline(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each game's score timeline from its usable play-by-play payload, written to both layers."""
    wh = _warehouse(spark, warehouse_dir)
    loads.load_both(wh, _timeline(Feeds(spark, feed_dir)), "score_timeline")
    return wh.read("star", "score_timeline")


def lead_tracker(spark: SparkSession, feed_dir: str, game_id: str | None = None) -> DataFrame:
    """Margin and leader at each score change on a game-time axis."""
    return playbyplay.lead_tracker(_timeline(Feeds(spark, feed_dir)), game_id)


def lead_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lead changes, ties and largest leads per game."""
    return playbyplay.lead_changes(_timeline(Feeds(spark, feed_dir)))


def period_line_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points per side per period."""
    return playbyplay.period_line_scores(_events(Feeds(spark, feed_dir)))


def reconcile_final_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Last play-by-play score against final game-log points."""
    f = Feeds(spark, feed_dir)
    return playbyplay.reconcile_final_scores(_events(f), games.final_game_rows(f.game_log))


def load_home_visiting(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Home and visiting team per game inferred from the first-listed known players.

    Written to the normalized home_visiting_team table.
    """
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    sides = materialize(playbyplay.home_visiting(_known_lines(f), _known(f), _events(f)))
    wh.append_new(sides, "normalized", "home_visiting_team")
    return sides


def clutch_shooting(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Field-goal shooting per player in clutch time."""
    f = Feeds(spark, feed_dir)
    return playbyplay.clutch_shooting(_known_shots(f), _events(f))


def _warehouse(spark: SparkSession, warehouse_dir: str | None):
    return Warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse")).create()


def load_team_dimension(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None,
                        logo_template: str = dimensions.DEFAULT_LOGO_TEMPLATE) -> DataFrame:
    """Create missing tables of both layers, load the team list and return the star team dimension."""
    wh = _warehouse(spark, warehouse_dir).create(eager=True)
    loads.load_teams(wh, Feeds(spark, feed_dir).team_records, logo_template)
    star = dimensions.star_teams(wh.read(NORMALIZED, "teams"), wh.read(NORMALIZED, "team_cities"),
                                 wh.read(NORMALIZED, "team_states"))
    wh.append_new(star, STAR, "teams")
    return wh.read(STAR, "teams")


def load_player_dimension(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None,
                          season: str = dimensions.DEFAULT_SEASON,
                          picture_template: str = dimensions.DEFAULT_PICTURE_TEMPLATE) -> DataFrame:
    """Current players on league teams, written to both layers; violating rows go to a side table."""
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    loads.load_players(wh, dimensions.player_dimension_raw(f.player_index, f.team_records, season,
                                                           picture_template))
    return dimensions.player_dimension(f.player_index, f.team_records, season, picture_template)


def conform_rejects(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Player dimension values that break the declared types or lengths.

    Rows without any are loaded; the others go to a side table.
    """
    f = Feeds(spark, feed_dir)
    loads.load_players(_warehouse(spark, warehouse_dir), dimensions.player_dimension_raw(f.player_index, f.team_records))
    return quality.conform_violations(dimensions.player_dimension_raw(f.player_index, f.team_records))


def duplicate_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Natural-key values repeated in each landed feed."""
    return quality.duplicate_key_report(Feeds(spark, feed_dir))


def orphan_reference_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Child key values with no parent row between landed feeds."""
    return quality.orphan_reference_report(Feeds(spark, feed_dir))


def player_dimension_history(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Versions of each player's team and roster status, with new index snapshots merged into the stored history."""
    return merges.merge_player_history(_warehouse(spark, warehouse_dir), Feeds(spark, feed_dir).player_index)


def _refreshed(spark: SparkSession, feed_dir: str, warehouse_dir: str | None, upto: str, **kw):
    """A warehouse refreshed from empty through step ``upto``."""
    wh = _warehouse(spark, warehouse_dir)
    f = Feeds(spark, feed_dir)
    as_of = kw.get("as_of", refresh.DEFAULT_AS_OF)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    refresh.refresh_games(wh, f, as_of, kw.get("lookback_days", 0))
    if upto == "games":
        return wh
    refresh.refresh_boxscores(wh, f)
    if upto == "boxscores":
        return wh
    refresh.refresh_game_players(wh, kw.get("exclude", refresh.DEFAULT_EXCLUDED_GAMES))
    if upto == "game_players":
        return wh
    refresh.refresh_score_timeline(wh, f)
    if upto == "score_timeline":
        return wh
    refresh.refresh_shot_events(wh, f, kw.get("max_games"))
    return wh


def refresh_games(spark: SparkSession, feed_dir: str, as_of=None, lookback_days: int = 0,
                  warehouse_dir: str | None = None) -> DataFrame:
    """New games after the latest loaded date, up to ``as_of`` (games table after the run)."""
    wh = _refreshed(spark, feed_dir, warehouse_dir, "games", as_of=as_of or refresh.DEFAULT_AS_OF,
                    lookback_days=lookback_days)
    return wh.read("star", "games")


def refresh_boxscores(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Boxscores of loaded games that had none (boxscores table after the run)."""
    wh = _refreshed(spark, feed_dir, warehouse_dir, "boxscores")
    return wh.read("star", "boxscores").select(
        "game_id", "player_id", "homeoraway", "starter", "played", "pts", "fgm", "fga", "fg3m",
        "fg3a", "ftm", "fta", "reb", F.col("assists").alias("ast"), "minutes_played")


def refresh_game_players(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The game-player bridge after a refresh."""
    return _refreshed(spark, feed_dir, warehouse_dir, "game_players").read("star", "game_players")


def refresh_score_timeline(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Score timelines of loaded games after a refresh."""
    return _refreshed(spark, feed_dir, warehouse_dir, "score_timeline").read("star", "score_timeline")


def refresh_shot_events(spark: SparkSession, feed_dir: str, max_games: int | None = None,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Shot events of loaded games after a refresh (whole games, up to ``max_games``)."""
    wh = _refreshed(spark, feed_dir, warehouse_dir, "game_events", max_games=max_games)
    return wh.read("star", "game_events")


def nightly_refresh(spark: SparkSession, feed_dir: str, as_of=None,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Run the five refresh steps in order and report each target table's row count."""
    wh = _refreshed(spark, feed_dir, warehouse_dir, "game_events", as_of=as_of or refresh.DEFAULT_AS_OF)
    return refresh.table_counts(wh)


def backlog_report(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Loaded games still waiting in each step after a full refresh."""
    return refresh.backlog(_refreshed(spark, feed_dir, warehouse_dir, "game_events"))


def shot_worklist(spark: SparkSession, feed_dir: str, max_games: int | None = None) -> DataFrame:
    """Shot requests (game, player, team) still needed, capped to whole games."""
    return refresh.shot_worklist(Feeds(spark, feed_dir), max_games=max_games)


def _stream_dirs(spark: SparkSession, warehouse_dir: str | None, checkpoint_dir: str | None):
    root = warehouse_dir or new_run_dir(spark, "stream")
    return root, checkpoint_dir or f"{root}/_checkpoints"


def stream_shot_events(spark: SparkSession, feed_dir: str, landing_dir: str | None = None,
                       warehouse_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Shot attempts loaded by a file stream over the landed shot chart (events table after it)."""
    root, ck = _stream_dirs(spark, warehouse_dir, checkpoint_dir)
    wh = _warehouse(spark, root)
    known = _known(Feeds(spark, feed_dir))
    streams.run_stream(streams.feed_stream(spark, landing_dir or feed_dir, "shot_chart", landing_dir is not None),
                       streams.shot_events_handler(wh, Feeds(spark, landing_dir or feed_dir), known), f"{ck}/shot_chart")
    return wh.read("star", "game_events")


def stream_score_timeline(spark: SparkSession, feed_dir: str, landing_dir: str | None = None,
                          warehouse_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Score timelines kept current by a stream over landed play-by-play payloads."""
    root, ck = _stream_dirs(spark, warehouse_dir, checkpoint_dir)
    streams.run_stream(streams.feed_stream(spark, landing_dir or feed_dir, "pbp_payloads", landing_dir is not None),
                       streams.score_timeline_handler(spark, root), f"{ck}/pbp_payloads")
    return streams.timeline_table(spark, root).current().drop("fetched_at")


def stream_boxscores(spark: SparkSession, feed_dir: str, landing_dir: str | None = None,
                     warehouse_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Final boxscore lines upserted by a stream over landed boxscore documents."""
    root, ck = _stream_dirs(spark, warehouse_dir, checkpoint_dir)
    known = _known(Feeds(spark, feed_dir))
    streams.run_stream(streams.feed_stream(spark, landing_dir or feed_dir, "boxscore_docs", landing_dir is not None),
                       streams.boxscores_handler(spark, root, known), f"{ck}/boxscore_docs")
    return streams.boxscore_tables(spark, root)[0].current().drop("fetched_at")


def stream_live_leads(spark: SparkSession, feed_dir: str, landing_dir: str | None = None,
                      warehouse_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Per-game lead state kept current by a stream over landed play-by-play payloads."""
    root, ck = _stream_dirs(spark, warehouse_dir, checkpoint_dir)
    streams.run_stream(streams.feed_stream(spark, landing_dir or feed_dir, "pbp_payloads", landing_dir is not None),
                       streams.live_leads_handler(spark, root), f"{ck}/pbp_payloads")
    return streams.leads_table(spark, root).current().drop("fetched_at")


def stream_refresh(spark: SparkSession, feed_dir: str, landing_dir: str | None = None, as_of=None,
                   warehouse_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """The star layer kept current by streams over the landed feeds; row count per table."""
    root, ck = _stream_dirs(spark, warehouse_dir, checkpoint_dir)
    wh = _warehouse(spark, root)
    streams.stream_refresh(spark, landing_dir or feed_dir, wh, ck, as_of or refresh.DEFAULT_AS_OF,
                           per_feed_folder=landing_dir is not None)
    return refresh.table_counts(wh)


def adhoc_sql(spark: SparkSession, feed_dir: str, sql: str | None = None) -> DataFrame:
    """Answer a SQL question over the star tables (published as views over the feeds)."""
    star.register_star_views(spark, feed_dir)
    return spark.sql(sql or star.DEFAULT_QUESTION)


def create_warehouse_schema(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create every declared table of both layers, load the team and player dimensions into
    them, and return the catalog: one row per column with its type, rules and table row count."""
    root = warehouse_dir
    if root is None:
        root = new_run_dir(spark, "warehouse")
    _warehouse(spark, root).create(eager=True)
    load_team_dimension(spark, feed_dir, root)
    load_player_dimension(spark, feed_dir, root)
    wh = Warehouse(spark, root)
    rows = []
    for t in TABLES:
        schema = spark.createDataFrame([], t.ddl).schema
        refs = {c: f"{tbl}.{pc[0]}" for cols, tbl, pc in t.references for c in cols}
        for f_ in schema.fields:
            rows.append((t.layer, t.name, f_.name, f_.dataType.simpleString(),
                         f_.name not in t.not_null, f_.name in t.keys, t.lengths.get(f_.name),
                         refs.get(f_.name)))
    catalog = spark.createDataFrame(rows, "layer string, table_name string, column_name string, "
                                          "data_type string, nullable boolean, is_key boolean, "
                                          "max_length int, references string")
    counts = None
    for t in TABLES:
        c = wh.read(t.layer, t.name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.layer).alias("layer"), F.lit(t.name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return catalog.join(counts, ["layer", "table_name"], "left")


def merge_boxscore_refetches(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Boxscore lines upserted so each game holds its newest final fetch (table after merging)."""
    root = warehouse_dir or new_run_dir(spark, "merge")
    table = merges.boxscore_line_table(spark, root)
    merges.merge_boxscore_fetches(table, Feeds(spark, feed_dir).boxscore_docs)
    return table.current().select("game_id", "player_id", "fetched_at", "pts", "reb", "ast")


def win_probability_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Home win probability at each score change, trained on finished games."""
    f = Feeds(spark, feed_dir)
    tracker = playbyplay.lead_tracker(_timeline(f))
    return models.win_probability_model(tracker, games.game_results(_final_rows(f)))


def player_similarity(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """Each known player's k most similar players by zone mix and per-game production."""
    f = Feeds(spark, feed_dir)
    zoned = shots.with_zones(_known_shots(f), _locations(f))
    played = _player_rows(f).filter(F.col("p.played") == "1")
    return similarity.nearest_players(similarity.player_features(zoned, played, _known(f)), k)


def shot_location_clusters(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """Up to k shot hot spots per known player: centre and shots of each."""
    return clusters.shot_clusters(_known_shots(Feeds(spark, feed_dir)), k)


def team_four_factors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Effective shooting, turnover, offensive-rebound and free-throw rates per team game."""
    return games.team_four_factors(_final_rows(Feeds(spark, feed_dir)))


def player_game_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Game score of each played player game and its rank within the game."""
    return boxscores.player_game_scores(_player_rows(Feeds(spark, feed_dir)))


def lineup_plus_minus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points for and against every five-man unit, from substitutions and the play-by-play score."""
    f = Feeds(spark, feed_dir)
    return lineups.lineup_plus_minus(f.lineup_changes, _events(f))


def with_without_player(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each team's record and mean margin with and without each listed player."""
    f = Feeds(spark, feed_dir)
    return lineups.with_without_player(games.game_results(_final_rows(f)), boxscores.final_player_lines(f.boxscore_stats), _known(f))


def load_shot_responses(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Shot attempts from raw responses, one per requested player and game (events table after the load).

    Failed and malformed responses and rows go to a side table with a reason.  New court locations
    are added before the events, from the shots of all players.
    """
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir)
    wh.set_aside(responses.rejected_responses(f.shot_responses), "shot_responses")
    rows = materialize(responses.response_shots(f.shot_responses))
    wh.append_new(shots.location_dimension(rows), STAR, "shot_locations")
    loads.load_both(wh, shots.shot_events(rows, _known(f)), "game_events")
    return wh.read(STAR, "game_events")


def _dashboard(spark: SparkSession, feed_dir: str, game_id: str | None) -> dict[str, DataFrame]:
    jobs = (lead_tracker, shot_chart_detail, shot_density, team_fg_percentages, player_fg_percentages, game_boxscore, player_stat_lines)
    datasets = {job.__name__: job(spark, feed_dir, game_id=game_id) for job in jobs}
    datasets["player_fg_percentages"] = datasets["player_fg_percentages"].where("game_id != 'ALL'")
    return datasets


def game_dashboard(spark: SparkSession, feed_dir: str, game_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the seven dashboard datasets, of all games or one, and return each one's rows per game.

    ``dashboard.read_dataset`` then reads one game without opening the files of others.
    """
    root = out_dir or new_run_dir(spark, "dashboard")
    datasets = _dashboard(spark, feed_dir, game_id)
    dashboard.write_datasets(datasets, root)
    return dashboard.dataset_sizes({name: dashboard.read_dataset(spark, root, rows, name) for name, rows in datasets.items()})


def star_catalog(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every column of the refreshed star tables with its type, the table's rows and the column's nulls."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    load_team_dimension(spark, feed_dir, root)
    load_player_dimension(spark, feed_dir, root)
    wh = _refreshed(spark, feed_dir, root, "game_events")
    return star.column_profile({t.name: wh.read(STAR, t.name) for t in TABLES if t.layer == STAR})


def player_name_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every name of every player in the form in which typed names are looked up."""
    f = Feeds(spark, feed_dir)
    return names.name_index(names.landed_names(f.player_index, f.shot_chart, f.boxscore_docs))


def find_players(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """The players whose name is ``name``, typed in any case, without accents or exact punctuation."""
    return names.find_players(player_name_index(spark, feed_dir), name)


def player_shooting_change(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each player's shooting by court zone beside the season before, whose shots landed as raw responses."""
    f = Feeds(spark, feed_dir)
    return seasons.shooting_change(responses.response_shots(f.shot_responses), f.shot_chart)


def player_impact_ratings(spark: SparkSession, feed_dir: str, penalty: float = 1000.0) -> DataFrame:
    """Each player's effect on the margin per 100 chances, adjusted for the nine others on court."""
    f = Feeds(spark, feed_dir)
    return impact.impact_ratings(f.lineup_changes, _events(f), penalty)


def compact_landed_feeds(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the landed feeds into rows that refreshes still need and an archive; rows per feed and game."""
    return compaction.compact_feeds(spark, feed_dir, out_dir or new_run_dir(spark, "compacted"))


def initial_load(spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fill the normalized layer from the landed feeds and migrate it to the star; rows per table.

    Rows of games or players that aren't loaded stay out.  Players with texts over the declared
    length are loaded all the same, since their games depend on them.
    """
    f = Feeds(spark, feed_dir)
    wh = _warehouse(spark, warehouse_dir).create(eager=True)
    loads.load_teams(wh, f.team_records)
    wh.append_new(dimensions.player_dimension(f.player_index, f.team_records), NORMALIZED, "players")
    loads.load_season_games(wh, games.season_games(_final_rows(f)), whole_games=True)
    facts = {"boxscores": boxscores.boxscore_lines(_known_lines(f)), "injury_report": boxscores.injury_lines(_known_lines(f, full=True)),
             "score_timeline": _timeline(f), "game_events": shots.shot_events(f.shot_chart, _known(f))}
    for name, rows in facts.items():
        wh.append_new(loads.referenced(wh, rows, name), NORMALIZED, name)
    locations = materialize(_locations(f))
    for attribute in loads.LOCATION_ATTRIBUTES:
        wh.append_new(locations, NORMALIZED, attribute)
    loads.migrate_to_star(wh)
    migrated = [t for t in TABLES if t.layer == NORMALIZED or t.name in loads.MIGRATED]
    return union_all_by_name([
        wh.read(t.layer, t.name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.layer).alias("layer"), F.lit(t.name).alias("table_name"), "row_count") for t in migrated])
