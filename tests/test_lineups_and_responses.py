"""Lineups against a plain replay of the games, raw shot responses, the dashboard and the catalog."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from courtlake import jobs, schemas
from courtlake.plans import dashboard, lineups, playbyplay, responses
from courtlake.warehouse.store import Warehouse


def replayed(changes, scores):
    """Plain replay: one game after the other, event by event."""
    totals = defaultdict(lambda: [set(), 0, 0])
    for game_id, rows in scores.items():
        newest = {}
        for row in changes[game_id]:
            key = row["TEAM_ID"], row["EVENTNUM"]
            if key not in newest or row["fetched_at"] > newest[key]["fetched_at"]:
                newest[key] = row
        ordered, last = sorted(newest.values(), key=lambda row: row["EVENTNUM"]), (0, 0)
        for num, score in rows:
            visitor, home = (int(part) for part in score.split("-"))
            gain, last = (home - last[0], visitor - last[1]), (home, visitor)
            if gain == (0, 0):
                continue
            court = {}
            for row in ordered:
                if row["EVENTNUM"] < num:
                    team = court.setdefault(row["TEAM_ID"], [row["SIDE"], set()])
                    team[1] = set(row["PLAYERS_IN"]) if row["EVENTMSGTYPE"] == 12 else (team[1] - set(row["PLAYERS_OUT"])) | set(row["PLAYERS_IN"])
            for team_id, (side, players) in court.items():
                if len(players) == 5:
                    total = totals[str(team_id), "-".join(map(str, sorted(players)))]
                    total[0].add(game_id)
                    total[1] += gain[0 if side == "Home" else 1]
                    total[2] += gain[1 if side == "Home" else 0]
    return {(*key, len(games), own, other, own - other) for key, (games, own, other) in totals.items()}


def test_lineups_equal_a_plain_replay(spark, sf_dir):
    changes, scores = defaultdict(list), defaultdict(list)
    for row in spark.read.parquet(f"{sf_dir}/lineup_changes.parquet").collect():
        changes[row.GAME_ID].append(row.asDict())
    events = playbyplay.usable_events(spark.read.parquet(f"{sf_dir}/pbp_payloads.parquet")).where("SCORE is not null")
    for row in events.orderBy("game_id", "row_ord").collect():
        scores[row.game_id].append((int(row.EVENTNUM), row.SCORE))
    got = jobs.lineup_plus_minus(spark, sf_dir)
    assert {tuple(row) for row in got.collect()} == replayed(changes, scores)
    assert got.count() > 0


def test_substitutions_by_hand(spark):
    now = dt.datetime(2025, 1, 1)
    # Made-up changes: a repeated player, a wrong early fetch, and a team that seems to have four players.
    rows = [("g", 1, 12, 1, 7, "Away", [1, 2, 3, 4, 5], [], now), ("g", 5, 8, 1, 7, "Away", [6, 2], [1], now),
            ("g", 9, 8, 1, 7, "Away", [9], [2], now), ("g", 9, 8, 1, 7, "Away", [], [2], now + dt.timedelta(hours=1))]
    changes = spark.createDataFrame(rows, schemas.FEED_DDL["lineup_changes"])
    events = spark.createDataFrame([("g", 1, "5", "2 - 0"), ("g", 2, "6", "2 - 3"), ("g", 3, "8", "2 - 3"), ("g", 4, "10", "4 - 3")],
                                   "game_id string, row_ord int, EVENTNUM string, SCORE string")
    got = {tuple(row) for row in lineups.lineup_plus_minus(changes, events).collect()}
    assert got == {("7", "1-2-3-4-5", 1, 2, 0, 2), ("7", "2-3-4-5-6", 1, 0, 3, -3)}


@pytest.mark.parametrize("name,sql", [("with_without_player", lineups.WITH_WITHOUT_PLAYER_SQL),
                                      ("load_shot_responses", responses.LOAD_SHOT_RESPONSES_SQL),
                                      ("reconcile_final_scores", playbyplay.RECONCILE_FINAL_SCORES_SQL)])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_final_scores_by_hand(spark):
    events = spark.createDataFrame([("a", 1, "90 - 99"), ("b", 1, "80 - 70"), ("c", 1, "1 - 2")], "game_id string, row_ord int, SCORE string")
    log = spark.createDataFrame([("a", 1, "AAA vs. BBB", 99), ("a", 2, "BBB @ AAA", 90), ("b", 1, "AAA @ BBB", 80), ("b", 2, "BBB @ AAA", 70),
                                 ("d", 1, "AAA vs. CLB", 50)], "GAME_ID string, TEAM_ID long, MATCHUP string, PTS int")
    got = {tuple(row) for row in playbyplay.reconcile_final_scores(events, log).collect()}
    assert got == {("a", 99, 90, 99, 90, True), ("b", 70, 80, None, None, False), ("c", 2, 1, None, None, False), ("d", None, None, 50, None, False)}


def test_bad_responses_are_set_aside_and_a_second_load_adds_nothing(spark, sf_dir, tmp_path):
    root = str(tmp_path)
    first = rows_of(jobs.load_shot_responses(spark, sf_dir, warehouse_dir=root))
    rejects = spark.read.parquet(f"{root}/rejects/shot_responses")
    reasons = {row.reason for row in rejects.select("reason").distinct().collect()}
    assert {"http_error", "ragged_row"} <= reasons
    n_rejects, n_places = rejects.count(), Warehouse(spark, root).count("star", "shot_locations")
    assert rows_of(jobs.load_shot_responses(spark, sf_dir, warehouse_dir=root)) == first
    assert spark.read.parquet(f"{root}/rejects/shot_responses").count() == n_rejects
    assert Warehouse(spark, root).count("star", "shot_locations") == n_places > 0


def test_dashboard_holds_whole_datasets_and_opens_one_block_for_a_game(spark, small_dir, tmp_path):
    root = str(tmp_path / "dashboard")
    sizes = jobs.game_dashboard(spark, small_dir, out_dir=root).collect()
    per_dataset, games = defaultdict(int), defaultdict(int)
    for row in sizes:
        per_dataset[row.dataset] += row.row_count
        games[row.game_id] += 1
    assert set(games.values()) == {7}
    assert per_dataset["shot_density"] == jobs.shot_density(spark, small_dir).count()
    assert per_dataset["player_fg_percentages"] == jobs.player_fg_percentages(spark, small_dir).where("game_id != 'ALL'").count()
    game_id, full = max(games), jobs.game_boxscore(spark, small_dir)
    one = dashboard.read_dataset(spark, root, full, "game_boxscore", game_id)
    assert rows_of(one) == rows_of(full.where(F.col("game_id") == game_id))
    assert len(one.inputFiles()) >= 1 and "PartitionFilters: [isnotnull(game_block" in one._jdf.queryExecution().toString()
    assert jobs.game_dashboard(spark, small_dir, game_id="0099999999").count() == 0


def test_catalog_counts_equal_the_stored_tables(spark, small_dir, tmp_path):
    root = str(tmp_path)
    listed = jobs.star_catalog(spark, small_dir, warehouse_dir=root).collect()
    wh = Warehouse(spark, root)
    for row in listed:
        if row.table_name in ("players", "boxscores", "games"):
            stored = wh.read("star", row.table_name)
            assert (row.row_count, row.null_count) == (stored.count(), stored.where(F.col(row.column_name).isNull()).count())
            assert dict(stored.dtypes)[row.column_name] == row.data_type
    assert len({row.table_name for row in listed}) == 10


def test_an_append_reads_only_the_blocks_it_touches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = [(f"00224{game:05d}", "1") for game in range(0, 500, 50)]
    wh.append_new(spark.createDataFrame(rows, "game_id string, player_id string"), "star", "game_players")
    late = spark.createDataFrame([("0022400450", "1"), ("0022400451", "1")], "game_id string, player_id string")
    held = wh._current(next(t for t in jobs.TABLES if t.name == "game_players"), wh._blocks(late, next(t for t in jobs.TABLES if t.name == "game_players")))
    scan = next(line for line in held._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [isnotnull(game_block" in line)
    assert "g00224004" in scan and held.count() == 2
    wh.append_new(late, "star", "game_players")
    assert wh.count("star", "game_players") == 11


def test_a_write_of_many_games_makes_few_files(spark, tmp_path):
    wh, ddl = Warehouse(spark, str(tmp_path)), "game_id string, player_id string"
    many = spark.range(0, 20_000, 50).select(F.format_string("00224%05d", "id").alias("game_id"), F.lit("1").alias("player_id"))
    wh.append_new(many, "star", "game_players")
    assert len(spark.read.parquet(wh.path("star", "game_players")).inputFiles()) <= 25
    late = spark.createDataFrame([("0022400450", "1"), ("0022400451", "1"), ("0022419950", "1")], ddl)
    wh.append_new(late, "star", "game_players")  # two of them are held in large blocks
    assert wh.count("star", "game_players") == 401
    wh.append_new(many.union(late), "star", "game_players")  # one is held in a small block
    assert wh.count("star", "game_players") == 401
    wh.replace(spark.createDataFrame([("0022400450", "2")], ddl), late, "star", "game_players")
    assert wh.count("star", "game_players") == 399


def test_replaced_games_hold_only_their_new_rows(spark, tmp_path):
    wh, ddl = Warehouse(spark, str(tmp_path)), "game_id string, player_id string"
    wh.append_new(spark.createDataFrame([("0022400001", "1"), ("0022400001", "2"), ("0022400002", "1")], ddl), "star", "game_players")
    games = spark.createDataFrame([("0022400001",), ("0022400002",)], "game_id string")
    wh.replace(spark.createDataFrame([("0022400001", "3")], ddl), games, "star", "game_players")
    assert rows_of(wh.read("star", "game_players")) == [("0022400001", "3")]
    wh.append_new(spark.createDataFrame([("0022400002", "5"), ("0022400001", "3")], ddl), "star", "game_players")
    assert rows_of(wh.read("star", "game_players")) == [("0022400001", "3"), ("0022400002", "5")]
