"""Player names, shooting change between seasons, and impact ratings against a plain least-squares fit."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from courtlake import jobs, schemas
from courtlake.plans import impact, names, playbyplay, seasons


def plain_chances(changes, events):
    """Players on both sides and the margin gained at every chance, replayed one event at a time."""
    met = []
    for game_id, rows in events.items():
        newest = {}
        for row in sorted(changes[game_id], key=lambda row: row.fetched_at):
            newest[row.TEAM_ID, row.EVENTNUM] = row
        ordered, lead = sorted(newest.values(), key=lambda row: row.EVENTNUM), 0
        for num, kind, score in rows:
            margin = 0
            if score is not None:
                visitor, home = (int(part) for part in score.split("-"))
                margin, lead = home - visitor - lead, home - visitor
            court = {"Home": set(), "Away": set()}
            for row in ordered:
                if row.EVENTNUM < num:
                    held = set() if row.EVENTMSGTYPE == 12 else court[row.SIDE] - set(row.PLAYERS_OUT)
                    court[row.SIDE] = held | set(row.PLAYERS_IN)
            if kind in (1, 2, 3, 5) and all(len(players) == 5 for players in court.values()):
                met.append((court["Home"], court["Away"], margin))
    return met


def plain_ratings(met, penalty):
    """The same fit over single chances: the penalty is a row per player that asks for a rating of zero."""
    players = sorted(set().union(*[home | visiting for home, visiting, _ in met]))
    place = {player: at for at, player in enumerate(players)}
    rows = np.zeros((len(met) + len(players), len(players) + 1))
    for at, (home, visiting, _) in enumerate(met):
        rows[at, [place[p] for p in home]], rows[at, [place[p] for p in visiting]], rows[at, -1] = 1, -1, 1
    rows[len(met):, :-1] = np.eye(len(players)) * penalty ** 0.5
    fitted = np.linalg.lstsq(rows, np.array([m for *_, m in met] + [0] * len(players), float), rcond=None)[0]
    seen = np.abs(rows[:len(met), :-1]).sum(axis=0)
    return {str(p): (int(seen[at]), 100 * fitted[at]) for p, at in place.items()}


@pytest.mark.parametrize("penalty", [1000.0, 10.0])
def test_impact_equals_a_plain_fit(spark, small_dir, penalty):
    changes, events = defaultdict(list), defaultdict(dict)
    for row in spark.read.parquet(f"{small_dir}/lineup_changes.parquet").collect():
        changes[row.GAME_ID].append(row)
    for row in playbyplay.usable_events(spark.read.parquet(f"{small_dir}/pbp_payloads.parquet")).collect():
        events[row.game_id][row.row_ord] = (int(row.EVENTNUM), int(row.EVENTMSGTYPE), row.SCORE)
    events = {game: [rows[at] for at in sorted(rows)] for game, rows in events.items()}
    expected = plain_ratings(plain_chances(changes, events), penalty)
    got = {row.player_id: (row.chances, row.impact) for row in jobs.player_impact_ratings(spark, small_dir, penalty).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    for player, (n, value) in expected.items():
        assert got[player][0] == n and abs(got[player][1] - value) < 1e-6


def test_impact_without_chances(spark):
    changes = spark.createDataFrame([], schemas.FEED_DDL["lineup_changes"])
    events = spark.createDataFrame([], "game_id string, row_ord int, EVENTNUM string, EVENTMSGTYPE string, SCORE string")
    assert impact.impact_ratings(changes, events).count() == 0
    with pytest.raises(ValueError):
        impact.impact_ratings(changes, events, penalty=0)


def test_impact_of_many_players(spark):
    """Pairs are never laid out as a table of all players by all players, which would take 29 GB here."""
    games = 6_000
    players = lambda side: F.transform(F.sequence(F.lit(0), F.lit(4)), lambda place: F.col("id") * 10 + 5 * side + place)
    met = spark.range(games).select(players(0).alias("home"), players(1).alias("visiting"), (F.col("id") % 3).cast("int").alias("margin"))
    rated = {int(row.player_id): row.impact for row in impact.solve_impact(impact.shared_chances(met), 40.0).collect()}
    assert len(rated) == 10 * games
    for player, value in rated.items():
        sign = 1 if player % 10 < 5 else -1
        assert abs(value - sign * 100 * (player // 10 % 3 - 1) / (10 + 40)) < 1e-6


def test_shooting_change_matches_result_sql(spark, sf_dir):
    assert_matches_sql(jobs.player_shooting_change(spark, sf_dir), sf_dir, seasons.PLAYER_SHOOTING_CHANGE_SQL)


def test_shooting_change_by_hand(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Made-up shots: one corrected by a later fetch, one in a preseason game, and a player of one season only.
    columns = "GAME_ID string, GAME_EVENT_ID int, PLAYER_ID long, SHOT_ZONE_BASIC string, SHOT_MADE_FLAG int, fetched_at timestamp"
    before = spark.createDataFrame([("0021", 1, 7, "Paint", 0, early), ("0021", 1, 7, "Paint", 1, late), ("0011", 1, 7, "Paint", 0, early)], columns)
    now = spark.createDataFrame([("0022", 1, 7, "Paint", 0, early), ("0022", 2, 7, "Arc", 1, early), ("0022", 3, 8, "Arc", 1, early)], columns)
    got = {tuple(row) for row in seasons.shooting_change(before, now).collect()}
    assert got == {("7", "Paint", 1, 1, 1, 0, 1.0, 0.0, 1.0, 0.5, -1.0, -0.5), ("7", "Arc", 0, 0, 1, 1, None, 1.0, 0.0, 0.5, None, 0.5)}


@pytest.mark.parametrize("typed,form", [("  Luka DONČIĆ ", "luka doncic"), ("O'Neal, Jr.", "o neal jr"), ("Łukasz Søren-Đoković", "lukasz soren dokovic"),
                                        ("...", ""), (None, ""), ("İlkay Işık 3", "ilkay isik 3")])
def test_search_form(spark, typed, form):
    assert spark.createDataFrame([(typed,)], "name string").select(names.search_form("name")).first()[0] == form


def test_every_player_is_found(spark, small_dir):
    index = jobs.player_name_index(spark, small_dir).persist()
    ids = defaultdict(set)
    for row in index.collect():
        ids[row.search_name].add(row.player_id)
    assert {(row.search_name, row.namesakes) for row in index.collect()} == {(name, len(found)) for name, found in ids.items()}
    shooters = {(row.PLAYER_NAME, str(row.PLAYER_ID)) for row in spark.read.parquet(f"{small_dir}/shot_chart.parquet").collect()}
    for name, player_id in sorted(shooters)[:5]:
        for typed in (name.upper(), f" {unicodedata.normalize('NFD', name)} "):
            assert player_id in {row.player_id for row in names.find_players(index, typed).collect()}
    index.unpersist()
