"""Opponent-adjusted team ratings (simple rating system).

For team t, m_t is its mean point margin and o_t the mean rating of its opponents, one count
per game.  Ratings solve r_t = m_t + o_t with mean zero.  Spark reduces the games to, per
season, each team's margin sum and game count and the number of games between each pair of
teams; a season's system is then at most (teams x teams) entries, and every season is solved
in its own task by fixed-point iteration.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside executors' Python workers; they are shipped with the
# plan by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATING_SCHEMA = "season string, team_id string, avg_margin double, sos double, rating double"


def _edges(results: DataFrame) -> DataFrame:
    """One row per team per game: season, team_id, opp_id, margin."""
    return results.select(
        "season",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("visiting_team_id").alias("opp_id"),
                     F.col("margin").cast("double").alias("margin")),
            F.struct(F.col("visiting_team_id").alias("team_id"), F.col("home_team_id").alias("opp_id"),
                     (-F.col("margin")).cast("double").alias("margin")),
        )).alias("e")).select("season", "e.*")


def solve_ratings(pdf: pd.DataFrame, tol: float = 1e-12, max_iter: int = 100_000) -> pd.DataFrame:
    """Solve one season's system given per-pair game counts and per-team margin sums."""
    teams = sorted(set(pdf["team_id"]) | set(pdf["opp_id"].dropna()))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    games = np.zeros(n)
    margin = np.zeros(n)
    weights = np.zeros((n, n))
    for row in pdf.itertuples(index=False):
        i, j = idx[row.team_id], idx[row.opp_id]
        weights[i, j] += row.games
        games[i] += row.games
        margin[i] += row.margin_sum
    m = margin / games
    a = weights / games[:, None]
    r = m - m.mean()
    for _ in range(max_iter):
        nxt = m + a @ r
        nxt -= nxt.mean()
        if np.max(np.abs(nxt - r)) < tol:
            r = nxt
            break
        r = nxt
    else:
        # Periodic schedules can make the plain iteration oscillate; solve directly instead.
        system = np.vstack([np.eye(n) - a, np.ones((1, n))])
        r = np.linalg.lstsq(system, np.append(m, 0.0), rcond=None)[0]
    season = pdf["season"].iloc[0]
    return pd.DataFrame({"season": season, "team_id": teams, "avg_margin": m,
                         "sos": a @ r, "rating": r})


def team_srs_ratings(results: DataFrame) -> DataFrame:
    """Ratings per season and team from game results with a ``season`` column."""
    pairs = (_edges(results).groupBy("season", "team_id", "opp_id")
             .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin_sum")))
    return pairs.groupBy("season").applyInPandas(_solve_season, RATING_SCHEMA)


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    return solve_ratings(pdf)
