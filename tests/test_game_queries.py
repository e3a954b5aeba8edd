import numpy as np
import pytest

from courtlake import jobs
from courtlake.plans import boxscores, games
from conftest import assert_matches_sql, duck

CASES = [
    ("game_results", games.GAME_RESULTS_SQL),
    ("team_standings", games.TEAM_STANDINGS_SQL),
    ("team_stats_computed", games.TEAM_STATS_COMPUTED_SQL),
    ("team_efficiency", games.TEAM_EFFICIENCY_SQL),
    ("back_to_back_splits", games.BACK_TO_BACK_SPLITS_SQL),
    ("load_season_games", games.LOAD_SEASON_GAMES_SQL),
    ("migrate_star_team_stats", games.MIGRATE_STAR_TEAM_STATS_SQL),
    ("null_violation_report", games.NULL_VIOLATION_REPORT_SQL),
    ("reconcile_team_points", boxscores.RECONCILE_TEAM_POINTS_SQL),
    ("team_four_factors", games.TEAM_FOUR_FACTORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_srs_ratings_solve_the_system(spark, sf_dir):
    """Brute-force check: r_t = m_t + mean opponent rating, ratings centred on zero."""
    got = {r.team_id: r for r in jobs.team_srs_ratings(spark, sf_dir).collect()}
    con = duck(sf_dir)
    res = con.execute(games.GAME_RESULTS_SQL.replace("SELECT h.GAME_ID AS game_id",
                                                     "SELECT h.SEASON_ID AS season_id, h.GAME_ID AS game_id"))
    cols = [d[0] for d in res.description]
    rows = [dict(zip(cols, r)) for r in res.fetchall() if r[0] == "22024"]
    margins, opps = {}, {}
    for g in rows:
        for me, other, m in ((g["home_team_id"], g["visiting_team_id"], g["margin"]),
                             (g["visiting_team_id"], g["home_team_id"], -g["margin"])):
            margins.setdefault(me, []).append(m)
            opps.setdefault(me, []).append(other)
    assert set(got) == set(margins)
    for t, ms in margins.items():
        assert got[t].avg_margin == pytest.approx(np.mean(ms), abs=1e-9)
        sos = np.mean([got[o].rating for o in opps[t]])
        assert got[t].sos == pytest.approx(sos, abs=1e-6)
        assert got[t].rating == pytest.approx(got[t].avg_margin + sos, abs=1e-6)
    assert abs(np.mean([r.rating for r in got.values()])) < 1e-6


def test_team_points_legacy_formula_undercounts_by_fgm(spark, sf_dir):
    new = {(r.game_id, r.team_id): r.pts for r in jobs.team_stats_computed(spark, sf_dir).collect()}
    old = jobs.team_stats_computed(spark, sf_dir, legacy=True)
    con = duck(sf_dir)
    fgm = dict(((g, str(t)), f) for g, t, f in con.execute(
        "SELECT GAME_ID, TEAM_ID, FGM FROM game_log").fetchall())
    for r in old.collect():
        assert new[(r.game_id, r.team_id)] - r.pts == fgm[(r.game_id, r.team_id)]
