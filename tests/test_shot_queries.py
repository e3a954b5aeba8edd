import math

import pytest

from courtlake import jobs
from courtlake.plans import shots
from conftest import assert_matches_sql, duck, rows_of

CASES = [
    ("player_shooting_splits", shots.PLAYER_SHOOTING_SPLITS_SQL),
    ("shooting_by_zone", shots.SHOOTING_BY_ZONE_SQL),
    ("shot_chart_detail", shots.SHOT_CHART_DETAIL_SQL),
    ("shot_density", shots.SHOT_DENSITY_SQL),
    ("team_fg_percentages", shots.TEAM_FG_PERCENTAGES_SQL),
    ("court_region_tags", shots.COURT_REGION_TAGS_SQL),
    ("player_zone_vs_league", shots.PLAYER_ZONE_VS_LEAGUE_SQL),
    ("shot_distance_profile", shots.SHOT_DISTANCE_PROFILE_SQL),
    ("load_shot_events", shots.LOAD_SHOT_EVENTS_SQL),
    ("load_shot_locations", shots.LOAD_SHOT_LOCATIONS_SQL),
    ("location_zone_conflicts", shots.LOCATION_ZONE_CONFLICTS_SQL),
    ("make_streaks", shots.MAKE_STREAKS_SQL),
    ("player_shot_share", shots.PLAYER_SHOT_SHARE_SQL),
    ("approx_distinct_shooters", shots.APPROX_DISTINCT_SHOOTERS_SQL),
    ("reconcile_shots_boxscores", shots.RECONCILE_SHOTS_BOXSCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_percentiles_within_rank_error(spark, sf_dir):
    con = duck(sf_dir)
    dist = {}
    for zone, d in con.execute(
            "SELECT SHOT_ZONE_BASIC, SHOT_DISTANCE FROM shot_chart QUALIFY row_number() OVER "
            "(PARTITION BY GAME_ID, GAME_EVENT_ID ORDER BY fetched_at DESC) = 1").fetchall():
        dist.setdefault(zone, []).append(d)
    got = jobs.shot_distance_percentiles(spark, sf_dir).collect()
    assert {r.zone for r in got} == set(dist)
    for r in got:
        values = dist[r.zone]
        n = len(values)
        assert r.shots == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in values) >= q * n - 0.01 * n
            assert sum(x < v for x in values) <= q * n + 0.01 * n


def test_top_locations_are_the_most_shot(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(((x, y), c) for x, y, c in con.execute(
        "SELECT LOC_X, LOC_Y, count(*) FROM (SELECT * FROM shot_chart QUALIFY row_number() OVER "
        "(PARTITION BY GAME_ID, GAME_EVENT_ID ORDER BY fetched_at DESC) = 1) GROUP BY 1, 2").fetchall())
    n = sum(exact.values())
    got = jobs.approx_top_locations(spark, sf_dir).collect()
    assert len(got) == min(20, len(exact))
    assert len({(r.loc_x, r.loc_y) for r in got}) == len(got)
    kth = sorted(exact.values(), reverse=True)[19]
    for r in got:
        assert abs(r.attempts - exact[(r.loc_x, r.loc_y)]) <= 0.001 * n
    reported = {(r.loc_x, r.loc_y) for r in got}
    for loc, c in exact.items():
        if c > kth + 0.002 * n:
            assert loc in reported


def test_shot_make_model_beats_base_rate_and_is_calibrated(spark, sf_dir):
    out = jobs.shot_make_model(spark, sf_dir)
    con = duck(sf_dir)
    truth = dict(((g, str(e)), (m, z)) for g, e, m, z in con.execute(
        "SELECT GAME_ID, GAME_EVENT_ID, SHOT_MADE_FLAG, SHOT_ZONE_BASIC FROM shot_chart").fetchall())
    rows = out.collect()
    assert len(rows) == len({k for k in truth})
    train = [(truth[(r.game_id, r.event_id)], r.p_made) for r in rows if not r.in_test]
    test = [(truth[(r.game_id, r.event_id)], r.p_made) for r in rows if r.in_test]
    assert all(0.0 <= r.p_made <= 1.0 for r in rows)
    base = sum(t[0][0] for t in train) / len(train)

    def logloss(pairs, p_of):
        return -sum(math.log(p_of(p)) if t[0] == 1 else math.log(1 - p_of(p)) for t, p in pairs) / len(pairs)

    assert logloss(test, lambda p: p) < logloss(test, lambda p: base)
    zones = {}
    for (made, zone), p in train:
        zones.setdefault(zone, []).append((made, p))
    for zone, vals in zones.items():
        if len(vals) >= 500:
            observed = sum(m for m, _ in vals) / len(vals)
            assert abs(sum(p for _, p in vals) / len(vals) - observed) <= 0.03


def test_export_shots_csv_round_trips(spark, sf_dir, tmp_path):
    out = jobs.export_shots_csv(spark, sf_dir, str(tmp_path / "shots"))
    src = spark.read.parquet(f"{sf_dir}/shot_chart.parquet").select(*jobs.EXPORT_COLUMNS)
    assert rows_of(out) == rows_of(src)
    assert out.filter("GAME_ID LIKE '00%'").count() == src.filter("GAME_ID LIKE '00%'").count()
