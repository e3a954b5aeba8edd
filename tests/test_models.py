import math

import numpy as np

from courtlake import jobs
from courtlake.plans import clusters, shots, similarity
from courtlake.sources.feeds import Feeds


def test_win_probability_beats_base_rate_on_held_out_games(spark, sf_dir):
    out = jobs.win_probability_model(spark, sf_dir)
    results = {r.game_id: r.home_pts > r.visitor_pts for r in jobs.game_results(spark, sf_dir).collect()}
    rows = [r for r in out.collect() if r.game_id in results]
    assert all(0.0 <= r.p_home_win <= 1.0 for r in rows)
    train = [results[r.game_id] for r in rows if not r.in_test]
    test = [(results[r.game_id], r.p_home_win) for r in rows if r.in_test]
    base = sum(train) / len(train)

    def loss(pairs, f):
        return -sum(math.log(f(p)) if y else math.log(1 - f(p)) for y, p in pairs) / len(pairs)

    assert loss(test, lambda p: p) < loss(test, lambda p: base)
    late_leads = [r.p_home_win for r in rows if r.elapsed_seconds and r.elapsed_seconds > 2700 and r.margin >= 10]
    assert late_leads and min(late_leads) > 0.8


def _features(spark, sf_dir):
    f = Feeds(spark, sf_dir)
    known = jobs._known(f)
    zoned = shots.with_zones(jobs._known_shots(f), jobs._locations(f))
    played = jobs._player_rows(f).filter("p.played = '1'")
    return similarity.player_features(zoned, played, known)


def test_similarity_equals_brute_force(spark, sf_dir):
    feats = _features(spark, sf_dir)
    got = similarity.nearest_players(feats, 5).collect()
    rows = feats.collect()
    ids = [r.player_id for r in rows]
    mat = np.array([r.features for r in rows])
    d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
    by_player = {}
    for r in got:
        by_player.setdefault(r.player_id, []).append(r)
    assert set(by_player) == set(ids)
    for i, pid in enumerate(ids):
        expected = sorted(d[i, j] for j in range(len(ids)) if j != i)[:5]
        mine = sorted(by_player[pid], key=lambda r: r.rank)
        assert [round(r.distance, 9) for r in mine] == [round(x, 9) for x in expected]
        assert [r.rank for r in mine] == list(range(1, len(expected) + 1))


def test_slow_clusters_settle():
    x = np.arange(1000.0)
    centres, labels = clusters.weighted_kmeans(x, np.zeros(1000), np.ones(1000), 20)
    assert np.allclose(centres[:, 0], [x[labels == c].mean() for c in range(20)])


def test_clusters_are_a_fixed_point_and_keep_every_shot(spark, sf_dir):
    f = Feeds(spark, sf_dir)
    known_shots = jobs._known_shots(f)
    out = clusters.shot_clusters(known_shots, k=4)
    per_player = {r.player_id: r["count"] for r in known_shots.groupBy("player_id").count().collect()}
    totals = {}
    centres = {}
    for r in out.collect():
        totals[r.player_id] = totals.get(r.player_id, 0) + r.shots
        centres.setdefault(r.player_id, []).append((r.cluster, r.center_x, r.center_y, r.shots))
    assert totals == per_player
    assert all(len(c) <= 4 for c in centres.values())
    pts = clusters.location_weights(known_shots).collect()
    sums = {}
    for p in pts:
        cs = sorted(centres[p.player_id])
        best = min(cs, key=lambda c: ((c[1] - p.x) ** 2 + (c[2] - p.y) ** 2, c[0]))
        key = (p.player_id, best[0])
        sx, sy, sw = sums.get(key, (0.0, 0.0, 0))
        sums[key] = (sx + p.w * p.x, sy + p.w * p.y, sw + p.w)
    for pid, cs in centres.items():
        for cl, cx, cy, n in cs:
            if (pid, cl) in sums:
                sx, sy, sw = sums[(pid, cl)]
                assert sw == n
                assert abs(sx / sw - cx) < 1e-3 and abs(sy / sw - cy) < 1e-3
