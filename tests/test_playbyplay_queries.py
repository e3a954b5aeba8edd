import pytest

from courtlake import jobs
from courtlake.plans import playbyplay
from conftest import assert_matches_sql, rows_of

CASES = [
    ("decode_pbp_payloads", playbyplay.DECODE_PBP_PAYLOADS_SQL),
    ("quarantine_bad_payloads", playbyplay.QUARANTINE_BAD_PAYLOADS_SQL),
    ("load_score_timeline", playbyplay.LOAD_SCORE_TIMELINE_SQL),
    ("lead_tracker", playbyplay.LEAD_TRACKER_SQL),
    ("lead_changes", playbyplay.LEAD_CHANGES_SQL),
    ("period_line_scores", playbyplay.PERIOD_LINE_SCORES_SQL),
    ("reconcile_final_scores", playbyplay.RECONCILE_FINAL_SCORES_SQL),
    ("load_home_visiting", playbyplay.LOAD_HOME_VISITING_SQL),
    ("clutch_shooting", playbyplay.CLUTCH_SHOOTING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_period_sums_equal_last_score(spark, sf_dir):
    periods = jobs.period_line_scores(spark, sf_dir).groupBy("game_id").sum("home_points", "visitor_points")
    last = {r.game_id: (r.pbp_home, r.pbp_visitor) for r in jobs.reconcile_final_scores(spark, sf_dir).collect()}
    for r in periods.collect():
        if last.get(r.game_id, (None, None))[0] is not None:
            assert (r["sum(home_points)"], r["sum(visitor_points)"]) == last[r.game_id]


def test_timeline_has_no_repeated_score_in_a_game(spark, sf_dir):
    t = jobs.load_score_timeline(spark, sf_dir)
    assert t.count() == t.select("game_id", "htm_pts", "vtm_pts").distinct().count()


def _payloads(spark, headers_order):
    # Two made-up fetches of one game whose headers come in different orders.
    names = list(headers_order)
    row1 = {"GAME_ID": "0000000007", "EVENTNUM": "1", "SCORE": None, "PERIOD": "1", "PCTIMESTRING": "12:00"}
    row2 = {"GAME_ID": "0000000007", "EVENTNUM": "2", "SCORE": "0 - 2", "PERIOD": "1", "PCTIMESTRING": "11:40"}
    rows = [[r.get(n) for n in names] for r in (row1, row2)]
    return names, rows


def test_header_order_does_not_matter(spark):
    import datetime as dt
    from courtlake import schemas
    order_a = list(schemas.PBP_FIELDS)
    order_b = list(reversed(schemas.PBP_FIELDS))
    data = []
    for i, order in enumerate((order_a, order_b)):
        names, rows = _payloads(spark, order)
        data.append(("0000000007", dt.datetime(2025, 1, 1, i), 200, "playbyplay",
                     [("PlayByPlay", names, rows)]))
    df = spark.createDataFrame(data, schemas.FEED_DDL["pbp_payloads"])
    out = playbyplay.decode_payloads(df).drop("fetched_at")
    got = rows_of(out)
    assert len(got) == 4
    assert got[0] == got[1] and got[2] == got[3]
    assert rows_of(playbyplay.score_timeline(playbyplay.usable_events(df))) == [
        ("0000000007", 1, "11:40", 2, 0)]
