import pytest

from courtlake import jobs
from courtlake.plans import dimensions, quality
from courtlake.warehouse.store import Warehouse
from conftest import assert_matches_sql, rows_of

CASES = [
    ("load_player_dimension", dimensions.PLAYER_DIMENSION_SQL),
    ("conform_rejects", quality.CONFORM_REJECTS_SQL),
    ("duplicate_key_report", quality.DUPLICATE_KEY_REPORT_SQL),
    ("orphan_reference_report", quality.ORPHAN_REFERENCE_REPORT_SQL),
    ("player_dimension_history", dimensions.PLAYER_DIMENSION_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_team_dimension_loads_both_layers(spark, sf_dir, tmp_path):
    root = str(tmp_path / "wh")
    out = jobs.load_team_dimension(spark, sf_dir, root)
    assert_matches_sql(out, sf_dir, dimensions.TEAM_DIMENSION_SQL)
    again = jobs.load_team_dimension(spark, sf_dir, root)
    assert again.count() == 30
    wh = Warehouse(spark, root)
    assert wh.count("normalized", "team_cities") == 30
    assert wh.count("normalized", "team_states") == 30


def test_team_without_city_is_absent_from_star(spark):
    teams = spark.createDataFrame([("1", "A", "AAA", "a", 1990, "u"), ("2", "B", "BBB", "b", 1991, "v")],
                                  "team_id string, full_name string, abbreviation string, nickname string, "
                                  "year_founded int, team_url_logo string")
    cities = spark.createDataFrame([("1", "X")], "team_id string, team_city string")
    states = spark.createDataFrame([("1", "S"), ("2", "T")], "team_id string, team_state string")
    assert [r.team_id for r in dimensions.star_teams(teams, cities, states).collect()] == ["1"]


def test_conform_flags_long_text_and_out_of_range(spark):
    # Made-up player rows that break the declared limits.
    raw = spark.createDataFrame(
        [("1", "x" * 21, "ok", 2000, 120.5), ("2", "short", "ok", 70000, 10.0), ("3", None, None, None, None)],
        "player_id string, player_last_name string, country string, draft_year int, pts double")
    for c in ("player_first_name", "jersey_number", "position", "player_height", "player_weight", "college"):
        raw = raw.withColumn(c, raw.country)
    for c in ("draft_round", "draft_number"):
        raw = raw.withColumn(c, raw.draft_year.cast("int") * 0)
    for c in ("reb", "ast"):
        raw = raw.withColumn(c, raw.pts * 0)
    got = rows_of(quality.conform_violations(raw))
    assert got == [("1", "player_last_name", "x" * 21, "too_long"), ("1", "pts", "120.5", "out_of_range"),
                   ("2", "draft_year", "70000", "out_of_range")]
    good, _ = quality.split_conforming(raw)
    assert [r.player_id for r in good.collect()] == ["3"]


def test_snapshots_merged_in_any_order_give_one_history(spark, tmp_path):
    import datetime as dt
    from itertools import permutations
    from courtlake.plans import merges
    from courtlake.warehouse.store import Warehouse
    ddl, d = "PERSON_ID bigint, TEAM_ID bigint, ROSTER_STATUS int, snapshot_date date", dt.date
    batches = [[(1, 10, 1, d(2025, 1, 1)), (1, 10, 1, d(2025, 2, 1)), (2, 20, 1, d(2025, 1, 1))],
               [(1, 11, 1, d(2025, 1, 15)), (1, 10, 1, d(2025, 2, 1))],  # splits what looked like one version
               [(1, None, 0, d(2025, 3, 1))]]
    full = dimensions.player_history(spark.createDataFrame([row for batch in batches for row in batch], ddl))
    expected = rows_of(full)
    assert len(expected) == 5
    for at, order in enumerate(list(permutations(batches))[::2]):
        wh = Warehouse(spark, str(tmp_path / str(at)))
        for batch in order:
            merged = merges.merge_player_history(wh, spark.createDataFrame(batch, ddl))
        assert rows_of(merged) == expected
        assert rows_of(merges.merge_player_history(wh, spark.createDataFrame(batches[0], ddl))) == expected
