from pyspark.sql import functions as F

from courtlake import jobs
from courtlake.plans import merges
from courtlake.warehouse.store import Warehouse
from courtlake.warehouse.tables import TABLES
from conftest import assert_matches_sql, rows_of


def test_rejected_payloads_are_kept_once_and_good_ones_loaded(spark, sf_dir, tmp_path):
    root = str(tmp_path / "wh")
    for _ in range(2):
        rejected = jobs.quarantine_bad_payloads(spark, sf_dir, root)
        jobs.conform_rejects(spark, sf_dir, root)
    kept = spark.read.parquet(f"{root}/rejects/pbp_payloads")
    assert sorted(map(str, kept.collect())) == sorted(map(str, rejected.distinct().collect()))
    players = spark.read.parquet(f"{root}/rejects/players")
    assert players.count() == players.distinct().count()
    wh = Warehouse(spark, root)
    assert wh.count("star", "score_timeline") == jobs.load_score_timeline(spark, sf_dir).count() > 0
    assert wh.count("star", "players") > 0


def test_merge_boxscore_refetches_matches_sql(spark, sf_dir, tmp_path):
    out = jobs.merge_boxscore_refetches(spark, sf_dir, str(tmp_path / "m"))
    assert_matches_sql(out, sf_dir, merges.MERGE_BOXSCORE_REFETCHES_SQL)


def test_merge_in_batches_and_replay_changes_nothing(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/boxscore_docs.parquet")
    table = merges.boxscore_line_table(spark, str(tmp_path / "m"))
    secs = F.unix_timestamp("fetched_at")
    mid = docs.select(secs.alias("s")).approxQuantile("s", [0.5], 0.0)[0]
    late, early = docs.filter(secs > mid), docs.filter(secs <= mid)
    merges.merge_boxscore_fetches(table, late)
    merges.merge_boxscore_fetches(table, early)
    merges.merge_boxscore_fetches(table, late)
    once = jobs.merge_boxscore_refetches(spark, sf_dir, str(tmp_path / "once"))
    assert rows_of(table.current().select(*once.columns)) == rows_of(once)


def test_adhoc_sql_answers_over_star_views(spark, sf_dir):
    out = jobs.adhoc_sql(spark, sf_dir)
    rows = out.collect()
    assert 0 < len(rows) <= 10
    totals = [r.total_points for r in rows]
    assert totals == sorted(totals, reverse=True)
    n = jobs.adhoc_sql(spark, sf_dir, "SELECT count(*) AS n FROM games").first().n
    assert n == jobs.refresh_games(spark, sf_dir).count()


def test_create_warehouse_schema_declares_every_table(spark, sf_dir, tmp_path):
    cat = jobs.create_warehouse_schema(spark, sf_dir, str(tmp_path / "wh"))
    tables = {(r.layer, r.table_name) for r in cat.collect()}
    assert tables == {(t.layer, t.name) for t in TABLES}
    teams = cat.filter((F.col("layer") == "star") & (F.col("table_name") == "teams")).first()
    assert teams.row_count == 30
    keys = {r.column_name for r in cat.filter("layer = 'star' AND table_name = 'boxscores' AND is_key").collect()}
    assert keys == {"game_id", "player_id"}


def test_initial_load_and_migration_write_both_layers(spark, sf_dir, tmp_path):
    from courtlake.plans import games
    from courtlake.warehouse.store import Warehouse
    root = str(tmp_path / "wh")
    stats = jobs.migrate_star_team_stats(spark, sf_dir, warehouse_dir=root)
    assert_matches_sql(stats, sf_dir, games.MIGRATE_STAR_TEAM_STATS_SQL)
    wh = Warehouse(spark, root)
    assert wh.count("star", "teams") == 30
    assert wh.count("star", "team_game_stats") == stats.count()
    star_games = wh.read("star", "games")
    assert star_games.filter("home_team_id IS NULL OR visiting_team_id IS NULL").count() == 0
    assert star_games.count() == wh.count("normalized", "home_visiting_team")
    rejected = spark.read.parquet(f"{root}/rejects/games")
    assert rejected.count() + wh.count("normalized", "games") == \
        stats.select("game_id").distinct().count()
    assert wh.count("star", "players") == wh.count("normalized", "players")


def test_location_load_writes_five_normalized_tables(spark, sf_dir, tmp_path):
    from courtlake.warehouse.loads import LOCATION_ATTRIBUTES
    from courtlake.warehouse.store import Warehouse
    root = str(tmp_path / "wh")
    star = jobs.load_shot_locations(spark, sf_dir, root)
    wh = Warehouse(spark, root)
    n = star.count()
    for attribute in LOCATION_ATTRIBUTES:
        t = wh.read("normalized", attribute)
        assert t.count() == n
        assert t.select("loc_x", "loc_y").distinct().count() == n
    assert spark.read.parquet(f"{root}/reports/location_zone_conflicts").count() == \
        jobs.location_zone_conflicts(spark, sf_dir).count()
