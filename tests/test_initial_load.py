"""The whole initial load, and feeds without replaced rows that load the same tables."""

from __future__ import annotations

import pytest

from courtlake import jobs
from courtlake.sources import compaction
from courtlake.sources.feeds import feed_path, read_feed
from courtlake.warehouse.store import Warehouse
from courtlake.warehouse.tables import NORMALIZED, STAR, TABLES


def counts(df) -> dict:
    return {(row.layer, row.table_name): row.row_count for row in df.collect()}


def test_initial_load(spark, small_dir, tmp_path):
    loaded = counts(jobs.initial_load(spark, small_dir, str(tmp_path)))
    assert len(loaded) == 20
    wh = Warehouse(spark, str(tmp_path))
    assert loaded[NORMALIZED, "players"] == jobs.load_player_dimension(spark, small_dir).count()
    for name in ("teams", "games", "players", "team_game_stats"):
        assert loaded[NORMALIZED, name] == loaded[STAR, name] > 0
    known = {name: {row[0] for row in wh.read(NORMALIZED, name).select(key).collect()} for name, key in (("games", "game_id"), ("players", "player_id"))}
    for name in ("boxscores", "injury_report", "game_events"):
        expected = {tuple(row) for row in getattr(jobs, "load_shot_events" if name == "game_events" else f"load_{name}")(spark, small_dir)
                    .select("game_id", "player_id").collect() if row.game_id in known["games"] and row.player_id in known["players"]}
        assert {tuple(row) for row in wh.read(NORMALIZED, name).select("game_id", "player_id").collect()} == expected != set()
    for t in TABLES:
        if t.layer == NORMALIZED and any(parent == "games" for _, parent, _ in t.references):
            assert {row.game_id for row in wh.read(NORMALIZED, t.name).select("game_id").distinct().collect()} <= known["games"]
    assert counts(jobs.initial_load(spark, small_dir, str(tmp_path))) == loaded


@pytest.fixture(scope="module")
def compacted(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("compacted"))
    report = jobs.compact_landed_feeds(spark, small_dir, out).collect()
    for feed in ("team_records", "player_index"):
        read_feed(spark, small_dir, feed).write.parquet(feed_path(f"{out}/kept", feed))
    return out, report


def test_compaction_loses_no_row(spark, small_dir, compacted):
    out, report = compacted
    for feed in compaction.COMPACTED_FEEDS:
        landed, kept, archived = (read_feed(spark, folder, feed) for folder in (small_dir, f"{out}/kept", f"{out}/archived"))
        both = kept.union(archived)
        assert both.exceptAll(landed).isEmpty() and landed.exceptAll(both).isEmpty()
        assert sum(row.rows_landed for row in report if row.feed == feed) == landed.count()
        assert sum(row.rows_kept for row in report if row.feed == feed) == kept.count()
    assert any(row.rows_kept < row.rows_landed for row in report)
    again = jobs.compact_landed_feeds(spark, f"{out}/kept").collect()
    assert all(row.rows_kept == row.rows_landed for row in again)


def test_compacted_feeds_load_the_same_tables(spark, small_dir, compacted, tmp_path):
    stored = []
    for name, feeds in (("all", small_dir), ("kept", f"{compacted[0]}/kept")):
        jobs.nightly_refresh(spark, feeds, warehouse_dir=str(tmp_path / name))
        stored.append(Warehouse(spark, str(tmp_path / name)))
    for t in TABLES:
        if t.layer == STAR:
            before, after = (wh.read(t.layer, t.name) for wh in stored)
            assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty(), t.name
