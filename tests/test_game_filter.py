"""Dashboard jobs narrowed to one game, and the tables that a first load creates."""

from __future__ import annotations

from collections import Counter

import pytest

from courtlake import jobs
from courtlake.warehouse.store import BLOCK, VERSION, Warehouse
from courtlake.warehouse.tables import TABLES

DASHBOARD = [jobs.game_boxscore, jobs.player_stat_lines, jobs.player_fg_percentages, jobs.team_fg_percentages, jobs.shot_density]


@pytest.mark.parametrize("job", DASHBOARD, ids=lambda job: job.__name__)
def test_one_game_equals_its_rows_of_the_full_result(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    game_id = max(row.game_id for row in rows)
    one = job(spark, small_dir, game_id=game_id).collect()
    assert one and Counter(map(str, one)) == Counter(str(row) for row in rows if row.game_id == game_id)


def test_team_load_creates_every_table(spark, small_dir, tmp_path):
    jobs.load_team_dimension(spark, small_dir, warehouse_dir=str(tmp_path))
    wh = Warehouse(spark, str(tmp_path))
    assert all([c for c in spark.read.parquet(wh.path(t.layer, t.name)).columns if c not in (BLOCK, VERSION)] == t.columns for t in TABLES)
