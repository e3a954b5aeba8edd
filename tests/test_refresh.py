import pytest
from pyspark.sql import functions as F

from courtlake import jobs
from conftest import rows_of


def test_worklist_cap_keeps_whole_games(spark, sf_dir):
    full = jobs.shot_worklist(spark, sf_dir)
    capped = jobs.shot_worklist(spark, sf_dir, max_games=2)
    games = sorted({r.game_id for r in full.collect()})[:2]
    assert rows_of(capped) == rows_of(full.filter(F.col("game_id").isin(games)))
