import pytest

from courtlake import jobs
from courtlake.plans import boxscores, corrections
from conftest import assert_matches_sql

CASES = [
    ("boxscore_corrections", corrections.BOXSCORE_CORRECTIONS_SQL),
    ("boxscores_from_events", corrections.BOXSCORES_FROM_EVENTS_SQL),
    ("top_scorers", boxscores.TOP_SCORERS_SQL),
    ("top_average_scorers", boxscores.TOP_AVERAGE_SCORERS_SQL),
    ("player_fg_percentages", boxscores.PLAYER_FG_PERCENTAGES_SQL),
    ("game_boxscore", boxscores.GAME_BOXSCORE_SQL),
    ("player_stat_lines", boxscores.PLAYER_STAT_LINES_SQL),
    ("season_player_totals", boxscores.SEASON_PLAYER_TOTALS_SQL),
    ("player_rolling_scoring", boxscores.PLAYER_ROLLING_SCORING_SQL),
    ("absence_summary", boxscores.ABSENCE_SUMMARY_SQL),
    ("double_doubles", boxscores.DOUBLE_DOUBLES_SQL),
    ("bench_scoring", boxscores.BENCH_SCORING_SQL),
    ("scoring_sources", boxscores.SCORING_SOURCES_SQL),
    ("boxscores_computed", boxscores.BOXSCORES_COMPUTED_SQL),
    ("load_boxscores", boxscores.LOAD_BOXSCORES_SQL),
    ("load_injury_report", boxscores.LOAD_INJURY_REPORT_SQL),
    ("player_team_spells", boxscores.PLAYER_TEAM_SPELLS_SQL),
    ("player_game_scores", boxscores.PLAYER_GAME_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)
