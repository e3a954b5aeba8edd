"""Physical plans of the analytics jobs: no cross products, no row-at-a-time Python."""

import contextlib
import io

import pytest

from courtlake import jobs

# Jobs that return a lazy plan without writing anything first.
PLANNED = [
    "top_scorers", "top_average_scorers", "player_fg_percentages", "game_boxscore", "player_stat_lines",
    "season_player_totals", "player_rolling_scoring", "absence_summary", "double_doubles", "bench_scoring",
    "scoring_sources", "boxscores_computed", "player_team_spells", "game_results", "team_standings",
    "team_stats_computed", "team_efficiency", "team_four_factors", "back_to_back_splits",
    "reconcile_team_points", "null_violation_report", "shooting_by_zone", "shot_chart_detail", "shot_density",
    "team_fg_percentages", "court_region_tags", "player_zone_vs_league", "shot_distance_profile",
    "location_zone_conflicts", "make_streaks", "player_shot_share", "shot_distance_percentiles",
    "approx_distinct_shooters", "approx_top_locations", "reconcile_shots_boxscores", "decode_pbp_payloads",
    "quarantine_bad_payloads", "lead_tracker", "lead_changes", "period_line_scores", "reconcile_final_scores",
    "clutch_shooting", "conform_rejects", "duplicate_key_report", "orphan_reference_report",
    "player_dimension_history", "player_game_scores", "shot_worklist", "team_srs_ratings",
    "shot_location_clusters", "player_similarity",
]
# Grouped pandas functions are allowed only where a bounded group is solved in Python.
PANDAS_ALLOWED = {"team_srs_ratings", "shot_location_clusters"}


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cross_product_or_row_udf(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "Physical Plan" in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_ALLOWED:
        assert "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan


def test_building_a_dimension_join_starts_no_job(spark, small_dir):
    from courtlake import jobs
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("dimension-join", "plan only")
    try:
        jobs.top_scorers(spark, small_dir)
        assert len(tracker.getJobIdsForGroup("dimension-join")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
