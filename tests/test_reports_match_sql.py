"""Every report against its reference SQL, on the sf0.01 tables and on a small copy full of
NULLs, repeated rows and repeated keys (the ``odd`` folder beside the scale folders)."""

from __future__ import annotations

import pytest

from compare import assert_same_order, assert_same_rows
from crease import jobs
from crease.operators import appearances, cleaning, quality, repair, totals, venues
from crease.plans import batting, bowling, careers, dashboard, players, scoring, stands, teams
from crease.streaming import feed

CASES = {
    "orphan_deliveries": (jobs.orphan_deliveries, quality.ORPHAN_DELIVERIES_SQL),
    "matches_without_balls": (jobs.matches_without_balls, quality.MATCHES_WITHOUT_BALLS_SQL),
    "duplicate_ball_rows": (jobs.duplicate_ball_rows, quality.DUPLICATE_BALL_ROWS_SQL),
    "match_id_conflicts": (jobs.match_id_conflicts, quality.MATCH_ID_CONFLICTS_SQL),
    "late_feed_events": (jobs.late_feed_events, feed.LATE_FEED_EVENTS_SQL),
    "team_wins": (jobs.team_wins, teams.TEAM_WINS_SQL),
    "team_matches_played": (jobs.team_matches_played, teams.TEAM_MATCHES_PLAYED_SQL),
    "toss_impact": (jobs.toss_impact, teams.TOSS_IMPACT_SQL),
    "toss_impact_by_season": (jobs.toss_impact_by_season, teams.TOSS_IMPACT_BY_SEASON_SQL),
    "top_run_scorers": (jobs.top_run_scorers, batting.TOP_RUN_SCORERS_SQL),
    "top_wicket_takers": (jobs.top_wicket_takers, bowling.TOP_WICKET_TAKERS_SQL),
    "season_match_counts": (jobs.season_match_counts, scoring.SEASON_MATCH_COUNTS_SQL),
    "batter_profiles": (jobs.batter_profiles, batting.BATTER_PROFILES_SQL),
    "bowler_phase_economy": (jobs.bowler_phase_economy, bowling.BOWLER_PHASE_ECONOMY_SQL),
    "city_scoring": (jobs.city_scoring, scoring.CITY_SCORING_SQL),
    "season_scoring_trend": (jobs.season_scoring_trend, scoring.SEASON_SCORING_TREND_SQL),
    "batter_performance_index": (jobs.batter_performance_index, batting.BATTER_PERFORMANCE_INDEX_SQL),
    "team_momentum": (jobs.team_momentum, teams.TEAM_MOMENTUM_SQL),
    "bowler_phase_effectiveness": (jobs.bowler_phase_effectiveness, bowling.BOWLER_PHASE_EFFECTIVENESS_SQL),
    "batting_partnerships": (jobs.batting_partnerships, batting.BATTING_PARTNERSHIPS_SQL),
    "dismissal_patterns": (jobs.dismissal_patterns, batting.DISMISSAL_PATTERNS_SQL),
    "head_to_head": (jobs.head_to_head, jobs.DEFAULT_HEAD_TO_HEAD_SQL),
    "player_batting_profile": (jobs.player_batting_profile, jobs.DEFAULT_BATTING_PROFILE_SQL),
    "player_bowling_profile": (jobs.player_bowling_profile, jobs.DEFAULT_BOWLING_PROFILE_SQL),
    "season_summary": (jobs.season_summary, scoring.SEASON_SUMMARY_SQL),
    "team_performance": (jobs.team_performance, teams.TEAM_PERFORMANCE_SQL),
    "team_standings": (jobs.team_standings, teams.TEAM_STANDINGS_SQL),
    "flag_match_issues": (jobs.flag_match_issues, cleaning.FLAG_MATCH_ISSUES_SQL),
    "normalize_match_text": (jobs.normalize_match_text, cleaning.NORMALIZE_MATCH_TEXT_SQL),
    "canonical_teams": (jobs.canonical_teams, cleaning.CANONICAL_TEAMS_SQL),
    "dedupe_matches": (jobs.dedupe_matches, cleaning.DEDUPE_MATCHES_SQL),
    "team_appearances": (jobs.team_appearances, appearances.TEAM_APPEARANCES_SQL),
    "team_form": (jobs.team_form, appearances.TEAM_FORM_SQL),
    "batting_totals": (jobs.batting_totals, totals.BATTING_TOTALS_SQL),
    "bowling_totals": (jobs.bowling_totals, totals.BOWLING_TOTALS_SQL),
    "deliveries_with_phase": (jobs.deliveries_with_phase, totals.DELIVERIES_WITH_PHASE_SQL),
    "partnership_innings": (jobs.partnership_innings, totals.PARTNERSHIP_INNINGS_SQL),
    "innings_scorecard": (jobs.innings_scorecard, totals.INNINGS_SCORECARD_SQL),
    "batter_match_scores": (jobs.batter_match_scores, totals.BATTER_MATCH_SCORES_SQL),
    "season_over_season": (jobs.season_over_season, scoring.SEASON_OVER_SEASON_SQL),
    "season_phase_run_rates": (jobs.season_phase_run_rates, scoring.SEASON_PHASE_RUN_RATES_SQL),
    "dismissal_kinds_by_season": (jobs.dismissal_kinds_by_season, scoring.DISMISSAL_KINDS_BY_SEASON_SQL),
    "cleaned_team_wins": (jobs.cleaned_team_wins, teams.CLEANED_TEAM_WINS_SQL),
    "cleaned_team_matches_played": (jobs.cleaned_team_matches_played, teams.CLEANED_TEAM_MATCHES_PLAYED_SQL),
    "cleaned_team_standings": (jobs.cleaned_team_standings, teams.CLEANED_TEAM_STANDINGS_SQL),
    "deduped_season_summary": (jobs.deduped_season_summary, scoring.DEDUPED_SEASON_SUMMARY_SQL),
    "batter_season_profiles": (jobs.batter_season_profiles, batting.BATTER_SEASON_PROFILES_SQL),
    "bowler_season_phase_economy": (jobs.bowler_season_phase_economy, bowling.BOWLER_SEASON_PHASE_ECONOMY_SQL),
    "head_to_head_all_pairs": (jobs.head_to_head_all_pairs, players.HEAD_TO_HEAD_ALL_PAIRS_SQL),
    "player_profiles_all": (jobs.player_profiles_all, players.PLAYER_PROFILES_ALL_SQL),
    "team_head_to_head": (jobs.team_head_to_head, teams.TEAM_HEAD_TO_HEAD_SQL),
    "venue_scoring": (jobs.venue_scoring, scoring.VENUE_SCORING_SQL),
    "season_points_table": (jobs.season_points_table, teams.SEASON_POINTS_TABLE_SQL),
    "bowler_match_figures": (jobs.bowler_match_figures, bowling.BOWLER_MATCH_FIGURES_SQL),
    "venue_toss_advantage": (jobs.venue_toss_advantage, teams.VENUE_TOSS_ADVANTAGE_SQL),
    "best_bowling_figures": (jobs.best_bowling_figures, bowling.BEST_BOWLING_FIGURES_SQL),
    "batter_milestones": (jobs.batter_milestones, batting.BATTER_MILESTONES_SQL),
    "chase_success_by_venue": (jobs.chase_success_by_venue, teams.CHASE_SUCCESS_BY_VENUE_SQL),
    "canonical_venues": (jobs.canonical_venues, venues.CANONICAL_VENUES_SQL),
    "dashboard_cube": (jobs.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    "player_team_history": (jobs.player_team_history, careers.PLAYER_TEAM_HISTORY_SQL),
    "wicket_partnerships": (jobs.wicket_partnerships, stands.WICKET_PARTNERSHIPS_SQL),
}

# Jobs that store what they produce; they take an output folder.
STORING = {
    "clean_match_table": (jobs.clean_match_table, cleaning.CLEAN_MATCH_TABLE_SQL),
    "clean_ball_table": (jobs.clean_ball_table, cleaning.CLEAN_BALL_TABLE_SQL),
    "repaired_match_table": (jobs.repaired_match_table, repair.REPAIRED_MATCH_TABLE_SQL),
    "live_ball_dedup": (jobs.live_ball_dedup, feed.LIVE_BALL_DEDUP_SQL),
    "live_innings_scores": (jobs.live_innings_scores, feed.LIVE_INNINGS_SCORES_SQL),
    "live_bowler_figures": (jobs.live_bowler_figures, feed.LIVE_BOWLER_FIGURES_SQL),
    "live_run_rate_windows": (jobs.live_run_rate_windows, feed.LIVE_RUN_RATE_WINDOWS_SQL),
    "feed_merge_into_deliveries": (jobs.feed_merge_into_deliveries, feed.FEED_MERGE_INTO_DELIVERIES_SQL),
    "live_season_summary": (jobs.live_season_summary, feed.LIVE_SEASON_SUMMARY_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {
    "top_run_scorers", "top_wicket_takers", "season_match_counts", "batter_performance_index",
    "batting_partnerships", "dismissal_patterns", "bowler_phase_economy", "bowler_phase_effectiveness",
    "season_over_season", "team_momentum", "city_scoring", "team_standings", "season_points_table",
    "best_bowling_figures",
}

SCALES = ["sf0.01", "odd"]


def _folder(data_dir, scale):
    return data_dir / scale


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    job, query = CASES[name]
    folder = _folder(data_dir, scale)
    df = job(spark, str(folder))
    assert_same_rows(df, folder, query)
    if name in ORDERED:
        assert_same_order(df, folder, query)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STORING))
def test_storing_job_matches_sql(spark, data_dir, scale, name, out_dir):
    job, query = STORING[name]
    folder = _folder(data_dir, scale)
    assert_same_rows(job(spark, str(folder), out=out_dir), folder, query)
