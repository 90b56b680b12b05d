"""Transforms shared by the reports: totals, appearances, cleaning, load checks and sketches."""

from crease.operators.appearances import sides, team_appearances, team_form
from crease.operators.cleaning import (
    canonical_teams,
    clean_match_table,
    dedupe_matches,
    flag_match_issues,
    normalize_match_text,
    normalize_text,
)
from crease.operators.quality import (
    duplicate_ball_rows,
    match_id_conflicts,
    matches_without_balls,
    orphan_deliveries,
    warn_on_orphans,
)
from crease.operators.sketches import (
    approx_batters_per_season,
    approx_innings_total_quantiles,
    approx_top_batters_by_balls,
)
from crease.operators.totals import (
    batter_match_scores,
    batting_totals,
    bowling_totals,
    deliveries_with_phase,
    innings_scorecard,
    partnership_innings,
    per_match_scoring,
)

__all__ = [
    "approx_batters_per_season",
    "approx_innings_total_quantiles",
    "approx_top_batters_by_balls",
    "batter_match_scores",
    "batting_totals",
    "bowling_totals",
    "canonical_teams",
    "clean_match_table",
    "dedupe_matches",
    "deliveries_with_phase",
    "duplicate_ball_rows",
    "flag_match_issues",
    "innings_scorecard",
    "match_id_conflicts",
    "matches_without_balls",
    "normalize_match_text",
    "normalize_text",
    "orphan_deliveries",
    "partnership_innings",
    "per_match_scoring",
    "sides",
    "team_appearances",
    "team_form",
    "warn_on_orphans",
]
