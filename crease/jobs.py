"""Runnable jobs: each reads the stored tables of a location and returns one report.

Every function takes ``(spark, location)``, where ``location`` is a folder holding
``matches.parquet``, ``deliveries.parquet``, ``ball_feed.parquet``, ``source_lines.parquet``
and ``team_aliases.parquet``. Reports with parameters run with their defaults here; call the
report functions in ``crease.plans`` directly for other values. Jobs that must store what they
produce take an optional ``out`` folder, which defaults to a folder under the session's shared
checkpoint folder (see ``crease.workspace``). Tables and reports go to a new folder on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import operators as ops
from crease.operators.cleaning import clean_ball_table as clean_balls
from crease.operators.repair import repair_matches
from crease.operators.venues import canonical_venues as venue_names
from crease.plans import batting, bowling, careers, catalog, dashboard, models, phases, players, publish, scoring, stands, teams
from crease.sources import conform_deliveries, conform_matches, delimited
from crease.sources.tables import (
    BALL_KEY,
    DELIVERY_TYPES,
    MATCH_TYPES,
    by_match,
    load_tables,
    read_aliases,
    read_deliveries,
    read_feed,
    read_matches,
    read_source_lines,
    read_table,
    table_path,
    write_table,
    write_tables,
)
from crease.streaming import feed
from crease.workspace import new_folder, work_folder

# Players the parameterised lookups run for by default: the busiest batter of the league
# and the bowler who bowled to that batter most, resolved from the data at run time.
DEFAULT_BATTER = "ZQ Varnholt"

# What bowling figures are made of.
BOWLING_COLUMNS = ("bowler", "total_runs", "is_wicket", "dismissal_kind")


def _distinct_balls(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """``columns`` of each ball once: innings that were loaded twice repeat their balls.

    The balls of a match are brought together first: a task then holds the matches of its share only,
    not the distinct balls of a whole file, and figures per match need no further shuffle.
    """
    balls = read_deliveries(spark, location).select(*BALL_KEY, *columns)
    return by_match(balls, balls.count()).distinct()


def _cleaned(spark: SparkSession, location: str) -> DataFrame:
    return ops.clean_match_table(read_matches(spark, location), read_aliases(spark, location))


def _cleaned_balls(spark: SparkSession, location: str) -> DataFrame:
    return clean_balls(read_deliveries(spark, location), read_aliases(spark, location))


# Load checks


def orphan_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Balls of unknown matches, with a warning; found once, stored, and returned from there."""
    target = new_folder(spark, "orphan_deliveries")
    write_table(ops.orphan_deliveries(read_matches(spark, location), read_deliveries(spark, location)), target)
    found = spark.read.parquet(target)
    ops.warn_on_orphans(found)
    return found


def matches_without_balls(spark: SparkSession, location: str) -> DataFrame:
    return ops.matches_without_balls(read_matches(spark, location), read_deliveries(spark, location))


def duplicate_ball_rows(spark: SparkSession, location: str) -> DataFrame:
    return ops.duplicate_ball_rows(read_deliveries(spark, location))


def match_id_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return ops.match_id_conflicts(read_matches(spark, location))


# Cleaning


def flag_match_issues(spark: SparkSession, location: str) -> DataFrame:
    return ops.flag_match_issues(read_matches(spark, location), read_aliases(spark, location))


def normalize_match_text(spark: SparkSession, location: str) -> DataFrame:
    return ops.normalize_match_text(read_matches(spark, location))


def canonical_teams(spark: SparkSession, location: str) -> DataFrame:
    return ops.canonical_teams(read_matches(spark, location), read_aliases(spark, location))


def dedupe_matches(spark: SparkSession, location: str) -> DataFrame:
    return ops.dedupe_matches(read_matches(spark, location), read_aliases(spark, location))


def clean_match_table(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the cleaned match table to its own folder and return it, read back from there.

    The raw table is only read. Reading the stored result back also cuts the lineage, so
    reports built on it do not recompute the cleaning.
    """
    target = f"{new_folder(spark, 'clean_match_table', out)}/matches"
    write_table(_cleaned(spark, location), target)
    return spark.read.parquet(target)


def clean_ball_table(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the cleaned ball table to its own folder and return it, read back from there."""
    target = f"{new_folder(spark, 'clean_ball_table', out)}/deliveries"
    write_table(clean_balls(read_deliveries(spark, location), read_aliases(spark, location)), target)
    return spark.read.parquet(target)


def canonical_venues(spark: SparkSession, location: str) -> DataFrame:
    return venue_names(read_matches(spark, location))


def repaired_match_table(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the cleaned match table with lost values restored to its own folder and return it from there."""
    target = f"{new_folder(spark, 'repaired_match_table', out)}/matches"
    write_table(repair_matches(_cleaned(spark, location), _cleaned_balls(spark, location)), target)
    return spark.read.parquet(target)


# Reports over cleaned balls


def batter_vs_phase_strike_rate(spark: SparkSession, location: str) -> DataFrame:
    return phases.batter_phase_rates(_cleaned_balls(spark, location))


def death_over_specialists(spark: SparkSession, location: str) -> DataFrame:
    return phases.death_over_specialists(_cleaned_balls(spark, location))


def dashboard_cube(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.dashboard_cube(_cleaned(spark, location), _cleaned_balls(spark, location))


def wicket_partnerships(spark: SparkSession, location: str) -> DataFrame:
    return stands.wicket_partnerships(_cleaned_balls(spark, location))


def team_strength(spark: SparkSession, location: str) -> DataFrame:
    return models.team_strength(repair_matches(_cleaned(spark, location), _cleaned_balls(spark, location)))


def chase_win_chance(spark: SparkSession, location: str) -> DataFrame:
    return models.chase_win_chance(_cleaned(spark, location), _cleaned_balls(spark, location))


def player_team_history(spark: SparkSession, location: str) -> DataFrame:
    return careers.player_team_history(_cleaned(spark, location), _cleaned_balls(spark, location))


def player_run_values(spark: SparkSession, location: str) -> DataFrame:
    return careers.player_run_values(_cleaned(spark, location), _cleaned_balls(spark, location))


def batting_average_ranges(spark: SparkSession, location: str) -> DataFrame:
    return models.batting_average_ranges(_cleaned_balls(spark, location))


# Shared transforms


def team_appearances(spark: SparkSession, location: str) -> DataFrame:
    return ops.team_appearances(read_matches(spark, location))


def team_form(spark: SparkSession, location: str) -> DataFrame:
    return ops.team_form(read_matches(spark, location))


def batting_totals(spark: SparkSession, location: str) -> DataFrame:
    return ops.batting_totals(read_deliveries(spark, location))


def bowling_totals(spark: SparkSession, location: str) -> DataFrame:
    return ops.bowling_totals(read_deliveries(spark, location))


def deliveries_with_phase(spark: SparkSession, location: str) -> DataFrame:
    return ops.deliveries_with_phase(read_deliveries(spark, location))


def partnership_innings(spark: SparkSession, location: str) -> DataFrame:
    return ops.partnership_innings(read_deliveries(spark, location))


def innings_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return ops.innings_scorecard(read_deliveries(spark, location))


def batter_match_scores(spark: SparkSession, location: str) -> DataFrame:
    return ops.batter_match_scores(read_deliveries(spark, location))


# Team reports


def team_wins(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_wins(read_matches(spark, location))


def team_matches_played(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_matches_played(read_matches(spark, location))


def toss_impact(spark: SparkSession, location: str) -> DataFrame:
    return teams.toss_impact(read_matches(spark, location))


def toss_impact_by_season(spark: SparkSession, location: str) -> DataFrame:
    return teams.toss_impact_by_season(read_matches(spark, location))


def team_momentum(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_momentum(read_matches(spark, location))


def team_performance(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_performance(read_matches(spark, location))


def team_standings(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_standings(read_matches(spark, location))


def cleaned_team_wins(spark: SparkSession, location: str) -> DataFrame:
    return teams.cleaned_team_wins(_cleaned(spark, location))


def cleaned_team_matches_played(spark: SparkSession, location: str) -> DataFrame:
    return teams.cleaned_team_matches_played(_cleaned(spark, location))


def cleaned_team_standings(spark: SparkSession, location: str) -> DataFrame:
    return teams.cleaned_team_standings(_cleaned(spark, location))


def team_head_to_head(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_head_to_head(_cleaned(spark, location))


def season_points_table(spark: SparkSession, location: str) -> DataFrame:
    return teams.season_points_table(_cleaned(spark, location))


def venue_toss_advantage(spark: SparkSession, location: str) -> DataFrame:
    return teams.venue_toss_advantage(_cleaned(spark, location))


def chase_success_by_venue(spark: SparkSession, location: str) -> DataFrame:
    return teams.chase_success_by_venue(_cleaned(spark, location))


# Batting reports


def top_run_scorers(spark: SparkSession, location: str) -> DataFrame:
    return batting.top_run_scorers(read_deliveries(spark, location))


def batter_profiles(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_profiles(read_deliveries(spark, location))


def batter_performance_index(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_performance_index(read_deliveries(spark, location))


def batting_partnerships(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_partnerships(read_deliveries(spark, location))


def dismissal_patterns(spark: SparkSession, location: str) -> DataFrame:
    return batting.dismissal_patterns(read_deliveries(spark, location))


def batter_season_profiles(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_season_profiles(_cleaned(spark, location), read_deliveries(spark, location))


# Bowling reports


def top_wicket_takers(spark: SparkSession, location: str) -> DataFrame:
    return bowling.top_wicket_takers(read_deliveries(spark, location))


def bowler_phase_economy(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_phase_economy(read_deliveries(spark, location))


def bowler_phase_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_phase_effectiveness(read_deliveries(spark, location))


def bowler_season_phase_economy(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_season_phase_economy(_cleaned(spark, location), read_deliveries(spark, location))


def bowler_match_figures(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_match_figures(_distinct_balls(spark, location, *BOWLING_COLUMNS))


def best_bowling_figures(spark: SparkSession, location: str) -> DataFrame:
    return bowling.best_bowling_figures(_distinct_balls(spark, location, *BOWLING_COLUMNS))


def batter_milestones(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_milestones(_cleaned(spark, location), _distinct_balls(spark, location, "batter", "batsman_runs"))


# Scoring reports


def season_match_counts(spark: SparkSession, location: str) -> DataFrame:
    return scoring.season_match_counts(read_matches(spark, location))


def city_scoring(spark: SparkSession, location: str) -> DataFrame:
    return scoring.city_scoring(read_matches(spark, location), read_deliveries(spark, location))


def season_scoring_trend(spark: SparkSession, location: str) -> DataFrame:
    return scoring.season_scoring_trend(read_matches(spark, location), read_deliveries(spark, location))


def season_summary(spark: SparkSession, location: str) -> DataFrame:
    return scoring.season_summary(read_matches(spark, location), read_deliveries(spark, location))


def season_over_season(spark: SparkSession, location: str) -> DataFrame:
    return scoring.season_over_season(read_matches(spark, location), read_deliveries(spark, location))


def venue_scoring(spark: SparkSession, location: str) -> DataFrame:
    return scoring.venue_scoring(_cleaned(spark, location), read_deliveries(spark, location))


def deduped_season_summary(spark: SparkSession, location: str) -> DataFrame:
    return scoring.deduped_season_summary(_cleaned(spark, location), read_deliveries(spark, location))


def season_phase_run_rates(spark: SparkSession, location: str) -> DataFrame:
    return scoring.season_phase_run_rates(_cleaned(spark, location), read_deliveries(spark, location))


def dismissal_kinds_by_season(spark: SparkSession, location: str) -> DataFrame:
    return scoring.dismissal_kinds_by_season(_cleaned(spark, location), read_deliveries(spark, location))


# Approximate reports


def approx_batters_per_season(spark: SparkSession, location: str) -> DataFrame:
    return ops.approx_batters_per_season(read_matches(spark, location), read_deliveries(spark, location))


def approx_innings_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return ops.approx_innings_total_quantiles(read_matches(spark, location), read_deliveries(spark, location))


def approx_top_batters_by_balls(spark: SparkSession, location: str) -> DataFrame:
    return ops.approx_top_batters_by_balls(read_deliveries(spark, location))


# Player lookups


def busiest_opponent(deliveries: DataFrame, batter: str) -> str | None:
    """The bowler who bowled most balls to ``batter`` (ties by name); one small aggregate."""
    row = (
        deliveries.filter(F.col("batter") == F.lit(batter))
        .groupBy("bowler")
        .agg(F.count(F.lit(1)).alias("balls"))
        .orderBy(F.desc("balls"), F.asc("bowler"))
        .select("bowler")
        .first()
    )
    return None if row is None else row["bowler"]


def head_to_head(spark: SparkSession, location: str, batter: str = DEFAULT_BATTER, bowler: str | None = None) -> DataFrame:
    deliveries = read_deliveries(spark, location)
    if bowler is None:
        bowler = busiest_opponent(deliveries, batter) or ""
    return players.head_to_head(deliveries, batter, bowler)


def head_to_head_all_pairs(spark: SparkSession, location: str) -> DataFrame:
    return players.head_to_head_all_pairs(read_deliveries(spark, location))


def player_batting_profile(spark: SparkSession, location: str, player: str = DEFAULT_BATTER) -> DataFrame:
    return players.player_batting_profile(read_deliveries(spark, location), player)


def player_bowling_profile(spark: SparkSession, location: str, player: str | None = None) -> DataFrame:
    deliveries = read_deliveries(spark, location)
    if player is None:
        player = busiest_opponent(deliveries, DEFAULT_BATTER) or ""
    return players.player_bowling_profile(deliveries, player)


def player_profiles_all(spark: SparkSession, location: str) -> DataFrame:
    return players.player_profiles_all(read_deliveries(spark, location))


# Raw export files


def _ingest(spark: SparkSession, location: str, kind: str, out: str | None) -> DataFrame:
    """Load new and changed ``kind`` export files into the stored table, and return its rows."""
    types = MATCH_TYPES if kind == "matches" else DELIVERY_TYPES
    loaded = loaded_tables(spark, location, out)
    lines = read_source_lines(spark, location)
    delimited.load_files(lines, f"/{kind}_", types, table_path(loaded, kind))
    present = lines.select("file_name").distinct()
    return read_table(spark, loaded, kind).select("file_name", "line_no", *types).join(present, "file_name", "left_semi")


def loaded_tables(spark: SparkSession, location: str, out: str | None = None) -> str:
    """Folder of the tables loaded from the export files of ``location``; ``load_tables`` reads them."""
    return work_folder(spark, "loaded", out, key=location)


def ingest_match_files(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the match export files, store typed rows and quarantined lines per file, return the rows."""
    return _ingest(spark, location, "matches", out)


def ingest_delivery_files(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the ball export files, store typed rows and quarantined lines per file, return the rows."""
    return _ingest(spark, location, "deliveries", out)


def rejected_source_lines(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the lines that ingestion rejects to a quarantine folder and return them."""
    rejected = delimited.rejected_source_lines(read_source_lines(spark, location))
    target = new_folder(spark, "rejected_lines", out)
    write_table(rejected, target)
    return spark.read.parquet(target)


def import_tables(spark: SparkSession, location: str, out: str | None = None) -> str:
    """Load the export files, add them to the stored tables, clean both and return the folder that has them.

    Any report over cleaned tables can read them there with ``load_tables``. Files that were loaded
    before are not parsed again, and rejected lines stay in quarantine. Balls that a line does not
    place (no match, innings, over or ball) are left out. Older tables in other folders stay as they are.
    """
    return _add_imported(spark, location, ingest_match_files(spark, location, out), out)


def _add_imported(spark: SparkSession, location: str, imported: DataFrame, out: str | None) -> str:
    matches, deliveries = load_tables(spark, location)
    aliases = read_aliases(spark, location)
    new_balls = conform_deliveries(ingest_delivery_files(spark, location, out)).dropna(subset=list(BALL_KEY))
    all_matches, all_balls = matches.unionByName(conform_matches(imported)), deliveries.unionByName(new_balls)
    folder = new_folder(spark, "tables", out)
    write_tables(ops.clean_match_table(all_matches, aliases), clean_balls(all_balls, aliases), folder)
    return folder


def import_to_season_report(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """From raw export files to the season report over old and imported matches together."""
    imported = ingest_match_files(spark, location, out)
    matches, balls = load_tables(spark, _add_imported(spark, location, imported, out))
    return scoring.season_report(matches, balls, imported)


# Live feed


def live_ball_dedup(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    state = feed.feed_state(spark, location, out)
    feed.run_event_dedup(spark, location, state)
    return feed.distinct_events(spark, state)


def live_innings_scores(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    state = feed.feed_state(spark, location, out)
    feed.run_ball_versions(spark, location, state)
    return feed.innings_scores(feed.present_balls(spark, state))


def live_bowler_figures(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    state = feed.feed_state(spark, location, out)
    feed.run_ball_versions(spark, location, state)
    return feed.bowler_figures(feed.present_balls(spark, state))


def live_run_rate_windows(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    state = feed.feed_state(spark, location, out)
    return feed.run_rate_windows(spark, location, state)


def live_chase_chances(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Every live chase ball by ball with the chance to win, learned from the stored matches."""
    state = feed.feed_state(spark, location, out)
    feed.run_ball_versions(spark, location, state)
    return models.live_chase_chances(feed.present_balls(spark, state), chase_win_chance(spark, location))


def late_feed_events(spark: SparkSession, location: str) -> DataFrame:
    return feed.late_feed_events(read_feed(spark, location))


def feed_merge_into_deliveries(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply new feed events to the stored merged ball table, and return that table."""
    state = feed.feed_state(spark, location, out)
    feed.run_ball_versions(spark, location, state)
    # The reduced versions are read by several steps of the merge: store them once.
    current = new_folder(spark, "current_versions", state)
    write_table(feed.current_versions(spark, state), current)
    feed.store_merged(read_deliveries(spark, location), spark.read.parquet(current), table_path(state, "deliveries"))
    return read_deliveries(spark, state)


def live_season_summary(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Season overview over stored and live balls; the merged balls are summed up without storing them."""
    state = feed.feed_state(spark, location, out)
    feed.run_ball_versions(spark, location, state)
    merged = feed.merge_into_deliveries(read_deliveries(spark, location), feed.current_versions(spark, state))
    return scoring.season_summary(read_matches(spark, location), merged)


# SQL access and publishing


def register_report_views(spark: SparkSession, location: str) -> DataFrame:
    return catalog.register_report_views(spark, read_matches(spark, location), read_deliveries(spark, location))


def publish_reports(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the seventeen reports to a new folder of their own; earlier ones stay as they are."""
    folder = new_folder(spark, "reports", out)
    return publish.publish_reports(spark, read_matches(spark, location), read_deliveries(spark, location), folder)


# Reference SQL (DuckDB) for the lookups as these jobs run them: the default batter, and the
# bowler who bowled most balls to that batter (ties by name).
_OPPONENT_SQL = f"""
(SELECT bowler FROM deliveries WHERE batter = '{DEFAULT_BATTER}'
 GROUP BY bowler ORDER BY COUNT(*) DESC, bowler LIMIT 1)
"""

DEFAULT_HEAD_TO_HEAD_SQL = players.head_to_head_sql(DEFAULT_BATTER, "@").replace("'@'", _OPPONENT_SQL)
DEFAULT_BATTING_PROFILE_SQL = players.player_profile_sql(DEFAULT_BATTER)[0]
DEFAULT_BOWLING_PROFILE_SQL = players.player_profile_sql("@")[1].replace("'@'", _OPPONENT_SQL)
