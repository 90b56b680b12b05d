"""Scoring reports by season, city, venue and phase.

Every report here groups balls by an attribute of their match. The balls are summed per match
first (``per_match_scoring``) and only those per-match rows are joined to the match table, so
the join and its shuffle carry one row per match instead of one per ball. With a duplicated
match row the per-match sums are repeated once per copy, exactly as a ball-level join repeats
the balls, and the distinct match count is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_four, is_six, r2, r2_decimal, to_double
from crease.operators.totals import deliveries_with_phase, per_match_scoring
from crease import oracle as sql
from crease.operators.cleaning import CLEAN_BALL_TABLE_SQL, CLEAN_MATCH_TABLE_SQL


def season_match_counts(matches: DataFrame) -> DataFrame:
    """Match rows per season label, repeated rows included, ordered by the label as text."""
    return matches.groupBy("season").agg(F.count(F.lit(1)).alias("total_matches")).orderBy("season")


SEASON_MATCH_COUNTS_SQL = "SELECT season, COUNT(*) AS total_matches FROM matches GROUP BY season ORDER BY season"


def _by_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per-match scoring joined to every match row of that id, grouped by season."""
    per_match = per_match_scoring(deliveries)
    rows = matches.select(F.col("id").alias("match_id"), "season")
    return (
        per_match.join(rows, "match_id")
        .groupBy("season")
        .agg(
            F.countDistinct("match_id").alias("total_matches"),
            F.sum("runs").cast("bigint").alias("total_runs"),
            F.sum("sixes").cast("bigint").alias("total_sixes"),
            F.sum("fours").cast("bigint").alias("total_fours"),
            F.sum("wickets").cast("bigint").alias("total_wickets"),
        )
    )


def season_scoring_trend(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs, sixes and fours per season and runs per match, over matches that have balls."""
    return (
        _by_season(matches, deliveries)
        .select(
            "season",
            "total_matches",
            F.col("total_runs").alias("season_total_runs"),
            r2("total_runs", "total_matches").alias("avg_runs_per_match"),
            "total_sixes",
            "total_fours",
        )
        .orderBy("season")
    )


_SEASON_PAIRS_SQL = """
SELECT m.season, COUNT(DISTINCT m.id) AS total_matches, CAST(SUM(d.total_runs) AS BIGINT) AS total_runs,
       COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS total_sixes,
       COUNT(*) FILTER (WHERE d.batsman_runs = 4) AS total_fours,
       COUNT(*) FILTER (WHERE d.is_wicket = 1) AS total_wickets
FROM {matches} m JOIN deliveries d ON m.id = d.match_id
GROUP BY m.season
"""

SEASON_SCORING_TREND_SQL = f"""
SELECT season, total_matches, total_runs AS season_total_runs,
       {sql.r2('total_runs', 'total_matches')} AS avg_runs_per_match, total_sixes, total_fours
FROM ({_SEASON_PAIRS_SQL.format(matches='matches')})
ORDER BY season
"""


def season_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Season overview: matches, runs, runs per match, sixes, fours and all wickets."""
    return _by_season(matches, deliveries).select(
        "season",
        "total_matches",
        "total_runs",
        r2("total_runs", "total_matches").alias("avg_runs_per_match"),
        "total_sixes",
        "total_fours",
        "total_wickets",
    )


SEASON_SUMMARY_SQL = f"""
SELECT season, total_matches, total_runs, {sql.r2('total_runs', 'total_matches')} AS avg_runs_per_match,
       total_sixes, total_fours, total_wickets
FROM ({_SEASON_PAIRS_SQL.format(matches='matches')})
"""

DEDUPED_SEASON_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT season, total_matches, total_runs, {sql.r2('total_runs', 'total_matches')} AS avg_runs_per_match,
       total_sixes, total_fours, total_wickets
FROM ({_SEASON_PAIRS_SQL.format(matches='c')})
"""


def season_over_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """season_scoring_trend plus the previous season's runs per match and the change.

    The window runs over the per-season rows (one per season label), so its single partition
    is as small as the number of seasons. The change is taken between the rounded values in
    decimals, so it is exact to two places.
    """
    trend = _by_season(matches, deliveries).select(
        "season",
        "total_matches",
        F.col("total_runs").alias("season_total_runs"),
        r2_decimal("total_runs", "total_matches").alias("avg_dec"),
        "total_sixes",
        "total_fours",
    )
    previous = F.lag("avg_dec").over(Window.orderBy("season"))
    return (
        trend.withColumn("prev_dec", previous)
        .select(
            "season",
            "total_matches",
            "season_total_runs",
            to_double(F.col("avg_dec")).alias("avg_runs_per_match"),
            "total_sixes",
            "total_fours",
            to_double(F.col("prev_dec")).alias("prev_avg_runs_per_match"),
            to_double(F.col("avg_dec") - F.col("prev_dec")).alias("change"),
        )
        .orderBy("season")
    )


SEASON_OVER_SEASON_SQL = f"""
SELECT season, total_matches, season_total_runs, CAST(h AS DOUBLE) / 100 AS avg_runs_per_match,
       total_sixes, total_fours, CAST(prev AS DOUBLE) / 100 AS prev_avg_runs_per_match,
       CAST(h - prev AS DOUBLE) / 100 AS change
FROM (
  SELECT *, LAG(h) OVER (ORDER BY season) AS prev
  FROM (SELECT season, total_matches, total_runs AS season_total_runs, total_sixes, total_fours,
               {sql.hundredths('total_runs', 'total_matches')} AS h
        FROM ({_SEASON_PAIRS_SQL.format(matches='matches')}))
)
ORDER BY season
"""


def _no_quote(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).contains('"')


def city_scoring(matches: DataFrame, deliveries: DataFrame, min_matches: int = 5, n: int = 15) -> DataFrame:
    """Highest-scoring host cities by runs per ball, among cities with enough matches.

    Match rows with a NULL or quoted city or venue are left out; a city named ``NA`` stays.
    """
    hosts = matches.filter(_no_quote("venue") & _no_quote("city")).select(F.col("id").alias("match_id"), "city")
    cities = (
        per_match_scoring(deliveries)
        .join(hosts, "match_id")
        .groupBy("city")
        .agg(
            F.countDistinct("match_id").alias("matches_played"),
            F.sum("runs").cast("bigint").alias("total_runs_scored"),
            F.sum("scored_balls").cast("bigint").alias("scored_balls"),
            F.sum("sixes").cast("bigint").alias("total_sixes"),
        )
        .filter(F.col("matches_played") >= min_matches)
    )
    return (
        cities.select(
            "city",
            "matches_played",
            r2("total_runs_scored", "scored_balls").alias("avg_runs_per_ball"),
            "total_runs_scored",
            "total_sixes",
        )
        .orderBy(F.desc("avg_runs_per_ball"), F.asc("city"))
        .limit(n)
    )


CITY_SCORING_SQL = f"""
SELECT city, matches_played, {sql.r2('total_runs_scored', 'scored_balls')} AS avg_runs_per_ball,
       total_runs_scored, total_sixes
FROM (
  SELECT m.city, COUNT(DISTINCT m.id) AS matches_played, CAST(SUM(d.total_runs) AS BIGINT) AS total_runs_scored,
         COUNT(d.total_runs) AS scored_balls, COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS total_sixes
  FROM matches m JOIN deliveries d ON m.id = d.match_id
  WHERE m.venue IS NOT NULL AND NOT contains(m.venue, '"') AND m.city IS NOT NULL AND NOT contains(m.city, '"')
  GROUP BY m.city HAVING COUNT(DISTINCT m.id) >= 5
)
ORDER BY avg_runs_per_ball DESC, city
LIMIT 15
"""


def venue_scoring(cleaned: DataFrame, deliveries: DataFrame, min_matches: int = 5) -> DataFrame:
    """Scoring per ground as named in the cleaned table, for grounds with enough matches."""
    grounds = cleaned.select(F.col("id").alias("match_id"), "venue")
    return (
        per_match_scoring(deliveries)
        .join(grounds, "match_id")
        .groupBy("venue")
        .agg(
            F.countDistinct("match_id").alias("matches_played"),
            F.sum("balls").cast("bigint").alias("balls"),
            F.sum("runs").cast("bigint").alias("total_runs"),
            F.sum("sixes").cast("bigint").alias("total_sixes"),
        )
        .filter(F.col("matches_played") >= min_matches)
        .select(
            "venue",
            "matches_played",
            "balls",
            r2("total_runs", "balls").alias("avg_runs_per_ball"),
            "total_runs",
            "total_sixes",
        )
        .orderBy(F.desc("avg_runs_per_ball"), F.asc("venue"))
    )


VENUE_SCORING_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT venue, matches_played, balls, {sql.r2('total_runs', 'balls')} AS avg_runs_per_ball, total_runs, total_sixes
FROM (
  SELECT c.venue, COUNT(DISTINCT c.id) AS matches_played, COUNT(*) AS balls,
         CAST(SUM(d.total_runs) AS BIGINT) AS total_runs, COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS total_sixes
  FROM c JOIN deliveries d ON c.id = d.match_id
  GROUP BY c.venue HAVING COUNT(DISTINCT c.id) >= 5
)
"""


def deduped_season_summary(cleaned: DataFrame, deliveries: DataFrame) -> DataFrame:
    """season_summary over the cleaned table, so a reloaded match no longer counts its balls twice."""
    return season_summary(cleaned, deliveries)


def season_phase_run_rates(cleaned: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Scoring rate, boundaries and wickets per season and game phase."""
    per_match = per_match_scoring(deliveries_with_phase(deliveries), ["game_phase"])
    seasons = cleaned.select(F.col("id").alias("match_id"), "season")
    return (
        per_match.join(seasons, "match_id")
        .groupBy("season", "game_phase")
        .agg(
            F.sum("balls").cast("bigint").alias("balls"),
            F.sum("runs").cast("bigint").alias("runs"),
            F.sum("boundaries").cast("bigint").alias("boundaries"),
            F.sum("wickets").cast("bigint").alias("wickets"),
        )
        .select(
            "season",
            "game_phase",
            "balls",
            "runs",
            r2("runs", "balls", 6).alias("runs_per_over"),
            "boundaries",
            "wickets",
        )
        .orderBy("season", "game_phase")
    )


SEASON_PHASE_RUN_RATES_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT season, game_phase, balls, runs, {sql.r2('runs', 'balls', 6)} AS runs_per_over, boundaries, wickets
FROM (
  SELECT c.season,
         CASE WHEN d.over_number BETWEEN 1 AND 6 THEN 'Powerplay'
              WHEN d.over_number BETWEEN 7 AND 15 THEN 'Middle Overs' ELSE 'Death Overs' END AS game_phase,
         COUNT(*) AS balls, CAST(SUM(d.total_runs) AS BIGINT) AS runs,
         COUNT(*) FILTER (WHERE d.batsman_runs IN (4, 6)) AS boundaries,
         COUNT(*) FILTER (WHERE d.is_wicket = 1) AS wickets
  FROM c JOIN deliveries d ON c.id = d.match_id
  WHERE d.over_number BETWEEN 1 AND 20
  GROUP BY ALL
)
ORDER BY season, game_phase
"""


def dismissal_kinds_by_season(cleaned: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Share of each dismissal kind among all wickets of a season (a NULL kind is its own group)."""
    per_match = (
        deliveries.filter(F.col("is_wicket") == 1)
        .groupBy("match_id", "dismissal_kind")
        .agg(F.count(F.lit(1)).alias("wickets"))
    )
    seasons = cleaned.select(F.col("id").alias("match_id"), "season")
    kinds = (
        per_match.join(seasons, "match_id")
        .groupBy("season", "dismissal_kind")
        .agg(F.sum("wickets").cast("bigint").alias("wickets"))
    )
    season_total = F.sum("wickets").over(Window.partitionBy("season"))
    return kinds.withColumn("share_pct", r2("wickets", season_total, 100))


DISMISSAL_KINDS_BY_SEASON_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL}),
k AS (SELECT c.season, d.dismissal_kind, COUNT(*) AS wickets
      FROM c JOIN deliveries d ON c.id = d.match_id WHERE d.is_wicket = 1 GROUP BY ALL)
SELECT season, dismissal_kind, wickets,
       {sql.r2('wickets', 'SUM(wickets) OVER (PARTITION BY season)', 100)} AS share_pct
FROM k
"""


def season_report(matches: DataFrame, balls: DataFrame, imported: DataFrame) -> DataFrame:
    """Season overview over cleaned ``matches`` and ``balls``, and how many matches came from ``imported`` ids.

    Matches without balls and balls without a match are left out. Balls are summed up per match before
    the join; a number that is missing counts as 0.
    """
    sums = balls.groupBy(F.col("match_id").alias("id")).agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("runs"),
        F.count_if(is_six()).alias("sixes"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
    )
    known = imported.select("id").distinct().withColumn("imported", F.lit(1))
    seasons = matches.select("id", "season").join(sums, "id").join(known, "id", "left").groupBy("season")
    totals = seasons.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count("imported").alias("imported_matches"),
        F.sum("runs").cast("bigint").alias("total_runs"),
        F.sum("sixes").alias("total_sixes"),
        F.sum("fours").alias("total_fours"),
        F.sum("wickets").alias("total_wickets"),
    )
    average = r2("total_runs", "total_matches").alias("avg_runs_per_match")
    return totals.select("season", "total_matches", "imported_matches", "total_runs", average, "total_sixes", "total_fours", "total_wickets")


# ``imported`` stands for the match rows that came from export files.
SEASON_REPORT_SQL = f"""
WITH m AS ({CLEAN_MATCH_TABLE_SQL}), b AS ({CLEAN_BALL_TABLE_SQL})
SELECT season, COUNT(DISTINCT id) AS total_matches,
       COUNT(DISTINCT CASE WHEN id IN (SELECT id FROM imported WHERE id IS NOT NULL) THEN id END) AS imported_matches,
       CAST(coalesce(SUM(total_runs), 0) AS BIGINT) AS total_runs,
       {sql.r2('coalesce(SUM(total_runs), 0)', 'COUNT(DISTINCT id)')} AS avg_runs_per_match,
       COUNT(*) FILTER (WHERE batsman_runs = 6) AS total_sixes,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS total_fours, COUNT(*) FILTER (WHERE is_wicket = 1) AS total_wickets
FROM m JOIN b ON b.match_id = m.id
GROUP BY season
"""
