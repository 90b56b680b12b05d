"""Bowling reports: leading wicket takers and economy rankings by game phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import credited_wicket, is_credited, r2, r2_decimal
from crease.operators.cleaning import CLEAN_MATCH_TABLE_SQL
from crease.operators.totals import deliveries_with_phase
from crease import oracle as sql

_CREDITED_SQL = (
    "is_wicket = 1 AND dismissal_kind IS NOT NULL"
    " AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')"
)

_PHASE_SQL = (
    "CASE WHEN over_number BETWEEN 1 AND 6 THEN 'Powerplay'"
    " WHEN over_number BETWEEN 7 AND 15 THEN 'Middle Overs'"
    " WHEN over_number BETWEEN 16 AND 20 THEN 'Death Overs' END"
)


def top_wicket_takers(deliveries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` bowlers with the most credited wickets.

    Only wicket rows are kept before grouping, so ``matches_played`` counts matches in which
    the bowler took a wicket and the ratio is never below 1.
    """
    totals = (
        deliveries.filter(is_credited())
        .groupBy("bowler")
        .agg(F.count(F.lit(1)).alias("total_wickets"), F.countDistinct("match_id").alias("matches_played"))
    )
    return (
        totals.select(
            "bowler",
            "total_wickets",
            "matches_played",
            r2("total_wickets", "matches_played").alias("wickets_per_match"),
        )
        .orderBy(F.desc("total_wickets"), F.asc("bowler"))
        .limit(n)
    )


TOP_WICKET_TAKERS_SQL = f"""
SELECT bowler, total_wickets, matches_played, {sql.r2('total_wickets', 'matches_played')} AS wickets_per_match
FROM (SELECT bowler, COUNT(*) AS total_wickets, COUNT(DISTINCT match_id) AS matches_played
      FROM deliveries WHERE {_CREDITED_SQL} GROUP BY bowler)
ORDER BY total_wickets DESC, bowler ASC NULLS FIRST
LIMIT 10
"""


def phase_totals(deliveries: DataFrame) -> DataFrame:
    """Balls, runs conceded and credited wickets per (game_phase, bowler) over overs 1-20."""
    return (
        deliveries_with_phase(deliveries)
        .groupBy("game_phase", "bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.count_if(credited_wicket()).alias("wickets"),
        )
    )


def bowler_phase_economy(deliveries: DataFrame, min_balls: int = 60, max_rank: int = 10) -> DataFrame:
    """Most economical bowlers per phase, ranked on the economy rounded to two places.

    The rank filter sits directly on the window, which Spark plans as a per-partition group
    limit before the shuffle, so only candidates near the top of each phase are exchanged.
    Ties may give more than ``max_rank`` rows in a phase.
    """
    totals = phase_totals(deliveries).filter(F.col("balls") >= min_balls)
    economy = r2_decimal("runs_conceded", "balls", 6)
    ranked = totals.select(
        "game_phase",
        "bowler",
        "balls",
        "wickets",
        economy.alias("economy_dec"),
        r2("balls", "wickets").alias("bowling_strike_rate"),
    ).withColumn("economy_rank", F.rank().over(Window.partitionBy("game_phase").orderBy("economy_dec")))
    return (
        ranked.filter(F.col("economy_rank") <= max_rank)
        .select(
            "game_phase",
            F.col("economy_rank").cast("int").alias("economy_rank"),
            "bowler",
            F.col("balls").alias("balls_bowled"),
            "wickets",
            F.col("economy_dec").cast("double").alias("economy"),
            "bowling_strike_rate",
        )
        .orderBy("game_phase", "economy_rank", "bowler")
    )


_PHASE_TOTALS_SQL = f"""
SELECT game_phase, bowler, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs,
       COUNT(*) FILTER (WHERE {_CREDITED_SQL}) AS wickets
FROM (SELECT *, {_PHASE_SQL} AS game_phase FROM deliveries WHERE over_number BETWEEN 1 AND 20)
GROUP BY game_phase, bowler HAVING COUNT(*) >= 60
"""

BOWLER_PHASE_ECONOMY_SQL = f"""
SELECT game_phase, economy_rank, bowler, balls AS balls_bowled, wickets, economy, bowling_strike_rate
FROM (
  SELECT game_phase, bowler, balls, wickets,
         CAST({sql.hundredths('runs', 'balls', 6)} AS DOUBLE) / 100 AS economy,
         {sql.r2('balls', 'wickets')} AS bowling_strike_rate,
         CAST(RANK() OVER (PARTITION BY game_phase ORDER BY {sql.hundredths('runs', 'balls', 6)}) AS INTEGER)
           AS economy_rank
  FROM ({_PHASE_TOTALS_SQL})
)
WHERE economy_rank <= 10
ORDER BY game_phase, economy_rank, bowler
"""


def bowler_phase_effectiveness(deliveries: DataFrame, min_balls: int = 60, max_rank: int = 10) -> DataFrame:
    """Phase ranking on the exact (unrounded) economy, with strike rate and bowling average.

    Runs per ball are ranked through their decimal quotient with 18 fractional digits: equal
    fractions give equal quotients, and two different fractions of counts below 10^9 differ
    by far more than 10^-18, so the order is that of the exact fractions.
    """
    totals = phase_totals(deliveries).filter(F.col("balls") >= min_balls)
    exact = F.try_divide(F.col("runs_conceded").cast("decimal(20,0)"), F.col("balls").cast("decimal(20,0)"))
    ranked = totals.withColumn(
        "economy_rank", F.rank().over(Window.partitionBy("game_phase").orderBy(exact))
    )
    return (
        ranked.filter(F.col("economy_rank") <= max_rank)
        .select(
            "bowler",
            "game_phase",
            "balls",
            "wickets",
            r2("runs_conceded", "balls", 6).alias("economy"),
            r2("balls", "wickets").alias("bowling_strike_rate"),
            r2("runs_conceded", "wickets").alias("bowling_avg"),
            F.col("economy_rank").cast("int").alias("economy_rank"),
        )
        .orderBy("game_phase", "economy_rank", "bowler")
    )


BOWLER_PHASE_EFFECTIVENESS_SQL = f"""
SELECT bowler, game_phase, balls, wickets, economy, bowling_strike_rate, bowling_avg, economy_rank
FROM (
  SELECT bowler, game_phase, balls, wickets, {sql.r2('runs', 'balls', 6)} AS economy,
         {sql.r2('balls', 'wickets')} AS bowling_strike_rate, {sql.r2('runs', 'wickets')} AS bowling_avg,
         CAST(RANK() OVER (PARTITION BY game_phase ORDER BY CAST(runs AS DOUBLE) / balls) AS INTEGER)
           AS economy_rank
  FROM ({_PHASE_TOTALS_SQL})
)
WHERE economy_rank <= 10
ORDER BY game_phase, economy_rank, bowler
"""


def bowler_season_phase_economy(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Economy and wickets per bowler, season and phase, for every bowler (no threshold).

    ``matches`` should hold one row per id (the cleaned table). Balls are summed per
    (match, phase, bowler) before the join.
    """
    per_match = (
        deliveries_with_phase(deliveries)
        .groupBy("match_id", "game_phase", "bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.count_if(credited_wicket()).alias("wickets"),
        )
    )
    seasons = matches.select(F.col("id").alias("match_id"), "season")
    return (
        per_match.join(seasons, "match_id")
        .groupBy("season", "game_phase", "bowler")
        .agg(
            F.sum("balls").cast("bigint").alias("balls"),
            F.sum("runs_conceded").cast("bigint").alias("runs_conceded"),
            F.sum("wickets").cast("bigint").alias("wickets"),
        )
        .withColumn("economy", r2("runs_conceded", "balls", 6))
    )


BOWLER_SEASON_PHASE_ECONOMY_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT season, game_phase, bowler, balls, runs_conceded, wickets, {sql.r2('runs_conceded', 'balls', 6)} AS economy
FROM (
  SELECT c.season, {_PHASE_SQL} AS game_phase, d.bowler, COUNT(*) AS balls,
         CAST(SUM(d.total_runs) AS BIGINT) AS runs_conceded, COUNT(*) FILTER (WHERE {_CREDITED_SQL}) AS wickets
  FROM c JOIN deliveries d ON c.id = d.match_id
  WHERE d.over_number BETWEEN 1 AND 20
  GROUP BY ALL
)
"""


def bowler_match_figures(deliveries: DataFrame) -> DataFrame:
    """Each bowler's figures in each match: balls, runs conceded, credited wickets, economy.

    The base of best-figures reports. Every row counts, so pass distinct balls; economy is runs
    per six balls. One partial aggregate per (match, bowler).
    """
    return (
        deliveries.groupBy("match_id", "bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.count_if(credited_wicket()).alias("wickets"),
        )
        .withColumn("economy", r2("runs_conceded", "balls", 6))
    )


BOWLER_MATCH_FIGURES_SQL = f"""
SELECT match_id, bowler, balls, runs_conceded, wickets, {sql.r2('runs_conceded', 'balls', 6)} AS economy
FROM (SELECT match_id, bowler, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs_conceded,
             COUNT(*) FILTER (WHERE {_CREDITED_SQL}) AS wickets
      FROM (SELECT DISTINCT match_id, inning, over_number, ball, bowler, total_runs, is_wicket, dismissal_kind FROM deliveries) GROUP BY match_id, bowler)
"""


def best_bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Each bowler's best match: most wickets, then fewest runs conceded, then earliest match.

    Built on :func:`bowler_match_figures`; the best match is a ``max_by`` per bowler, a partial
    aggregate, so a bowler with many matches is never gathered into one task. Ordered by the
    best figures.
    """
    figures = bowler_match_figures(deliveries)
    rank_key = F.struct(F.col("wickets"), -F.col("runs_conceded"), -F.col("match_id"))
    best = F.max_by(F.struct("wickets", "runs_conceded", "match_id"), rank_key).alias("best")
    return (
        figures.groupBy("bowler")
        .agg(F.count(F.lit(1)).alias("matches"), best)
        .select(
            "bowler",
            "matches",
            F.col("best.wickets").alias("best_wickets"),
            F.col("best.runs_conceded").alias("best_runs"),
            F.col("best.match_id").alias("best_match_id"),
        )
        .orderBy(F.desc("best_wickets"), F.asc("best_runs"), F.asc("bowler"))
    )


BEST_BOWLING_FIGURES_SQL = f"""
SELECT bowler, matches, best_wickets, best_runs, best_match_id
FROM (
  SELECT bowler, COUNT(*) OVER (PARTITION BY bowler) AS matches, wickets AS best_wickets,
         runs_conceded AS best_runs, match_id AS best_match_id,
         ROW_NUMBER() OVER (PARTITION BY bowler ORDER BY wickets DESC, runs_conceded, match_id) AS r
  FROM ({BOWLER_MATCH_FIGURES_SQL})
)
WHERE r = 1
ORDER BY best_wickets DESC, best_runs, bowler
"""
