"""Player lookups: a batter against a bowler, and batting and bowling profiles.

The named lookups bind their parameters as literals in the plan (never spliced into SQL text),
so the filters on ``batter`` and ``bowler`` reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import credited_wicket, is_four, is_six, r2
from crease import oracle as sql


def _matchup_aggregates(dismissed: Column) -> list[Column]:
    """Balls, runs, fours, sixes and dismissals of a batter-bowler group."""
    return [
        F.count(F.lit(1)).alias("balls_faced"),
        F.sum("batsman_runs").cast("bigint").alias("runs_scored"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
        F.count_if(F.coalesce(dismissed, F.lit(False))).alias("dismissals"),
    ]


def _matchup_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "strike_rate": r2("runs_scored", "balls_faced", 100),
            "batting_avg": r2("runs_scored", "dismissals"),
        }
    )


def head_to_head(deliveries: DataFrame, batter: str, bowler: str) -> DataFrame:
    """One batter's record against one bowler; no row when they never met.

    A dismissal is any row whose ``player_dismissed`` is the batter, so run outs count.
    """
    rows = deliveries.filter((F.col("batter") == F.lit(batter)) & (F.col("bowler") == F.lit(bowler)))
    grouped = rows.groupBy("batter", "bowler").agg(*_matchup_aggregates(F.col("player_dismissed") == F.lit(batter)))
    return _matchup_rates(grouped)


def head_to_head_sql(batter: str, bowler: str) -> str:
    """DuckDB SQL for one head-to-head lookup (test use: names are quoted, not bound)."""
    b, w = (name.replace("'", "''") for name in (batter, bowler))
    return f"""
SELECT batter, bowler, balls_faced, runs_scored, fours, sixes, dismissals,
       {sql.r2('runs_scored', 'balls_faced', 100)} AS strike_rate, {sql.r2('runs_scored', 'dismissals')} AS batting_avg
FROM (SELECT batter, bowler, COUNT(*) AS balls_faced, CAST(SUM(batsman_runs) AS BIGINT) AS runs_scored,
             COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
             COUNT(*) FILTER (WHERE player_dismissed = '{b}') AS dismissals
      FROM deliveries WHERE batter = '{b}' AND bowler = '{w}' GROUP BY batter, bowler)
"""


def head_to_head_all_pairs(deliveries: DataFrame) -> DataFrame:
    """Every batter's record against every bowler they faced.

    One aggregate over (batter, bowler); partial aggregation before the shuffle keeps a batter
    who faces a large share of all balls from loading one task.
    """
    grouped = deliveries.groupBy("batter", "bowler").agg(
        *_matchup_aggregates(F.col("player_dismissed") == F.col("batter"))
    )
    return _matchup_rates(grouped)


HEAD_TO_HEAD_ALL_PAIRS_SQL = f"""
SELECT batter, bowler, balls_faced, runs_scored, fours, sixes, dismissals,
       {sql.r2('runs_scored', 'balls_faced', 100)} AS strike_rate, {sql.r2('runs_scored', 'dismissals')} AS batting_avg
FROM (SELECT batter, bowler, COUNT(*) AS balls_faced, CAST(SUM(batsman_runs) AS BIGINT) AS runs_scored,
             COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
             COUNT(*) FILTER (WHERE player_dismissed = batter) AS dismissals
      FROM deliveries GROUP BY batter, bowler)
"""


def _batting_line(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.countDistinct("match_id").alias("matches"),
        F.sum("batsman_runs").cast("bigint").alias("total_runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
    )


def _bowling_line(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.countDistinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("balls_bowled"),
        F.sum("total_runs").cast("bigint").alias("runs_conceded"),
        F.count_if(credited_wicket()).alias("wickets"),
    )


def player_batting_profile(deliveries: DataFrame, player: str) -> DataFrame:
    """Batting line of one player: matches, runs, strike rate, fours and sixes; empty if never batted."""
    line = _batting_line(deliveries.filter(F.col("batter") == F.lit(player)), "batter")
    return line.select(
        F.lit("BATTING").alias("stat_type"),
        F.col("batter").alias("player_name"),
        "matches",
        "total_runs",
        r2("total_runs", "balls", 100).alias("strike_rate"),
        "fours",
        "sixes",
    )


def player_bowling_profile(deliveries: DataFrame, player: str) -> DataFrame:
    """Bowling line of one player over every over bowled; empty if never bowled."""
    line = _bowling_line(deliveries.filter(F.col("bowler") == F.lit(player)), "bowler")
    return line.select(
        F.lit("BOWLING").alias("stat_type"),
        F.col("bowler").alias("player_name"),
        "matches",
        "balls_bowled",
        "runs_conceded",
        "wickets",
        r2("runs_conceded", "balls_bowled", 6).alias("economy"),
    )


def player_profile(deliveries: DataFrame, player: str) -> tuple[DataFrame, DataFrame]:
    """Both lines of a player's profile, as (batting, bowling)."""
    return player_batting_profile(deliveries, player), player_bowling_profile(deliveries, player)


def player_profile_sql(player: str) -> tuple[str, str]:
    """DuckDB SQL for both lines of one profile (test use)."""
    p = player.replace("'", "''")
    batting = f"""
SELECT 'BATTING' AS stat_type, batter AS player_name, COUNT(DISTINCT match_id) AS matches,
       CAST(SUM(batsman_runs) AS BIGINT) AS total_runs, {sql.r2('SUM(batsman_runs)', 'COUNT(*)', 100)} AS strike_rate,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
FROM deliveries WHERE batter = '{p}' GROUP BY batter
"""
    bowling = f"""
SELECT 'BOWLING' AS stat_type, bowler AS player_name, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS balls_bowled,
       CAST(SUM(total_runs) AS BIGINT) AS runs_conceded,
       COUNT(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
                        AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets,
       {sql.r2('SUM(total_runs)', 'COUNT(*)', 6)} AS economy
FROM deliveries WHERE bowler = '{p}' GROUP BY bowler
"""
    return batting, bowling


def player_profiles_all(deliveries: DataFrame) -> DataFrame:
    """Batting and bowling lines side by side for every name seen as batter or bowler.

    Both lines are aggregates keyed by the name, so the full outer join meets two inputs that
    are already hash-partitioned on the join key.
    """
    batting = _batting_line(deliveries, "batter").select(
        F.col("batter").alias("player_name"),
        F.col("matches").alias("bat_matches"),
        F.col("total_runs").alias("runs"),
        r2("total_runs", "balls", 100).alias("strike_rate"),
        "fours",
        "sixes",
    )
    bowling = _bowling_line(deliveries, "bowler").select(
        F.col("bowler").alias("player_name"),
        F.col("matches").alias("bowl_matches"),
        "balls_bowled",
        "runs_conceded",
        "wickets",
        r2("runs_conceded", "balls_bowled", 6).alias("economy"),
    )
    return batting.join(bowling, "player_name", "full_outer")


PLAYER_PROFILES_ALL_SQL = f"""
WITH bat AS (
  SELECT batter AS player_name, COUNT(DISTINCT match_id) AS bat_matches, CAST(SUM(batsman_runs) AS BIGINT) AS runs,
         {sql.r2('SUM(batsman_runs)', 'COUNT(*)', 100)} AS strike_rate,
         COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
  FROM deliveries GROUP BY batter
), bowl AS (
  SELECT bowler AS player_name, COUNT(DISTINCT match_id) AS bowl_matches, COUNT(*) AS balls_bowled,
         CAST(SUM(total_runs) AS BIGINT) AS runs_conceded,
         COUNT(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
                          AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets,
         {sql.r2('SUM(total_runs)', 'COUNT(*)', 6)} AS economy
  FROM deliveries GROUP BY bowler
)
SELECT coalesce(bat.player_name, bowl.player_name) AS player_name, bat_matches, runs, strike_rate, fours, sixes,
       bowl_matches, balls_bowled, runs_conceded, wickets, economy
FROM bat FULL OUTER JOIN bowl ON bat.player_name = bowl.player_name
"""
