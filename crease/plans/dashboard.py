"""Totals for every choice a dashboard offers, worked out together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import is_four, is_six
from crease.operators.cleaning import CLEAN_BALL_TABLE_SQL, CLEAN_MATCH_TABLE_SQL

COUNTS = ("balls", "runs", "fours", "sixes", "wickets")


def dashboard_cube(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Totals by season, city and batting team, each of them fixed or left open.

    A column left open is NULL and its flag (``all_seasons``, ``all_cities``, ``all_teams``) is true, which
    tells it from a missing value. ``matches`` and ``balls`` are the cleaned tables; balls without a match
    are left out.

    The balls are read once and summed up per match and team, before the join to the matches and
    before the cube multiplies the rows by eight.
    """
    sums = balls.groupBy("match_id", "batting_team").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").alias("runs"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
    )
    placed = sums.join(matches.select(F.col("id").alias("match_id"), "season", "city"), "match_id")
    flags = {"all_seasons": "season", "all_cities": "city", "all_teams": "batting_team"}
    return (
        placed.cube(*flags.values())
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()],
            F.countDistinct("match_id").alias("matches"),
            *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        )
        .select(*flags.values(), *flags, "matches", *COUNTS)
    )


DASHBOARD_CUBE_SQL = f"""
WITH m AS ({CLEAN_MATCH_TABLE_SQL}), b AS ({CLEAN_BALL_TABLE_SQL})
SELECT season, city, batting_team, GROUPING(season) = 1 AS all_seasons, GROUPING(city) = 1 AS all_cities,
       GROUPING(batting_team) = 1 AS all_teams, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs, COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
       COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes, COUNT(*) FILTER (WHERE is_wicket = 1) AS wickets
FROM b JOIN m ON m.id = b.match_id
GROUP BY CUBE (season, city, batting_team)
"""
