"""Runs added between two wickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.cleaning import CLEAN_BALL_TABLE_SQL


def wicket_partnerships(balls: DataFrame) -> DataFrame:
    """Every stand of every innings: who batted, runs and balls, and the score at its end.

    A stand ends with the ball on which a wicket falls, or with the innings (``unbroken``). ``batters``
    are the names on its balls, in code point order. ``balls`` is the cleaned ball table, with one row
    per ball. One innings, at most a few hundred balls, is ordered at a time. The balls are summed up per
    pair of batters before names are collected.
    """
    innings = ["match_id", "inning"]
    earlier = Window.partitionBy(*innings).orderBy("over_number", "ball").rowsBetween(Window.unboundedPreceding, -1)
    fell = F.coalesce((F.col("is_wicket") == 1).cast("int"), F.lit(0))
    stand = (F.coalesce(F.sum(fell).over(earlier), F.lit(0)) + 1).cast("int")
    names = F.array_distinct(F.concat(F.collect_set("batter"), F.collect_set("non_striker")))
    stands = (
        balls.select(*innings, "batter", "non_striker", "total_runs", fell.alias("fell"), stand.alias("stand"))
        .groupBy(*innings, "stand", "batter", "non_striker")
        .agg(F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"), F.max("fell").alias("fell"))
        .groupBy(*innings, "stand")
        .agg(
            F.array_sort(F.array_remove(names, "NA")).alias("batters"),
            F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
            F.sum("balls").alias("balls"),
            (F.max("fell") == 0).alias("unbroken"),
        )
    )
    score = F.sum("runs").over(Window.partitionBy(*innings).orderBy("stand"))
    return stands.select(*innings, "stand", "batters", "runs", "balls", score.cast("bigint").alias("end_score"), "unbroken")


WICKET_PARTNERSHIPS_SQL = f"""
WITH b AS (
  SELECT *, CAST(1 + coalesce(SUM(CASE WHEN is_wicket = 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY match_id, inning ORDER BY over_number, ball
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS stand,
         SUM(total_runs) OVER (PARTITION BY match_id, inning ORDER BY over_number, ball) AS score
  FROM ({CLEAN_BALL_TABLE_SQL})
)
SELECT match_id, inning, stand,
       list_sort(list_filter(list_distinct(list_concat(list(batter), list(non_striker))), lambda n: n <> 'NA')) AS batters,
       CAST(SUM(total_runs) AS BIGINT) AS runs, COUNT(*) AS balls, CAST(MAX(score) AS BIGINT) AS end_score,
       MAX(CASE WHEN is_wicket = 1 THEN 1 ELSE 0 END) = 0 AS unbroken
FROM b GROUP BY match_id, inning, stand
"""
